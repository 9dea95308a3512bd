"""Words of a batch of texts as numpy arrays.

Operators that look at every word of a corpus work on the raw bytes of an Arrow
column: one pass marks word bytes, and every word gets a 64-bit hash from
prefix sums over the bytes.  No Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
"""Lower-cases ASCII letters and leaves every other byte as it is."""

NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
"""Bytes of words that end at ASCII white space."""

ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True
"""Bytes of words made of ASCII letters and digits and all non-ASCII characters."""

_FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_SPAN = 1 << 20  # bytes hashed at a time


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash factor and of its inverse, grown when a word needs it."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def at_least(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            for name, factor in (("up", _FACTOR), ("down", pow(_FACTOR, -1, 2**64))):
                steps = np.full(n, factor, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


@dataclass
class Words:
    """Words of consecutive texts: byte spans, and where each text's words begin."""

    data: np.ndarray      # bytes of all texts, A-Z lower-cased if asked for
    start: np.ndarray     # first byte of each word
    end: np.ndarray       # byte after each word
    first: np.ndarray     # texts + 1 entries: text i has words first[i] .. first[i+1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """For each word, the position of its text in the batch."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word; equal words have equal hashes in every process."""
        out = np.empty(len(self.start), dtype=np.uint64)
        i = 0
        while i < len(self.start):
            base = self.start[i]
            j = max(i + 1, int(np.searchsorted(self.end, base + _SPAN, side="right")))
            size = int(self.end[j - 1] - base)
            up, down = _Powers.at_least(max(size, _SPAN) + 1)
            sums = np.zeros(size + 1, dtype=np.uint64)
            np.cumsum(_BYTE_VALUES[self.data[base:base + size]] * up[:size], out=sums[1:])
            a, b = self.start[i:j] - base, self.end[i:j] - base
            out[i:j] = (sums[b] - sums[a]) * down[a]
            i = j
        return mix(out)


def split_words(texts: pa.Array, word_bytes: np.ndarray, lower: bool = True) -> Words:
    """Find the words of a string column; a null text has none.  ``lower`` folds A-Z."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0]:offsets[-1]] if raw else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = LOWER[data]
    inside = word_bytes[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True  # a word never runs on from one text into the next
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def small_batches(batches: Iterator[pa.RecordBatch], column: str,
                  limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` text bytes, a longer text alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(np.asarray(
            pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64))
        i = 0
        while i < batch.num_rows:
            before = sizes[i - 1] if i else 0
            j = max(i + 1, int(np.searchsorted(sizes, before + limit, side="right")))
            yield batch.slice(i, j - i)
            i = j


def windows(word_hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a text.

    Returns the hashes and, like ``Words.first``, where each text's runs begin.
    A text with fewer words than ``width``, but at least one, has one run of them all.
    """
    counts = np.diff(first)
    n = len(word_hashes)
    factor = np.uint64(0xD6E8FEB86659FD93)
    full = np.zeros(n, dtype=np.uint64)
    valid = np.zeros(n, dtype=bool)
    if n >= width:
        run = word_hashes[:n - width + 1].copy()
        for k in range(1, width):
            run = run * factor + word_hashes[k:n - width + 1 + k]
        full[:n - width + 1] = run
    room = np.repeat(first[1:], counts) - np.arange(n)  # words from here to the text's end
    valid = room >= width
    for t in np.flatnonzero((counts > 0) & (counts < width)):
        value = np.uint64(1)
        with np.errstate(over="ignore"):
            for h in word_hashes[first[t]:first[t + 1]]:
                value = value * factor + h
        full[first[t]], valid[first[t]] = value, True
    kept = np.concatenate(([0], np.cumsum(valid)))
    return mix(full[valid]), kept[first]
