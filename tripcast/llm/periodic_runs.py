"""Stretches of words that repeat with a period, and texts without the repeats.

A square is a stretch of words that stands twice in a row.  Texts are cut into blocks
of 1, 2, 4, ... words, and every completed block becomes a catcher: while further words
are appended, it compares the newest ones with its own.  A square of period p contains
a whole block of about p / 4 words or more in its first half, so the catchers of one
size watch for periods from twice to four times their size and together miss none.
All catchers of a size advance at the same time, as one comparison of arrays.

What neighbouring catchers find with the same period belongs together.  It is extended
word by word, by halving steps, and is a run if it lasts two periods or more.  A run is
also found with multiples of its period; the smallest is kept.

Stretches of words are compared by two checksums modulo primes near 2**31.

Edge cases: null and empty texts have no run and stay empty.  Rows are independent of
each other, so repeated or missing ids don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.word_arrays import NOT_SPACE, Words, small_batches, split_words

COMPARED = 4 << 20      # comparisons held in memory at once
PRIMES_AND_BASES = ((2_147_483_647, 1_103_515_245), (2_147_483_629, 1_299_709_017))


class Stretches:
    """Checksums of any stretch of a sequence; equal stretches have equal ones."""

    def __init__(self, words: np.ndarray):
        self.n = n = len(words)
        self.tables = []
        for prime, base in PRIMES_AND_BASES:
            prime = np.uint64(prime)
            powers = np.ones(n + 1, dtype=np.uint64)
            done = 1
            while done <= n:    # double the table with each step
                step = powers[done - 1] * np.uint64(base) % prime
                more = min(done, n + 1 - done)
                powers[done:done + more] = powers[:more] * step % prime
                done += more
            sums = np.concatenate(([0], np.cumsum(words.astype(np.uint64) * powers[:n] % prime) % prime)).astype(np.uint64)
            self.tables.append((prime, powers, sums))

    def checksums(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        out = np.zeros(len(start), dtype=np.uint64)
        for prime, powers, sums in self.tables:
            part = (sums[start + length] + prime - sums[start]) % prime
            out = out << np.uint64(31) | part * powers[self.n - start] % prime
        return out

    def shared(self, a: np.ndarray, b: np.ndarray, below: int, back: bool = False) -> np.ndarray:
        """How many words, fewer than ``below`` (a power of two), are equal from ``a`` and ``b`` on, or before them."""
        length = np.zeros(len(a), dtype=np.int64)
        while (below := below // 2):
            longer = length + below
            fits = np.flatnonzero(np.minimum(a, b) >= longer if back else np.maximum(a, b) + longer <= self.n)
            shift = longer[fits] if back else 0
            equal = self.checksums(a[fits] - shift, longer[fits]) == self.checksums(b[fits] - shift, longer[fits])
            length[fits[equal]] += below
        return length


def _caught(stretches: Stretches, size: int, longest: int) -> Iterator[tuple[np.ndarray, ...]]:
    """First and last block, and period, of what all catchers of one size find."""
    n = stretches.n
    blocks = n // size
    own = stretches.checksums(np.arange(n - size + 1), size)
    own = np.concatenate((own, np.uint64(2**63) + np.arange(5 * size, dtype=np.uint64)))   # equal to nothing
    step = max(1, COMPARED // blocks)
    for low in range(2 * size - 1, min(4 * size - 2, longest) + 1, step):
        high = min(low + step, 4 * size - 1, longest + 1)
        later = np.lib.stride_tricks.as_strided(own[low:], (high - low, blocks), (8, 8 * size), writeable=False)
        period, block = np.nonzero(later == own[:blocks * size:size])
        if len(block):
            new = np.flatnonzero((np.diff(period, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 1))
            yield block[new], block[np.append(new[1:], len(block)) - 1], period[new] + low


def find_runs(words: np.ndarray, longest: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run of at least ``least`` words, ordered by start and period.

    ``words`` numbers the words of one or more texts; between texts stands a number that
    occurs nowhere else.  No text has more than ``longest`` words.
    """
    found = [np.zeros((3, 0), dtype=np.int64)]
    stretches = Stretches(words)
    size = 1
    while 2 * size - 1 <= longest // 2 and size <= len(words):
        for first, last, period in _caught(stretches, size, longest // 2):
            start, end = first * size, (last + 1) * size
            start = start - stretches.shared(start, start + period, size, back=True)
            end = end + stretches.shared(end, end + period, size)
            long = end - start >= np.maximum(period, least - period)
            found.append(np.stack([start, end - start + period, period])[:, long])
        size *= 2
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    smallest = (np.diff(start, prepend=-1) != 0) | (np.diff(length, prepend=-1) != 0)
    start, length, period = start[smallest], length[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _numbered(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Words of all texts as numbers with a separator after each text, and where each text begins."""
    _, numbers = np.unique(words.hashes(), return_inverse=True)
    separators = len(numbers) + 1 + np.arange(len(words.first) - 1)
    return np.insert(numbers + 1, words.first[1:], separators), words.first + np.arange(len(words.first))


def _joined(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text with one space between them."""
    at = np.flatnonzero(kept)
    text = np.searchsorted(words.first, at, side="right")
    more = np.append(text[1:] == text[:-1], False)[:len(at)]   # another kept word follows in the same text
    data = np.append(words.data, np.uint8(0))
    data[words.end[at[more]]] = 32
    edge = np.zeros(len(data) + 1, dtype=np.int8)
    edge[words.start[at]] += 1
    np.add.at(edge, words.end[at] + more, np.int8(-1))
    inside = np.cumsum(edge[:-1], dtype=np.int8) > 0
    sizes = np.concatenate(([0], np.cumsum(words.end[at] - words.start[at] + more)))
    offsets = sizes[np.searchsorted(at, words.first)].astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]).cast(pa.string())


def periodic_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Runs of every whole text of ``docs`` (``doc_id``, ``text``), and the text without its repeats.

    A run is a stretch of at least ``least`` words, and of two periods, that no word on
    either side continues; ``runs`` lists start, length and (smallest) period, in words.
    ``collapsed`` leaves out every word that a run contains after its first period.
    """
    kind = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = split_words(batch["text"], NOT_SPACE, lower=False)
            numbers, first = _numbered(words)
            start, length, period = find_runs(numbers, int(words.counts.max()), least)
            repeated = np.zeros(len(numbers) + 1, dtype=np.int64)
            np.add.at(repeated, start + period, 1)
            np.add.at(repeated, start + length, -1)
            kept = np.delete(np.cumsum(repeated[:-1]) == 0, first[1:] - 1)
            edges = np.searchsorted(start, first)
            within = start - np.repeat(first[:-1], np.diff(edges))
            runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (within, length, period)], fields=list(kind))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(words.counts, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(edges, pa.int32()), runs), _joined(words, kept)],
                names=["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        search, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
