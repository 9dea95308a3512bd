"""Benchmark passages inside training texts, edited copies included.

Short runs of words that would rarely meet by chance are seeds: where a text and
a benchmark item share one, the item is aligned with the words around it
(Smith-Waterman over words), and the alignment's score tells how much of the item
the text gives away.

Chance is judged by how common a run's words are in the corpus, not by how often
the run itself occurs: a passage that leaked into every text keeps its seeds.

Edge cases: null and empty texts and items match nothing.  An item of fewer words
than a seed is one seed.  An item with nothing but common words keeps its rarest
seed.  Rows that share an id, or have none, give one row per item, with the best score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.word_arrays import ALPHANUMERIC, small_batches, split_words, windows

SEED = 3                # words in a seed
CHANCE = 1e-9           # most likely share of positions at which a seed's words meet by chance
PART_BYTES = 32 << 20   # benchmark text that is broadcast at once
EXCERPT = 25            # matching words that give an item away however long it is
CELLS = 1 << 20         # words of passages aligned side by side, padding included


@dataclass
class Seeds:
    """Seeds of some benchmark items, sorted by hash, with the place each comes from."""

    hashes: np.ndarray
    item: np.ndarray
    place: np.ndarray
    items: list[np.ndarray]   # word hashes of each item
    ids: pa.Array
    seen: np.ndarray          # which low bits of a hash occur at all

    def meetings(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (position in ``runs``, position in the seeds) with equal hashes."""
        at = np.flatnonzero(self.seen[runs & np.uint64(len(self.seen) - 1)])
        low = np.searchsorted(self.hashes, runs[at], side="left")
        n = np.searchsorted(self.hashes, runs[at], side="right") - low
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return np.repeat(at, n), np.repeat(low, n) + within


def _count(words: np.ndarray):
    """Occurrences of some words, and of all, over a partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(words) + 1, dtype=np.int64)
        for batch in small_batches(batches, "text"):
            found = split_words(batch["text"], ALPHANUMERIC).hashes()
            at = np.searchsorted(words, found)
            at[at == len(words)] = 0
            counts[:-1] += np.bincount(at[words[at] == found], minlength=len(words))
            counts[-1] += len(found)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], names=["word", "n"])
    return run


def _seeds(docs: DataFrame, ids: pa.Array, texts: pa.Array) -> Seeds | None:
    """Choose the seeds of some items by the frequency of their words in the corpus."""
    words = split_words(texts, ALPHANUMERIC)
    hashes = words.hashes()
    if not len(hashes):
        return None
    distinct, which = np.unique(hashes, return_inverse=True)
    counts = np.zeros(len(distinct) + 1)
    for row in docs.mapInArrow(_count(distinct), "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        counts[row["word"]] = row["n"]
    common = np.log((counts[:-1] + 1) / (counts[-1] + 1))[which]
    runs, first = windows(hashes, words.first, SEED)
    item = np.repeat(np.arange(len(texts)), np.diff(first))
    place = np.arange(len(runs)) - first[item]
    sums = np.concatenate(([0.0], np.cumsum(common)))
    begin = words.first[item] + place
    chance = sums[np.minimum(begin + SEED, words.first[item + 1])] - sums[begin]
    rarest = np.full(len(texts), np.inf)
    np.minimum.at(rarest, item, chance)
    # In a small corpus no estimate gets that low, but then few meetings are to be expected.
    chosen = (chance <= np.log(max(CHANCE, 1 / (counts[-1] + 1)))) | (chance == rarest[item])
    runs, item, place = runs[chosen], item[chosen], place[chosen]
    order = np.argsort(runs, kind="stable")
    seen = np.zeros(1 << max(16, int(len(runs)).bit_length() + 5), dtype=bool)
    seen[runs & np.uint64(len(seen) - 1)] = True
    return Seeds(runs[order], item[order], place[order],
                 [hashes[a:b] for a, b in zip(words.first, words.first[1:])], ids, seen)


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """Smith-Waterman scores of pairs of word sequences, as a share of the item's length.

    A common word counts 1; a different, missing or extra word costs 1.
    """
    length, width = max(map(len, items)), max(map(len, passages))
    a = np.zeros((len(items), length), dtype=np.uint64)
    b = np.ones((len(items), width), dtype=np.uint64)  # padding never agrees: 0 against 1
    for i, (item, passage) in enumerate(zip(items, passages)):
        a[i, :len(item)], b[i, :len(passage)] = item, passage
    place = np.arange(width + 1, dtype=np.int32)
    row, best = np.zeros((len(items), width + 1), dtype=np.int32), np.zeros(len(items), dtype=np.int32)
    for k in range(length):
        new = np.maximum(row - 1, 0)
        new[:, 1:] = np.maximum(new[:, 1:], row[:, :-1] + np.where(a[:, k:k + 1] == b, 1, -1))
        row = np.maximum.accumulate(new + place, axis=1) - place  # extra words in the passage
        best = np.maximum(best, row.max(axis=1))
    return best / np.array([len(item) for item in items])


def _candidates(text: np.ndarray, item: np.ndarray, offset: np.ndarray, lengths: np.ndarray):
    """Stretches to align: per text and item, groups of seeds on nearby diagonals."""
    order = np.lexsort((offset, item, text))
    text, item, offset = text[order], item[order], offset[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = ((text[1:] != text[:-1]) | (item[1:] != item[:-1])
               | (offset[1:] - offset[:-1] > lengths[item[1:]] // 2 + 1))
    begin = np.flatnonzero(new)
    last = np.append(begin[1:], len(text)) - 1
    return text[begin], item[begin], offset[begin], offset[last]


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``item_id``, ``score`` and ``first_word`` of every leaked passage.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``.  A row says that the text repeats the item with an alignment score of
    at least ``threshold`` (1: word for word), around word ``first_word``, or an excerpt
    of at least ``EXCERPT`` words, whatever share of the item that is.  A large
    benchmark is gone through in parts, each with its own pass over the texts.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // PART_BYTES)
    found = None
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        texts = chosen["text"].combine_chunks()
        seeds = _seeds(docs.select("text"), chosen["item_id"].combine_chunks(), texts) if len(texts) else None
        if seeds:
            leaks = _search(docs, seeds, threshold)
            found = leaks if found is None else found.unionByName(leaks)
    if found is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, score double, first_word long")
    return found.groupBy("doc_id", "item_id").agg(
        F.max("score").alias("score"), F.max_by("first_word", "score").alias("first_word"))


def _search(docs: DataFrame, seeds: Seeds, threshold: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(seeds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = shared.value
        lengths = np.array([len(i) for i in seeds.items])
        for batch in small_batches(batches, "text"):
            words = split_words(batch["text"], ALPHANUMERIC)
            hashes = words.hashes()
            runs, first = windows(hashes, words.first, SEED)
            at, seed = seeds.meetings(runs)
            if not len(at):
                continue
            text = np.searchsorted(first, at, side="right") - 1
            text, item, low, high = _candidates(text, seeds.item[seed], at - first[text] - seeds.place[seed], lengths)
            room = lengths[item] // 4 + 2
            begin = words.first[text] + np.maximum(low - room, 0)
            end = np.minimum(words.first[text] + np.maximum(high, 0) + lengths[item] + room, words.first[text + 1])
            order = np.argsort(end - begin, kind="stable")
            scores, done = np.empty(len(text)), 0
            while done < len(order):      # as many of the next longer passages as fit, at least one
                padded = (end - begin)[order[done:]] * np.arange(1, len(order) - done + 1)
                rows = order[done:done + max(1, int(np.searchsorted(padded, CELLS, side="right")))]
                scores[rows] = align([seeds.items[item[r]] for r in rows], [hashes[begin[r]:end[r]] for r in rows])
                done += len(rows)
            kept = (scores >= threshold) | (scores * lengths[item] >= EXCERPT)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(text[kept])), seeds.ids.take(pa.array(item[kept])), pa.array(scores[kept]),
                 pa.array(np.maximum(low[kept], 0))], names=["doc_id", "item_id", "score", "first_word"])

    return docs.mapInArrow(run, "doc_id long, item_id long, score double, first_word long")
