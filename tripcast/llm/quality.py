"""Quality of texts, by boosted trees over simple statistics of each document.

The statistics (:data:`STATISTICS`) describe how a text is written, not what it says:
lengths, kinds of characters, repetition.  Trees of equal depth are grown one after
the other, each on what the ones before it get wrong; a split is searched among a few
dozen quantiles of every statistic.  For scoring, all trees lie in three arrays, and
all documents of a batch go down one level at a time.

Edge cases: null and empty texts have only zeros as statistics and are scored like
others.  Rows that share an id are scored by themselves.  Unless both labels occur
among the training rows, every text gets the share of label 1 there (0.5 without any).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.llm.word_arrays import NOT_SPACE, mix, small_batches, split_words

STATISTICS = ["words", "bytes_per_word", "longest_word", "capitals", "digits", "punctuation", "symbols", "other_scripts",
              "words_per_line", "distinct_words", "same_as_last", "same_as_last_but_one", "without_letters"]
BINS = 48

_KINDS = {name: np.zeros(256, dtype=bool) for name in ("capital", "letter", "digit", "punctuation", "symbol", "other", "line")}
for _name, _bytes in (("capital", range(65, 91)), ("letter", [*range(65, 91), *range(97, 123)]), ("digit", range(48, 58)),
                      ("punctuation", b".,;:'\"()-?!"), ("other", range(128, 256)), ("line", b"\n")):
    _KINDS[_name][list(_bytes)] = True
_KINDS["symbol"][33:127] = True
_KINDS["symbol"] &= ~(_KINDS["letter"] | _KINDS["digit"] | _KINDS["punctuation"])


def statistics(texts: pa.Array) -> np.ndarray:
    """One row per text, one column per name in :data:`STATISTICS`."""
    words = split_words(texts, NOT_SPACE, lower=False)
    first, count = words.first, words.counts
    text = words.text_of()
    size = words.end - words.start
    edges = np.append(words.start, len(words.data))[first]   # where each text's first word begins

    def per_text(values: np.ndarray, at: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
        return sums[at[1:]] - sums[at[:-1]]

    kinds = {name: per_text(table[words.data], edges) for name, table in _KINDS.items()}
    hashes = mix(words.hashes() + text.astype(np.uint64))
    order = np.argsort(hashes)
    new = np.ones(len(order), dtype=bool)
    new[order[1:]] = hashes[order[1:]] != hashes[order[:-1]]
    again = [np.concatenate((np.zeros(min(k, len(hashes)), dtype=bool), hashes[k:] == hashes[:-k])) for k in (1, 2)]
    lettered = np.concatenate(([0], np.cumsum((_KINDS["letter"] | _KINDS["other"])[words.data], dtype=np.int64)))
    bare = lettered[words.end] == lettered[words.start]
    longest = np.zeros(len(count))
    np.maximum.at(longest, text, size)
    n, total = np.maximum(count, 1), np.maximum(per_text(size, first), 1)
    return np.column_stack([
        np.log1p(count), total / n * (count > 0), np.log1p(longest), kinds["capital"] / np.maximum(kinds["letter"], 1),
        *(kinds[k] / total for k in ("digit", "punctuation", "symbol", "other")), count / (kinds["line"] + 1),
        *(per_text(x, first) / n for x in (new, *again, bare))]).astype(np.float64)


@dataclass
class Trees:
    """Complete trees of one depth: inner nodes level by level, then leaves from left to right."""

    feature: np.ndarray     # trees x inner nodes
    threshold: np.ndarray   # trees x inner nodes; larger values go right
    leaf: np.ndarray        # trees x leaves
    start: float

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of label 1 for each row of statistics."""
        total = np.full(len(rows), self.start)
        every, inner = np.arange(len(rows)), self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(node) and node[0] < inner:      # all rows stand on the same level
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return total


def fit_trees(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray, trees: int = 60, depth: int = 4,
              rate: float = 0.2, hold: float = 1.0) -> Trees:
    """Grow ``trees`` trees on logistic loss; ``hold`` keeps leaves with little evidence near zero."""
    inner, columns = 2**depth - 1, rows.shape[1]
    cuts = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)          # BINS - 1 x columns
    binned = np.column_stack([np.searchsorted(cuts[:, c], rows[:, c]) for c in range(columns)])
    share = np.average(labels, weights=weights)
    out = Trees(np.zeros((trees, inner), np.int64), np.zeros((trees, inner)), np.zeros((trees, 2**depth)), np.log(share / (1 - share)))
    margin = np.full(len(rows), out.start)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = weights * (labels - chance), weights * chance * (1 - chance)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            width, low = 2**level, 2**level - 1
            cell = ((node - low)[:, None] * columns + np.arange(columns)) * BINS + binned
            g, h = (np.bincount(cell.ravel(), np.repeat(x, columns), width * columns * BINS).reshape(width, columns, BINS).cumsum(axis=2)
                    for x in (slope, curve))
            left = g[..., :-1] ** 2 / (h[..., :-1] + hold)
            right = (g[..., -1:] - g[..., :-1]) ** 2 / (h[..., -1:] - h[..., :-1] + hold)
            best = (left + right).reshape(width, -1).argmax(axis=1)
            at = slice(low, low + width)
            out.feature[t, at], cut = np.divmod(best, BINS - 1)
            out.threshold[t, at] = cuts[cut, out.feature[t, at]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), out.feature[t, node]] > out.threshold[t, node])
        g, h = (np.bincount(node - inner, x, 2**depth) for x in (slope, curve))
        out.leaf[t] = rate * g / (h + hold)
        margin += out.leaf[t, node - inner]
    return out


def _sampled(docs: DataFrame, labels: DataFrame, training: Column, rows: int) -> DataFrame:
    """Texts of labelled training rows, about ``rows`` of each label at most, with a weight that makes up for it."""
    usable = labels.where(training & F.col("quality").isin(0, 1)).groupBy(
        F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").cast("int").alias("quality"))
    shares = {r["quality"]: min(1.0, rows / r["n"]) for r in usable.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    share = F.create_map(*(F.lit(x) for item in (shares or {0: 1.0}).items() for x in item))[F.col("quality")]
    picked = usable.where(F.pmod(F.xxhash64("doc_id", F.lit(12)), F.lit(1_000_000)) < share * 1_000_000)
    return docs.join(F.broadcast(picked.withColumn("weight", 1 / share)), "doc_id")


def score_quality(docs: DataFrame, labels: DataFrame, training: Column, sample_rows: int = 10_000) -> DataFrame:
    """``doc_id`` and ``score``, the chance of label 1, for every text in ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows for which ``training``
    holds are learnt from, about ``sample_rows`` of each label at most.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            rows = statistics(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["quality"], batch["weight"], *map(pa.array, rows.T)],
                                             names=["quality", "weight", *STATISTICS])

    sample = (_sampled(docs, labels, training, sample_rows).select("quality", "weight", "text")
              .mapInArrow(measure, "quality int, weight double, " + ", ".join(f"{s} double" for s in STATISTICS)).toArrow())
    quality, weight = sample["quality"].to_numpy(), sample["weight"].to_numpy()
    if len(set(quality.tolist())) < 2:
        return docs.select("doc_id", F.lit(float(quality.mean()) if len(quality) else 0.5).alias("score"))
    trees = fit_trees(np.column_stack([sample[s] for s in STATISTICS]), quality, weight)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            chance = 1 / (1 + np.exp(-trees.margins(statistics(batch["text"]))))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(chance)], names=["doc_id", "score"])

    return docs.mapInArrow(score, "doc_id long, score double")
