"""Near-duplicate texts by the Jaccard similarity of their word shingles.

Texts with equal shingle sets form a class, and only one text per class is
compared.  MinHash bands propose pairs; their MinHash values are then compared
step by step, and a pair is dropped as soon as the posterior probability that
its similarity reaches the threshold falls below a tolerance.  The pairs left
are verified exactly on their shingle sets.

Edge cases: a null or empty text, or one without any letter or digit, has no
shingles and links with nothing.  A text of fewer words than a shingle has one
shingle, all its words.  Rows that share an id count as one document each time
they appear in the result, so ids should be unique.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.groups import compare_within, connected_components, settled, shared_buckets, spanning_edges
from tripcast.llm.word_arrays import ALPHANUMERIC, mix, small_batches, split_words, windows

VALUES = 125          # MinHash values per text
BAND = 5              # values in a band; 25 bands miss a pair of similarity 0.8 once in 20,000
STEP = 25             # values compared between two looks at the posterior

_SEEDS = np.random.default_rng(11)
_FLIP = _SEEDS.integers(0, 2**32, VALUES, dtype=np.uint32)
_SCALE = _SEEDS.integers(0, 2**31, VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and where each text's begin."""
    words = split_words(texts, ALPHANUMERIC)
    hashes, first = windows(words.hashes(), words.first, width)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    order = np.lexsort((hashes, text)) if len(texts) > 1 else np.argsort(hashes)
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _min_hashes(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash values (texts x VALUES); every text must have a shingle."""
    out = np.empty((len(first) - 1, VALUES), dtype=np.uint32)
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(VALUES):
        out[:, k] = np.minimum.reduceat((low ^ _FLIP[k]) * _SCALE[k], first[:-1])
    return out


def _fingerprints(width: int):
    """Per text: number of shingles, 128-bit digest of the set, MinHash values."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 2 << 20):
            sets, first = shingle_sets(batch["text"], width)
            sizes = np.diff(first)
            some = sizes > 0
            values = np.zeros((len(sizes), VALUES), dtype=np.uint32)
            digests = np.zeros((2, len(sizes)), dtype=np.uint64)
            if some.any():
                starts = np.append(first[:-1][some], len(sets))
                values[some] = _min_hashes(sets, starts)
                digests[0, some] = np.add.reduceat(mix(sets), starts[:-1])
                digests[1, some] = np.add.reduceat(mix(sets ^ np.uint64(0x5851F42D4C957F2D)), starts[:-1])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests[0].view(np.int64)),
                 pa.array(digests[1].view(np.int64)),
                 pa.array([row.tobytes() for row in values], pa.binary())],
                names=["doc_id", "shingles", "digest_a", "digest_b", "values"])
    return run


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        values = _matrix(batch["values"])
        keys = np.empty((len(values), VALUES // BAND), dtype=np.uint64)
        for b in range(keys.shape[1]):
            key = np.full(len(values), b + 1, dtype=np.uint64)
            for k in range(b * BAND, (b + 1) * BAND):
                key = mix(key ^ values[:, k])
            keys[:, b] = key
        flat = pa.array(keys.view(np.int64).ravel())
        offsets = pa.array(np.arange(len(values) + 1, dtype=np.int32) * keys.shape[1])
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.ListArray.from_arrays(offsets, flat)], names=["id", "keys"])


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint32).reshape(len(column), VALUES)


@cache
def least_matches(threshold: float, tolerance: float) -> list[tuple[int, int]]:
    """After each step of values compared, the fewest matches that keep a pair.

    With a uniform prior, ``m`` matches among ``n`` values give the similarity a
    Beta(m + 1, n - m + 1) posterior, whose mass above the threshold equals the
    chance of at most ``m`` successes in ``n + 1`` trials at the threshold.
    """
    steps = []
    for n in range(STEP, VALUES + 1, STEP):
        above, m = 0.0, -1
        while above < tolerance:
            m += 1
            above += math.comb(n + 1, m) * threshold**m * (1 - threshold)**(n + 1 - m)
        steps.append((n, m))
    return steps


def _plausible(threshold: float, tolerance: float):
    """Connects the members of a bucket whose pairs survive the posterior test."""
    steps = least_matches(threshold, tolerance)

    def compare(unit: pa.Table, left: np.ndarray, right: np.ndarray) -> dict:
        values, ids = _matrix(unit["values"]), np.asarray(unit["id"])
        i, j = np.nonzero(ids[left][:, None] != ids[right][None, :])
        if left is right:
            i, j = i[i < j], j[i < j]
        matches, done = np.zeros(len(i), dtype=np.int64), 0
        for n, least in steps:
            for k in range(done, n):
                column = values[:, k]
                matches += column[left][i] == column[right][j]
            keep = matches >= least
            i, j, matches, done = i[keep], j[keep], matches[keep], n
        linked = np.zeros((len(left), len(right)), dtype=bool)
        linked[i, j] = True
        a, b = spanning_edges(linked, left, right, ids)
        return {"a": a, "b": b}
    return compare


def _verified(threshold: float):
    """Exact similarities within a unit: links per member, and edges that connect them."""
    def compare(unit: pa.Table, left: np.ndarray, right: np.ndarray) -> dict:
        ids, copies = np.asarray(unit["id"]), np.asarray(unit["copies"])
        sets = [np.frombuffer(s, dtype=np.uint64) for s in unit["shingle_set"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        common = _overlaps(sets, left, right)
        union = sizes[left][:, None] + sizes[right][None, :] - common
        linked = common >= threshold * union - 1e-9
        if left is right:
            np.fill_diagonal(linked, False)
        links = np.zeros(len(ids), dtype=np.int64)
        links[left] += linked @ copies[right]
        if left is not right:
            links[right] += copies[left] @ linked
        a, b = spanning_edges(linked, left, right, ids)
        counted = links > 0
        return {"id": np.concatenate([ids[counted], a]),
                "links": np.concatenate([links[counted], np.zeros(len(a), np.int64)]),
                "to": np.concatenate([ids[counted], b])}
    return compare


def _overlaps(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of the left with the right sets."""
    if len(left) * len(right) <= 4:
        return np.array([[len(np.intersect1d(sets[i], sets[j], assume_unique=True)) for j in right]
                         for i in left])
    every = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, seen = np.unique(every, return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    column, owner = column[shared], owner[shared]
    _, column = np.unique(column, return_inverse=True)
    total = np.zeros((len(left), len(right)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    width = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        part = np.zeros((len(sets), width), dtype=np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        total += part[left] @ part[right].T
    return total.astype(np.int64)


def near_duplicates(docs: DataFrame, threshold: float = 0.8, width: int = 5,
                    tolerance: float = 1e-4) -> DataFrame:
    """Link texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    ``docs`` needs ``doc_id`` (long) and ``text``.  Returns one row per document:
    ``doc_id``; ``class_id``, the smallest id with the same shingle set;
    ``n_links``, how many other documents are similar enough; ``group_id``, the
    smallest id reachable over links; ``kept``, true for the one document that
    represents its group.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = settled(docs.mapInArrow(
        _fingerprints(width),
        "doc_id long, shingles long, digest_a long, digest_b long, values binary"))
    classes = settled(prints.where("shingles > 0").groupBy("digest_a", "digest_b").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("values").alias("values")))

    bands = classes.select("id", "values").mapInArrow(_band_keys, "id long, keys array<long>")
    met = shared_buckets(bands).join(classes.select("id", "values"), "id")
    plausible = compare_within(met, _plausible(threshold, tolerance), "a long, b long")
    groups = connected_components(plausible)
    groups = groups.unionByName(groups.select(F.col("root").alias("id"), "root").distinct())

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 2 << 20):
            values, first = shingle_sets(batch["text"], width)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["bucket"], batch["copies"], pa.array(np.diff(first), pa.int64()),
                 pa.array([values[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())],
                names=["id", "bucket", "copies", "size", "shingle_set"])

    members = (docs.withColumnRenamed("doc_id", "id").join(groups.withColumnRenamed("root", "bucket"), "id")
               .join(classes.select("id", "copies"), "id").select("id", "bucket", "copies", "text")
               .mapInArrow(sets, "id long, bucket long, copies long, size long, shingle_set binary"))
    found = settled(compare_within(members, _verified(threshold), "id long, links long, to long",
                                   weight="size", block=500_000))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(found.where("id <> to").select(F.col("id").alias("a"), F.col("to").alias("b")))

    per_class = (classes.select("digest_a", "digest_b", "copies", F.col("id").alias("class_id"))
                 .join(links.withColumnRenamed("id", "class_id"), "class_id", "left")
                 .join(roots.withColumnRenamed("id", "class_id"), "class_id", "left"))
    return (prints.select("doc_id", "digest_a", "digest_b", "shingles").join(
                per_class, ["digest_a", "digest_b"], "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                    F.coalesce("root", "class_id", "doc_id").alias("group_id"))
            .withColumn("kept", F.col("doc_id") == F.col("group_id")))
