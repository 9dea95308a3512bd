"""Near-duplicate vectors by cosine, found through learnt binary codes.

Iterative quantisation learns rotations that turn vectors into balanced binary
codes, after the mean direction is taken away, which embeddings often share.  Substrings of the codes index the vectors in many Hamming tables; the
vectors that meet in a table are held against each other with the original
numbers, in double precision.

Edge cases: a vector that is null, zero, or holds a null or non-finite number
links with nothing, and neither do vectors of different length.  Equal vectors
are compared once and counted as often as they occur.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.groups import compare_within, connected_components, settled, shared_buckets, spanning_edges
from tripcast.llm.word_arrays import mix


def learn_rotation(sample: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """A matrix whose signs of ``x @ matrix`` are balanced codes (dimensions x bits).

    Principal axes first; then the rotation and the codes are fitted to each
    other in turn, starting from a random rotation.
    """
    _, axes = np.linalg.eigh(np.cov(sample, rowvar=False) + 1e-12 * np.eye(sample.shape[1]))
    spread = sample @ axes
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(sample.shape[1],) * 2))
    for _ in range(rounds):
        codes = np.where(spread @ rotation >= 0, 1.0, -1.0)
        u, _, v = np.linalg.svd(codes.T @ spread)
        rotation = (u @ v).T
    return axes @ rotation


def table_plan(n: int, bits: int, agreement: float, recall: float) -> tuple[int, int]:
    """Bits per Hamming table and number of tables for ``n`` vectors.

    Keys grow with the logarithm of ``n``, so that chance meetings per vector stay
    constant; tables are added until two vectors meet with ``recall`` that have
    each bit in common with a chance of ``agreement``.
    """
    width = min(bits, max(8, math.ceil(math.log2(max(n, 2)))))
    return width, max(1, math.ceil(math.log(1 - recall) / math.log1p(-min(agreement, 1 - 1e-9) ** width)))


def bit_agreement(units: np.ndarray, centre: np.ndarray, threshold: float) -> float:
    """How likely a vector and one at the threshold have a bit in common, once centred.

    Each vector gets such a partner in a random direction, and the angle between the
    two is measured as seen from ``centre``.  Nine in ten vectors agree more often.
    """
    aside = np.random.default_rng(0).normal(size=units.shape)
    aside -= (aside * units).sum(axis=1, keepdims=True) * units
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    a, b = units - centre, threshold * units + math.sqrt(max(0.0, 1 - threshold ** 2)) * aside - centre
    cosine = (a * b).sum(axis=1) / np.maximum(np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1), 1e-12)
    return float(np.quantile(1 - np.arccos(np.clip(cosine, 0, 1)) / np.pi, 0.1))


@dataclass(frozen=True)
class HammingTables:
    """Turns vectors into one bucket key per table."""

    centre: np.ndarray
    rotations: list[np.ndarray]
    width: int
    count: int

    @classmethod
    def fit(cls, sample: np.ndarray, n: int, threshold: float, recall: float) -> HammingTables:
        """Tables for ``n`` vectors like those of ``sample``."""
        units = _units(sample)
        centre, bits = units.mean(axis=0), units.shape[1]
        width, count = table_plan(n, bits, bit_agreement(units, centre, threshold), recall)
        rotations = [learn_rotation(units - centre, seed) if len(units) > 1 else np.eye(bits)
                     for seed in range(math.ceil(count / (bits // width)))]
        return cls(centre, rotations, width, count)

    def keys(self, x: np.ndarray) -> np.ndarray:
        """Bucket keys (vectors x tables)."""
        x = _units(x) - self.centre
        weights = np.uint64(1) << np.arange(self.width, dtype=np.uint64)
        out = []
        for rotation in self.rotations:
            bits = (x @ rotation >= -1e-9).astype(np.uint64)   # rounding doesn't part vectors at the centre
            for low in range(0, bits.shape[1] - self.width + 1, self.width):
                out.append(mix(bits[:, low:low + self.width] @ weights * np.uint64(65_536) + np.uint64(len(out))))
        return np.stack(out[:self.count], axis=1)


def _units(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps the squares of huge and tiny numbers finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


def linked_vectors(vectors: DataFrame, threshold: float = 0.95, recall: float = 0.995,
                   sample_rows: int = 10_000) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold``.

    ``vectors`` needs ``vec_id`` (long) and ``embedding`` (array of numbers).
    The rotations are fitted on at most ``sample_rows`` vectors; all are indexed.
    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable) and ``kept``.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                             F.col("embedding").cast("array<double>").alias("v"))
    usable = vectors.where("""v IS NOT NULL AND size(v) > 0 AND exists(v, x -> x <> 0)
        AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))""")
    classes = settled(usable.groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    by_length = {r["d"]: r["n"] for r in classes.groupBy(F.size("v").alias("d")).agg(F.count("*").alias("n")).collect()}
    edges = None
    for length, n in sorted(by_length.items()):
        same = classes.where(F.size("v") == length)
        found = _edges(same, length, n, threshold, recall, sample_rows)
        edges = found if edges is None else edges.unionByName(found)
    if edges is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                              F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    roots = connected_components(edges)
    roots = settled(roots.unionByName(roots.select(F.col("root").alias("id"), "root").distinct()))
    members = classes.join(roots.withColumnRenamed("root", "bucket"), "id")
    links = (compare_within(members, _count_links(threshold), "id long, links long")
             .groupBy("id").agg(F.sum("links").alias("links")))
    per_class = (classes.join(links, "id", "left").join(roots, "id", "left")
                 .select("v", "id", "copies", "links", "root"))
    known = usable.join(per_class, "v").select(
        "vec_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("root", "id").alias("component_id"))
    return (vectors.select("vec_id").join(known, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _edges(classes: DataFrame, length: int, n: int, threshold: float, recall: float,
           sample_rows: int) -> DataFrame:
    """Edges between linked vectors of one length, enough to connect them."""
    sample = np.array([r[0] for r in classes.select("v").limit(sample_rows).collect()], dtype=np.float64)
    tables = HammingTables.fit(sample, n, threshold, recall)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            flat = pa.array(tables.keys(_matrix(batch["v"])).view(np.int64).ravel())
            offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * tables.count)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.ListArray.from_arrays(offsets, flat)],
                                             names=["id", "keys"])

    met = shared_buckets(classes.select("id", "v").mapInArrow(keys, "id long, keys array<long>"))

    def connect(unit: pa.Table, left: np.ndarray, right: np.ndarray) -> dict:
        a, b = spanning_edges(_linked(unit, left, right, threshold), left, right, np.asarray(unit["id"]))
        return {"a": a, "b": b}

    return compare_within(met.join(classes.select("id", "v"), "id"), connect, "a long, b long")


def _linked(unit: pa.Table, left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    x = _units(_matrix(unit["v"]))
    linked = x[left] @ x[right].T >= threshold
    if left is right:
        np.fill_diagonal(linked, False)
    return linked


def _count_links(threshold: float):
    def compare(unit: pa.Table, left: np.ndarray, right: np.ndarray) -> dict:
        ids, copies = np.asarray(unit["id"]), np.asarray(unit["copies"])
        linked = _linked(unit, left, right, threshold)
        links = np.zeros(len(ids), dtype=np.int64)
        links[left] += linked @ copies[right]
        if left is not right:
            links[right] += copies[left] @ linked
        return {"id": ids[links > 0], "links": links[links > 0]}
    return compare
