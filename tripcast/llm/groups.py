"""Comparing the members of many groups without listing all their pairs as rows.

Groups of any size are cut into blocks and every pair of blocks becomes one unit
of work, so a group that holds a large share of all rows is spread over many
tasks.  What a unit returns is linear in its members: counts, and edges that
connect what belongs together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.session import ensure_shared_dir


def settled(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there."""
    ensure_shared_dir(df.sparkSession)
    return df.checkpoint()


def shared_buckets(keys: DataFrame) -> DataFrame:
    """Buckets that hold at least two members, as rows ``(bucket, id)``.

    ``keys`` has ``id`` (unique) and ``keys``, an array of distinct bucket keys.
    Buckets with exactly the same members are kept once.
    """
    rows = keys.select("id", F.explode("keys").alias("bucket"))
    sets = rows.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("id").alias("low"), F.max("id").alias("high"),
        F.bit_xor(F.xxhash64("id")).alias("members"))
    chosen = (sets.where("n > 1").groupBy("n", "low", "high", "members")
              .agg(F.min("bucket").alias("bucket")).select("bucket"))
    return rows.join(chosen, "bucket")


def compare_within(members: DataFrame, compare: Callable[..., dict], schema: str,
                   weight: str = "1", block: int = 512) -> DataFrame:
    """Run ``compare`` on every pair of blocks of every group.

    ``members`` has ``bucket``, ``id`` and what ``compare`` needs.  A block holds
    members of about ``block`` total weight.  ``compare(rows, left, right)``
    gets the rows of a unit as an Arrow table and the row positions to hold
    against each other; both are the same array within one block.  It returns
    columns of ``schema``.  Every pair of members meets in exactly one unit.
    """
    members = members.withColumn("weight", F.expr(weight).cast("long"))
    large = (members.groupBy("bucket").agg(F.sum("weight").alias("total"))
             .where(F.col("total") > block)
             .select("bucket", F.ceil(F.col("total") / block).cast("int").alias("blocks")))
    placed = (members.join(large, "bucket", "left")
              .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("lo", F.least("own", "other").cast("int"))
              .withColumn("hi", F.greatest("own", "other").cast("int"))
              .drop("blocks", "other", "weight"))
    fields = pa_schema(members.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, waiting = [], 0
        for unit in _units(batches):
            own, lo = np.asarray(unit["own"]), unit["lo"][0].as_py()
            hi = unit["hi"][0].as_py()
            left = np.flatnonzero(own == lo)
            right = left if lo == hi else np.flatnonzero(own == hi)
            if len(left) == 0 or len(right) == 0 or (lo == hi and len(left) < 2):
                continue
            found = pa.RecordBatch.from_pydict(compare(unit, left, right), schema=fields)
            if found.num_rows:
                out.append(found)
                waiting += found.num_rows
            if waiting > 20_000:
                yield from pa.Table.from_batches(out).combine_chunks().to_batches()
                out, waiting = [], 0
        if out:
            yield from pa.Table.from_batches(out).combine_chunks().to_batches()

    return (placed.repartition("bucket", "lo", "hi")
            .sortWithinPartitions("bucket", "lo", "hi").mapInArrow(run, schema))


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Runs of rows with equal ``bucket, lo, hi`` in a sorted partition."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([np.asarray(batch[c], dtype=np.int64) for c in ("bucket", "lo", "hi")])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        edges = [0, *cuts.tolist(), batch.num_rows]
        if held and tuple(keys[:, 0]) != last:
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
        for i, j in zip(edges, edges[1:]):
            held.append(batch.slice(i, j - i))
            if j < batch.num_rows:
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
        last = tuple(keys[:, -1])
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def pa_schema(spark, schema: str) -> pa.Schema:
    """The Arrow form of a Spark schema of simple columns."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
             "boolean": pa.bool_(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in
                      (part.strip().split(" ", 1) for part in schema.split(","))])


def spanning_edges(linked: np.ndarray, left: np.ndarray, right: np.ndarray,
                   ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect what a boolean matrix links, at most one per member.

    ``linked[i, j]`` says whether rows ``left[i]`` and ``right[j]`` are linked.
    Each edge leads from a row's id to the smallest id that it reaches here.
    """
    used, where = np.unique(np.concatenate([left, right]), return_inverse=True)
    i, j = np.nonzero(linked)
    a, b = where[:len(left)][i], where[len(left):][j]
    order = np.argsort(ids[used], kind="stable")
    rank = np.empty(len(used), dtype=np.int64)
    rank[order] = np.arange(len(used))
    label = rank.copy()
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = np.minimum(label, label[order[label]])  # follow the smaller label's own label
        if np.array_equal(before, label):
            break
    moved = label != rank
    return ids[used][moved], ids[used][order[label[moved]]]


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id that each node of ``edges(a, b)`` reaches, as ``(id, root)``.

    Only nodes with an edge to another node appear.  Alternates two steps until
    nothing changes: each node links its larger neighbours to the smallest node
    it knows, then its smaller neighbours.  Both are a grouped minimum and a
    join, so a node with very many edges isn't gathered in one place.
    """
    def directed(df: DataFrame) -> DataFrame:
        return (df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .where("a <> b").distinct())

    def mark(df: DataFrame):
        return df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()

    now = settled(directed(edges))
    seen = mark(now)
    while seen[0]:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = directed(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = settled(directed(small.unionByName(low.select("a", F.col("m").alias("b")))))
        last, seen = seen, mark(now)
        if last == seen:
            break
    return now.select(F.col("a").alias("id"), F.col("b").alias("root"))
