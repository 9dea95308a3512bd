"""Trips in space and time: how many are under way at once, and where pickups crowd."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def peak_overlap(intervals: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Per key, the largest number of intervals that overlap, since when and for how long.

    An interval holds its start and not its end; those without a length hold nothing and
    are left out.  Starts and ends are added up per moment first.  Their running sum is
    taken within each day, on top of what is open when the day begins, so a busy key's
    moments are spread over many tasks.  Returns ``intervals``, ``peak``, ``peak_start``,
    ``peak_seconds`` (with that many open) and ``busy_seconds`` (with any open).
    """
    edges = F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("change")), F.struct(F.col(end).alias("at"), F.lit(-1).alias("change")))
    moments = (intervals.where(F.col(end) > F.col(start)).select(F.col(key).alias("key"), F.inline(edges))
               .groupBy("key", "at").agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("begun"))
               .withColumn("day", F.to_date("at")))
    days = moments.groupBy("key", "day").agg(F.sum("change").alias("change"), F.min("at").alias("first"))
    in_order = Window.partitionBy("key").orderBy("day")
    days = days.select(F.col("key").alias("of"), F.col("day").alias("on"), (F.sum("change").over(in_order) - F.col("change")).alias("open"),
                       F.lead("first").over(in_order).alias("next_day"))
    within = Window.partitionBy("key", "day").orderBy("at")
    seconds = F.unix_seconds(F.col("until").cast("timestamp")) - F.unix_seconds(F.col("at").cast("timestamp"))
    levels = (moments.withColumns({"so_far": F.sum("change").over(within), "next": F.lead("at").over(within)})
              .join(days, F.col("key").eqNullSafe(F.col("of")) & (F.col("day") == F.col("on")))
              .withColumns({"level": F.col("so_far") + F.col("open"), "until": F.coalesce("next", "next_day")})
              .groupBy("key", "level").agg(F.min("at").alias("since"), F.coalesce(F.sum(seconds), F.lit(0)).alias("seconds"), F.sum("begun").alias("begun")))
    return levels.groupBy(F.col("key").alias(key)).agg(
        F.sum("begun").alias("intervals"), F.max("level").alias("peak"), F.max_by("since", "level").alias("peak_start"),
        F.max_by("seconds", "level").alias("peak_seconds"), F.coalesce(F.sum(F.when(F.col("level") > 0, F.col("seconds"))), F.lit(0)).alias("busy_seconds"))


def touching_cells(cells: Iterable[tuple[int, int]]) -> dict[tuple[int, int], tuple[int, int]]:
    """For each cell of a grid, the first cell (by x, then y) of the patch it belongs to.

    Cells that share a side or a corner are in one patch.
    """
    left, first = set(cells), {}
    for start in sorted(left):
        reached = [start] if start in left else []
        left.discard(start)
        for x, y in reached:                 # grows while it is read
            first[x, y] = start
            near = {(x + i, y + j) for i in (-1, 0, 1) for j in (-1, 0, 1)} & left
            left -= near
            reached += near
    return first


def hot_spots(points: DataFrame, x: str, y: str, per_degree: int = 200, least_share: float = 0.001) -> DataFrame:
    """Patches of touching grid cells that each hold at least ``least_share`` of all points.

    No more than ``1 / least_share`` cells can be that dense, so finding out which of
    them touch takes no cluster.  Returns per patch ``x_cell`` and ``y_cell`` of its first
    cell, ``cells``, ``points``, ``most`` (points in its fullest cell) and the points'
    mean ``x`` and ``y``.  Points without a coordinate count in no cell and not in the whole.
    """
    spark = points.sparkSession
    placed = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(
        F.floor(F.col(x) * per_degree).cast("int").alias("i"), F.floor(F.col(y) * per_degree).cast("int").alias("j")).agg(
        F.count("*").alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"))
    placed = placed.persist()
    try:
        total = placed.agg(F.sum("n")).first()[0] or 0
        dense = placed.where(F.col("n") / total >= least_share).collect() if total else []
    finally:
        placed.unpersist()
    first = touching_cells((r["i"], r["j"]) for r in dense)
    rows = [(*first[r["i"], r["j"]], r["n"], r["sx"], r["sy"]) for r in dense]
    return (spark.createDataFrame(rows, "x_cell int, y_cell int, n long, sx double, sy double").groupBy("x_cell", "y_cell")
            .agg(F.count("*").alias("cells"), F.sum("n").alias("points"), F.max("n").alias("most"),
                 (F.sum("sx") / F.sum("n")).alias("mean_x"), (F.sum("sy") / F.sum("n")).alias("mean_y")))
