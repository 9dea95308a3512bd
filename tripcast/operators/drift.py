"""How far the columns of one table are distributed differently in others."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast.session import ensure_shared_dir

DRIFT_COLUMNS = ["other_set", "feature", "n_full", "n_other", "nulls_full", "nulls_other", "mean_full", "mean_other", "distance"]


def feature_drift(full: DataFrame, others: Mapping[str, DataFrame], features: Sequence[str]) -> DataFrame:
    """Compare ``full`` with each of ``others``, on every feature that the other one has.

    ``distance`` is the largest difference between the two shares of values that are at
    most v, over all v: 0 for equal distributions, 1 for values that don't overlap, null
    if a side has none.  It is exact.  Rows are counted per distinct value first; these
    are dealt out in ranges, and a range starts from the totals of the ranges before it,
    so no task has to see a whole column.  Nulls are counted apart.
    """
    sides = [full, *others.values()]
    sizes, nulls, sums = ([f"{kind}{i}" for i in range(len(sides))] for kind in ("n", "nulls", "sum"))
    values = reduce(DataFrame.unionByName, (
        side.select(F.lit(i).alias("side"), F.inline(F.array(*(
            F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features if f in side.columns))))
        for i, side in enumerate(sides)))
    known, here = F.col("value").isNotNull(), [F.col("side") == i for i in range(len(sides))]
    counts = (values.groupBy("feature", "value")
              .agg(*(F.count_if(h & known).alias(n) for h, n in zip(here, sizes)),
                   *(F.count_if(h & ~known).alias(n) for h, n in zip(here, nulls)))
              .repartitionByRange("feature", "value").withColumn("range", F.spark_partition_id()))
    ensure_shared_dir(full.sparkSession)
    counts = counts.checkpoint()        # ranges are drawn from a sample, so they must not be drawn twice

    whole = Window.partitionBy("feature")
    ranges = counts.groupBy("feature", "range").agg(*(F.sum(n).alias(n) for n in sizes)).select(
        "feature", "range", *((F.sum(n).over(whole.orderBy("range")) - F.col(n)).alias(f"before_{n}") for n in sizes),
        *(F.nullif(F.sum(n).over(whole), F.lit(0)).alias(f"all_{n}") for n in sizes))
    within = Window.partitionBy("feature", "range").orderBy("value")
    shares = (counts.withColumns({f"upto_{n}": F.sum(n).over(within) for n in sizes}).join(ranges, ["feature", "range"])
              .withColumns({f"share_{n}": (F.col(f"upto_{n}") + F.col(f"before_{n}")) / F.col(f"all_{n}") for n in sizes}))
    found = shares.groupBy("feature").agg(
        *(F.sum(n).alias(n) for n in (*sizes, *nulls)),
        *(F.sum(F.col("value") * F.col(n)).alias(s) for n, s in zip(sizes, sums)),
        *(F.max(F.abs(F.col("share_n0") - F.col(f"share_{n}"))).alias(f"distance_{n}") for n in sizes[1:]))

    def compared(i: int, name: str) -> Column:
        mean = [F.col(sums[j]) / F.nullif(F.col(sizes[j]), F.lit(0)) for j in (0, i)]
        cells = [F.lit(name), F.col("feature"), F.col("n0"), F.col(sizes[i]), F.col("nulls0"), F.col(nulls[i]), *mean, F.col(f"distance_n{i}")]
        return F.struct(*(c.alias(n) for c, n in zip(cells, DRIFT_COLUMNS)))

    rows = found.select(F.inline(F.array(*(compared(i, name) for i, name in enumerate(others, 1)))))
    wanted = [(name, f) for name, other in others.items() for f in features if f in other.columns]
    return (full.sparkSession.createDataFrame(wanted, "other_set string, feature string")
            .join(rows, ["other_set", "feature"], "left").fillna(0, DRIFT_COLUMNS[2:6]).select(*DRIFT_COLUMNS))
