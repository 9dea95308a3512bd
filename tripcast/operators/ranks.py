"""Exact order statistics (quantiles, hinges) without gathering a group.

Spark's exact ``percentile`` merges every distinct value of a group in one
task, which does not hold for a billion distinct coordinates.
``order_statistics`` narrows every wanted rank by histogram refinement instead:
one aggregation gives each group's count, minimum and maximum; then each round
scans the values once, keeps those inside each wanted rank's current bracket (a
broadcast table of brackets, one row per wanted rank), and counts them in
equal-width buckets with their minimum and maximum.  The bucket holding the rank
becomes the next, much narrower bracket, and the exact count below it is carried
along.  A bracket is resolved when its minimum equals its maximum.

Each round shuffles at most ``buckets`` rows per wanted rank and partition
(map-side combined), never the data itself, and a value repeated a billion times
is one bucket.  A bracket's ends always fall into different buckets, so every
round narrows it, and by a factor of ``buckets``: real data take a few rounds.

Only bounded tables reach the driver: group statistics and bucket counts.
``approx_quantiles`` is the one-pass alternative with a stated rank error.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# position(n) -> 1-based fractional position in the sorted values.
PositionRule = Callable[[int], float]


def type7(p: float) -> PositionRule:
    """Linear interpolation between order statistics at 1 + (n - 1) p."""
    return lambda n: 1.0 + (n - 1) * p


def tukey_lower_hinge(n: int) -> float:
    """Position of the lower Tukey hinge among n sorted values."""
    return math.floor((n + 3) / 2) / 2.0


def tukey_upper_hinge(n: int) -> float:
    """Position of the upper Tukey hinge among n sorted values."""
    return n + 1 - tukey_lower_hinge(n)


def order_statistics(df: DataFrame, keys: Sequence[str], value: str,
                     positions: dict[str, PositionRule], buckets: int = 1024) -> DataFrame:
    """Interpolated order statistics of ``value`` per group of ``keys``.

    ``positions`` maps an output column to a rule giving a 1-based fractional
    position from the group's non-null count n; the result is
    x[floor(pos)] + frac(pos) * (x[ceil(pos)] - x[floor(pos)]).  Returns one
    row per group having values: the keys, ``n`` and one double per position.
    Nulls and NaN are left out; empty groups give no row.  Infinite values count
    as the smallest and largest.  Groups are expected to be few (columns, models,
    vendors): their statistics meet on the driver.
    """
    spark = df.sparkSession
    keys = list(keys)
    gcols = keys or ["_group"]
    base = df.select(*keys, F.col(value).cast("double").alias("_x"))
    if not keys:
        base = base.withColumn("_group", F.lit(0))
    base = base.where(F.col("_x").isNotNull() & ~F.isnan("_x"))
    finite = F.when(F.abs("_x") < math.inf, F.col("_x"))
    stats = base.groupBy(*gcols).agg(
        F.count(F.lit(1)).alias("n"), F.min(finite).alias("lo"), F.max(finite).alias("hi"),
        F.count_if(F.col("_x") == -math.inf).alias("lowest"), F.count(finite).alias("finite")).collect()

    # One target per distinct wanted rank of each group.
    targets: dict[int, dict] = {}
    values: dict[int, float] = {}
    plan = []
    for row in stats:
        g = tuple(row[k] for k in gcols)
        n = int(row["n"])
        rank_ids: dict[int, int] = {}
        for name, rule in positions.items():
            pos = min(max(rule(n), 1.0), float(n))
            lo, hi = math.floor(pos), math.ceil(pos)
            for r in (lo, hi):
                if r not in rank_ids:
                    t_id = rank_ids[r] = len(targets)
                    targets[t_id] = {"g": g, "rank": r, "lo": row["lo"], "hi": row["hi"], "below": row["lowest"]}
                    if r <= row["lowest"]:
                        values[t_id] = -math.inf
                    elif r > row["lowest"] + row["finite"]:
                        values[t_id] = math.inf
                    elif row["lo"] == row["hi"]:
                        values[t_id] = row["lo"]
            plan.append((g, n, name, rank_ids[lo], rank_ids[hi], pos - lo))

    key_fields = [T.StructField(k, base.schema[k].dataType, True) for k in gcols]
    bracket_schema = T.StructType(key_fields + [
        T.StructField("_tid", T.IntegerType(), False), T.StructField("_lo", T.DoubleType(), False),
        T.StructField("_hi", T.DoubleType(), False)])

    def brackets_of(ids):
        # Brackets of one group are identical or disjoint (they come from the
        # same bucket grid), so counting per distinct bracket sends each value
        # to at most one bracket.
        ids_by_bracket: dict[tuple, list[int]] = {}
        for i in ids:
            ids_by_bracket.setdefault((targets[i]["g"], targets[i]["lo"], targets[i]["hi"]), []).append(i)
        return list(ids_by_bracket.items())

    def in_brackets(brackets):
        rows = [(*g, b, lo, hi) for b, ((g, lo, hi), _) in enumerate(brackets)]
        table = spark.createDataFrame(rows, bracket_schema)
        # One row per distinct bracket: small by construction.
        same = [base[c].eqNullSafe(table[c]) for c in gcols]
        joined = base.join(F.broadcast(table), same).select(base["_x"], "_tid", "_lo", "_hi")
        return joined.where((F.col("_x") >= F.col("_lo")) & (F.col("_x") <= F.col("_hi")))

    while active := [i for i in targets if i not in values]:
        brackets = brackets_of(active)
        # Quarters keep the difference of two huge numbers finite; tiny ones would lose digits.
        scale = F.when(F.greatest(F.abs("_lo"), F.abs("_hi")) > 1e300, 0.25).otherwise(1.0)
        part = (F.col("_x") * scale - F.col("_lo") * scale) / (F.col("_hi") * scale - F.col("_lo") * scale)
        bucket = F.least(F.floor(part * buckets), F.lit(buckets - 1)).cast("int")
        counts = (in_brackets(brackets).groupBy("_tid", bucket.alias("_b"))
                  .agg(F.count(F.lit(1)).alias("c"), F.min("_x").alias("mn"), F.max("_x").alias("mx"))
                  .collect())
        by_bracket: dict[int, list] = {}
        for r in counts:
            by_bracket.setdefault(r["_tid"], []).append((r["_b"], r["c"], r["mn"], r["mx"]))
        for b, (_, ids) in enumerate(brackets):
            hist = sorted(by_bracket.get(b, []))
            for t_id in ids:
                t = targets[t_id]
                need = t["rank"] - t["below"]
                seen = 0
                for _, c, mn, mx in hist:
                    if seen + c >= need:
                        t.update(below=t["below"] + seen, lo=mn, hi=mx)
                        if mn == mx:
                            values[t_id] = mn
                        break
                    seen += c
                else:
                    raise RuntimeError(f"the values of {value} changed between two scans")

    out_rows: dict[tuple, dict] = {}
    for g, n, name, lo_id, hi_id, frac in plan:
        x_lo, x_hi = values[lo_id], values[hi_id]
        out_rows.setdefault(g, {"n": n})[name] = x_lo if x_lo == x_hi or not frac else x_lo + frac * (x_hi - x_lo)
    schema = T.StructType(
        [T.StructField(k, base.schema[k].dataType, True) for k in keys]
        + [T.StructField("n", T.LongType(), False)]
        + [T.StructField(name, T.DoubleType(), True) for name in positions])
    result = [(*(g if keys else ()), v["n"], *[float(v[name]) for name in positions])
              for g, v in out_rows.items()]
    return spark.createDataFrame(result, schema)


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                     probs: dict[str, float], accuracy: int = 1000) -> DataFrame:
    """One-pass approximate quantiles per group, with ``count`` of values.

    Each returned quantile is an input value whose rank is within n / accuracy
    of p * n (Greenwald-Khanna sketches merged across partitions).
    """
    names = list(probs)
    q = F.percentile_approx(F.col(value), [probs[k] for k in names], accuracy)
    agg = df.groupBy(*keys).agg(F.count(value).alias("n"), q.alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(k) for i, k in enumerate(names)])
