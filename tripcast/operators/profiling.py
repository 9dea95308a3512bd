"""Whole-table profiles: numeric summaries, level tables, histograms,
box-plot statistics and Welch's two-sample test.

These were single-machine notebook steps over a 0.05% sample; here they run
over whole tables as DataFrame plans.  Wide inputs are unpivoted to
``(column_name, value)`` rows so one aggregation handles every column, and
per-group statistics travel back to the rows as small broadcast tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions.student_t import critical_value_95_udf, two_sided_p_udf
from tripcast.operators import ranks
from tripcast.session import ensure_shared_dir

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
SUMMARY_COLUMNS = ["column_name", "min", "q1", "median", "mean", "q3", "max", "nulls"]


def unpivot(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (),
            name: str = "column_name", value: str = "value") -> DataFrame:
    """Wide to long: one row per (input row, column), values as double."""
    structs = [F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in columns]
    return df.select(*keep, F.inline(F.array(*structs)))


def _exact_parts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """min, mean, max and null count of every column from one narrow aggregation."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"{c}__min"), F.avg(x).alias(f"{c}__mean"),
                 F.max(x).alias(f"{c}__max"), F.count_if(F.col(c).isNull()).alias(f"{c}__nulls")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__min").alias("min"),
                     F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__max").alias("max"),
                     F.col(f"{c}__nulls").cast("bigint").alias("nulls")) for c in columns]
    return wide.select(F.inline(F.array(*rows)))


def summary_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: min, exact interpolated quartiles, mean, max, null count.

    Quartiles interpolate at position 1 + (n - 1) p, as R's default.  All
    statistics are null for a column without values.
    """
    parts = _exact_parts(df, columns)
    quart = ranks.order_statistics(unpivot(df, columns), ["column_name"], "value",
                                   {k: ranks.type7(p) for k, p in QUARTILES.items()})
    out = parts.join(F.broadcast(quart.drop("n")), "column_name", "left")
    return out.select(*SUMMARY_COLUMNS)


def summary_numeric_approx(df: DataFrame, columns: Sequence[str], accuracy: int = 1000) -> DataFrame:
    """As ``summary_numeric`` but quartiles from one-pass sketches.

    Each quartile is an input value whose rank is within n / accuracy of the
    exact one; min, max, mean and null counts stay exact.
    """
    parts = _exact_parts(df, columns)
    quart = ranks.approx_quantiles(unpivot(df, columns).where(F.col("value").isNotNull()),
                                   ["column_name"], "value", QUARTILES, accuracy)
    out = parts.join(F.broadcast(quart.drop("n")), "column_name", "left")
    return out.select(*SUMMARY_COLUMNS)


def level_counts(df: DataFrame, factors: dict[str, Column]) -> DataFrame:
    """Rows per (factor, level) for several categorical columns at once.

    Returns factor, raw (the level as found; null counts the missing rows)
    and n.  The partial counts combine map-side, so a level holding most rows
    still shuffles one row per task, and the result has one row per level.
    """
    structs = [F.struct(F.lit(name).alias("factor"), col.alias("raw")) for name, col in factors.items()]
    long = df.select(F.inline(F.array(*structs)))
    return long.groupBy("factor", "raw").agg(F.count(F.lit(1)).alias("n"))


def top_levels(counts: DataFrame, factors: Sequence[str], max_shown: int = 7,
               numeric: bool = True) -> DataFrame:
    """Level table in R's summary style.

    With at most ``max_shown`` distinct non-null levels all are listed;
    otherwise the ``max_shown - 1`` most frequent (ties: smaller level first)
    plus '(Other)' for the rest.  Nulls add a row "NA's".  Ranks follow
    frequency, with '(Other)' and then "NA's" last.

    Each factor's top levels come from ``orderBy(...).limit(k)``, which Spark
    runs as a per-partition top-k whose k-row partial results are merged, so
    a factor with very many distinct levels is never gathered in one task.
    The counts are checkpointed, because every factor and total reads them.
    """
    ensure_shared_dir(counts.sparkSession)
    counts = counts.checkpoint()
    order_key = F.col("raw").cast("double") if numeric else F.col("raw")
    present = counts.where(F.col("raw").isNotNull())
    stats = counts.groupBy("factor").agg(
        F.count_if(F.col("raw").isNotNull()).alias("levels"),
        F.sum(F.when(F.col("raw").isNotNull(), F.col("n"))).alias("total"),
        F.sum(F.when(F.col("raw").isNull(), F.col("n"))).alias("missing"))
    parts = []
    for f in factors:
        top = (present.where(F.col("factor") == f)
                      .orderBy(F.desc("n"), order_key.asc()).limit(max_shown))
        parts.append(top)
    shown = parts[0]
    for p in parts[1:]:
        shown = shown.unionByName(p)
    w = Window.partitionBy("factor").orderBy(F.desc("n"), order_key.asc())
    ranked = (shown.withColumn("rank", F.row_number().over(w))
                   .join(F.broadcast(stats), "factor"))
    fits = F.col("levels") <= max_shown
    listed = ranked.where(fits | (F.col("rank") < max_shown))
    level_text = F.col("raw").cast("string")
    rows = listed.select("factor", level_text.alias("level"), "n", F.col("rank").cast("int").alias("rank"))
    other = (ranked.where(~fits & (F.col("rank") < max_shown))
                   .groupBy("factor").agg(F.sum("n").alias("top_n"))
                   .join(F.broadcast(stats), "factor")
                   .select("factor", F.lit("(Other)").alias("level"),
                           (F.col("total") - F.col("top_n")).alias("n"),
                           F.lit(max_shown).cast("int").alias("rank")))
    missing = stats.where(F.col("missing") > 0).select(
        "factor", F.lit("NA's").alias("level"), F.col("missing").alias("n"),
        (F.least(F.col("levels"), F.lit(max_shown)) + 1).cast("int").alias("rank"))
    return rows.unionByName(other).unionByName(missing).withColumn("n", F.col("n").cast("bigint"))


def ordered_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Numeric columns as categories: each distinct value with its 1-based
    rank in ascending order within the column and its row count.

    Suits columns with a bounded number of levels (calendar parts): the
    ranking window holds one column's distinct levels, not its rows.
    """
    long = unpivot(df, columns, value="level_value").where(F.col("level_value").isNotNull())
    counts = long.groupBy("column_name", "level_value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name").orderBy("level_value")
    return counts.select("column_name", F.col("level_value").cast("int").alias("level"),
                         F.dense_rank().over(w).cast("int").alias("level_index"), "n")


def alphabetical_codes(df: DataFrame, column: str, code: str = "code") -> DataFrame:
    """Each distinct non-null text with its 1-based rank in code-point order
    among the values present, and its row count (a factor's integer codes).

    The order comes from a fitted ``StringIndexer`` (alphabetical), whose
    label list has one entry per distinct value of the factor.
    """
    present = df.where(F.col(column).isNotNull())
    indexer = StringIndexer(inputCol=column, outputCol=f"{column}_index",
                            stringOrderType="alphabetAsc").fit(present)
    labels = [(label, i + 1) for i, label in enumerate(indexer.labelsArray[0])]
    codes = df.sparkSession.createDataFrame(labels, f"`{column}` string, `{code}` int")
    counts = present.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return counts.join(F.broadcast(codes), column).select(column, code, "n")


# ---- histograms -------------------------------------------------------------

def _pretty_width(lo: Column, hi: Column, breaks: int) -> tuple[Column, Column, Column]:
    """Bin width as (base exponent e, multiplier m): width = m * 10^e."""
    cell = (hi - lo) / F.lit(float(breaks))
    e = F.floor(F.log10(cell))
    base = F.pow(F.lit(10.0), e)
    r = cell / base
    m = (F.when(r <= 1.4, 1).when(r <= 2.8, 2).when(r <= 7, 5).otherwise(10))
    return e, m, base


def _scaled(x: Column, e: Column) -> Column:
    """x / 10^e computed so that integer inputs stay exact."""
    return F.when(e >= 0, x / F.pow(F.lit(10.0), e)).otherwise(x * F.pow(F.lit(10.0), -e))


def _unscaled(k: Column, e: Column) -> Column:
    """k * 10^e for an integer k, rounded like the decimal k * 10^e."""
    return F.when(e >= 0, k * F.pow(F.lit(10.0), e)).otherwise(k / F.pow(F.lit(10.0), -e))


def histogram(df: DataFrame, subset: str, value: str, breaks: int = 100) -> DataFrame:
    """Equal-width histogram per subset with round edges, empty bins included.

    cell = (max - min) / breaks; the width is 1, 2, 5 or 10 times the power of
    ten below the cell (stepping up past 1.4, 2.8 and 7 times it).  Edges are
    multiples of the width from floor(min / w) * w to ceil(max / w) * w; bins
    are (start, end] and the first also holds its start.  One distinct value
    gives the single bin [v, v].  Counts sum to the subset's non-null rows.
    """
    vals = df.select(subset, F.col(value).cast("double").alias("x")).where(F.col("x").isNotNull())
    stats = vals.groupBy(subset).agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    e, m, _ = _pretty_width(F.col("lo"), F.col("hi"), breaks)
    stats = (stats.withColumn("e", e).withColumn("m", m)
                  .withColumn("k_lo", F.when(F.col("hi") > F.col("lo"),
                                             F.floor(_scaled(F.col("lo"), F.col("e")) / F.col("m"))))
                  .withColumn("k_hi", F.when(F.col("hi") > F.col("lo"),
                                             F.ceil(_scaled(F.col("hi"), F.col("e")) / F.col("m"))))
                  .withColumn("bins", F.coalesce(F.col("k_hi") - F.col("k_lo"), F.lit(1))))
    idx = F.ceil(_scaled(F.col("x"), F.col("e")) / F.col("m")) - F.col("k_lo")
    binned = (vals.join(F.broadcast(stats), subset)
                  .withColumn("bin", F.when(F.col("hi") > F.col("lo"),
                                            F.least(F.greatest(idx, F.lit(1)), F.col("bins")))
                                      .otherwise(F.lit(1)))
                  .groupBy(subset, "bin").agg(F.count(F.lit(1)).alias("n")))
    grid = stats.select(subset, "lo", "hi", "e", "m", "k_lo",
                        F.explode(F.sequence(F.lit(1), F.col("bins").cast("int"))).alias("bin"))
    k_start = (F.col("k_lo") + F.col("bin") - 1) * F.col("m")
    start = F.when(F.col("hi") > F.col("lo"), _unscaled(k_start, F.col("e"))).otherwise(F.col("lo"))
    end = F.when(F.col("hi") > F.col("lo"), _unscaled(k_start + F.col("m"), F.col("e"))).otherwise(F.col("hi"))
    out = grid.join(binned, [subset, "bin"], "left")
    return out.select(subset, start.cast("double").alias("bin_start"), end.cast("double").alias("bin_end"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def duration_subsets(df: DataFrame, duration: str, threshold: int = 3600) -> DataFrame:
    """Each duration under 'all' and under 'short' (< t) or 'long' (> t)."""
    d = F.col(duration)
    tagged = F.array(F.struct(F.lit("all").alias("subset"), d.alias("d")),
                     F.when(d < threshold, F.struct(F.lit("short").alias("subset"), d.alias("d"))),
                     F.when(d > threshold, F.struct(F.lit("long").alias("subset"), d.alias("d"))))
    return df.select(F.inline(F.filter(tagged, lambda s: s.isNotNull())))


# ---- box plots -----------------------------------------------------------------

BOXPLOT_COLUMNS = ["n", "lower_whisker", "lower_hinge", "median", "upper_hinge",
                   "upper_whisker", "n_outliers", "min_outlier", "max_outlier"]


def boxplot_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Tukey box-plot statistics per group: hinges, median, whiskers, outliers.

    Hinges sit at positions h = floor((n + 3) / 2) / 2 and n + 1 - h of the
    sorted values (averaging neighbours at a half).  Whiskers are the most
    extreme values within 1.5 hinge spreads of the box; the rest are
    outliers.  Hinges come from the distributed order statistics; whiskers
    and outliers from one more aggregation with the fences broadcast back.
    """
    keys = list(keys)
    vals = df.select(*keys, F.col(value).cast("double").alias("x")).where(F.col("x").isNotNull())
    hinges = ranks.order_statistics(vals, keys, "x", {
        "lower_hinge": ranks.tukey_lower_hinge,
        "median": ranks.type7(0.5),
        "upper_hinge": ranks.tukey_upper_hinge,
    })
    spread = F.col("upper_hinge") - F.col("lower_hinge")
    fences = hinges.withColumn("lo_fence", F.col("lower_hinge") - 1.5 * spread) \
                   .withColumn("hi_fence", F.col("upper_hinge") + 1.5 * spread)
    same_group = reduce(and_, (F.col(k).eqNullSafe(F.col(f"{k}_")) for k in keys), F.lit(True))   # null is a group, too
    x = F.col("x")
    inside = (x >= F.col("lo_fence")) & (x <= F.col("hi_fence"))
    whiskers = (vals.join(F.broadcast(fences.select(*(F.col(k).alias(f"{k}_") for k in keys), "lo_fence", "hi_fence")), same_group)
                    .groupBy(*keys).agg(
                        F.min(F.when(inside, x)).alias("lower_whisker"),
                        F.max(F.when(inside, x)).alias("upper_whisker"),
                        F.count_if(~inside).alias("n_outliers"),
                        F.min(F.when(~inside, x)).alias("min_outlier"),
                        F.max(F.when(~inside, x)).alias("max_outlier")))
    out = hinges.join(whiskers.withColumnsRenamed({k: f"{k}_" for k in keys}), same_group)
    return out.select(*keys, F.col("n").cast("bigint").alias("n"), "lower_whisker", "lower_hinge",
                      "median", "upper_hinge", "upper_whisker",
                      F.col("n_outliers").cast("bigint").alias("n_outliers"),
                      "min_outlier", "max_outlier")


# ---- Welch's t-test -----------------------------------------------------------------

WELCH_COLUMNS = ["n1", "n2", "mean1", "mean2", "t", "df", "p_value", "ci_low", "ci_high"]


def welch_from_moments(moments: DataFrame) -> DataFrame:
    """Welch's unequal-variance test from per-sample n, mean and sample variance.

    Expects columns n1, n2, mean1, mean2, var1, var2; t, df, p and the 95%
    interval for mean1 - mean2 are null when both variances are zero.
    """
    v1 = F.col("var1") / F.col("n1")
    v2 = F.col("var2") / F.col("n2")
    se2 = v1 + v2
    ok = se2 > 0
    out = (moments
           .withColumn("diff", F.col("mean1") - F.col("mean2"))
           .withColumn("t", F.when(ok, F.col("diff") / F.sqrt(se2)))
           .withColumn("df", F.when(ok, se2 * se2 / (v1 * v1 / (F.col("n1") - 1) + v2 * v2 / (F.col("n2") - 1))))
           .withColumn("p_value", two_sided_p_udf(F.col("t"), F.col("df")))
           .withColumn("crit", critical_value_95_udf(F.col("df")))
           .withColumn("ci_low", F.when(ok, F.col("diff") - F.col("crit") * F.sqrt(se2)))
           .withColumn("ci_high", F.when(ok, F.col("diff") + F.col("crit") * F.sqrt(se2))))
    return out


def sample_moments(x: Column, prefix: str) -> list[Column]:
    """Count, mean and sample variance of one sample, suffixed by ``prefix``."""
    return [F.count(x).alias(f"n{prefix}"), F.avg(x).alias(f"mean{prefix}"),
            F.var_samp(x).alias(f"var{prefix}")]


def welch_test(df: DataFrame, value: str, sample: Column, first, second) -> DataFrame:
    """Welch test of equal means between rows with ``sample == first`` and
    ``sample == second``; one narrow aggregation, then the tail probability
    on the single result row."""
    x = F.col(value).cast("double")
    moments = df.agg(*sample_moments(F.when(sample == first, x), "1"),
                     *sample_moments(F.when(sample == second, x), "2"))
    return welch_from_moments(moments).select(*WELCH_COLUMNS)
