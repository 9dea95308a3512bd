"""Profiling jobs: the summaries, level tables, histograms, box plots and
tests that guide feature choice, run over whole prepared tables.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions import calendar as cal
from tripcast.operators import cleaning, profiling, ranks
from tripcast.plans.trip_jobs import PREPARE_EXPLORATORY_SQL, PREPARE_FULL_SQL, PREPARE_INITIAL_SQL
from tripcast.schemas import COORDINATES
from tripcast.sources import tables

PREPARED_NUMERIC = ["passenger_count", *COORDINATES, "pickup_month", "pickup_day",
                    "pickup_hour", "pickup_minute", "trip_duration"]
LABELLED_NUMERIC = ["vendor_id", "passenger_count", *COORDINATES, "trip_duration"]
CALENDAR_COLUMNS = ["pickup_month", "pickup_day", "pickup_hour", "pickup_minute"]


def _summary_sql(source: str, columns: list[str]) -> str:
    parts = [f"""
SELECT '{c}' AS column_name, min({c})::DOUBLE AS min,
       quantile_cont({c}, 0.25)::DOUBLE AS q1, quantile_cont({c}, 0.5)::DOUBLE AS median,
       avg({c})::DOUBLE AS mean, quantile_cont({c}, 0.75)::DOUBLE AS q3, max({c})::DOUBLE AS max,
       count(*) FILTER ({c} IS NULL) AS nulls FROM ({source})""" for c in columns]
    return "\nUNION ALL".join(parts)


SUMMARY_PREPARED_SQL = _summary_sql(PREPARE_INITIAL_SQL, PREPARED_NUMERIC)
SUMMARY_LABELLED_SQL = _summary_sql("SELECT * FROM labelled_trips", LABELLED_NUMERIC)

AS_CATEGORICAL_SQL = "\nUNION ALL".join(f"""
SELECT '{c}' AS column_name, {c}::INT AS level,
       dense_rank() OVER (ORDER BY {c})::INT AS level_index, n
FROM (SELECT {c}, count(*) AS n FROM ({PREPARE_INITIAL_SQL}) WHERE {c} IS NOT NULL GROUP BY {c})"""
                                        for c in CALENDAR_COLUMNS)

CATEGORY_CODE_SQL = f"""
SELECT pickup_dow, dense_rank() OVER (ORDER BY pickup_dow)::INT AS dow_code, n
FROM (SELECT pickup_dow, count(*) AS n FROM ({PREPARE_INITIAL_SQL})
      WHERE pickup_dow IS NOT NULL GROUP BY pickup_dow)"""


def _levels_sql(source: str, factors: dict[str, str]) -> str:
    """Level table in summary style: all levels up to seven, else the six most
    frequent (ties by level) and '(Other)'; nulls as "NA's" last."""
    cols = ", ".join(f"{expr} AS {name}" for name, expr in factors.items())
    names = ", ".join(factors)
    return f"""
WITH p AS (SELECT {cols} FROM ({source})),
long AS (SELECT factor, v FROM p UNPIVOT INCLUDE NULLS (v FOR factor IN ({names}))),
counts AS (SELECT factor, v, count(*) AS n FROM long WHERE v IS NOT NULL GROUP BY factor, v),
ranked AS (SELECT *, row_number() OVER (PARTITION BY factor ORDER BY n DESC, v) AS rk,
                  count(*) OVER (PARTITION BY factor) AS levels,
                  sum(n) OVER (PARTITION BY factor) AS total FROM counts),
missing AS (SELECT factor, count(*) AS n FROM long WHERE v IS NULL GROUP BY factor)
SELECT factor, v::VARCHAR AS level, n, rk::INT AS rank FROM ranked WHERE levels <= 7 OR rk < 7
UNION ALL
SELECT factor, '(Other)', any_value(total) - sum(n), 7 FROM ranked WHERE levels > 7 AND rk < 7 GROUP BY factor
UNION ALL
SELECT m.factor, 'NA''s', m.n, (least(coalesce(max(r.levels), 0), 7) + 1)::INT
FROM missing m LEFT JOIN ranked r USING (factor) GROUP BY m.factor, m.n"""


PROFILE_CALENDAR_FACTORS_SQL = _levels_sql(PREPARE_INITIAL_SQL, {
    "dow": "(dayofweek(tpep_pickup_datetime) + 1)", "month": "pickup_month", "day": "pickup_day",
    "hour": "pickup_hour", "minute": "pickup_minute"})

SUMMARY_LABELLED_FLAGS_SQL = f"""
SELECT level, n, rank FROM ({_levels_sql("SELECT * FROM labelled_trips", {"flag": "store_and_fwd_flag"})})"""

STRING_INDEX_SQL = f"""
SELECT pickup_dow, n, (row_number() OVER (ORDER BY n DESC, pickup_dow) - 1)::INT AS dow_index
FROM (SELECT pickup_dow, count(*) AS n FROM ({PREPARE_EXPLORATORY_SQL})
      WHERE pickup_dow IS NOT NULL GROUP BY pickup_dow)"""


def _histogram_sql(durations: str) -> str:
    """Round-width histograms of 'all', 'short' (< 3600) and 'long' (> 3600)."""
    def scaled(x):
        return f"(CASE WHEN e >= 0 THEN {x} / pow(10, e) ELSE {x} * pow(10, -e) END)"

    def unscaled(k):
        return f"(CASE WHEN e >= 0 THEN {k} * pow(10, e) ELSE {k} / pow(10, -e) END)"
    return f"""
WITH d AS (SELECT trip_duration::DOUBLE AS x FROM ({durations}) WHERE trip_duration IS NOT NULL),
s AS (SELECT 'all' AS subset, x FROM d UNION ALL SELECT 'short', x FROM d WHERE x < 3600
      UNION ALL SELECT 'long', x FROM d WHERE x > 3600),
st AS (SELECT subset, min(x) AS lo, max(x) AS hi, count(*) AS cnt FROM s GROUP BY subset),
w AS (SELECT *, floor(log10((hi - lo) / 100)) AS e FROM st WHERE hi > lo),
w2 AS (SELECT *, CASE WHEN r <= 1.4 THEN 1 WHEN r <= 2.8 THEN 2 WHEN r <= 7 THEN 5 ELSE 10 END AS m
       FROM (SELECT *, ((hi - lo) / 100) / pow(10, e) AS r FROM w)),
w3 AS (SELECT *, floor({scaled("lo")} / m) AS k_lo, ceil({scaled("hi")} / m) AS k_hi FROM w2),
grid AS (SELECT subset, e, m, k_lo, unnest(range(1, (k_hi - k_lo + 1)::BIGINT)) AS bin FROM w3),
binned AS (SELECT s.subset, greatest(least(ceil({scaled("x")} / m) - k_lo, k_hi - k_lo), 1) AS bin,
                  count(*) AS n FROM s JOIN w3 USING (subset) GROUP BY ALL)
SELECT g.subset, {unscaled("((g.k_lo + g.bin - 1) * g.m)")}::DOUBLE AS bin_start,
       {unscaled("((g.k_lo + g.bin) * g.m)")}::DOUBLE AS bin_end, coalesce(b.n, 0) AS n
FROM grid g LEFT JOIN binned b ON g.subset = b.subset AND g.bin = b.bin
UNION ALL
SELECT subset, lo, hi, cnt FROM st WHERE hi = lo"""


PROFILE_TRIP_DURATIONS_SQL = _histogram_sql(PREPARE_INITIAL_SQL)
PROFILE_LABELLED_DURATIONS_SQL = _histogram_sql("SELECT trip_duration FROM labelled_trips")

BOXPLOT_DURATIONS_BY_VENDOR_SQL = f"""
WITH v AS (SELECT t.VendorID, p.trip_duration::DOUBLE AS x
           FROM ({PREPARE_FULL_SQL}) p JOIN (SELECT DISTINCT trip_id, VendorID FROM trip_records) t USING (trip_id)
           WHERE t.VendorID IS NOT NULL),
r AS (SELECT VendorID, x, row_number() OVER (PARTITION BY VendorID ORDER BY x) AS i,
             count(*) OVER (PARTITION BY VendorID) AS n FROM v),
pos AS (SELECT *, floor((n + 3) / 2.0) / 2.0 AS lp, n + 1 - floor((n + 3) / 2.0) / 2.0 AS up FROM r),
h AS (SELECT VendorID, any_value(n) AS n,
             avg(x) FILTER (i = floor(lp) OR i = ceil(lp)) AS lower_hinge,
             quantile_cont(x, 0.5) AS median,
             avg(x) FILTER (i = floor(up) OR i = ceil(up)) AS upper_hinge FROM pos GROUP BY VendorID),
f AS (SELECT *, lower_hinge - 1.5 * (upper_hinge - lower_hinge) AS lf,
                upper_hinge + 1.5 * (upper_hinge - lower_hinge) AS uf FROM h)
SELECT f.VendorID, any_value(f.n) AS n,
       min(v.x) FILTER (v.x >= lf AND v.x <= uf) AS lower_whisker, any_value(lower_hinge) AS lower_hinge,
       any_value(median) AS median, any_value(upper_hinge) AS upper_hinge,
       max(v.x) FILTER (v.x >= lf AND v.x <= uf) AS upper_whisker,
       count(*) FILTER (v.x < lf OR v.x > uf) AS n_outliers,
       min(v.x) FILTER (v.x < lf OR v.x > uf) AS min_outlier,
       max(v.x) FILTER (v.x < lf OR v.x > uf) AS max_outlier
FROM f JOIN v USING (VendorID) GROUP BY f.VendorID"""


def _initial(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.prepare_initial(tables.trip_records(spark, data_dir))


def summary_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, exact quartiles, mean, max and nulls of each prepared numeric column."""
    return profiling.summary_numeric(_initial(spark, data_dir), PREPARED_NUMERIC)


def summary_prepared_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same summary with sketch quartiles (rank error at most 0.1% of n)."""
    return profiling.summary_numeric_approx(_initial(spark, data_dir), PREPARED_NUMERIC)


def summary_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of each numeric column of the raw labelled trips."""
    return profiling.summary_numeric(tables.labelled_trips(spark, data_dir), LABELLED_NUMERIC)


def approx_duration_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quartiles of the fully cleaned durations (both sides), exact n."""
    prepared = cleaning.prepare_full(tables.trip_records(spark, data_dir))
    return ranks.approx_quantiles(prepared, [], "trip_duration",
                                  {"q1": 0.25, "median": 0.5, "q3": 0.75})


def calendar_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts as categories: sorted levels with their counts."""
    return profiling.ordered_levels(_initial(spark, data_dir), CALENDAR_COLUMNS)


def weekday_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday text to its alphabetical rank among the values present."""
    return profiling.alphabetical_codes(_initial(spark, data_dir), "pickup_dow", code="dow_code")


def weekday_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday names indexed by frequency, most frequent first (ties by name).

    The index is the fitted ``StringIndexer`` label order, the same index the
    weekday dummies of the regression use.
    """
    prepared = cleaning.prepare_exploratory(tables.trip_records(spark, data_dir))
    indexer = StringIndexer(inputCol="pickup_dow", outputCol="dow_index",
                            stringOrderType="frequencyDesc", handleInvalid="skip").fit(prepared)
    labels = spark.createDataFrame(list(enumerate(indexer.labelsArray[0])), "dow_index int, pickup_dow string")
    counts = prepared.where(F.col("pickup_dow").isNotNull()).groupBy("pickup_dow").agg(
        F.count(F.lit(1)).alias("n"))
    return counts.join(F.broadcast(labels), "pickup_dow").select("pickup_dow", "n", "dow_index")


def calendar_factor_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level counts of the pickup calendar parts, rarest folded into '(Other)'."""
    prepared = _initial(spark, data_dir)
    factors = {
        "dow": cal.weekday_number(cleaning.PICKUP),
        "month": F.col("pickup_month"),
        "day": F.col("pickup_day"),
        "hour": F.col("pickup_hour"),
        "minute": F.col("pickup_minute"),
    }
    counts = profiling.level_counts(prepared, factors)
    return profiling.top_levels(counts, list(factors), numeric=True)


def labelled_flag_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-and-forward flag texts exactly as written, rarest folded into '(Other)'."""
    labelled = tables.labelled_trips(spark, data_dir)
    counts = profiling.level_counts(labelled, {"flag": F.col("store_and_fwd_flag")})
    return profiling.top_levels(counts, ["flag"], numeric=False).select("level", "n", "rank")


def trip_duration_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration histograms of the initial preparation: all, short and long trips."""
    subsets = profiling.duration_subsets(_initial(spark, data_dir), "trip_duration")
    return profiling.histogram(subsets, "subset", "d")


def labelled_duration_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of the recorded durations of the raw labelled trips."""
    subsets = profiling.duration_subsets(tables.labelled_trips(spark, data_dir), "trip_duration")
    return profiling.histogram(subsets, "subset", "d")


def _full_with_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.prepare_full(tables.trip_records(spark, data_dir), keep=("VendorID",))


def vendor_duration_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of cleaned durations per meter vendor."""
    prepared = _full_with_vendor(spark, data_dir).where(F.col("VendorID").isNotNull())
    return profiling.boxplot_stats(prepared, ["VendorID"], "trip_duration")


def vendor_duration_welch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch test of equal mean cleaned duration between vendors 1 and 2."""
    prepared = _full_with_vendor(spark, data_dir)
    return profiling.welch_test(prepared, "trip_duration", F.col("VendorID"), 1, 2)
