"""Reports over the raw trip records: late files, clock faults, durations by zone
and hour, and holdout trips that also stand among the labelled ones.

Jobs take ``(spark, data_dir)`` and return a lazy DataFrame; the ``*_SQL``
constants state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.functions import calendar as cal
from tripcast.operators import cleaning
from tripcast.operators.cleaning import DROPOFF, PICKUP
from tripcast.plans.trip_jobs import PREPARE_FULL_SQL
from tripcast.sources import tables

FIRST_YEAR = LAST_YEAR = 2016

LATE_FILE_REPORT_SQL = """
WITH r AS (SELECT source_file, tpep_pickup_datetime AS t,
                  nullif(regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\\.csv$', 1), '') AS file_month FROM trip_records)
SELECT source_file, count(*) AS total_rows,
       CASE WHEN any_value(file_month) IS NOT NULL THEN count_if(strftime(t, '%Y-%m') < file_month) END AS late_rows,
       CASE WHEN any_value(file_month) IS NOT NULL
            THEN count_if(strftime(t, '%Y-%m') < file_month AND year(t) < 2016) END AS clock_fault_rows
FROM r GROUP BY source_file"""

PICKUP_YEAR_FAULTS_SQL = """
SELECT VendorID, count(*) AS trips, count_if(year(tpep_pickup_datetime) NOT BETWEEN 2016 AND 2016) AS fault_trips
FROM (SELECT DISTINCT trip_id, VendorID, tpep_pickup_datetime FROM trip_records) GROUP BY VendorID"""

DURATION_BY_ZONE_HOUR_SQL = """
WITH d AS (SELECT PULocationID, hour(tpep_pickup_datetime)::INT AS pickup_hour,
                  epoch(tpep_dropoff_datetime)::BIGINT - epoch(tpep_pickup_datetime)::BIGINT AS s
           FROM trip_records
           WHERE pickup_longitude != 0 AND pickup_latitude != 0 AND dropoff_longitude != 0 AND dropoff_latitude != 0
             AND tpep_pickup_datetime != tpep_dropoff_datetime)
SELECT PULocationID, pickup_hour, count(*) AS n, avg(s) AS mean, quantile_cont(s, 0.25) AS q1,
       quantile_cont(s, 0.5) AS median, quantile_cont(s, 0.75) AS q3
FROM d GROUP BY PULocationID, pickup_hour"""

HOLDOUT_OVERLAP_SQL = f"""
WITH trips AS (SELECT DISTINCT p.trip_id, p.split, r.VendorID, r.tpep_pickup_datetime AS t, r.tpep_dropoff_datetime AS u
               FROM ({PREPARE_FULL_SQL}) p JOIN trip_records r USING (trip_id)),
marked AS (SELECT split, EXISTS (SELECT 1 FROM labelled_trips l WHERE l.trip_duration < 3600 AND l.vendor_id = VendorID
                                 AND l.pickup_datetime = t AND l.dropoff_datetime = u) AS shared FROM trips)
SELECT s.split, count(m.split) AS trips, count_if(coalesce(m.shared, false)) AS shared_trips
FROM (VALUES ('train'), ('holdout')) s(split) LEFT JOIN marked m USING (split) GROUP BY s.split"""


def late_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly file, the rows picked up before its month, and how many of
    them only a wrong clock explains.  A file without a month in its name gets null."""
    trips = tables.trip_records(spark, data_dir)
    month = F.regexp_extract("source_file", r"([0-9]{4})-([0-9]{2})\.csv\z", 0)
    of_file = F.substring(month, 1, 4).try_cast("int") * 12 + F.substring(month, 6, 2).try_cast("int")
    late = F.year(PICKUP) * 12 + F.month(PICKUP) < F.col("of_file")
    counted = (trips.select("source_file", PICKUP, of_file.alias("of_file")).groupBy("source_file", "of_file").agg(
        F.count("*").alias("total_rows"), F.count_if(late).alias("late"),
        F.count_if(late & (F.year(PICKUP) < FIRST_YEAR)).alias("faults")))
    named = F.col("of_file").isNotNull()
    return counted.select("source_file", "total_rows", F.when(named, F.col("late")).alias("late_rows"),
                          F.when(named, F.col("faults")).alias("clock_fault_rows"))


def pickup_year_faults(spark: SparkSession, data_dir: str, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Per vendor, all trips and those picked up outside the years of the data; copies count once."""
    trips = tables.trip_records(spark, data_dir)
    once = trips.groupBy("trip_id").agg(F.first("VendorID").alias("VendorID"), F.first(F.year(PICKUP)).alias("year"))
    return once.groupBy("VendorID").agg(F.count("*").alias("trips"),
                                        F.count_if(~F.col("year").between(first, last)).alias("fault_trips"))


def duration_by_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean and quartiles of the duration per pickup zone and hour.

    Trips of equal zone, hour and duration are counted first, in every task, so
    the busiest zone moves one row per duration instead of its trips.
    """
    trips = tables.trip_records(spark, data_dir)
    kept = cleaning.filter_nonzero_duration(cleaning.filter_nonzero_coords(trips))
    groups = ["PULocationID", "pickup_hour"]
    counts = (kept.select("PULocationID", cal.hour(PICKUP).alias("pickup_hour"), cleaning.trip_duration().alias("s"))
              .groupBy(*groups, "s").agg(F.count("*").alias("c")))
    group = Window.partitionBy(*groups)
    ranked = (counts.withColumn("upto", F.sum("c").over(group.orderBy("s")))
              .withColumn("n", F.sum("c").over(group)))

    def quartile(p: float):
        at = 1 + (F.col("n") - 1) * p
        low, high = (F.min(F.when(F.col("upto") >= edge, F.col("s"))) for edge in (F.floor(at), F.ceil(at)))
        return low + (high - low) * F.first(at - F.floor(at))

    return ranked.groupBy(*groups).agg(
        F.sum("c").alias("n"), (F.sum(F.col("s") * F.col("c")) / F.sum("c")).alias("mean"),
        quartile(0.25).alias("q1"), quartile(0.5).alias("median"), quartile(0.75).alias("q3"))


def holdout_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips on either side of the split that also stand among the labelled training trips.

    Trips match by vendor and both times; a trip without a vendor matches nothing.
    """
    kept = cleaning.prepare_full(tables.trip_records(spark, data_dir), keep=["VendorID"])
    trips = kept.groupBy("trip_id").agg(*(F.first(c).alias(c) for c in ("split", "VendorID", PICKUP, DROPOFF)))
    labelled = (tables.labelled_trips(spark, data_dir).where(F.col("trip_duration") < cleaning.DURATION_CAP_SECONDS)
                .select(F.col("vendor_id").alias("VendorID"), F.col("pickup_datetime").alias(PICKUP),
                        F.col("dropoff_datetime").alias(DROPOFF), F.lit(True).alias("shared")).distinct())
    sides = (trips.join(labelled, ["VendorID", PICKUP, DROPOFF], "left").groupBy("split")
             .agg(F.count("*").alias("trips"), F.count("shared").alias("shared_trips")))
    both = spark.createDataFrame([("train",), ("holdout",)], "split string")
    return both.join(sides, "split", "left").select(
        "split", F.coalesce("trips", F.lit(0)).alias("trips"), F.coalesce("shared_trips", F.lit(0)).alias("shared_trips"))
