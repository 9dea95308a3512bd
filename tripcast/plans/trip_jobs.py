"""Jobs over the typed trip records: preparations, filters, calendar parts,
durations, splits, counts and validation reports.

Every job takes ``(spark, data_dir)``, reads the stored tables under
``data_dir`` and returns a lazy DataFrame.  The ``*_SQL`` constants state the
same results in plain SQL over tables registered under their own names; the
tests run them in DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.functions import calendar as cal
from tripcast.functions.split import split_bucket, split_side
from tripcast.operators import cleaning, counting
from tripcast.session import fresh_dir
from tripcast.sources import tables

# Shared SQL fragments (DuckDB dialect) for the reference queries below.
_DURATION = "(epoch(tpep_dropoff_datetime)::BIGINT - epoch(tpep_pickup_datetime)::BIGINT)"
_NONZERO = ("pickup_longitude != 0 AND pickup_latitude != 0 "
            "AND dropoff_longitude != 0 AND dropoff_latitude != 0")
_BUCKET = "(('0x' || substr(md5('5043:' || trip_id::VARCHAR), 1, 8))::BIGINT % 10000)"


def _prepared_sql(day: str, where: str) -> str:
    return f"""
SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
       pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
       month(tpep_pickup_datetime)::INT AS pickup_month,
       {day}(tpep_pickup_datetime)::INT AS pickup_day,
       hour(tpep_pickup_datetime)::INT AS pickup_hour,
       minute(tpep_pickup_datetime)::INT AS pickup_minute,
       strftime(tpep_pickup_datetime, '%a') AS pickup_dow,
       {_DURATION} AS trip_duration
FROM trip_records WHERE {where}"""


PREPARE_EXPLORATORY_SQL = _prepared_sql("dayofyear", _NONZERO)
PREPARE_INITIAL_SQL = _prepared_sql(
    "dayofmonth", f"{_NONZERO} AND tpep_pickup_datetime != tpep_dropoff_datetime")
PREPARE_FULL_SQL = f"""
SELECT *, CASE WHEN {_BUCKET} >= 9995 THEN 'holdout' ELSE 'train' END AS split
FROM ({_prepared_sql("dayofmonth", f"{_NONZERO} AND tpep_pickup_datetime != tpep_dropoff_datetime AND {_DURATION} < 3600")})"""

PREPARE_LABELLED_SQL = """
SELECT id, passenger_count, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
       month(pickup_datetime)::INT AS pickup_month, dayofyear(pickup_datetime)::INT AS pickup_day,
       hour(pickup_datetime)::INT AS pickup_hour, minute(pickup_datetime)::INT AS pickup_minute,
       strftime(pickup_datetime, '%a') AS pickup_dow, trip_duration::BIGINT AS trip_duration
FROM labelled_trips WHERE trip_duration < 3600"""

PREPARE_UNLABELLED_SQL = """
SELECT id, passenger_count, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
       month(pickup_datetime)::INT AS pickup_month, dayofyear(pickup_datetime)::INT AS pickup_day,
       hour(pickup_datetime)::INT AS pickup_hour, minute(pickup_datetime)::INT AS pickup_minute,
       strftime(pickup_datetime, '%a') AS pickup_dow
FROM unlabelled_trips"""

WEEKDAY_TRIP_COUNTS_SQL = f"""
SELECT pickup_dow, count(*) AS n FROM ({PREPARE_EXPLORATORY_SQL}) GROUP BY pickup_dow"""

VENDOR_TRIP_COUNTS_SQL = "SELECT VendorID, count(*) AS n FROM trip_records GROUP BY VendorID"
DISTINCT_VENDORS_SQL = "SELECT DISTINCT VendorID FROM trip_records"
ROW_COUNT_SQL = "SELECT count(*) AS n, count(DISTINCT trip_id) AS distinct_trip_ids FROM trip_records"
SELECT_ALL_TRIPS_SQL = "SELECT * FROM trip_records"

FILTER_NONZERO_COORDS_SQL = f"""
SELECT trip_id, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude
FROM trip_records WHERE {_NONZERO}"""
FILTER_NONZERO_DURATION_SQL = f"""
SELECT trip_id, {_DURATION} AS trip_duration FROM trip_records
WHERE tpep_pickup_datetime != tpep_dropoff_datetime"""
FILTER_DURATION_CAP_SQL = f"""
SELECT trip_id, {_DURATION} AS trip_duration FROM trip_records WHERE {_DURATION} < 3600"""
FILTER_DURATION_BAND_SQL = f"""
SELECT DISTINCT trip_id, {_DURATION} AS trip_duration,
       CASE WHEN {_DURATION} < 3600 THEN 'short' WHEN {_DURATION} > 3600 THEN 'long' END AS band
FROM trip_records"""
TRIP_DURATION_SECONDS_SQL = f"SELECT DISTINCT trip_id, {_DURATION} AS trip_duration FROM trip_records"
TRIP_DURATION_MINUTES_SQL = f"""
SELECT DISTINCT trip_id, trunc({_DURATION} / 60)::INT AS trip_duration_min FROM trip_records"""
EPOCH_SECONDS_SQL = """
SELECT DISTINCT trip_id, floor(epoch(tpep_pickup_datetime))::BIGINT AS pickup_epoch,
       floor(epoch(tpep_dropoff_datetime))::BIGINT AS dropoff_epoch FROM trip_records"""
CALENDAR_FEATURES_SQL = """
SELECT DISTINCT trip_id, month(tpep_pickup_datetime)::INT AS pickup_month,
       dayofmonth(tpep_pickup_datetime)::INT AS pickup_day_of_month,
       dayofyear(tpep_pickup_datetime)::INT AS pickup_day_of_year,
       hour(tpep_pickup_datetime)::INT AS pickup_hour, minute(tpep_pickup_datetime)::INT AS pickup_minute,
       strftime(tpep_pickup_datetime, '%a') AS pickup_dow_name,
       (dayofweek(tpep_pickup_datetime) + 1)::INT AS pickup_dow_number
FROM trip_records"""
RANDOM_SPLIT_SQL = f"""
SELECT DISTINCT trip_id, {_BUCKET}::INT AS bucket,
       CASE WHEN {_BUCKET} >= 9995 THEN 'holdout' ELSE 'train' END AS split
FROM trip_records"""

TRIP_QUALITY_REPORT_SQL = f"""
WITH t AS (SELECT *, {_DURATION} AS d,
                  NOT coalesce({_NONZERO}, false) AS bad_coord FROM trip_records),
agg AS (SELECT count(*) AS total, count(*) - count(DISTINCT trip_id) AS repeated_copy,
               count(*) FILTER (bad_coord) AS zero_or_null_coordinate,
               count(*) FILTER (d = 0) AS same_pickup_dropoff,
               count(*) FILTER (d < 0) AS negative_duration,
               count(*) FILTER (d >= 3600) AS duration_3600_or_more,
               count(*) FILTER (passenger_count IS NULL) AS null_passenger_count,
               count(*) FILTER (NOT bad_coord AND d != 0) AS kept_initial,
               count(*) FILTER (NOT bad_coord AND d != 0 AND d < 3600) AS kept_full FROM t)
SELECT rule, rows::BIGINT AS rows FROM agg UNPIVOT (rows FOR rule IN (
  total, repeated_copy, zero_or_null_coordinate, same_pickup_dropoff, negative_duration,
  duration_3600_or_more, null_passenger_count, kept_initial, kept_full))"""

LABELLED_DURATION_CHECK_SQL = """
SELECT id, trip_duration::BIGINT AS trip_duration, derived, trip_duration - derived AS difference
FROM (SELECT id, trip_duration,
             epoch(dropoff_datetime)::BIGINT - epoch(pickup_datetime)::BIGINT AS derived
      FROM labelled_trips) WHERE trip_duration != derived"""

LABELLED_QUALITY_REPORT_SQL = f"""
WITH t AS (SELECT *, epoch(dropoff_datetime)::BIGINT - epoch(pickup_datetime)::BIGINT AS derived,
                  NOT coalesce({_NONZERO}, false) AS bad_coord FROM labelled_trips),
agg AS (SELECT count(*) AS total,
               count(*) FILTER (trip_duration >= 3600) AS duration_3600_or_more,
               count(*) FILTER (trip_duration != derived) AS label_disagrees,
               count(*) FILTER (bad_coord) AS zero_or_null_coordinate,
               count(*) FILTER (passenger_count IS NULL) AS null_passenger_count,
               count(*) FILTER (trip_duration < 3600) AS kept_labelled,
               count(*) FILTER (trip_duration < 3600 AND passenger_count IS NOT NULL
                   AND pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
                   AND dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL) AS trainable
        FROM t)
SELECT rule, rows::BIGINT AS rows FROM agg UNPIVOT (rows FOR rule IN (
  total, duration_3600_or_more, label_disagrees, zero_or_null_coordinate, null_passenger_count,
  kept_labelled, trainable))"""


# ---- preparations -----------------------------------------------------------

def prepared_exploratory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar features (day of year) and duration for trips with usable coordinates."""
    return cleaning.prepare_exploratory(tables.trip_records(spark, data_dir))


def prepared_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """First cleaning pass (day of month, no cap): the table profiled for feature choice."""
    return cleaning.prepare_initial(tables.trip_records(spark, data_dir))


def prepared_full_sides(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Final cleaning with the one-hour cap, written as train and holdout tables.

    One pass writes both sides (``partitionBy('split')`` gives one folder per
    side); the returned frame reads them back, so later passes start from the
    materialised tables instead of re-running the cleaning.
    """
    out = out_dir or fresh_dir(spark, "prepared-full")
    write_full_sides(cleaning.prepare_full(tables.trip_records(spark, data_dir)), out)
    return read_full_sides(spark, out)


def write_full_sides(prepared: DataFrame, out_dir: str) -> None:
    """Write both sides in one pass, one folder per side (``split=train`` / ``split=holdout``).

    A side without trips gets a table too, an empty one.
    """
    prepared.write.mode("errorifexists").partitionBy("split").parquet(out_dir)
    empty = prepared.sparkSession.createDataFrame([], T.StructType(PREPARED_SIDES_SCHEMA.fields[:-1]))
    for side in ("train", "holdout"):
        empty.write.mode("ignore").parquet(f"{out_dir}/split={side}")


PREPARED_SIDES_SCHEMA = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField(cleaning.PICKUP, T.TimestampNTZType()),
    T.StructField(cleaning.DROPOFF, T.TimestampNTZType()),
    T.StructField("passenger_count", T.IntegerType()),
    *[T.StructField(c, T.DoubleType()) for c in cleaning.COORDINATES],
    *[T.StructField(c, T.IntegerType()) for c in ("pickup_month", "pickup_day", "pickup_hour", "pickup_minute")],
    T.StructField("pickup_dow", T.StringType()),
    T.StructField("trip_duration", T.LongType()),
    T.StructField("split", T.StringType()),
])


def read_full_sides(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read both written sides back with the prepared columns and ``split``
    (explicit schema: no footer inference, and an empty side reads as empty)."""
    df = spark.read.schema(PREPARED_SIDES_SCHEMA).parquet(out_dir)
    return df.select(*cleaning.PREPARED_COLUMNS, "split")


def prepared_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled trips under one hour with calendar features (day of year)."""
    return cleaning.prepare_labelled(tables.labelled_trips(spark, data_dir))


def prepared_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled trips with the calendar features used for scoring."""
    return cleaning.prepare_unlabelled(tables.unlabelled_trips(spark, data_dir))


# ---- filters ------------------------------------------------------------------

def nonzero_coordinate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose four coordinates are present and non-zero (copies kept)."""
    trips = tables.trip_records(spark, data_dir)
    return cleaning.filter_nonzero_coords(trips).select(
        "trip_id", "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")


def nonzero_duration_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose pickup and dropoff differ, with their duration; negatives stay."""
    trips = tables.trip_records(spark, data_dir)
    return cleaning.filter_nonzero_duration(trips).select(
        "trip_id", cleaning.trip_duration().alias("trip_duration"))


def capped_duration_trips(spark: SparkSession, data_dir: str,
                          cap: int = cleaning.DURATION_CAP_SECONDS) -> DataFrame:
    """Trips with duration strictly under the cap (one hour by default)."""
    trips = tables.trip_records(spark, data_dir)
    return cleaning.filter_duration_cap(trips, cap).select(
        "trip_id", cleaning.trip_duration().alias("trip_duration"))


def duration_bands(spark: SparkSession, data_dir: str,
                   threshold: int = cleaning.DURATION_CAP_SECONDS) -> DataFrame:
    """Each trip tagged short or long against the threshold (neither at it exactly)."""
    trips = tables.trip_records(spark, data_dir)
    d = cleaning.trip_duration()
    out = trips.select("trip_id", d.alias("trip_duration")).dropDuplicates(["trip_id"])
    return out.withColumn("band", cleaning.duration_band(F.col("trip_duration"), threshold))


# ---- scalar functions ---------------------------------------------------------------

def trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's duration in whole seconds (zero and negative kept)."""
    trips = tables.trip_records(spark, data_dir)
    return trips.select("trip_id", cleaning.trip_duration().alias("trip_duration")) \
        .dropDuplicates(["trip_id"])


def trip_duration_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's duration in whole minutes, truncated toward zero."""
    trips = tables.trip_records(spark, data_dir)
    return trips.select(
        "trip_id", cal.duration_minutes(cleaning.trip_duration()).alias("trip_duration_min")) \
        .dropDuplicates(["trip_id"])


def epoch_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup and dropoff as whole seconds since the epoch (UTC wall clock)."""
    trips = tables.trip_records(spark, data_dir)
    return trips.select(
        "trip_id",
        cal.epoch_seconds(cleaning.PICKUP).alias("pickup_epoch"),
        cal.epoch_seconds(cleaning.DROPOFF).alias("dropoff_epoch")).dropDuplicates(["trip_id"])


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every calendar part of each trip's pickup used by the preparations.

    Copies are removed first, while a row is just an id and a time.
    """
    ts = cleaning.PICKUP
    trips = tables.trip_records(spark, data_dir).select("trip_id", ts).dropDuplicates(["trip_id"])
    return trips.select(
        "trip_id",
        cal.month(ts).alias("pickup_month"),
        cal.day_of_month(ts).alias("pickup_day_of_month"),
        cal.day_of_year(ts).alias("pickup_day_of_year"),
        cal.hour(ts).alias("pickup_hour"),
        cal.minute(ts).alias("pickup_minute"),
        cal.weekday_name(ts).alias("pickup_dow_name"),
        cal.weekday_number(ts).alias("pickup_dow_number"),
    )


def trip_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train / holdout side of every trip, from its key alone."""
    trips = tables.trip_records(spark, data_dir).select("trip_id").distinct()
    out = trips.withColumn("bucket", split_bucket("trip_id"))
    return out.withColumn("split", split_side("bucket"))


# ---- counts and reports ----------------------------------------------------------------

def weekday_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many usable trips start on each weekday."""
    return counting.group_count(prepared_exploratory(spark, data_dir), "pickup_dow")


def vendor_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip records per meter vendor (null is a vendor of its own)."""
    return counting.group_count(tables.trip_records(spark, data_dir), "VendorID")


def distinct_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct meter vendors present (null included when present)."""
    return counting.distinct_values(tables.trip_records(spark, data_dir), "VendorID")


def trip_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the trip records (copies counted) and distinct trip ids."""
    return counting.row_count(tables.trip_records(spark, data_dir))


def trip_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored columns of the trip records with position and type."""
    return counting.schema_rows(spark, tables.trip_records(spark, data_dir))


def trips_via_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip records registered as ``trips`` and read back with SQL text."""
    return counting.sql_over_view(spark, tables.trip_records(spark, data_dir))


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each cleaning rule, plus repeated copies."""
    return cleaning.trip_quality_report(tables.trip_records(spark, data_dir))


def labelled_duration_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled trips whose recorded duration disagrees with the timestamps."""
    return cleaning.labelled_duration_check(tables.labelled_trips(spark, data_dir))


def labelled_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows failing each check that matters for training."""
    return cleaning.labelled_quality_report(tables.labelled_trips(spark, data_dir))
