import datetime as dt

import pytest
from pyspark.sql import functions as F

from row_helpers import assert_same_rows, duckdb_rows, spark_rows
from tripcast.functions import calendar as cal
from tripcast.functions.split import split_bucket, with_split
from tripcast.operators import cleaning
from tripcast.plans import trip_jobs as J

ORACLE_CASES = [
    (J.prepared_exploratory, J.PREPARE_EXPLORATORY_SQL),
    (J.prepared_initial, J.PREPARE_INITIAL_SQL),
    (J.prepared_labelled, J.PREPARE_LABELLED_SQL),
    (J.prepared_unlabelled, J.PREPARE_UNLABELLED_SQL),
    (J.weekday_trip_counts, J.WEEKDAY_TRIP_COUNTS_SQL),
    (J.vendor_trip_counts, J.VENDOR_TRIP_COUNTS_SQL),
    (J.distinct_vendors, J.DISTINCT_VENDORS_SQL),
    (J.trip_row_count, J.ROW_COUNT_SQL),
    (J.trips_via_sql, J.SELECT_ALL_TRIPS_SQL),
    (J.nonzero_coordinate_trips, J.FILTER_NONZERO_COORDS_SQL),
    (J.nonzero_duration_trips, J.FILTER_NONZERO_DURATION_SQL),
    (J.capped_duration_trips, J.FILTER_DURATION_CAP_SQL),
    (J.duration_bands, J.FILTER_DURATION_BAND_SQL),
    (J.trip_durations, J.TRIP_DURATION_SECONDS_SQL),
    (J.trip_duration_minutes, J.TRIP_DURATION_MINUTES_SQL),
    (J.epoch_times, J.EPOCH_SECONDS_SQL),
    (J.calendar_parts, J.CALENDAR_FEATURES_SQL),
    (J.trip_splits, J.RANDOM_SPLIT_SQL),
    (J.trip_quality_report, J.TRIP_QUALITY_REPORT_SQL),
    (J.labelled_duration_check, J.LABELLED_DURATION_CHECK_SQL),
    (J.labelled_quality_report, J.LABELLED_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_job_matches_reference_sql(spark, sf01, job, sql):
    assert_same_rows(spark_rows(job(spark, sf01)), duckdb_rows(sf01, sql))


def test_prepare_full_sides_match_sql_and_are_written(spark, sf01):
    df = J.prepared_full_sides(spark, sf01)
    assert df.columns == cleaning.PREPARED_COLUMNS + ["split"]
    assert_same_rows(spark_rows(df), duckdb_rows(sf01, J.PREPARE_FULL_SQL))


def test_weekday_counts_on_odd_rows(spark, data_root):
    odd = f"{data_root}/odd"
    assert_same_rows(spark_rows(J.weekday_trip_counts(spark, odd)),
                     duckdb_rows(odd, J.WEEKDAY_TRIP_COUNTS_SQL))
    assert_same_rows(spark_rows(J.trip_quality_report(spark, odd)),
                     duckdb_rows(odd, J.TRIP_QUALITY_REPORT_SQL))


def test_calendar_parts_of_one_time(spark):
    df = spark.createDataFrame([(dt.datetime(2016, 6, 5, 10, 0, 0),)], "t timestamp_ntz")
    row = df.select(cal.day_of_month("t"), cal.day_of_year("t"), cal.weekday_name("t"),
                    cal.weekday_number("t")).first()
    assert tuple(row) == (5, 157, "Sun", 1)


def test_durations_and_minutes_truncate_toward_zero(spark):
    df = spark.createDataFrame([(119,), (-119,), (59,), (-60,), (0,)], "s long")
    got = [r[0] for r in df.select(cal.duration_minutes("s")).collect()]
    assert got == [1, -1, 0, -1, 0]


def test_epoch_before_1970_is_negative(spark):
    df = spark.createDataFrame([(dt.datetime(1969, 12, 31, 23, 59, 59),)], "t timestamp_ntz")
    assert df.select(cal.epoch_seconds("t")).first()[0] == -1


def test_day_to_int_accepts_both_forms_and_no_trimming(spark):
    df = spark.createDataFrame([("SUNDAY",), ("Sat",), ("x",), (None,), ("Sunday ",), ("fri",)], "d string")
    got = [r[0] for r in df.select(cal.day_to_int("d")).collect()]
    assert got == [1, 7, None, None, None, 6]
    cal.register_sql_functions(spark)
    assert spark.sql("select day_to_int('wednesday')").first()[0] == 4


def test_duration_filters_and_bands(spark):
    df = spark.createDataFrame([(d,) for d in [-60, 0, 3599, 3600, 3601]], "d long")
    kept = sorted(r[0] for r in cleaning.filter_duration_cap(df, 3600, F.col("d")).collect())
    assert kept == [-60, 0, 3599]
    bands = [r[0] for r in df.orderBy("d").select(cleaning.duration_band(F.col("d"))).collect()]
    assert bands == ["short", "short", "short", None, "long"]


def test_split_is_independent_of_partitioning(spark, sf01):
    trips = spark.read.parquet(f"{sf01}/trip_records.parquet").select("trip_id")
    a = with_split(trips, holdout_share=0.2)
    b = with_split(trips.repartition(13), holdout_share=0.2)
    diff = a.exceptAll(b).count() + b.exceptAll(a).count()
    assert diff == 0
    sides = {r["split"]: r["count"] for r in a.groupBy("split").count().collect()}
    assert set(sides) == {"train", "holdout"}
    copies = a.groupBy("trip_id").agg(F.count_distinct("split").alias("k")).where("k > 1").count()
    assert copies == 0


def test_split_bucket_known_value(spark):
    # md5('5043:1') starts with the hex digits below; the bucket is their value mod 10000.
    import hashlib
    want = int(hashlib.md5(b"5043:1").hexdigest()[:8], 16) % 10000
    got = spark.range(1, 2).select(split_bucket("id")).first()[0]
    assert got == want


def test_schema_rows_lists_stored_columns(spark, sf01):
    rows = spark_rows(J.trip_schema(spark, sf01))
    assert rows[0] == (1, "trip_id", "bigint")
    assert (3, "tpep_pickup_datetime", "timestamp_ntz") in rows
    assert len(rows) == 18


def test_format_epoch_parts(spark):
    df = spark.createDataFrame([(1465120800,)], "s long")  # 2016-06-05 10:00:00 UTC
    row = df.select(cal.format_epoch("s", "MM", as_int=True), cal.format_epoch("s", "EEE"),
                    cal.format_epoch("s", "HH", as_int=True), cal.format_epoch("s", "EEE", as_int=True)).first()
    assert tuple(row) == (6, "Sun", 10, None)


def test_prepare_full_minimum_duration(spark, sf01):
    trips = spark.read.parquet(f"{sf01}/trip_records.parquet")
    assert cleaning.prepare_full(trips).where("trip_duration < 0").count() > 0
    assert cleaning.prepare_full(trips, min_seconds=1).where("trip_duration < 1").count() == 0
