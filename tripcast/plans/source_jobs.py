"""Jobs over raw trip CSV text and CSV exports.

Raw files arrive as a table of lines ``(source_file, line_no, line)``; these
jobs validate, parse, quarantine and count them.  Export jobs write one-file
CSV folders for single-machine tools and read them back to prove the round
trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions.split import DEFAULT_HOLDOUT_SHARE, with_split
from tripcast.operators import cleaning
from tripcast.session import fresh_dir
from tripcast.plans import trip_jobs
from tripcast.schemas import TRIP_RECORD_SCHEMA
from tripcast.sources import csv_files, csv_lines, tables, trip_store

HEADER_LINE_COUNTS_SQL = """
SELECT count(*) AS total_lines,
       count(*) FILTER (starts_with(line, 'VendorID,tpep_pickup_datetime,')) AS header_lines,
       count(*) - count(*) FILTER (starts_with(line, 'VendorID,tpep_pickup_datetime,')) AS other_lines
FROM trip_lines"""

# The line rules in plain SQL: split at commas, strip a wholly quoting pair of
# double quotes, then check every non-empty field against its type.
_FIELDS_SQL = r"""
WITH f AS (
  SELECT source_file, line_no, line,
         list_transform(string_split(line, ','),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN substr(x, 2, length(x) - 2) ELSE x END) AS v
  FROM trip_lines),
k AS (
  SELECT *,
    CASE WHEN starts_with(line, 'VendorID,tpep_pickup_datetime,') THEN 'header'
         WHEN line = '' THEN 'blank'
         WHEN len(v) != 14 THEN 'field_count'
         WHEN NOT (
           list_bool_and([v[i] = '' OR (regexp_full_match(v[i], '[+-]?[0-9]+') AND TRY_CAST(v[i] AS INTEGER) IS NOT NULL)
                          FOR i IN [1, 4, 8, 12]])
           AND list_bool_and([v[i] = '' OR regexp_full_match(v[i], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                              FOR i IN [5, 6, 7, 10, 11, 13, 14]])
           AND list_bool_and([v[i] = '' OR (regexp_full_match(v[i], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                              AND TRY_STRPTIME(v[i], '%Y-%m-%d %H:%M:%S') IS NOT NULL) FOR i IN [2, 3]]))
           THEN 'bad_value'
         ELSE 'parsed' END AS kind
  FROM f)"""

LINE_KIND_REPORT_SQL = _FIELDS_SQL + """
SELECT source_file, count(*) AS lines,
       count(*) FILTER (kind = 'header') AS header_lines,
       count(*) FILTER (kind = 'blank') AS blank_lines,
       count(*) FILTER (kind IN ('field_count', 'bad_value')) AS malformed_lines,
       count(*) FILTER (kind = 'parsed') AS parsed_rows
FROM k GROUP BY source_file"""

QUARANTINE_SQL = _FIELDS_SQL + """
SELECT source_file, line_no, line, kind AS reason FROM k WHERE kind IN ('field_count', 'bad_value')"""

INGEST_SQL = _FIELDS_SQL + """
SELECT source_file, line_no,
       TRY_CAST(nullif(v[1], '') AS INTEGER) AS VendorID,
       TRY_STRPTIME(nullif(v[2], ''), '%Y-%m-%d %H:%M:%S') AS tpep_pickup_datetime,
       TRY_STRPTIME(nullif(v[3], ''), '%Y-%m-%d %H:%M:%S') AS tpep_dropoff_datetime,
       TRY_CAST(nullif(v[4], '') AS INTEGER) AS passenger_count,
       TRY_CAST(nullif(v[5], '') AS DOUBLE) AS trip_distance,
       TRY_CAST(nullif(v[6], '') AS DOUBLE) AS pickup_longitude,
       TRY_CAST(nullif(v[7], '') AS DOUBLE) AS pickup_latitude,
       TRY_CAST(nullif(v[8], '') AS INTEGER) AS RatecodeID,
       nullif(v[9], '') AS store_and_fwd_flag,
       TRY_CAST(nullif(v[10], '') AS DOUBLE) AS dropoff_longitude,
       TRY_CAST(nullif(v[11], '') AS DOUBLE) AS dropoff_latitude,
       TRY_CAST(nullif(v[12], '') AS INTEGER) AS payment_type,
       TRY_CAST(nullif(v[13], '') AS DOUBLE) AS fare_amount,
       TRY_CAST(nullif(v[14], '') AS DOUBLE) AS total_amount
FROM k WHERE kind = 'parsed'"""


ANALYSIS_SAMPLE_SQL = f"""
SELECT * FROM ({trip_jobs.PREPARE_INITIAL_SQL})
WHERE (('0x' || substr(md5('5043:' || trip_id::VARCHAR), 1, 8))::BIGINT % 10000) >= 9995"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.trip_lines(spark, data_dir)


def ingested_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw trip lines into typed trips (written, then read back)."""
    out = fresh_dir(spark, "ingested-trips")
    csv_lines.ingest_lines(spark, tables.table_path(data_dir, tables.TRIP_LINES), out)
    return csv_lines.read_ingested_trips(spark, out)


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed raw lines with location and reason, written beside the trips."""
    out = fresh_dir(spark, "ingested-trips")
    csv_lines.ingest_lines(spark, tables.table_path(data_dir, tables.TRIP_LINES), out)
    return csv_lines.read_quarantine(spark, out)


def line_kind_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw file: header, blank, malformed and parsed line counts."""
    return csv_lines.line_kind_report(_lines(spark, data_dir))


def header_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with and without the CSV header text at their start."""
    return csv_lines.header_line_counts(_lines(spark, data_dir))


def exported_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the trip records as CSV part files, each with a header, and read them back."""
    trips = tables.trip_records(spark, data_dir)
    out = fresh_dir(spark, "trip-records-csv")
    csv_files.write_csv_parts(trips, out)
    return csv_files.read_single_csv(spark, out, trips.schema)


MONTHLY_TRIPS_SQL = f"""
SELECT DISTINCT {", ".join(TRIP_RECORD_SCHEMA.fieldNames())},
       year(tpep_pickup_datetime)::INT AS pickup_year, month(tpep_pickup_datetime)::INT AS pickup_month
FROM trip_records"""


def monthly_trips(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The trip records as a table by pickup month, one row per trip: the earlier
    monthly files are stored first, then the newest one is added."""
    trips = tables.trip_records(spark, data_dir)
    newest = F.lit(trips.agg(F.max("source_file")).first()[0])
    store = store or fresh_dir(spark, "trip-store")
    trip_store.add_trips(spark, store, trips.where(~F.col("source_file").eqNullSafe(newest)))
    trip_store.add_trips(spark, store, trips.where(F.col("source_file").eqNullSafe(newest)))
    return trip_store.read_trips(spark, store)


def analysis_sample(spark: SparkSession, data_dir: str,
                    holdout_share: float = DEFAULT_HOLDOUT_SHARE) -> DataFrame:
    """Export the small holdout side of the uncapped preparation as one CSV file.

    The sample is a reproducible key-hash side, so the file holds the same
    trips whatever the cluster layout.  Returned rows are the file read back.
    """
    prepared = cleaning.prepare_initial(tables.trip_records(spark, data_dir))
    sample = with_split(prepared, holdout_share=holdout_share) \
        .where(F.col("split") == "holdout").drop("split")
    out = fresh_dir(spark, "analysis-sample")
    csv_files.write_single_csv(sample, out)
    return csv_files.read_single_csv(spark, out, sample.schema)
