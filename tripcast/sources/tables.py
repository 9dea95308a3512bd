"""Readers for the stored trip tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_RECORDS = "trip_records"
TRIP_LINES = "trip_lines"
LABELLED_TRIPS = "labelled_trips"
UNLABELLED_TRIPS = "unlabelled_trips"


def table_path(data_dir: str, name: str) -> str:
    """Location of one stored table under the data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table; Parquet keeps column pruning and filter pushdown."""
    return spark.read.parquet(table_path(data_dir, name))


def trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trip records from the monthly trip files."""
    return read_table(spark, data_dir, TRIP_RECORDS)


def trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV text of trip files, one row per physical line."""
    return read_table(spark, data_dir, TRIP_LINES)


def labelled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with a recorded duration (the training label)."""
    return read_table(spark, data_dir, LABELLED_TRIPS)


def unlabelled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips to be scored (no dropoff time or duration)."""
    return read_table(spark, data_dir, UNLABELLED_TRIPS)
