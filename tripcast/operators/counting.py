"""Counts, distinct values, schema listing and SQL access over trip tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions.calendar import register_sql_functions


def row_count(trips: DataFrame, key: str = "trip_id") -> DataFrame:
    """Rows (copies counted) and distinct keys, in one aggregation."""
    return trips.agg(F.count(F.lit(1)).alias("n"),
                     F.count_distinct(key).alias("distinct_trip_ids"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column; null is a value of its own."""
    return df.select(column).distinct()


def group_count(df: DataFrame, column: str, name: str = "n") -> DataFrame:
    """Rows per value of one column (null is one group), copies counted.

    The partial count runs map-side, so the shuffle carries one row per value
    and partition however skewed the column is.
    """
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def schema_rows(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The columns of a table as rows: position, name and simple type name."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


# Query text used to read a registered trip table back in full; the block
# comment shows comments are allowed inside the text.
SELECT_ALL_TRIPS = "select /* every stored column, copies kept */ * from trips"


def sql_over_view(spark: SparkSession, trips: DataFrame, view: str = "trips",
                  query: str = SELECT_ALL_TRIPS) -> DataFrame:
    """Register a table under a session name and run SQL text against it."""
    trips.createOrReplaceTempView(view)
    register_sql_functions(spark)
    return spark.sql(query)
