"""Trip records kept as one table by pickup month, one row per trip.

Further files are appended: trips that the table already holds are left out, so
adding a file twice, or again after a failure, changes nothing, and months that a
file doesn't touch are neither read nor written.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.functions import calendar as cal
from tripcast.operators.cleaning import PICKUP
from tripcast.schemas import TRIP_RECORD_SCHEMA

MONTH_KEYS = ["pickup_year", "pickup_month"]
STORE_SCHEMA = T.StructType(TRIP_RECORD_SCHEMA.fields + [T.StructField(k, T.IntegerType()) for k in MONTH_KEYS])


def read_trips(spark: SparkSession, store: str) -> DataFrame:
    """All stored trips."""
    return spark.read.schema(STORE_SCHEMA).parquet(store).select(STORE_SCHEMA.fieldNames())


def add_trips(spark: SparkSession, store: str, trips: DataFrame) -> None:
    """Append the trips that ``store`` doesn't hold yet, each once."""
    month = F.coalesce(F.col("pickup_year") * 12 + F.col("pickup_month"), F.lit(-1))
    new = trips.withColumns({"pickup_year": F.year(PICKUP), "pickup_month": cal.month(PICKUP)})
    try:
        stored = read_trips(spark, store)
    except AnalysisException:  # nothing stored so far
        stored = None
    if stored is not None:
        touched = [row[0] for row in new.select(month).distinct().collect()]
        new = new.join(stored.where(month.isin(touched)).select("trip_id"), "trip_id", "left_anti")
    (new.dropDuplicates(["trip_id"]).select(STORE_SCHEMA.fieldNames())
        .hint("rebalance", *MONTH_KEYS).write.mode("append").partitionBy(*MONTH_KEYS).parquet(store))
