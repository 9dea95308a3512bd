"""Compact duration profiles per pickup month and zone, kept as a table.

A profile holds the number of trips, their least, largest and total duration, and a
KLL sketch of all durations.  Profiles add up: those of several months answer for the
whole span, and those of a further file are merged into the stored ones.  The table is
as large as months times zones, whatever the number of trips, and is replaced by a new
version with each addition.

A quantile read from a sketch is one of the durations.  With ``SKETCH_SIZE`` its rank is
off by about 0.2% of the trips, however often sketches were merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.sources import versioned

KEYS = ["PULocationID", "pickup_month"]
SKETCH_SIZE = 1600
PROFILE_SCHEMA = "PULocationID int, pickup_month int, n long, least long, largest long, total long, sketch binary"


def _merged(profiles: DataFrame, keys: list) -> DataFrame:
    return profiles.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.min("least").alias("least"), F.max("largest").alias("largest"), F.sum("total").alias("total"),
        F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))


def read_profiles(spark: SparkSession, store: str) -> DataFrame:
    """The stored profiles, one per month and zone."""
    return spark.read.schema(PROFILE_SCHEMA).parquet(versioned.current_path(spark, store))


def add_trips(spark: SparkSession, store: str, trips: DataFrame) -> None:
    """Merge the durations of further trips (``PULocationID``, ``pickup_month``, ``trip_duration``) into the profiles."""
    new = trips.groupBy(*KEYS).agg(
        F.count("*").alias("n"), F.min("trip_duration").alias("least"), F.max("trip_duration").alias("largest"),
        F.sum("trip_duration").alias("total"), F.kll_sketch_agg_bigint("trip_duration", SKETCH_SIZE).alias("sketch"))
    if versioned.current_version(spark, store) is not None:
        new = _merged(read_profiles(spark, store).unionByName(new), KEYS)
    versioned.write_version(spark, new, store)


def profile_of_span(profiles: DataFrame, first_month: int, last_month: int) -> DataFrame:
    """Duration statistics per zone over a span of pickup months, from profiles alone."""
    merged = _merged(profiles.where(F.col("pickup_month").between(first_month, last_month)), ["PULocationID"])
    quartiles = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(p)).alias(name) for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))]
    return merged.select("PULocationID", F.lit(first_month).alias("first_month"), F.lit(last_month).alias("last_month"), "n",
                         F.col("least").alias("min_duration"), (F.col("total") / F.col("n")).alias("mean_duration"),
                         F.col("largest").alias("max_duration"), *quartiles)
