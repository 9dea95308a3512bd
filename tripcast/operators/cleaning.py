"""Row filters and the trip preparations that feed profiling and the models.

Each preparation is one narrow ``select`` + ``where`` over the raw table, so
Catalyst pushes the coordinate predicates into the Parquet scan and prunes the
unused columns; no preparation shuffles.

Preparations (``pickup_day`` differs on purpose, each keeps its own meaning):

* exploratory - four non-zero coordinates; day of year; every duration kept.
* initial     - also drops zero-length trips; day of month; no duration cap.
* full        - initial plus the one-hour cap, and a reproducible split.
* labelled    - trips with a recorded duration, kept under one hour; day of year.
* unlabelled  - trips to score; same calendar parts, nothing dropped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.functions import calendar as cal
from tripcast.functions.split import DEFAULT_HOLDOUT_SHARE, DEFAULT_SEED, with_split
from tripcast.schemas import COORDINATES

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
DURATION_CAP_SECONDS = 3600

PREPARED_COLUMNS = [
    "trip_id", PICKUP, DROPOFF, "passenger_count", *COORDINATES,
    "pickup_month", "pickup_day", "pickup_hour", "pickup_minute", "pickup_dow", "trip_duration",
]
LABELLED_COLUMNS = [
    "id", "passenger_count", *COORDINATES,
    "pickup_month", "pickup_day", "pickup_hour", "pickup_minute", "pickup_dow", "trip_duration",
]
UNLABELLED_COLUMNS = LABELLED_COLUMNS[:-1]


def nonzero_coordinates(columns=COORDINATES) -> Column:
    """All coordinates present and not 0 (-0.0 equals 0, so it is dropped too)."""
    return reduce(lambda a, b: a & b,
                  [F.col(c).isNotNull() & (F.col(c) != F.lit(0.0)) for c in columns])


def any_zero_or_null_coordinate(columns=COORDINATES) -> Column:
    """Any of the four coordinates missing or 0."""
    return ~nonzero_coordinates(columns)


def trip_duration(pickup: str = PICKUP, dropoff: str = DROPOFF) -> Column:
    """Dropoff minus pickup of the raw records, in whole seconds."""
    return cal.duration_seconds(pickup, dropoff)


def filter_nonzero_coords(trips: DataFrame) -> DataFrame:
    """Keep trips whose four coordinates are present and non-zero; copies kept."""
    return trips.where(nonzero_coordinates())


def filter_nonzero_duration(trips: DataFrame, pickup: str = PICKUP, dropoff: str = DROPOFF) -> DataFrame:
    """Drop trips that start and end at the same instant; negative durations stay."""
    return trips.where(F.col(pickup) != F.col(dropoff))


def filter_duration_cap(trips: DataFrame, cap: int = DURATION_CAP_SECONDS,
                        duration: Column | None = None, min_seconds: int | None = None) -> DataFrame:
    """Keep trips with duration strictly under the cap; zero and negative stay
    unless ``min_seconds`` asks for a lower bound (inclusive)."""
    d = trip_duration() if duration is None else duration
    kept = trips.where(d < F.lit(cap))
    return kept if min_seconds is None else kept.where(d >= F.lit(min_seconds))


def duration_band(duration: Column, threshold: int = DURATION_CAP_SECONDS) -> Column:
    """'short' below the threshold, 'long' above it, null exactly at it."""
    return (F.when(duration < threshold, F.lit("short"))
            .when(duration > threshold, F.lit("long")))


def _prepare_records(trips: DataFrame, day: str, keep=()) -> DataFrame:
    out = cal.with_calendar_features(trips, PICKUP, day=day)
    out = out.withColumn("trip_duration", trip_duration())
    return out.select(*PREPARED_COLUMNS, *keep)


def prepare_exploratory(trips: DataFrame) -> DataFrame:
    """Trips with four non-zero coordinates; day of year; all durations kept."""
    return _prepare_records(filter_nonzero_coords(trips), day="year")


def prepare_initial(trips: DataFrame) -> DataFrame:
    """Non-zero coordinates, pickup differs from dropoff; day of month; no cap."""
    kept = filter_nonzero_duration(filter_nonzero_coords(trips))
    return _prepare_records(kept, day="month")


def prepare_full(trips: DataFrame, cap: int = DURATION_CAP_SECONDS,
                 holdout_share: float = DEFAULT_HOLDOUT_SHARE, seed: int = DEFAULT_SEED,
                 keep=(), min_seconds: int | None = None) -> DataFrame:
    """The initial preparation under the cap, with a ``split`` side per trip_id.

    Negative durations stay by default; ``min_seconds`` drops shorter trips.
    ``keep`` names extra raw columns to carry along (e.g. VendorID).
    """
    kept = filter_duration_cap(filter_nonzero_duration(filter_nonzero_coords(trips)), cap,
                               min_seconds=min_seconds)
    return with_split(_prepare_records(kept, day="month", keep=keep), "trip_id", seed, holdout_share)


def prepare_labelled(labelled: DataFrame, cap: int = DURATION_CAP_SECONDS) -> DataFrame:
    """Labelled trips under the cap, with the recorded duration; day of year.

    There is no coordinate filter here, so zeros and nulls reach the model
    input (rows with a null feature are left out at training time).
    """
    kept = labelled.where(F.col("trip_duration") < F.lit(cap))
    out = cal.with_calendar_features(kept, "pickup_datetime", day="year")
    out = out.withColumn("trip_duration", F.col("trip_duration").cast("bigint"))
    return out.select(*LABELLED_COLUMNS)


def prepare_unlabelled(unlabelled: DataFrame) -> DataFrame:
    """Unlabelled trips with the same calendar parts (day of year); nothing dropped."""
    out = cal.with_calendar_features(unlabelled, "pickup_datetime", day="year")
    return out.select(*UNLABELLED_COLUMNS)


def trip_quality_report(trips: DataFrame, cap: int = DURATION_CAP_SECONDS) -> DataFrame:
    """Rows failing each cleaning rule, counted independently, in one job.

    Rows sharing a trip_id are identical copies, so ``repeated_copy`` is rows
    minus distinct trip_ids.  The distinct count is a subquery of its own: it
    reads and shuffles only the 8-byte key, pre-aggregated map-side, so a
    heavily copied trip collapses before the exchange.
    """
    d = trip_duration()
    distinct_trips = trips.select("trip_id").distinct().agg(F.count("trip_id")).scalar()
    wide = trips.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(any_zero_or_null_coordinate()).alias("zero_or_null_coordinate"),
        F.count_if(d == 0).alias("same_pickup_dropoff"),
        F.count_if(d < 0).alias("negative_duration"),
        F.count_if(d >= cap).alias("duration_3600_or_more"),
        F.count_if(F.col("passenger_count").isNull()).alias("null_passenger_count"),
        F.count_if(nonzero_coordinates() & (F.col(PICKUP) != F.col(DROPOFF))).alias("kept_initial"),
        F.count_if(nonzero_coordinates() & (F.col(PICKUP) != F.col(DROPOFF)) & (d < cap)).alias("kept_full"),
    ).withColumn("repeated_copy", F.col("total") - distinct_trips)
    rules = ["total", "repeated_copy", "zero_or_null_coordinate", "same_pickup_dropoff",
             "negative_duration", "duration_3600_or_more", "null_passenger_count",
             "kept_initial", "kept_full"]
    return _rules_to_rows(wide, rules)


def _rules_to_rows(wide: DataFrame, rules: list[str]) -> DataFrame:
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("rows")) for r in rules])))


def labelled_duration_check(labelled: DataFrame) -> DataFrame:
    """Labelled trips whose recorded duration differs from dropoff minus pickup."""
    derived = cal.duration_seconds("pickup_datetime", "dropoff_datetime")
    out = labelled.select(
        "id", F.col("trip_duration").cast("bigint").alias("trip_duration"), derived.alias("derived"))
    return (out.where(F.col("trip_duration") != F.col("derived"))
               .withColumn("difference", F.col("trip_duration") - F.col("derived")))


LABELLED_FEATURE_INPUTS = ["passenger_count", *COORDINATES]


def labelled_quality_report(labelled: DataFrame, cap: int = DURATION_CAP_SECONDS) -> DataFrame:
    """Labelled rows failing each check relevant to training, in one pass."""
    derived = cal.duration_seconds("pickup_datetime", "dropoff_datetime")
    kept = F.col("trip_duration") < cap
    no_null_input = reduce(lambda a, b: a & b,
                           [F.col(c).isNotNull() for c in LABELLED_FEATURE_INPUTS + ["pickup_datetime"]])
    wide = labelled.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("trip_duration") >= cap).alias("duration_3600_or_more"),
        F.count_if(F.col("trip_duration") != derived).alias("label_disagrees"),
        F.count_if(any_zero_or_null_coordinate()).alias("zero_or_null_coordinate"),
        F.count_if(F.col("passenger_count").isNull()).alias("null_passenger_count"),
        F.count_if(kept).alias("kept_labelled"),
        F.count_if(kept & no_null_input).alias("trainable"),
    )
    return _rules_to_rows(wide, ["total", "duration_3600_or_more", "label_disagrees",
                                 "zero_or_null_coordinate", "null_passenger_count",
                                 "kept_labelled", "trainable"])
