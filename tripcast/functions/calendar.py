"""Calendar and duration expressions over zone-less trip timestamps.

All helpers return Column expressions, so they stay inside whole-stage
codegen and Catalyst can fold, prune and push around them.  Times carry no
zone (``timestamp_ntz``): parts are read from the wall clock as written and a
duration is a plain difference, with no daylight-saving shift.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00, reading the time as UTC wall clock.

    Rounded down, so times before 1970 give negative values.
    """
    micro = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), _c(ts).cast("timestamp_ntz"))
    return F.floor(micro / F.lit(1_000_000)).cast("bigint")


def format_epoch(seconds: str | Column, pattern: str, as_int: bool = False) -> Column:
    """Epoch seconds as text in a datetime pattern (UTC wall clock), e.g.
    'MM' or 'EEE'; ``as_int`` turns numeric text into an int, null when the
    text is not a number."""
    text = F.from_unixtime(_c(seconds), pattern)
    return text.try_cast("int") if as_int else text


def duration_seconds(pickup: str | Column, dropoff: str | Column) -> Column:
    """Dropoff minus pickup in whole seconds; zero and negative stay as they are."""
    return (epoch_seconds(dropoff) - epoch_seconds(pickup)).cast("bigint")


def duration_minutes(seconds: str | Column) -> Column:
    """Whole minutes truncated toward zero (119 s -> 1, -119 s -> -1)."""
    s = _c(seconds).cast("bigint")
    return (F.when(s >= 0, F.floor(s / 60)).otherwise(-F.floor(-s / 60))).cast("int")


def month(ts: str | Column) -> Column:
    """Month of the year, 1-12."""
    return F.month(_c(ts)).cast("int")


def day_of_month(ts: str | Column) -> Column:
    """Day of the month, 1-31."""
    return F.dayofmonth(_c(ts)).cast("int")


def day_of_year(ts: str | Column) -> Column:
    """Day of the year, 1-366."""
    return F.dayofyear(_c(ts)).cast("int")


def hour(ts: str | Column) -> Column:
    """Hour of the day, 0-23."""
    return F.hour(_c(ts)).cast("int")


def minute(ts: str | Column) -> Column:
    """Minute of the hour, 0-59."""
    return F.minute(_c(ts)).cast("int")


def weekday_name(ts: str | Column) -> Column:
    """English three-letter weekday with an initial capital, 'Sun' to 'Sat'."""
    return F.date_format(_c(ts), "EEE")


def weekday_number(ts: str | Column) -> Column:
    """1 for Sunday up to 7 for Saturday."""
    return F.dayofweek(_c(ts)).cast("int")


# Weekday names accepted by day_to_int, full and three-letter, lower case,
# with their numbers (Sunday 1 ... Saturday 7).
WEEKDAY_NUMBERS = {
    "sunday": 1, "monday": 2, "tuesday": 3, "wednesday": 4,
    "thursday": 5, "friday": 6, "saturday": 7,
    "sun": 1, "mon": 2, "tue": 3, "wed": 4, "thu": 5, "fri": 6, "sat": 7,
}


def _weekday_map() -> Column:
    pairs = []
    for name, number in WEEKDAY_NUMBERS.items():
        pairs += [F.lit(name), F.lit(number)]
    return F.create_map(*pairs)


def day_to_int(text: str | Column) -> Column:
    """Weekday name, full or short, any case, to 1 (Sunday) .. 7 (Saturday).

    No trimming: any other text, white space included, and null give null.
    A map lookup keeps this a JVM expression rather than a Python UDF.
    """
    return F.try_element_at(_weekday_map(), F.lower(_c(text))).cast("int")


def register_sql_functions(spark: SparkSession) -> None:
    """Expose ``day_to_int`` to SQL text as a session function."""
    pairs = ", ".join(f"'{k}', {v}" for k, v in WEEKDAY_NUMBERS.items())
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION day_to_int(d STRING) RETURNS INT "
        f"RETURN try_element_at(map({pairs}), lower(d))")


def with_calendar_features(df, ts: str, day: str = "month"):
    """Append pickup_month, pickup_day, pickup_hour, pickup_minute, pickup_dow.

    ``day`` chooses what pickup_day means: 'month' (1-31) or 'year' (1-366);
    both meanings are in use by the different preparations.
    """
    if day not in ("month", "year"):
        raise ValueError("day must be 'month' or 'year'")
    day_col = day_of_month(ts) if day == "month" else day_of_year(ts)
    return df.withColumns({
        "pickup_month": month(ts),
        "pickup_day": day_col,
        "pickup_hour": hour(ts),
        "pickup_minute": minute(ts),
        "pickup_dow": weekday_name(ts),
    })
