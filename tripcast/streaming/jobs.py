"""Continuous versions of ingestion, preparation, weekday counting and scoring.

Each job reads files as they land in a folder, applies the same operators as
the batch jobs, and keeps its progress in a checkpoint folder, so a restart
resumes where the last committed micro-batch ended:

* ingestion and preparation are stateless per row and append through the
  file sink, whose commit log makes output exactly-once;
* weekday counting keeps seven running counts in the state store (no
  watermark: late rows still count) and publishes the small result table as
  a new committed version on every batch, which is safe when a batch is
  replayed;
* scoring loads the saved model once and appends predictions;
* removing copies remembers the trip ids of the newest monthly file only.

``trigger_once=True`` (Spark's available-now trigger) drains what has landed
and stops, which suits scheduled runs and tests; otherwise the query keeps
polling every ``interval``.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripcast.operators import cleaning, counting, models
from tripcast.plans import trip_jobs
from tripcast.schemas import LINES_SCHEMA, TRIP_RECORD_SCHEMA, UNLABELLED_SCHEMA
from tripcast.sources import csv_lines, versioned


def _source(spark: SparkSession, landing: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(landing)


def _start(writer, trigger_once: bool, interval: str) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime=interval)
    return writer.start()


def ingest_lines_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                        max_files: int | None = None, trigger_once: bool = True,
                        interval: str = "1 minute") -> StreamingQuery:
    """Parse raw trip lines as they land; typed trips and quarantined lines
    are appended under ``out`` (``outcome=parsed`` / ``outcome=quarantine``),
    the same layout as the batch ingestion."""
    lines = _source(spark, landing, LINES_SCHEMA, max_files)
    rows = csv_lines.outcome_rows(lines)
    writer = (rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
                  .partitionBy("outcome").outputMode("append").option("path", out))
    return _start(writer, trigger_once, interval)


def prepare_full_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                        max_files: int | None = None, trigger_once: bool = True,
                        interval: str = "1 minute") -> StreamingQuery:
    """Final cleaning of arriving trip records into train and holdout tables
    (``split=train`` / ``split=holdout`` under ``out``).  A row's side depends
    only on its trip_id, so arrival order and batching never change it."""
    trips = _source(spark, landing, TRIP_RECORD_SCHEMA, max_files)
    prepared = cleaning.prepare_full(trips)
    writer = (prepared.writeStream.format("parquet").option("checkpointLocation", checkpoint)
                      .partitionBy("split").outputMode("append").option("path", out))
    return _start(writer, trigger_once, interval)


def weekday_counts_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                          max_files: int | None = None, trigger_once: bool = True,
                          interval: str = "1 minute") -> StreamingQuery:
    """Running counts of exploratory-prepared trips per pickup weekday.

    The state holds one count per weekday; each micro-batch publishes the
    whole seven-row result as a new committed version of ``out``, so
    replaying a batch after a restart cannot double-count, and readers always
    see one complete table.
    """
    trips = _source(spark, landing, TRIP_RECORD_SCHEMA, max_files)
    counts = counting.group_count(cleaning.prepare_exploratory(trips), "pickup_dow")

    def publish(batch: DataFrame, batch_id: int) -> None:
        versioned.write_version(spark, batch, out)

    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
                    .foreachBatch(publish))
    return _start(writer, trigger_once, interval)


def distinct_trips_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                          max_files: int | None = None, trigger_once: bool = True,
                          interval: str = "1 minute") -> StreamingQuery:
    """Append one copy of every arriving trip to ``out``, with ``late``: picked up before its file's month.

    Monthly files arrive one after the other, and copies of a trip stand in one file.
    Time is therefore the month of the file, not of the pickup: however old a trip, it
    is never too late, and once a newer file has begun the ids of older ones are
    forgotten.  Ids from files without a month in their name are kept for good.
    """
    trips = _source(spark, landing, TRIP_RECORD_SCHEMA, max_files)
    month = F.regexp_extract("source_file", r"([0-9]{4}-[0-9]{2})\.csv\z", 1)
    began = F.try_to_timestamp(F.concat(month, F.lit("-01 UTC")), F.lit("yyyy-MM-dd VV"))
    late = F.trunc(cleaning.PICKUP, "month") < F.try_to_date(F.concat(month, F.lit("-01")))
    # A day's delay keeps the newest file's own month open.
    once = (trips.withColumns({"late": late, "file_month": began}).withWatermark("file_month", "1 day")
            .dropDuplicates(["trip_id", "file_month"]).drop("file_month"))
    writer = (once.writeStream.format("parquet").option("checkpointLocation", checkpoint)
                  .outputMode("append").option("path", out))
    return _start(writer, trigger_once, interval)


def score_unlabelled_stream(spark: SparkSession, landing: str, model_path: str, out: str,
                            checkpoint: str, max_files: int | None = None,
                            trigger_once: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Score unlabelled trips as they land with a saved duration model,
    loaded once; predictions (id, prediction) are appended to ``out``."""
    model = PipelineModel.load(model_path)
    trips = _source(spark, landing, UNLABELLED_SCHEMA, max_files)
    scored = models.predict(model, cleaning.prepare_unlabelled(trips), keep=["id"])
    writer = (scored.writeStream.format("parquet").option("checkpointLocation", checkpoint)
                    .outputMode("append").option("path", out))
    return _start(writer, trigger_once, interval)


def run_to_end(query: StreamingQuery, timeout_seconds: int | None = None) -> None:
    """Wait for an available-now query to drain its input, however long it takes
    unless a limit is given; surface failures."""
    query.awaitTermination(timeout_seconds)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_seconds}s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """Typed trips appended by the ingestion stream (the sink's committed files)."""
    return csv_lines.read_outcome(spark, out, csv_lines.OUTCOME_PARSED).select(*csv_lines.PARSED_COLUMNS)


def read_quarantined(spark: SparkSession, out: str) -> DataFrame:
    """Malformed lines set aside by the ingestion stream."""
    return csv_lines.read_outcome(spark, out, csv_lines.OUTCOME_QUARANTINE).select(
        "source_file", "line_no", "line", "reason")


def read_prepared(spark: SparkSession, out: str) -> DataFrame:
    """Both sides appended by the preparation stream."""
    return trip_jobs.read_full_sides(spark, out)


def read_counts(spark: SparkSession, out: str) -> DataFrame:
    """The newest published weekday counts."""
    return spark.read.parquet(versioned.current_path(spark, out)).select("pickup_dow", "n")


def read_distinct_trips(spark: SparkSession, out: str) -> DataFrame:
    """Trips appended once each."""
    return spark.read.schema(T.StructType([*TRIP_RECORD_SCHEMA.fields, T.StructField("late", T.BooleanType())])).parquet(out)


def read_scores(spark: SparkSession, out: str) -> DataFrame:
    """Predictions appended by the scoring stream."""
    return spark.read.parquet(out).select("id", "prediction")
