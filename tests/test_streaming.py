import tempfile

import pytest
from pyspark.sql import functions as F

from row_helpers import assert_same_rows, spark_rows
from tripcast.operators import cleaning, counting
from tripcast.plans import model_jobs
from tripcast.sources import csv_lines, tables
from tripcast.streaming import jobs


def land(df, landing, pieces, seed):
    """Write rows as several files, in random order, into the landing folder."""
    dealt = df.withColumn("_c", F.floor(F.rand(seed) * pieces).cast("int"))
    dealt.repartition(pieces, "_c").drop("_c").write.mode("append").parquet(landing)


def waves(df, n=2, seed=3):
    tagged = df.withColumn("_w", F.floor(F.rand(seed) * n).cast("int"))
    return [tagged.where(F.col("_w") == i).drop("_w") for i in range(n)]


def fresh():
    return tempfile.mkdtemp(prefix="stream-")


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_stream_ingest_equals_batch_after_restart(spark, odd):
    lines = tables.trip_lines(spark, odd)
    landing, out, ckpt = fresh() + "/in", fresh() + "/out", fresh() + "/ckpt"
    for i, wave in enumerate(waves(lines)):
        land(wave, landing, 3, i)
        jobs.run_to_end(jobs.ingest_lines_stream(spark, landing, out, ckpt, max_files=1))
    # a rerun with nothing new must not add rows
    jobs.run_to_end(jobs.ingest_lines_stream(spark, landing, out, ckpt, max_files=1))
    got = spark_rows(jobs.read_ingested(spark, out))
    want = spark_rows(csv_lines.parse_lines(lines))
    assert_same_rows(got, want)
    quarantined = jobs.read_quarantined(spark, out).count()
    assert quarantined == csv_lines.malformed_lines(lines).count()


def test_stream_prepare_full_equals_batch(spark, odd):
    trips = tables.trip_records(spark, odd)
    landing, out, ckpt = fresh() + "/in", fresh() + "/out", fresh() + "/ckpt"
    for i, wave in enumerate(waves(trips)):
        land(wave, landing, 2, i)
        jobs.run_to_end(jobs.prepare_full_stream(spark, landing, out, ckpt, max_files=1))
    got = spark_rows(jobs.read_prepared(spark, out))
    want = spark_rows(cleaning.prepare_full(trips))
    assert_same_rows(got, want)


def test_stream_weekday_counts_equal_batch(spark, odd):
    trips = tables.trip_records(spark, odd)
    landing, out, ckpt = fresh() + "/in", fresh() + "/out", fresh() + "/ckpt"
    for i, wave in enumerate(waves(trips, 3)):
        land(wave, landing, 2, i)
        jobs.run_to_end(jobs.weekday_counts_stream(spark, landing, out, ckpt, max_files=1))
    got = spark_rows(jobs.read_counts(spark, out))
    want = spark_rows(counting.group_count(cleaning.prepare_exploratory(trips), "pickup_dow"))
    assert_same_rows(got, want)


def test_stream_scores_equal_batch(spark, sf001):
    sides = model_jobs.full_sides(spark, sf001, holdout_share=0.2)
    path = model_jobs.train_and_save(spark, sf001, sides)["full"]
    unlabelled = tables.unlabelled_trips(spark, sf001)
    landing, out, ckpt = fresh() + "/in", fresh() + "/out", fresh() + "/ckpt"
    for i, wave in enumerate(waves(unlabelled)):
        land(wave, landing, 2, i)
        jobs.run_to_end(jobs.score_unlabelled_stream(spark, landing, path, out, ckpt, max_files=1))
    got = spark_rows(jobs.read_scores(spark, out))
    want = spark_rows(model_jobs.score_unlabelled_with(spark, sf001, path))
    assert_same_rows(got, want)
    assert len({r[0] for r in got}) == len(got)


def trip_files(spark, data, names):
    """All rows of the stored trips, dealt to files of the given names; copies stay in one file."""
    trips = tables.trip_records(spark, data)
    pick = F.pmod(F.xxhash64("trip_id"), F.lit(len(names)))
    return trips.withColumn("source_file", F.element_at(F.array(*map(F.lit, names)), (pick + 1).cast("int")))


def test_each_trip_is_kept_once_across_batches_and_restarts(spark, odd):
    names = ["yellow_2016-02.csv", "yellow_2016-03.csv", "yellow_2016-05.csv", "yellow_rest.csv"]
    trips = trip_files(spark, odd, names)
    landing, out, ckpt = fresh() + "/in", fresh() + "/out", fresh() + "/ckpt"
    for name in names:
        for i, wave in enumerate(waves(trips.where(F.col("source_file") == name))):
            land(wave, landing, 3, i)
            jobs.run_to_end(jobs.distinct_trips_stream(spark, landing, out, ckpt, max_files=1))
    jobs.run_to_end(jobs.distinct_trips_stream(spark, landing, out, ckpt))     # nothing new
    month = F.regexp_extract("source_file", r"(\d{4}-\d\d)\.csv$", 1)
    late = F.when(month != "", F.date_format("tpep_pickup_datetime", "yyyy-MM") < month)
    assert trips.count() > trips.select("trip_id").distinct().count()
    assert_same_rows(spark_rows(jobs.read_distinct_trips(spark, out)), spark_rows(trips.distinct().withColumn("late", late)))


def test_ids_of_earlier_files_are_forgotten(spark, odd):
    names = [f"yellow_2016-0{m}.csv" for m in range(1, 7)]
    trips = trip_files(spark, odd, names)
    landing, out, ckpt = fresh() + "/in", fresh() + "/out", fresh() + "/ckpt"
    remembered = []
    for name in names:
        land(trips.where(F.col("source_file") == name), landing, 1, 1)
        query = jobs.distinct_trips_stream(spark, landing, out, ckpt)
        jobs.run_to_end(query)
        remembered.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    ids = trips.select("trip_id").distinct().count()
    assert max(remembered) < 0.5 * ids and spark.read.parquet(out).count() == ids
