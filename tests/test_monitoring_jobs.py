"""Backtest, file monitor, drift and the tree model against refits, plain sums and SQL."""

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from row_helpers import assert_same_rows, duckdb_rows, spark_rows
from tripcast.operators import cleaning, drift, models
from tripcast.plans import model_jobs, monitoring_jobs
from tripcast.sources import csv_lines, tables, versioned


def test_backtest_equals_refits_on_earlier_months(spark, sf01):
    got = {r.pickup_month: r for r in monitoring_jobs.backtest_by_month(spark, sf01).collect()}
    trips = models.complete_rows(cleaning.prepare_full(tables.trip_records(spark, sf01))).where("year(tpep_pickup_datetime) = 2016")
    months = sorted(r[0] for r in trips.select("pickup_month").distinct().collect())
    assert sorted(got) == months[1:]
    for month in (months[1], months[-1]):
        # one month for all: its only dummy is the one that is left out
        train = trips.where(F.col("pickup_month") < month).withColumn("pickup_month", F.lit(0))
        held = trips.where(F.col("pickup_month") == month).withColumn("pickup_month", F.lit(0))
        rows = models.predict(models.fit_duration_model(train), held, ["trip_duration"]).collect()
        errors = [p - y for y, p in rows]
        assert (got[month].train_rows, got[month].n) == (train.count(), len(rows))
        assert math.isclose(got[month].mean_error, sum(errors) / len(rows), rel_tol=1e-6, abs_tol=1e-5)
        assert math.isclose(got[month].mse, sum(e * e for e in errors) / len(rows), rel_tol=1e-6)


def test_drift_equals_sql(spark, sf01):
    rows = spark_rows(monitoring_jobs.training_set_drift(spark, sf01))
    assert len(rows) == 15
    assert_same_rows(rows, duckdb_rows(sf01, monitoring_jobs.TRAINING_SET_DRIFT_SQL))


def test_drift_of_small_columns(spark):
    def column(values):
        return spark.createDataFrame([(v,) for v in values], "a double")
    others = {"half": column([3.0, 4.0, 5.0, 6.0, None]), "apart": column([9.0]), "none": column([None]), "empty": column([])}
    got = {r.other_set: r for r in drift.feature_drift(column([1.0, 2.0, 3.0, 4.0]), others, ["a"]).collect()}
    assert {k: r.distance for k, r in got.items()} == {"half": 0.5, "apart": 1.0, "none": None, "empty": None}
    assert (got["half"].n_other, got["half"].nulls_other, got["half"].mean_other) == (4, 1, 4.5)
    assert (got["none"].n_full, got["none"].nulls_other, got["none"].mean_other) == (4, 1, None)
    assert drift.feature_drift(column([]), {"empty": column([])}, ["a"]).first()[2:] == (0, 0, 0, 0, None, None, None)


def test_monitor_counts_what_it_cannot_score(spark, sf01, tmp_path):
    early = model_jobs.full_sides(spark, sf01).where("split = 'train' AND pickup_month <= 2")
    path = model_jobs.save_model(spark, models.fit_duration_model(early), f"{tmp_path}/model")
    got = {r.source_file: r for r in monitoring_jobs.monitor_saved_model(spark, sf01, path, f"{tmp_path}/out").collect()}
    lines = tables.trip_lines(spark, sf01)
    parsed = csv_lines.parse_lines(lines).toPandas()
    assert set(got) == {r[0] for r in lines.select("source_file").distinct().collect()}
    scored = spark.read.parquet(versioned.current_path(spark, f"{tmp_path}/out/scored")).toPandas()
    assert sum(r.parsed_rows for r in got.values()) == len(parsed)
    assert sum(r.prepared_rows for r in got.values()) > len(scored) > 0
    months = parsed.set_index(["source_file", "line_no"]).loc[list(zip(scored.source_file, scored.line_no)), "tpep_pickup_datetime"]
    assert months.dt.month.max() == 2
    for name, r in got.items():
        own = scored[scored.source_file == name]
        assert r.scored_rows == len(own)
        if len(own):
            error = own.prediction - own.trip_duration
            assert math.isclose(r.mean_error, error.mean(), abs_tol=1e-6) and math.isclose(r.mae, error.abs().mean(), rel_tol=1e-9)
            assert math.isclose(r.rmse, (error**2).mean() ** 0.5, rel_tol=1e-9)
        else:
            assert r.mean_error is None and r.mae is None and r.rmse is None


def test_trees_halve_the_error_of_the_ridge(spark, sf01, tmp_path):
    rows = {r.model: r for r in monitoring_jobs.nonlinear_duration_model(spark, sf01, str(tmp_path)).collect()}
    train = models.complete_rows(model_jobs.full_sides(spark, sf01).where("split = 'train'"))
    assert rows["ridge"].n == rows["nonlinear"].n == train.count()
    assert rows["nonlinear"].mse <= rows["ridge"].mse / 2
    saved = PipelineModel.load(versioned.current_path(spark, f"{tmp_path}/nonlinear"))
    error = models.predict(saved, train, ["trip_duration"]).agg(F.avg((F.col("prediction") - F.col("trip_duration")) ** 2)).first()[0]
    assert error == pytest.approx(rows["nonlinear"].mse, rel=0.5)
