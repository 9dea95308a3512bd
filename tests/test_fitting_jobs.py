"""Lasso path, least absolute error, the updatable model and the bootstrap against slower ways to the same result."""

import hashlib
import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripcast.__main__ import main
from tripcast.operators import bootstrap, cleaning, selection, updatable
from tripcast.plans import fitting_jobs, model_jobs
from tripcast.sources import tables

COORDS = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]


def test_every_step_of_the_lasso_path_is_optimal(spark, sf01):
    terms = model_jobs.FEATURE_SETS["ten"]
    data = model_jobs.initial_with_codes(spark, sf01).select("trip_duration", *terms).dropna().toPandas().to_numpy(float)
    y, x = data[:, 0], data[:, 1:]
    z = (x - x.mean(0)) / x.std(0)
    path = fitting_jobs.duration_lasso_path(spark, sf01).collect()
    assert len(path) == 20 * 11
    first = np.abs(z.T @ (y - y.mean())).max() / len(y)
    for step in range(1, 21):
        rows = {r.term: r for r in path if r.step == step}
        penalty = rows["(Intercept)"].penalty
        assert math.isclose(penalty, first * 10 ** (-step / 10), rel_tol=1e-9)
        raw = np.array([rows[t].estimate for t in terms])
        b, error = raw * x.std(0), y - rows["(Intercept)"].estimate - x @ raw
        pull = z.T @ error / len(y)      # conditions that only the smallest value of the objective meets
        assert abs(error.mean()) < 1e-6
        assert np.allclose(pull[b != 0], penalty * np.sign(b[b != 0]), atol=1e-8 * y.std())
        assert (np.abs(pull[b == 0]) <= penalty * (1 + 1e-9)).all()
        assert math.isclose(rows["(Intercept)"].r_squared, 1 - (error**2).mean() / y.var(), abs_tol=1e-9)


def test_lasso_path_leaves_out_constants_and_nulls(spark):
    rows = [(float(i), i, 5.1, None if i == 3 else i % 2) for i in range(20)]     # made up
    path = selection.lasso_path(spark.createDataFrame(rows, "y double, a int, b double, c int"), "y", ["a", "b", "c"])
    assert {r[4] for r in path} == {19} and all(r[3] == 0 for r in path if r[2] == "b")
    flat = selection.lasso_path(spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "y double, a double"), "y", ["a"], steps=2)
    assert [(r[3], r[5]) for r in flat] == [(1.0, None), (0.0, None)] * 2
    assert selection.lasso_path(spark.createDataFrame([], "y double, a double"), "y", ["a"]) == []


def test_least_absolute_error_equals_the_best_line_through_two_points(spark):
    rng = np.random.default_rng(6)
    x, y = rng.normal(size=60), rng.normal(size=60)
    y = 3 + 2 * x + y**3
    y[np.argmax(y)] = 1e5       # made up: one that lasted far too long

    def fitted(y):
        return selection.median_fit(spark.createDataFrame(list(zip(y.tolist(), x.tolist(), [7.0] * 60)), "y double, x double, c double"), "y", ["x", "c"])

    best = min(np.abs(y - y[i] - (y[j] - y[i]) / (x[j] - x[i]) * (x - x[i])).mean() for i, j in combinations(range(60), 2))
    n, fit, mean = fitted(y)
    assert n == 60 and fit[2] == 0 and best <= mean * (1 + 1e-12) and mean <= best * 1.0001
    assert math.isclose(mean, np.abs(y - fit[0] - fit[1] * x).mean(), rel_tol=1e-9)
    assert abs(fit[1] - 2) < 0.5


def test_median_fit_of_trips_beats_least_squares(spark, sf01):
    rows = {r.term: r for r in fitting_jobs.duration_median_fit(spark, sf01).collect()}
    terms = model_jobs.FEATURE_SETS["seven"]
    data = cleaning.prepare_initial(tables.trip_records(spark, sf01)).select("trip_duration", *terms).dropna().toPandas().to_numpy(float)
    y, x = data[:, 0], np.column_stack([np.ones(len(data)), data[:, 1:]])
    error = y - x @ [rows[t].estimate for t in ("(Intercept)", *terms)]
    mean = rows["(Intercept)"].mean_abs_residual
    assert math.isclose(mean, np.abs(error).mean(), rel_tol=1e-6)
    # Any weights within -1 and 1 that are orthogonal to the predictors bound the smallest mean from below.
    scaled = np.column_stack([np.ones(len(y)), (x[:, 1:] - x[:, 1:].mean(0)) / x[:, 1:].std(0)])
    fit, bound = np.linalg.lstsq(scaled, y, rcond=None)[0], 0.0
    for _ in range(1_500):
        weight = 1 / np.maximum(np.abs(y - scaled @ fit), 1e-3 * mean)
        fit = np.linalg.solve((scaled * weight[:, None]).T @ scaled, (scaled * weight[:, None]).T @ y)
        dual = weight * (y - scaled @ fit)
        bound = max(bound, dual @ y / np.abs(dual).max() / len(y))
    assert bound * (1 - 1e-9) <= mean <= bound * 1.0001


def refit(pdf, penalty=0.3):
    """The ridge written out with numpy on the rows themselves."""
    months, hours = int(pdf.pickup_month.max()), int(pdf.pickup_hour.max())
    x = np.column_stack([pdf.pickup_month.to_numpy()[:, None] == np.arange(months), pdf.pickup_hour.to_numpy()[:, None] == np.arange(hours),
                         pdf[["passenger_count", *COORDS]].to_numpy(float)]).astype(float)
    y, spread = pdf.trip_duration.to_numpy(float), x.std(0)
    kept = spread > 0
    z = (x[:, kept] - x[:, kept].mean(0)) / spread[kept]
    b = np.zeros(x.shape[1])
    b[kept] = np.linalg.solve(z.T @ z / len(y) + penalty / y.std() * np.eye(kept.sum()), z.T @ (y - y.mean()) / len(y)) / spread[kept]
    return [y.mean() - x.mean(0) @ b, *b]


def test_every_state_of_the_updatable_model_equals_a_full_refit(spark, sf01, tmp_path):
    found = fitting_jobs.updated_duration_models(spark, sf01, str(tmp_path / "store")).collect()
    trips = cleaning.prepare_full(tables.trip_records(spark, sf01), keep=["source_file"]).where("split = 'train'")
    pdf = trips.dropna(subset=["passenger_count", *COORDS]).toPandas()
    files = sorted(pdf.source_file.unique())
    steps = [("add", f, files[:i + 1]) for i, f in enumerate(files)] + [("withdraw", files[0], files[1:])]
    for step, (action, name, present) in enumerate(steps, 1):
        rows = sorted((r for r in found if r.step == step), key=lambda r: r.slot)
        part = pdf[pdf.source_file.isin(present)]
        assert {(r.action, r.source_file, r.n) for r in rows} == {(action, name, len(part))}
        assert np.allclose([r.coefficient for r in rows], refit(part), rtol=1e-6, atol=1e-6)


def test_adding_twice_in_another_order_and_again_after_withdrawing(spark, sf01, tmp_path):
    trips = cleaning.prepare_full(tables.trip_records(spark, sf01), keep=["source_file"])
    a, b, c = sorted(r[0] for r in trips.select("source_file").distinct().collect())[:3]
    one, other = str(tmp_path / "one"), str(tmp_path / "other")
    for name in (a, b, c):
        whole = updatable.add_file(spark, one, trips, name)
    assert updatable.add_file(spark, one, trips, b) == whole
    for name in (c, a, b):
        again = updatable.add_file(spark, other, trips, name)
    assert again[0] == whole[0] and np.allclose(np.array(again[1]), np.array(whole[1]), rtol=1e-8)
    assert updatable.withdraw_file(spark, one, a)[0] < whole[0]
    restored = updatable.add_file(spark, one, trips, a)
    assert restored[0] == whole[0] and np.allclose(np.array(restored[1]), np.array(whole[1]), rtol=1e-8)
    assert {tuple(r) for r in updatable.saved_model(spark, one).collect()} == set(restored[1])
    for name in (a, b, c):
        empty = updatable.withdraw_file(spark, one, name)
    assert empty == (0, []) and updatable.saved_model(spark, one).count() == 0


def weight(key, replicate):
    u, total, k = int(hashlib.md5(f"5043:{replicate}:{key}".encode()).hexdigest()[:8], 16) / 2**32, math.exp(-1), 0
    while u >= total:
        k += 1
        total += math.exp(-1) / math.factorial(k)
    return k


def test_bootstrap_interval_by_hand(spark):
    rows = [(i, 100 * i, 100.0 * i + 7 * (i % 5), 100.0 * i - 4 * (i % 7)) for i in range(1, 13)]
    pairs = spark.createDataFrame(rows, "trip_id long, trip_duration long, a double, b double")
    found = {r.metric: r for r in bootstrap.error_difference(pairs, "a", "b", replicates=200).collect()}
    weights = np.array([[weight(r[0], k) for r in rows] for k in range(1, 201)])
    _, y, a, b = np.array(rows, dtype=float).T
    for metric, size in (("mse", np.square), ("mae", np.abs)):
        first, second = size(a - y), size(b - y)
        drawn = weights @ (first - second) / weights.sum(axis=1)
        expected = (12, first.mean(), second.mean(), first.mean() - second.mean(), 200, *np.quantile(drawn, [0.025, 0.975]), (drawn < 0).mean())
        assert np.allclose(found[metric][1:], expected)
    few = bootstrap.error_difference(pairs.limit(1), "a", "b", replicates=20).first()
    assert few.replicates == sum(weight(1, k) > 0 for k in range(1, 21)) < 20


def test_bootstrap_without_trips(spark):
    none = spark.createDataFrame([], "trip_id long, trip_duration long, a double, b double")
    assert sorted(map(tuple, bootstrap.error_difference(none, "a", "b").collect())) == [
        ("mae", 0, None, None, None, 0, None, None, None), ("mse", 0, None, None, None, 0, None, None, None)]


@pytest.fixture(scope="module")
def saved(spark, sf01, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("models"))
    model_jobs.saved_models(spark, sf01, folder)
    return folder


def test_holdout_jobs_load_saved_models(spark, sf01, saved, monkeypatch, tmp_path):
    monkeypatch.setattr(model_jobs, "train_and_save", None)      # training would fail
    assert fitting_jobs.model_difference_interval(spark, sf01, saved, holdout_share=0.1).first().n > 500
    compared = {r.model: r for r in model_jobs.training_set_comparison(spark, sf01, saved).collect()}
    main(["evaluate", "--data", sf01, "--model", saved, "--out", str(tmp_path / "errors")])
    assert {r.model: r for r in spark.read.parquet(str(tmp_path / "errors")).collect()} == compared
    with pytest.raises(FileNotFoundError):
        main(["evaluate", "--data", sf01, "--model", str(tmp_path / "none"), "--out", str(tmp_path / "more")])


def test_a_saved_model_without_holdout_trips_gives_one_row(spark, sf01, saved):
    path = model_jobs.saved_models(spark, sf01, saved)["full"]
    row = model_jobs.evaluate_saved_model(spark, sf01, path, holdout_share=0.0).collect()
    assert [tuple(r) for r in row] == [("full", 0, None, None, None, None, None)]
