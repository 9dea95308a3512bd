import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from row_helpers import assert_same_rows, duckdb_rows, spark_rows
from tripcast.functions.split import split_bucket
from tripcast.functions.student_t import two_sided_p
from tripcast.operators import cleaning, models
from tripcast.plans import model_jobs as MJ
from tripcast.plans import source_jobs
from tripcast.plans import trip_jobs as J
from tripcast.sources import tables

COORDS = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]


def closed_form_ridge(pdf, penalty=0.3):
    """Ridge solution written out with numpy, for comparison."""
    pdf = pdf.dropna(subset=["pickup_month", "pickup_hour", "passenger_count", *COORDS])
    M, H = int(pdf.pickup_month.max()), int(pdf.pickup_hour.max())
    X = np.column_stack([(pdf.pickup_month.values[:, None] == np.arange(M)).astype(float),
                         (pdf.pickup_hour.values[:, None] == np.arange(H)).astype(float),
                         pdf[["passenger_count", *COORDS]].values.astype(float)])
    y = pdf.trip_duration.values.astype(float)
    n = len(y)
    mu, s = X.mean(0), X.std(0)
    keep = s > 0
    Z = (X[:, keep] - mu[keep]) / s[keep]
    b = np.linalg.solve(Z.T @ Z / n + (penalty / y.std()) * np.eye(keep.sum()), Z.T @ (y - y.mean()) / n)
    c = np.zeros(X.shape[1])
    c[keep] = b / s[keep]
    return y.mean() - c @ mu, c


@pytest.fixture(scope="module")
def fitted(spark, sf01):
    sides = MJ.full_sides(spark, sf01)
    paths = MJ.train_and_save(spark, sf01, sides)
    return sides, paths


def test_ridge_matches_closed_form(spark, sf01, fitted):
    sides, paths = fitted
    train = {
        "full": sides.where("split = 'train'").toPandas(),
        "labelled": cleaning.prepare_labelled(tables.labelled_trips(spark, sf01)).toPandas(),
    }
    for name, pdf in train.items():
        coef = {r.slot: r.coefficient for r in
                models.raw_slot_coefficients(spark, PipelineModel.load(paths[name]), name).collect()}
        icpt, c = closed_form_ridge(pdf)
        assert len(coef) == 35
        assert math.isclose(coef[-1], icpt, rel_tol=1e-6)
        for i, v in enumerate(c):
            assert math.isclose(coef[i], v, rel_tol=1e-5, abs_tol=1e-6), (name, i)


def test_reloaded_model_predicts_the_same(spark, sf01):
    sides = MJ.full_sides(spark, sf01)
    train = sides.where("split = 'train'")
    model = models.fit_duration_model(train)
    import tempfile
    path = tempfile.mkdtemp(prefix="model-") + "/m"
    model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    a = models.predict(model, train, ["trip_id"]).withColumnRenamed("prediction", "a")
    b = models.predict(again, train, ["trip_id"]).withColumnRenamed("prediction", "b")
    diff = a.join(b, "trip_id").where(F.abs(F.col("a") - F.col("b")) > 0).count()
    assert diff == 0


def test_holdout_scores_follow_coefficients(spark, sf01):
    scored = MJ.holdout_scores(spark, sf01)
    rows = scored.collect()
    assert {r.model for r in rows} == {"full", "labelled"}
    n_holdout = len(duckdb_rows(sf01, f"SELECT * FROM ({J.PREPARE_FULL_SQL}) WHERE split = 'holdout' AND passenger_count IS NOT NULL"))
    assert sum(r.model == "full" for r in rows) == n_holdout


def predicted(pdf, intercept, slots):
    """Predictions from raw slot coefficients, with numpy."""
    months = len(slots) - 5 - 23
    X = np.column_stack([(pdf.pickup_month.values[:, None] == np.arange(months)).astype(float),
                         (pdf.pickup_hour.values[:, None] == np.arange(23)).astype(float),
                         pdf[["passenger_count", *COORDS]].values.astype(float)])
    return intercept + X @ slots


def test_predictions_on_a_large_holdout_follow_the_coefficients(spark, sf01):
    sides = models.complete_rows(MJ.full_sides(spark, sf01, holdout_share=0.2))
    model = models.fit_duration_model(sides.where("split = 'train'"))
    coef = [r.coefficient for r in models.raw_slot_coefficients(spark, model, "m").orderBy("slot").collect()]
    pdf = models.predict(model, sides.where("split = 'holdout'"),
                         ["pickup_month", "pickup_hour", "passenger_count", *COORDS]).toPandas()
    assert len(pdf) > 1000
    np.testing.assert_allclose(pdf.prediction, predicted(pdf, coef[0], np.array(coef[1:])), rtol=1e-6, atol=1e-5)


def test_cross_validated_errors_match_closed_form(spark, sf01, tmp_path):
    got = {r.penalty: r for r in MJ.cross_validated_penalties(
        spark, sf01, str(tmp_path), penalties=(0.3, 300.0), folds=2).collect()}
    pdf = models.complete_rows(MJ._train_side(spark, sf01)).withColumn("fold", split_bucket("trip_id") % 2).toPandas()
    for penalty, row in got.items():
        errors = []
        for fold in (0, 1):
            own = pdf[pdf.fold == fold]
            errors.append(own.trip_duration - predicted(own, *closed_form_ridge(pdf[pdf.fold != fold], penalty)))
        errors = pd.concat(errors)
        assert row.n == len(pdf) == len(errors)
        assert math.isclose(row.mse, (errors ** 2).mean(), rel_tol=1e-6)
        assert math.isclose(row.mae, errors.abs().mean(), rel_tol=1e-6)
    best = min(got.values(), key=lambda r: r.mse).penalty
    saved = models.raw_slot_coefficients(spark, MJ.load_saved_model(spark, str(tmp_path), "full"), "m")
    assert math.isclose(saved.where("slot = -1").first().coefficient, closed_form_ridge(pdf, best)[0], rel_tol=1e-6)


def test_passenger_dummies_fit_the_training_side_at_least_as_well(spark, sf01):
    rows = {(r.encoding, r.split): r for r in MJ.passenger_encodings(spark, sf01, holdout_share=0.2).collect()}
    assert len(rows) == 4
    assert rows["dummies", "train"].mse < rows["number", "train"].mse
    assert rows["dummies", "holdout"].n == rows["number", "holdout"].n > 1000
    none = {(r.encoding, r.split): r for r in MJ.passenger_encodings(spark, sf01, holdout_share=0.0).collect()}
    assert none["number", "holdout"].n == 0 and none["number", "holdout"].mse is None


def test_model_from_raw_lines_counts_and_evaluates(spark, sf01, tmp_path):
    row = MJ.duration_model_from_lines(spark, sf01, str(tmp_path), holdout_share=0.2).first()
    assert row.parsed_rows == len(duckdb_rows(sf01, source_jobs.INGEST_SQL))
    assert row.parsed_rows > row.prepared_rows >= row.train_rows + row.holdout_rows > 1000
    assert row.holdout_rows > 200 and math.isclose(row.rmse, math.sqrt(row.mse))


def test_unseen_month_fails_scoring(spark, sf01):
    sides = MJ.full_sides(spark, sf01)
    train = sides.where("split = 'train' AND pickup_month <= 5")
    model = models.fit_duration_model(train)
    june = sides.where("pickup_month = 6")
    with pytest.raises(Exception):
        models.predict(model, june, ["trip_id"]).collect()


def test_ols_hand_case(spark):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip(range(1, 6), [2, 4, 5, 4, 5])], "x double, y double")
    rows = {r.term: r for r in models.ols_summary(spark, df, "y", ["x"]).collect()}
    x, icpt = rows["x"], rows["(Intercept)"]
    assert math.isclose(x.estimate, 0.6, abs_tol=1e-9) and math.isclose(x.std_error, 0.282843, abs_tol=1e-6)
    assert math.isclose(x.p_value, 0.124027, abs_tol=1e-6)
    assert math.isclose(icpt.estimate, 2.2, abs_tol=1e-9) and math.isclose(icpt.std_error, 0.938083, abs_tol=1e-6)
    assert math.isclose(x.r_squared, 0.6, abs_tol=1e-9) and math.isclose(x.adj_r_squared, 0.466667, abs_tol=1e-6)
    assert math.isclose(x.f_statistic, 4.5, abs_tol=1e-9)


def numpy_ols(pdf, label, predictors):
    pdf = pdf.dropna(subset=[label, *predictors])
    X = np.column_stack([np.ones(len(pdf)), pdf[predictors].values.astype(float)])
    y = pdf[label].values.astype(float)
    means = X[:, 1:].mean(0)
    Xc = X.copy()
    Xc[:, 1:] -= means
    bc, *_ = np.linalg.lstsq(Xc, y, rcond=None)
    b = bc.copy()
    b[0] = bc[0] - bc[1:] @ means
    res = y - X @ b
    n, k = len(y), len(predictors)
    dof = n - k - 1
    sig2 = res @ res / dof
    cov = sig2 * np.linalg.inv(X.T @ X)
    se = np.sqrt(np.diag(cov))
    r2 = 1 - (res @ res) / ((y - y.mean()) @ (y - y.mean()))
    return {"b": b, "se": se, "n": n, "dof": dof, "r2": r2, "res": res, "rse": math.sqrt(sig2)}


def test_ten_predictor_summary_matches_numpy(spark, sf01):
    got = {r.term: r for r in MJ.ten_predictor_ols(spark, sf01).collect()}
    pdf = MJ.initial_with_codes(spark, sf01).toPandas()
    preds = MJ.FEATURE_SETS["ten"]
    ref = numpy_ols(pdf, "trip_duration", preds)
    for i, t in enumerate(["(Intercept)", *preds]):
        assert math.isclose(got[t].estimate, ref["b"][i], rel_tol=1e-6), t
        assert math.isclose(got[t].std_error, ref["se"][i], rel_tol=1e-5), t
        assert math.isclose(got[t].p_value, two_sided_p(ref["b"][i] / ref["se"][i], ref["dof"]), rel_tol=1e-4, abs_tol=1e-9), t
    r = got["(Intercept)"]
    assert r.n == ref["n"] and math.isclose(r.r_squared, ref["r2"], rel_tol=1e-8)
    assert math.isclose(r.residual_std_error, ref["rse"], rel_tol=1e-8)
    assert math.isclose(r.resid_median, float(np.percentile(ref["res"], 50)), rel_tol=1e-6)
    assert pdf.dow_code.max() <= 7


def test_exploratory_regression_matches_numpy(spark, sf01):
    got = {r.term: r.estimate for r in MJ.exploratory_regression(spark, sf01).collect()}
    pdf = cleaning.prepare_exploratory(tables.trip_records(spark, sf01)).toPandas()
    counts = pdf.pickup_dow.value_counts()
    order = sorted(counts.index, key=lambda d: (-counts[d], d))
    for d in order[:-1]:
        pdf[f"dow_{d}"] = (pdf.pickup_dow == d).astype(float)
    preds = ["passenger_count", *MJ.NUMERIC_PREDICTORS, *[f"dow_{d}" for d in order[:-1]]]
    ref = numpy_ols(pdf, "trip_duration", preds)
    assert set(got) == {"(Intercept)", *preds}
    for i, t in enumerate(["(Intercept)", *preds]):
        assert math.isclose(got[t], ref["b"][i], rel_tol=1e-6), t


def assert_matches_numpy(got, pdf, preds):
    ref = numpy_ols(pdf, "trip_duration", preds)
    for i, t in enumerate(["(Intercept)", *preds]):
        assert math.isclose(got[t].estimate, ref["b"][i], rel_tol=1e-6), t
        assert math.isclose(got[t].std_error, ref["se"][i], rel_tol=1e-5), t
        assert math.isclose(got[t].r_squared, ref["r2"], rel_tol=1e-8)


def test_feature_sets_nested(spark, sf01):
    rows = MJ.feature_set_comparison(spark, sf01).collect()
    sets = {}
    for r in rows:
        sets.setdefault(r.set, []).append(r.term)
    assert len(sets["ten"]) == 11 and len(sets["eight"]) == 9 and len(sets["seven"]) == 8
    pdf = MJ.initial_with_codes(spark, sf01).toPandas()
    for name, preds in MJ.FEATURE_SETS.items():
        assert_matches_numpy({r.term: r for r in rows if r.set == name}, pdf, preds)


def test_categorical_ols_uses_friday_baseline(spark, sf01):
    got = {r.term: r for r in MJ.categorical_weekday_ols(spark, sf01).collect()}
    pdf = cleaning.prepare_initial(tables.trip_records(spark, sf01)).toPandas()
    dummies = [f"dow_{d}" for d in ("Mon", "Sat", "Sun", "Thu", "Tue", "Wed")]
    for d in dummies:
        pdf[d] = (pdf.pickup_dow == d[4:]).astype(float)
    preds = [*MJ.NUMERIC_PREDICTORS, *dummies]
    assert set(got) == {"(Intercept)", *preds}
    assert_matches_numpy(got, pdf, preds)


def test_feature_vectors(spark, sf01):
    dummies = MJ.month_hour_dummies(spark, sf01).collect()
    assert {len(r.pickup_month_dummy) for r in dummies} == {6}
    assert {len(r.pickup_hour_dummy) for r in dummies} == {23}
    assert all(r.pickup_month_dummy[0] == 0.0 for r in dummies)
    feats = MJ.assembled_training_features(spark, sf01).collect()
    assert {len(r.features) for r in feats} == {34}
    scaled = {r.trip_id: r.scaled_features for r in MJ.scaled_training_features(spark, sf01).collect()}
    pdf = pd.DataFrame([r.features for r in feats])
    some = feats[0]
    std = np.array([np.std(np.array([f.features[i] for f in feats]), ddof=1) for i in range(34)])
    assert len(pdf) == len(scaled)
    assert std[0] == 0.0 and scaled[some.trip_id][0] == 0.0


@pytest.mark.parametrize("job,sql", [
    (MJ.month_hour_dummies, MJ.ONE_HOT_ENCODE_SQL),
    (MJ.assembled_training_features, MJ.ASSEMBLE_FEATURES_SQL),
    (MJ.scaled_training_features, MJ.STANDARD_SCALE_SQL),
])
def test_feature_jobs_match_reference_sql(spark, sf01, job, sql):
    got = {r[0]: [list(x) for x in r[1:]] for r in job(spark, sf01).collect()}
    want = {r[0]: [list(x) for x in r[1:]] for r in duckdb_rows(sf01, sql)}
    assert got.keys() == want.keys()
    for k, vecs in got.items():
        for a, b in zip(vecs, want[k]):
            assert len(a) == len(b)
            assert all(math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-12) for u, v in zip(a, b)), k


def test_analysis_sample_matches_reference_sql(spark, sf01):
    from tripcast.plans import source_jobs
    assert_same_rows(spark_rows(source_jobs.analysis_sample(spark, sf01)),
                     duckdb_rows(sf01, source_jobs.ANALYSIS_SAMPLE_SQL))


def test_ridge_stops_after_ten_iterations(spark, sf001):
    rows = MJ.ridge_ten_iterations(spark, sf001).collect()
    assert {r.model for r in rows} == {"full", "labelled"}
    for name in ("full", "labelled"):
        mine = [r for r in rows if r.model == name]
        assert len(mine) == 35 and {r.slot for r in mine} == set(range(-1, 34))
        assert all(1 <= r.iterations <= 10 and math.isfinite(r.final_objective) for r in mine)
        assert all(math.isfinite(r.coefficient) for r in mine)


def test_prediction_report_has_every_section(spark, sf01):
    rows = MJ.prediction_report(spark, sf01).collect()
    sections = {r.section for r in rows}
    assert sections == {"summary", "boxplot", "t_test", "density"}
    tests = {(r.subject, r.item): r.value for r in rows if r.section == "t_test"}
    assert tests[("trip_duration", "t")] == 0.0
