"""Jobs that choose predictors, fit without outliers in the way, keep a model up to
date file by file, and say how sure a comparison of models is.

Jobs take ``(spark, data_dir)`` and return a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions.split import DEFAULT_HOLDOUT_SHARE
from tripcast.operators import bootstrap, cleaning, evaluation, selection, updatable
from tripcast.plans import model_jobs
from tripcast.session import fresh_dir
from tripcast.sources import tables


def duration_lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of ten predictors of the duration enter as the penalty falls, and with what weight."""
    path = selection.lasso_path(model_jobs.initial_with_codes(spark, data_dir), "trip_duration", model_jobs.FEATURE_SETS["ten"])
    return spark.createDataFrame(path, "step int, penalty double, term string, estimate double, n long, r_squared double")


def duration_median_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The duration by least absolute error on seven predictors, day-long trips included."""
    predictors = model_jobs.FEATURE_SETS["seven"]
    n, fit, mean = selection.median_fit(cleaning.prepare_initial(tables.trip_records(spark, data_dir)), "trip_duration", predictors)
    rows = [(term, float(b), n, mean) for term, b in zip(["(Intercept)", *predictors], fit)] if n else []
    return spark.createDataFrame(rows, "term string, estimate double, n long, mean_abs_residual double")


def updated_duration_models(spark: SparkSession, data_dir: str, store: str | None = None,
                            holdout_share: float = DEFAULT_HOLDOUT_SHARE) -> DataFrame:
    """The duration model after each monthly file is added, and after the first is withdrawn again."""
    records = tables.trip_records(spark, data_dir)
    trips = (cleaning.prepare_full(records, holdout_share=holdout_share, keep=["source_file"]).where(F.col("split") == "train"))
    files = sorted(r[0] for r in records.select("source_file").where("source_file is not null").distinct().collect())
    store = store or fresh_dir(spark, "updatable-model")
    states = [("add", name, *updatable.add_file(spark, store, trips, name)) for name in files]
    states += [("withdraw", name, *updatable.withdraw_file(spark, store, name)) for name in files[:1]]
    rows = [(step, action, name, n, slot, value) for step, (action, name, n, model) in enumerate(states, 1) for slot, value in model]
    return spark.createDataFrame(rows, "step int, action string, source_file string, n long, slot int, coefficient double")


def model_difference_interval(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                              holdout_share: float = DEFAULT_HOLDOUT_SHARE) -> DataFrame:
    """Holdout error of the full-trained against the labelled-trained model, with an interval for the difference."""
    pairs = evaluation.paired_predictions(model_jobs.holdout_scores(spark, data_dir, model_dir, holdout_share))
    return bootstrap.error_difference(pairs, "prediction_full", "prediction_labelled").withColumnsRenamed(
        {"first_error": "full_error", "second_error": "labelled_error", "first_better": "full_better"})
