"""Jobs that watch the duration model over time: how well it foretells the next month,
how it does on newly delivered files, whether its inputs have moved, and what a model
without a linear form would gain.

Jobs take ``(spark, data_dir)`` and return a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions.split import split_bucket
from tripcast.operators import cleaning, drift, evaluation, models, trees, updatable
from tripcast.plans import model_jobs, trip_jobs
from tripcast.plans.report_jobs import FIRST_YEAR, LAST_YEAR
from tripcast.session import ensure_shared_dir, fresh_dir
from tripcast.sources import csv_lines, tables, versioned

HOUR_SLOTS = 23
ERROR = "prediction - trip_duration"
BACKTEST_COLUMNS = ["pickup_month", "train_rows", "n", "mean_error", *evaluation.METRIC_COLUMNS[2:]]


def backtest_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the duration ridge on each month, fitted on the trips of all months before.

    A coming month has no dummy yet, so the model does without months.  The trips are
    read twice: once for the sums per month and hour that every fit is solved from, and
    once to be predicted.  Pickups in other years than those of the data are left out.
    """
    trips = models.complete_rows(cleaning.prepare_full(tables.trip_records(spark, data_dir))).where(
        F.year(cleaning.PICKUP).between(FIRST_YEAR, LAST_YEAR))
    ensure_shared_dir(spark)
    sums = updatable.file_sums(trips.withColumns({"month": F.col("pickup_month"), "pickup_month": F.lit(0)}), "month").checkpoint()
    fits = []
    for (month,) in sorted(sums.select("month").distinct().collect())[1:]:
        n, model = updatable.solve_ridge(sums.where(F.col("month") < month), hours=HOUR_SLOTS)
        intercept, *slopes = (value for _, value in model)
        fits.append((month, n, intercept, slopes[:HOUR_SLOTS], slopes[HOUR_SLOTS:]))
    fits = spark.createDataFrame(fits, "pickup_month int, train_rows long, intercept double, by_hour array<double>, slopes array<double>")
    measured = [F.col("slopes")[i] * F.col(c) for i, c in enumerate(models.FEATURE_INPUTS[2:])]
    hour = F.coalesce(F.get("by_hour", F.col("pickup_hour")), F.lit(0.0))       # the last hour has no dummy
    scored = trips.join(F.broadcast(fits), "pickup_month").withColumn("prediction", sum(measured, F.col("intercept") + hour))
    return evaluation.regression_metrics(scored, by=["pickup_month", "train_rows"],
                                         also={"mean_error": F.expr(f"avg({ERROR})")}).select(*BACKTEST_COLUMNS)


def monitor_saved_model(spark: SparkSession, data_dir: str, model_path: str, out_dir: str | None = None) -> DataFrame:
    """Error of a saved duration model on each newly delivered raw file, without training.

    The lines are ingested and cleaned like the training trips; the typed trips and the
    scored ones (file, line, actual and predicted duration) are written as new versions
    under ``out_dir``.  Trips that the model has no slot for (a later month than it was
    trained on) or that lack an input are counted, but not scored.
    """
    out = out_dir or fresh_dir(spark, "model-monitor")
    lines = tables.trip_lines(spark, data_dir)
    csv_lines.ingest_line_frame(spark, lines, f"{out}/ingested")
    parsed = csv_lines.read_ingested_trips(spark, f"{out}/ingested")
    prepared = cleaning.prepare_full(parsed.withColumn("trip_id", F.col("line_no")), keep=["source_file", "line_no"])
    model = PipelineModel.load(model_path)
    encoder = model.stages[0]
    has_slot = [F.col(c) < size for c, size in zip(encoder.getInputCols(), encoder.categorySizes)]
    scored = models.predict(model, prepared.where(reduce(lambda a, b: a & b, has_slot)),
                            keep=["source_file", "line_no", "trip_duration"])
    scored = spark.read.schema(scored.schema).parquet(versioned.write_version(spark, scored, f"{out}/scored"))

    none = {"trip_duration": F.lit(None).cast("long"), "prediction": F.lit(None).cast("double")}
    steps = {"line": lines.select("source_file").withColumns(none), "parsed": parsed.select("source_file").withColumns(none),
             "prepared": prepared.select("source_file").withColumns(none), "scored": scored.drop("line_no")}
    rows = reduce(DataFrame.unionByName, (df.withColumn("step", F.lit(step)) for step, df in steps.items()))
    return rows.groupBy("source_file").agg(
        *(F.count_if(F.col("step") == step).alias(f"{step}_rows") for step in ("parsed", "prepared", "scored")),
        F.expr(f"avg({ERROR})").alias("mean_error"), F.expr(f"avg(abs({ERROR}))").alias("mae"),
        F.expr(f"sqrt(avg(power({ERROR}, 2)))").alias("rmse"))


_DRIFT_FEATURES = [*models.FEATURE_INPUTS, models.LABEL]
TRAINING_SET_DRIFT_SQL = f"""
WITH sides AS (
    SELECT 'full' AS side, {", ".join(_DRIFT_FEATURES)} FROM ({trip_jobs.PREPARE_FULL_SQL}) WHERE split = 'train'
    UNION ALL SELECT 'labelled', {", ".join(_DRIFT_FEATURES)} FROM ({trip_jobs.PREPARE_LABELLED_SQL})
    UNION ALL SELECT 'unlabelled', {", ".join(models.FEATURE_INPUTS)}, NULL FROM ({trip_jobs.PREPARE_UNLABELLED_SQL})),
v AS ({" UNION ALL ".join(f"SELECT side, '{f}' AS feature, {f}::DOUBLE AS value FROM sides" for f in _DRIFT_FEATURES)}),
pairs AS (SELECT o.other_set, v.feature, v.value, v.side = 'full' AS is_full
          FROM v JOIN (VALUES ('labelled'), ('unlabelled')) o(other_set) ON v.side IN ('full', o.other_set)
          WHERE NOT (o.other_set = 'unlabelled' AND v.feature = 'trip_duration')),
totals AS (SELECT other_set, feature, count(value) FILTER (is_full) AS n_full, count(value) FILTER (NOT is_full) AS n_other,
                  count_if(value IS NULL AND is_full) AS nulls_full, count_if(value IS NULL AND NOT is_full) AS nulls_other,
                  avg(value) FILTER (is_full) AS mean_full, avg(value) FILTER (NOT is_full) AS mean_other
           FROM pairs GROUP BY other_set, feature),
upto AS (SELECT other_set, feature, count_if(is_full) OVER w AS f, count_if(NOT is_full) OVER w AS o
         FROM pairs WHERE value IS NOT NULL WINDOW w AS (PARTITION BY other_set, feature ORDER BY value))
SELECT t.*, (SELECT max(abs(f / nullif(n_full, 0) - o / nullif(n_other, 0))) FROM upto u
             WHERE u.other_set = t.other_set AND u.feature = t.feature) AS distance
FROM totals t"""


def training_set_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the labelled trips, and those to be scored, differ from the full training set, input by input."""
    sets = model_jobs.training_sets(spark, data_dir, model_jobs.full_sides(spark, data_dir))
    others = {"labelled": sets[model_jobs.LABELLED],
              "unlabelled": cleaning.prepare_unlabelled(tables.unlabelled_trips(spark, data_dir))}
    return drift.feature_drift(sets[model_jobs.FULL], others, _DRIFT_FEATURES)


def nonlinear_duration_model(spark: SparkSession, data_dir: str, model_dir: str | None = None, folds: int = 3) -> DataFrame:
    """Out-of-fold error of averaged trees next to the ridge's; trees fitted on all training
    trips are saved as the newest version under ``<model_dir>/nonlinear``.  Copies of a trip
    share a fold; at least two folds must hold trips."""
    train = model_jobs.full_sides(spark, data_dir).where(F.col("split") == "train")
    train = models.complete_rows(train).withColumn("fold", split_bucket("trip_id") % folds)
    (_, n, mse, mae), = models.penalty_errors(train, "fold", [models.RIDGE_PENALTY])
    found = evaluation.regression_metrics(trees.out_of_fold(train, "fold"), by=[], also={"spread": F.var_pop("trip_duration")}).first()
    root = model_dir or fresh_dir(spark, "duration-models")
    model_jobs.save_model(spark, trees.fit_tree_model(train), f"{root}/nonlinear")
    rows = [("ridge", n, mse, mse ** 0.5, mae, 1 - mse / found["spread"] if found["spread"] else None),
            ("nonlinear", found["n"], found["mse"], found["rmse"], found["mae"], found["r2"])]
    return spark.createDataFrame(rows, "model string, n long, mse double, rmse double, mae double, r2 double")
