"""Model jobs: feature stages, feature selection by least squares, training and
saving the two duration models, scoring, and comparing their predictions.

Two training sets are compared: the labelled trips (recorded durations) and
the train side of the final cleaning of the trip records.  They are cleaned
differently, and nothing keeps holdout trips out of the labelled set; the
comparison reports that as it is.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.functions.split import DEFAULT_HOLDOUT_SHARE, split_bucket
from tripcast.operators import cleaning, evaluation, models, profiling
from tripcast.plans import trip_jobs
from tripcast.session import fresh_dir
from tripcast.schemas import RAW_CSV_FIELDS
from tripcast.sources import csv_files, csv_lines, tables, versioned

FULL, LABELLED = "full", "labelled"
MODEL_NAMES = (LABELLED, FULL)
SCORED_SCHEMA = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("trip_duration", T.LongType()),
    T.StructField("prediction", T.DoubleType()),
])


_TRAIN_SQL = f"SELECT * FROM ({trip_jobs.PREPARE_FULL_SQL}) WHERE split = 'train'"
_DUMMIES_SQL = """
list_transform(range(mm::BIGINT), lambda k: CASE WHEN pickup_month = k THEN 1.0 ELSE 0.0 END)"""
_HOUR_DUMMIES_SQL = """
list_transform(range(mh::BIGINT), lambda h: CASE WHEN pickup_hour = h THEN 1.0 ELSE 0.0 END)"""

ONE_HOT_ENCODE_SQL = f"""
WITH t AS ({_TRAIN_SQL}),
mx AS (SELECT max(pickup_month) AS mm, max(pickup_hour) AS mh FROM t)
SELECT DISTINCT trip_id, {_DUMMIES_SQL} AS pickup_month_dummy, {_HOUR_DUMMIES_SQL} AS pickup_hour_dummy
FROM t CROSS JOIN mx"""

_ASSEMBLED_SQL = f"""
WITH t AS (SELECT * FROM ({_TRAIN_SQL}) WHERE passenger_count IS NOT NULL AND pickup_longitude IS NOT NULL
           AND pickup_latitude IS NOT NULL AND dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL),
mx AS (SELECT max(pickup_month) AS mm, max(pickup_hour) AS mh FROM t),
f AS (SELECT trip_id, list_concat({_DUMMIES_SQL}, {_HOUR_DUMMIES_SQL},
        [passenger_count::DOUBLE, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude]) AS features
      FROM t CROSS JOIN mx)"""

ASSEMBLE_FEATURES_SQL = _ASSEMBLED_SQL + "\nSELECT DISTINCT trip_id, features FROM f"

STANDARD_SCALE_SQL = _ASSEMBLED_SQL + """,
slots AS (SELECT i, stddev_samp(features[i]) AS s FROM f CROSS JOIN range(1, (SELECT len(features) + 1 FROM f LIMIT 1)) r(i)
          GROUP BY i),
sd AS (SELECT list(coalesce(s, 0) ORDER BY i) AS s FROM slots)
SELECT DISTINCT trip_id,
       list_transform(features, lambda x, i: CASE WHEN sd.s[i] > 0 THEN x / sd.s[i] ELSE 0.0 END) AS scaled_features
FROM f CROSS JOIN sd"""


# ---- training sets and fitted models -------------------------------------------

def full_sides(spark: SparkSession, data_dir: str,
               holdout_share: float = DEFAULT_HOLDOUT_SHARE) -> DataFrame:
    """Both sides of the final cleaning, told apart by ``split``.

    A side is a function of the trip id, so each use reads the columns it needs
    from the source again instead of from a copy of the whole cleaned table.
    """
    return cleaning.prepare_full(tables.trip_records(spark, data_dir), holdout_share=holdout_share)


def training_sets(spark: SparkSession, data_dir: str, sides: DataFrame) -> dict[str, DataFrame]:
    """The two training sets by model name: labelled trips and the train side."""
    return {
        LABELLED: cleaning.prepare_labelled(tables.labelled_trips(spark, data_dir)),
        FULL: sides.where(F.col("split") == "train"),
    }


def save_model(spark: SparkSession, model: PipelineModel, out: str) -> str:
    """Save a model as the newest version under ``out``; returns its path."""
    version = versioned.new_version()
    path = versioned.version_path(out, version)
    model.write().save(path)
    versioned.commit(spark, out, version)
    return path


def train_and_save(spark: SparkSession, data_dir: str, sides: DataFrame,
                   model_dir: str | None = None, names: tuple[str, ...] = (LABELLED, FULL)) -> dict[str, str]:
    """Fit the duration pipeline on the named training sets and save each model as
    a new version under ``<model_dir>/<name>``; the newest committed version
    replaces earlier saves for every reader, and nothing is deleted.
    Returns the saved paths by model name."""
    root = model_dir or fresh_dir(spark, "duration-models")

    def fit_and_save(item):
        name, train = item
        return name, save_model(spark, models.fit_duration_model(train), f"{root}/{name}")

    # The two fits are independent; submitting them from two threads lets
    # their Spark jobs share the executors instead of running back to back.
    with ThreadPoolExecutor(max_workers=2) as pool:
        sets = training_sets(spark, data_dir, sides)
        return dict(pool.map(fit_and_save, [(name, sets[name]) for name in names]))


def load_saved_model(spark: SparkSession, model_dir: str, name: str) -> PipelineModel:
    """The newest committed save of a duration model."""
    return PipelineModel.load(versioned.current_path(spark, f"{model_dir.rstrip('/')}/{name}"))


def trained_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload both models; report coefficients per raw slot."""
    sides = full_sides(spark, data_dir)
    paths = train_and_save(spark, data_dir, sides)
    parts = [models.raw_slot_coefficients(spark, PipelineModel.load(p), name) for name, p in paths.items()]
    return parts[0].unionByName(parts[1])


def ridge_ten_iterations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The duration model fitted by L-BFGS stopped after ten iterations.

    The direct solver ignores the iteration limit; this variant honours it,
    and reports per model the slot coefficients, the iterations run and the
    final value of the objective.
    """
    sides = full_sides(spark, data_dir)
    parts = []
    for name, train in training_sets(spark, data_dir, sides).items():
        model = models.fit_duration_model(train, solver="l-bfgs", max_iter=models.RIDGE_MAX_ITER)
        lr = model.stages[-1]
        history = lr.summary.objectiveHistory
        coef = models.raw_slot_coefficients(spark, model, name)
        parts.append(coef.withColumns({
            "iterations": F.lit(int(lr.summary.totalIterations)),
            "final_objective": F.lit(float(history[-1]) if history else None).cast("double")}))
    return parts[0].unionByName(parts[1])


PENALTIES = (0.03, 0.3, 3.0, 30.0, 300.0)


def cross_validated_penalties(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                              penalties: Sequence[float] = PENALTIES, folds: int = 3) -> DataFrame:
    """Error of the full model under several ridge penalties, by cross-validation on
    the train side; the model refitted with the best one is saved under
    ``<model_dir>/full``.  Copies of a trip share a fold."""
    train = _train_side(spark, data_dir)
    found = models.penalty_errors(train.withColumn("fold", split_bucket("trip_id") % folds), "fold", penalties)
    best = min(found, key=lambda row: (row[2], row[0]))[0]
    root = model_dir or fresh_dir(spark, "duration-models")
    save_model(spark, models.fit_duration_model(train, reg_param=best), f"{root}/{FULL}")
    rows = [(float(p), n, mse, mse ** 0.5, mae) for p, n, mse, mae in found]
    return spark.createDataFrame(rows, "penalty double, n long, mse double, rmse double, mae double")


def passenger_encodings(spark: SparkSession, data_dir: str,
                        holdout_share: float = DEFAULT_HOLDOUT_SHARE) -> DataFrame:
    """Error of the full model with the passenger count as a number and as dummies, on
    both sides.  A count in the holdout above the largest in training fails the job."""
    sides = models.complete_rows(full_sides(spark, data_dir, holdout_share))
    scored = []
    for name, encoded in (("number", models.ENCODED_INPUTS), ("dummies", (*models.ENCODED_INPUTS, "passenger_count"))):
        model = models.fit_duration_model(sides.where(F.col("split") == "train"), encoded=encoded)
        scored.append(models.predict(model, sides, keep=["split", "trip_duration"])
                      .withColumn("encoding", F.lit(name)))
    keys = ["encoding", "split"]
    found = evaluation.regression_metrics(scored[0].unionByName(scored[1]), by=keys)
    every = spark.createDataFrame([(e, s) for e in ("number", "dummies") for s in ("train", "holdout")], keys)
    return every.join(F.broadcast(found), keys, "left").fillna(0, ["n"])


# ---- scoring ---------------------------------------------------------------------

def saved_models(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                 names: tuple[str, ...] = MODEL_NAMES) -> dict[str, str]:
    """Paths of the newest saves of the named models under ``model_dir``; only those missing are trained."""
    found = {}
    for name in names if model_dir else ():
        if versioned.current_version(spark, f"{model_dir.rstrip('/')}/{name}"):
            found[name] = versioned.current_path(spark, f"{model_dir.rstrip('/')}/{name}")
    missing = tuple(name for name in names if name not in found)
    if missing:
        found |= train_and_save(spark, data_dir, full_sides(spark, data_dir), model_dir, names=missing)
    return {name: found[name] for name in names}


def export_holdout_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None, model_dir: str | None = None,
                          holdout_share: float = DEFAULT_HOLDOUT_SHARE) -> dict[str, str]:
    """Score the holdout side with both models and export each as one CSV file.

    Models saved under ``model_dir`` are loaded, not trained again.  Each export holds
    trip_id, trip_duration and prediction with a header.  A holdout month or hour above
    a model's training maximum fails the job.
    """
    paths = saved_models(spark, data_dir, model_dir)
    holdout = full_sides(spark, data_dir, holdout_share).where(F.col("split") == "holdout")
    root = out_dir or fresh_dir(spark, "holdout-predictions")

    def score_and_export(item):
        name, path = item
        scored = models.predict(PipelineModel.load(path), holdout, keep=["trip_id", "trip_duration"])
        target = f"{root}/{name}"
        csv_files.write_single_csv(scored, target)
        return name, target

    with ThreadPoolExecutor(max_workers=2) as pool:
        return dict(pool.map(score_and_export, paths.items()))


def holdout_scores(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                   holdout_share: float = DEFAULT_HOLDOUT_SHARE) -> DataFrame:
    """model, trip_id, trip_duration, prediction: the exports read back."""
    exports = export_holdout_scores(spark, data_dir, model_dir=model_dir, holdout_share=holdout_share)
    parts = [csv_files.read_single_csv(spark, p, SCORED_SCHEMA).select(
        F.lit(name).alias("model"), "trip_id", "trip_duration", "prediction") for name, p in exports.items()]
    return parts[0].unionByName(parts[1])


def saved_full_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> str:
    """Path of the newest saved full model under ``model_dir``; only without one is it trained."""
    return saved_models(spark, data_dir, model_dir, names=(FULL,))[FULL]


def unlabelled_scores(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Predict durations of the unlabelled trips with the saved full model.

    A model saved under ``model_dir`` is loaded, not refitted; predictions are
    written as a table and read back.
    """
    return score_unlabelled_with(spark, data_dir, saved_full_model(spark, data_dir, model_dir))


def evaluate_saved_model(spark: SparkSession, data_dir: str, model_path: str, name: str = FULL,
                         holdout_share: float = DEFAULT_HOLDOUT_SHARE) -> DataFrame:
    """Holdout error of a saved model, without training; the scored rows are exported as CSV."""
    holdout = full_sides(spark, data_dir, holdout_share).where(F.col("split") == "holdout")
    out = fresh_dir(spark, f"holdout-{name}")
    scored = models.predict(PipelineModel.load(model_path), holdout, keep=["trip_id", "trip_duration"])
    csv_files.write_single_csv(scored.select(*SCORED_SCHEMA.fieldNames()), out)
    rows = csv_files.read_single_csv(spark, out, SCORED_SCHEMA).select(F.lit(name).alias("model"), "*")
    return (evaluation.regression_metrics(rows, by=[]).withColumn("model", F.lit(name))
            .select(*evaluation.METRIC_COLUMNS))


def score_unlabelled_with(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Prepared unlabelled trips scored by a saved model, written and read back."""
    model = PipelineModel.load(model_path)
    prepared = cleaning.prepare_unlabelled(tables.unlabelled_trips(spark, data_dir))
    out = fresh_dir(spark, "unlabelled-predictions")
    models.predict(model, prepared, keep=["id"]).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


EVALUATION_SCHEMA = ("parsed_rows long, prepared_rows long, train_rows long, holdout_rows long, "
                     "mse double, rmse double, mae double, r2 double, explained_variance double")


def duration_model_from_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              holdout_share: float = DEFAULT_HOLDOUT_SHARE) -> DataFrame:
    """From raw CSV lines to a saved and evaluated duration model, in one run.

    Writes new versions of the typed trips, the model and the holdout's actual and
    predicted durations (CSV) under ``out_dir``; returns one row of counts and
    errors.  A line's own text is its trip's id, so lines sent again share a side.
    """
    out = out_dir or fresh_dir(spark, "model-from-lines")
    parsed = csv_lines.keep_kinds(csv_lines.classify_lines(tables.trip_lines(spark, data_dir)), (csv_lines.KIND_PARSED,),
                                  [F.col("line").alias("trip_id"), *(name for name, _ in RAW_CSV_FIELDS)])
    trips = spark.read.parquet(versioned.write_version(spark, parsed, f"{out}/trips"))
    sides = cleaning.prepare_full(trips, holdout_share=holdout_share)
    train = models.complete_rows(sides.where(F.col("split") == "train"))
    model = models.fit_duration_model(train)
    save_model(spark, model, f"{out}/model")

    version = versioned.new_version()
    export = versioned.version_path(f"{out}/holdout", version)
    csv_files.write_single_csv(models.predict(model, sides.where(F.col("split") == "holdout"), keep=["trip_duration"]), export)
    versioned.commit(spark, f"{out}/holdout", version)
    scored = csv_files.read_single_csv(spark, export, T.StructType(SCORED_SCHEMA.fields[1:]))
    found = evaluation.regression_metrics(scored, by=[]).first()
    counts = trips.count(), sides.count(), train.count(), found["n"]
    return spark.createDataFrame([(*counts, *found[1:])], EVALUATION_SCHEMA)


# ---- evaluation and comparison ------------------------------------------------------
# Each of these scores the holdout with the models saved under ``model_dir``, if given.

def training_set_comparison(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Holdout error of the labelled-trained and the full-trained model."""
    return evaluation.regression_metrics(holdout_scores(spark, data_dir, model_dir)).select(*evaluation.METRIC_COLUMNS)


def holdout_metrics_swapped(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Holdout metrics with label and prediction exchanged, as once printed."""
    return evaluation.regression_metrics_swapped(holdout_scores(spark, data_dir, model_dir))


def paired_predictions(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Both models' holdout predictions side by side per trip, paired by key."""
    return evaluation.paired_predictions(holdout_scores(spark, data_dir, model_dir))


def prediction_density(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Density grid of full against labelled predictions within 0-2000 s."""
    pairs = evaluation.paired_predictions(holdout_scores(spark, data_dir, model_dir))
    return evaluation.density_grid(pairs, "prediction_full", "prediction_labelled")


def prediction_summaries(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Summaries of actual and predicted holdout durations per model."""
    return evaluation.prediction_summaries(holdout_scores(spark, data_dir, model_dir))


def prediction_boxplots(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Box-plot statistics of each model's holdout predictions."""
    return profiling.boxplot_stats(holdout_scores(spark, data_dir, model_dir), ["model"], "prediction")


def prediction_t_tests(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Welch tests of the two models' predictions and of their exported labels."""
    return evaluation.prediction_t_tests(holdout_scores(spark, data_dir, model_dir))


def prediction_report(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """All comparisons of the two models' holdout predictions as one long table:
    section, model (or test), item and value."""
    scored = holdout_scores(spark, data_dir, model_dir)
    summ = evaluation.prediction_summaries(scored)
    stats = ["min", "q1", "median", "mean", "q3", "max"]
    summary_rows = summ.select(F.lit("summary").alias("section"), F.col("model").alias("subject"), F.inline(
        F.array(*[F.struct(F.concat_ws(".", F.col("column_name"), F.lit(s)).alias("item"),
                           F.col(s).cast("double").alias("value")) for s in stats])))
    box = profiling.boxplot_stats(scored, ["model"], "prediction")
    box_rows = box.select(F.lit("boxplot").alias("section"), F.col("model").alias("subject"), F.inline(
        F.array(*[F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value"))
                  for c in profiling.BOXPLOT_COLUMNS])))
    tests = evaluation.prediction_t_tests(scored)
    test_rows = tests.select(F.lit("t_test").alias("section"), F.col("test").alias("subject"), F.inline(
        F.array(*[F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value"))
                  for c in profiling.WELCH_COLUMNS])))
    grid = evaluation.density_grid(evaluation.paired_predictions(scored), "prediction_full", "prediction_labelled")
    grid_rows = grid.select(F.lit("density").alias("section"), F.lit("full_vs_labelled").alias("subject"),
                            F.format_string("%d,%d", "x_bin", "y_bin").alias("item"),
                            F.col("n").cast("double").alias("value"))
    return summary_rows.unionByName(box_rows).unionByName(test_rows).unionByName(grid_rows)


# ---- feature stages ------------------------------------------------------------------

def _train_side(spark: SparkSession, data_dir: str) -> DataFrame:
    return full_sides(spark, data_dir).where(F.col("split") == "train")


def month_hour_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month and hour dummy vectors of the training trips, encoders fitted on them."""
    return models.encoded_dummies(_train_side(spark, data_dir))


def assembled_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 34-slot model input of each training trip."""
    return models.assembled_features(_train_side(spark, data_dir))


def scaled_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training inputs divided slot by slot by their sample deviation."""
    return models.assembled_features(_train_side(spark, data_dir), scaled=True)


# ---- feature selection by least squares ------------------------------------------------

NUMERIC_PREDICTORS = [*models.COORDINATES, "pickup_month", "pickup_day", "pickup_hour", "pickup_minute"]
FEATURE_SETS = {
    "ten": [*NUMERIC_PREDICTORS, "dow_code", "passenger_count"],
    "eight": [*models.COORDINATES, "pickup_month", "pickup_day", "pickup_hour", "passenger_count"],
    "seven": [*models.COORDINATES, "pickup_month", "pickup_hour", "passenger_count"],
}


def initial_with_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The initial preparation with ``dow_code``, the weekday's alphabetical rank among those present."""
    prepared = cleaning.prepare_initial(tables.trip_records(spark, data_dir))
    codes = profiling.alphabetical_codes(prepared, "pickup_dow", code="dow_code").drop("n")
    return prepared.join(F.broadcast(codes), "pickup_dow", "left")


def exploratory_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregularised fit on the exploratory features plus weekday dummies
    (least frequent weekday as baseline): coefficients and intercept."""
    prepared = cleaning.prepare_exploratory(tables.trip_records(spark, data_dir))
    with_dummies, dummies = models.frequency_dummies(prepared, "pickup_dow", "dow_")
    predictors = ["passenger_count", *NUMERIC_PREDICTORS, *dummies]
    return models.ols_coefficients(spark, with_dummies, "trip_duration", predictors)


def categorical_weekday_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares with weekday dummies against the first level
    alphabetically, without passenger count."""
    prepared = cleaning.prepare_initial(tables.trip_records(spark, data_dir))
    levels = sorted(r[0] for r in prepared.select("pickup_dow").where(F.col("pickup_dow").isNotNull())
                    .distinct().collect())
    with_dummies, dummies = models.baseline_dummies(prepared, "pickup_dow", levels, "dow_")
    return models.ols_summary(spark, with_dummies, "trip_duration", [*NUMERIC_PREDICTORS, *dummies])


def ten_predictor_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classical summary of the ten-predictor fit, with residual quartiles."""
    return models.ols_summary(spark, initial_with_codes(spark, data_dir), "trip_duration",
                              FEATURE_SETS["ten"], residual_quartiles=True)


def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three nested least-squares fits (ten, eight, seven predictors)."""
    data = initial_with_codes(spark, data_dir).persist()
    try:
        parts = [models.ols_summary(spark, data, "trip_duration", preds)
                 .withColumn("set", F.lit(name)) for name, preds in FEATURE_SETS.items()]
        out = parts[0].unionByName(parts[1]).unionByName(parts[2])
        out = out.select("set", *models.OLS_COLUMNS).checkpoint(eager=True)
    finally:
        data.unpersist()
    return out
