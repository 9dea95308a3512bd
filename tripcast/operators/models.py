"""Trip-duration models: feature stages, the ridge pipeline, OLS summaries.

The duration model is a stock ``pyspark.ml`` pipeline - month and hour
one-hot encoders, a vector assembler, a standard scaler without centring and
an L2-penalised linear regression - so it saves and loads with Spark's own
persistence and scores inside the JVM.  Fitting aggregates the normal
equations on the executors; only the small Gram matrix meets on the driver.

Feature slots, in order (34 with months 1-6 and hours 0-23): month dummies
0..M-1 (M = largest training month, dropped as the last category), hour
dummies 0..H-1, passenger_count, pickup longitude, pickup latitude, dropoff
longitude, dropoff latitude.  The encoders are fitted, so scoring a month or
hour above the training maximum raises instead of silently changing widths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions.student_t import two_sided_p_udf
from tripcast.operators import ranks
from tripcast.schemas import COORDINATES

LABEL = "trip_duration"
FEATURE_INPUTS = ["pickup_month", "pickup_hour", "passenger_count", *COORDINATES]
ENCODED_INPUTS = ("pickup_month", "pickup_hour")
RIDGE_PENALTY = 0.3
RIDGE_MAX_ITER = 10


def complete_rows(df: DataFrame, columns: Sequence[str] = FEATURE_INPUTS) -> DataFrame:
    """Rows with every model input present (others cannot be encoded)."""
    return df.dropna(subset=list(columns))


def feature_stages(encoded: Sequence[str] = ENCODED_INPUTS) -> list:
    """Encoders, assembler and scaler shared by training and scoring.

    The ``encoded`` inputs become dummies, the other ones stay numbers.
    """
    dummies = [f"{c}_dummy" for c in encoded]
    numbers = [c for c in FEATURE_INPUTS if c not in encoded]
    return [
        OneHotEncoder(inputCols=list(encoded), outputCols=dummies, dropLast=True, handleInvalid="error"),
        VectorAssembler(inputCols=[*dummies, *numbers], outputCol="features", handleInvalid="error"),
        StandardScaler(inputCol="features", outputCol="scaled_features", withStd=True, withMean=False),
    ]


def duration_pipeline(reg_param: float = RIDGE_PENALTY, max_iter: int = RIDGE_MAX_ITER,
                      solver: str = "auto", encoded: Sequence[str] = ENCODED_INPUTS) -> Pipeline:
    """The trip-duration pipeline: encode, assemble, scale, ridge regression."""
    lr = LinearRegression(featuresCol="scaled_features", labelCol=LABEL,
                          regParam=reg_param, maxIter=max_iter, solver=solver)
    return Pipeline(stages=[*feature_stages(encoded), lr])


def fit_duration_model(train: DataFrame, reg_param: float = RIDGE_PENALTY,
                       max_iter: int = RIDGE_MAX_ITER, solver: str = "auto",
                       encoded: Sequence[str] = ENCODED_INPUTS) -> PipelineModel:
    """Fit the pipeline on rows with complete inputs.

    The training set is kept at hand (memory, spilling to disk) for the
    passes the encoders, scaler and regression make, then released.
    """
    rows = complete_rows(train).select(*FEATURE_INPUTS, LABEL).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return duration_pipeline(reg_param, max_iter, solver, encoded).fit(rows)
    finally:
        rows.unpersist()


def penalty_errors(train: DataFrame, fold: str, penalties: Sequence[float]) -> list[tuple]:
    """Cross-validated error of the ridge under each penalty.

    Every fold is predicted by fits on the other folds; the dummies are sized on
    all rows, so all fits have the same slots.  Returns per penalty the rows
    predicted and their mean squared and mean absolute error, over all folds
    together.  At least two folds must hold rows.
    """
    encoder, assembler, scaler, ridge = duration_pipeline().getStages()
    rows = complete_rows(train)
    slots = (Pipeline(stages=[encoder, assembler]).fit(rows).transform(rows)
             .select(fold, "features", LABEL).persist(StorageLevel.MEMORY_AND_DISK))
    parts = []
    try:
        for (held,) in slots.select(fold).distinct().collect():
            others, own = slots.where(F.col(fold) != held), slots.where(F.col(fold) == held)
            scale = scaler.fit(others)
            own = scale.transform(own)
            fits = ridge.fit(scale.transform(others), [{ridge.regParam: p} for p in penalties])
            sums = [F.count(F.lit(1))]
            for i, fit in enumerate(fits):
                own = fit.setPredictionCol(f"p{i}").transform(own)
                error = F.col(LABEL) - F.col(f"p{i}")
                sums += [F.sum(error * error), F.sum(F.abs(error))]
            parts.append(tuple(own.agg(*sums).first()))
    finally:
        slots.unpersist()
    n, *errors = (sum(column) for column in zip(*parts))
    return [(p, n, errors[2 * i] / n, errors[2 * i + 1] / n) for i, p in enumerate(penalties)]


def raw_slot_coefficients(spark: SparkSession, model: PipelineModel, name: str) -> DataFrame:
    """Coefficients per raw feature slot (slot -1 is the intercept).

    The regression sees slots divided by their sample deviation, so the raw
    coefficient is the fitted one divided by that deviation (0 for a
    constant slot); the intercept is unchanged because nothing is centred.
    """
    scaler = model.stages[-2]
    lr = model.stages[-1]
    std = scaler.std.toArray()
    coef = lr.coefficients.toArray()
    rows = [(name, -1, float(lr.intercept))]
    rows += [(name, i, float(c / s) if s > 0 else 0.0) for i, (c, s) in enumerate(zip(coef, std))]
    return spark.createDataFrame(rows, "model string, slot int, coefficient double")


def predict(model: PipelineModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Append ``prediction`` (unclamped) to rows with complete inputs."""
    return model.transform(complete_rows(df)).select(*keep, "prediction")


def encoded_dummies(train: DataFrame, key: str = "trip_id") -> DataFrame:
    """Month and hour dummy vectors per key as arrays, encoders fitted on all rows of ``train``.

    Rows with equal keys are copies; they are removed before vectors are made.
    """
    enc = feature_stages()[0].fit(train)
    out = enc.transform(train.select(key, *ENCODED_INPUTS).dropDuplicates([key]))
    return out.select(key, vector_to_array("pickup_month_dummy").alias("pickup_month_dummy"),
                      vector_to_array("pickup_hour_dummy").alias("pickup_hour_dummy"))


def assembled_features(train: DataFrame, key: str = "trip_id", scaled: bool = False) -> DataFrame:
    """The assembled (or scaled) 34-slot vector per key, as an array; fitted on all rows of ``train``.

    Rows with equal keys are copies; they are removed before vectors are made.
    """
    rows = complete_rows(train).select(key, *FEATURE_INPUTS)
    stages = feature_stages() if scaled else feature_stages()[:2]
    model = Pipeline(stages=stages).fit(rows)
    col = "scaled_features" if scaled else "features"
    return model.transform(rows.dropDuplicates([key])).select(key, vector_to_array(col).alias(col))


# ---- ordinary least squares ------------------------------------------------------

OLS_COLUMNS = ["term", "estimate", "std_error", "t_value", "p_value", "n", "r_squared",
               "adj_r_squared", "residual_std_error", "f_statistic"]


def _ols_fit(df: DataFrame, label: str, predictors: Sequence[str]):
    """Fit OLS on complete rows; the assembled rows stay persisted for the
    solver's passes and the summary's, and the caller releases them."""
    rows = df.select(*predictors, F.col(label).cast("double").alias(label)).dropna()
    assembled = (VectorAssembler(inputCols=list(predictors), outputCol="ols_features")
                 .transform(rows).select("ols_features", label)
                 .persist(StorageLevel.MEMORY_AND_DISK))
    lr = LinearRegression(featuresCol="ols_features", labelCol=label, regParam=0.0, solver="normal",
                          fitIntercept=True, standardization=True)
    try:
        return lr.fit(assembled), assembled
    except Exception:
        assembled.unpersist()
        raise


def ols_coefficients(spark: SparkSession, df: DataFrame, label: str,
                     predictors: Sequence[str]) -> DataFrame:
    """Least-squares estimates as (term, estimate) rows, '(Intercept)' included."""
    model, assembled = _ols_fit(df, label, predictors)
    assembled.unpersist()
    rows = [("(Intercept)", float(model.intercept))]
    rows += [(p, float(c)) for p, c in zip(predictors, model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, estimate double")


def ols_summary(spark: SparkSession, df: DataFrame, label: str, predictors: Sequence[str],
                residual_quartiles: bool = False) -> DataFrame:
    """Classical least-squares summary: per-term estimate, standard error, t
    and two-sided p on n - k - 1 degrees of freedom, with R², adjusted R²,
    residual standard error and F repeated on every row; optionally the
    residual quartiles.  Rows with a null value are left out first."""
    model, assembled = _ols_fit(df, label, predictors)
    try:
        s = model.summary
        n = int(s.numInstances)
        k = len(predictors)
        dof = n - k - 1
        r2 = float(s.r2)
        r2adj = float(s.r2adj)
        sse = float(s.meanSquaredError) * n
        se = list(s.coefficientStandardErrors)
        tv = list(s.tValues)
        quart = None
        if residual_quartiles:
            resid = model.transform(assembled).select((F.col(label) - F.col("prediction")).alias("r"))
            quart = ranks.order_statistics(resid, [], "r", {
                "resid_q1": ranks.type7(0.25), "resid_median": ranks.type7(0.5),
                "resid_q3": ranks.type7(0.75)}).first()
    finally:
        assembled.unpersist()
    rse = (sse / dof) ** 0.5 if dof > 0 else None
    f_stat = (r2 / k) / ((1.0 - r2) / dof) if dof > 0 and r2 < 1.0 else None
    terms = list(predictors) + ["(Intercept)"]
    est = list(model.coefficients.toArray()) + [float(model.intercept)]
    rows = [(t, float(e), float(a), float(b)) for t, e, a, b in zip(terms, est, se, tv)]
    out = spark.createDataFrame(rows, "term string, estimate double, std_error double, t_value double")
    out = out.withColumn("p_value", two_sided_p_udf(F.col("t_value"), F.lit(float(dof))))
    out = out.select("term", "estimate", "std_error", "t_value", "p_value",
                     F.lit(n).cast("bigint").alias("n"), F.lit(r2).alias("r_squared"),
                     F.lit(r2adj).alias("adj_r_squared"),
                     F.lit(rse).cast("double").alias("residual_std_error"),
                     F.lit(f_stat).cast("double").alias("f_statistic"))
    if residual_quartiles:
        out = out.withColumns({c: F.lit(quart[c] if quart else None).cast("double")
                               for c in ("resid_q1", "resid_median", "resid_q3")})
    return out


def frequency_dummies(df: DataFrame, column: str, prefix: str) -> tuple[DataFrame, list[str]]:
    """0/1 columns for every level but the least frequent (index order of a
    frequency-sorted ``StringIndexer``; ties by name)."""
    indexer = StringIndexer(inputCol=column, outputCol=f"{column}_index",
                            stringOrderType="frequencyDesc").fit(df)
    labels = indexer.labelsArray[0]
    kept = labels[:-1]
    cols = {f"{prefix}{lv}": F.when(F.col(column) == lv, 1.0).otherwise(0.0) for lv in kept}
    return df.withColumns(cols), list(cols)


def baseline_dummies(df: DataFrame, column: str, levels: Sequence[str], prefix: str) -> tuple[DataFrame, list[str]]:
    """0/1 columns for every given level after the first (the baseline)."""
    cols = {f"{prefix}{lv}": F.when(F.col(column) == lv, 1.0).otherwise(0.0) for lv in list(levels)[1:]}
    return df.withColumns(cols), list(cols)
