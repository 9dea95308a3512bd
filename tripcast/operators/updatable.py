"""A duration model that follows its monthly files: add one or withdraw one, and the rest stays unread.

For the ridge only counts, sums and products of the inputs matter.  They are kept per
file, pickup month and hour, at most 288 rows a file, and the model is solved from the
rows of the files that are in it.  Taking a file out leaves its rows out, so nothing is
subtracted and no rounding stays behind.

A store is a folder with two tables, each replaced by a new version on every update:
``sums``, which later updates start from, and ``model`` (``slot``, ``coefficient``).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.operators.models import FEATURE_INPUTS, LABEL, RIDGE_PENALTY, complete_rows
from tripcast.sources import versioned

MEASURED = [*FEATURE_INPUTS[2:], LABEL]     # inputs that aren't dummies, and the duration
CENTRES = [1.0, -73.98, 40.75, -73.98, 40.75, 800.0]
"""Near the mean of each measured column; products of distances from there keep their precision."""
PAIRS = [(i, j) for i in range(len(MEASURED)) for j in range(i, len(MEASURED))]
SUMS_SCHEMA = ("source_file string, pickup_month int, pickup_hour int, n long, "
               + ", ".join([f"s{i} double" for i in range(len(MEASURED))] + [f"p{i}{j} double" for i, j in PAIRS]))
MODEL_SCHEMA = "slot int, coefficient double"


def file_sums(trips: DataFrame, part: str = "source_file") -> DataFrame:
    """Counts, sums and products of prepared trips per ``part`` of them, month and hour."""
    centred = complete_rows(trips).select(
        part, "pickup_month", "pickup_hour", *((F.col(c) - F.lit(m)).alias(f"x{i}") for i, (c, m) in enumerate(zip(MEASURED, CENTRES))))
    return centred.groupBy(part, "pickup_month", "pickup_hour").agg(
        F.count("*").alias("n"), *(F.sum(f"x{i}").alias(f"s{i}") for i in range(len(MEASURED))),
        *(F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"p{i}{j}") for i, j in PAIRS))


def solve_ridge(sums: DataFrame, penalty: float = RIDGE_PENALTY, hours: int | None = None) -> tuple[int, list[tuple[int, float]]]:
    """Rows in the model, and its coefficient per slot (-1: intercept), as a fit on those rows gives them.

    Slots are numbered as in :mod:`tripcast.operators.models`, with ``hours`` dummies for the
    hour if given.  Without rows there are none.
    """
    cells = np.array([tuple(r) for r in sums.groupBy("pickup_month", "pickup_hour").agg(
        *(F.sum(c) for c in sums.columns[3:])).collect()], dtype=float)
    if not len(cells):
        return 0, []
    month, hour, count = cells[:, 0], cells[:, 1], cells[:, 2]
    dummies = np.column_stack([month[:, None] == np.arange(month.max()), hour[:, None] == np.arange(hours or hour.max())]).astype(float)
    width, k = dummies.shape[1], len(MEASURED)
    total, sums_, pairs = count.sum(), cells[:, 3:3 + k], cells[:, 3 + k:].sum(axis=0)
    squares = np.zeros((width + k, width + k))
    squares[:width, :width] = dummies.T @ (dummies * count[:, None])
    squares[:width, width:] = dummies.T @ sums_
    squares[width:, :width] = squares[:width, width:].T
    for (i, j), value in zip(PAIRS, pairs):
        squares[width + i, width + j] = squares[width + j, width + i] = value
    mean = np.concatenate([count @ dummies, sums_.sum(axis=0)]) / total
    covariance = squares / total - np.outer(mean, mean)
    varies = np.diag(covariance) > 1e-12 * np.diag(squares) / total
    spread = np.sqrt(np.where(varies, np.diag(covariance), 1.0))
    kept = np.flatnonzero(varies[:-1])
    slopes = np.zeros(width + k - 1)
    if varies[-1] and len(kept):
        scaled = covariance / np.outer(spread, spread)
        held = scaled[np.ix_(kept, kept)] + penalty / spread[-1] * np.eye(len(kept))
        slopes[kept] = np.linalg.solve(held, scaled[kept, -1]) * spread[-1] / spread[kept]
    mean[width:] += CENTRES
    intercept = mean[-1] - slopes @ mean[:-1]
    return int(total), [(-1, float(intercept)), *((i, float(c)) for i, c in enumerate(slopes))]


def _stored_sums(spark: SparkSession, store: str) -> DataFrame:
    if versioned.current_version(spark, f"{store}/sums") is None:
        return spark.createDataFrame([], SUMS_SCHEMA)
    return spark.read.schema(SUMS_SCHEMA).parquet(versioned.current_path(spark, f"{store}/sums"))


def _save(spark: SparkSession, store: str, sums: DataFrame) -> tuple[int, list[tuple[int, float]]]:
    saved = spark.read.schema(SUMS_SCHEMA).parquet(versioned.write_version(spark, sums.coalesce(1), f"{store}/sums"))
    n, model = solve_ridge(saved)
    versioned.write_version(spark, spark.createDataFrame(model, MODEL_SCHEMA).coalesce(1), f"{store}/model")
    return n, model


def add_file(spark: SparkSession, store: str, trips: DataFrame, source_file: str) -> tuple[int, list[tuple[int, float]]]:
    """Take one file's trips into the model; if it is in already, nothing changes.

    ``trips`` are prepared trips with their ``source_file``; only those of the file are read.
    Returns the rows now in the model and its coefficients, which are also saved.
    """
    stored = _stored_sums(spark, store)
    if not stored.where(F.col("source_file") == source_file).isEmpty():
        return solve_ridge(stored)
    return _save(spark, store, stored.unionByName(file_sums(trips.where(F.col("source_file") == source_file))))


def withdraw_file(spark: SparkSession, store: str, source_file: str) -> tuple[int, list[tuple[int, float]]]:
    """Take one file's trips out of the model, without reading any trip."""
    return _save(spark, store, _stored_sums(spark, store).where(F.col("source_file") != source_file))


def saved_model(spark: SparkSession, store: str) -> DataFrame:
    """The newest saved coefficients."""
    return spark.read.schema(MODEL_SCHEMA).parquet(versioned.current_path(spark, f"{store}/model"))
