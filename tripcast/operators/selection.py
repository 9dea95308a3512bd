"""Linear fits from one small matrix: the path of a lasso, and least absolute error.

Both add up the products of all pairs of columns on the executors.  What reaches the
driver is a matrix as wide as the number of predictors, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summed(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Add up what ``measure`` makes of the rows; it gets some of them at a time, as a matrix.

    Fits change their numbers from pass to pass, and Spark would compile an expression
    that holds them anew each time.  Each task sends one value per cell of the result.
    """
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (measure(np.column_stack(batch.columns)) for batch in batches if batch.num_rows)
        total = next(parts, None)
        if total is not None:
            total = sum(parts, total)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["cell", "value"])

    cells = rows.mapInArrow(part, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(cells)])


def covariances(rows: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, means, and population covariances of all columns of rows without nulls.

    Deviations from the means are multiplied, not the values themselves: coordinates
    vary by thousandths of their size, and the difference of two large sums would lose them.
    """
    width = len(rows.columns)
    n, *means = rows.agg(F.count("*"), *(F.avg(c) for c in rows.columns)).first()
    if not n:
        return 0, np.zeros(width), np.zeros((width, width))
    means = np.array(means)
    return n, means, summed(rows, lambda x: ((x - means).T @ (x - means)).ravel()).reshape(width, width) / n


def _complete(rows: DataFrame, label: str, predictors: Sequence[str]) -> DataFrame:
    return rows.select(*(F.col(c).cast("double").alias(c) for c in (label, *predictors))).dropna()


def _units(means: np.ndarray, covariance: np.ndarray) -> np.ndarray:
    """One over each column's standard deviation; 0 if it is constant but for rounding."""
    scale = np.sqrt(np.diag(covariance))
    return np.divide(1.0, scale, out=np.zeros_like(scale), where=scale > 1e-12 * np.abs(means))


# ---- lasso ---------------------------------------------------------------------------

def lasso(correlation: np.ndarray, target: np.ndarray, penalty: float, start: np.ndarray) -> np.ndarray:
    """Weights b that minimise b'Cb/2 - t'b + penalty * sum |b|, by coordinate descent from ``start``.

    Once the descent has settled which weights are zero and the signs of the others,
    these solve a linear system; its solution replaces the approximate one.
    """
    b = start.copy()
    for _ in range(100_000):
        largest = 0.0
        for j in range(len(b)):
            rest = target[j] - correlation[j] @ b + correlation[j, j] * b[j]
            new = np.sign(rest) * max(abs(rest) - penalty, 0.0) / correlation[j, j] if correlation[j, j] else 0.0
            largest, b[j] = max(largest, abs(new - b[j])), new
        if largest <= 1e-13 * np.abs(target).max():
            break
    active = np.flatnonzero(b)
    if len(active):
        exact = np.linalg.lstsq(correlation[np.ix_(active, active)], target[active] - penalty * np.sign(b[active]), rcond=None)[0]
        if (np.sign(exact) == np.sign(b[active])).all():
            b[active] = exact
    return b


def lasso_path(rows: DataFrame, label: str, predictors: Sequence[str], steps: int = 20, per_decade: int = 10) -> list[tuple]:
    """Fits under ever smaller penalties, from one matrix.

    The first penalty is one step below the smallest that keeps every predictor out; it
    falls tenfold in ``per_decade`` steps.  Predictors are compared on a common scale and
    reported on their own.  Returns ``(step, penalty, term, estimate, n, r_squared)``;
    rows with a null are left out, and without rows there is no path.
    """
    n, means, covariance = covariances(_complete(rows, label, predictors))
    if not n:
        return []
    varies, *unit = _units(means, covariance)
    unit = np.array(unit)
    correlation, target = covariance[1:, 1:] * np.outer(unit, unit), covariance[0, 1:] * unit
    b, path = np.zeros(len(predictors)), []
    for step in range(1, steps + 1):
        penalty = float(np.abs(target).max() * 10 ** (-step / per_decade))
        b = lasso(correlation, target, penalty, b)
        estimates = b * unit + 0.0      # no negative zeros
        r_squared = float((2 * b @ target - b @ correlation @ b) / covariance[0, 0]) if varies else None
        terms = [("(Intercept)", means[0] - estimates @ means[1:]), *zip(predictors, estimates)]
        path += [(step, penalty, term, float(value), n, r_squared) for term, value in terms]
    return path


# ---- least absolute error ---------------------------------------------------------------

def median_fit(rows: DataFrame, label: str, predictors: Sequence[str], close: float = 0.005) -> tuple[int, np.ndarray, float | None]:
    """The linear fit with the smallest mean absolute error: rows, intercept and slopes, and that mean.

    Every pass weights the rows by how near they lie to the last fit and solves least
    squares.  An error below ``close`` times the mean one counts by its square, which
    changes the mean by less than that share of the few rows concerned; the margin is
    wide at first and narrows.  Where only the rows within the margin are weighted the
    steps are long; a step that doesn't help is replaced by one with all rows weighted,
    which always does.  Rows with a null are left out.
    """
    complete = _complete(rows, label, predictors).persist(StorageLevel.MEMORY_AND_DISK)

    def at(fit: np.ndarray, margin: float) -> tuple:
        """Smoothed and plain mean absolute error, slope, and both curvatures."""
        def measure(x: np.ndarray) -> np.ndarray:
            scaled = np.column_stack([np.ones(len(x)), (x[:, 1:] - means[1:]) * unit])
            error = x[:, 0] - scaled @ fit
            size = np.abs(error)
            near = size < margin
            smooth = np.where(near, error * error / (2 * margin) + margin / 2, size)
            curves = [(scaled * w[:, None]).T @ scaled for w in (near / margin, 1 / np.maximum(size, margin))]
            return np.concatenate([[smooth.sum(), size.sum()], np.clip(error / margin, -1, 1) @ scaled, *map(np.ravel, curves)])

        found, k = summed(complete, measure) / n, len(fit)
        return found[0], found[1], found[2:k + 2], *found[k + 2:].reshape(2, k, k)

    def moved(fit: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
        return fit + np.linalg.lstsq(curve, slope, rcond=1e-12)[0]

    try:
        n, means, covariance = covariances(complete)
        if not n:
            return 0, np.zeros(len(predictors) + 1), None
        unit = _units(means, covariance)[1:]
        correlation = covariance[1:, 1:] * np.outer(unit, unit)
        fit = np.append(means[0], np.linalg.lstsq(correlation, covariance[0, 1:] * unit, rcond=1e-12)[0])   # least squares
        spread = at(fit, 1.0)[1]
        for share in (0.3, 0.1, 0.03, close):
            margin = max(share * spread, 1e-9)
            now = at(fit, margin)
            for _ in range(50):
                tried = moved(fit, now[2], now[3])
                after = at(tried, margin)
                if not after[0] < now[0]:
                    tried = moved(fit, now[2], now[4])
                    after = at(tried, margin)
                gain = now[0] - after[0]
                if gain > 0:
                    fit, now = tried, after
                if gain <= (1e-4 if share > close else 1e-7) * now[0]:
                    break
            spread = now[1]
    finally:
        complete.unpersist()
    slopes = fit[1:] * unit
    return n, np.append(fit[0] - slopes @ means[1:], slopes), float(spread)
