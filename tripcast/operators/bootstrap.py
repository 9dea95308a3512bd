"""How sure a difference between two models' errors is, by resampling the same trips.

Every trip weighs 0, 1, 2, ... in a replicate, as often as it would be drawn if as many
trips were drawn with replacement.  The weight is a function of the trip's id and the
replicate, so replicates need no order, no shared random state and no copy of the trips.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.functions.split import DEFAULT_SEED

_SHARES = [sum(math.exp(-1) / math.factorial(j) for j in range(k + 1)) for k in range(13)]
THRESHOLDS = [math.ceil(share * 2**32) for share in _SHARES if share * 2**32 < 2**32 - 1]
"""Of 2**32 equally likely values, how many give a weight of at most 0, 1, 2, ..."""


def poisson_weight(key: Column, replicate: Column, seed: int = DEFAULT_SEED) -> Column:
    """A Poisson(1) weight from the first 8 hex digits of md5('<seed>:<replicate>:<key>')."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), replicate.cast("string"), key.cast("string")))
    value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.size(F.filter(F.array(*map(F.lit, THRESHOLDS)), lambda t: t <= value))


def error_difference(pairs: DataFrame, first: str, second: str, label: str = "trip_duration",
                     replicates: int = 1000, seed: int = DEFAULT_SEED) -> DataFrame:
    """Errors of two predictions of the same trips, their difference, and its 95% interval.

    ``pairs`` has one row per ``trip_id``.  One row per metric, ``mse`` and ``mae``; a
    negative difference speaks for ``first``.  Each task adds up its trips for all
    replicates before anything is shuffled.
    """
    a, b = F.col(first) - F.col(label), F.col(second) - F.col(label)
    errors = pairs.select("trip_id", (a * a).alias("mse_a"), (b * b).alias("mse_b"), F.abs(a).alias("mae_a"), F.abs(b).alias("mae_b"))
    drawn = errors.withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(replicates))))
    weight = poisson_weight(F.col("trip_id"), F.col("replicate"), seed)
    sums = (drawn.withColumn("w", weight).where("w > 0").groupBy("replicate")
            .agg(*((F.sum(F.col("w") * (F.col(f"{m}_a") - F.col(f"{m}_b"))) / F.sum("w")).alias(m) for m in ("mse", "mae"))))
    metrics = ("mse", "mae")

    def rows(table: DataFrame, columns: dict[str, str]) -> DataFrame:
        """One row per metric, from columns named after the metric."""
        return table.select(F.inline(F.array(*(F.struct(F.lit(m).alias("metric"), *(
            F.col(c.format(m)).alias(name) for name, c in columns.items())) for m in metrics))))

    plain = rows(errors.agg(F.count("*").alias("n"), *(F.avg(f"{m}_{x}").alias(f"{m}_{x}") for m in metrics for x in "ab")),
                 {"n": "n", "first_error": "{}_a", "second_error": "{}_b"})
    spread = rows(sums.agg(F.count("*").cast("int").alias("replicates"),
                           *(F.percentile(m, p).alias(f"{m}_{name}") for m in metrics for name, p in (("low", 0.025), ("high", 0.975))),
                           *(F.avg((F.col(m) < 0).cast("double")).alias(f"{m}_better") for m in metrics)),
                  {"replicates": "replicates", "ci_low": "{}_low", "ci_high": "{}_high", "first_better": "{}_better"})
    return plain.join(spread, "metric").select(
        "metric", "n", "first_error", "second_error", (F.col("first_error") - F.col("second_error")).alias("difference"),
        "replicates", "ci_low", "ci_high", "first_better")
