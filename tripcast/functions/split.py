"""Reproducible train / holdout assignment by a seeded key hash.

``DataFrame.randomSplit`` depends on how the input is partitioned, so the same
seed can put a trip on different sides in two runs.  Hashing the trip key
instead makes the side a pure function of the key: copies of a trip always
share a side, and repartitioning, batching or streaming never change it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The split the duration model was built with: weights 0.9995 / 0.0005, seed 5043.
DEFAULT_SEED = 5043
DEFAULT_HOLDOUT_SHARE = 0.0005
BUCKETS = 10000


def split_bucket(key: str | Column, seed: int = DEFAULT_SEED) -> Column:
    """Bucket 0..9999: first 8 hex digits of md5('<seed>:<key>') as an integer, mod 10000."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % BUCKETS).cast("int")


def split_side(bucket: str | Column, holdout_share: float = DEFAULT_HOLDOUT_SHARE) -> Column:
    """'holdout' when bucket >= 10000 * (1 - share), else 'train'."""
    b = F.col(bucket) if isinstance(bucket, str) else bucket
    threshold = BUCKETS * (1.0 - holdout_share)
    return F.when(b >= F.lit(threshold), F.lit("holdout")).otherwise(F.lit("train"))


def with_split(df, key: str = "trip_id", seed: int = DEFAULT_SEED,
               holdout_share: float = DEFAULT_HOLDOUT_SHARE, keep_bucket: bool = False):
    """Append ``split`` (and optionally ``bucket``) computed from the key alone."""
    out = df.withColumn("bucket", split_bucket(key, seed))
    out = out.withColumn("split", split_side("bucket", holdout_share))
    return out if keep_bucket else out.drop("bucket")
