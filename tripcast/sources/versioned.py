"""Versioned outputs: replace a result without deleting the previous one.

A job that must "replace its output" writes each run into a new folder
``<out>/version=<id>`` and, only after that write has committed, appends the
id to ``<out>/_commits``.  Readers take the newest committed version, so a run
stopped half-way is never seen, a rerun replaces the result instead of adding
to it, and no earlier file is ever removed.  Ids sort by creation time.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"


def new_version() -> str:
    """A fresh version id that sorts after earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def version_path(out: str, version: str) -> str:
    """Folder of one version of an output."""
    return f"{out.rstrip('/')}/version={version}"


def commit(spark: SparkSession, out: str, version: str) -> None:
    """Record a fully written version; appending never rewrites earlier marks."""
    marks = spark.createDataFrame([(version,)], "version string")
    marks.write.mode("append").parquet(f"{out.rstrip('/')}/{COMMITS}")


def current_version(spark: SparkSession, out: str) -> str | None:
    """Newest committed version id, or None when nothing is committed."""
    try:
        row = spark.read.parquet(f"{out.rstrip('/')}/{COMMITS}").agg(F.max("version")).first()
    except AnalysisException:
        return None
    return row[0] if row else None


def current_path(spark: SparkSession, out: str) -> str:
    """Folder of the newest committed version."""
    version = current_version(spark, out)
    if version is None:
        raise FileNotFoundError(f"no committed output under {out}")
    return version_path(out, version)


def write_version(spark: SparkSession, df: DataFrame, out: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None, version: str | None = None) -> str:
    """Write ``df`` as a new version of ``out`` and commit it; returns its path."""
    version = version or new_version()
    path = version_path(out, version)
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    commit(spark, out, version)
    return path
