"""Raw trip files as a table of numbered lines ``(source_file, line_no, line)``.

The text source splits large files into blocks read by different tasks, so
line numbers are derived without gathering a file in one task: rows of a
block arrive in file order and carry consecutive ids within their task, a
small aggregation counts the lines of every (file, block), and each block's
starting line number is the sum of the blocks before it in the same file.
That offsets table (one row per block) is checkpointed to the shared folder
and joined back; no line data meets in one task or on the driver.

Line text is kept as read, blank lines included.  A UTF-8 byte-order mark at
the very start of a file is an encoding marker and is dropped by the text
reader, so such a first line reads as the header it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.session import ensure_shared_dir

# Largest offsets table (rows = file splits) sent to every task as a broadcast.
MAX_BROADCAST_BLOCKS = 1_000_000


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every physical line of the files under ``path`` with its file name and
    1-based line number."""
    ensure_shared_dir(spark)
    text = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"))
    blocks = text.groupBy("_path", "_block").agg(F.min("_id").alias("_first"),
                                                 F.count(F.lit(1)).alias("_lines"))
    # One row per (file, block): the running total over a file's blocks is its
    # starting offset.  A file has as many blocks as it has splits.
    w = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (blocks.withColumn("_start", F.coalesce(F.sum("_lines").over(w), F.lit(0)))
                     .select("_path", "_block", "_first", "_start")
                     .checkpoint(eager=True))
    # One row per split: broadcast while that is small, else a regular join.
    small = offsets.count() <= MAX_BROADCAST_BLOCKS
    numbered = text.join(F.broadcast(offsets) if small else offsets, ["_path", "_block"])
    line_no = F.col("_start") + (F.col("_id") - F.col("_first")) + 1
    return numbered.select("source_file", line_no.cast("bigint").alias("line_no"), "line")
