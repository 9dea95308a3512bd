"""Validate and parse raw trip CSV text, one row per physical line.

Input is a table of lines ``(source_file, line_no, line)``.  Each line gets
exactly one kind:

* ``header``    - text starts with the header prefix (case-sensitive; a
  byte-order mark or space in front means it is not a header);
* ``blank``     - empty text;
* ``malformed`` - anything else that does not split into the 14 fields, or
  has a non-empty field that is not a plain decimal of its type, or, for the
  two times, not exactly ``yyyy-MM-dd HH:mm:ss``; ``reason`` says which;
* ``parsed``    - the rest, typed with the fixed schema (empty field = null).

Splitting is at every comma; a field wholly inside double quotes loses them.
The whole classification is built from column expressions (``split``,
``transform``, ``rlike``, ``try_cast``), so it runs JVM-side in whole-stage
codegen with no Python in the per-line path, and needs no shuffle: every
line is judged on its own.  This replaces the CSV reader's DROPMALFORMED
mode, whose counts change with column pruning, by a stable, auditable rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.schemas import CSV_HEADER_PREFIX, RAW_CSV_FIELDS
from tripcast.sources import versioned

N_FIELDS = len(RAW_CSV_FIELDS)

# Whole-field patterns, untrimmed: integers, plain decimals (no exponent, no
# NaN/Infinity) and the one accepted time layout.
INT_PATTERN = r"\A[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

KIND_HEADER, KIND_BLANK, KIND_MALFORMED, KIND_PARSED = "header", "blank", "malformed", "parsed"
REASON_FIELD_COUNT, REASON_BAD_VALUE = "field_count", "bad_value"
# Output layout of the ingestion job: one dataset partitioned by outcome.
OUTCOME_PARSED, OUTCOME_QUARANTINE = "parsed", "quarantine"


# A field wholly inside double quotes (fields hold no commas once split).
_QUOTED_FIELD = r'(\A|,)"([^,]*)"(?=,|\z)'


def _unquoted_fields(line: Column) -> Column:
    """Split at every comma after dropping the quotes around wholly quoted
    fields; one regex pass keeps this inside generated code."""
    return F.split(F.regexp_replace(line, _QUOTED_FIELD, "$1$2"), ",", -1)


def _typed(field: Column, dtype: T.DataType) -> Column:
    """The field as its type, or null when empty; never raises."""
    if isinstance(dtype, T.StringType):
        return F.when(field != "", field)
    return F.when(field != "", field.try_cast(dtype))


def _valid(field: Column, dtype: T.DataType) -> Column:
    """True when the field is empty or a well-formed value of its type."""
    if isinstance(dtype, T.StringType):
        return F.lit(True)
    if isinstance(dtype, T.IntegerType):
        ok = field.rlike(INT_PATTERN) & field.try_cast("int").isNotNull()
    elif isinstance(dtype, T.DoubleType):
        ok = field.rlike(DOUBLE_PATTERN)
    else:
        ok = field.rlike(TIME_PATTERN) & field.try_cast("timestamp_ntz").isNotNull()
    return (field == "") | ok


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind``, ``reason`` and the 14 typed columns (null unless parsed).

    The field array is derived once, in its own projection, and every check
    reads from it; Catalyst keeps that projection separate because the split
    is too costly to repeat for each field reference.
    """
    line = F.col("line")
    staged = lines.withColumn("_fields", _unquoted_fields(line))
    fields = F.col("_fields")
    count_ok = F.size(fields) == N_FIELDS
    field = [F.element_at(fields, i + 1) for i in range(N_FIELDS)]
    values_ok = reduce(lambda a, b: a & b,
                       [_valid(field[i], t) for i, (_, t) in enumerate(RAW_CSV_FIELDS)])
    is_header = line.startswith(CSV_HEADER_PREFIX)
    is_blank = line == ""
    kind = (F.when(is_header, KIND_HEADER)
            .when(is_blank, KIND_BLANK)
            .when(~count_ok, KIND_MALFORMED)
            .when(~values_ok, KIND_MALFORMED)
            .otherwise(KIND_PARSED))
    reason = (F.when(is_header | is_blank, F.lit(None).cast("string"))
              .when(~count_ok, REASON_FIELD_COUNT)
              .when(~values_ok, REASON_BAD_VALUE))
    staged = staged.withColumn("kind", kind).withColumn("reason", reason)
    parsed = F.col("kind") == KIND_PARSED
    typed = {name: F.when(parsed, _typed(field[i], t)).cast(t)
             for i, (name, t) in enumerate(RAW_CSV_FIELDS)}
    return staged.withColumns(typed).drop("_fields")


def keep_kinds(classified: DataFrame, kinds: tuple[str, ...], columns: list) -> DataFrame:
    """Rows of the given kinds, projected to ``columns``.

    Rows are emitted by a generator over a one-element array (empty for other
    kinds) rather than by a filter: a filter on ``kind`` would be pushed below
    the projection that computes it, repeating the whole classification for
    every field the predicate touches.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return classified.select(F.inline(F.when(F.col("kind").isin(*kinds), F.array(F.struct(*cols)))))


PARSED_COLUMNS = ["source_file", "line_no", *[n for n, _ in RAW_CSV_FIELDS]]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed trip rows from the parsed lines: source_file, line_no, 14 columns."""
    return keep_kinds(classify_lines(lines), (KIND_PARSED,), PARSED_COLUMNS)


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Every malformed line with its location, unchanged text and reason."""
    return keep_kinds(classify_lines(lines), (KIND_MALFORMED,),
                      ["source_file", "line_no", "line", "reason"])


def outcome_rows(lines: DataFrame) -> DataFrame:
    """Parsed and malformed lines in one layout, tagged by ``outcome``:
    typed columns for parsed lines, text and reason for malformed ones."""
    keep_text = F.col("kind") == KIND_MALFORMED
    return keep_kinds(classify_lines(lines), (KIND_PARSED, KIND_MALFORMED), [
        F.when(keep_text, OUTCOME_QUARANTINE).otherwise(OUTCOME_PARSED).alias("outcome"),
        *PARSED_COLUMNS,
        F.when(keep_text, F.col("line")).alias("line"),
        "reason",
    ])


def line_kind_report(lines: DataFrame) -> DataFrame:
    """Per file: lines, header, blank, malformed and parsed counts (they add up).

    One aggregation keyed by file; partial counts are combined map-side, so a
    file holding most lines still shuffles one row per task.
    """
    kinds = classify_lines(lines).select("source_file", "kind")
    k = F.col("kind")
    return kinds.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(k == KIND_HEADER).alias("header_lines"),
        F.count_if(k == KIND_BLANK).alias("blank_lines"),
        F.count_if(k == KIND_MALFORMED).alias("malformed_lines"),
        F.count_if(k == KIND_PARSED).alias("parsed_rows"),
    )


def header_line_counts(lines: DataFrame) -> DataFrame:
    """Total lines, lines starting with the header text, and the rest."""
    return lines.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("line").startswith(CSV_HEADER_PREFIX)).alias("header_lines"),
    ).withColumn("other_lines", F.col("total_lines") - F.col("header_lines"))


def ingest_lines(spark: SparkSession, lines_path: str, out_path: str) -> None:
    """Parse a stored table of raw lines into typed trips plus a quarantine.

    One pass over the input writes both results as a new version of
    ``out_path``: ``outcome=parsed`` holds the typed trips and
    ``outcome=quarantine`` the malformed lines with their reason; headers and
    blank lines are dropped.  Readers see the newest committed version, so a
    rerun after a stop replaces the result and never appends twice, and no
    earlier output is deleted.  The schema is fixed; nothing is inferred.
    """
    lines = spark.read.parquet(lines_path).select("source_file", "line_no", "line")
    ingest_line_frame(spark, lines, out_path)


def ingest_line_frame(spark: SparkSession, lines: DataFrame, out_path: str) -> None:
    """``ingest_lines`` for lines already at hand, e.g. numbered from raw files."""
    versioned.write_version(spark, outcome_rows(lines), out_path, partition_by=["outcome"])


OUTCOME_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(n, t) for n, t in RAW_CSV_FIELDS]
    + [T.StructField("line", T.StringType()), T.StructField("reason", T.StringType()),
       T.StructField("outcome", T.StringType())])


def read_outcome(spark: SparkSession, folder: str, outcome: str) -> DataFrame:
    """One outcome of a folder laid out by outcome.

    The schema is given, so nothing is inferred from file footers and an
    empty result reads as empty; filtering on the partition column prunes to
    one sub-folder.
    """
    return spark.read.schema(OUTCOME_SCHEMA).parquet(folder).where(F.col("outcome") == outcome)


def read_ingested_trips(spark: SparkSession, out_path: str) -> DataFrame:
    """Typed trips of the newest committed ingestion run."""
    df = read_outcome(spark, versioned.current_path(spark, out_path), OUTCOME_PARSED)
    return df.select(*PARSED_COLUMNS)


def read_quarantine(spark: SparkSession, out_path: str) -> DataFrame:
    """Quarantined lines of the newest committed ingestion run."""
    df = read_outcome(spark, versioned.current_path(spark, out_path), OUTCOME_QUARANTINE)
    return df.select("source_file", "line_no", "line", "reason")
