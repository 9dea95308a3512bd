import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from row_helpers import assert_same_rows, duckdb_rows, spark_rows
from tripcast.plans import source_jobs as S
from tripcast.plans import trip_jobs as J
from tripcast.sources import csv_lines

HEADER = "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance," \
         "pickup_longitude,pickup_latitude,RatecodeID,store_and_fwd_flag,dropoff_longitude," \
         "dropoff_latitude,payment_type,fare_amount,total_amount"
TYPES = ["int", "ts", "ts", "int", "dbl", "dbl", "dbl", "int", "str", "dbl", "dbl", "int", "dbl", "dbl"]


def brute_force_kind(line):
    """Line rules written out directly in Python, for comparison."""
    if line.startswith("VendorID,tpep_pickup_datetime,"):
        return "header", None
    if line == "":
        return "blank", None
    fields = [f[1:-1] if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in line.split(",")]
    if len(fields) != 14:
        return "malformed", "field_count"
    for f, t in zip(fields, TYPES):
        if f == "" or t == "str":
            continue
        if t == "int" and not (re.fullmatch(r"[+-]?[0-9]+", f) and -2**31 <= int(f) < 2**31):
            return "malformed", "bad_value"
        if t == "dbl" and not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", f):
            return "malformed", "bad_value"
        if t == "ts":
            try:
                dt.datetime.strptime(f, "%Y-%m-%d %H:%M:%S")
                assert re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", f)
            except (ValueError, AssertionError):
                return "malformed", "bad_value"
    return "parsed", None


@pytest.fixture(scope="module")
def small_lines(spark):
    # Made-up raw lines for the test, covering each kind of fault.
    good = "1,2016-01-02 19:56:26,2016-01-02 20:17:09,4,3.38,-74.003408,40.827079,1,N,-73.953752,40.848459,2,21.5,26.60"
    texts = [
        HEADER, "﻿" + HEADER, "", good, good.replace(",N,", ',"N",'),
        good.replace(",4,", ", 4 ,", 1), good + ",0.5", good.rsplit(",", 3)[0],
        good.replace("-74.003408", "oops"), good.replace("-74.003408", ""),
        good.replace("2016-01-02 19:56:26", "01/02/2016 07:56:26 PM"),
        good.replace("2016-01-02 19:56:26", "2016-02-30 19:56:26"),
        good.replace("3.38", "NaN?"), good.replace("3.38", "1e3"), good.replace("21.5", "—"),
        "x" * 3000, good.replace(",N,", ",,"), good.replace("1,2016", "99999999999,2016", 1),
    ]
    rows = [("f.csv", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "source_file string, line_no long, line string"), texts


def test_classification_matches_brute_force(small_lines):
    df, texts = small_lines
    got = {r["line_no"]: (r["kind"], r["reason"])
           for r in csv_lines.classify_lines(df).select("line_no", "kind", "reason").collect()}
    for i, t in enumerate(texts):
        assert got[i + 1] == brute_force_kind(t), t[:80]


def test_parsed_values_are_typed(small_lines):
    df, _ = small_lines
    rows = {r["line_no"]: r for r in csv_lines.parse_lines(df).collect()}
    assert rows[4]["tpep_pickup_datetime"] == dt.datetime(2016, 1, 2, 19, 56, 26)
    assert rows[5]["store_and_fwd_flag"] == "N"
    assert rows[10]["pickup_longitude"] is None
    assert rows[17]["store_and_fwd_flag"] is None


def test_real_lines_match_brute_force(spark, sf01):
    lines = spark.read.parquet(f"{sf01}/trip_lines.parquet")
    got = {(r[0], r[1]): (r[2], r[3]) for r in
           csv_lines.classify_lines(lines).select("source_file", "line_no", "kind", "reason").collect()}
    for r in lines.collect():
        assert got[(r.source_file, r.line_no)] == brute_force_kind(r.line)


@pytest.mark.parametrize("job,sql", [
    (S.header_line_counts, S.HEADER_LINE_COUNTS_SQL),
    (S.line_kind_report, S.LINE_KIND_REPORT_SQL),
    (S.ingested_trips, S.INGEST_SQL),
    (S.quarantined_lines, S.QUARANTINE_SQL),
])
def test_job_matches_reference_sql(spark, sf01, job, sql):
    assert_same_rows(spark_rows(job(spark, sf01)), duckdb_rows(sf01, sql))


def test_report_adds_up_and_agrees_with_ingest(spark, sf01):
    report = {r.source_file: r for r in S.line_kind_report(spark, sf01).collect()}
    parsed = {r[0]: r[1] for r in S.ingested_trips(spark, sf01).groupBy("source_file").count().collect()}
    for f, r in report.items():
        assert r.lines == r.header_lines + r.blank_lines + r.malformed_lines + r.parsed_rows
        assert parsed.get(f, 0) == r.parsed_rows


def test_ingest_rerun_replaces_output(spark, sf001, tmp_path):
    out = str(tmp_path / "ingest")
    src = f"{sf001}/trip_lines.parquet"
    csv_lines.ingest_lines(spark, src, out)
    first = csv_lines.read_ingested_trips(spark, out).count()
    csv_lines.ingest_lines(spark, src, out)
    assert csv_lines.read_ingested_trips(spark, out).count() == first


def test_analysis_sample_is_holdout_of_initial(spark, sf01):
    sample = S.analysis_sample(spark, sf01, holdout_share=0.2)
    want = duckdb_rows(sf01, f"""
        SELECT * EXCLUDE (b) FROM (SELECT *, (('0x' || substr(md5('5043:' || trip_id::VARCHAR), 1, 8))::BIGINT % 10000) AS b
        FROM ({J.PREPARE_INITIAL_SQL})) WHERE b >= 8000""")
    assert_same_rows(spark_rows(sample), want)


def test_versioned_output_replaces_without_deleting(spark, tmp_path):
    from tripcast.sources import versioned
    out = str(tmp_path / "v")
    assert versioned.current_version(spark, out) is None
    first = versioned.write_version(spark, spark.range(3), out)
    second = versioned.write_version(spark, spark.range(5), out)
    assert spark.read.parquet(versioned.current_path(spark, out)).count() == 5
    assert os.path.isdir(first.replace("file:", "")) and os.path.isdir(second.replace("file:", ""))


def test_uncommitted_version_is_not_read(spark, tmp_path):
    from tripcast.sources import versioned
    out = str(tmp_path / "v")
    versioned.write_version(spark, spark.range(3), out)
    # a run that stopped after writing its data but before committing it
    spark.range(7).write.parquet(versioned.version_path(out, versioned.new_version()))
    assert spark.read.parquet(versioned.current_path(spark, out)).count() == 3


def test_command_line_ingest_and_train(spark, sf001, tmp_path):
    from tripcast.__main__ import main
    from tripcast.plans import model_jobs
    out = str(tmp_path / "ingest")
    main(["ingest", "--lines", f"{sf001}/trip_lines.parquet", "--out", out])
    assert csv_lines.read_ingested_trips(spark, out).count() == csv_lines.parse_lines(
        spark.read.parquet(f"{sf001}/trip_lines.parquet")).count()
    models_out = str(tmp_path / "models")
    main(["train", "--data", sf001, "--out", models_out])
    scored = str(tmp_path / "scored")
    main(["score", "--data", sf001, "--model", models_out, "--out", scored])
    assert spark.read.parquet(scored).count() > 0
    assert model_jobs.load_saved_model(spark, models_out, "labelled") is not None


def test_ingesting_no_lines_reads_back_empty(spark, tmp_path):
    empty = spark.createDataFrame([], "source_file string, line_no long, line string")
    src = str(tmp_path / "lines")
    empty.write.parquet(src)
    out = str(tmp_path / "out")
    csv_lines.ingest_lines(spark, src, out)
    assert csv_lines.read_ingested_trips(spark, out).count() == 0
    assert csv_lines.read_quarantine(spark, out).count() == 0


def test_trips_without_a_file_are_stored_too(spark, sf001, tmp_path):
    trips = spark.read.parquet(f"{sf001}/trip_records.parquet")
    nameless = trips.withColumn("source_file", F.when(F.col("trip_id") % 10 != 0, F.col("source_file")))
    nameless.write.parquet(str(tmp_path / "trip_records.parquet"))
    assert S.monthly_trips(spark, str(tmp_path)).count() == trips.select("trip_id").distinct().count()
