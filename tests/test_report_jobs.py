import pytest
from row_helpers import assert_same_rows, duckdb_rows, spark_rows

from tripcast.operators import ranks
from tripcast.plans import model_jobs, report_jobs
from tripcast.sources import csv_lines


@pytest.mark.parametrize("job, sql", [
    (report_jobs.late_file_report, report_jobs.LATE_FILE_REPORT_SQL),
    (report_jobs.pickup_year_faults, report_jobs.PICKUP_YEAR_FAULTS_SQL),
    (report_jobs.duration_by_zone_hour, report_jobs.DURATION_BY_ZONE_HOUR_SQL),
    (report_jobs.holdout_overlap, report_jobs.HOLDOUT_OVERLAP_SQL),
])
def test_report_matches_its_sql(spark, sf01, job, sql):
    assert_same_rows(spark_rows(job(spark, sf01)), duckdb_rows(sf01, sql))


def test_order_statistics_accept_a_null_group_and_many_distinct_values(spark):
    rows = spark.range(150_000).selectExpr("if(id % 2 = 0, null, 'odd') AS g", "double(id) AS x")
    found = {r["g"]: r["m"] for r in ranks.order_statistics(rows, ["g"], "x", {"m": ranks.type7(0.5)}).collect()}
    assert found == {None: 74_999.0, "odd": 75_000.0}


@pytest.mark.parametrize("ending", ["\r", "\u0085", " "])
def test_a_number_before_a_line_terminator_is_malformed(spark, ending):
    fields = ["1", "2016-01-01 00:00:00", "2016-01-01 00:10:00", "1", "2.5", "-73.9", "40.7", "1", "N",
              "-73.8", "40.8", "1", "9.5", "26.60" + ending]
    lines = spark.createDataFrame([("made_up.csv", 2, ",".join(fields))], "source_file string, line_no long, line string")
    assert csv_lines.classify_lines(lines).first()["kind"] == "malformed"


def test_a_saved_model_is_evaluated_and_used_without_training(spark, sf01, tmp_path, monkeypatch):
    path = model_jobs.saved_full_model(spark, sf01, str(tmp_path))
    monkeypatch.setattr(model_jobs, "train_and_save", None)
    assert model_jobs.saved_full_model(spark, sf01, str(tmp_path)) == path
    first, again = (model_jobs.evaluate_saved_model(spark, sf01, path, holdout_share=0.2).first() for _ in range(2))
    assert first == again and first["n"] > 1000 and first["rmse"] > 0
    assert model_jobs.unlabelled_scores(spark, sf01, str(tmp_path)).count() > 0
