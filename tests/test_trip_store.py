import itertools

from row_helpers import assert_same_rows, duckdb_rows, spark_rows
from tripcast.plans import source_jobs, trip_jobs
from tripcast.sources import tables, trip_store


def test_stored_trips_match_their_sql(spark, sf01):
    assert_same_rows(spark_rows(source_jobs.monthly_trips(spark, sf01)), duckdb_rows(sf01, source_jobs.MONTHLY_TRIPS_SQL))


def test_order_and_repetition_of_files_change_nothing(spark, sf001, tmp_path):
    trips = tables.trip_records(spark, sf001)
    files = sorted(r[0] for r in trips.select("source_file").distinct().collect())[:3]
    expected = None
    for i, order in enumerate(itertools.islice(itertools.permutations(files), 0, 6, 3)):
        store = str(tmp_path / str(i))
        for name in [*order, order[0]]:
            trip_store.add_trips(spark, store, trips.where(trips.source_file == name))
        got = sorted(map(repr, trip_store.read_trips(spark, store).collect()))
        assert got and got == (expected or got)
        expected = got


def test_a_month_that_a_file_does_not_touch_keeps_its_files(spark, sf001, tmp_path):
    trips = tables.trip_records(spark, sf001)
    store = tmp_path / "store"
    trip_store.add_trips(spark, str(store), trips.where("month(tpep_pickup_datetime) = 1"))
    before = {p: p.stat().st_mtime_ns for p in store.rglob("*.parquet")}
    trip_store.add_trips(spark, str(store), trips.where("month(tpep_pickup_datetime) = 3"))
    after = {p: p.stat().st_mtime_ns for p in store.rglob("*.parquet")}
    assert before.items() < after.items()


def test_a_side_without_trips_has_an_empty_table(spark, sf001, tmp_path):
    out = str(tmp_path / "sides")
    train = trip_jobs.prepared_full_sides(spark, sf001).where("split = 'train'")
    trip_jobs.write_full_sides(train, out)
    assert spark.read.parquet(f"{out}/split=holdout").count() == 0
    assert trip_jobs.read_full_sides(spark, out).count() == train.count()
