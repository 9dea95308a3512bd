"""Overlapping trips, hot spots and duration profiles against SQL, and small cases worked by hand."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from row_helpers import assert_same_rows, duckdb_rows, spark_rows

from tripcast.operators import areas
from tripcast.plans import area_jobs
from tripcast.plans.trip_jobs import PREPARE_FULL_SQL
from tripcast.sources import duration_profiles

NOON = datetime(2016, 1, 31, 23, 50)


@pytest.mark.parametrize("job, sql", [
    (area_jobs.concurrent_trips, area_jobs.CONCURRENT_TRIPS_SQL),
    (area_jobs.pickup_hot_spots, area_jobs.HOT_SPOTS_SQL),
])
def test_job_matches_its_sql(spark, sf01, job, sql):
    assert_same_rows(spark_rows(job(spark, sf01)), duckdb_rows(sf01, sql))


def test_peaks_across_midnight_in_a_zone_without_a_number(spark):
    def trip(zone, start, end):
        return zone, NOON + timedelta(minutes=start), NOON + timedelta(minutes=end)
    rows = [trip(None, 0, 10), trip(None, 5, 15), trip(None, 10, 20), trip(1, 0, 0), trip(1, 3, 1), trip(2, 0, 3_000), trip(2, 2_990, 3_001)]
    found = areas.peak_overlap(spark.createDataFrame(rows, "zone int, a timestamp_ntz, b timestamp_ntz"), "zone", "a", "b")
    assert {tuple(r) for r in found.collect()} == {
        (None, 3, 2, NOON + timedelta(minutes=5), 600, 1_200), (2, 2, 2, NOON + timedelta(minutes=2_990), 600, 3_001 * 60)}


def test_touching_cells_form_patches_of_any_shape():
    ring = {(x, y) for x in range(5) for y in range(5) if x in (0, 4) or y in (0, 4)}
    corner = {(5, 5), (6, 6)}
    apart = {(2, 2), (-3, 0)}
    first = areas.touching_cells(ring | corner | apart)
    assert {first[c] for c in ring | corner} == {(0, 0)} and all(first[c] == c for c in apart)
    assert areas.touching_cells([]) == {}


def test_hot_spots_without_points(spark):
    none = spark.createDataFrame([(None, 1.0)], "x double, y double")
    assert areas.hot_spots(none, "x", "y").count() == 0


def rank_error(values, quantile, share):
    """How far the ranks of a value are from a share of all values, beyond one."""
    low, high = np.searchsorted(values, quantile) + 1, np.searchsorted(values, quantile, "right")
    assert low <= high, "not one of the values"
    return max(low - share * len(values), share * len(values) - high, 0) - 1


def test_profiles_answer_for_every_span(spark, sf01):
    groups = defaultdict(list)
    for zone, month, seconds in duckdb_rows(sf01, f"""
            SELECT r.PULocationID, p.pickup_month, p.trip_duration FROM ({PREPARE_FULL_SQL}) p
            JOIN (SELECT DISTINCT trip_id, PULocationID FROM trip_records) r USING (trip_id) WHERE year(tpep_pickup_datetime) = 2016"""):
        for first, last in area_jobs.SPANS:
            if first <= month <= last:
                groups[zone, first, last].append(seconds)
    found = {tuple(r)[:3]: r for r in area_jobs.duration_profiles_by_span(spark, sf01).collect()}
    assert found.keys() == groups.keys()
    for key, values in groups.items():
        row, values = found[key], np.sort(values)
        assert (row.n, row.min_duration, row.max_duration) == (len(values), values[0], values[-1])
        assert row.mean_duration == pytest.approx(values.mean())
        for share, quantile in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert rank_error(values, quantile, share) <= 0.01 * len(values)


def test_profiles_stay_close_after_many_additions(spark, tmp_path):
    rng, store, values = random.Random(1), str(tmp_path / "profiles"), []
    for _ in range(5):
        part = [int(rng.expovariate(0.001)) for _ in range(20_000)]
        values += part
        duration_profiles.add_trips(spark, store, spark.createDataFrame(
            [(7, 1 + i % 3, s) for i, s in enumerate(part)], "PULocationID int, pickup_month int, trip_duration long"))
    assert duration_profiles.read_profiles(spark, store).count() == 3
    row = duration_profiles.profile_of_span(duration_profiles.read_profiles(spark, store), 1, 12).first()
    values = np.sort(values)
    assert row.n == len(values)
    for share, quantile in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
        assert rank_error(values, quantile, share) <= 0.01 * len(values)
