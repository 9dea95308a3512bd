"""Jobs about where and when trips take place: fleet size per zone, hot spots of
pickups, and duration profiles for any span of months.

Jobs take ``(spark, data_dir)`` and return a DataFrame; the ``*_SQL`` constants state
the same results in plain SQL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.operators import areas, cleaning
from tripcast.operators.cleaning import DROPOFF, PICKUP
from tripcast.plans.trip_jobs import PREPARE_FULL_SQL, PREPARE_INITIAL_SQL
from tripcast.session import fresh_dir
from tripcast.sources import duration_profiles, tables

CONCURRENT_TRIPS_SQL = f"""
WITH trips AS (SELECT DISTINCT p.trip_id, r.PULocationID AS zone, r.tpep_pickup_datetime AS a, r.tpep_dropoff_datetime AS b
               FROM ({PREPARE_FULL_SQL}) p JOIN trip_records r USING (trip_id) WHERE b > a),
edges AS (SELECT zone, t, sum(change) AS change FROM (SELECT zone, a AS t, 1 AS change FROM trips
          UNION ALL SELECT zone, b, -1 FROM trips) GROUP BY zone, t),
levels AS (SELECT zone, t, sum(change) OVER w AS level, epoch(lead(t) OVER w)::BIGINT - epoch(t)::BIGINT AS seconds
           FROM edges WINDOW w AS (PARTITION BY zone ORDER BY t)),
peaks AS (SELECT zone, max(level) AS peak, sum(seconds) FILTER (level > 0) AS busy FROM levels GROUP BY zone)
SELECT p.zone AS PULocationID, (SELECT count(*) FROM trips t WHERE t.zone IS NOT DISTINCT FROM p.zone) AS trips,
       p.peak::BIGINT AS peak_trips, min(l.t) AS peak_start, sum(l.seconds)::BIGINT AS peak_seconds, p.busy::BIGINT AS busy_seconds
FROM peaks p JOIN levels l ON l.zone IS NOT DISTINCT FROM p.zone AND l.level = p.peak GROUP BY p.zone, p.peak, p.busy"""

HOT_SPOTS_SQL = f"""
WITH RECURSIVE trips AS (SELECT DISTINCT trip_id, pickup_longitude AS x, pickup_latitude AS y FROM ({PREPARE_INITIAL_SQL})),
dense AS (SELECT floor(200 * x)::INT AS i, floor(200 * y)::INT AS j, count(*) AS n, sum(x) AS sx, sum(y) AS sy
          FROM trips GROUP BY i, j HAVING count(*) * 1000 >= (SELECT count(*) FROM trips)),
reach(i, j, a, b) AS (SELECT i, j, i, j FROM dense
                      UNION SELECT r.i, r.j, d.i, d.j FROM reach r JOIN dense d ON abs(d.i - r.a) <= 1 AND abs(d.j - r.b) <= 1),
spot AS (SELECT i, j, min((a, b)) AS first FROM reach GROUP BY i, j)
SELECT first[1] AS lon_cell, first[2] AS lat_cell, count(*) AS cells, sum(n)::BIGINT AS trips, max(n) AS peak_trips,
       sum(sx) / sum(n) AS mean_longitude, sum(sy) / sum(n) AS mean_latitude
FROM dense JOIN spot USING (i, j) GROUP BY first"""

SPANS = ((1, 3), (4, 6), (1, 6))


def concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone, how many trips are under way at once at the peak, when first and how long.

    Copies of a trip count once, and trips without a zone form one of their own.
    """
    trips = cleaning.prepare_full(tables.trip_records(spark, data_dir), keep=["PULocationID"])
    return areas.peak_overlap(trips.select("trip_id", "PULocationID", PICKUP, DROPOFF).distinct(), "PULocationID", PICKUP, DROPOFF).select(
        "PULocationID", F.col("intervals").alias("trips"), F.col("peak").alias("peak_trips"), "peak_start", "peak_seconds", "busy_seconds")


def pickup_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas of any shape where pickups crowd, from cells with a thousandth of all trips or more."""
    trips = cleaning.prepare_initial(tables.trip_records(spark, data_dir)).select("trip_id", "pickup_longitude", "pickup_latitude").distinct()
    return areas.hot_spots(trips, "pickup_longitude", "pickup_latitude").select(
        F.col("x_cell").alias("lon_cell"), F.col("y_cell").alias("lat_cell"), "cells", F.col("points").alias("trips"),
        F.col("most").alias("peak_trips"), F.col("mean_x").alias("mean_longitude"), F.col("mean_y").alias("mean_latitude"))


def duration_profiles_by_span(spark: SparkSession, data_dir: str, store: str | None = None, year: int = 2016,
                              spans: tuple[tuple[int, int], ...] = SPANS) -> DataFrame:
    """Durations per pickup zone for several spans of months, answered from stored profiles.

    The profiles of all files but the newest are stored first, then the newest file's
    trips are added.  Pickups of other years are clock faults and left out.
    """
    records = tables.trip_records(spark, data_dir)
    newest = F.lit(records.agg(F.max("source_file")).first()[0])
    trips = cleaning.prepare_full(records, keep=["PULocationID", "source_file"]).where(F.year(PICKUP) == year)
    is_newest = F.col("source_file").eqNullSafe(newest)
    store = store or fresh_dir(spark, "duration-profiles")
    for part in (~is_newest, is_newest):
        duration_profiles.add_trips(spark, store, trips.where(part))
    profiles = duration_profiles.read_profiles(spark, store)
    return reduce(DataFrame.unionByName, [duration_profiles.profile_of_span(profiles, *span) for span in spans])
