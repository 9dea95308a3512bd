import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from row_helpers import assert_same_rows, duckdb_rows, spark_rows
from tripcast.functions.student_t import two_sided_p
from tripcast.operators import profiling, ranks
from tripcast.plans import profile_jobs as P


def _col(spark, values, name="x", dtype="double"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_order_statistics_without_keys_and_constant_values(spark):
    df = _col(spark, [5.0] * 50 + [None])
    row = ranks.order_statistics(df, [], "x", {"m": ranks.type7(0.5)}).first()
    assert (row.n, row.m) == (50, 5.0)
    row = ranks.order_statistics(_col(spark, [float(v) for v in range(1, 1001)]), [], "x",
                                 {"q": ranks.type7(0.25)}, buckets=8).first()
    assert row.q == 250.75


def test_order_statistics_of_huge_tiny_and_infinite_values(spark):
    values = [-math.inf, -math.inf, -1.7e308, -3.0, 0.0, 5e-324, 1e-323, 2.0, 1.7e308, math.inf]
    rules = {f"r{i}": (lambda n, i=i: float(i + 1)) for i in range(len(values))}
    assert list(ranks.order_statistics(_col(spark, values), [], "x", rules).first())[1:] == values


def test_type7_quartiles_of_one_to_four(spark):
    out = profiling.summary_numeric(_col(spark, [1.0, 2.0, 3.0, 4.0, None]), ["x"]).first()
    assert (out.q1, out.median, out.q3, out.nulls) == (1.75, 2.5, 3.25, 1)


def test_summary_of_all_null_column_is_null(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None)], "a double, b double")
    rows = {r.column_name: r for r in profiling.summary_numeric(df, ["a", "b"]).collect()}
    assert rows["b"].min is None and rows["b"].q1 is None and rows["b"].nulls == 2
    assert rows["a"].median == 1.5


def _skewed_groups(spark):
    rnd = random.Random(7)
    rows = []
    for g in ["a", "b", "c"]:
        k = rnd.randint(1, 400)
        vals = [rnd.choice([0.5, 1.0, 2.0]) if rnd.random() < 0.4 else rnd.gauss(0, 10) for _ in range(k)]
        if g == "a":
            vals += [3.0] * 600  # one hot value holding most of the group
        rows += [(g, v) for v in vals]
    return spark.createDataFrame(rows, "g string, v double").repartition(5), rows


@pytest.mark.parametrize("buckets", [1024, 16, 2])
def test_order_statistics_match_numpy_with_skew_and_ties(spark, buckets):
    df, rows = _skewed_groups(spark)
    probs = {"p10": 0.1, "q1": 0.25, "med": 0.5, "p99": 0.99}
    out = ranks.order_statistics(df, ["g"], "v", {k: ranks.type7(p) for k, p in probs.items()}, buckets=buckets)
    got = {r.g: r for r in out.collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"])
    for g, part in pdf.groupby("g"):
        assert got[g].n == len(part)
        for k, p in probs.items():
            assert math.isclose(got[g][k], float(np.percentile(part.v, p * 100)), rel_tol=1e-12, abs_tol=1e-12)


def test_histogram_width_rule(spark):
    df = spark.createDataFrame([("all", float(v)) for v in range(1, 3600)], "subset string, d double")
    rows = spark_rows(profiling.histogram(df, "subset", "d").orderBy("bin_start"))
    assert len(rows) == 72
    assert rows[0][1:] == (0.0, 50.0, 50)
    assert sum(r[3] for r in rows) == 3599


def test_histogram_single_value_and_empty_bins(spark):
    df = spark.createDataFrame([("one", 5.0), ("one", 5.0), ("gap", 0.0), ("gap", 100.0)], "subset string, d double")
    rows = spark_rows(profiling.histogram(df, "subset", "d"))
    assert ("one", 5.0, 5.0, 2) in rows
    gap = sorted(r for r in rows if r[0] == "gap")
    assert len(gap) == 100 and sum(r[3] for r in gap) == 2 and gap[0][3] == 1 and gap[-1][3] == 1


def brute_histogram(values, breaks=100):
    lo, hi = min(values), max(values)
    if lo == hi:
        return [(float(lo), float(hi), len(values))]
    cell = (hi - lo) / breaks
    base = 10.0 ** math.floor(math.log10(cell))
    r = cell / base
    w = base * (1 if r <= 1.4 else 2 if r <= 2.8 else 5 if r <= 7 else 10)
    k_lo, k_hi = math.floor(lo / w), math.ceil(hi / w)
    counts = [0] * (k_hi - k_lo)
    for x in values:
        i = max(math.ceil(x / w) - k_lo, 1)
        counts[i - 1] += 1
    return [((k_lo + i) * w, (k_lo + i + 1) * w, c) for i, c in enumerate(counts)]


def test_duration_histograms_match_brute_force(spark, sf01):
    got = spark_rows(P.trip_duration_histograms(spark, sf01))
    d = [r[0] for r in duckdb_rows(sf01, f"SELECT trip_duration FROM ({P.PREPARE_INITIAL_SQL})")]
    want = []
    for name, vals in [("all", d), ("short", [x for x in d if x < 3600]), ("long", [x for x in d if x > 3600])]:
        if vals:
            want += [(name, *b) for b in brute_histogram(vals)]
    assert_same_rows(got, want)


def test_labelled_histograms_match_brute_force(spark, sf01):
    got = spark_rows(P.labelled_duration_histograms(spark, sf01))
    d = [r[0] for r in duckdb_rows(sf01, "SELECT trip_duration FROM labelled_trips")]
    want = []
    for name, vals in [("all", d), ("short", [x for x in d if x < 3600]), ("long", [x for x in d if x > 3600])]:
        if vals:
            want += [(name, *b) for b in brute_histogram(vals)]
    assert_same_rows(got, want)


def brute_boxplot(values):
    x = sorted(values)
    n = len(x)

    def at(pos):
        lo, hi = math.floor(pos), math.ceil(pos)
        return x[lo - 1] + (pos - lo) * (x[hi - 1] - x[lo - 1])
    h = math.floor((n + 3) / 2) / 2
    lh, uh, med = at(h), at(n + 1 - h), at(1 + (n - 1) * 0.5)
    spread = uh - lh
    inside = [v for v in x if lh - 1.5 * spread <= v <= uh + 1.5 * spread]
    out = [v for v in x if v < min(inside) or v > max(inside)]
    return (n, min(inside), lh, med, uh, max(inside), len(out),
            min(out) if out else None, max(out) if out else None)


def test_boxplot_hand_case(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [1, 2, 3, 4, 5, 6, 7, 100]], "g string, x double")
    row = spark_rows(profiling.boxplot_stats(df, ["g"], "x"))[0]
    assert row[1:] == (8, 1.0, 2.5, 4.5, 6.5, 7.0, 1, 100.0, 100.0)


def test_vendor_boxplots_match_brute_force(spark, sf01):
    got = spark_rows(P.vendor_duration_boxplots(spark, sf01))
    pdf = pd.DataFrame(duckdb_rows(sf01, f"""
        SELECT VendorID, {_duration()} AS d FROM trip_records
        WHERE pickup_longitude != 0 AND pickup_latitude != 0 AND dropoff_longitude != 0
          AND dropoff_latitude != 0 AND tpep_pickup_datetime != tpep_dropoff_datetime
          AND {_duration()} < 3600 AND VendorID IS NOT NULL"""), columns=["v", "d"])
    want = [(int(v), *brute_boxplot(part.d.tolist())) for v, part in pdf.groupby("v")]
    assert_same_rows(got, want)


def _duration():
    return "(epoch(tpep_dropoff_datetime)::BIGINT - epoch(tpep_pickup_datetime)::BIGINT)"


@pytest.mark.parametrize("job,sql", [
    (P.summary_prepared, P.SUMMARY_PREPARED_SQL),
    (P.summary_labelled, P.SUMMARY_LABELLED_SQL),
    (P.calendar_levels, P.AS_CATEGORICAL_SQL),
    (P.weekday_codes, P.CATEGORY_CODE_SQL),
    (P.weekday_index, P.STRING_INDEX_SQL),
    (P.calendar_factor_levels, P.PROFILE_CALENDAR_FACTORS_SQL),
    (P.labelled_flag_levels, P.SUMMARY_LABELLED_FLAGS_SQL),
    (P.trip_duration_histograms, P.PROFILE_TRIP_DURATIONS_SQL),
    (P.labelled_duration_histograms, P.PROFILE_LABELLED_DURATIONS_SQL),
    (P.vendor_duration_boxplots, P.BOXPLOT_DURATIONS_BY_VENDOR_SQL),
])
def test_job_matches_reference_sql(spark, data_root, sf01, job, sql):
    assert_same_rows(spark_rows(job(spark, sf01)), duckdb_rows(sf01, sql))
    odd = f"{data_root}/odd"
    assert_same_rows(spark_rows(job(spark, odd)), duckdb_rows(odd, sql))


def test_approx_summary_within_rank_error(spark, sf01):
    got = {r.column_name: r for r in P.summary_prepared_approx(spark, sf01).collect()}
    exact = {r.column_name: r for r in P.summary_prepared(spark, sf01).collect()}
    pdf = pd.DataFrame(duckdb_rows(sf01, P.PREPARE_INITIAL_SQL))
    cols = ["trip_id", "pu", "do", "passenger_count", "pickup_longitude", "pickup_latitude",
            "dropoff_longitude", "dropoff_latitude", "pickup_month", "pickup_day", "pickup_hour",
            "pickup_minute", "dow", "trip_duration"]
    pdf.columns = cols
    for c in P.PREPARED_NUMERIC:
        vals = np.sort(pdf[c].dropna().to_numpy(dtype=float))
        m = len(vals)
        for k, p in profiling.QUARTILES.items():
            v = got[c][k]
            first = np.searchsorted(vals, v, "left") + 1
            last = np.searchsorted(vals, v, "right")
            assert last >= first, (c, k, v)
            assert first - 0.01 * m <= p * m <= last + 0.01 * m, (c, k)
        assert got[c].min == exact[c].min and got[c].nulls == exact[c].nulls
        assert math.isclose(got[c].mean, exact[c].mean, rel_tol=1e-12)


def test_top_levels_fold_rare_levels(spark):
    # made-up flag texts for the test, with white-space variants and nulls
    flags = ["N"] * 50 + ["Y"] * 9 + ["N "] * 3 + ["\xa0N"] * 3 + ["y"] * 2 + ["n"] * 2 + [" Y"] * 1 + ["A"] * 1 + [None] * 4
    df = spark.createDataFrame([(f,) for f in flags], "f string")
    counts = profiling.level_counts(df, {"flag": F.col("f")})
    rows = sorted(spark_rows(profiling.top_levels(counts, ["flag"], numeric=False).select("level", "n", "rank")),
                  key=lambda r: r[2])
    assert rows == [("N", 50, 1), ("Y", 9, 2), ("N ", 3, 3), ("\xa0N", 3, 4), ("n", 2, 5), ("y", 2, 6),
                    ("(Other)", 2, 7), ("NA's", 4, 8)]


def test_calendar_factors_match_brute_force(spark, sf01):
    got = spark_rows(P.calendar_factor_levels(spark, sf01))
    pdf = pd.DataFrame(duckdb_rows(sf01, f"""
        SELECT dayofweek(tpep_pickup_datetime) + 1, pickup_month, pickup_day, pickup_hour, pickup_minute
        FROM ({P.PREPARE_INITIAL_SQL})"""), columns=["dow", "month", "day", "hour", "minute"])
    want = []
    for f in pdf.columns:
        vc = pdf[f].value_counts()
        items = sorted(vc.items(), key=lambda kv: (-kv[1], kv[0]))
        if len(items) <= 7:
            want += [(f, str(int(k)), int(n), i + 1) for i, (k, n) in enumerate(items)]
        else:
            want += [(f, str(int(k)), int(n), i + 1) for i, (k, n) in enumerate(items[:6])]
            want.append((f, "(Other)", int(sum(n for _, n in items[6:])), 7))
    assert_same_rows(got, want)


def test_weekday_index_orders_by_frequency(spark, sf01):
    rows = spark_rows(P.weekday_index(spark, sf01))
    ordered = sorted(rows, key=lambda r: r[2])
    assert [r[2] for r in ordered] == list(range(len(rows)))
    assert all((a[1], b[0]) >= (b[1], a[0]) or a[1] > b[1] for a, b in zip(ordered, ordered[1:]))


def test_welch_hand_case(spark):
    x = [0.7, -1.6, -0.2, -1.2, -0.1, 3.4, 3.7, 0.8, 0.0, 2.0]
    y = [1.9, 0.8, 1.1, 0.1, -0.1, 4.4, 5.5, 1.6, 4.6, 3.4]
    df = spark.createDataFrame([(1, v) for v in x] + [(2, v) for v in y], "s int, v double")
    r = profiling.welch_test(df, "v", F.col("s"), 1, 2).first()
    assert math.isclose(r.t, -1.860813, abs_tol=1e-6) and math.isclose(r.df, 17.776474, abs_tol=1e-6)
    assert math.isclose(r.p_value, 0.079394, abs_tol=1e-6)
    assert math.isclose(r.ci_low, -3.365483, abs_tol=1e-6) and math.isclose(r.ci_high, 0.205483, abs_tol=1e-6)


def test_welch_same_sample_gives_t_zero(spark):
    df = spark.createDataFrame([(s, float(v)) for s in (1, 2) for v in (1, 5, 9)], "s int, v double")
    r = profiling.welch_test(df, "v", F.col("s"), 1, 2).first()
    assert r.t == 0.0 and math.isclose(r.p_value, 1.0)


def test_vendor_welch_moments(spark, sf01):
    r = P.vendor_duration_welch(spark, sf01).first()
    want = duckdb_rows(sf01, f"""
        SELECT count(*) FILTER (VendorID = 1), count(*) FILTER (VendorID = 2),
               avg(d) FILTER (VendorID = 1), avg(d) FILTER (VendorID = 2)
        FROM (SELECT VendorID, {_duration()} AS d FROM trip_records
        WHERE pickup_longitude != 0 AND pickup_latitude != 0 AND dropoff_longitude != 0
          AND dropoff_latitude != 0 AND tpep_pickup_datetime != tpep_dropoff_datetime AND {_duration()} < 3600)""")[0]
    assert (r.n1, r.n2) == want[:2]
    assert math.isclose(r.mean1, want[2]) and math.isclose(r.mean2, want[3])
    assert 0.0 <= r.p_value <= 1.0 and r.ci_low < r.mean1 - r.mean2 < r.ci_high


def test_boxplot_keeps_a_group_without_a_name(spark):
    rows = [(g, float(x)) for g in (None, "a") for x in (1, 2, 3, 4, 50)]
    found = {r.g: tuple(r)[1:] for r in profiling.boxplot_stats(spark.createDataFrame(rows, "g string, x double"), ["g"], "x").collect()}
    assert found.keys() == {None, "a"} and found[None] == found["a"] and found["a"][0] == 5


def test_tails_stay_exact_with_very_many_degrees_of_freedom():
    for df in (1e7, 1e12):
        assert math.isclose(two_sided_p(1.959963984540054, df), 0.05, rel_tol=1e-6)
    below, above = (two_sided_p(2.5, df) for df in (999_999, 1_000_000))
    assert math.isclose(below, above, rel_tol=1e-7)
