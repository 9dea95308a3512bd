import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from test_source_jobs import brute_force_kind
from tripcast.operators import ranks
from tripcast.sources import csv_lines

GOOD = "2,2016-03-09 01:49:07,2016-03-09 01:58:14,5,3.24,-73.778881,40.643343,2,N,-73.812510,40.676191,1,15.0,18.80"
FIELD_VALUES = st.sampled_from([
    "", "1", " 1 ", "-7", "+3", "2147483648", "3.5", ".5", "5.", "1e3", "NaN", "oops", "N/A", "-", "#REF!",
    '"N"', '"', '""', "Y", " Y", "2016-02-29 23:59:59", "2016-02-30 10:00:00", "01/06/2016 10:23:55 PM",
    "2016-13-01 00:00:00", "—",
])


@st.composite
def mutated_lines(draw):
    # Made-up raw lines for the test: a valid record with fields replaced,
    # dropped or added at random.
    fields = GOOD.split(",")
    for _ in range(draw(st.integers(0, 3))):
        i = draw(st.integers(0, len(fields) - 1))
        fields[i] = draw(FIELD_VALUES)
    extra = draw(st.integers(-2, 2))
    if extra < 0:
        fields = fields[:extra]
    elif extra > 0:
        fields = fields + ["0.5"] * extra
    return ",".join(fields)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(mutated_lines(), min_size=20, max_size=40))
def test_line_kinds_match_brute_force(spark, lines):
    rows = [("f.csv", i + 1, t) for i, t in enumerate(lines)]
    df = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    got = {r.line_no: (r.kind, r.reason)
           for r in csv_lines.classify_lines(df).select("line_no", "kind", "reason").collect()}
    for i, t in enumerate(lines):
        assert got[i + 1] == brute_force_kind(t), t


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.integers(-50, 50).map(float),
                          st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False)),
                min_size=1, max_size=60),
       st.sampled_from([1024, 16]))
def test_order_statistics_match_numpy(spark, values, buckets):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = {"a": 0.0, "b": 0.1, "c": 0.5, "d": 0.9, "e": 1.0}
    row = ranks.order_statistics(df, [], "x", {k: ranks.type7(p) for k, p in probs.items()},
                                 buckets=buckets).first()
    assert row.n == len(values)
    for k, p in probs.items():
        want = float(np.percentile(np.array(values), p * 100))
        assert math.isclose(row[k], want, rel_tol=1e-9, abs_tol=1e-9), (k, row[k], want)
