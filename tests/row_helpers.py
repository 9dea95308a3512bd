"""Comparing rows from Spark with rows from DuckDB or from a list."""

import math

import duckdb

TABLES = ["trip_records", "trip_lines", "labelled_trips", "unlabelled_trips"]


def duckdb_rows(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(actual, expected, digits=6):
    a = sorted((tuple(_norm(v, digits) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v, digits) for v in r) for r in expected), key=_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for x, y in zip(a, e):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-6, abs_tol=10 ** -digits), (x, y)
            else:
                assert u == v, (x, y)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
