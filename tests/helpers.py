"""Comparison helpers for tests."""

from __future__ import annotations

import datetime
import math


def _norm(value, digits=6):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return value if digits is None else round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def normalized_rows(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def duckdb_rows(root: str, sql: str, tables):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in row))


def assert_rows_close(got_rows, want_rows):
    """Same rows in any order, floats equal up to rounding error."""
    got = sorted((tuple(_norm(v, None) for v in r) for r in got_rows), key=_sort_key)
    want = sorted((tuple(_norm(v, None) for v in r) for r in want_rows), key=_sort_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert _close(g, w), (g, w)
