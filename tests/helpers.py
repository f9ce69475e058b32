"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("book_ratings", "readers", "book_catalog", "review_lines", "review_files", "review_books")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duckdb_rows(data_dir: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    # Order by the exact fields first, then by floats at low precision, so near-equal rows pair up.
    return tuple((0, repr(v)) if not isinstance(v, float) else (1, f"{v:.4g}") for v in row)


def assert_same_rows(actual: Counter, expected: Counter, label: str = "") -> None:
    """Multiset equality of rows, doubles compared with a relative tolerance of 1e-9."""
    if actual == expected:
        return
    left = sorted(actual.elements(), key=_sort_key)
    right = sorted(expected.elements(), key=_sort_key)
    if len(left) == len(right) and all(_close(a, b) for a, b in zip(left, right)):
        return
    missing = expected - actual
    extra = actual - expected
    raise AssertionError(
        f"{label}: {sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected rows; "
        f"missing e.g. {list(missing)[:3]}, unexpected e.g. {list(extra)[:3]}"
    )
