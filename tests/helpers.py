"""Shared test helpers: comparing Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

RETAIL_TABLES = ["shoppers", "products", "transactions", "reviews", "lexicon"]


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RETAIL_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral_value() else str(v.normalize())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def normalise_rows(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def assert_same_rows(spark_df, con, sql: str, places: int = 6) -> int:
    """Spark rows equal DuckDB rows as multisets (doubles to ``places``)."""
    got = spark_df.collect()
    want = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    g, w = normalise_rows(got, places), normalise_rows(want, places)
    if g != w and not _close_match(got, want):
        extra = list((g - w).items())[:5]
        missing = list((w - g).items())[:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; only in Spark: {extra}; "
                             f"only in DuckDB: {missing}")
    return len(got)


def _key(row):
    return tuple("" if isinstance(v, float) else repr(_norm(v, 6)) for v in row)


def _close_match(got, want, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    """Rows match pairwise once sorted by their non-double values, doubles
    compared with a tolerance (summation order differs between engines)."""
    if len(got) != len(want):
        return False
    gs = sorted(got, key=lambda r: (_key(r), [v for v in r if isinstance(v, float)]))
    ws = sorted(want, key=lambda r: (_key(r), [v for v in r if isinstance(v, float)]))
    for a, b in zip(gs, ws):
        if _key(a) != _key(b):
            return False
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False
                elif not math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol):
                    return False
    return True
