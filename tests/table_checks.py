"""Where the test tables lie, and comparison of Spark results with DuckDB queries."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = [
    "waste_generation",
    "waste_storage",
    "waste_disposal",
    "waste_transport",
    "feed_payloads",
    "feed_sources",
    "zone_files",
    "load_manifests",
]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.01``) or the odd-rows copy (``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir(scale), f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(spark_df, duck_sql: str, scale: str, rel_tol: float = 1e-9):
    """Compare a Spark result with a DuckDB query as multisets of rows."""
    columns = spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    res = duck(scale).execute(duck_sql)
    names = [d[0] for d in res.description]
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert names == columns, (names, columns)
    g, w = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
