"""Shared fixtures: a local Spark session, the input folders and a DuckDB runner for reference SQL.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` input tables (and
``odd``, a small copy with NULLs, repeated rows and repeated keys) is taken from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

INPUT_TABLES = ("song_catalog", "listen_log", "log_lines", "event_csv", "file_listing", "json_paths")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("cadence-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cadence-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small_root():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def mid_root():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(data_dir(), "odd")


@pytest.fixture(params=["sf0.001", "odd"])
def any_root(request):
    return os.path.join(data_dir(), request.param)


def duck(sql: str, root: str):
    """Run SQL on DuckDB over the input tables of ``root`` and return (columns, rows)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _sort_key(row):
    return tuple(
        (v is None, type(v).__name__, float(f"{v:.6g}") if isinstance(v, float) else (v if v is not None else 0))
        for v in row
    )


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def spark_rows(df):
    return [tuple(_canon(v) for v in r) for r in df.collect()]


def canon_rows(rows):
    return sorted((tuple(_canon(v) for v in r) for r in rows), key=_sort_key)


def assert_same_rows(df, sql: str, root: str, ordered: bool = False):
    """The DataFrame equals the SQL result as a multiset (or as a list when ``ordered``), columns by name."""
    cols, rows = duck(sql, root)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = spark_rows(df)
    want = [tuple(_canon(v) for v in r) for r in rows]
    if not ordered:
        got = sorted(got, key=_sort_key)
        want = sorted(want, key=_sort_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same(a, b) for a, b in zip(g, w)), (
            f"first differing row:\n spark {g}\n sql   {w}"
        )
