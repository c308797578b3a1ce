"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "quote_history",
    "daily_bars",
    "signal_scores",
    "flower_measurements",
    "churn_customers",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("barflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="barflow-ckpt-"))
    )
    yield builder.getOrCreate()


@pytest.fixture(scope="session")
def duck():
    def run(sql: str, sf: str = "sf0.01"):
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_dir(sf), t)}.parquet')")
        return con.execute(sql).fetchall()

    return run


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _sort_key(row):
    def k(v):
        if isinstance(v, float):
            return (1, round(v, 2))
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v))
        return (0, repr(v))

    return tuple(k(v) for v in row)


def normalize(rows, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_sort_key)


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, sql_rows, digits=6):
    """Same rows in any order; doubles equal within 10**-(digits + 3) relative or absolute."""
    tol = 10.0 ** -(digits + 3)
    a = normalize(spark_df.collect(), digits)
    b = normalize(sql_rows, digits)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        assert _close(x, y, tol), f"first difference:\n spark {x}\n sql   {y}"
