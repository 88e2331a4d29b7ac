"""Shared fixtures: one local Spark session, the test tables and a DuckDB oracle."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from reelspark.session import RECOMMENDED_CONF

TABLES = ["title_basics", "title_ratings", "title_principals", "name_basics", "ratings_feed"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="reelspark-test-")
    builder = SparkSession.builder.master("local[4]").appName("reelspark-tests")
    conf = {**RECOMMENDED_CONF,
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={scratch}"}
    for k, v in conf.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(root: str, sql: str) -> list[dict]:
    """Run ``sql`` in DuckDB over the tables of ``root`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return [dict(zip(names, row)) for row in rel.fetchall()]


def norm(v):
    """A comparable, hashable form of a value; floats rounded to 9 significant digits."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def assert_same_rows(actual: list[dict], expected: list[dict], columns: list[str] | None = None):
    """Order-insensitive equality of two row lists (as multisets) on ``columns`` (default: all)."""
    if columns is None:
        columns = list(expected[0].keys()) if expected else (list(actual[0].keys()) if actual else [])
    a = collections.Counter(tuple(norm(r[c]) for c in columns) for r in actual)
    e = collections.Counter(tuple(norm(r[c]) for c in columns) for r in expected)
    assert sum(a.values()) == sum(e.values()), f"row count {sum(a.values())} != {sum(e.values())}"
    if a != e:
        only_a = sorted((a - e).elements(), key=repr)[:3]
        only_e = sorted((e - a).elements(), key=repr)[:3]
        raise AssertionError(f"rows differ:\n  spark only  {only_a}\n  duckdb only {only_e}")
