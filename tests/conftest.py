"""Shared fixtures: one local Spark session, the test tables, and a DuckDB oracle."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import time

import duckdb
import pytest

from tendara.session import build_session
from tendara.sources.schemas import TABLE_DDL

# Collected timestamps are rendered in the process time zone; pin it to UTC.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_DDL:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf001}/{name}.parquet')")
    yield con
    con.close()


def normalize(value):
    """A comparable, hashable form of a collected value (Spark Row or DuckDB tuple/dict)."""
    if value is None:
        return None
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, tuple):
        return tuple(normalize(v) for v in value)
    if isinstance(value, list):
        return tuple(normalize(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return ("num", str(value.normalize()) if value != 0 else "0")
    if isinstance(value, float):
        if math.isnan(value):
            return ("num", "nan")
        return ("num", str(decimal.Decimal(repr(round(value, 9))).normalize()) if value != 0 else "0")
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return ("num", str(value))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def rows_of_spark(df):
    return sorted((normalize(tuple(r)) for r in df.collect()), key=repr)


def rows_of_duck(con, sql):
    return sorted((normalize(tuple(r)) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql):
    """The Spark result equals the reference SQL result, as a multiset of rows."""
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    cols = con.execute(sql).description
    assert [c[0] for c in cols] == df.columns, f"columns {df.columns} != {[c[0] for c in cols]}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark  {g}\n oracle {w}"
