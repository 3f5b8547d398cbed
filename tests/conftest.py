"""Shared fixtures: one local Spark session, the data folders, and a DuckDB comparison helper."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

from lakeworks.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]

TABLES = ["tracker_log", "device_registry", "calendar_parts", "shop_events", "products", "shop_orders",
          "order_status", "customer_cdc", "sensor_readings", "taxi_trips", "taxi_zones", "subscribers",
          "documents", "embeddings", "benchmark", "conversations"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", 8, app_name="lakeworks-tests")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lakeworks-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{DATA_DIR}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{DATA_DIR}/odd"


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = f"{base}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int | None = None):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if digits is None or v == 0 or math.isinf(v):
            return v
        return round(v, digits - int(math.floor(math.log10(abs(v)))) - 1)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bytes | bytearray | memoryview):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), _norm(x, 5) if x is not None else 0) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_sql(base: str, sql: str) -> list[tuple]:
    con = duck(base)
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, base: str, sql: str) -> None:
    got, want = rows_of_spark(df), rows_of_sql(base, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert close(g, w), f"first difference:\n spark {g}\n sql   {w}"
