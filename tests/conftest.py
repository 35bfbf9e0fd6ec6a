"""Shared fixtures: one local Spark session and the folder of test tables (from TEST_DATA_DIR)."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    from farebox.session import builder

    scratch = tempfile.mkdtemp(prefix="farebox-tests-")
    session = (builder("farebox-tests", master="local[4]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.default.parallelism", "8")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return scale_dir("sf0.001")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duck(data_dir: str, tables: list[str]):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


ALL_TABLES = ["yellow_trips", "green_trips", "fhv_trips", "hvfhv_trips", "taxi_zones", "ride_messages",
              "versioned_ride_messages", "raw_trip_lines", "tip_requests"]


def assert_same_rows(spark_rows, sql_rows):
    a, b = normalized(spark_rows), normalized(sql_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(f"rows differ; spark-only {list(sa - sb)[:3]} sql-only {list(sb - sa)[:3]}")
