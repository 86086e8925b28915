"""Shared fixtures: one local Spark session, the data folders, a DuckDB comparer."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from datetime import datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import Row, SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="headway-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("headway-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def normal(value):
    """A comparable, hashable form of a value from Spark or DuckDB."""
    if isinstance(value, Row):
        return tuple(normal(v) for v in value)
    if isinstance(value, dict):
        return tuple(normal(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, Decimal):
        return round(float(value), 9)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("city_feed", "regional_feed", "stop_catalog"):
        path = os.path.join(data_dir, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def assert_same_rows(spark_df, data_dir: str, sql: str, ordered: bool = False) -> int:
    """Spark rows equal DuckDB rows, as multisets (or as sequences when ordered)."""
    got = [normal(r) for r in spark_df.collect()]
    want = [normal(r) for r in duckdb_rows(data_dir, sql)]
    if ordered:
        assert got == want
    else:
        missing = Counter(want) - Counter(got)
        extra = Counter(got) - Counter(want)
        assert not missing and not extra, (
            f"missing {sum(missing.values())} e.g. {list(missing)[:3]}; "
            f"extra {sum(extra.values())} e.g. {list(extra)[:3]}"
        )
    return len(got)
