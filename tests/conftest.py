"""Shared fixtures: a local Spark session and the test-table folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("flightlens-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.shuffle.partitions", "8")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="flightlens-ckpt-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(base_dir: str):
    """A DuckDB connection with each table of ``base_dir`` as a view."""
    import duckdb

    con = duckdb.connect()
    for name in ("flights", "airlines", "airports", "flight_feed", "upcoming_flights", "flight_csv_lines"):
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return (0, "")
    if type(v).__name__ == "Decimal":
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, digits))
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (2, float(v))
    return (4, str(v))


def rows_equal(spark_rows, duck_rows, columns, digits=6):
    """Compare two row multisets, order-free, doubles rounded to ``digits``."""
    a = sorted(tuple(_norm(v, digits) for v in r) for r in spark_rows)
    b = sorted(tuple(_norm(v, digits) for v in r) for r in duck_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first differing row ({columns}):\n spark {x}\n sql   {y}"
