"""Shared fixtures: one local Spark session and DuckDB comparison helpers.

Test tables are read from the folder named by the ``TEST_DATA_DIR``
environment variable, which holds ``sf0.001``, ``sf0.01`` and ``sf0.1``.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

LOGS = ("visit_log", "ad_log", "app_log")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="clickflow-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("clickflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="clickflow-run-")


def sf_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


def duck_rows(sql: str, source_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for name in LOGS:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(df, sql: str, source_dir: str) -> None:
    got = normalise(tuple(r) for r in df.collect())
    want = normalise(duck_rows(sql, source_dir))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert got == want
