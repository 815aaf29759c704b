"""Shared fixtures: one local Spark session, the data folders, DuckDB views."""

from __future__ import annotations

import json
import os
import sys
import tempfile
from pathlib import Path

import duckdb
import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from pyspark.sql import SparkSession


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (and odd), from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.mkdir(f"{scratch}/events")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("plugmetrics-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.eventLog.enabled", "true")
        .config("spark.eventLog.dir", f"file://{scratch}/events")
        .config("spark.eventLog.rolling.enabled", "false")
        .config("spark.eventLog.compress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def new_events(spark):
    """A function that returns Spark's log entries of one kind since the test began."""
    folder = Path(spark.conf.get("spark.eventLog.dir").removeprefix("file://"))

    def entries() -> list[dict]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        # The last line may still be in the making.
        return [json.loads(line) for log in folder.iterdir() for line in log.read_text().split("\n")[:-1]]

    before = len(entries())
    return lambda kind: [entry for entry in entries()[before:] if entry["Event"].endswith(kind)]


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("plug_readings", "raw_lines", "result_parts"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con
