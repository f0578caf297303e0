"""Shared fixtures: a local Spark session, the test-data folder, and log builders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tidemark.sources.logs import ENVELOPE


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tidemark-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tidemark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


BASE = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def records(values, key=None, start=0, partition=0, step_s=1):
    """Envelope rows for ``values`` at offsets ``start``, ``start+1``, ... one second apart.

    ``values`` may hold plain values, or (key, value) pairs when ``key`` is ``"pairs"``.
    """
    rows = []
    for i, v in enumerate(values):
        k, val = (v if key == "pairs" else (key, v))
        rows.append((partition, start + i, BASE + dt.timedelta(seconds=step_s * (start + i)), k, val))
    return rows


def write_logs(spark: SparkSession, folder: str, logs: dict[str, list[tuple]]) -> str:
    """Write envelope rows as ``<folder>/<log>.parquet`` logs; return ``folder``."""
    for name, rows in logs.items():
        spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
