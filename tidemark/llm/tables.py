"""Reading corpus tables, and word patterns that several operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Runs of anything but the space and the control characters from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """The table ``name`` of the corpus folder ``source``."""
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")
