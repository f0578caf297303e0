"""Checks and summaries over the keyed logs themselves.

These run before the pipelines: they audit partitions and offsets, find hot
keys to plan for skew, validate the envelope rules, and copy a log to a new
folder that another job can read.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import instant_lit
from tidemark.operators.running import Measure, running
from tidemark.sources.logs import LOGS, log_scan, read_log

# Time span the logs are expected to cover: [start, end).
SPAN_START = "2026-02-01T00:00:00Z"
SPAN_END = "2026-03-03T00:00:00Z"


def _all_logs(spark: SparkSession, source: str, logs=LOGS) -> DataFrame:
    """Stored rows of several logs, tagged with the log name."""
    parts = [read_log(spark, source, name).withColumn("log", F.lit(name)) for name in logs]
    return functools.reduce(DataFrame.unionByName, parts)


def log_scan_query(spark: SparkSession, source: str, log: str = "text_lines") -> DataFrame:
    """partition, offset, ts, key, value: one log's distinct records, as stored."""
    return log_scan(spark, source, log)


def log_partition_audit(spark: SparkSession, source: str) -> DataFrame:
    """log, partition, rows, records, min/max offset, missing_offsets, first/last ts.

    A log has few partitions, so each group is huge: counts, minima and maxima
    combine map-side, and the distinct count of offsets is planned as a first
    aggregation keyed by (log, partition, offset), which spreads evenly.
    """
    df = _all_logs(spark, source)
    audit = df.groupBy("log", "partition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("offset").alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return audit.select(
        "log",
        "partition",
        "rows",
        "records",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing_offsets"),
        "first_ts",
        "last_ts",
    )


def hot_keys(spark: SparkSession, source: str, share: float = 0.01) -> DataFrame:
    """log, key, records, share: keys holding at least ``share`` of a log's records.

    Per-key counts are partially aggregated; the per-log totals are a table
    with one row per log, joined back by log name.
    """
    df = _all_logs(spark, source).select("log", "partition", "offset", "key").dropDuplicates(
        ["log", "partition", "offset"]
    )
    per_key = df.groupBy("log", "key").agg(F.count(F.lit(1)).alias("records"))
    per_log = per_key.groupBy("log").agg(F.sum("records").alias("n"))
    joined = per_key.where(F.col("key").isNotNull()).join(F.broadcast(per_log), "log")
    return joined.where(F.col("records") >= F.lit(share) * F.col("n")).select(
        "log", "key", "records", (F.col("records") / F.col("n")).alias("share")
    )


def offset_slice(df: DataFrame, rows_per_slice: int = 1_000_000):
    """A slice number from ``offset`` whose width holds about ``rows_per_slice`` records."""
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        (F.max("offset") - F.min("offset") + F.lit(1)).alias("span"),
    )
    width = stats.select(
        F.greatest(
            F.lit(1).cast("bigint"),
            F.ceil(F.coalesce(F.col("span"), F.lit(1)) * F.lit(rows_per_slice) / F.greatest(F.col("n"), F.lit(1))),
        ).cast("bigint")
    ).scalar()
    return F.floor(F.col("offset") / width).cast("bigint")


def log_validation(
    spark: SparkSession,
    source: str,
    span_start: str | dt.datetime = SPAN_START,
    span_end: str | dt.datetime = SPAN_END,
) -> DataFrame:
    """log, rows, null_envelope, conflicting_repeats, ts_regressions, out_of_span.

    The logs are read once.  A first aggregation by record id counts stored
    rows and rows with a null envelope field of each id, and compares two hashes of its versions;
    its output, one row per record, feeds the per-log totals and the time
    regression check.  A time regression compares a record with the one
    before it by offset in its partition.  Partitions are few and large, so
    that comparison is a running ``last`` over offset slices rather than a
    window per partition.
    """
    df = _all_logs(spark, source).select("log", "partition", "offset", "ts", "key", "value")
    null_field = F.col("partition").isNull() | F.col("offset").isNull() | F.col("ts").isNull()
    # Hashes skip nulls, so these are told apart by flags.
    version = [F.col("key").isNull(), F.col("value").isNull(), "key", "value", "ts"]
    hashes = [F.xxhash64(F.lit(salt), *version) for salt in (1, 2)]
    differ = F.min(hashes[0]) != F.max(hashes[0]), F.min(hashes[1]) != F.max(hashes[1])
    per_id = df.groupBy("log", "partition", "offset").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(null_field, 1).otherwise(0)).alias("null_rows"),
        (differ[0] | differ[1]).alias("versions_differ"),
        F.min("ts").alias("ts"),
    )
    keyed = F.col("partition").isNotNull() & F.col("offset").isNotNull()
    start, end = instant_lit(span_start), instant_lit(span_end)
    totals = per_id.groupBy("log").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum("null_rows").cast("bigint").alias("null_envelope"),
        F.sum(F.when(keyed & F.col("versions_differ"), 1).otherwise(0))
        .cast("bigint")
        .alias("conflicting_repeats"),
        F.sum(F.when(keyed & F.col("ts").isNotNull() & ((F.col("ts") < start) | (F.col("ts") >= end)), 1).otherwise(0))
        .cast("bigint")
        .alias("out_of_span"),
    )
    records = per_id.where(keyed & F.col("ts").isNotNull()).select("log", "partition", "offset", "ts")
    with_prev = running(
        records,
        keys=["log", "partition"],
        order=["offset"],
        measures=[Measure("prev_ts", "last", "ts", "before")],
        slices=offset_slice(_all_logs(spark, source).select("offset")),
    )
    regressions = with_prev.groupBy("log").agg(
        F.sum(F.when(F.col("ts") < F.col("prev_ts"), 1).otherwise(0)).cast("bigint").alias("ts_regressions")
    )
    out = totals.join(regressions, "log", "left")
    return out.select(
        "log",
        "rows",
        "null_envelope",
        "conflicting_repeats",
        F.coalesce(F.col("ts_regressions"), F.lit(0)).cast("bigint").alias("ts_regressions"),
        "out_of_span",
    )

