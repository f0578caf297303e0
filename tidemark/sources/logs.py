"""Keyed logs stored as Parquet: the envelope schema and batch and stream readers.

A keyed log is an export of a message topic.  Every row carries the same
envelope: ``partition`` and ``offset`` identify the record, ``ts`` is the time
the log stored it, and ``key`` / ``value`` are the payload, either of which may
be null.  The export is at-least-once, so a record may be stored twice; the
copies are equal in every column.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.repeats import without_repeats

ENVELOPE = T.StructType(
    [
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]
RECORD_ID = ["partition", "offset"]

# The five logs this library's pipelines read.
LOGS = ("text_lines", "colour_votes", "bank_transactions", "user_profiles", "user_purchases")

# Bits of the map of repeated records.
REPEAT_BITS = 1 << 26

# Log order: stored time, then position.  Unique per record.
LOG_ORDER = ["ts", "partition", "offset"]


def log_path(source: str, log: str) -> str:
    """Location of one log under a source folder: ``<source>/<log>.parquet``."""
    return os.path.join(source, f"{log}.parquet")


def read_log(spark: SparkSession, source: str, log: str) -> DataFrame:
    """Read every stored row of a log with the fixed envelope schema."""
    return spark.read.schema(ENVELOPE).parquet(log_path(source, log))


def read_log_stream(
    spark: SparkSession, source: str, log: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a log as a stream, from its first record.  Files are picked up oldest first.

    The file source takes folders and patterns.  A log stored as one file is
    given as a pattern that no other name matches.
    """
    path = log_path(source, log)
    reader = spark.readStream.schema(ENVELOPE).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path if _is_folder(spark, path) else _only(path))


def _only(path: str) -> str:
    """A file pattern that matches ``path`` alone."""
    return re.sub(r"([\\*?{}\[\]])", r"\\\1", path[:-1]) + f"[{path[-1]}]"


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system holds it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record: stored repeats of (partition, offset) collapse to one."""
    return df.dropDuplicates(RECORD_ID)


def may_repeat(df: DataFrame) -> DataFrame:
    """``df`` with ``may_repeat``: false for records that are certainly stored once.

    Hashed ids of repeated records are marked in a bitmap of 8 MB, whatever their number, which goes
    to every task.  Ids alone are shuffled to find them.  A record that only shares a hash is marked too.
    """
    number = F.pmod(F.xxhash64(*RECORD_ID), F.lit(REPEAT_BITS))
    repeated = df.groupBy(*RECORD_ID).count().where("count > 1").select(number.alias("number"))
    bitmap = repeated.groupBy(F.bitmap_bucket_number("number").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("_bits")
    )
    numbered = df.withColumn("_number", number).withColumn("_bucket", F.bitmap_bucket_number("_number"))
    at = F.bitmap_bit_position("_number").cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, at % 8) == 1, F.lit(False))
    return numbered.join(F.broadcast(bitmap), "_bucket", "left").select(*df.columns, marked.alias("may_repeat"))


def log_scan(spark: SparkSession, source: str, log: str = "text_lines") -> DataFrame:
    """A log as distinct records with the envelope schema, texts untouched."""
    if log not in LOGS:
        raise ValueError(f"unknown log {log!r}; expected one of {LOGS}")
    return distinct_records(read_log(spark, source, log))


def distinct_stream(df: DataFrame, log_columns=("partition",)) -> DataFrame:
    """Drop repeated records from a stream, however late they arrive (see :mod:`tidemark.operators.repeats`).

    ``log_columns`` tell the log partitions apart.
    """
    return without_repeats(df, log_columns)


def log_scan_stream(spark: SparkSession, source: str, log: str = "text_lines") -> DataFrame:
    """A log read as a stream from its first record, repeats dropped (see :func:`distinct_stream`)."""
    if log not in LOGS:
        raise ValueError(f"unknown log {log!r}; expected one of {LOGS}")
    return distinct_stream(read_log_stream(spark, source, log))
