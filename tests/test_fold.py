"""A caller-defined fold reproduces the balance changelog, in batch and as a stream."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.time import EPOCH
from tidemark.operators.fold import custom_fold, custom_fold_stream
from tidemark.plans import balances
from tidemark.streaming.jobs import StreamJob

OUT = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("account", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("balance", T.LongType()),
        T.StructField("time_us", T.LongType()),
    ]
)
STATE = T.StructType(
    [T.StructField("count", T.LongType()), T.StructField("balance", T.LongType()), T.StructField("latest", T.LongType())]
)


def _balance_step(state, rows: pd.DataFrame):
    count, balance, latest = state
    out = rows[["partition", "offset", "account"]].copy()
    out["count"] = np.arange(count + 1, count + len(rows) + 1, dtype="int64")
    out["balance"] = balance + rows["amount"].astype("int64").cumsum().to_numpy()
    running = np.maximum.accumulate(np.maximum(rows["time_us"].to_numpy(dtype="int64"), latest))
    out["time_us"] = running
    return (int(out["count"].iloc[-1]), int(out["balance"].iloc[-1]), int(running[-1])), out


def _accepted(spark, source):
    parsed = balances.parsed_transactions(spark, source)
    return (
        parsed.where(F.col("status") == "accepted")
        .select("partition", "offset", "ts", F.unix_micros("ts").alias("ts_us"), "account", "amount",
                F.unix_micros("time").alias("time_us"))
        .dropDuplicates(["partition", "offset"])
    )


def _expected(spark, source):
    want = balances.account_balance_changelog(spark, source)
    return sorted(
        (r.partition, r.offset, r.account, r["count"], r.balance, r.time)
        for r in want.select("partition", "offset", "account", "count", "balance", F.unix_micros("time").alias("time"))
        .collect()
    )


def test_custom_fold_batch(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    folded = custom_fold(
        _accepted(spark, source), ["account"], ["ts_us", "partition", "offset"], _balance_step, lambda: (0, 0, 0), OUT
    )
    got = sorted(tuple(r) for r in folded.collect())
    assert got == _expected(spark, source)
    assert min(r[5] for r in got) >= int(EPOCH.timestamp() * 1_000_000)


def test_custom_fold_stream(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    job = StreamJob(spark, "fold", source, str(tmp_path / "job"), partitions=4)
    from tidemark.streaming.streams import _transaction_stream

    parsed = _transaction_stream(job, None)
    accepted = parsed.where(F.col("status") == "accepted").select(
        "partition", "offset", F.unix_micros("ts").alias("ts_us"), "account", "amount",
        F.unix_micros("time").alias("time_us"),
    )
    folded = custom_fold_stream(
        accepted, ["account"], ["ts_us", "partition", "offset"], _balance_step, lambda: (0, 0, 0), STATE, OUT
    )
    out = str(tmp_path / "out")
    job.run(
        folded.writeStream.format("parquet").option("path", out).option("checkpointLocation", str(tmp_path / "cp"))
    )
    got = sorted(tuple(r) for r in spark.read.schema(OUT).parquet(out).collect())
    assert got == _expected(spark, source)
