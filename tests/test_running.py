"""The sliced running aggregate equals a plain window, whatever the slicing."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators.running import ROWS_PER_TASK, Measure, running, time_slice

UTC = dt.timezone.utc


def _data(spark, n=600, seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 2, 1, tzinfo=UTC)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randrange(20)}"
        ts = base + dt.timedelta(seconds=rnd.randrange(3600))
        value = None if rnd.random() < 0.1 else rnd.randrange(-50, 50)
        rows.append((key, ts, rnd.randrange(3), i, value))
    rows += rows[:25]  # exact copies, to be collapsed
    return spark.createDataFrame(rows, "key string, ts timestamp, partition int, offset long, v int")


@pytest.mark.parametrize("rows_per_slice", [7, 100, 10_000_000])
def test_matches_plain_windows(spark, rows_per_slice):
    df = _data(spark)
    order = ["ts", "partition", "offset"]
    measures = [
        Measure("n", "count"),
        Measure("s", "sum", "v"),
        Measure("mx", "max", "v"),
        Measure("mn", "min", "v"),
        Measure("prev", "last", "v", "before"),
        Measure("nxt", "first", "v", "after"),
        Measure("n_before", "count", "v", "before"),
    ]
    got = running(df, ["key"], order, measures, time_slice(df, rows_per_slice=rows_per_slice), ["partition", "offset"])
    base = df.dropDuplicates(["partition", "offset"])
    w = Window.partitionBy("key").orderBy(*order)
    thru = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    after = w.rowsBetween(1, Window.unboundedFollowing)
    want = base.select(
        "key", "offset",
        F.count(F.lit(1)).over(thru).alias("n"),
        F.sum("v").over(thru).alias("s"),
        F.max("v").over(thru).alias("mx"),
        F.min("v").over(thru).alias("mn"),
        F.last("v", ignorenulls=True).over(before).alias("prev"),
        F.first("v", ignorenulls=True).over(after).alias("nxt"),
        F.count("v").over(before).alias("n_before"),
    )
    cols = ["key", "offset", "n", "s", "mx", "mn", "prev", "nxt", "n_before"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(tuple(r) for r in want.collect())


def test_global_running_sum(spark):
    df = _data(spark).withColumn("one", F.lit(1))
    got = running(df, [], ["ts", "partition", "offset"], [Measure("n", "sum", "one")], time_slice(df, rows_per_slice=9),
                  ["partition", "offset"])
    ns = [r.n for r in got.orderBy("ts", "partition", "offset").collect()]
    assert ns == list(range(1, len(ns) + 1)) and len(ns) == 600


@pytest.mark.parametrize("rows_per_slice", [2, 40, 400])
def test_slices_stay_even_when_most_records_share_an_instant(spark, rows_per_slice):
    rnd = random.Random(11)
    base = dt.datetime(2026, 2, 1, tzinfo=UTC)
    rows = []
    for i in range(4000):
        after = dt.timedelta(seconds=500) if rnd.random() < 0.9 else dt.timedelta(microseconds=rnd.randrange(10**9))
        rows.append((base + after, i % 3, i // 3))
    df = spark.createDataFrame(rows, "ts timestamp, partition int, offset long")
    order = ["ts", "partition", "offset"]
    sliced = time_slice(df, rows_per_slice=rows_per_slice)(df, "slice").orderBy(*order).collect()
    runs = [len(list(group)) for _, group in itertools.groupby(r["slice"] for r in sliced)]
    assert max(runs) <= 3 * max(rows_per_slice, len(rows) / 1000)
    assert len(runs) == len({str(r["slice"]) for r in sliced})
    got = running(df, [], order, [Measure("n", "count")], time_slice(df, rows_per_slice=rows_per_slice))
    assert [r["n"] for r in got.orderBy(*order).collect()] == list(range(1, len(rows) + 1))


def test_more_rows_are_spread_over_more_tasks(spark):
    df, order = _data(spark), ["ts", "partition", "offset"]
    tasks = lambda rows: (
        running(df, ["key"], order, [Measure("n", "count")], F.col("partition"), rows=rows)
        .select(F.spark_partition_id()).distinct().count()
    )
    assert tasks(None) <= 8 < tasks(100 * ROWS_PER_TASK)


def test_no_frame_is_computed_anew_for_each_row(spark):
    df = _data(spark)
    got = running(df, ["key"], ["ts", "partition", "offset"], [Measure("next", "first", "v", "after")], time_slice(df))
    assert "unboundedfollowing" not in got._jdf.queryExecution().toString().lower()
