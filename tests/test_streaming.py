"""Streaming jobs over logs split into several files equal the batch queries, across restarts."""

from __future__ import annotations

import os
import time
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tidemark.plans import balances, enrichment, words
from tidemark.sources.logs import read_log
from tidemark.streaming import merge, streams
from tidemark.streaming.jobs import StreamJob

CHUNKS = 3
LOGS = ["text_lines", "colour_votes", "bank_transactions", "user_profiles", "user_purchases"]


def _split_logs(spark, source: str, folder: str, names) -> str:
    """Copy logs as folders with a file for each log partition, written one after the other.

    The files overlap in log time, so records arrive far out of order.
    """
    for i in range(CHUNKS):
        for name in names:
            part = read_log(spark, source, name).where(F.col("partition") % CHUNKS == i)
            part.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))
        time.sleep(1.1)
    return folder


def _rows(df, columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


@pytest.fixture(scope="module")
def split_source(spark, data_dir, tmp_path_factory):
    """The sf0.001 logs, and a copy of them split into time-ordered files."""
    folder = str(tmp_path_factory.mktemp("split-logs"))
    single = os.path.join(data_dir, "sf0.001")
    return single, _split_logs(spark, single, folder, LOGS)


def _enriched(spark, source):
    left = enrichment.enrich_purchases_asof_left(spark, source).withColumn("sink", F.lit("left"))
    return left.unionByName(enrichment.enrich_purchases_asof_inner(spark, source).withColumn("sink", F.lit("inner")))


def _in_time_order(spark, source, folder, name):
    """A log as a folder of files that follow one another in log time."""
    log = read_log(spark, source, name)
    cuts = [None, "2026-02-10T00:00:00Z", "2026-02-20T00:00:00Z", None]
    for low, high in zip(cuts, cuts[1:]):
        part = log.where(F.lit(True) if low is None else F.col("ts") >= F.lit(low).cast("timestamp"))
        part = part.where(F.lit(True) if high is None else F.col("ts") < F.lit(high).cast("timestamp"))
        part.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))
        time.sleep(1.1)
    return folder


def test_merged_tables_equal_batch(spark, split_source, tmp_path):
    single, split = split_source
    merged = StreamJob(spark, "m", split, str(tmp_path / "merge"), partitions=4)
    merge.run_balance_table_merge(merged, max_files_per_trigger=1)
    table = merge.current_rows(spark, merged.folder("balances"), merge.BALANCES)
    final = balances.account_balance(spark, single)
    assert _rows(table, final.columns) == _rows(final, final.columns)
    users = StreamJob(spark, "u", split, str(tmp_path / "users"), partitions=4)
    merge.run_user_profile_merge(replace(users, stop_after=1), max_files_per_trigger=1)
    merge.run_user_profile_merge(users, max_files_per_trigger=1)
    final = enrichment.user_profile_table(spark, single).select("key", "value")
    assert _rows(merge.current_users(spark, users.folder("users")), ["key", "value"]) == _rows(final, ["key", "value"])


def test_live_enrichment_uses_the_current_table(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    got = streams.enrich_purchases_live(spark, source, str(tmp_path))
    want = enrichment.enrich_purchases_final_left(spark, source)
    assert _rows(got.where("sink = 'left'"), want.columns) == _rows(want, want.columns)


def test_word_count_stops_part_way_and_resumes(spark, split_source, tmp_path):
    single, split = split_source
    job = StreamJob(spark, "restart", split, str(tmp_path / "once"), partitions=4, stop_after=1)
    streams.run_word_count_stream(job, max_files_per_trigger=1)
    total = lambda df: df.agg(F.sum("count")).first()[0]
    want = words.word_count(spark, single)
    assert 0 < total(streams.word_totals_from_changelog(job)) < total(want)
    got = streams.word_count_restart(spark, split, str(tmp_path / "often"), runs=2)
    assert _rows(got, ["word", "count"]) == _rows(want, ["word", "count"])


def test_restarted_word_count_catches_up_in_one_batch(spark, tmp_path):
    from tests.conftest import records, write_logs

    source = write_logs(spark, str(tmp_path / "logs"), {"text_lines": records(["a b"])})
    for i in range(1, 8):
        more = spark.createDataFrame(records(["a"], start=i), streams.ENVELOPE)
        more.coalesce(1).write.mode("append").parquet(f"{source}/text_lines.parquet")
    got = streams.word_count_restart(spark, source, str(tmp_path / "job"), runs=1)
    assert _rows(got, ["word", "count"]) == {("a", 8): 1, ("b", 1): 1}
    assert len(os.listdir(tmp_path / "job" / "changelog")) <= 4


def test_streams_read_exactly_the_named_log_and_start_afresh(spark, tmp_path):
    from tests.conftest import records, write_logs

    folder = write_logs(spark, str(tmp_path / "a"), {"text_lines": records(["one two"])})
    written = next(f for f in os.listdir(f"{folder}/text_lines.parquet") if f.endswith(".parquet"))
    logs = tmp_path / "logs [1]"
    logs.mkdir()
    data = open(f"{folder}/text_lines.parquet/{written}", "rb").read()
    (logs / "text_lines.parquet").write_bytes(data)
    (logs / "text_lines.parquet.bak").write_bytes(data)
    got = streams.word_count_stream(spark, str(logs))
    assert _rows(got, ["word", "count"]) == {("one", 1): 1, ("two", 1): 1}
    other = write_logs(spark, str(tmp_path / "b"), {"text_lines": records(["three"])})
    written = next(f for f in os.listdir(f"{other}/text_lines.parquet") if f.endswith(".parquet"))
    (logs / "text_lines.parquet").write_bytes(open(f"{other}/text_lines.parquet/{written}", "rb").read())
    assert _rows(streams.word_count_stream(spark, str(logs)), ["word", "count"]) == {("three", 1): 1}


def test_log_roundtrip_retry_adds_nothing(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "sf0.001")
    first = streams.log_roundtrip(spark, src, "user_profiles", output=str(tmp_path)).count()
    again = streams.log_roundtrip(spark, src, "user_profiles", output=str(tmp_path)).count()
    want = read_log(spark, src, "user_profiles").dropDuplicates(["partition", "offset"]).count()
    assert first == again == want


def test_commit_once_survives_a_partial_attempt(spark, tmp_path):
    from tidemark.streaming.jobs import commit_once, read_batches, write_batch_once
    from pyspark.sql import types as T

    folder = str(tmp_path / "out")
    partial = tmp_path / "out" / "batch_id=0" / "attempt=0"
    partial.mkdir(parents=True)
    (partial / "part-00000.parquet").write_bytes(b"not a committed file")  # made up: a crash before commit
    df = spark.createDataFrame([("a", 1)], "word string, count bigint")
    write_batch_once(df, folder, 0)
    write_batch_once(df, folder, 0)  # a retry of a committed batch adds nothing
    commit_once(df, folder, "batch_id", 1)
    schema = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])
    rows = sorted(tuple(r) for r in read_batches(spark, folder, schema).collect())
    assert rows == [("a", 1, 0), ("a", 1, 1)]
