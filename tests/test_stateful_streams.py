"""Stateful stream operators: repeats, current groups and as-of joins, against batch queries and after stops."""

from __future__ import annotations

import os
from collections import Counter
from dataclasses import replace
from unittest.mock import MagicMock

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import records, write_logs
from tests.test_streaming import _enriched, _rows, split_source
from tidemark.functions.profiles import email_domain
from tidemark.operators.asof_stream import RecordInForce
from tidemark.plans import enrichment, words
from tidemark.sources.logs import ENVELOPE, log_scan
from tidemark.streaming import streams, users
from tidemark.streaming.jobs import StreamJob, read_batches


def test_repeats_are_dropped_many_batches_later_and_late_records_count(spark, tmp_path):
    folder = str(tmp_path / "logs")
    job = StreamJob(spark, "copy", folder, str(tmp_path / "job"), partitions=2)
    numbers = [range(5), range(40_000, 40_010), range(2, 8), [39_999, 3, 100], range(5)]
    for i, offsets in enumerate(numbers):
        rows = [r for n in offsets for r in records([str(n)], start=n)]
        write_logs(spark, str(tmp_path / str(i)), {"text_lines": rows + rows[:1]})
        spark.read.parquet(str(tmp_path / str(i) / "text_lines.parquet")).write.mode("append").parquet(f"{folder}/text_lines.parquet")
        job.run(streams.file_sink(streams.distinct_stream(job.records("text_lines")), job, "log"))
    got = Counter(r["offset"] for r in spark.read.parquet(job.folder("log")).collect())
    assert got == {n: 1 for offsets in numbers for n in offsets}


@pytest.mark.parametrize(
    "profile,domain",
    [("First=A, Email=x@Shop.Example ", "shop.example"), ("Email=a@b@C", "c"), ("First=Email=x@y", ""), ("email=x@y", ""),
     ("Email=none,Email=x@y", ""), ("", ""), (None, None), ("Email=@", "")],
)
def test_email_domains(spark, profile, domain):
    row = spark.createDataFrame([(profile,)], "value string").select(email_domain(F.col("value"))).first()
    assert row[0] == domain


def _users_by_group(spark, source, group_of):
    """Current users of every group that any profile has had."""
    group = group_of(F.col("value")).alias("grp")
    seen = log_scan(spark, source, "user_profiles").where("key IS NOT NULL AND value IS NOT NULL").select(group).distinct()
    now = enrichment.user_profile_table(spark, source).select(group).groupBy("grp").count()
    return Counter({r["grp"]: r["count"] or 0 for r in seen.join(now, "grp", "left").collect()})


@pytest.mark.parametrize("group_of", [email_domain, lambda profile: F.length(profile).cast("string")])
def test_user_groups_equal_batch_out_of_order_and_after_a_stop(spark, split_source, tmp_path, group_of):
    single, split = split_source
    job = StreamJob(spark, "groups", split, str(tmp_path), partitions=4)
    users.run_user_groups_stream(replace(job, stop_after=1), 1, group_of)
    users.run_user_groups_stream(job, 1, group_of)
    last = streams.last_per_key(read_batches(spark, job.folder("changelog"), users.USER_COUNTS), "grp", "users").collect()
    want = _users_by_group(spark, single, group_of)
    assert {r["grp"]: r["users"] for r in last} == dict(want)
    assert sum(want.values()) == enrichment.user_profile_table(spark, single).count()


def test_event_time_enrichment_equals_batch_after_a_stop(spark, split_source, tmp_path):
    single, split = split_source
    job = StreamJob(spark, "events", split, str(tmp_path), partitions=4)
    users.run_enrich_purchases_event_time_stream(replace(job, stop_after=1), 1)
    assert users.enriched_by_event_time(job).count() == 0
    users.run_enrich_purchases_event_time_stream(job, 1)
    want = _enriched(spark, single)
    assert _rows(users.enriched_by_event_time(job), want.columns) == _rows(want, want.columns)


def test_purchases_wait_for_the_profile_stream(spark, tmp_path):
    """Invented users: the purchase log runs ahead, and publishes only what the profiles have passed."""
    folder = str(tmp_path / "logs")
    write_logs(spark, folder, {
        "user_purchases": records([("u", f"p{i}") for i in range(10)], key="pairs"),
        "user_profiles": records([("u", "A"), ("u", None), ("x", "B"), ("u", "C")], key="pairs"),
    })
    job = StreamJob(spark, "wait", folder, str(tmp_path / "job"), partitions=2, complete=False)
    users.run_enrich_purchases_event_time_stream(job, disorder="1 second")
    found = lambda sink: sorted(r["value"] for r in read_batches(spark, job.folder(sink), ENVELOPE).collect())
    assert found("left") == ["Purchase=p0,UserInfo=[A]", "Purchase=p1,UserInfo=null", "Purchase=p2,UserInfo=null"]
    users.run_enrich_purchases_event_time_stream(replace(job, complete=True), disorder="1 second")
    assert found("inner") == ["Purchase=p0,UserInfo=[A]"] + [f"Purchase=p{i},UserInfo=[C]" for i in range(3, 10)]


def test_saved_word_totals_of_a_stopped_job(spark, split_source, tmp_path):
    single, split = split_source
    job = StreamJob(spark, "saved", split, str(tmp_path), partitions=4)
    streams.run_word_count_stream(replace(job, stop_after=1), max_files_per_trigger=1)
    saved = lambda: {r["word"]: r["saved"] for r in streams.saved_word_totals(job).collect()}
    published = lambda: {r["word"]: r["count"] for r in streams.word_totals_from_changelog(job).collect()}
    assert saved() == published() != {}
    streams.run_word_count_stream(job, max_files_per_trigger=1)
    assert saved() == published() == {r["word"]: r["count"] for r in words.word_count(spark, single).collect()}


def test_new_streams_on_odd_rows(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    if not os.path.isdir(source):
        pytest.skip("no odd-rows folder")
    want = _enriched(spark, source)
    assert _rows(users.enrich_purchases_event_time_stream(spark, source), want.columns) == _rows(want, want.columns)
    got = {r["domain"]: r["users"] for r in users.users_by_email_domain_stream(spark, source).collect()}
    assert got == dict(_users_by_group(spark, source, email_domain))


def test_archive_holds_each_record_once_by_day(spark, split_source, tmp_path):
    single, split = split_source
    job = StreamJob(spark, "archive", split, str(tmp_path), partitions=4)
    streams.run_log_archive_stream(replace(job, stop_after=1), max_files_per_trigger=1)
    streams.run_log_archive_stream(job, max_files_per_trigger=1)
    for log in ("text_lines", "user_profiles"):
        want = log_scan(spark, single, log)
        got = spark.read.parquet(job.folder("archive")).where(F.col("log") == log)
        assert _rows(got, want.columns) == _rows(want, want.columns)
        assert got.where("day != to_date(ts)").count() == 0


def test_held_records_take_one_state_call_a_batch():
    handle, held = MagicMock(), RecordInForce()
    held.init(handle)
    rows = pd.DataFrame({"id": "u", "at": range(1000), "source": 1, "partition": 0, "offset": range(1000), "value": "p"})
    list(held.handleInputRows((0,), iter([rows]), None))
    calls = handle.getListState.return_value.method_calls + handle.getMapState.return_value.method_calls
    assert len(calls) == 1
