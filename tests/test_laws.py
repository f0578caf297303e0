"""Laws that tie the queries together, checked on the generated logs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.plans import balances, enrichment, words


@pytest.fixture(params=["sf0.01", "odd"])
def source(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _last_per_key(df, key, order):
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")


def test_last_word_total_equals_word_count(spark, source):
    last = _last_per_key(words.word_count_changelog(spark, source), "word", ["ts", "partition", "offset", "pos"])
    assert _rows(last, ["word", "count"]) == _rows(words.word_count(spark, source), ["word", "count"])


def test_line_words_rebuild_the_lowercased_line(spark, source):
    rebuilt = (
        words.line_words_table(spark, source)
        .groupBy("partition", "offset")
        .agg(F.array_join(F.sort_array(F.collect_list(F.struct("pos", "word"))).getField("word"), " ").alias("v"))
    )
    lowered = words.lowercase_lines(spark, source).where(F.length(F.rtrim("value")) > 0).select(
        "partition", "offset", F.rtrim("value").alias("v")
    )
    assert _rows(rebuilt.join(lowered.select("partition", "offset"), ["partition", "offset"]), ["partition", "offset", "v"]) == _rows(
        lowered, ["partition", "offset", "v"]
    )


def test_last_balance_update_equals_balance_table(spark, source):
    last = _last_per_key(balances.account_balance_changelog(spark, source), "account", ["ts", "partition", "offset"])
    cols = ["account", "count", "balance", "time"]
    assert _rows(last, cols) == _rows(balances.account_balance(spark, source), cols)


def test_inner_enrichment_is_the_matched_left(spark, source):
    left = enrichment.enrich_purchases_asof_left(spark, source)
    inner = enrichment.enrich_purchases_asof_inner(spark, source)
    cols = ["partition", "offset", "ts", "key", "value"]
    assert _rows(left.where(~F.col("value").endswith(",UserInfo=null")), cols) == _rows(inner, cols)
    reasons = {r.reason: r.purchases for r in enrichment.enrich_miss_reasons(spark, source).collect()}
    assert sum(reasons.values()) == left.count() and reasons["match"] == inner.count()


def test_last_live_count_equals_user_table(spark, source):
    live = enrichment.live_user_count_changelog(spark, source)
    last = live.orderBy(F.col("ts").desc(), F.col("partition").desc(), F.col("offset").desc()).first()
    assert last.live_users == enrichment.user_profile_table(spark, source).count()
