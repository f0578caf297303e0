"""Physical plans keep the properties large logs rely on."""

from __future__ import annotations

import os

import pytest

from tidemark.plans import balances, enrichment, words


def _executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def plain_plans(spark):
    """Plans without adaptive re-planning, so the full physical plan is visible up front."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", before)


def test_word_count_reads_only_needed_columns(spark, data_dir):
    plan = _executed(words.word_count(spark, os.path.join(data_dir, "sf0.01")))
    assert "ReadSchema: struct<partition:int,offset:bigint,value:string>" in plan


def test_word_count_shuffles_no_texts(spark, data_dir, plain_plans):
    plan = _executed(words.word_count(spark, os.path.join(data_dir, "sf0.01")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert not any("Exchange hashpartitioning" in line and "value" in line for line in plan.splitlines())


def test_latest_per_key_needs_no_deduplication_shuffle(spark, data_dir, plain_plans):
    plan = _executed(enrichment.user_profile_table(spark, os.path.join(data_dir, "sf0.01")))
    keyed = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "REPARTITION_BY_NUM" not in line]
    assert len(keyed) == 1 and "key" in keyed[0]


@pytest.mark.parametrize(
    "query",
    [words.word_count_changelog, balances.account_balance_changelog, enrichment.enrich_purchases_asof_left],
    ids=lambda q: q.__name__,
)
def test_sliced_running_pass_shuffles_once(spark, data_dir, plain_plans, query):
    plan = _executed(query(spark, os.path.join(data_dir, "sf0.01")))
    sliced = [
        line
        for line in plan.splitlines()
        if "_slice" in line and "REPARTITION_BY_COL" in line and "ReusedExchange" not in line
    ]
    reused = [line for line in plan.splitlines() if "ReusedExchange" in line and "_slice" in line]
    assert len(sliced) == 1 and len(reused) == 1
