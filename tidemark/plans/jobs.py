"""Batch jobs: read the logs under an input folder, write result tables to an output folder.

Each job returns named DataFrames; :func:`run_job` writes every one of them to
``<output>/<name>`` as Parquet.  Quarantined records (null lines, unreadable
votes or transactions) go to ``<output>/rejects`` with a reason.  Output
folders must not exist yet: a job never replaces earlier results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import balances, enrichment, logs, votes, words


def word_count_job(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    return {"word_count": words.word_count(spark, source), "rejects": words.line_rejects(spark, source)}


def word_count_binary_job(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    return {"word_count_log": words.word_count_binary(spark, source)}


def latest_vote_count_job(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    return {"latest_vote_count": votes.latest_vote_count(spark, source), "rejects": votes.vote_rejects(spark, source)}


def cleaned_votes_job(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    return {"cleaned_votes": votes.cleaned_votes(spark, source), "rejects": votes.vote_rejects(spark, source)}


def account_balance_job(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    return {
        "account_balance": balances.account_balance(spark, source),
        "rejects": balances.transaction_rejects(spark, source),
    }


def account_balance_json_changelog_job(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    return {
        "balance_log": balances.account_balance_json_changelog(spark, source),
        "rejects": balances.transaction_rejects(spark, source),
    }


def transaction_ingest_job(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    return {
        "transactions": balances.transaction_ingest(spark, source),
        "rejects": balances.transaction_rejects(spark, source),
    }


def transaction_publish_job(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    return {"transaction_log": balances.transaction_publish(spark, source)}


def user_profile_table_job(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    return {"user_profiles": enrichment.user_profile_table(spark, source)}


def enrich_purchases_job(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    return {
        "enriched_left": enrichment.enrich_purchases_asof_left(spark, source),
        "enriched_inner": enrichment.enrich_purchases_asof_inner(spark, source),
    }


def enrich_purchases_late_profiles_job(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    return {"completed_purchases": enrichment.enrich_purchases_late_profiles(spark, source)}


def log_validation_job(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    return {"log_validation": logs.log_validation(spark, source)}


JOBS: dict[str, Callable[[SparkSession, str], dict[str, DataFrame]]] = {
    "word_count": word_count_job,
    "word_count_binary_sink": word_count_binary_job,
    "latest_vote_count": latest_vote_count_job,
    "cleaned_votes": cleaned_votes_job,
    "account_balance": account_balance_job,
    "account_balance_json_changelog": account_balance_json_changelog_job,
    "transaction_ingest": transaction_ingest_job,
    "transaction_publish": transaction_publish_job,
    "user_profile_table": user_profile_table_job,
    "enrich_purchases": enrich_purchases_job,
    "enrich_purchases_late_profiles": enrich_purchases_late_profiles_job,
    "log_validation": log_validation_job,
}


def run_job(spark: SparkSession, name: str, source: str, output: str) -> dict[str, str]:
    """Run batch job ``name`` over the logs in ``source``; return where each table went."""
    if name not in JOBS:
        raise ValueError(f"unknown job {name!r}; expected one of {sorted(JOBS)}")
    written = {}
    for table, df in JOBS[name](spark, source).items():
        path = f"{output.rstrip('/')}/{table}"
        df.write.mode("errorifexists").parquet(path)
        written[table] = path
    return written
