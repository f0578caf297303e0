"""Tables kept up to date by streams: account balances and users.

A table's rows are a streaming aggregate over its log, which Spark keeps in its state store.
Each micro-batch upserts by key: it writes the new rows of the keys it touched, and nothing else,
to a folder of its own.  A retried batch finds that written and changes nothing.  The table is
the last row written for each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.transactions import parse_transactions
from tidemark.plans.balances import fold_balances
from tidemark.sources.logs import LOG_ORDER, distinct_stream
from tidemark.streaming.jobs import StreamJob, batch_sink, file_sink, read_batches

BALANCES = T.StructType(
    [
        T.StructField("account", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("balance", T.LongType()),
        T.StructField("time", T.TimestampType()),
    ]
)
USERS = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])


def current_rows(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The table in ``folder``: the last row written for each value of its first column."""
    key, *others = schema.fieldNames()
    rows = read_batches(spark, folder, schema)
    return rows.groupBy(key).agg(F.max_by(F.struct(*others), "batch_id").alias("last")).select(key, "last.*")


def run_balance_table_merge(job: StreamJob, max_files_per_trigger: int | None = None) -> None:
    """Upsert each micro-batch of accepted transactions into the balance table."""
    parsed = parse_transactions(distinct_stream(job.records("bank_transactions", max_files_per_trigger)))
    rejects = parsed.where(F.col("status") == "rejected").select("partition", "offset", "ts", "key", "value", "reason")
    balances = fold_balances(parsed.where(F.col("status") == "accepted").select("account", "amount", "time"))
    job.run(batch_sink(balances, job, "balances"), file_sink(rejects, job, "rejects"))


def balance_table_merge(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """account, count, balance, time: the balance table after merging every batch."""
    job = StreamJob(spark, "balance_table_merge", source, output)
    run_balance_table_merge(job)
    return current_rows(spark, job.folder("balances"), BALANCES)


def run_user_profile_merge(job: StreamJob, max_files_per_trigger: int | None = None) -> None:
    """Upsert each micro-batch of profile records into the user table; a deleted user's value is null.

    An older record never replaces a newer one, and a repeated one changes nothing.
    """
    records = job.records("user_profiles", max_files_per_trigger).where(F.col("key").isNotNull())
    latest = records.groupBy("key").agg(F.max_by(F.struct("value"), F.struct(*LOG_ORDER)).alias("latest"))
    job.run(batch_sink(latest.select("key", "latest.value"), job, "users"))


def current_users(spark: SparkSession, table: str) -> DataFrame:
    """key, value: the users in the table that aren't deleted."""
    return current_rows(spark, table, USERS).where(F.col("value").isNotNull())


def user_profile_merge(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """key, value: the user table after merging every batch of profile records."""
    job = StreamJob(spark, "user_profile_merge", source, output)
    run_user_profile_merge(job)
    return current_users(spark, job.folder("users"))
