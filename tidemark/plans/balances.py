"""Account balances over the ``bank_transactions`` log.

Each accepted transaction adds one to its account's count and its amount to
the balance, and moves the account's latest time forward (never back: a late
transaction is counted but leaves the time alone).  The time starts at the
epoch, so it is never earlier than 1970-01-01T00:00:00Z.  The account is the
record key.

Payloads are parsed before repeats are collapsed, so the de-duplication
shuffle moves a few narrow typed columns rather than the JSON text.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import EPOCH, instant_lit, utc_day, utc_hour
from tidemark.functions.transactions import balance_json, parse_transactions, transaction_json
from tidemark.operators.fold import custom_fold
from tidemark.operators.running import Measure, running, time_slice
from tidemark.sources.logs import LOG_ORDER, read_log

LOG = "bank_transactions"
DEFAULT_CUTOFF = "2026-02-15T00:00:00Z"
TYPED = ["partition", "offset", "ts", "account", "client", "amount", "time"]


def parsed_transactions(spark: SparkSession, source: str, cutoff: str | dt.datetime | None = None) -> DataFrame:
    """Every stored record with status, reason and typed fields (repeats kept)."""
    raw = read_log(spark, source, LOG)
    if cutoff is not None:
        raw = raw.where(F.col("ts") < instant_lit(cutoff))
    return parse_transactions(raw)


def accepted(parsed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Accepted transactions, one row per record."""
    cols = columns or TYPED
    return parsed.where(F.col("status") == "accepted").select(*cols).dropDuplicates(["partition", "offset"])


def transaction_ingest(spark: SparkSession, source: str) -> DataFrame:
    """partition, offset, ts, account, client, amount, time: the typed accepted transactions."""
    return accepted(parsed_transactions(spark, source))


def transaction_rejects(spark: SparkSession, source: str) -> DataFrame:
    """partition, offset, ts, key, value, reason: records that cannot be read."""
    parsed = parsed_transactions(spark, source)
    return (
        parsed.where(F.col("status") == "rejected")
        .select("partition", "offset", "ts", "key", "value", "reason")
        .dropDuplicates(["partition", "offset"])
    )


def transaction_publish(spark: SparkSession, source: str) -> DataFrame:
    """partition, offset, key, value: typed transactions re-published as JSON by account."""
    df = transaction_ingest(spark, source)
    return df.select(
        "partition",
        "offset",
        F.col("account").alias("key"),
        transaction_json(F.col("account"), F.col("amount"), F.col("time")).alias("value"),
    )


def fold_balances(txns: DataFrame) -> DataFrame:
    """account, count, balance, time: the balance fold as a grouped aggregate.

    Count, sum and max combine in any order, so each task pre-aggregates its
    rows and a hot account costs no more than a quiet one after the shuffle.
    """
    return txns.groupBy("account").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("amount").cast("bigint").alias("balance"),
        F.greatest(F.max("time"), F.lit(EPOCH)).alias("time"),
    )


def account_balance(spark: SparkSession, source: str) -> DataFrame:
    """account, count, balance, time: each account's totals over accepted transactions."""
    return fold_balances(accepted(parsed_transactions(spark, source), ["partition", "offset", "account", "amount", "time"]))


def account_balance_as_of(spark: SparkSession, source: str, cutoff: str | dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """account, count, balance, time: totals over records stored before ``cutoff``."""
    txns = accepted(parsed_transactions(spark, source, cutoff), ["partition", "offset", "account", "amount", "time"])
    return fold_balances(txns)


def transaction_slices(spark: SparkSession, source: str, rows_per_slice: int = 1_000_000):
    """Time slices sized from the raw transaction log (see :func:`time_slice`)."""
    return time_slice(read_log(spark, source, LOG), rows_per_slice=rows_per_slice)


def balance_changelog(txns: DataFrame, slices) -> DataFrame:
    """Accepted transactions with the account's count, balance and time after each.

    ``txns`` may hold repeated records; they are collapsed during the shuffle
    by (account, time slice).
    """
    result = running(
        txns,
        keys=["account"],
        order=LOG_ORDER,
        measures=[
            Measure("count", "count"),
            Measure("balance", "sum", "amount"),
            Measure("latest", "max", "time"),
        ],
        slices=slices,
        distinct_on=["partition", "offset"],
    )
    return result.withColumns(
        {"balance": F.col("balance").cast("bigint"), "time": F.greatest(F.col("latest"), F.lit(EPOCH))}
    ).drop("latest")


def _accepted_raw(spark: SparkSession, source: str) -> DataFrame:
    parsed = parsed_transactions(spark, source)
    return parsed.where(F.col("status") == "accepted").select(*TYPED, "value")


def account_balance_changelog(spark: SparkSession, source: str) -> DataFrame:
    """partition, offset, ts, account, count, balance, time after every accepted transaction."""
    df = balance_changelog(_accepted_raw(spark, source).drop("value", "client"), transaction_slices(spark, source))
    return df.select("partition", "offset", "ts", "account", "count", "balance", "time")


def account_balance_json_changelog(spark: SparkSession, source: str) -> DataFrame:
    """partition, offset, ts, key, value: balance updates as JSON keyed by account."""
    df = balance_changelog(_accepted_raw(spark, source).drop("value", "client"), transaction_slices(spark, source))
    return df.select(
        "partition",
        "offset",
        "ts",
        F.col("account").alias("key"),
        balance_json(F.col("count"), F.col("balance"), F.col("time")).alias("value"),
    )


def account_min_balance(spark: SparkSession, source: str) -> DataFrame:
    """account, min_balance, at_partition, at_offset: lowest running balance and where first reached."""
    df = balance_changelog(_accepted_raw(spark, source).drop("value", "client"), transaction_slices(spark, source))
    low = df.groupBy("account").agg(F.min(F.struct("balance", "ts", "partition", "offset")).alias("low"))
    return low.select(
        "account",
        F.col("low.balance").alias("min_balance"),
        F.col("low.partition").alias("at_partition"),
        F.col("low.offset").alias("at_offset"),
    )


def late_transactions(spark: SparkSession, source: str) -> DataFrame:
    """partition, offset, account, time, behind_ms: transactions older than their account has seen."""
    txns = _accepted_raw(spark, source).select("partition", "offset", "ts", "account", "time")
    seen = running(
        txns,
        keys=["account"],
        order=LOG_ORDER,
        measures=[Measure("earlier", "count", frame="before"), Measure("seen", "max", "time", "before")],
        slices=transaction_slices(spark, source),
        distinct_on=["partition", "offset"],
    ).withColumn("seen", F.greatest(F.col("seen"), F.lit(EPOCH)))
    late = seen.where((F.col("earlier") > 0) & (F.col("time") < F.col("seen")))
    return late.select(
        "partition",
        "offset",
        "account",
        "time",
        (F.unix_millis(F.col("seen")) - F.unix_millis(F.col("time"))).alias("behind_ms"),
    )


def daily_account_balance(spark: SparkSession, source: str) -> DataFrame:
    """account, day, count, balance: end-of-day totals, quiet days carried forward.

    Transactions are summed per (account, day); a window over each account's
    active days accumulates them and finds the next active day, and each row is
    repeated for the quiet days up to it (or up to the log's last day).  No
    per-account calendar is joined.
    """
    txns = accepted(parsed_transactions(spark, source), ["partition", "offset", "ts", "account", "amount"])
    daily = txns.groupBy("account", utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")
    )
    last_day = daily.agg(F.max("day")).scalar()
    w = Window.partitionBy("account").orderBy("day")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = daily.select(
        "account",
        "day",
        F.sum("n").over(upto).cast("bigint").alias("count"),
        F.sum("amount").over(upto).cast("bigint").alias("balance"),
        F.coalesce(F.date_sub(F.lead("day").over(w), 1), last_day).alias("until"),
    )
    return carried.select(
        "account", F.explode(F.sequence("day", "until")).alias("day"), "count", "balance"
    )


def account_balance_hourly_updates(spark: SparkSession, source: str) -> DataFrame:
    """hour, account, count, balance, time: an account's totals at the end of each active UTC hour.

    A transaction belongs to the hour of its ``ts``.  Totals are summed per
    (account, hour) with map-side combining, then accumulated over hours; an
    account's window holds one row per active hour, however busy it is.
    """
    txns = accepted(parsed_transactions(spark, source), ["partition", "offset", "ts", "account", "amount", "time"])
    hourly = txns.groupBy("account", utc_hour(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"), F.max("time").alias("latest")
    )
    upto = Window.partitionBy("account").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hourly.select(
        "hour",
        "account",
        F.sum("n").over(upto).cast("bigint").alias("count"),
        F.sum("amount").over(upto).cast("bigint").alias("balance"),
        F.greatest(F.max("latest").over(upto), F.lit(EPOCH)).alias("time"),
    )


def client_key_mismatch(spark: SparkSession, source: str) -> DataFrame:
    """partition, offset, account, client: accepted transactions whose client is not the key."""
    df = transaction_ingest(spark, source)
    return df.where(F.col("client").isNull() | (F.col("client") != F.col("account"))).select(
        "partition", "offset", "account", "client"
    )


def repeated_payloads(spark: SparkSession, source: str) -> DataFrame:
    """account, transactions, distinct_payloads: accepted transactions vs distinct payload texts.

    The distinct count is planned as a second aggregation level keyed by
    (account, payload), so a hot account is spread over many tasks.
    """
    df = accepted(parsed_transactions(spark, source), ["partition", "offset", "account", "value"])
    return df.groupBy("account").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_distinct("value").alias("distinct_payloads")
    )


def top_accounts(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """rank, account, balance: the ``k`` accounts with the highest balance."""
    ordering = [F.col("balance").desc(), F.col("account").asc()]
    best = account_balance(spark, source).orderBy(*ordering).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*ordering)).cast("int").alias("rank"), "account", "balance")


def never_below_zero(balance: int, amount: int) -> bool:
    """Refuse a withdrawal that the balance does not cover."""
    return amount >= 0 or balance + amount >= 0


def overdraft_check(
    spark: SparkSession, source: str, rule: Callable[[int, int], bool] = never_below_zero, start: int = 0
) -> DataFrame:
    """partition, offset, ts, account, amount, applied, balance: every transaction, applied or declined in log order.

    ``rule`` takes an account's balance and the next amount, and says whether to
    apply it.  Decisions depend on all earlier ones, so an account's rows pass
    through one task, a batch at a time.  :func:`transaction_rejects` has the
    records that cannot be read.
    """

    def decide(balance: int, rows: pd.DataFrame) -> tuple[int, pd.DataFrame]:
        applied, after = [], []
        for amount in rows["amount"].tolist():
            applied.append(bool(rule(balance, amount)))
            balance += amount if applied[-1] else 0
            after.append(balance)
        return balance, rows.assign(applied=applied, balance=after)

    txns = accepted(parsed_transactions(spark, source), ["partition", "offset", "ts", "account", "amount"])
    schema = "partition int, offset bigint, ts timestamp, account string, amount bigint, applied boolean, balance bigint"
    return custom_fold(txns, ["account"], LOG_ORDER, decide, lambda: start, schema)
