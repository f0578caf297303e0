"""User profiles as a changing table, and purchases enriched from it.

``user_profiles`` is a changelog of the user table: a record upserts its key,
a null value deletes it, and a later record creates it again.
``user_purchases`` is a stream of events keyed by the same user id.

Two ways to enrich a purchase:

* **as of arrival**: the profile in force when the purchase arrived, taken
  from the latest profile record at or before it in the combined order (time,
  then profile records before purchases, then partition and offset);
* **final table**: the profile after the whole profile log.

The as-of form merges both logs into one keyed, ordered stream and carries the
latest profile record forward per user; it is a running ``last`` (see
:mod:`tidemark.operators.running`), so a user with very many purchases or
updates is spread over time slices rather than held in one task.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.checkpoints import saved, shared_root
from tidemark.functions.time import instant_lit, utc_day
from tidemark.operators.running import Measure, Slices, running, time_slice
from tidemark.sources.logs import LOG_ORDER, distinct_records, read_log

PROFILES = "user_profiles"
PURCHASES = "user_purchases"
DEFAULT_CUTOFF = "2026-02-15T00:00:00Z"
COMBINED_ORDER = ["ts", "source", "partition", "offset"]
PROFILE_SOURCE = 0
PURCHASE_SOURCE = 1
MISS_REASONS = ("match", "deleted", "not_yet", "never")


def enriched_value(purchase: Column, profile: Column) -> Column:
    """``Purchase=<p>,UserInfo=[<profile>]``, or ``Purchase=<p>,UserInfo=null`` without one."""
    return F.when(
        profile.isNotNull(), F.concat(F.lit("Purchase="), purchase, F.lit(",UserInfo=["), profile, F.lit("]"))
    ).otherwise(F.concat(F.lit("Purchase="), purchase, F.lit(",UserInfo=null")))


def profile_records(spark: SparkSession, source: str, cutoff: str | dt.datetime | None = None) -> DataFrame:
    """Stored profile records with a key (repeats kept)."""
    df = read_log(spark, source, PROFILES).where(F.col("key").isNotNull())
    if cutoff is not None:
        df = df.where(F.col("ts") < instant_lit(cutoff))
    return df


def purchase_records(spark: SparkSession, source: str) -> DataFrame:
    """Stored purchases with both key and value (repeats kept)."""
    return read_log(spark, source, PURCHASES).where(F.col("key").isNotNull() & F.col("value").isNotNull())


# ---------------------------------------------------------------- user table


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """partition, offset, ts, key, value: each key's latest record, deletes as null values.

    ``max_by`` over the log order combines map-side and ignores repeats, so
    this needs no de-duplication and no window.
    """
    order = F.struct(*[F.col(c) for c in LOG_ORDER])
    latest = profiles.groupBy("key").agg(F.max_by(F.struct("partition", "offset", "ts", "value"), order).alias("r"))
    return latest.select("r.partition", "r.offset", "r.ts", "key", "r.value")


def user_profile_upserts(spark: SparkSession, source: str) -> DataFrame:
    """partition, offset, ts, key, value: the log compacted to its latest record per key."""
    return latest_profiles(profile_records(spark, source))


def user_profile_table(spark: SparkSession, source: str) -> DataFrame:
    """partition, offset, ts, key, value: the current user table, deleted users removed."""
    return latest_profiles(profile_records(spark, source)).where(F.col("value").isNotNull())


def user_profile_table_as_of(
    spark: SparkSession, source: str, cutoff: str | dt.datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """partition, offset, ts, key, value: the user table from records stored before ``cutoff``."""
    return latest_profiles(profile_records(spark, source, cutoff)).where(F.col("value").isNotNull())


def profile_slices(spark: SparkSession, source: str, rows_per_slice: int = 1_000_000):
    """Time slices sized from the raw profile log (see :func:`time_slice`)."""
    return time_slice(read_log(spark, source, PROFILES), rows_per_slice=rows_per_slice)


def with_neighbours(profiles: DataFrame, slices) -> DataFrame:
    """Distinct profile records with the key's previous record state and next time.

    Adds ``was_live`` (the key's latest earlier record had a value; null when
    there is none) and ``next_ts`` (time of the key's next record).
    """
    state = F.struct(F.col("value").isNotNull().alias("live"))
    return running(
        profiles.select("partition", "offset", "ts", "key", "value"),
        keys=["key"],
        order=LOG_ORDER,
        measures=[Measure("prev", "last", state, "before"), Measure("next_ts", "first", "ts", "after")],
        slices=slices,
        distinct_on=["partition", "offset"],
    ).withColumn("was_live", F.col("prev.live"))


def user_profile_history(spark: SparkSession, source: str) -> DataFrame:
    """partition, offset, key, value, is_delete, valid_from, valid_to: versions per user."""
    df = with_neighbours(profile_records(spark, source), profile_slices(spark, source))
    return df.select(
        "partition",
        "offset",
        "key",
        "value",
        F.col("value").isNull().alias("is_delete"),
        F.col("ts").alias("valid_from"),
        F.col("next_ts").alias("valid_to"),
    )


def change_kind(df: DataFrame) -> Column:
    """create, update, delete or noop_delete, from a record and its key's prior state."""
    live_before = F.coalesce(F.col("was_live"), F.lit(False))
    has_value = F.col("value").isNotNull()
    return (
        F.when(has_value & ~live_before, F.lit("create"))
        .when(has_value, F.lit("update"))
        .when(live_before, F.lit("delete"))
        .otherwise(F.lit("noop_delete"))
    )


def profile_change_counts(spark: SparkSession, source: str) -> DataFrame:
    """day, kind, changes: user-table changes per UTC day and kind."""
    df = with_neighbours(profile_records(spark, source), profile_slices(spark, source))
    return df.groupBy(utc_day(F.col("ts")).alias("day"), change_kind(df).alias("kind")).agg(
        F.count(F.lit(1)).alias("changes")
    )


def live_user_count_changelog(spark: SparkSession, source: str) -> DataFrame:
    """partition, offset, ts, live_users: live keys after every profile record.

    Each record's change to the number of live keys (+1 create, -1 delete, 0
    otherwise) is summed over the whole log in order; the sum runs per time
    slice and is offset by the totals of earlier slices.  The changes are
    checkpointed between the per-key and the global pass.
    """
    df = with_neighbours(profile_records(spark, source), profile_slices(spark, source))
    kind = change_kind(df)
    delta = F.when(kind == "create", 1).when(kind == "delete", -1).otherwise(0)
    deltas = saved(df.select("partition", "offset", "ts", delta.alias("delta")))
    total = running(
        deltas,
        keys=[],
        order=LOG_ORDER,
        measures=[Measure("live_users", "sum", "delta")],
        slices=profile_slices(spark, source),
    )
    return total.select("partition", "offset", "ts", F.col("live_users").cast("bigint").alias("live_users"))


# ----------------------------------------------------------------- purchases


def purchase_count_by_user(spark: SparkSession, source: str) -> DataFrame:
    """key, purchases: purchases per user key over the whole log."""
    df = distinct_records(purchase_records(spark, source))
    return df.groupBy("key").agg(F.count(F.lit(1)).alias("purchases"))


def with_profiles(records: DataFrame, slices: Slices, more: tuple[Measure, ...] = ()) -> DataFrame:
    """The purchases among ``records`` with the profile records around them; repeats collapse.

    ``records`` holds both logs, told apart by ``source``.  Adds ``before`` (the latest
    profile record at or before the purchase, as a struct with its value, null when
    there is none), ``later_profile`` (true if a profile record of the key follows), and
    the measures in ``more``.
    """
    is_profile = F.col("source") == PROFILE_SOURCE
    carried = running(
        records,
        keys=["key"],
        order=COMBINED_ORDER,
        measures=[
            Measure("before", "last", F.when(is_profile, F.struct(F.col("value").alias("value"))), "through"),
            Measure("later_profile", "first", F.when(is_profile, F.lit(True)), "after"),
            *more,
        ],
        slices=slices,
        distinct_on=["source", "partition", "offset"],
    )
    return carried.where(F.col("source") == PURCHASE_SOURCE)


def _both_logs(spark: SparkSession, source: str, rows_per_slice: int = 1_000_000) -> tuple[DataFrame, Slices]:
    """Profile records and purchases in one table, told apart by ``source``, and time slices for it."""
    columns = ["partition", "offset", "ts", "key", "value"]
    profiles = profile_records(spark, source).select(*columns, F.lit(PROFILE_SOURCE).alias("source"))
    purchases = purchase_records(spark, source).select(*columns, F.lit(PURCHASE_SOURCE).alias("source"))
    stored = read_log(spark, source, PROFILES).unionByName(read_log(spark, source, PURCHASES))
    return profiles.unionByName(purchases), time_slice(stored, rows_per_slice=rows_per_slice, places=COMBINED_ORDER[1:])


def enrich_purchases_late_profiles(spark: SparkSession, source: str) -> DataFrame:
    """partition, offset, ts, key, value, completed_at: purchases without a profile, completed by the user's next one."""
    has_value = (F.col("source") == PROFILE_SOURCE) & F.col("value").isNotNull()
    following = Measure("following", "first", F.when(has_value, F.struct("value", "ts")), "after")
    found = with_profiles(*_both_logs(spark, source), (following,))
    late = found.where(F.col("before.value").isNull() & F.col("following").isNotNull())
    value = enriched_value(F.col("value"), F.col("following.value")).alias("value")
    return late.select("partition", "offset", "ts", "key", value, F.col("following.ts").alias("completed_at"))


def as_of_profiles(spark: SparkSession, source: str, rows_per_slice: int = 1_000_000) -> DataFrame:
    """Distinct purchases with the profile in force when each arrived.

    Adds ``profile`` (null without one) to what :func:`with_profiles` adds.
    """
    carried = with_profiles(*_both_logs(spark, source, rows_per_slice))
    return carried.select(
        "partition",
        "offset",
        "ts",
        "key",
        F.col("value").alias("purchase"),
        "before",
        F.col("before.value").alias("profile"),
        F.coalesce(F.col("later_profile"), F.lit(False)).alias("later_profile"),
    )


def enrich_purchases_asof_left(spark: SparkSession, source: str) -> DataFrame:
    """partition, offset, ts, key, value: every purchase with its profile at arrival."""
    df = as_of_profiles(spark, source)
    return df.select("partition", "offset", "ts", "key", enriched_value(F.col("purchase"), F.col("profile")).alias("value"))


def enrich_purchases_asof_inner(spark: SparkSession, source: str) -> DataFrame:
    """partition, offset, ts, key, value: purchases that had a profile at arrival."""
    df = as_of_profiles(spark, source).where(F.col("profile").isNotNull())
    return df.select("partition", "offset", "ts", "key", enriched_value(F.col("purchase"), F.col("profile")).alias("value"))


def final_profiles(spark: SparkSession, source: str) -> DataFrame:
    """purchases with ``profile``: the user's value after the whole profile log.

    A sort-merge join on the user id; with adaptive execution on, a user with
    very many purchases is split across tasks by the skew-join rule, and a
    small user table is broadcast when its measured size allows.
    """
    table = user_profile_table(spark, source).select("key", F.col("value").alias("profile"))
    purchases = distinct_records(purchase_records(spark, source))
    return purchases.join(table, on="key", how="left")


def enrich_purchases_final_left(spark: SparkSession, source: str) -> DataFrame:
    """partition, offset, ts, key, value: every purchase with the user's final profile."""
    df = final_profiles(spark, source)
    return df.select("partition", "offset", "ts", "key", enriched_value(F.col("value"), F.col("profile")).alias("value"))


def enrich_purchases_final_inner(spark: SparkSession, source: str) -> DataFrame:
    """partition, offset, ts, key, value: purchases whose user has a final profile."""
    df = final_profiles(spark, source).where(F.col("profile").isNotNull())
    return df.select("partition", "offset", "ts", "key", enriched_value(F.col("value"), F.col("profile")).alias("value"))


def enrich_miss_reasons(spark: SparkSession, source: str) -> DataFrame:
    """reason, purchases: match, deleted, not_yet and never, all four always present."""
    df = as_of_profiles(spark, source)
    reason = (
        F.when(F.col("profile").isNotNull(), F.lit("match"))
        .when(F.col("before").isNotNull(), F.lit("deleted"))
        .when(F.col("later_profile"), F.lit("not_yet"))
        .otherwise(F.lit("never"))
    )
    counted = df.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("purchases"))
    reasons = spark.createDataFrame([(r,) for r in MISS_REASONS], "reason string")
    return reasons.join(counted, "reason", "left").select(
        "reason", F.coalesce(F.col("purchases"), F.lit(0)).cast("bigint").alias("purchases")
    )


def enrich_asof_vs_final_diff(spark: SparkSession, source: str) -> DataFrame:
    """partition, offset, key, asof_value, final_value: purchases enriched differently."""
    asof = as_of_profiles(spark, source)
    table = user_profile_table(spark, source).select("key", F.col("value").alias("final_profile"))
    both = asof.join(table, on="key", how="left")
    asof_value = enriched_value(F.col("purchase"), F.col("profile"))
    final_value = enriched_value(F.col("purchase"), F.col("final_profile"))
    return both.where(~F.col("profile").eqNullSafe(F.col("final_profile"))).select(
        "partition", "offset", "key", asof_value.alias("asof_value"), final_value.alias("final_value")
    )



def erased_purchases(spark: SparkSession, source: str) -> DataFrame:
    """partition, offset, ts, key, value: purchases that had a profile of a user deleted later, now without it.

    They count also when the user was created again.
    """
    deletes = (F.col("source") == PROFILE_SOURCE) & F.col("value").isNull()
    found = with_profiles(*_both_logs(spark, source), (Measure("deleted", "first", F.when(deletes, F.lit(True)), "after"),))
    found = found.where(F.col("before.value").isNotNull() & F.col("deleted"))
    return found.select("partition", "offset", "ts", "key", enriched_value(F.col("value"), F.lit(None).cast("string")).alias("value"))


def enriched_purchases_erasure(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """partition, offset, ts, key, erased, value: the enriched purchase log without profiles of users deleted since.

    The log is published to the new folder ``output``, divided by day, with each purchase's profile at
    its time.  Then the days that hold a profile to erase are written anew, and Spark replaces
    just their folders.  No file keeps an erased text, and the other days are left alone.
    """
    folder = output or f"{shared_root(spark)}/enriched-purchases-{uuid.uuid4()}"
    day, columns = utc_day(F.col("ts")).alias("day"), ["partition", "offset", "ts", "key", "value"]
    log = enrich_purchases_asof_left(spark, source).select(*columns, F.lit(False).alias("erased"), day)
    log.write.partitionBy("day").parquet(folder)
    published = spark.read.schema(log.schema).parquet(folder)
    erased = saved(erased_purchases(spark, source).select(*columns, F.lit(True).alias("erased"), day))
    kept = published.join(erased.select("day").distinct(), "day", "left_semi").join(erased, ["partition", "offset"], "left_anti")
    rewritten = kept.select(*log.columns).unionByName(erased)
    rewritten.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(folder)
    return spark.read.schema(log.schema).parquet(folder).select("partition", "offset", "ts", "key", "erased", "value")
