"""Streaming forms of the word, vote, balance and enrichment jobs.

Each ``run_*`` function starts the job's stream writers under a
:class:`~tidemark.streaming.jobs.StreamJob`, processes everything available,
commits and stops; calling it again resumes from the checkpoint and adds only
what arrived since.  The matching query function runs the job and returns its
published output as a batch DataFrame, reduced as a reader of the changelog
would reduce it (the last published value per key).

Streams drop repeated records by ``(partition, offset)``.  Changelogs with a row for
each record follow the log's order (see :mod:`tidemark.streaming.changelog`).
"""

from __future__ import annotations

import uuid
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.checkpoints import saved, shared_root
from tidemark.functions.text import line_words
from tidemark.functions.time import utc_day
from tidemark.functions.transactions import parse_transactions
from tidemark.functions.votes import ALLOWED_COLOURS, parse_votes
from tidemark.operators.running import Measure, running, time_slice
from tidemark.plans.balances import balance_changelog, fold_balances
from tidemark.plans.enrichment import PROFILE_SOURCE, PURCHASE_SOURCE, enriched_value, latest_profiles, with_profiles
from tidemark.plans.votes import changelog_from_deltas, regroup_deltas, with_previous_colour
from tidemark.plans.words import NULL_LINE, count_words, occurrences
from tidemark.sources.logs import ENVELOPE, LOG_ORDER, LOGS, distinct_stream
from tidemark.streaming.changelog import landed, read_changes, run_changelog
from tidemark.streaming.jobs import StreamJob, batch_sink, file_sink, read_batches, read_sink, write_batch_once
from tidemark.streaming.merge import BALANCES, current_users, run_user_profile_merge

WORD_TOTALS = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])
OCCURRENCE_COUNTS = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("word", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)
VOTE_COUNTS = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("colour", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)
VOTE_REJECTS = T.StructType(
    [*VOTE_COUNTS.fields[:3], T.StructField("value", T.StringType()), T.StructField("reason", T.StringType())]
)
BALANCE_UPDATES = T.StructType([*VOTE_COUNTS.fields[:3], *BALANCES.fields])
TYPED_TRANSACTIONS = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("account", T.StringType()),
        T.StructField("client", T.StringType()),
        T.StructField("amount", T.LongType()),
        T.StructField("time", T.TimestampType()),
    ]
)
ENRICHED = T.StructType([T.StructField("sink", T.StringType()), *ENVELOPE.fields])
# The folders of enriched purchases, and which rows each holds.
SINKS = {"left": "sink = 'left'", "inner": "sink = 'inner'"}


def last_per_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """The last published ``value`` of each ``key``."""
    return df.groupBy(key).agg(F.max_by(value, "batch_id").alias(value))


# --------------------------------------------------------------------- words


def _line_stream(job: StreamJob, max_files_per_trigger: int | None) -> DataFrame:
    return distinct_stream(job.records("text_lines", max_files_per_trigger))


def run_word_count_stream(job: StreamJob, max_files_per_trigger: int | None = None) -> None:
    """Running word totals as a changelog of updated totals per trigger.

    Writes ``changelog`` (word, count per trigger, by ``batch_id``) and
    ``rejects`` (null lines with a reason).  The count is Spark's streaming
    aggregate in ``update`` mode: partial counts are combined map-side, and a
    trigger publishes each changed word once with its new total.
    """
    lines = _line_stream(job, max_files_per_trigger)
    rejects = lines.where(F.col("value").isNull()).withColumn("reason", F.lit(NULL_LINE))
    counts = (
        lines.where(F.col("value").isNotNull())
        .select(F.explode(line_words(F.col("value"))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    job.run(
        file_sink(rejects, job, "rejects"),
        batch_sink(counts, job, "changelog"),
    )


def word_totals_from_changelog(job: StreamJob) -> DataFrame:
    """word, count: the last published total per word."""
    return last_per_key(read_batches(job.spark, job.folder("changelog"), WORD_TOTALS), "word", "count")


def word_count_stream(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """word, count: run the streaming word count and read back its latest totals."""
    job = StreamJob(spark, "word_count_stream", source, output)
    run_word_count_stream(job)
    return word_totals_from_changelog(job)


def word_count_restart(spark: SparkSession, source: str, output: str | None = None, runs: int = 3) -> DataFrame:
    """word, count: the streaming word count stopped ``runs`` times, then run to the end.

    Each run is stopped once it has committed a file, maybe while it writes the
    next.  Every run resumes from the committed offsets and totals of the previous
    one, so the totals equal those of a single uninterrupted run.  The last run takes
    all files that are left at once, so its time does not grow with their number.
    """
    job = StreamJob(spark, "word_count_restart", source, output or f"{shared_root(spark)}/word-count-{uuid.uuid4()}")
    for _ in range(runs):
        run_word_count_stream(replace(job, stop_after=1), max_files_per_trigger=1)
    run_word_count_stream(job)
    return word_totals_from_changelog(job)


def saved_word_totals(job: StreamJob) -> DataFrame:
    """word, saved: the totals in a stopped word count's checkpoint, which reading leaves as it is."""
    checkpoint = job.checkpoint("changelog")
    operators = job.spark.read.format("state-metadata").load(checkpoint)
    totals = operators.where("operatorName = 'stateStoreSave'").select("operatorId").distinct().first()["operatorId"]
    state = job.spark.read.format("statestore").option("operatorId", totals).load(checkpoint)
    return state.select("key.word", F.col("value.count").alias("saved"))


def word_count_saved_totals(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """word, saved, published: the totals that a finished streaming word count has saved, and those it published."""
    job = StreamJob(spark, "word_count_saved_totals", source, output)
    run_word_count_stream(job)
    published = word_totals_from_changelog(job).withColumnRenamed("count", "published")
    return saved_word_totals(job).join(published, "word", "full").select("word", "saved", "published")


def _later_counts(lines: DataFrame, earlier: DataFrame) -> DataFrame:
    """Running totals of the words in ``lines``, which follow the ``earlier`` ones."""
    found = occurrences(lines)
    counted = running(found, ["word"], ["ts", "partition", "offset", "pos"], [Measure("n", "count")], time_slice(found))
    before = count_words(earlier).withColumnRenamed("count", "before")
    count = (F.col("n") + F.coalesce("before", F.lit(0))).cast("bigint").alias("count")
    return counted.join(before, "word", "left").select("partition", "offset", "ts", "pos", "word", count)


def run_word_count_changelog_stream(job: StreamJob, max_files_per_trigger: int | None = None) -> None:
    """One row per word occurrence with the word's running total, appended exactly once."""
    lines = _line_stream(job, max_files_per_trigger)
    reason = F.when(F.col("value").isNull(), F.lit(NULL_LINE)).alias("reason")
    run_changelog(job, lines.select(F.lit("text_lines").alias("log"), "*", reason), _later_counts)


def word_count_changelog_stream(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """partition, offset, ts, pos, word, count: every occurrence's running total."""
    job = StreamJob(spark, "word_count_changelog_stream", source, output)
    run_word_count_changelog_stream(job)
    return read_changes(spark, job.folder("changelog"), OCCURRENCE_COUNTS)


# --------------------------------------------------------------------- votes


def _later_votes(votes: DataFrame, earlier: DataFrame) -> DataFrame:
    """Colour counts after each of ``votes``, which follow the ``earlier`` ones."""
    slices = time_slice(votes)
    users = earlier.groupBy("user").agg(F.max_by("colour", F.struct(*LOG_ORDER)).alias("earlier"))
    known = with_previous_colour(votes.select("partition", "offset", "ts", "user", "colour"), slices).join(users, "user", "left")
    deltas = saved(regroup_deltas(known.withColumn("previous", F.coalesce("previous", "earlier"))))
    before = users.groupBy(F.col("earlier").alias("colour")).agg(F.count("user").alias("before"))
    count = (F.col("count") + F.coalesce("before", F.lit(0))).alias("count")
    changes = changelog_from_deltas(deltas, time_slice(deltas)).join(before, "colour", "left")
    return changes.select("partition", "offset", "ts", "step", "colour", count)


def run_latest_vote_changelog_stream(
    job: StreamJob, max_files_per_trigger: int | None = None, separator: str = ",", colours=ALLOWED_COLOURS
) -> None:
    """Every retraction and addition with the colour's new count, appended exactly once.

    The valid votes, cleaned, and the unreadable records land in one folder, apart from each other.
    """
    parsed = parse_votes(
        distinct_stream(job.records("colour_votes", max_files_per_trigger)), separator=separator, colours=colours
    )
    used = parsed.where(F.col("status").isin("valid", "rejected"))
    value = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    columns = [F.lit("colour_votes").alias("log"), "partition", "offset", "ts", value, "user", "colour", "reason"]
    run_changelog(job, used.select(*columns), _later_votes)


def latest_vote_changelog_stream(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """partition, offset, ts, step, colour, count: every published colour count."""
    job = StreamJob(spark, "latest_vote_changelog_stream", source, output)
    run_latest_vote_changelog_stream(job)
    return read_changes(spark, job.folder("changelog"), VOTE_COUNTS)


def last_colour_counts(job: StreamJob) -> DataFrame:
    """colour, count: the last count that a vote job published for each colour."""
    published = read_changes(job.spark, job.folder("changelog"), VOTE_COUNTS)
    return published.groupBy("colour").agg(F.max_by("count", F.struct(*LOG_ORDER, "step")).alias("count"))


def latest_vote_stream(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """colour, count: run the streaming vote count and read back the last count per colour."""
    job = StreamJob(spark, "latest_vote_stream", source, output)
    run_latest_vote_changelog_stream(job)
    return last_colour_counts(job)


def vote_rejects_stream(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """partition, offset, ts, value, reason: run the streaming vote count and read back what it could not read."""
    job = StreamJob(spark, "vote_rejects_stream", source, output)
    run_latest_vote_changelog_stream(job)
    return landed(job, VOTE_REJECTS.add("rejected", "boolean")).where("rejected").drop("rejected")


# ------------------------------------------------------------------ balances


def _transaction_stream(job: StreamJob, max_files_per_trigger: int | None) -> DataFrame:
    return parse_transactions(distinct_stream(job.records("bank_transactions", max_files_per_trigger)))


def _rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == "rejected").select("partition", "offset", "ts", "key", "value", "reason")


def _later_balances(txns: DataFrame, earlier: DataFrame) -> DataFrame:
    """Each account's state after each of ``txns``, which follow the ``earlier`` ones."""
    slices = time_slice(txns)
    txns = txns.select("partition", "offset", "ts", "account", "amount", "time")
    before = fold_balances(earlier).select("account", *[F.col(c).alias(f"{c}_before") for c in ("count", "balance", "time")])
    changes = balance_changelog(txns, slices).join(before, "account", "left")
    plus = lambda c: (F.col(c) + F.coalesce(f"{c}_before", F.lit(0))).cast("bigint").alias(c)
    time = F.greatest("time", "time_before").alias("time")
    return changes.select("partition", "offset", "ts", "account", plus("count"), plus("balance"), time)


def run_account_balance_stream(job: StreamJob, max_files_per_trigger: int | None = None) -> None:
    """Per accepted transaction, the account's count, balance and time, appended exactly once."""
    parsed = _transaction_stream(job, max_files_per_trigger).where(F.col("status") != "skipped")
    value = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    columns = ["partition", "offset", "ts", "key", value, "account", "amount", "time", "reason"]
    run_changelog(job, parsed.select(F.lit("bank_transactions").alias("log"), *columns), _later_balances)


def account_balance_stream(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """partition, offset, ts, account, count, balance, time: every published balance update."""
    job = StreamJob(spark, "account_balance_stream", source, output)
    run_account_balance_stream(job)
    return read_changes(spark, job.folder("changelog"), BALANCE_UPDATES)


def run_transaction_ingest_stream(job: StreamJob, max_files_per_trigger: int | None = None) -> None:
    """Typed accepted transactions and quarantined rejects, each landed exactly once."""
    parsed = _transaction_stream(job, max_files_per_trigger)
    typed = parsed.where(F.col("status") == "accepted").select(*TYPED_TRANSACTIONS.fieldNames())
    job.run(
        file_sink(typed, job, "transactions"),
        file_sink(_rejected(parsed), job, "rejects"),
    )


def transaction_ingest_stream(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """partition, offset, ts, account, client, amount, time: the landed table."""
    job = StreamJob(spark, "transaction_ingest_stream", source, output)
    run_transaction_ingest_stream(job)
    return read_sink(spark, job.folder("transactions"), TYPED_TRANSACTIONS)


# ---------------------------------------------------------------- enrichment


def _sinks(profile: Column) -> Column:
    """The outputs that a purchase with ``profile`` belongs to."""
    return F.when(profile.isNotNull(), F.array(F.lit("left"), F.lit("inner"))).otherwise(F.array(F.lit("left")))


def _later_purchases(records: DataFrame, earlier: DataFrame) -> DataFrame:
    """Purchases among ``records``, which follow the ``earlier`` ones, with the profile at their time."""
    found = with_profiles(records.drop("log"), time_slice(records))
    known = latest_profiles(earlier.where(F.col("source") == PROFILE_SOURCE)).select("key", F.col("value").alias("earlier"))
    profile = F.when(F.col("before").isNotNull(), F.col("before.value")).otherwise(F.col("earlier"))
    found = found.join(known, "key", "left").withColumn("profile", profile)
    value = enriched_value(F.col("value"), F.col("profile")).alias("value")
    return found.select(F.explode(_sinks(F.col("profile"))).alias("sink"), "partition", "offset", "ts", "key", value)


def run_enrich_purchases_stream(job: StreamJob, max_files_per_trigger: int | None = None) -> None:
    """Enrich purchases from the changing user table; left and inner rows go to folders of their own.

    Both logs stream into one union, which is folded in their combined order, so a
    purchase waits until the profile log has caught up with it.
    """
    logs = []
    for source, log in ((PROFILE_SOURCE, "user_profiles"), (PURCHASE_SOURCE, "user_purchases")):
        used = F.col("key").isNotNull() & (F.col("value").isNotNull() | F.lit(source == PROFILE_SOURCE))
        records = job.records(log, max_files_per_trigger).where(used)
        logs.append(records.select(F.lit(log).alias("log"), F.lit(source).alias("source"), *ENVELOPE.fieldNames()))
    both = distinct_stream(logs[0].unionByName(logs[1]), ["source", "partition"])
    run_changelog(job, both.withColumn("reason", F.lit(None).cast("string")), _later_purchases, SINKS)


def enriched(job: StreamJob) -> DataFrame:
    """The left and inner rows that an enrichment job has published."""
    left, inner = (read_changes(job.spark, job.folder(sink), ENRICHED) for sink in SINKS)
    return left.unionByName(inner)


def enrich_purchases_stream(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """sink, partition, offset, ts, key, value: the left and inner enriched purchases."""
    job = StreamJob(spark, "enrich_purchases_stream", source, output)
    run_enrich_purchases_stream(job)
    return enriched(job)


def user_table_job(job: StreamJob) -> StreamJob:
    """The job that keeps the live user table for ``job``, under the same root."""
    return replace(job, name="user_table", output=f"{job.root}/user_table")


def run_enrich_purchases_live(job: StreamJob, max_files_per_trigger: int | None = None) -> None:
    """Enrich each micro-batch of purchases against the user table as it stands then.

    The user table is kept by its own stream (the merge job of
    :mod:`tidemark.streaming.merge`, under ``<root>/user_table``), which
    upserts and deletes per micro-batch; each purchase batch reads the table's
    current rows, as a lookup against a table replicated from its own reader.  A purchase sees the table as of the trigger it arrives in.  In a
    long-running deployment the two streams run side by side; here the table
    is first brought up to date, then the purchases are enriched.
    """
    spark = job.spark
    users = user_table_job(job)
    run_user_profile_merge(users, max_files_per_trigger)
    table_folder = users.folder("users")
    purchases = job.records("user_purchases", max_files_per_trigger).where(
        F.col("key").isNotNull() & F.col("value").isNotNull()
    )
    purchases = distinct_stream(purchases)
    folder = job.folder("enriched")

    def enrich(batch: DataFrame, batch_id: int) -> None:
        table = current_users(batch.sparkSession, table_folder).withColumnRenamed("value", "profile")
        joined = batch.join(table, "key", "left")
        out = joined.select(
            F.explode(_sinks(F.col("profile"))).alias("sink"), "partition", "offset", "ts", "key",
            enriched_value(F.col("value"), F.col("profile")).alias("value"),
        )
        write_batch_once(out, folder, batch_id)

    job.run(
        purchases.writeStream.foreachBatch(enrich).option("checkpointLocation", job.checkpoint("enriched")),
    )


def enrich_purchases_live(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """sink, partition, offset, ts, key, value: purchases enriched from the live user table."""
    job = StreamJob(spark, "enrich_purchases_live", source, output)
    run_enrich_purchases_live(job)
    return read_batches(spark, job.folder("enriched"), ENRICHED).drop("batch_id")


# ---------------------------------------------------------------------- logs


def log_roundtrip(spark: SparkSession, source: str, log: str = "text_lines", output: str | None = None) -> DataFrame:
    """partition, offset, ts, key, value: a log appended to a folder once, then read back.

    The copy is a file sink with a commit log: a write retried after a failure
    is recognised by its batch id and adds nothing, and readers see only
    committed files.
    """
    job = StreamJob(spark, f"log_roundtrip_{log}", source, output)
    records = distinct_stream(job.records(log))
    job.run(file_sink(records, job, "log"))
    return read_sink(spark, job.folder("log"), ENVELOPE)


def run_log_archive_stream(job: StreamJob, max_files_per_trigger: int | None = None) -> None:
    """Append every record of all logs once to daily folders (``log=<name>/day=<date>``) of ``archive``.

    A repeat adds nothing, however much later it arrives.
    """
    stored = [job.records(log, max_files_per_trigger).select(F.lit(log).alias("log"), *ENVELOPE.fieldNames()) for log in LOGS]
    records = distinct_stream(reduce(DataFrame.unionByName, stored), ["log", "partition"])
    job.run(file_sink(records.withColumn("day", utc_day(F.col("ts"))), job, "archive", ["log", "day"]))


def log_archive_stream(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """log, day, partition, offset, ts, key, value: the archive of all five logs."""
    job = StreamJob(spark, "log_archive_stream", source, output)
    run_log_archive_stream(job)
    archive = T.StructType([T.StructField("log", T.StringType()), T.StructField("day", T.DateType()), *ENVELOPE.fields])
    return read_sink(spark, job.folder("archive"), archive).select(*archive.fieldNames())
