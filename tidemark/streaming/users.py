"""Streaming jobs over the user table and purchases that keep running, on Spark's stateful operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.profiles import email_domain
from tidemark.operators.asof_stream import with_record_in_force
from tidemark.operators.regroup import current_counts
from tidemark.plans.enrichment import enriched_value
from tidemark.sources.logs import ENVELOPE
from tidemark.streaming.jobs import StreamJob, batch_sink, path_exists, read_batches, write_batch_once
from tidemark.streaming.streams import ENRICHED, last_per_key

USER_COUNTS = T.StructType([T.StructField("grp", T.StringType()), T.StructField("users", T.LongType())])
# The log time of the record that ends both logs, and a delay that only this record outlasts.
END = "9999-01-01T00:00:00Z"
UNTIL_THE_END = "36500 days"


def run_user_groups_stream(
    job: StreamJob, max_files_per_trigger: int | None = None, group_of: Callable[[Column], Column] = email_domain
) -> None:
    """Number of current users in each group, as a changelog of updated counts per trigger.

    ``group_of`` maps a profile's text to its group.  Profile records may arrive in any order.
    """
    records = job.records("user_profiles", max_files_per_trigger).where(F.col("key").isNotNull())
    records = records.withColumn("grp", F.when(F.col("value").isNotNull(), group_of(F.col("value"))))
    job.run(batch_sink(current_counts(records, "users"), job, "changelog"))


def users_by_email_domain_stream(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """domain, users: run the streaming user count by email domain and read back its latest counts."""
    job = StreamJob(spark, "users_by_email_domain_stream", source, output)
    run_user_groups_stream(job)
    published = read_batches(spark, job.folder("changelog"), USER_COUNTS)
    return last_per_key(published, "grp", "users").withColumnRenamed("grp", "domain")


def run_enrich_purchases_event_time_stream(
    job: StreamJob, max_files_per_trigger: int | None = None, disorder: str | None = None
) -> None:
    """Enrich each purchase with the profile at its log time, once both logs have passed it.

    ``disorder`` says how far apart in log time the files of one log may arrive, such as ``1 hour``.
    Without it, purchases are published when the logs end.  A run that has caught up with ``complete`` logs
    ends them; records that arrive after that are ignored.  Rows go to the folders ``left`` and ``inner``.
    """
    spark, marks = job.spark, job.folder("_end")
    # It has a key and a value, as filters on these apply before the watermark.
    mark = lambda: spark.createDataFrame([(0, 0, None, "", "")], ENVELOPE).withColumn("ts", F.lit(END).cast("timestamp"))
    if not path_exists(spark, marks):
        mark().where("false").write.parquet(marks)

    def log(name: str) -> DataFrame:
        ends = spark.readStream.schema(ENVELOPE).parquet(marks)
        records = job.records(name, max_files_per_trigger).select(*ENVELOPE.fieldNames()).unionByName(ends)
        # The ending record has to get as far as the watermark, and no further.
        return records.withWatermark("ts", disorder or UNTIL_THE_END).where(F.col("ts") < F.lit(END).cast("timestamp"))

    profiles = log("user_profiles").where(F.col("key").isNotNull())
    purchases = log("user_purchases").where(F.col("key").isNotNull() & F.col("value").isNotNull())
    found = with_record_in_force(profiles, purchases)
    value = enriched_value(F.col("value"), F.col("profile")).alias("value")
    found = found.select("partition", "offset", "ts", "key", value, F.col("profile").isNotNull().alias("matched"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read once for both folders
        write_batch_once(batch.drop("matched"), job.folder("left"), batch_id)
        write_batch_once(batch.where("matched").drop("matched"), job.folder("inner"), batch_id)
        batch.unpersist()

    run = lambda: job.run(found.writeStream.foreachBatch(write).option("checkpointLocation", job.checkpoint("enriched")))
    if run() and job.ends and job.complete:
        mark().write.mode("append").parquet(marks)
        run()


def enrich_purchases_event_time_stream(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """sink, partition, offset, ts, key, value: purchases with the profile in force at their log time."""
    job = StreamJob(spark, "enrich_purchases_event_time_stream", source, output)
    run_enrich_purchases_event_time_stream(job)
    return enriched_by_event_time(job)


def enriched_by_event_time(job: StreamJob) -> DataFrame:
    """The left and inner rows that the job has published."""
    left, inner = (read_batches(job.spark, job.folder(s), ENVELOPE).withColumn("sink", F.lit(s)) for s in ("left", "inner"))
    return left.unionByName(inner).select(*ENRICHED.fieldNames())
