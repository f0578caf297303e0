"""Message topics read and written through Spark's Kafka connector.

A topic read this way has the same envelope as a Parquet log, so every query
and job accepts it.  The connector ships separately from Spark
(``spark-sql-kafka``); it must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic_stream(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """A topic as a stream of envelope rows, from its earliest offset on first start."""
    df = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .options(**options)
        .load()
    )
    return df.select(
        "partition",
        "offset",
        F.col("timestamp").alias("ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def write_topic_stream(df: DataFrame, servers: str, topic: str, key: Column, value: Column, checkpoint: str):
    """A stream writer that publishes ``key`` and ``value`` to a topic.

    The connector delivers at least once; consumers keeping the latest value
    per key (as changelog readers do) converge despite repeats.
    """
    return (
        df.select(key.alias("key"), value.alias("value"))
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
