"""Shuffle a corpus into shards with a two-pass external shuffle.

The first pass scatters records into buckets by seeded hashes.  A bucket is
sized to fit in a task's memory, however large the corpus is.  The second pass
applies a Fisher-Yates shuffle to each bucket on its own.  Buckets of a shard
follow one another, so a record's slot is its place in its bucket plus the
sizes of the buckets before it.

A record's key alone decides its shard, by the highest of one seeded hash per
shard.  With one more shard, a record therefore stays where it is or moves to
the new shard.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.checkpoints import shared_root
from tidemark.llm.tables import read_table

SEED = 20_260_201
BUCKET_BYTES = 16 << 20


def shard_of(key: Column, n_shards: int, seed: int = SEED) -> Column:
    """The shard, from 0, with the highest hash of (key, shard); ties go to the higher shard."""
    bids = [F.struct(F.xxhash64(key, F.lit(i), F.lit(seed)).alias("bid"), F.lit(i).alias("shard")) for i in range(n_shards)]
    return F.array_max(F.array(*bids))["shard"]


def shuffled_shards(
    rows: DataFrame, key: str, size: Column, n_shards: int, bucket_bytes: int = BUCKET_BYTES, seed: int = SEED
) -> DataFrame:
    """row struct, shard int, slot long: every row of ``rows`` in a random slot of its key's shard.

    ``size`` gives a record's bytes and sets the number of buckets.  Rows with
    a null key share a shard.  Equal rows are all kept.  Slots of a shard run
    from 0 without gaps.  The same rows and seed give the same slots, whatever
    the input's order.  An empty input gives an empty result.
    """
    total = rows.agg(F.sum(size)).first()[0] or 0
    per_shard = max(1, -(-total // (bucket_bytes * n_shards)))
    placed = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
        shard_of(F.col(f"`{key}`"), n_shards, seed).alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in rows.columns]), F.lit(per_shard)).alias("bucket"),
    )
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "bucket")
        .count()
        .select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_slot"))
    )
    # A fixed number of partitions and a sorted input make the seeded shuffle repeatable.
    buckets = (
        placed.repartition(n_shards * per_shard, "shard", "bucket")
        .groupBy("shard", "bucket")
        .agg(F.sort_array(F.collect_list("row")).alias("rows"))
        .sortWithinPartitions("shard", "bucket")
        .select("shard", "bucket", F.shuffle("rows", seed).alias("rows"))
    )
    return (
        buckets.join(starts, ["shard", "bucket"])
        .select("shard", "first_slot", F.posexplode("rows").alias("place", "row"))
        .select("row", "shard", (F.col("first_slot") + F.col("place")).alias("slot"))
    )


def write_shards(shards: DataFrame, path: str) -> None:
    """Write each shard to its own folder ``shard=<n>`` under ``path``, which must not exist yet."""
    shards.select("shard", "slot", "row.*").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, source: str, n_shards: int = 24, output: str | None = None) -> DataFrame:
    """Write all documents in random order to ``n_shards`` shards, and say where each one is.

    The shards hold whole documents and go to the new folder ``output``, by default one under the
    shared checkpoint folder.  Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, law
    ('key': the document's id decides its shard), shard, slot and grown_shard (the shard if there were
    one more), read from the written shards.  A null text has size 8 and the checksum of an empty text.
    """
    folder = output or f"{shared_root(spark)}/shards-{uuid.uuid4()}"
    docs = read_table(spark, source, "documents")
    # Columns named like the shards' own would clash with these in the files.
    docs = docs.withColumnsRenamed({c: f"own_{c}" for c in docs.columns if c in ("shard", "slot")})
    size = (F.octet_length(F.coalesce("text", F.lit(""))) + 8).cast("long")
    shards = shuffled_shards(docs, "doc_id", size, n_shards)
    write_shards(shards, folder)
    written = spark.read.schema(shards.select("slot", "row.*", "shard").schema).parquet(folder)
    return written.select(
        "doc_id",
        size.alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("doc_id"), n_shards + 1).alias("grown_shard"),
    )
