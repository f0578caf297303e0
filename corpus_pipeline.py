"""Turn raw documents into shuffled shards of training text.

Documents pass the stages in order.  Each stage works on what the one before
kept, and its result is written before the next one starts, so a lost executor
or a failed stage never costs the work before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.checkpoints import shared_root
from tidemark.llm.decontaminate import contaminated, find_passages
from tidemark.llm.mixing import mix_documents
from tidemark.llm.ngram_jaccard import one_of_each
from tidemark.llm.quality_rules import measured
from tidemark.llm.sharding import shuffled_shards
from tidemark.llm.tables import read_table

SHARDS = 24


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return measured(docs, docs.columns).where("kept").select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a considerable share of benchmark passages."""
    found = find_passages(docs, read_table(spark, sf_dir, "benchmark"), docs.columns)
    return found.where(~contaminated()).select("row.*")


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_documents(docs)


def sharded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """shard, slot and the document: all documents in random order in shards.

    A document's own columns of these names go on as own_shard and own_slot.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 8
    own = [F.col(f"row.`{c}`").alias(f"own_{c}" if c in ("shard", "slot") else c) for c in docs.columns]
    return shuffled_shards(docs, "doc_id", size, SHARDS).select("shard", "slot", *own)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark passages", uncontaminated_documents),
    ("source mix", mixed_documents),
    ("shards", sharded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pass the documents of ``sf_dir`` through all stages, and return the shards."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
