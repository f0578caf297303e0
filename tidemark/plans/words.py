"""Word counts over the ``text_lines`` log.

Every line is lower-cased and split at single spaces (see
:mod:`tidemark.functions.text`); the jobs count the words as a final table, as a
per-occurrence changelog, per hour, or as estimates.  A stored repeat of a
record counts once; a null line is quarantined and yields no words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import line_words, lower_text
from tidemark.functions.time import utc_day, utc_hour
from tidemark.operators.running import SLICE, Measure, running, time_slice
from tidemark.sources.logs import distinct_records, may_repeat, read_log

LOG = "text_lines"
NULL_LINE = "null_value"
# How many words a line is taken to have when time slices are sized.
WORDS_PER_LINE = 16


def lines(spark: SparkSession, source: str) -> DataFrame:
    """Distinct records of the text log."""
    return distinct_records(read_log(spark, source, LOG))


def line_rejects(spark: SparkSession, source: str) -> DataFrame:
    """Null lines, quarantined with a reason."""
    empty = read_log(spark, source, LOG).where(F.col("value").isNull())
    return distinct_records(empty).select("partition", "offset", "ts", "key", "value", F.lit(NULL_LINE).alias("reason"))


def occurrences(df: DataFrame, *more: str) -> DataFrame:
    """One row per word of each non-null line: partition, offset, ts, the columns ``more``, pos, word."""
    return df.where(F.col("value").isNotNull()).select(
        "partition", "offset", "ts", *more, F.posexplode(line_words(F.col("value"))).alias("pos", "word")
    )


def count_words(df: DataFrame) -> DataFrame:
    """Total occurrences per word of already distinct lines."""
    return (
        df.where(F.col("value").isNotNull())
        .select(F.explode(line_words(F.col("value"))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def word_count(spark: SparkSession, source: str) -> DataFrame:
    """word, count: occurrences of every word over all lines.

    Repeated records are found from their ids alone.  Only lines that may be stored
    twice are shuffled, to keep one of each (see :func:`may_repeat`).
    """
    stored = read_log(spark, source, LOG)
    marked = may_repeat(stored)
    once = count_words(marked.where("NOT may_repeat"))
    twice = count_words(distinct_records(marked.where("may_repeat")))
    return once.unionByName(twice).groupBy("word").agg(F.sum("count").alias("count"))


def line_words_table(spark: SparkSession, source: str) -> DataFrame:
    """partition, offset, ts, pos, word: one row per word of each line."""
    return occurrences(lines(spark, source))


def lowercase_lines(spark: SparkSession, source: str) -> DataFrame:
    """partition, offset, ts, key, value: each non-null line lower-cased."""
    return (
        lines(spark, source)
        .where(F.col("value").isNotNull())
        .select("partition", "offset", "ts", "key", lower_text(F.col("value")).alias("value"))
    )


def top_words(spark: SparkSession, source: str, k: int = 100) -> DataFrame:
    """rank, word, count: the ``k`` most frequent words, ties by word.

    ``orderBy().limit()`` plans as a distributed top-k: each task keeps its own
    best ``k`` and only those reach the final merge.
    """
    best = word_count(spark, source).orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return best.select(rank.cast("int").alias("rank"), "word", "count")


def approx_distinct_words(spark: SparkSession, source: str, rsd: float = 0.005) -> DataFrame:
    """distinct_words: HyperLogLog++ estimate of the number of distinct words.

    With ``rsd=0.005`` the estimate is within 3% with overwhelming probability;
    the sketch is merged map-side, so only sketches cross the network.  A
    repeated line cannot change the set of words, so repeats are not removed.
    """
    words = occurrences(read_log(spark, source, LOG))
    return words.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def approx_heavy_words(spark: SparkSession, source: str, share: float = 0.005) -> DataFrame:
    """word, count: words holding at least ``share`` of all occurrences.

    Counts come from a partially aggregated group-by, so they are exact (well
    within the 1% allowed); the total is a scalar subquery over the same
    counts, so no row of the word table passes through one task.
    """
    counts = word_count(spark, source)
    total = counts.agg(F.sum("count")).scalar()
    return counts.where(F.col("count") >= F.lit(share) * total).select(
        "word", F.col("count").cast("double").alias("count")
    )


def word_count_changelog(spark: SparkSession, source: str, rows_per_slice: int = 1_000_000) -> DataFrame:
    """partition, offset, ts, pos, word, count: running total after each occurrence.

    Occurrences follow the log order of their lines, then their position.  The
    running count is computed per (word, time slice) and offset by the totals
    of the word's earlier slices, so a very common word is spread over many
    tasks.
    """
    lines = read_log(spark, source, LOG)
    add_slice = time_slice(lines, rows_per_slice=rows_per_slice, rows_per_record=WORDS_PER_LINE)
    result = running(
        occurrences(add_slice(lines, SLICE), SLICE),  # looked up once a line, not once a word
        keys=["word"],
        order=["ts", "partition", "offset", "pos"],
        measures=[Measure("count", "count")],
        slices=F.col(SLICE),
        distinct_on=["partition", "offset", "pos"],
        rows=occurrences(lines).count(),
    )
    return result.select("partition", "offset", "ts", "pos", "word", "count")


def word_count_hourly_updates(spark: SparkSession, source: str) -> DataFrame:
    """hour, word, count: at the end of each UTC hour, totals of the words seen in it.

    Occurrences are first counted per (word, hour), then accumulated over hours;
    a word's window holds at most one row per hour of the log, whatever its
    frequency.
    """
    occ = occurrences(lines(spark, source)).withColumn("hour", utc_hour(F.col("ts")))
    per_hour = occ.groupBy("word", "hour").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("word").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_hour.select("hour", "word", F.sum("n").over(w).cast("bigint").alias("count"))


def trending_words(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """day, rank, word, count, previous: the words whose use rose most against the day before, for each UTC day.

    Ties go by word.  Each task keeps only its own best ``k`` words of a day.
    """
    used = occurrences(lines(spark, source)).groupBy(utc_day(F.col("ts")).alias("day"), "word").agg(F.count(F.lit(1)).alias("count"))
    before = used.select(F.date_add("day", 1).alias("day"), "word", F.col("count").alias("previous"))
    both = used.join(before, ["day", "word"], "left").fillna(0, ["previous"]).where("count > previous")
    rank = F.row_number().over(Window.partitionBy("day").orderBy((F.col("previous") - F.col("count")), "word"))
    return both.withColumn("rank", rank).where(F.col("rank") <= k).select("day", "rank", "word", "count", "previous")


def encode_long_be(col) -> F.Column:
    """A bigint as 8 bytes, big-endian two's complement."""
    return F.unhex(F.lpad(F.hex(col), 16, "0"))


def word_count_binary(spark: SparkSession, source: str) -> DataFrame:
    """key, value: word totals as a keyed log of UTF-8 words and 8-byte counts."""
    return word_count(spark, source).select(
        F.encode("word", "UTF-8").alias("key"), encode_long_be(F.col("count")).alias("value")
    )
