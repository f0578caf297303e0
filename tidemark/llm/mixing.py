"""Mix sources to target weights with a low-discrepancy schedule.

Each source is shuffled and cut into blocks of equally many words.  The mix is
a row of slots, one block each.  A golden-ratio sequence gives each slot a
point between 0 and 1, and the sources' shares, laid end to end, turn the point
into a source.  Any stretch of the mix therefore holds the sources close to
their shares.  A source's n-th slot takes its n-th block; after its last block
it starts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.checkpoints import saved
from tidemark.llm.tables import WORD, read_table

SEED = 20_260_202
WEIGHTS = (3, 1, 2)
BLOCK_WORDS = 64
# Points of the golden-ratio sequence are multiples of 2**-31.
STEPS, GOLDEN = 1 << 31, 1_327_217_885
CELLS = 4096
CHUNK = 1 << 16


def _upto(by: list[str], order: Column, first: int = Window.unboundedPreceding, last: int = -1):
    return Window.partitionBy(*by).orderBy(order).rowsBetween(first, last)


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = 1.5, repeats: int = 2) -> DataFrame:
    """source, source_size, target: how many words the mix takes from each source.

    ``sizes`` has one row per source: source, source_size.  Sources in code
    point order, null last, take the weights in turn and share ``share`` times
    all words.  No target exceeds ``repeats`` times its source's size; what a
    full source leaves goes to the others by weight.
    """
    everything = Window.partitionBy(F.lit(0))
    rank = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last()))
    weighted = sizes.select(
        "source",
        "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank - 1) % len(weights) + 1).alias("weight"),
        (F.col("source_size") * float(repeats)).alias("most"),
    )
    # Sources fill up in the order of most / weight.  At each, the words and weights
    # still open give the level that the rest would reach.
    by_level = everything.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    wanted = F.sum("source_size").over(everything) * share
    levels = weighted.withColumn("level", (wanted - full) / open_weight)
    # The first source that isn't full sets the level; later ones would only lower it.
    reached = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything)
    return levels.withColumn("reached", reached).select(
        "source",
        "source_size",
        F.least(F.col("most"), F.coalesce(F.col("reached") * F.col("weight"), F.col("most"))).alias("target"),
    )


def schedule(spark: SparkSession, targets: DataFrame, block_words: int = BLOCK_WORDS, repeats: int = 2) -> DataFrame:
    """slot, source_key, block, turn: the block that each slot of the mix takes.

    A source's blocks are taken in order, in as many turns as it needs but at
    most ``repeats``; a slot beyond that stays out.
    """
    words = targets.agg(F.sum("target")).first()[0] or 0.0
    n_slots = int(-(-words // block_words))
    in_order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    ends = F.sum("target").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) / words if words else F.lit(0.0)
    spans = targets.select(
        source_key(F.col("source")).alias("source_key"),
        F.ceil(F.col("source_size") / block_words).alias("n_blocks"),
        (F.round(ends * STEPS)).cast("long").alias("end"),
        "source",
    )
    spans = spans.withColumn("start", F.coalesce(F.lag("end").over(in_order), F.lit(0))).where("end > start")
    width = STEPS // CELLS
    cells = spans.withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("start") / width), F.floor((F.col("end") - 1) / width)))
    )
    slots = spark.range(n_slots).select(
        F.col("id").alias("slot"), ((F.col("id") % STEPS) * GOLDEN % STEPS).alias("point")
    )
    dealt = (
        slots.withColumn("cell", F.floor(F.col("point") / width))
        .join(cells, "cell")
        .where("point >= start AND point < end")
        .select("slot", F.floor(F.col("slot") / CHUNK).alias("chunk"), "source_key", "n_blocks")
    )
    # Ranks are counted within chunks of slots, so that a large source fills no single task.
    earlier = (
        dealt.groupBy("source_key", "chunk")
        .count()
        .select("source_key", "chunk", F.coalesce(F.sum("count").over(_upto(["source_key"], F.col("chunk"))), F.lit(0)).alias("earlier"))
    )
    here = F.row_number().over(Window.partitionBy("source_key", "chunk").orderBy("slot")) - 1
    ranked = dealt.withColumn("here", here).join(earlier, ["source_key", "chunk"])
    rank = F.col("earlier") + F.col("here")
    return ranked.where(rank < F.col("n_blocks") * repeats).select(
        "slot", "source_key", (rank % F.col("n_blocks")).alias("block"), F.floor(rank / F.col("n_blocks")).alias("turn")
    )


def source_key(source: Column) -> Column:
    """A text that joins equal sources, null included."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def in_blocks(rows: DataFrame) -> DataFrame:
    """``rows`` (with source_key, size and a random ``draw``) with ``start``: the words of their source before them.

    Rows of a source lie in the order of ``draw``.  Sums over slices of that
    order come first, so that a large source fills no single task.
    """
    slices = F.shiftrightunsigned(F.col("draw"), 52)
    rows = rows.withColumn("slice", slices)
    before = (
        rows.groupBy("source_key", "slice")
        .agg(F.sum("size").alias("words"))
        .select("source_key", "slice", F.coalesce(F.sum("words").over(_upto(["source_key"], F.col("slice"))), F.lit(0)).alias("before"))
    )
    w = Window.partitionBy("source_key", "slice").orderBy("draw", *[c for c in rows.columns if c not in ("draw", "slice", "source_key")])
    inside = F.coalesce(F.sum("size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return rows.withColumn("inside", inside).join(before, ["source_key", "slice"]).withColumn("start", F.col("before") + F.col("inside"))


def mixed(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """doc_id, digest, size, source_size, target, taken: how many words of each row the mix takes.

    ``docs`` needs doc_id, text and source; other columns are not read.  A null
    text has no words.  Repeated rows count one by one.  ``taken`` counts a word
    once per turn.  The same documents give the same mix.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        "source",
        source_key(F.col("source")).alias("source_key"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64(text).alias("digest"),
    )
    rows = saved(rows.withColumn("draw", F.xxhash64(F.lit(SEED), F.col("doc_id"), F.col("digest"))))
    targets = saved(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"))))
    placed = in_blocks(rows)
    block_of = lambda word: F.floor(word / block_words)
    blocks = F.sequence(block_of(F.col("start")), block_of(F.col("start") + F.col("size") - 1))
    pieces = placed.where("size > 0").select("source_key", "start", "size", F.explode(blocks).alias("block"))
    lo, hi = F.greatest("start", F.col("block") * block_words), F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    turns = schedule(spark, targets, block_words).groupBy("source_key", "block").count()
    taken = (
        pieces.withColumn("words", hi - lo)
        .join(turns, ["source_key", "block"])
        .groupBy("source_key", "start")
        .agg(F.sum(F.col("words") * F.col("count")).alias("taken"))
        .withColumn("some", F.lit(True))
    )
    per_source = targets.select(source_key(F.col("source")).alias("source_key"), "source_size", "target")
    return (
        placed.withColumn("some", F.col("size") > 0)
        .join(taken, ["source_key", "start", "some"], "left")
        .join(per_source, "source_key")
        .select("doc_id", "digest", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )


def mix_documents(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them: not at all, once or twice.

    A document that the mix takes in part stays whole if that is at least half of it.
    """
    copies = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    turns = mixed(docs, block_words).groupBy("doc_id", "digest").agg(F.sum(copies).cast("int").alias("turns"))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("digest")
    ).dropDuplicates(["doc_id", "digest"])
    both = rows.alias("x").join(turns.alias("y"), F.expr("x.doc_id <=> y.doc_id AND x.digest = y.digest"))
    return both.select(F.explode(F.array_repeat("row", F.col("turns"))).alias("row")).select("row.*")


def document_mix(spark: SparkSession, source: str) -> DataFrame:
    """doc_id, size, source_size, target, taken: the words that the mix takes from every document."""
    return mixed(read_table(spark, source, "documents")).drop("digest")
