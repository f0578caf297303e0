"""Link documents whose sets of word shingles are nearly equal, and group them.

Of every set, the rarest shingles are kept: as many as a similar set can lack, and one
more.  Two similar sets therefore have one of them in common.  Shingles that no other
set has kept are dropped at once, so few are left to work with.  No link is lost.

Equal sets are one node from the start, however many documents have them.  Only
sets in different components need to be compared.  So all sets with a common shingle
are compared with some of them first, and only what is still apart with all.
As links join most of a group of near copies early, the comparisons that are left do not
grow with the square of its size.

Before two sets are compared, their sketches are: how many of a set's shingles fall into each
of a fixed number of cells.  If these numbers differ by more than similar sets may,
so do the sets.  This rules out most pairs by a few bytes each, and never a similar one.
Most pairs are not even formed: each shingle in just one of two sets changes one bit that tells
whether a cell holds an odd number, so sets with too many different bits never meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.checkpoints import saved
from tidemark.llm.components import components
from tidemark.llm.tables import read_table
from tidemark.llm.wordscan import NOT_SPACE, U64, grams, mix, slices, text_bytes, words_in

# Cells of a sketch, a byte each.
SKETCH = 128
# Numbers of 64 bits that tell which cells hold an odd number of a set's shingles.
ODD = 8
# Counters for how frequent shingles are.
BUCKETS = 1 << 18
# Places of texts sent to every task at most, of 24 bytes each.
MOST_BROADCAST = 1_000_000
# With how many of the sets that share a shingle the others are compared in each round; None: with all.
CENTRES = (16, None)


def most_different(size_a: int, size_b: int, percent: int) -> int:
    """How many shingles at most lie in just one of two sets with a similarity of ``percent`` or more."""
    return (size_a + size_b) * (100 - percent) // (100 + percent)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct ``k``-word shingles, text by text, and where each text's begin.

    A text with fewer words has all of them as its only shingle.
    """
    words = words_in(data, offsets, NOT_SPACE)
    n = np.diff(words.first)
    marks, texts = [], []
    for size in range(1, k + 1):
        of = words.text_of[: max(0, len(words.hashes) - size + 1)]
        begin = np.arange(len(of))
        here = (begin + size <= words.first[of + 1]) & ((n[of] == size) if size < k else True)
        marks.append(grams(words.hashes, size)[here] + U64(size))
        texts.append(of[here])
    mark, text = np.concatenate(marks), np.concatenate(texts)
    order = np.lexsort((mark, text))
    mark, text = mark[order], text[order]
    new = np.ones(len(mark), bool)
    new[1:] = (mark[1:] != mark[:-1]) | (text[1:] != text[:-1])
    return mark[new], np.searchsorted(text[new], np.arange(len(offsets)))


def _by_slice(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of batches, with the shingle sets of their texts end to end, their bounds, and a hash of each set."""
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        for begin, end in slices(offsets):
            own = offsets[begin : end + 1]
            marks, first = shingle_sets(data[own[0] : own[-1]], own - own[0], k)
            sums = np.append(np.zeros(1, U64), np.cumsum(mix(marks)))
            yield batch.slice(begin, end - begin), marks, first, mix(sums[first[1:]] - sums[first[:-1]]).view(np.int64)


def sketches(marks: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each set, how many of its shingles fall into each cell, 255 at most."""
    n = len(first) - 1
    cell = np.repeat(np.arange(n) * SKETCH, np.diff(first)) + (mix(marks) % U64(SKETCH)).astype(np.int64)
    return np.minimum(np.bincount(cell, minlength=n * SKETCH), 255).astype(np.uint8)


def odd_cells(marks: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each set, ``ODD`` numbers whose bits tell which cells hold an odd number of its shingles."""
    cell = mix(marks) >> U64(32)
    bit = U64(1) << (cell & U64(63))
    found = np.zeros((len(first) - 1, ODD), U64)
    for i in range(ODD):
        flips = np.zeros(len(marks) + 1, U64)
        np.bitwise_xor.accumulate(np.where((cell >> U64(6)) % U64(ODD) == i, bit, U64(0)), out=flips[1:])
        found[:, i] = flips[first[1:]] ^ flips[first[:-1]]
    return found.view(np.int64)


def _nodes(k: int):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, marks, first, nodes in _by_slice(batches, k):
            cells = pa.FixedSizeBinaryArray.from_buffers(pa.binary(SKETCH), len(nodes), [None, pa.py_buffer(sketches(marks, first))])
            odd = pa.ListArray.from_arrays(np.arange(0, len(nodes) * ODD + 1, ODD, np.int32), odd_cells(marks, first).ravel())
            sizes = {"n_shingles": pa.array(np.diff(first), pa.int64()), "node": pa.array(nodes), "sketch": cells.cast(pa.binary()), "odd": odd}
            yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "copy": part["copy"]} | sizes)

    return measure


def _frequencies(texts: DataFrame, k: int) -> np.ndarray:
    """About how many texts have a shingle, by the shingle's hash modulo ``BUCKETS``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for _, marks, _, _ in _by_slice(batches, k):
            total += np.bincount((marks % U64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(used), "count": pa.array(total[used])})

    counted = texts.select("text").mapInArrow(count, "bucket bigint, count bigint").groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[counted["bucket"].to_numpy()] = counted["count"].to_numpy()
    return counts


def _rarest(texts: DataFrame, k: int, percent: int) -> DataFrame:
    """shingle, node, size, rank: the rarest shingles of each set, as many as a similar set can lack and one more.

    How frequent shingles are is counted in a table of fixed size.  Its errors change which
    shingles are chosen, but not that similar sets share one.
    """
    shared = texts.sparkSession.sparkContext.broadcast(_frequencies(texts, k))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, marks, first, nodes in _by_slice(batches, k):
            size = np.diff(first)
            most = size + -size * percent // 100 + 1
            _, once = np.unique(nodes, return_index=True)  # copies in a row count once
            most[np.setdiff1d(np.arange(len(nodes)), once)] = 0
            of = np.repeat(np.arange(len(nodes)), size)
            order = np.lexsort((marks, shared.value[(marks % U64(BUCKETS)).astype(np.int64)], of))
            rank = np.arange(len(marks)) - first[of]
            kept = rank < most[of]
            of = of[kept]
            columns = [marks[order[kept]].view(np.int64), nodes[of], size[of].astype(np.int32), rank[kept].astype(np.int32)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["shingle", "node", "size", "rank"])

    return texts.select("text").mapInArrow(choose, "shingle bigint, node bigint, size int, rank int")


def _apart(rare: DataFrame, groups: DataFrame) -> DataFrame:
    """Those rows of ``rare`` whose shingle is also in a set of another component, with their own as ``group``."""
    grouped = rare.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    apart = grouped.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    return grouped.join(apart, "shingle", "left_semi")


def _meeting(rest: DataFrame, most: int | None, percent: int) -> DataFrame:
    """a, b: sets of different groups that share a shingle of ``rest``, unless their sizes or odd cells differ too much.

    Each set meets ``most`` of those that share a shingle, or all.  ``rest`` has shingle, node, size, rank, group and odd.
    """
    # Similar sets have at least this many shingles in common, so one of them is among the rest of each.
    common = F.ceil((F.col("x.size") + F.col("y.size")) * percent / (100 + percent))
    early = (F.col("x.rank") <= F.col("x.size") - common) & (F.col("y.rank") <= F.col("y.size") - common)
    flipped = sum((F.bit_count(F.col("x.odd")[i].bitwiseXOR(F.col("y.odd")[i])) for i in range(ODD)), F.lit(0))
    close = flipped <= F.col("x.size") + F.col("y.size") - 2 * common
    # Both sides of the join number the rows, so that they read the same shuffled rows.
    nth = F.row_number().over(Window.partitionBy("shingle").orderBy(F.xxhash64("node"), "node"))
    rest = rest.repartition("shingle").withColumn("nth", nth)
    centres = rest.where(F.col("nth") <= most) if most else rest
    return (
        centres.alias("x")
        .join(rest.alias("y"), "shingle")
        .where((F.col("x.nth") < F.col("y.nth")) & early & (F.col("x.group") != F.col("y.group")) & close)
        .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
        .distinct()
    )


def _may_be_similar(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sketches don't rule out that their sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, SKETCH) for c in ("of_a", "of_b"))
            apart = np.abs(one.astype(np.int16) - other).sum(axis=1)
            most = most_different(batch["size_a"].to_numpy(), batch["size_b"].to_numpy(), percent)
            yield batch.select(["a", "b"]).filter(pa.array(apart <= most))

    one = nodes.select(F.col("node").alias("a"), F.col("n_shingles").alias("size_a"), F.col("sketch").alias("of_a"))
    other = nodes.select(F.col("node").alias("b"), F.col("n_shingles").alias("size_b"), F.col("sketch").alias("of_b"))
    return pairs.join(one, "a").join(other, "b").mapInArrow(compare, "a bigint, b bigint")


def _texts_of(picks: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """node, text: a text for each node of ``picks``."""
    picks = saved(nodes.join(picks, "node").select("node", "doc_id", "copy"))
    if picks.count() <= MOST_BROADCAST:  # else all texts are shuffled to find these
        picks = F.broadcast(picks)
    same = F.expr("x.doc_id <=> y.doc_id AND x.copy = y.copy")
    return texts.alias("x").join(picks.alias("y"), same).select("node", "text").dropDuplicates(["node"])


def _similar(pairs: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar enough.  Texts take less room than their sets on the way."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(pa.chunked_array([batch["of_a"], batch["of_b"]]).combine_chunks())
            n = batch.num_rows
            for begin, end in slices(offsets[: n + 1] + offsets[n:]):
                marks, pair, total = [], [], np.zeros(end - begin, np.int64)
                for own in (offsets[begin : end + 1], offsets[n + begin : n + end + 1]):
                    found, first = shingle_sets(data[own[0] : own[-1]], own - own[0], k)
                    marks.append(found)
                    pair.append(np.repeat(np.arange(end - begin), np.diff(first)))
                    total += np.diff(first)
                mark, of = np.concatenate(marks), np.concatenate(pair)
                order = np.lexsort((mark, of))
                both = (mark[order][1:] == mark[order][:-1]) & (of[order][1:] == of[order][:-1])
                common = np.bincount(of[order][1:][both], minlength=end - begin)
                near = common * 100 >= (total - common) * percent
                yield batch.select(["a", "b"]).slice(begin, end - begin).filter(pa.array(near))

    one = texts.select(F.col("node").alias("a"), F.col("text").alias("of_a"))
    other = texts.select(F.col("node").alias("b"), F.col("text").alias("of_b"))
    return pairs.join(one, "a").join(other, "b").mapInArrow(compare, "a bigint, b bigint")


def similar_groups(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, copy, n_shingles, group, component_id: the group of similar documents that each row of ``docs`` is in.

    ``docs`` needs doc_id and text.  Texts are lower-cased (A-Z) and cut into
    words at spaces; a set holds the distinct ``k``-word shingles, or all words of a
    shorter text as one.  Documents link when their sets' Jaccard similarity is
    at least ``percent`` hundredths.  ``component_id`` is the smallest doc_id that
    links lead to.  A null text, or one without words, links with nothing.
    ``copy`` is a hash of the text, and ``group`` a number of the group, which tells groups
    apart where ids repeat.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("copy"), "text")
    found = saved(texts.mapInArrow(_nodes(k), "doc_id bigint, copy bigint, n_shingles bigint, node bigint, sketch binary, odd array<bigint>"))
    # Copies have the same size and sketch.
    nodes = found.where("n_shingles > 0").groupBy("node").agg(F.min(F.struct("doc_id", "copy", "n_shingles", "sketch", "odd")).alias("pick"))
    nodes = nodes.select("node", "pick.*")
    by_shingle = Window.partitionBy("shingle")
    rare = _rarest(texts, k, percent).withColumns({"low": F.min("node").over(by_shingle), "high": F.max("node").over(by_shingle)})
    rare = saved(rare.where("low != high").drop("low", "high").distinct())
    nodes = saved(nodes.join(rare.select("node").distinct(), "node"))
    links = tried = docs.sparkSession.createDataFrame([], "a bigint, b bigint")
    groups = None
    picked = docs.sparkSession.createDataFrame([], "node bigint, text string")
    for most in CENTRES:
        rest = _apart(rare, groups) if groups is not None else rare.withColumn("group", F.col("node"))
        pairs = _meeting(rest.join(nodes.select("node", "odd"), "node"), most, percent)
        pairs = saved(pairs.join(tried, ["a", "b"], "left_anti"))
        tried = tried.union(pairs)
        near = saved(_may_be_similar(pairs, nodes, percent))
        picks = near.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(picked, "node", "left_anti")
        picked = picked.union(saved(_texts_of(picks, nodes, texts)))
        links = links.union(saved(_similar(near, picked, k, percent)))
        groups = components(links)
    grouped = found.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    smallest = grouped.where("component IS NOT NULL OR n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    found = grouped.join(smallest, "group", "left")
    return found.select("doc_id", "copy", "n_shingles", "group", component.alias("component_id"))


def document_groups(spark: SparkSession, source: str) -> DataFrame:
    """doc_id, n_shingles, component_id: documents linked by 90% of their three-word shingles."""
    return similar_groups(read_table(spark, source, "documents"), k=3, percent=90).select("doc_id", "n_shingles", "component_id")


def one_of_each(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with the smallest doc_id of each group of similar documents.

    See :func:`similar_groups` for what is similar.  Rows with the same id and text count as
    one document.  Documents without words all stay.
    """
    groups = similar_groups(docs, k, percent)
    first = groups.where("n_shingles > 0").groupBy("group").agg(F.min(F.struct("doc_id", "copy")).alias("first")).select("first.*")
    first = first.union(groups.where("n_shingles = 0").select("doc_id", "copy").distinct())
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", F.xxhash64("text").alias("copy"))
    kept = rows.alias("x").join(first.alias("y"), F.expr("x.doc_id <=> y.doc_id AND x.copy = y.copy"), "left_semi")
    return kept.dropDuplicates(["doc_id", "copy"]).select("row.*")
