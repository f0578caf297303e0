"""Remove long passages that occur more than once in a corpus, in whole or in part of a document.

A sparse suffix array finds them.  Of every window of the shortest passage to
remove, the 32 bytes with the smallest hash become an anchor, so two equal passages
have an anchor at the same place.  Anchors without an equal half-passage beside them
are dropped early.  Spark sorts the suffixes that start at the others.  Common
prefixes of neighbours then give the tree of intervals with a common prefix, by one
scan with a stack.  In each interval, suffixes are compared by what stands to their
left as well: those that agree on enough bytes on both sides are occurrences of one
repeat.  All occurrences are found, not only neighbours in the array.  Suffixes with the
same bytes on both sides are compared with others only once, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.checkpoints import saved
from tidemark.llm.tables import read_table
from tidemark.llm.wordscan import BYTE_VALUE, STEP, U64, mix, powers, slices, text_bytes

SHORTEST = 400
ANCHOR = 32
# Suffixes that are scanned together, at least.
TOGETHER = 8_192
# Contexts are stored with each byte one higher, which leaves 0 for the places beyond a text's ends.
RAISED = bytes((i + 1) % 256 for i in range(256))


def _extreme(values: np.ndarray, width: int, pick: np.ufunc, worst: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` values in a row, in constant time for each."""
    n = len(values)
    rows = np.full(-(-n // width) * width, worst, U64)
    rows[:n] = values
    rows = rows.reshape(-1, width)
    from_start = pick.accumulate(rows, axis=1).ravel()
    to_end = pick.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(to_end[: n - width + 1], from_start[width - 1 : n])


def anchors(data: np.ndarray, offsets: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, place in it, and hashes of the half-passages after and before each anchor; 0 where the text has none."""
    n, window, half = len(data), shortest - ANCHOR + 1, shortest // 2
    if n < shortest:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, U64),) * 2
    sums = np.zeros(n + 1, U64)
    np.cumsum(BYTE_VALUE[data] * powers(STEP, n), out=sums[1:])
    back = powers(pow(STEP, -1, 1 << 64), n)
    part = lambda begin, end: mix((sums[end] - sums[begin]) * back[begin])
    at = np.arange(n - ANCHOR + 1)
    # The place makes values unique: of equal hashes, the first in a window counts.
    marks = part(at, at + ANCHOR) >> U64(28) << U64(28) | at.astype(U64)
    lows = _extreme(marks, window, np.minimum, 2**64 - 1)
    around = np.concatenate([np.zeros(window - 1, U64), lows, np.zeros(window - 1, U64)])
    at = np.flatnonzero(_extreme(around, window, np.maximum, 0) == marks)
    text = np.searchsorted(offsets, at, "right") - 1
    begin, end = offsets[text], offsets[text + 1]
    good = (end - begin >= shortest) & (at + ANCHOR <= end)
    text, at, begin, end = text[good], at[good], begin[good], end[good]
    after = np.where(at + half <= end, part(at, np.minimum(at + half, n)) | U64(1), U64(0))
    before = np.where(at - half >= begin, part(np.maximum(at - half, 0), at) >> U64(1) << U64(1), U64(0))
    return text, at - begin, after, before


def _anchored(shortest: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            for begin, end in slices(offsets):
                own = offsets[begin : end + 1]
                text, place, *halves = anchors(data[own[0] : own[-1]], own - own[0], shortest)
                for half in halves:
                    there = half != 0
                    owner = pa.array(text[there] + begin)
                    yield pa.RecordBatch.from_pydict(
                        {
                            "doc_id": batch["doc_id"].take(owner),
                            "copy": batch["copy"].take(owner),
                            "place": pa.array(place[there].astype(np.int32)),
                            "half": pa.array(half[there].view(np.int64)),
                        }
                    )

    return find


def _suffixes(shortest: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = shortest - ANCHOR
        for batch in batches:
            for i, places in enumerate(batch["places"]):
                text = batch["text"][i].as_buffer().to_pybytes().translate(RAISED)
                at = places.values.to_pylist()
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array([batch["doc_id"][i].as_py()] * len(at), pa.int64()),
                        "copy": pa.array([batch["copy"][i].as_py()] * len(at), pa.int64()),
                        "place": places.values,
                        "suffix": pa.array([text[p : p + shortest].ljust(shortest, b"\0") for p in at], pa.binary()),
                        "before": pa.array([text[max(0, p - left) : p][::-1].ljust(left, b"\0") for p in at], pa.binary()),
                    }
                )

    return cut


def _common(a: np.ndarray, b: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many bytes rows ``one`` of ``a`` and ``other`` of ``b`` have in common at their start, up to the end of a text."""
    found = np.zeros(len(one), np.int64)
    for i in range(0, len(one), TOGETHER):  # a large group is never copied whole
        x, y = a[one[i : i + TOGETHER]], b[other[i : i + TOGETHER]]
        differ = (x != y) | (x == 0)
        first = differ.argmax(axis=1)
        found[i : i + TOGETHER] = np.where(differ[np.arange(len(x)), first], first, a.shape[1])
    return found


def intervals(common: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Intervals (first, end, length) of sorted suffixes with a common prefix of ``least`` bytes or more.

    ``common[i]`` is the length that suffixes i and i + 1 share.  An interval is
    listed once, with the full length that all its suffixes share.
    """
    found, stack = [], []
    for i, length in enumerate([*common.tolist(), 0]):
        first = i
        while stack and stack[-1][1] > length:
            first, shared = stack.pop()
            found.append((first, i + 1, shared))
        if length >= least and (not stack or stack[-1][1] < length):
            stack.append((first, length))
    return found


def occurrences(suffix: np.ndarray, before: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """How far repeats reach to the left and right of each suffix; 0 to the right where there is none.

    Rows of ``suffix`` are sorted; ``before`` holds what precedes them, backwards.
    """
    left, right = np.zeros(len(suffix), np.int64), np.zeros(len(suffix), np.int64)

    def reach(one: np.ndarray, other: np.ndarray, length: np.ndarray | int) -> None:
        shared = _common(before, before, one, other)
        enough = shared + length >= shortest
        length = np.broadcast_to(length, shared.shape)
        for side in (one[enough], other[enough]):
            np.maximum.at(left, side, shared[enough])
            np.maximum.at(right, side, length[enough])

    at = np.arange(len(suffix) - 1)
    found = np.array(intervals(_common(suffix, suffix, at, at + 1), ANCHOR), np.int64).reshape(-1, 3)
    pairs = found[:, 1] - found[:, 0] == 2
    reach(found[pairs, 0], found[pairs, 0] + 1, found[pairs, 2])
    by_left = np.argsort(np.ascontiguousarray(before).view(f"S{before.shape[1]}").ravel(), kind="stable")
    rank = np.empty(len(by_left), np.int64)
    rank[by_left] = np.arange(len(by_left))
    for first, end, length in found[~pairs].tolist():
        # Sorted by what precedes them, suffixes share most with their neighbours.
        own = first + np.argsort(rank[first:end])
        reach(own[:-1], own[1:], length)
    return left, right


def _rows(column: pa.Array) -> np.ndarray:
    """Binary values of equal length as the rows of a matrix, without copying them."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].reshape(len(column), -1)


def _spans(batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray, hit: np.ndarray) -> pa.RecordBatch:
    place = batch["place"].to_numpy()
    columns = {c: batch[c].filter(pa.array(hit)) for c in ("doc_id", "copy")}
    return pa.RecordBatch.from_pydict(columns | {"start": pa.array((place - left)[hit]), "end": pa.array((place + right)[hit])})


def _repeats(shortest: int):
    def once(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        """Spans of suffixes with the same surroundings as the one before or after, and ``batch`` with one of each such run."""
        suffix, before, at = _rows(batch["suffix"]), _rows(batch["before"]), np.arange(batch.num_rows)
        same = np.zeros(len(at) + 1, bool)
        same[1:-1] = (suffix[1:] == suffix[:-1]).all(axis=1) & (before[1:] == before[:-1]).all(axis=1)
        left, right = _common(before, before, at, at), _common(suffix, suffix, at, at)
        return _spans(batch, left, right, (same[1:] | same[:-1]) & (left + right >= shortest)), batch.filter(pa.array(~same[:-1]))

    def together(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        suffix, before = (np.concatenate([_rows(x[c]) for x in held]) for c in ("suffix", "before"))
        left, right = occurrences(suffix, before, shortest)
        places = pa.Table.from_batches([x.select(["doc_id", "copy", "place"]) for x in held]).combine_chunks().to_batches()[0]
        return _spans(places, left, right, right > 0)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            found, batch = once(batch)
            yield found
            starts = _rows(batch["suffix"])[:, :ANCHOR]
            # Suffixes that start like the last one may go on in the next batch.
            other = np.flatnonzero((starts != starts[-1]).any(axis=1))
            cut = int(other[-1]) + 1 if len(other) else 0
            ended = cut or (held and (_rows(held[-1]["suffix"])[-1, :ANCHOR] != starts[0]).any())
            if ended and sum(map(len, held)) + cut >= TOGETHER:
                yield together([*held, batch.slice(0, cut)] if cut else held)
                held = []
                batch = batch.slice(cut)
            held.append(batch)
        if held:
            yield together(held)

    return scan


SAME = "x.doc_id <=> y.doc_id AND x.copy = y.copy"


def repeated_spans(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """doc_id, copy, start, end: spans of bytes that repeat, ``shortest`` or more long; they may overlap.

    ``docs`` needs doc_id, text and copy, a hash of the text.  A span counts if
    its bytes also start anywhere else, in another document or in the same one.
    """
    halves = docs.select("doc_id", "copy", "text").mapInArrow(_anchored(shortest), "doc_id bigint, copy bigint, place int, half bigint")
    twice = F.count(F.lit(1)).over(Window.partitionBy("half")) > 1
    live = halves.withColumn("twice", twice).where("twice").groupBy("doc_id", "copy").agg(F.collect_set("place").alias("places"))
    texts = docs.select("doc_id", "copy", "text").alias("x").join(saved(live).alias("y"), F.expr(SAME))
    suffixes = texts.select("x.doc_id", "x.copy", "text", "places").mapInArrow(
        _suffixes(shortest), "doc_id bigint, copy bigint, place int, suffix binary, before binary"
    )
    ordered = suffixes.repartition(F.substring("suffix", 1, ANCHOR)).sortWithinPartitions("suffix", "before")
    return ordered.mapInArrow(_repeats(shortest), "doc_id bigint, copy bigint, start bigint, end bigint")


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch["text"], batch["spans"].to_pylist(), strict=True):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            kept, runs, at = [], 0, 0
            for span in sorted(spans or [], key=lambda s: s["start"]):
                if span["start"] > at or not runs:
                    runs += 1
                    kept.append(data[at : span["start"]])
                at = max(at, span["end"])
            rest = b"".join([*kept, data[at:]])
            rows.append((len(data), len(data) - len(rest), runs, rest))
        size, removed, runs, kept = zip(*rows, strict=True) if rows else ((),) * 4
        columns = {"doc_id": batch["doc_id"], "n_bytes": pa.array(size, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
        columns |= {"n_spans": pa.array(runs, pa.int64()), "kept": pa.array(kept, pa.binary())}
        yield pa.RecordBatch.from_pydict(columns)


def without_repeats(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept: each text without the bytes that lie in a repeat.

    ``docs`` needs doc_id and text.  All occurrences go, the first one too.  ``kept``
    joins the bytes that are left, and ``n_spans`` counts the runs removed.  A null text
    is empty.  Rows with equal ids and texts repeat each other.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("copy"), "text")
    spans = repeated_spans(docs, shortest).groupBy("doc_id", "copy").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    joined = docs.alias("x").join(spans.alias("y"), F.expr(SAME), "left").select("x.doc_id", "text", "spans")
    return joined.mapInArrow(_kept, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def document_repeats(spark: SparkSession, source: str) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256: every document without text that repeats over 400 bytes."""
    kept = without_repeats(read_table(spark, source, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
