"""Find benchmark passages in documents by winnowing.

Of every window of neighbouring word k-grams, the one with the smallest hash
becomes a fingerprint.  Two texts that share a span as long as a window share
the fingerprint in it, so joining fingerprints misses no such span.  Each hit is
then extended word by word to the whole span that the texts share.

Benchmarks are small beside a corpus.  They go to the tasks in blocks of bounded
size, one pass over the documents for each block, so that neither a large
benchmark nor a common passage gathers rows in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table
from tidemark.llm.wordscan import ALPHANUMERIC, Words, grams, slices, text_bytes, words_in

SPAN = 13
GRAM = 5
BLOCK_BYTES = 16 << 20
FOUND = "n_words bigint, hits array<struct<start: bigint, end: bigint>>, items array<string>"
HITS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def winnow(hashes: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the fingerprints that any ``span`` shared words have in common."""
    k = min(GRAM, span)
    all_grams, width = grams(hashes, k), span - k + 1
    if len(all_grams) < width:
        return np.zeros(0, np.int64), all_grams[:0]
    windows = np.lib.stride_tricks.sliding_window_view(all_grams, width)
    at = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    return at, all_grams[at]


class Passages:
    """Fingerprints of a block of benchmark items, by the length of span to find."""

    def __init__(self, ids: list, texts: pa.Array, span: int):
        data, offsets = text_bytes(texts)
        self.words = words_in(data, offsets, ALPHANUMERIC)
        self.ids, self.item_of = ids, self.words.text_of
        length = np.diff(self.words.first)
        self.by_span = {}
        # An item shorter than the span has to be found whole.
        for wanted in sorted(set(np.minimum(length[length > 0], span).tolist())):
            found = []
            for item in np.flatnonzero(np.minimum(length, span) == wanted):
                first = self.words.first[item]
                at, marks = winnow(self.words.hashes[first : self.words.first[item + 1]], wanted)
                found.append((at + first, marks))
            at, marks = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.argsort(marks, kind="stable")
            self.by_span[wanted] = at[order], marks[order]

    def shared(self, doc: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Spans of ``doc`` that an item has too: first word, word after the last, item."""
        spans = [np.zeros((3, 0), np.int64)]
        text_of = doc.text_of
        for wanted, (item_at, marks) in self.by_span.items():
            at, own = winnow(doc.hashes, wanted)
            lo, hi = np.searchsorted(marks, own, "left"), np.searchsorted(marks, own, "right")
            n = hi - lo
            p = np.repeat(at, n)
            q = item_at[np.repeat(lo - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())] if n.sum() else p
            text, item = text_of[p], self.item_of[q]
            left = self._reach(doc, p, q, doc.first[text], self.words.first[item], -1)
            right = self._reach(doc, p, q, doc.first[text + 1] - 1, self.words.first[item + 1] - 1, 1)
            long = left + right - 1 >= wanted
            spans.append(np.stack([(p - left + 1)[long], (p + right)[long], item[long]]))
        return tuple(np.unique(np.concatenate(spans, axis=1), axis=1))

    def _reach(self, doc: Words, p, q, doc_end, item_end, step: int) -> np.ndarray:
        """How many words are equal from (p, q) on in one direction, those two included."""
        room = np.minimum(np.abs(doc_end - p), np.abs(item_end - q)) + 1
        reach = np.zeros(len(p), np.int64)
        going = np.arange(len(p))
        while len(going):
            r = reach[going]
            going, r = going[r < room[going]], r[r < room[going]]
            same = doc.hashes[p[going] + step * r] == self.words.hashes[q[going] + step * r]
            going = going[same]
            reach[going] += 1
        return reach


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of spans as spans that neither meet nor overlap."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order]) if len(ends) else ends
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] > ends[:-1]
    last = np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1) if len(starts) else np.zeros(0, np.int64)
    return starts[new], ends[last]


def _scan(texts: pa.Array, passages: Passages) -> tuple[list, list, list]:
    data, offsets = text_bytes(texts)
    counts, hits, items = [], [None] * len(texts), [None] * len(texts)
    for begin, end in slices(offsets):
        own = offsets[begin : end + 1]
        doc = words_in(data[own[0] : own[-1]], own - own[0], ALPHANUMERIC)
        counts += np.diff(doc.first).tolist()
        starts, ends, item = passages.shared(doc)
        text = np.searchsorted(doc.first, starts, "right") - 1
        for i in np.unique(text).tolist():
            here = text == i
            lo, hi = _merged(starts[here] - doc.first[i], ends[here] - doc.first[i])
            hits[begin + i] = [{"start": a, "end": b} for a, b in zip(lo.tolist(), hi.tolist(), strict=True)]
            items[begin + i] = sorted({str(passages.ids[x]) for x in item[here].tolist() if passages.ids[x] is not None})
    return counts, hits, items


def _with_earlier(hits: list, items: list, batch: pa.RecordBatch) -> tuple[list, list]:
    """Add what passes over earlier blocks found."""
    for i, (spans, names) in enumerate(zip(batch["hits"].to_pylist(), batch["items"].to_pylist(), strict=True)):
        if spans:
            both = spans + (hits[i] or [])
            lo, hi = _merged(np.array([s["start"] for s in both]), np.array([s["end"] for s in both]))
            hits[i] = [{"start": a, "end": b} for a, b in zip(lo.tolist(), hi.tolist(), strict=True)]
            items[i] = sorted({*names, *(items[i] or [])})
    return hits, items


def find_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str], span: int = SPAN, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """row struct, n_words, hits, items: the passages that each document shares with benchmark items.

    ``row`` has the columns ``keep`` of ``docs``.  ``hits`` lists word spans
    (start, and end exclusive) of ``span`` or more words that an item has too;
    an item with fewer words counts where it occurs whole.  ``items`` lists the
    ids of these items, sorted as text.  Both are null for a clean document.
    Words are runs of letters and digits in lower case, non-ASCII included.  A
    null or empty text has none, and an item without words is never found.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, -(-size // block_bytes))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col("text").alias("text"))
    for i in range(n_blocks):
        part = items.where(block == i).toArrow()
        passages = Passages(part["item_id"].to_pylist(), part["text"].combine_chunks(), span)
        shared = spark.sparkContext.broadcast(cloudpickle.dumps(passages))
        last = i == n_blocks - 1

        def scan(batches: Iterator[pa.RecordBatch], shared=shared, again=i > 0, last=last) -> Iterator[pa.RecordBatch]:
            passages = cloudpickle.loads(shared.value)
            for batch in batches:
                counts, hits, names = _scan(batch["text"], passages)
                if again:
                    hits, names = _with_earlier(hits, names, batch)
                columns = {"row": batch["row"]} | ({} if last else {"text": batch["text"]})
                columns |= {"n_words": pa.array(counts, pa.int64()), "hits": pa.array(hits, HITS)}
                columns |= {"items": pa.array(names, pa.list_(pa.string()))}
                yield pa.RecordBatch.from_pydict(columns)

        row = found.schema["row"].dataType.simpleString()
        found = found.mapInArrow(scan, f"row {row}, " + ("" if last else "text string, ") + FOUND)
    return found


def hit_words() -> F.Column:
    """How many words the spans in ``hits`` cover."""
    return F.coalesce(F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]), F.lit(0))


def contaminated() -> F.Column:
    """Whether benchmark passages cover at least a twentieth of a document's words."""
    return (hit_words() > 0) & (hit_words() * 20 >= F.col("n_words"))


def digests(found: DataFrame) -> DataFrame:
    """doc_id, n_words, n_hit, n_items, items_sha256, contaminated: a summary of :func:`find_passages`.

    ``items_sha256`` digests the comma-joined ids of the items found.
    """
    names = F.coalesce("items", F.array().cast("array<string>"))
    return found.select(
        "row.doc_id",
        "n_words",
        hit_words().alias("n_hit"),
        F.size(names).cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )


def document_contamination(spark: SparkSession, source: str) -> DataFrame:
    """The benchmark passages in every document, as :func:`digests` summarises them."""
    return digests(find_passages(read_table(spark, source, "documents"), read_table(spark, source, "benchmark"), ["doc_id"]))
