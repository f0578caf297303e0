"""Rearrange documents so that a model learns to fill in the middle.

A document is cut into prefix, middle and suffix between words, and written as
``<P>prefix<S>suffix<M>middle`` (form psm) or ``<S>suffix<P>prefix<M>middle`` (spm).

Cuts are drawn as numbers of words, so every text has to be counted before it can be cut.
Texts are chunked where a rolling hash of their last bytes says so, hence at the same places
in every copy of a passage.  A chunk's summary (its words' ends, characters, and whether it
begins and ends in white space) is remembered under its content, and a copy is not
counted again.  Adding up summaries gives a document's length and the chunk that
holds a cut; only that chunk is searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table
from tidemark.llm.wordscan import BYTE_VALUE, NOT_SPACE, slices, text_bytes

# Chunks end where these bits of the hash are zero: after 2,048 bytes on average.
MASK = np.uint32((1 << 11) - 1)
# The hash covers so many bytes.
WINDOW = 32
# Bytes of chunks that a task remembers.
REMEMBERED_BYTES = 64 << 20
MARKS = ("<P>", "<S>", "<M>")
FOUND = "n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


class Summary(NamedTuple):
    """What a chunk adds to the text around it."""

    ends: int  # words that end before a white space in the chunk
    chars: int
    opens: bool  # begins with white space
    closes: bool  # ends with white space


def _word_ends(chunk: np.ndarray) -> np.ndarray:
    """Places in ``chunk`` of white space that follows a word in it."""
    word = NOT_SPACE[chunk]
    return np.flatnonzero(word[:-1] & ~word[1:]) + 1


def _chars(chunk: np.ndarray) -> int:
    """Code points that begin in ``chunk``."""
    return int(np.count_nonzero((chunk & 0xC0) != 0x80))


def summarize(chunk: np.ndarray) -> Summary:
    return Summary(len(_word_ends(chunk)), _chars(chunk), not NOT_SPACE[chunk[0]], not NOT_SPACE[chunk[-1]])


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks begin in texts that lie end to end; every text begins one."""
    rolled = BYTE_VALUE.astype(np.uint32)[data]
    width = 1
    while width < WINDOW:  # each turn doubles the bytes that a hash covers
        rolled[width:] += rolled[:-width] << np.uint32(width)
        width *= 2
    after = np.flatnonzero((rolled & MASK) == 0) + 1
    text = np.searchsorted(offsets, after, "right") - 1
    after = after[after - offsets[text] >= WINDOW]
    return np.union1d(after[after < len(data)], offsets[:-1][np.diff(offsets) > 0])


class ChunkedTexts:
    """Texts end to end, with sums over their chunks' summaries."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, known: dict[bytes, Summary]):
        self.data, self.offsets = data, offsets
        self.starts = chunk_starts(data, offsets)
        bounds = np.append(self.starts, len(data))
        found = []
        for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            content = data[lo:hi].tobytes()
            if content not in known:
                known[content] = summarize(data[lo:hi])
            found.append(known[content])
        ends, chars, opens, closes = np.array(found, np.int64).reshape(-1, 4).T
        # A word may also end between two chunks of a text.
        self.between = np.zeros(len(found), np.int64)
        self.between[1:] = opens[1:] & (1 - closes[:-1])
        self.between[np.isin(self.starts, offsets)] = 0
        self.ends = np.concatenate(([0], np.cumsum(ends + self.between)))
        self.chars = np.concatenate(([0], np.cumsum(chars)))
        self.first = np.searchsorted(self.starts, offsets)

    def length(self, text: int) -> int:
        """Words of a text; white space after the last one counts as another."""
        if self.offsets[text] == self.offsets[text + 1]:
            return 0
        return int(self.ends[self.first[text + 1]] - self.ends[self.first[text]]) + 1

    def cut(self, text: int, words: int) -> tuple[int, int]:
        """The bytes and code points of a text's first ``words`` words."""
        first, last = self.first[text], self.first[text + 1]
        begin = self.offsets[text]
        if words == 0:
            return 0, 0
        if words == self.length(text):
            return int(self.offsets[text + 1] - begin), int(self.chars[last] - self.chars[first])
        wanted = self.ends[first] + words
        chunk = int(np.searchsorted(self.ends, wanted, "left")) - 1
        start = self.starts[chunk]
        end = self.starts[chunk + 1] if chunk + 1 < len(self.starts) else len(self.data)
        inside = wanted - self.ends[chunk] - self.between[chunk]
        at = start + (_word_ends(self.data[start:end])[inside - 1] if inside else 0)
        return int(at - begin), int(self.chars[chunk] - self.chars[first]) + _chars(self.data[start:at])


def draws(key: str, seed: int) -> Column:
    """Four numbers below 2**32 that depend on the column ``key`` and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{key}`").cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)])


def rearrange(
    docs: DataFrame, keep: list[str], key: str = "doc_id", seed: int = 42, percent: int = 50, spm_percent: int = 80
) -> DataFrame:
    """row struct, n, form, prefix_chars, middle_chars, output: ``percent`` of the documents with their middle last.

    ``row`` has the columns ``keep`` of ``docs``, whatever their names.  ``n`` counts the words,
    each with the white space before it; white space at the end counts as another.
    Of the rearranged documents, ``spm_percent`` have form spm.  The others keep their text (form
    plain, lengths null), as do empty texts and those that contain one of ``MARKS``.  A null text
    is empty.  The draws depend on ``key`` and ``seed``: repeated rows are cut alike, and so are all rows with a null key.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col("text").alias("text"), draws(key, seed).alias("draws")
    )

    def one(texts: ChunkedTexts, i: int, text: bytes, drawn: list[int]) -> tuple:
        n = texts.length(i)
        if not text or drawn[2] % 100 >= percent or any(mark.encode() in text for mark in MARKS):
            return n, "plain", None, None, text
        (a, a_chars), (b, b_chars) = (texts.cut(i, words) for words in sorted(d % (n + 1) for d in drawn[:2]))
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if drawn[3] % 100 < spm_percent:
            return n, "spm", a_chars, b_chars - a_chars, b"".join((b"<S>", suffix, b"<P>", prefix, b"<M>", middle))
        return n, "psm", a_chars, b_chars - a_chars, b"".join((b"<P>", prefix, b"<S>", suffix, b"<M>", middle))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, Summary] = {}
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            drawn, found = batch["draws"].to_pylist(), []
            for begin, end in slices(offsets):
                own = offsets[begin : end + 1]
                texts = ChunkedTexts(data[own[0] : own[-1]], own - own[0], known)
                found += [one(texts, i - begin, data[offsets[i] : offsets[i + 1]].tobytes(), drawn[i]) for i in range(begin, end)]
                if len(known) * int(MASK) > REMEMBERED_BYTES:
                    known.clear()
            n, form, prefix, middle, output = zip(*found, strict=True) if found else ((),) * 5
            columns = {"row": batch["row"], "n": pa.array(n, pa.int64()), "form": pa.array(form, pa.string())}
            columns |= {"prefix_chars": pa.array(prefix, pa.int64()), "middle_chars": pa.array(middle, pa.int64())}
            yield pa.RecordBatch.from_pydict(columns | {"output": pa.array(output, pa.binary()).cast(pa.string())})

    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, {FOUND}")


def restored() -> Column:
    """The original text, from the columns ``form`` and ``output`` of :func:`rearrange`."""
    part = F.split("output", "|".join(MARKS))
    return (
        F.when(F.col("form") == "psm", F.concat(part[1], part[3], part[2]))
        .when(F.col("form") == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(F.col("output"))
    )


def document_infills(spark: SparkSession, source: str) -> DataFrame:
    """doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256: each document rearranged, as digests."""
    found = rearrange(read_table(spark, source, "documents"), ["doc_id"])
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256")]
    return found.select("row.doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
