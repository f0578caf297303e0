"""Score the quality of texts with naive Bayes support vectors.

A text is a set of n-grams: three bytes in a row, and words that follow
themselves.  Each n-gram present counts as much as the log ratio of its frequencies
in good and poor training texts.  A linear hinge-loss model over these values is
then fitted by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table
from tidemark.llm.wordscan import NOT_SPACE, slices, text_bytes, words_in

HASHED = 1 << 18
# After the hashed n-grams: a word two, three ... nine times in a row, and one that every text has.
LONGEST_RUN = 9
ALWAYS = HASHED + LONGEST_RUN - 1
WIDTH = ALWAYS + 1
# At most this many labelled texts are learnt from.
SAMPLE_TEXTS = 8_000
COST = 1.0
EPOCHS = 20
GOOD_FROM = 0.7
STEEPNESS = 5.0


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The n-grams that each text has, as sorted places in a row of ``WIDTH`` weights."""
    data, offsets = text_bytes(texts)
    for begin, end in slices(offsets):
        own = offsets[begin : end + 1] - offsets[begin]
        part = data[offsets[begin] : offsets[end]]
        wide = part.astype(np.uint32)
        marks = np.zeros(0, np.uint32)
        if len(wide) > 2:
            marks = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(2654435761) >> np.uint32(14)
        words = words_in(part, own, NOT_SPACE, lower=False)
        same = words.hashes[1:] == words.hashes[:-1]
        for i in range(end - begin):
            again = run = same[words.first[i] : max(words.first[i], words.first[i + 1] - 1)]
            more = [ALWAYS]
            while run.any() and len(more) < LONGEST_RUN:
                more.insert(-1, HASHED + len(more) - 1)
                run = run[1:] & again[len(more) - 1 :]
            yield np.append(np.unique(marks[own[i] : max(own[i], own[i + 1] - 2)]), more).astype(np.int64)


def log_ratios(sets: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """For each n-gram, the log of its share among good texts' n-grams over that among poor ones'."""
    counts = np.ones((2, WIDTH))
    for places, label in zip(sets, good, strict=True):
        counts[int(label), places] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    ratios = np.log(shares[1] / shares[0])
    ratios[ALWAYS] = 1
    return ratios


def fit(sets: list[np.ndarray], good: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Log ratios and weights of the hinge-loss model, from training texts and whether each is good.

    Both classes weigh the same in total.  With a single class, or no text, all weights are 0.
    """
    ratios, weights = log_ratios(sets, good), np.zeros(WIDTH)
    if good.all() or not good.any():
        return ratios, weights
    sign = np.where(good, 1.0, -1.0)
    most = COST * len(good) / (2 * np.where(good, good.sum(), (~good).sum()))
    values = [ratios[s] / np.linalg.norm(ratios[s]) for s in sets]
    dual = np.zeros(len(good))
    order = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        for i in order.permutation(len(good)):
            # The values have length 1, so this step is the best one along coordinate i.
            slack = 1 - sign[i] * (weights[sets[i]] @ values[i])
            new = min(max(dual[i] + slack, 0.0), most[i])
            if new != dual[i]:
                weights[sets[i]] += (new - dual[i]) * sign[i] * values[i]
                dual[i] = new
    return ratios, weights


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_TEXTS) -> DataFrame:
    """text, good: at most ``most`` labelled documents, chosen by a hash of their id.

    Held-out ids are never among them.  An id with several labels takes their majority.
    """
    known = labels.where(~_held_out(F.col("doc_id")) & F.col("quality").isNotNull()).groupBy("doc_id")
    known = known.agg((F.avg("quality") >= 0.5).alias("good")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("doc_id", "text", "good")


def train(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model to a bounded table (doc_id, text, good)."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = pa.array([x.astype(np.int32) for x in features(batch["text"])], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "good": batch["good"], "places": places})

    rows = texts.mapInArrow(build, "doc_id bigint, good boolean, places array<int>").toArrow().sort_by("doc_id")
    return fit([x.values.to_numpy() for x in rows["places"]], np.array(rows["good"].to_pylist(), bool))


def scored(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], keep: list[str]) -> DataFrame:
    """row struct, score: how likely each text is good, from 0 to 1.

    ``row`` has the columns ``keep`` of ``docs``.  Only the text decides.  The
    model's boundary is at ``GOOD_FROM``.  A null text scores as an empty one.
    """
    ratios, weights = model
    shared = docs.sparkSession.sparkContext.broadcast((ratios * weights, ratios**2))
    middle = np.log(GOOD_FROM / (1 - GOOD_FROM))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain, square = shared.value
        for batch in batches:
            margins = np.array([gain[x].sum() / np.sqrt(square[x].sum()) for x in features(batch["text"])])
            scores = 1 / (1 + np.exp(-STEEPNESS * margins - middle))
            yield pa.RecordBatch.from_pydict({"row": batch["row"], "score": pa.array(scores, pa.float64())})

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), "text")
    return rows.mapInArrow(score, f"row {rows.schema['row'].dataType.simpleString()}, score double")


def document_scores(spark: SparkSession, source: str) -> DataFrame:
    """doc_id, held_out, score, predicted: the quality of every document, learnt from the labelled ones.

    A quarter of all ids is held out of training.
    """
    docs = read_table(spark, source, "documents")
    found = scored(docs, train(training_texts(docs, read_table(spark, source, "labels"))), ["doc_id"])
    predicted = (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    return found.select("row.doc_id", _held_out(F.col("row.doc_id")).alias("held_out"), "score", predicted)
