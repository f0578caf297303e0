"""The quality model on invented texts: accuracy on texts it has not seen."""

import random

import numpy as np
import pyarrow as pa

from tidemark.llm import quality_model as q


def made_up_texts(r, n):
    """Invented running text (good), and the same with symbols or repeated words (poor)."""
    rows = []
    for i in range(n):
        words = ["".join(r.choice("aeiounrst") for _ in range(r.randrange(2, 8))) for _ in range(r.randrange(20, 80))]
        kind = r.randrange(4)
        if kind == 0:
            words = [w + "$$" for w in words]
        elif kind == 1:
            words = [w for w in words[:8] for _ in range(6)]
        rows.append((i, " ".join(words), int(kind > 1)))
    return rows


def test_held_out_texts_are_scored_right(spark):
    df = spark.createDataFrame(made_up_texts(random.Random(2), 400), "doc_id long, text string, quality int")
    texts = q.training_texts(df.select("doc_id", "text"), df.select("doc_id", "quality"))
    learnt = {r["doc_id"] for r in texts.collect()}
    model = q.train(texts)
    rows = q.scored(df, model, ["doc_id", "quality"]).collect()
    assert all(0 <= r["score"] <= 1 for r in rows)
    unseen = [r for r in rows if r["row"]["doc_id"] not in learnt]
    right = sum((r["score"] >= q.GOOD_FROM) == (r["row"]["quality"] == 1) for r in unseen)
    assert len(unseen) > 60 and right >= 0.97 * len(unseen)


def test_features_of_odd_texts():
    sets = list(q.features(pa.array([None, "", "a", "ab", "x x x", "x x", "abc", "xabc"])))
    assert [len(s) for s in sets] == [1, 1, 1, 1, 5, 3, 2, 3]
    assert set(sets[4].tolist()) >= {q.HASHED, q.HASHED + 1, q.ALWAYS}


def test_without_labels(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([(None, None)], "doc_id long, quality int")
    model = q.train(q.training_texts(df, none))
    assert not model[1].any()
    assert np.allclose([r["score"] for r in q.scored(df, model, ["doc_id"]).collect()], q.GOOD_FROM)
