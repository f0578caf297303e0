"""Mixing: targets against repeated sharing-out, and words taken close to them."""

import random

import pytest

from tidemark.llm.mixing import mix_documents, mixed, source_targets


def shared_out(sizes, weights=(3, 1, 2), share=1.5, repeats=2):
    """Give words by weight; share again what full sources leave, until none is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full = {}
    while True:
        left = sum(sizes.values()) * share - sum(full.values())
        open_weight = sum(w for s, w in weight.items() if s not in full)
        target = {s: full.get(s, left * weight[s] / open_weight if open_weight else 0.0) for s in sizes}
        above = [s for s in sizes if s not in full and target[s] > repeats * sizes[s]]
        if not above:
            return target
        full |= {s: repeats * sizes[s] for s in above}


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_repeated_sharing(spark, seed):
    r = random.Random(seed)
    sizes = {s: r.choice([0, 5, 100, 3000, 10**6]) for s in [None, "", "a", "B", "é", "z", "zz"][: r.randrange(1, 8)]}
    sizes["big"] = 777
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r["source"]: r["target"] for r in found} == pytest.approx(shared_out(sizes))


def test_words_taken_are_near_the_targets(spark):
    r = random.Random(1)
    docs = [(i, " ".join(["w"] * r.choice([0, 3, 50, 400])), r.choice(["a", "a", "a", "b", "c", None]), 1) for i in range(500)]
    docs += docs[:5] + [(900, None, "a", 1), (None, "w w", "b", 1)]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string, size int")
    rows = mixed(df, block_words=16).collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, mixed(df.repartition(3), block_words=16).collect()))
    assert len(rows) == len(docs) and all(0 <= x["taken"] <= 2 * x["size"] for x in rows)
    taken = {}
    for x in rows:
        taken[x["target"]] = taken.get(x["target"], 0) + x["taken"]
    assert len(taken) == 4 and all(abs(got - target) < 0.03 * target for target, got in taken.items())
    kept = [x["doc_id"] for x in mix_documents(df, block_words=16).collect()]
    assert max(map(kept.count, range(5, 500))) == 2 and mix_documents(df, 16).columns == df.columns


def test_empty_and_wordless_tables(spark):
    schema = "doc_id long, text string, source string"
    assert mixed(spark.createDataFrame([], schema)).count() == 0
    assert mixed(spark.createDataFrame([(1, None, None), (2, " ", "a")], schema)).agg({"taken": "sum"}).first()[0] == 0
