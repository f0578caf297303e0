"""The pipeline over invented documents: what each stage drops, and that clean documents stay."""

import random

from corpus_pipeline import STAGES, run, sharded_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def invented(r, n):
    word = lambda: "".join(r.choice("abcdefghij") for _ in range(r.randrange(2, 9)))
    return [r.choice([word(), word(), word(), "the", "of", "and"]) for _ in range(n)]


def write_corpus(spark, folder):
    r = random.Random(11)
    passage = invented(r, 30)
    clean = {i: invented(r, 150) for i in range(40)}
    texts = {i: " ".join(w) for i, w in clean.items()}
    texts |= {100 + i: " ".join([*clean[i][:100], "changed", *clean[i][101:]]) for i in range(5)}
    texts |= {200: " ".join(invented(r, 60) + passage), 201: "too short", 202: None, 203: ""}
    rows = [(i, t, "en", "ab"[i % 2] if i % 7 else None, len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows + rows[:1], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_works_on_what_the_last_one_kept(spark, scratch):
    write_corpus(spark, scratch)
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for i, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, scratch)
        assert i == len(STAGES) - 1 or result.columns == docs.columns
        result.write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
        kept.append(sorted(r["doc_id"] for r in docs.collect()))
    clean = list(range(40))
    assert kept[0] == [0, *clean, *range(100, 105), 200]
    assert kept[1] == [*clean, 200]
    assert kept[2] == clean
    assert set(kept[3]) <= set(clean) and all(kept[3].count(i) <= 2 for i in clean) and len(kept[3]) > 40
    assert kept[4] == kept[3]


def test_run_returns_gapless_shards(spark, scratch):
    write_corpus(spark, scratch)
    slots = {}
    for r in run(spark, scratch).collect():
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(slots) > 5 and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_stages_take_empty_tables(spark, scratch):
    write_corpus(spark, scratch)
    none = spark.createDataFrame([], SCHEMA)
    assert all(stage(spark, none, scratch).count() == 0 for _, stage in STAGES)


def test_documents_with_columns_named_like_the_shards(spark):
    docs = spark.createDataFrame([(1, "a", "x", 7), (2, None, "y", None)], "doc_id long, text string, shard string, slot int")
    found = sharded_documents(spark, docs, "")
    assert found.columns == ["shard", "slot", "doc_id", "text", "own_shard", "own_slot"]
    assert {(r["doc_id"], r["own_shard"], r["own_slot"]) for r in found.collect()} == {(1, "x", 7), (2, "y", None)}
