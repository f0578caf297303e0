"""Shards: every row placed once, gapless slots, and few moves when a shard is added."""

from pyspark.sql import functions as F

from tidemark.llm.sharding import document_shards, shard_of, shuffled_shards, write_shards


def rows_of(spark, n=600):
    rows = [(i % 500 if i else None, None if i % 50 == 1 else "x" * (i % 40), i, "s") for i in range(n)]
    return spark.createDataFrame(rows + rows[:3], "doc_id long, text string, slot int, shard string")


def test_every_row_has_one_slot_and_the_same_one_again(spark):
    df = rows_of(spark)
    def places(rows):
        found = shuffled_shards(rows, "doc_id", F.lit(100), 7, bucket_bytes=2000).collect()
        return sorted(((r["shard"], r["slot"], *r["row"]) for r in found), key=repr)

    once, again = places(df), places(df.repartition(5))
    assert once == again
    assert sorted((r[2:] for r in once), key=repr) == sorted((tuple(r) for r in df.collect()), key=repr)
    slots = {}
    for shard, slot, *_ in once:
        slots.setdefault(shard, []).append(slot)
    assert len(slots) == 7 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    in_order = [r[4] for r in sorted(once, key=lambda r: r[:2]) if r[0] == 0]
    assert in_order != sorted(in_order)


def test_one_more_shard_only_takes_rows(spark):
    found = spark.range(5000).select(shard_of(F.col("id"), 8).alias("old"), shard_of(F.col("id"), 9).alias("new")).collect()
    moved = [r for r in found if r["old"] != r["new"]]
    assert {r["new"] for r in moved} == {8} and 400 < len(moved) < 720


def test_shards_are_written_to_their_own_folders(spark, scratch):
    df = rows_of(spark).select("doc_id", "text")
    write_shards(shuffled_shards(df, "doc_id", F.lit(1), 3), f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out/shard=1").columns == ["slot", "doc_id", "text"]
    assert spark.read.parquet(f"{scratch}/out").count() == df.count()
    assert shuffled_shards(df.limit(0), "doc_id", F.lit(1), 3).count() == 0


def test_documents_are_written_whole_to_their_shards(spark, scratch):
    docs = rows_of(spark)
    docs.write.parquet(f"{scratch}/documents.parquet")
    placed = document_shards(spark, scratch, 5, f"{scratch}/out").select("shard", "slot", "doc_id", "size").collect()
    written = spark.read.parquet(f"{scratch}/out").collect()
    whole = lambda r: (r["doc_id"], r["text"], r["own_slot"], r["own_shard"])
    assert sorted(map(whole, written), key=repr) == sorted(map(tuple, docs.collect()), key=repr)
    sizes = {(r["shard"], r["slot"], r["doc_id"], len(r["text"] or "") + 8) for r in written}
    assert {tuple(r) for r in placed} == sizes and len(sizes) == len(written)
