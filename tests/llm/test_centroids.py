"""Clusters of integer vectors, against the same rounds in plain Python."""

import hashlib
import math
import random

import pytest

from tidemark.llm import centroids

SCHEMA = "id long, embedding array<float>"


def plainly(rows, k, rounds, dims, scale=256, seed=2):
    """Lloyd's rounds over whole numbers, one vector at a time."""
    good = [(i, e) for i, e in rows if e is not None and len(e) == dims and all(x is not None and math.isfinite(x) for x in e)]
    whole = [(i, [math.floor(scale * x) for x in e]) for i, e in good]
    key = lambda row: hashlib.sha256(f"{seed}:{'' if row[0] is None else row[0]}".encode()).hexdigest()
    means = [v for _, v in sorted(whole, key=key)[:k]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(means))
    for _ in range(rounds):
        members = {}
        for _, v in whole:
            members.setdefault(near(v)[1], []).append(v)
        means = [[sum(x) // len(members[j]) for x in zip(*members[j])] if j in members else c for j, c in enumerate(means)]
    return sorted((i, near(v)[1], near(v)[0]) for i, v in whole), means


def made_up_vectors(n, dims, seed=3):
    """Invented vectors with copies and ties; numbers with few digits, so that floats are exact."""
    r = random.Random(seed)
    rows = [(i, [r.randrange(-512, 512) / 256 for _ in range(dims)]) for i in range(n)]
    return rows + [(n + i, rows[i % 3][1]) for i in range(40)]


@pytest.mark.parametrize("dims,n_slices", [(6, 2), (7, 3), (3, 1)])
def test_clusters_equal_plain_rounds(spark, dims, n_slices):
    rows = made_up_vectors(200, dims)
    odd = [(900, None), (901, []), (902, [0.5] * (dims + 1)), (903, [None] * dims), (904, [math.nan] * dims), (905, [-math.inf] * dims)]
    vectors = spark.createDataFrame(rows + odd, SCHEMA).repartition(3)
    found, means = centroids.cluster(vectors, k=9, rounds=3, dims=dims, n_slices=n_slices)
    want, want_means = plainly(rows, 9, 3, dims)
    assert sorted(map(tuple, found.collect())) == want and means.tolist() == want_means


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(1, [0.0, 1.0]), (2, [5.0, 1.0])], SCHEMA)
    found, means = centroids.cluster(two, k=9, dims=2)
    assert len(means) == 2 and {r["distance"] for r in found.collect()} == {0}
    found, means = centroids.cluster(two.limit(0), dims=2)
    assert found.count() == 0 and len(means) == 0


def test_query_over_a_table(spark, tmp_path):
    rows = made_up_vectors(60, 64)
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = centroids.vector_clusters(spark, str(tmp_path)).collect()
    want, means = plainly(rows, 40, 5, 64)
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in found) == want
    for r in found:
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, means[r["cluster"]])).encode()).hexdigest()
        assert r["cluster_inertia"] == sum(d for _, c, d in want if c == r["cluster"]) and r["inertia"] == sum(d for *_, d in want)
