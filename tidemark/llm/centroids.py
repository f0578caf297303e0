"""Cluster vectors around centroids (Lloyd's method), with the dimensions dealt out over tasks.

Vectors are turned into integers, so sums and distances are exact and reruns agree whatever
the partitions.  They are packed into blocks: some thousand vectors by a range of their dimensions.
A task that holds a block needs only that slice of the centroids.  In each round

1. every block gives its part of the distances to all centroids, as products of vectors and slices;
2. the parts of the same vectors are added up and the nearest centroid is taken;
3. every block adds up its vectors by centroid, which gives the new slice of each.

Only centroids reach the driver: their number and dimensions are parameters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.checkpoints import saved
from tidemark.llm.tables import read_table

BLOCKS = "chunk bigint, slice bigint, n bigint, cells binary, ids array<bigint>"
ASSIGNED = "chunk bigint, clusters binary, distances binary"


def packed(numbers: np.ndarray) -> bytes:
    """Integers in the narrowest type that holds them all; its width comes first."""
    kinds = (np.int8, np.int16, np.int32, np.int64)
    low, high = (int(numbers.min()), int(numbers.max())) if numbers.size else (0, 0)
    kind = next(k for k in kinds if np.iinfo(k).min <= low and high <= np.iinfo(k).max)
    return bytes([np.dtype(kind).itemsize]) + numbers.astype(kind).tobytes()


def unpacked(data: bytes, n: int) -> np.ndarray:
    """What :func:`packed` packed, as ``n`` rows."""
    return np.frombuffer(data, f"i{data[0]}", offset=1).astype(np.int64).reshape(n, -1)


def usable(dims: int, column: str = "embedding") -> Column:
    """Whether a vector has ``dims`` components, none of them null, infinite or not a number."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(column) == dims) & finite, F.lit(False))


def blocks_of(vectors: DataFrame, dims: int, scale: int, n_slices: int) -> DataFrame:
    """Packed blocks of ``vectors`` (id, embedding); those of the first slice carry the ids."""
    bounds = np.linspace(0, dims, n_slices + 1).astype(int).tolist()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            if batch.num_rows == 0:
                continue
            whole = np.floor(_matrix(batch["embedding"], dims) * scale).astype(np.int64)
            for number in range(n_slices):
                cells = packed(whole[:, bounds[number] : bounds[number + 1]])
                ids = batch["id"].to_pylist() if number == 0 else None
                columns = {"chunk": [chunk], "slice": [number], "n": [batch.num_rows], "cells": [cells]}
                yield pa.RecordBatch.from_pydict(columns | {"ids": pa.array([ids], pa.list_(pa.int64()))})
            chunk += 1

    return vectors.mapInArrow(pack, BLOCKS).repartition("slice", "chunk")


def _matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def nearest(blocks: DataFrame, centroids: np.ndarray, n_slices: int) -> DataFrame:
    """chunk, clusters, distances: for each vector of a chunk its nearest centroid, ties by number, and the squared distance."""
    slices = np.array_split(centroids, np.linspace(0, centroids.shape[1], n_slices + 1).astype(int)[1:-1], axis=1)
    norms = (centroids * centroids).sum(axis=1)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            own = unpacked(row["cells"], row["n"])
            # Products of whole numbers below 2**53 are exact in floating point, and much faster.
            products = (own.astype(np.float64) @ slices[row["slice"]].T.astype(np.float64)).astype(np.int64)
            columns = {"chunk": row["chunk"], "n": row["n"], "products": packed(products), "squares": packed((own * own).sum(axis=1))}
            yield pa.RecordBatch.from_pylist([columns])

    def add(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        n = rows[0]["n"]
        products = sum(unpacked(row["products"], n) for row in rows)
        squares = sum(unpacked(row["squares"], n) for row in rows)
        distances = squares + norms - 2 * products
        clusters = distances.argmin(axis=1)
        least = distances[np.arange(n), clusters]
        return pa.table({"chunk": [rows[0]["chunk"]], "clusters": [packed(clusters)], "distances": [packed(least)]})

    found = blocks.select("chunk", "slice", "n", "cells").mapInArrow(parts, "chunk bigint, n bigint, products binary, squares binary")
    return found.groupBy("chunk").applyInArrow(add, ASSIGNED)


def moved(blocks: DataFrame, assigned: DataFrame, centroids: np.ndarray, n_slices: int) -> np.ndarray:
    """Centroids at the rounded-down mean of their vectors; one without vectors stays."""
    k = len(centroids)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for row in _rows(batches):
            own, clusters = unpacked(row["cells"], row["n"]), unpacked(row["clusters"], row["n"])[:, 0]
            member = (clusters == np.arange(k)[:, None]).astype(np.float64)
            both = np.column_stack([member @ own.astype(np.float64), member.sum(axis=1)]).astype(np.int64)
            total[row["slice"]] = total.get(row["slice"], 0) + both
        for number, both in total.items():
            columns = {"slice": [number] * k, "cluster": list(range(k)), "sums": pa.array(both.tolist(), pa.list_(pa.int64()))}
            yield pa.RecordBatch.from_pydict(columns)

    joined = blocks.select("chunk", "slice", "n", "cells").join(assigned.select("chunk", "clusters"), "chunk")
    found = joined.mapInArrow(sums, "slice bigint, cluster bigint, sums array<bigint>").select("slice", "cluster", F.posexplode("sums"))
    rows = found.groupBy("slice", "cluster", "pos").agg(F.sum("col").alias("total")).collect()
    new = [[[] for _ in range(n_slices)] for _ in range(k)]
    for row in sorted(rows, key=lambda r: r["pos"]):
        new[row["cluster"]][row["slice"]].append(row["total"])
    result = centroids.copy()
    for cluster, slices in enumerate(new):
        if slices[0] and (count := slices[0][-1]):
            result[cluster] = [total // count for part in slices for total in part[:-1]]
    return result


def cluster(
    vectors: DataFrame, k: int = 40, rounds: int = 5, dims: int = 64, scale: int = 256, seed: int = 2, n_slices: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``vectors`` (id bigint, embedding): (id, cluster, distance) rows, and the final centroids.

    A component x becomes the whole number floor(``scale`` * x), which must stay below a million.  Vectors
    with a null, infinite or undefined component or other than ``dims`` components are left out.
    Centroids start as the ``k`` vectors with the smallest hashes of ``seed`` and their id, fewer if
    there are fewer vectors.  Equal vectors share a cluster, and ties go to the smaller number.
    """
    used = vectors.where(usable(dims)).select("id", "embedding")
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = used.orderBy(key, "embedding").limit(k).toArrow()
    centroids = np.floor(_matrix(first["embedding"].combine_chunks(), dims) * scale).astype(np.int64)
    if not len(centroids):
        return used.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), centroids
    blocks = saved(blocks_of(used, dims, scale, n_slices))
    for _ in range(rounds):
        centroids = moved(blocks, nearest(blocks, centroids, n_slices), centroids, n_slices)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            n = len(row["ids"])
            clusters, distances = unpacked(row["clusters"], n)[:, 0], unpacked(row["distances"], n)[:, 0]
            yield pa.RecordBatch.from_pydict(
                {"id": pa.array(row["ids"], pa.int64()), "cluster": clusters.astype(np.int32), "distance": distances}
            )

    ids = blocks.where("slice = 0").select("chunk", "ids")
    found = ids.join(nearest(blocks, centroids, n_slices), "chunk").mapInArrow(unpack, "id bigint, cluster int, distance bigint")
    return found, centroids


def vector_clusters(spark: SparkSession, source: str) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256: every usable vector's cluster.

    The inertias are the distances summed over the cluster and over all vectors.  ``centroid_sha256``
    digests the comma-joined components of the cluster's centroid.
    """
    vectors = read_table(spark, source, "embeddings").select(F.col("vec_id").cast("bigint").alias("id"), "embedding")
    found, centroids = cluster(vectors)
    found = saved(found)
    sums = {row["cluster"]: row["total"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(i, sums[i], sum(sums.values()), digest) for i, digest in enumerate(digests) if i in sums]
    about = spark.createDataFrame(facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    both = found.join(F.broadcast(about), "cluster")
    return both.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
