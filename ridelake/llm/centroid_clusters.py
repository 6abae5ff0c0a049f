"""Centroid clustering of whole-number vectors with tables of squared differences.

Vectors of whole numbers hold few different values per dimension. They are written once as
blocks: per dimension the values that occur, and for every vector the places of its values
among them. Each round tabulates the squared difference of every occurring value to every
centroid; the distances of a block are then looked up and added, without a multiplication
per vector. All sums are whole numbers, so results do not depend on how the rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .saved import saved
from .top_k_search import quantized

_BLOCK = "ids binary, levels binary, ends binary, codes binary"


def largest(width: int) -> int:
    """The largest component with which a squared distance of ``width`` components fits into 64 bits."""
    return int((2**62 / max(1, width)) ** 0.5) // 2


def _block(ids: np.ndarray, vectors: np.ndarray) -> dict[str, np.ndarray]:
    """Columns of one block; ``codes[d, i]`` is the place of vector ``i``'s value in ``levels``."""
    levels, codes, end = [], [], 0
    for column in vectors.T:
        values, at = np.unique(column, return_inverse=True)
        levels.append(values)
        codes.append(at + end)
        end += len(values)
    return {"ids": ids, "levels": np.concatenate(levels), "ends": np.cumsum([len(v) for v in levels]),
            "codes": np.array(codes, dtype=np.int32)}


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            block = _block(batch.column("id").to_numpy(), vectors)
            yield pa.RecordBatch.from_pydict({k: pa.array([v.tobytes()], pa.binary()) for k, v in block.items()})


def _nearest(batches: Iterator[pa.RecordBatch], centroids: np.ndarray
             ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block its ids, the number of each one's nearest centroid, the squared distance, and the vectors by column."""
    for batch in batches:
        for row in batch.to_pylist():
            ids, levels, ends = (np.frombuffer(row[name], np.int64) for name in ("ids", "levels", "ends"))
            codes = np.frombuffer(row["codes"], np.int32).reshape(len(ends), len(ids))
            dimension = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
            table = (levels[:, None] - centroids.T[dimension]) ** 2
            distances = np.zeros((len(ids), len(centroids)), dtype=np.int64)
            for places in codes:
                distances += table[places]
            near = distances.argmin(axis=1)
            yield ids, near, distances[np.arange(len(ids)), near], levels[codes]


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid replaced by the rounded-down mean of its vectors; those without vectors stay."""
    def totals(batches):
        count = np.zeros(len(centroids), dtype=np.int64)
        total = np.zeros(centroids.shape, dtype=np.int64)
        for _, near, _, columns in _nearest(batches, centroids):
            count += np.bincount(near, minlength=len(count))
            for c in np.unique(near):
                total[c] += columns[:, near == c].sum(axis=1)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(np.arange(len(count))), "n": pa.array(count),
                                          "total": pa.array(total.tolist(), pa.list_(pa.int64()))})

    rows = (blocks.mapInArrow(totals, "cluster long, n long, total array<long>").where("n > 0")
            .select("cluster", "n", F.posexplode("total").alias("dimension", "part"))
            .groupBy("cluster", "dimension").agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(20,0)")).alias("total"))
            .collect())
    moved = centroids.copy()
    for row in rows:
        moved[row.cluster, row.dimension] = int(row.total) // row.n
    return moved


def cluster(vectors: DataFrame, width: int, k: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Group vectors around ``k`` centroids by squared Euclidean distance.

    ``vectors`` needs ``id`` (whole number) and ``vector`` (array of whole numbers); other columns
    are ignored. Rows with a null id or vector, with null components or with other than
    ``width`` components take no part. Components beyond :func:`largest` are set to it.
    The first centroids are the ``k`` vectors (all, if fewer) whose ids have the least SHA-256 of
    ``seed:id``. Each round assigns every vector to the nearest centroid, the one with the
    smaller number if two are as near, and moves the centroids to the rounded-down means.

    Returns per row ``id, cluster, distance`` (squared), ``cluster_inertia`` and ``inertia``
    (distances summed over the cluster and over all) and ``centroid_sha256`` (of the centroid's
    components, joined by commas). Repeated rows each count. An empty table gives an empty result.
    """
    bound = F.lit(largest(width))
    usable = (vectors.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<long>").alias("vector"))
              .where(F.col("id").isNotNull() & (F.size("vector") == width) & F.forall("vector", lambda x: x.isNotNull()))
              .withColumn("vector", F.transform("vector", lambda x: F.greatest(-bound, F.least(bound, x)))))
    blocks = saved(usable.mapInArrow(_blocks, _BLOCK), "vector-blocks")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = usable.orderBy(order, "id", "vector").limit(k).collect()
    centroids = np.array([r.vector for r in first], dtype=np.int64).reshape(len(first), width)
    for _ in range(rounds if len(first) else 0):
        before, centroids = centroids, _moved(blocks, centroids)
        if (before == centroids).all():
            break  # all later rounds would repeat this one

    def assign(batches):
        for ids, near, distance, _ in _nearest(batches, centroids) if len(centroids) else ():
            yield pa.RecordBatch.from_pydict({"id": pa.array(ids), "cluster": pa.array(near.astype(np.int32)),
                                              "distance": pa.array(distance)})

    assigned = saved(blocks.mapInArrow(assign, "id long, cluster int, distance long"), "assigned-vectors")
    inertia = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(20,0)")).alias("total")).collect()}
    most = 2**63 - 1
    about = assigned.sparkSession.createDataFrame(
        [(c, min(most, total), min(most, sum(inertia.values())),
          hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (assigned.join(F.broadcast(about), "cluster")
            .select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def embedding_clusters(spark, data_dir: str) -> DataFrame:
    """All embeddings of 64 components in eight clusters, after ten rounds."""
    vectors = (spark.read.parquet(f"{data_dir}/embeddings.parquet")
               .select(F.col("vec_id").alias("id"), quantized("embedding", 1024).alias("vector")))
    return cluster(vectors, width=64, k=8, rounds=10, seed=3).withColumnRenamed("id", "vec_id")
