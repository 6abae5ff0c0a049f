"""Exact nearest vectors by inner product: tiles of queries against shards of vectors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TILE = 4096
"""Queries of a tile, on average."""

SHARD = 16384
"""Vectors of a shard, on average. A task holds one tile and one shard."""

FAN = 32
"""Lists that one step of the merge joins per query."""


def quantized(vector: str, scale: int = 256):
    """``floor(scale * x)`` per component; null if the vector or a component is null, NaN or infinite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in rising order, each once, and their vectors."""
    ids, at = np.unique(table.column("id").to_numpy(), return_index=True)
    vectors = table.column("vector").combine_chunks()
    return ids, vectors.flatten().to_numpy().reshape(len(vectors), -1)[at]


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point where no sum can be rounded, else as whole numbers."""
    largest = a.shape[1] * float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0))
    if largest < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    if largest < 2**62:
        return a @ b.T
    limits = np.iinfo(np.int64)
    return np.clip(a.astype(object) @ b.astype(object).T, limits.min, limits.max).astype(np.int64)


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, itself left out.

    Both tables need ``id`` (whole number) and ``vector`` (array of whole numbers); null ids
    and vectors take no part, and vectors are only compared with those of the same length.
    Returns ``query_id, rank`` (from 1)``, vec_id, score``; equal scores go to the smaller
    id. A query with fewer than ``k`` others gets all. Of rows with the same id one counts.
    Scores beyond 64 bits are set to the largest such number. An empty table on either
    side gives an empty result.

    Every tile of queries meets every shard once, in a task of its own. A task multiplies
    the two matrices and keeps ``k`` results per query; these lists are merged in a tree.
    """
    usable = "id is not null and vector is not null"
    queries, vectors = (t.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<long>").alias("vector"))
                        .where(usable).withColumn("width", F.size("vector")) for t in (queries, vectors))
    tiles, shards = (max(1, math.ceil(t.count() / size)) for t, size in ((queries, TILE), (vectors, SHARD)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("tile", part(tiles)).withColumn("shard", every(shards))
    right = vectors.withColumn("shard", part(shards)).withColumn("tile", every(tiles))

    def best(tile: pa.Table, shard: pa.Table) -> pa.Table:
        rows = []
        if len(tile) and len(shard):
            asked, q = _matrix(tile)
            ids, v = _matrix(shard)
            for begin in range(0, len(asked), 256):
                for query, scores in zip(asked[begin:], _products(q[begin:begin + 256], v)):
                    least = np.partition(scores, -k - 1)[-k - 1] if len(scores) > k + 1 else scores.min()
                    found = np.flatnonzero(scores >= least)
                    found = found[ids[found] != query]
                    found = found[np.argsort(-scores[found], kind="stable")[:k]]
                    rows.append((np.full(len(found), query), ids[found], scores[found]))
        columns = [np.concatenate(c) for c in zip(*rows)] or [np.empty(0, np.int64)] * 3
        number = shard.column("shard")[0].as_py() if len(shard) else 0
        return pa.table([*columns, np.full(len(columns[0]), number, np.int32)],
                        names=["query_id", "vec_id", "score", "shard"])

    keys = ["width", "tile", "shard"]
    found = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
             .applyInArrow(best, "query_id long, vec_id long, score long, shard int"))
    while True:
        shards = math.ceil(shards / FAN)
        order = Window.partitionBy("query_id", "shard").orderBy(F.desc("score"), "vec_id")
        found = (found.withColumn("shard", F.floor(F.col("shard") / FAN).cast("int"))
                 .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
        if shards == 1:
            return found.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, data_dir: str) -> DataFrame:
    """The five nearest of all embeddings for every fiftieth one."""
    vectors = (spark.read.parquet(f"{data_dir}/embeddings.parquet")
               .select(F.col("vec_id").alias("id"), quantized("embedding").alias("vector")))
    return top_k(vectors.where("id % 50 = 0"), vectors, k=5)
