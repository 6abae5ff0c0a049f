"""Pack documents into training batches of similar length, with as little padding as possible."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .saved import saved

SHARD_ROWS = 50_000
"""Documents numbered in one task, on average."""


def best_edges(lengths: np.ndarray, counts: np.ndarray, totals: np.ndarray, buckets: int) -> list[int]:
    """Upper bucket edges, among the rising ``lengths``, with the least padding in total.

    ``counts`` documents with ``totals`` tokens together end at each length. Dynamic
    programming: the best split of the first ``j`` lengths into ``b`` buckets extends a best
    split of fewer lengths into ``b - 1``.
    """
    n = len(lengths)
    rows, tokens = np.concatenate([[0], np.cumsum(counts)]), np.concatenate([[0], np.cumsum(totals)])
    best, cuts = np.concatenate([[0.0], np.full(n, np.inf)]), []
    for _ in range(min(buckets, n)):
        cut, new = np.zeros(n + 1, dtype=int), np.full(n + 1, np.inf)
        for j in range(1, n + 1):
            padding = best[:j] + lengths[j - 1] * (rows[j] - rows[:j]) - (tokens[j] - tokens[:j])
            cut[j] = padding.argmin()
            new[j] = padding[cut[j]]
        best = new
        cuts.append(cut)
    edges, j = [], n
    for cut in reversed(cuts):
        if j:
            edges.append(int(lengths[j - 1]))
            j = cut[j]
    return edges[::-1]


def pack(docs: DataFrame, length: Column | None = None, buckets: int = 16, budget: int = 65536, whole: bool = False) -> DataFrame:
    """Assign every document to a length bucket and to a batch inside it.

    ``docs`` needs ``doc_id`` and what ``length`` reads, by default the bytes of ``text``, as
    byte-level models use them. Other columns are ignored, or with ``whole`` returned too (but for
    those named as a column of the result). Returns ``doc_id, n_tokens,
    padded_to`` (the bucket's upper edge) and ``batch`` (from 0 in each bucket). A batch
    holds as many documents as fit into ``budget`` padded tokens, and one at least; only a
    bucket's last batch may hold fewer. Null texts have a length of 0. Repeated rows are
    packed as often as they occur. An empty table gives an empty result.

    The edges minimise the padding of all documents. Lengths are counted in steps of at most
    1/128 of themselves, so the driver gets a few thousand counts for any corpus; each edge
    is a length that occurs.
    """
    length = F.octet_length("text") if length is None else length
    size = F.coalesce(length.cast("long"), F.lit(0).cast("long")).alias("n_tokens")
    sized = saved(docs.select("doc_id", size), "lengths")
    others = [c for c in docs.columns if c not in ("doc_id", "n_tokens", "padded_to", "batch")] if whole else []
    rows = docs.select("doc_id", size, F.struct(*others).alias("others")) if others else sized
    step = F.pow(F.lit(2), F.greatest(F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))) - 7, F.lit(0)))
    histogram = (sized.groupBy(F.ceil(F.col("n_tokens") / step).alias("k"), step.alias("step"))
                 .agg(F.max("n_tokens").alias("length"), F.count("*").alias("n"), F.sum("n_tokens").alias("total"))
                 .orderBy("length").collect())
    lengths, counts, totals = (np.array([r[c] for r in histogram], dtype=float) for c in ("length", "n", "total"))
    edges = best_edges(lengths, counts, totals, buckets)
    padded = F.coalesce(*(F.when(F.col("n_tokens") <= e, F.lit(e)) for e in edges), F.lit(0)).cast("long")

    shards = int(counts.sum() // SHARD_ROWS) + 1
    placed = (rows.withColumn("padded_to", padded).withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)))
              .withColumn("n", F.row_number().over(Window.partitionBy("padded_to", "shard").orderBy("doc_id", "n_tokens")) - 1))
    ahead = Window.partitionBy("padded_to").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = saved(sized.groupBy(padded.alias("padded_to"), F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard")).count()
                    .withColumn("before", F.coalesce(F.sum("count").over(ahead), F.lit(0))).drop("count"), "bucket-offsets")
    per_batch = F.greatest(F.floor(F.lit(budget) / F.greatest("padded_to", F.lit(1))), F.lit(1))
    return (placed.join(offsets, ["padded_to", "shard"])
            .select("doc_id", *(F.col("others")[c].alias(c) for c in others), "n_tokens", "padded_to",
                    F.floor((F.col("before") + F.col("n")) / per_batch).alias("batch")))


def packed_documents(spark, data_dir: str) -> DataFrame:
    """All documents in batches of 65,536 byte tokens, from 16 length buckets."""
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet"))
