"""Mix sources of documents to target weights.

Each source's documents are laid end to end in random order and cut into blocks of equally many
words. A source's target is a quota of blocks; the last one is cut to the word. A splitting tree
deals the quotas to the output shards: at every node the blocks of the left half are drawn at
random from all blocks that the node has left (a multivariate hypergeometric draw), so that
shards are equally large, differ as random samples do, and together use each quota exactly.
Every node has its own random numbers, so the task that makes a shard finds its way down
the tree alone. The blocks behind a shard's numbers come from a random order of the source's
blocks, in which no block stands twice before all have been used. Shards are then put in random
order by themselves.

Nothing depends on how the rows are spread over partitions, so reruns give the same mix.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .saved import saved
from .words import Places, mix as scramble, slices

BLOCK = 1 << 15
"""Words of a block."""

SHARD = 1 << 10
"""Blocks of an output shard, at most."""

CHUNK = 5_000
"""Documents of a source that are numbered by one task, on average."""

WEIGHTS = (5, 2, 1)
"""Weights of the sources in the order of their names, repeating."""


@dataclass(frozen=True)
class Source:
    """A source's words, and how many of them (repeats counted) the mix should take."""
    name: str | None
    size: int
    target: float


def targets(sizes: dict[str | None, int], weights=WEIGHTS, share: float = 1.5, most: float = 2.0) -> list[Source]:
    """Share ``share`` times all words among the sources by weight, none above ``most`` times its size.

    What a source cannot take goes to the others by weight. Sources are ordered by name
    (code points), null last; the weights repeat in that order.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, held = min(share, most) * sum(sizes.values()), sum(weight.values())
    target = {}
    for s in sorted(names, key=lambda s: sizes[s] / weight[s]):  # those that fill up first
        target[s] = min(most * sizes[s], left * weight[s] / held)
        left, held = left - target[s], held - weight[s]
    return [Source(s, sizes[s], target[s]) for s in names]


def _order(numbers: np.ndarray, count: int, seed: int) -> np.ndarray:
    """A random order of 0 to ``count - 1``, given at ``numbers``: four Feistel rounds, repeated until in range."""
    half = max(1, math.ceil(math.log2(max(count, 2)) / 2))
    low = np.uint64((1 << half) - 1)
    out, open_ = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(open_):
        a, b = out[open_] >> np.uint64(half), out[open_] & low
        for turn in range(4):
            key = np.uint64((seed * 4 + turn) * 0x9E3779B97F4A7C15 % 2**64)
            a, b = b, a ^ (scramble(b + key) & low)
        out[open_] = a << np.uint64(half) | b
        open_ = open_[out[open_] >= count]
    return out.astype(np.int64)


def _dealt(quotas: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The first block number and the number of blocks that ``shard`` gets of every source."""
    first, count = np.zeros_like(quotas), quotas
    begin, end = 0, shards
    while end - begin > 1:
        middle, total = (begin + end) // 2, int(count.sum())
        random = np.random.Generator(np.random.Philox(key=[seed, begin << 32 | end]))
        left = random.multivariate_hypergeometric(count, total * (middle - begin) // (end - begin), method="marginals")
        if shard < middle:
            count, end = left, middle
        else:
            first, count, begin = first + left, count - left, middle
    return first, count


def _draws(sources: list[Source], block: int, shards: int, seed: int):
    """A function that gives for shard numbers the blocks they draw and how many words of each."""
    words = np.array([round(s.target) for s in sources], dtype=np.int64)
    size = np.array([max(1, s.size) for s in sources], dtype=np.int64)
    blocks = -(-size // block)
    quotas = words // size * blocks + -(-(words % size) // block)

    def draw(tables):
        for table in tables:
            for shard in table["id"]:
                first, count = _dealt(quotas, shards, int(shard), seed)
                for s in np.flatnonzero(count):
                    number = np.arange(first[s], first[s] + count[s])
                    turn, rank = np.divmod(number, blocks[s])
                    limit = np.minimum(block, words[s] - turn * size[s] - rank * block)
                    at = rank.copy()  # the last block is shorter and always comes last
                    for t in np.unique(turn):
                        moved = (turn == t) & (rank < blocks[s] - 1)
                        at[moved] = _order(rank[moved], int(blocks[s]) - 1, seed + 31 * int(t) + 1009 * int(s))
                    yield pd.DataFrame({"source_no": np.int32(s), "block": at, "turn": turn.astype(np.int32),
                                        "limit": limit, "shard": np.int32(shard)})

    return draw


def sized(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with a number of its own, ``row``, and its number of words, ``size``."""
    def count(batches):
        for batch, texts in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("source"),
                                              pa.array(np.diff(Places(texts).first).astype(np.int64))], names=["doc_id", "source", "size"])

    return saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), "text")
                 .mapInArrow(count, "doc_id long, source string, size long")
                 .withColumn("row", F.monotonically_increasing_id()), "sized-documents")


def source_targets(rows: DataFrame, **how) -> list[Source]:
    """The targets of all sources of ``rows`` (from :func:`sized`). The driver holds one total per source."""
    return targets({r.source: r.size for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}, **how)


def _numbered(spark, sources: list[Source]) -> DataFrame:
    return F.broadcast(spark.createDataFrame([(s.name, i, s.size, float(s.target)) for i, s in enumerate(sources)],
                                             "name string, source_no int, source_size long, target double"))


def mix(rows: DataFrame, sources: list[Source], block: int = BLOCK, shard: int = SHARD, seed: int = 13) -> DataFrame:
    """Draw the mix from ``rows`` (from :func:`sized`).

    Returns one row per drawn passage: ``shard``, ``place`` (random, to sort a shard by), ``row``,
    ``doc_id``, ``turn`` (how often its block was used before), ``first_word`` (from 0) and
    ``n_words``. Only documents that lie on a block's end are cut. Documents without words, as
    with null or empty texts, are never drawn.
    """
    spark = rows.sparkSession
    shards = max(1, math.ceil(sum(s.target for s in sources) / (block * shard)))
    draws = saved(spark.range(shards, numPartitions=min(shards, 4096)).mapInPandas(
        _draws(sources, block, shards, seed), "source_no int, block long, turn int, limit long, shard int"), "drawn-blocks")

    chunks = max(1, math.ceil(rows.count() / CHUNK))
    lot = F.xxhash64(F.lit(seed), "doc_id")
    known = _numbered(spark, sources).select("name", "source_no")
    placed = (rows.where("size > 0").join(known, F.col("source").eqNullSafe(F.col("name")))
              .select("row", "doc_id", "size", "source_no", lot.alias("lot"), F.pmod(lot, F.lit(chunks)).alias("chunk")))
    before = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = saved(placed.groupBy("source_no", "chunk").agg(F.sum("size").alias("words"))
                   .withColumn("start", F.coalesce(F.sum("words").over(before), F.lit(0))).drop("words"), "chunk-starts")
    within = (Window.partitionBy("source_no", "chunk").orderBy("lot", "doc_id", "size", "row")
              .rowsBetween(Window.unboundedPreceding, -1))
    pieces = (placed.withColumn("inner", F.coalesce(F.sum("size").over(within), F.lit(0))).join(starts, ["source_no", "chunk"])
              .withColumn("begin", F.col("start") + F.col("inner")).withColumn("end", F.col("begin") + F.col("size"))
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("begin") / block), F.floor((F.col("end") - 1) / block)))))
    head, used = F.col("block") * block, F.col("block") * block + F.col("limit")
    first = F.greatest("begin", head)
    return (pieces.join(draws, ["source_no", "block"])
            .select("shard", F.xxhash64(F.lit(seed), "row", "turn", "block").alias("place"), "row", "doc_id", "turn",
                    (first - F.col("begin")).alias("first_word"), (F.least("end", used) - first).alias("n_words"))
            .where("n_words > 0"))


def write_shards(docs: DataFrame, path: str, **how) -> DataFrame:
    """Mix ``docs`` (``doc_id, source, text``) and write the passages' texts to ``path``, a folder per shard.

    ``how`` goes to :func:`targets`. ``doc_id`` must be unique here, as texts are found by it.
    Words are joined by one space. Each shard is one file, in random order. Returns the written table.
    """
    rows = sized(docs)
    passages = mix(rows, source_targets(rows, **how))
    words = F.regexp_extract_all("text", F.lit(r"([^\x20\x09-\x0D]+)"))
    texts = docs.select("doc_id", "source", "text").join(passages, "doc_id").select(
        "shard", "place", "doc_id", "source", "turn", F.array_join(F.slice(words, F.col("first_word").cast("int") + 1,
                                                                           F.col("n_words").cast("int")), " ").alias("text"))
    texts.repartition("shard").sortWithinPartitions("shard", "place").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.parquet(path)


def taken_words(docs: DataFrame, **how) -> DataFrame:
    """What a mix of ``docs`` (``doc_id, source, text``) takes of every document.

    Returns one row per row of ``docs``: ``doc_id, size`` (words), ``source_size, target`` (of its
    source) and ``taken`` (words in the mix, repeats counted; at most twice its size by default).
    Null ids, null sources (a source of their own), repeated rows and further columns are
    allowed. An empty table gives an empty result.
    """
    rows = sized(docs)
    sources = source_targets(rows, **how)
    taken = saved(mix(rows, sources).groupBy("row").agg(F.sum("n_words").alias("taken")), "taken-words")
    return (rows.join(_numbered(docs.sparkSession, sources), F.col("source").eqNullSafe(F.col("name")))
            .join(taken, "row", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_documents(spark, data_dir: str) -> DataFrame:
    """All documents mixed to one and a half times their words, with sources weighing 5, 2 and 1 in turn."""
    return taken_words(spark.read.parquet(f"{data_dir}/documents.parquet"))
