"""Near-duplicate documents: an exact Jaccard join of word n-gram sets.

Two documents are linked when ``100 * |A & B| >= percent * |A | B|`` for their sets
of distinct word shingles. The join follows the prefix-filtering scheme:

* All shingles are put into one global order, rare ones first. The order comes from
  counts of all documents' shingles in a table of fixed size.
* Two linked documents share a shingle among the first few (the prefix) of both, so
  only shingles that occur in the prefixes of different documents make candidates.
* A candidate is dropped when the sizes differ too much (length filter), when the
  shared shingle comes too late in either document for enough others to follow
  (positional filter), or when the numbers of shingles per hash range differ too much
  (suffix filter). None of these drops a pair that is linked.
* What remains is verified on the whole sets, once per pair.

Prefixes hold 48 of a shingle's 64 bits, as less is shuffled then. Two that are equal by chance
make one more candidate; the verification drops it.

Groups of copies do not produce all their pairs. Documents with equal sets are one
node. Of the others, each is first compared with one pivot per prefix shingle, the
document in which fewest rarer shingles come before it; that joins most of a group.
Only documents that are still in different components are then compared with each
other, so no link that could change a component is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from .components import components
from .saved import saved
from .words import mix, scan, shingle_set, slices

COUNT_BITS = 20
"""The table of shingle counts has 2^20 cells (4 MB), whatever the size of the corpus."""

RANGES = 16
"""Hash ranges whose shingle counts the suffix filter compares."""

_PARTS = [f"part{i}" for i in range(RANGES // 4)]
"""Columns with the counts of four ranges each, 16 bits a count; higher counts are set to 65535,
which can only make two sets look more alike."""

_SETS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("n", T.IntegerType()),
                      T.StructField("content", T.LongType()), *(T.StructField(p, T.LongType()) for p in _PARTS),
                      T.StructField("prefix", T.ArrayType(T.LongType()))])


def _cells(shingle_hashes: np.ndarray) -> np.ndarray:
    return (shingle_hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def _sets(batches: Iterator[pa.RecordBatch], size: int):
    """Document ids and shingle sets, slice by slice."""
    for batch, texts in slices(batches, "text"):
        hashes, first = scan(texts, lower=True)
        yield (batch.column("doc_id").to_pylist(),
               [shingle_set(hashes[first[i]:first[i + 1]], size) for i in range(len(texts))])


def shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How many document sets hold the shingles of each cell, over all documents."""
    def count(batches):
        total = np.zeros(1 << COUNT_BITS, dtype=np.uint32)
        for _, sets in _sets(batches, size):
            total += np.bincount(_cells(np.concatenate(sets)), minlength=len(total)).astype(np.uint32)
        yield pa.RecordBatch.from_pydict({"counts": pa.array([total.tobytes()], pa.binary())})

    parts = docs.mapInArrow(count, "counts binary").rdd.map(lambda r: np.frombuffer(r[0], np.uint32))
    if parts.getNumPartitions() == 0:
        return np.zeros(1 << COUNT_BITS, dtype=np.uint32)
    # Levels of eight: the driver receives a few tables, however many partitions there are.
    return parts.treeReduce(lambda a, b: a + b, depth=max(2, math.ceil(math.log(parts.getNumPartitions(), 8))))


def document_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: set size, a hash of the whole set, counts per range, and the prefix, rarest first."""
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, size))

    def build(batches):
        for ids, sets in _sets(batches, size):
            rows = []
            for doc_id, s in zip(ids, sets):
                keep = len(s) - -(-percent * len(s) // 100) + 1 if len(s) else 0
                order = np.lexsort((s, counts.value[_cells(s)]))[:keep]
                parts = np.minimum(np.bincount((s & np.uint64(RANGES - 1)).astype(np.int64), minlength=RANGES), 65535)
                content = mix(np.array([mix(s).sum() + np.uint64(len(s))], dtype=np.uint64))
                rows.append((doc_id, len(s), int(content.view(np.int64)[0]), *parts.astype("<u2").view(np.int64).tolist(),
                             (s[order] >> np.uint64(16)).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int32(), pa.int64(), *[pa.int64()] * len(_PARTS), pa.list_(pa.int64())))],
                names=_SETS.names)

    return docs.mapInArrow(build, _SETS)


def _needed(n1: Column, n2: Column, percent: int) -> Column:
    """Fewest common shingles with which sets of these sizes are linked."""
    return F.ceil(F.lit(percent) * (n1 + n2) / F.lit(100 + percent))


def _may_link(percent: int) -> Column:
    """Length, positional and suffix filter for occurrences ``x`` and ``y`` of one prefix shingle.

    ``before`` counts the rarer shingles of the document that occur in other prefixes,
    ``after`` all its shingles that follow. A rarer one that no other prefix holds cannot
    be in the other document.
    """
    n1, n2 = F.col("x.n"), F.col("y.n")
    needed = _needed(n1, n2, percent)
    count = lambda side, part, i: F.shiftright(f"{side}.{part}", 16 * i).bitwiseAND(F.lit(65535))
    apart = sum((F.abs(count("x", p, i) - count("y", p, i)) for p in _PARTS for i in range(4)), F.lit(0))
    return ((100 * F.least(n1, n2) >= percent * F.greatest(n1, n2))
            & (F.least("x.before", "y.before") + 1 + F.least("x.after", "y.after") >= needed)
            & (apart <= n1 + n2 - 2 * needed))


def _pairs(joined: DataFrame) -> DataFrame:
    return joined.select(F.least("x.node", "y.node").alias("a"),
                         F.greatest("x.node", "y.node").alias("b")).distinct()


def _verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose whole sets reach the similarity.

    Only texts that occur in a pair are read into sets; the written list of their ids
    lets Spark send it to the texts instead of moving them, while it is small.
    """
    ids = saved(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "pair-members")

    def whole(batches):
        for found, sets in _sets(batches, size):
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()),
                                              pa.array([s.tobytes() for s in sets], pa.binary())],
                                             names=["doc_id", "members"])

    def check(batches):
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("set_a").to_pylist(), batch.column("set_b").to_pylist()):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                both = np.sort(np.concatenate([a, b]))
                common = int((both[1:] == both[:-1]).sum())
                linked.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    sets = saved(docs.join(ids, "doc_id", "left_semi").mapInArrow(whole, "doc_id long, members binary"),
                 "whole-sets")
    return (pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
            .mapInArrow(check, "a long, b long"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have a Jaccard similarity of ``percent``.

    ``docs`` needs ``doc_id`` (whole number, unique) and ``text``; other columns are ignored.
    Returns one row per document: ``doc_id``, ``n_shingles`` (its number of distinct
    shingles) and ``component_id`` (the least document id reachable over links, itself
    included). Words are split at white space, with A-Z lower-cased. A text with fewer
    than ``size`` words is one shingle; a null or empty text has none and is linked with
    nothing. An empty table gives an empty result; rows with a null id are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    own = saved(document_sets(docs, size, percent), "shingle-sets")
    nodes = saved(own.where("n > 0").groupBy("content").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")), "set-nodes")
    copies = saved(own.join(nodes.where("copies > 1"), "content").where("doc_id <> node").select("doc_id"), "equal-sets")
    single = own.where("n > 0").join(copies, "doc_id", "left_anti").withColumnRenamed("doc_id", "node")

    tokens = single.select("node", F.posexplode("prefix").alias("pos", "token"))
    shared = saved(tokens.groupBy("token").count().where("count > 1").select("token"), "shared-tokens")
    rarest_first = Window.partitionBy("node").orderBy("pos")
    places = saved(tokens.join(shared, "token").withColumn("before", F.row_number().over(rarest_first) - 1)
                   .withColumn("previous", F.lag("token").over(rarest_first))
                   .join(single.select("node", "n", *_PARTS), "node")
                   .select("token", "node", "n", *_PARTS, "before", "previous",
                           (F.col("n") - F.col("pos") - 1).alias("after"), "pos"), "shared-places")

    pivots = saved(places.groupBy("token").agg(F.min(F.struct("pos", "node", "n", *_PARTS, "before", "after"))
                                               .alias("p")).select("token", "p.*"), "pivots")
    first = saved(_pairs(places.alias("x").join(pivots.alias("y"), "token")
                         .where(F.col("x.node") != F.col("y.node")).where(_may_link(percent))), "pivot-pairs")
    links = saved(_verified(first, docs, size, percent), "pivot-links")

    joined = saved(components(links, "a", "b"), "pivot-components")
    placed = saved(places.join(joined, "node", "left")
                   .withColumn("component", F.coalesce("component", "node")), "placed")
    split = saved(placed.join(pivots.select("token", F.col("node").alias("pivot")), "token")
                  .join(joined.select(F.col("node").alias("pivot"), F.col("component").alias("main")),
                        "pivot", "left")
                  .where(F.col("component") != F.coalesce("main", "pivot"))
                  .drop("pivot", "main"), "outside-pivots")
    # Two documents that also share the shingle before this one have met there already.
    met = F.coalesce(F.col("x.previous") == F.col("y.previous"), F.lit(False))
    rest = _pairs(split.alias("x").join(placed.alias("y"), "token")
                  .where((F.col("x.component") != F.col("y.component")) & ~met).where(_may_link(percent)))
    more = _verified(saved(rest.join(first, ["a", "b"], "left_anti"), "other-pairs"),
                     docs, size, percent)
    final = saved(components(joined.toDF("a", "b").union(more), "a", "b"), "set-components")

    groups = saved(nodes.join(final, "node", "left")
                   .select("content", F.coalesce("component", "node").alias("component")), "set-groups")
    return (own.select("doc_id", F.col("n").cast("long").alias("n_shingles"), "content")
            .join(groups, "content", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def duplicate_groups(spark, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents: 4-word shingles, similarity 0.85 or more."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), size=4, percent=85)
