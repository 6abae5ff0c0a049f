"""Find benchmark items that leaked into documents: SimHash windows, then exact similarity.

Only DataFrame functions are used, so all of it runs inside Spark's own engine.

1. Every text is turned into hashes of five consecutive words. A join with those of the
   benchmark finds the places where an item could stand; a passage that shares none of
   them has a similarity of zero.
2. At each such place a window of the item's size is cut out and gets a SimHash, 64 bits
   of which few differ between similar windows.
3. The bits are dealt to ``RADIUS + 1`` blocks. Two fingerprints that differ in at most
   ``RADIUS`` bits agree in one block at least, so joins on the blocks find all of them. A
   window only meets the items that share the shingle for which it was cut.
4. Each candidate is verified: the Jaccard similarity of the two lists of shingles, each
   shingle weighted by how often it occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .saved import saved

WORDS = 5
"""Words of a shingle."""

RADIUS = 19
"""Bits in which the fingerprints of an item and a leaked copy may differ. At a similarity of
0.8 they differ in about 10 of 64 bits, and in over 19 with a chance of less than 0.001."""

BROADCAST_SHINGLES = 1_000_000
"""Up to so many benchmark shingles (about 20 MB) are sent to all executors; more are joined by key."""


def _shingles(text: str) -> Column:
    """Per word of a text the hash of the ``WORDS`` words from there on, without the cut-off last ones.

    The split text is bound to a variable of an outer ``transform``, so it is made once.
    """
    words = F.array_remove(F.split(F.lower(F.col(text)), r"[\x20\x09-\x0D]+"), "")
    hashed = F.transform(F.array(words), lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - (WORDS - 1), F.lit(0))),
        lambda x, i: F.xxhash64(x, *(F.get(w, i + j) for j in range(1, WORDS)))))
    return F.get(hashed, 0)


def _simhash(shingles: str) -> Column:
    """64 bits; each is 1 if most of the shingles' hashes have it."""
    def bit(b: Column) -> Column:
        votes = F.aggregate(shingles, F.lit(0), lambda n, h: n + F.when(F.getbit(h, b) == 1, 1).otherwise(-1))
        return F.when(votes > 0, F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda all_, b: all_.bitwiseOR(bit(b)))


def _blocks(fingerprint: str) -> Column:
    """The fingerprint's ``RADIUS + 1`` blocks of bits, each with its number."""
    cuts = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.explode(F.array(*(
        F.struct(F.lit(i).alias("block"),
                 F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("bits"))
        for i, (low, high) in enumerate(zip(cuts, cuts[1:])))))


def _common(a: str, b: str) -> Column:
    """Size of the common part of two lists, each shingle as often as it occurs in both."""
    times = lambda shingles, x: F.size(F.filter(shingles, lambda y: y == x))
    return F.aggregate(F.array_distinct(a), F.lit(0),
                       lambda n, x: n + F.least(times(F.col(a), x), times(F.col(b), x)))


def leaked_items(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Benchmark items that stand in documents, whole or with small changes.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``;
    other columns are ignored. Returns one row per document and item that occurs in it:
    ``doc_id``, ``item_id``, ``similarity`` of the most similar window, its first word
    ``start`` (from 0; the first of several alike) and ``n_words``. For every shingle that an
    item shares with a text, the window compared with it has the item's size and begins where
    the item would begin if nothing before the shingle were added or missing; what would lie
    beyond the text's beginning or end is cut off. Case and white space do not count. Null texts, and items of fewer than five words, match nothing. Repeated
    rows of either table give one row, and an empty table on either side an empty result.
    """
    items = saved(benchmark.select("item_id", _shingles("text").alias("item"))
                  .where(F.size("item") > 0).distinct(), "benchmark-items")
    places = saved(items.select("item_id", F.size("item").alias("size"), F.posexplode("item").alias("at", "shingle")), "benchmark-shingles")
    if places.count() <= BROADCAST_SHINGLES:
        places = F.broadcast(places)

    texts = docs.select("doc_id", "text").where("text is not null")
    found = (texts.select("doc_id", F.posexplode(_shingles("text")).alias("pos", "shingle")).join(places, "shingle")
             .select("doc_id", (F.col("pos") - F.col("at")).alias("start"), "size", "item_id").distinct())
    found = saved(found, "leak-places")
    wanted = saved(found.groupBy("doc_id").agg(F.collect_set(F.struct("start", "size")).alias("places")), "leak-windows-wanted")

    windows = (texts.join(wanted, "doc_id")
               .select("doc_id", "places", _shingles("text").alias("all"))
               .select("doc_id", F.explode(F.transform("places", lambda p: F.struct(
                   p["start"].alias("start"), p["size"].alias("size"),
                   F.slice("all", F.greatest(p["start"], F.lit(0)) + 1, p["size"] + F.least(p["start"], F.lit(0))).alias("window")))).alias("w"))
               .select("doc_id", "w.*").withColumn("print", _simhash("window")))
    windows = saved(windows, "leak-windows")
    known = saved(items.withColumn("size", F.size("item")).withColumn("item_print", _simhash("item")), "item-prints")

    near = (windows.select("doc_id", "start", "size", "print").join(found, ["doc_id", "start", "size"])
            .select("*", _blocks("print").alias("b"))
            .join(known.select("item_id", "item_print", _blocks("item_print").alias("b")), ["item_id", "b"])
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .select("doc_id", "start", "size", "item_id").distinct())
    checked = (near.join(windows, ["doc_id", "start", "size"]).join(known.select("item_id", "size", "item"), ["item_id", "size"])
               .withColumn("common", _common("item", "window"))
               .withColumn("similarity", F.col("common") / (F.size("item") + F.size("window") - F.col("common")))
               .where(F.col("similarity") >= similarity))
    best = F.max(F.struct("similarity", (-F.greatest("start", F.lit(0))).alias("back"),
                          (F.col("size") + F.least("start", F.lit(0))).alias("size")))
    return (checked.groupBy("doc_id", "item_id").agg(best.alias("best"))
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.back")).alias("start"),
                    (F.col("best.size") + WORDS - 1).alias("n_words")))


def benchmark_leaks(spark, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, over all documents and items."""
    return leaked_items(spark.read.parquet(f"{data_dir}/documents.parquet"),
                        spark.read.parquet(f"{data_dir}/benchmark.parquet"))
