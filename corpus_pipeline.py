"""From raw documents to training batches: filter, deduplicate, decontaminate, mask, pack.

Each stage takes the documents its predecessor kept and is written before the next one
reads them, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import decontaminate, length_buckets, ngram_join, personal_data, toxicity
from ridelake.llm.saved import saved


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the severity model, learned from the labels, finds harmless."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("grade"))
    return toxicity.harmless(docs, toxicity.train(docs, labels))


ROW = "near_duplicates_row"


def _numbered_rows(docs: DataFrame) -> DataFrame:
    """Different rows of ``docs``, each with a number of its own in ``ROW``.

    That is its id; of several rows with the same id only one gets it. The others and rows
    without an id are numbered after all ids.
    """
    repeated = saved(docs.groupBy(F.col("doc_id").alias("again")).count().where("count > 1 or again is null"), "repeated-ids")
    if repeated.isEmpty():
        return docs.withColumn(ROW, F.col("doc_id"))
    same = docs.doc_id.eqNullSafe(repeated.again)
    others = saved(docs.join(repeated, same, "left_semi").distinct()
                   .withColumn(ROW, F.monotonically_increasing_id() + F.lit(1 << 62)), "rows-with-repeated-ids")
    first = others.where("doc_id is not null").groupBy("doc_id").agg(F.min(ROW).alias("first")).select("first")
    others = (others.join(first, others[ROW] == first["first"], "left")
              .select(*docs.columns, F.when(first["first"].isNotNull(), F.col("doc_id")).otherwise(others[ROW]).alias(ROW)))
    return saved(docs.join(repeated, same, "left_anti").withColumn(ROW, F.col("doc_id")).union(others), "numbered-rows")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the least id; all others and every repeated row go."""
    rows = _numbered_rows(docs)
    groups = ngram_join.near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text"), size=5, percent=80)
    copies = saved(groups.where("component_id <> doc_id").select(F.col("doc_id").alias(ROW)), "near-copies")
    return rows.join(copies, ROW, "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    leaks = decontaminate.leaked_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(saved(leaks.select("doc_id").distinct(), "leaking-documents"), "doc_id", "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.masked(docs, personal_data.train(docs)).withColumn("n_chars", F.length("text").cast("long"))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its length bucket and training batch."""
    return length_buckets.pack(docs, whole=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder.

    Returns the kept documents with their masked texts, ``n_tokens``, ``padded_to`` and ``batch``.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
