"""Declarative column rules evaluated as Spark aggregates.

Rules follow the usual data-test counting: ``not_null`` counts NULL rows;
``unique`` counts distinct non-NULL values occurring more than once;
``relationships`` counts child rows whose non-NULL value has no equal value in the
referenced column; ``max_length`` counts non-NULL values longer than the limit in
code points once trailing spaces are removed. Row-wise rules of one table are
folded into a single aggregation pass; key rules become one aggregate or one
anti-join each. The result has one row per rule.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCHEMA = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("failures", T.LongType()),
])


@dataclass(frozen=True)
class Rule:
    rule_id: int
    table_name: str
    column_name: str
    rule: str
    ref_table: str | None = None
    ref_column: str | None = None
    max_length: int | None = None


def rules_from_table(rules: DataFrame, rule_ids=None) -> list[Rule]:
    """Load declared rules; the rule table is a short, fixed list, so collecting it is bounded."""
    df = rules if rule_ids is None else rules.where(F.col("rule_id").isin(list(rule_ids)))
    return [Rule(int(r["rule_id"]), r["table_name"], r["column_name"], r["rule"], r["ref_table"],
                 r["ref_column"], None if r["max_length"] is None else int(r["max_length"]))
            for r in df.collect()]


def not_null_count(column: str):
    return F.count_if(F.col(column).isNull())


def length_violation_count(column: str, max_length: int):
    return F.count_if(F.length(F.rtrim(F.col(column))) > max_length)


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values of ``column`` that occur more than once, as one count."""
    repeated = (df.where(F.col(column).isNotNull()).groupBy(column).count()
                .where(F.col("count") > 1))
    return repeated.agg(F.count(F.lit(1)).alias("failures"))


def relationship_failures(child: DataFrame, column: str, parent: DataFrame, ref_column: str) -> DataFrame:
    """Rows of ``child`` whose non-NULL value is not in ``parent``; each distinct value is looked up once."""
    refs = parent.select(F.col(ref_column).alias("_ref"))
    values = (child.select(F.col(column).alias("_value")).where(F.col("_value").isNotNull())
              .groupBy("_value").agg(F.count(F.lit(1)).alias("_rows")))
    orphans = values.join(refs, F.col("_value") == F.col("_ref"), "left_anti")
    return orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("failures"))


def evaluate(spark: SparkSession, rules: list[Rule], tables: dict[str, DataFrame]) -> DataFrame:
    """One row ``(rule_id, failures)`` per rule."""
    parts: list[DataFrame] = []
    row_rules: dict[str, list[Rule]] = defaultdict(list)
    for r in rules:
        if r.rule in ("not_null", "max_length"):
            row_rules[r.table_name].append(r)
        elif r.rule == "unique":
            parts.append(unique_failures(tables[r.table_name], r.column_name)
                         .select(F.lit(r.rule_id).cast("long").alias("rule_id"), "failures"))
        elif r.rule == "relationships":
            if r.ref_table and r.ref_column:
                failures = relationship_failures(tables[r.table_name], r.column_name, tables[r.ref_table], r.ref_column)
            else:  # without a referenced column no value has an equal in it
                failures = tables[r.table_name].agg(F.count(r.column_name).alias("failures"))
            parts.append(failures.select(F.lit(r.rule_id).cast("long").alias("rule_id"), "failures"))
        else:
            raise ValueError(f"unknown rule {r.rule!r} (rule {r.rule_id})")
    for table, rs in row_rules.items():
        aggs = [(not_null_count(r.column_name) if r.rule == "not_null"
                 else length_violation_count(r.column_name, r.max_length)).alias(f"r{r.rule_id}")
                for r in rs]
        counts = tables[table].agg(*aggs)
        stacked = F.inline(F.array(*[F.struct(F.lit(r.rule_id).cast("long").alias("rule_id"),
                                              F.col(f"r{r.rule_id}").cast("long").alias("failures"))
                                     for r in rs]))
        parts.append(counts.select(stacked))
    if not parts:
        return spark.createDataFrame([], REPORT_SCHEMA)
    out = reduce(DataFrame.unionByName, [p.select(F.col("rule_id").cast("long"), F.col("failures").cast("long"))
                                         for p in parts])
    return out


def with_verdict(report: DataFrame) -> DataFrame:
    return report.withColumn("passed", F.col("failures") == 0)
