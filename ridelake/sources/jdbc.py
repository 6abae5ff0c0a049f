"""Bulk append of staged rows into an external relational database table.

Spark's JDBC writer commits each partition separately, so a failure part way
would leave some partitions' rows behind. The rows are therefore written in
parallel to a private staging table first; one ``INSERT ... SELECT`` then moves
them into the target inside a single database transaction, and the staging
table is dropped. The target is created with unbounded text columns if absent.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..layout import FEED_COLUMNS


def _execute(spark, url: str, properties: dict, statements: list[str]) -> None:
    """Run statements in one transaction over a JDBC connection opened on the driver."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def bulk_append(df: DataFrame, url: str, table: str, properties: dict | None = None,
                schema_name: str | None = None) -> None:
    """Append every row of ``df`` (the 21 feed columns as text) to ``table``: all or none."""
    props = dict(properties or {})
    spark = df.sparkSession
    target = f"{schema_name}.{table}" if schema_name else table
    staging = f"{target}_load_{uuid.uuid4().hex[:10]}"
    columns = ", ".join(FEED_COLUMNS)
    if schema_name:
        _execute(spark, url, props, [f"CREATE SCHEMA IF NOT EXISTS {schema_name}"])
    rows = df.select(*(F.col(c).cast("string").alias(c) for c in FEED_COLUMNS))
    # Text columns get the database's own type for text of any length.
    rows.limit(0).write.mode("append").jdbc(url, target, properties=props)
    rows.write.mode("errorifexists").jdbc(url, staging, properties=props)
    try:
        _execute(spark, url, props, [f"INSERT INTO {target} ({columns}) SELECT {columns} FROM {staging}"])
    finally:
        _execute(spark, url, props, [f"DROP TABLE {staging}"])


def read_table(spark, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=dict(properties or {}))
