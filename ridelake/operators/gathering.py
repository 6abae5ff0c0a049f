"""Bring rows with equal keys together in tasks of bounded size.

A window, a ``distinct`` or a count of distinct values first sorts or hashes whatever one
input task read, and a task reads at least one row group of a file, however many rows
that holds. Rows that are moved by their key beforehand are sorted or hashed once, and the
number of tasks follows the number of rows, so the memory of a task stays the same as
tables grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

ROWS_PER_TASK = 250_000


def task_count(rows: int, per_task: int = ROWS_PER_TASK) -> int:
    return rows // per_task + 1


def gathered(df: DataFrame, rows: int, *keys: str | Column, per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df``, of about ``rows`` rows, partitioned by ``keys``; Spark merges the partitions of small tables."""
    tasks = task_count(rows, per_task)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys) if tasks > usual else df.repartition(*keys)
