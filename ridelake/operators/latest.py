"""Keep one whole row per key: the first row of each key in a given order.

This is ``DISTINCT ON (key) ... ORDER BY`` expressed as ``row_number() = 1`` over
a window. Spark plans it with a partial ``WindowGroupLimit`` before the shuffle,
which sorts each input partition. Where the number of rows is known, they are moved to
tasks of bounded size first and sorted once there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .gathering import gathered


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column],
                   rows: int | None = None) -> DataFrame:
    """Rows ranked first within each key by ``order``; NULL keys form one group.

    ``rows`` is about the number of rows of ``df`` and sets the number of tasks.
    """
    if rows is not None:
        df = gathered(df, rows, keys[0])
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def greatest_first(columns: Sequence[str]) -> list[Column]:
    """Descending order with NULL lowest, column by column."""
    return [F.col(c).desc_nulls_last() for c in columns]


def booking_order(feed_columns: Sequence[str], lineage: bool = True) -> list[Column]:
    """The booking tie-break: latest date (a NULL date first), then the greatest time and
    the greatest other feed values in feed order, NULL lowest; identical rows fall back to
    the lowest load and line."""
    rest = [c for c in feed_columns if c not in ("booking_date", "booking_time", "booking_id")]
    order = [F.col("booking_date").desc_nulls_first(), F.col("booking_time").desc_nulls_last()]
    order += greatest_first(rest)
    if lineage:
        order += [F.col("load_id").asc_nulls_last(), F.col("line_no").asc_nulls_last()]
    return order
