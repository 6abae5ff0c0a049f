"""Keyed upsert (slowly changing dimension, type 1) on immutable files.

New keys are inserted; a batch row whose key exists replaces the whole target row,
even with NULLs or an older date; target rows whose key is not in the batch stay.
NULL keys never match, so a NULL-key batch row is always added. The result is
``target ANTI JOIN batch-keys UNION batch``: one shuffle of both sides on the key
(or a broadcast of the batch keys when they are small enough for the planner).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .latest import latest_per_key


def upsert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Target after applying a batch with at most one row per non-NULL key."""
    batch_keys = batch.select(F.col(key).alias("_key")).where(F.col("_key").isNotNull())
    kept = target.join(batch_keys, target[key] == batch_keys["_key"], "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def with_changes(base: DataFrame, changes: DataFrame, key: str, upserts: int | None = None) -> DataFrame:
    """``base`` after a series of upserts whose rows are kept apart in ``changes``.

    ``changes`` holds the columns of ``base`` and ``_change``, the number of the upsert that
    a row came with. Of each non-NULL key the row of the latest upsert counts; rows with
    a NULL key all count. The rows of a single upsert (``upserts`` = 1) have different keys
    and need no ranking. While the changed keys are few, the planner sends them to the
    rows of ``base``, which then are neither shuffled nor sorted.
    """
    keyed = F.col(key).isNotNull()
    latest = changes.where(keyed)
    if upserts != 1:
        latest = latest_per_key(latest, [key], [F.col("_change").desc()])
    changed = changes.where(keyed).select(F.col(key).alias("_key"))
    kept = base.join(changed, base[key] == changed["_key"], "left_anti")
    return (kept.unionByName(latest.select(*base.columns))
            .unionByName(changes.where(~keyed).select(*base.columns)))
