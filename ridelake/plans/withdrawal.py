"""Take back a load that turned out bad."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..layout import FEED_COLUMNS
from ..warehouse import STAGING, TYPED, Warehouse
from .typed import cast_stage, good_rows, latest_bookings


def withdraw_load(wh: Warehouse, load_id: int | None = None) -> DataFrame:
    """Undo a load in the typed table, remove its rows from staging and mark it withdrawn.

    Each booking that the load held gets the row that the other applied loads give it, or
    none if they lack it. All other bookings stay. Without ``load_id`` the latest applied
    load is taken; if none was applied, nothing changes. The typed table is written first
    and staging second, so a run that stops in between can simply be repeated.
    """
    log = wh.load_log()
    applied = log.where("applied_at is not null").select("load_id")
    if load_id is None:
        load_id = applied.agg(F.max("load_id")).first()[0]
    if load_id is None:
        return wh.typed()
    staging = wh.staging()
    mine = F.col("load_id") == F.lit(load_id)
    keys = wh.store.replace("withdrawn_keys", good_rows(cast_stage(staging.where(mine), wh.layout))
                            .where("booking_id is not null").select("booking_id").distinct())
    others = staging.where(~mine).join(applied, "load_id", "left_semi")
    restored = latest_bookings(good_rows(cast_stage(others, wh.layout)).join(keys, "booking_id", "left_semi"))
    kept = wh.typed().join(keys, "booking_id", "left_anti")
    table = wh.store.replace(TYPED, kept.select(*FEED_COLUMNS).union(restored.select(*FEED_COLUMNS)))
    wh.store.replace(STAGING, staging.where(~mine))
    wh.mark_withdrawn(load_id)
    return table
