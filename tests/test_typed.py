"""Typed load: latest row per booking, upsert laws, strict casts, pending loads."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ridelake import jobs
from ridelake.layout import FEED_COLUMNS
from ridelake.operators.upsert import upsert
from ridelake.plans import typed
from ridelake.warehouse import Warehouse

from .fixtures import EDGE, stage_rows, write_dataset

LOADS = [(1, "landing/load_1/", dt.datetime(2024, 3, 10, 5), "fetched", dt.datetime(2024, 3, 10, 6), None)]


def test_latest_row_per_booking(spark):
    folder = write_dataset(spark, stage_rows(EDGE))
    kept = jobs.latest_per_booking(spark, folder).collect()
    # Rows 2, 3, 4 and 7 of the fixture (lines 3, 4, 5 and 8).
    assert sorted(r["line_no"] for r in kept) == [3, 4, 5, 8]
    surplus = jobs.booking_id_surplus_duplicates(spark, folder).first()["surplus_rows"]
    assert surplus == 3


def test_rebuild_is_incremental_on_empty_target(spark):
    from ridelake.layout import TYPED_SCHEMA
    folder = write_dataset(spark, stage_rows(EDGE), current_rows=[], loads=LOADS)
    rebuilt = jobs.rebuild_typed_table(spark, folder)
    loaded = jobs.typed_incremental_load(spark, folder)
    assert sorted(map(tuple, rebuilt.collect()), key=str) == sorted(map(tuple, loaded.collect()), key=str)
    assert rebuilt.count() == 4 and rebuilt.schema == TYPED_SCHEMA


def test_upsert_replaces_inserts_and_is_idempotent(spark):
    old = (dt.date(2024, 5, 1), "10:00:00", "B1", "Completed") + (None,) * 17
    other = (dt.date(2024, 5, 1), "10:00:00", "B9", "Completed") + (None,) * 17
    folder = write_dataset(spark, stage_rows(EDGE), current_rows=[old, other, (None,) * 21], loads=LOADS)
    wh = Warehouse(spark, folder)
    once = typed.incremental_load(wh)
    rows = {r["booking_id"]: r for r in once.collect() if r["booking_id"]}
    assert rows["B1"]["booking_date"] == dt.date(2024, 3, 5)  # an older batch date still replaces
    assert "B9" in rows and "B2" in rows
    assert wh.load_log().first()["applied_at"] is not None
    assert once.where(F.col("booking_id").isNull()).count() == 2  # NULL keys never match
    twice = upsert(wh.typed(), typed.rebuild(wh.staging())[0], "booking_id")
    key = [c for c in FEED_COLUMNS]
    nonnull_once = once.where(F.col("booking_id").isNotNull()).select(*key)
    nonnull_twice = twice.where(F.col("booking_id").isNotNull()).select(*key)
    assert nonnull_once.exceptAll(nonnull_twice).count() == 0 and nonnull_twice.exceptAll(nonnull_once).count() == 0


def test_strict_cast_names_the_column_and_writes_nothing(spark):
    rows = stage_rows(EDGE) + stage_rows([dict(booking_id="B8", booking_date="2026-02-30")], first_line=20)
    folder = write_dataset(spark, rows)
    wh = Warehouse(spark, folder)
    with pytest.raises(typed.MalformedValue, match="booking_date"):
        typed.strict_cast_table(wh)
    assert not wh.store.exists("typed_stage")


def test_quarantine_lists_failing_values(spark):
    rows = stage_rows([dict(booking_id="B8", booking_time="24:00:00", avg_vtat="NaN")], first_line=2)
    folder = write_dataset(spark, rows)
    wh = Warehouse(spark, folder)
    casted = typed.cast_stage(wh.staging())
    bad = sorted((r["column"], r["reason"]) for r in typed.quarantine_rows(casted).collect())
    assert bad == [("avg_vtat", "invalid number"), ("booking_time", "invalid time")]
    assert typed.good_rows(casted).count() == 0


def test_resume_twice_changes_nothing(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    wh = Warehouse(spark, data_dir)
    first = typed.resume_pending_loads(wh)
    n = first.count()
    assert typed.pending_loads(wh).count() == 0
    second = typed.resume_pending_loads(wh)
    assert second.count() == n
    assert second.exceptAll(first).count() == 0
