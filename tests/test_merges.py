"""Merges into the typed table write only what they touch and never spoil the table they add to."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridelake.layout import FEED_COLUMNS
from ridelake.operators.upsert import upsert, with_changes
from ridelake.plans import typed
from ridelake.warehouse import TYPED, Warehouse

from .fixtures import stage_rows, write_dataset

NOON = dt.datetime(2024, 3, 10, 12)


def _booking(booking_id, value):
    return dict(booking_id=booking_id, booking_date="2024-03-01", booking_time="08:00:00", booking_value=str(value))


def _warehouse(spark, loads: dict[int, list], old: int):
    """Staged loads of made-up bookings (id, value) beside a typed table of ``old`` others."""
    rows = [row for load, bookings in loads.items() for row in stage_rows([_booking(*b) for b in bookings], load_id=load)]
    current = [(dt.date(2024, 1, 1), "10:00:00", f"B{i}", "Completed") + (None,) * 17 for i in range(old)]
    log = [(i, f"load/{i}", NOON, "fetched", NOON, None) for i in loads]
    return Warehouse(spark, write_dataset(spark, rows, current_rows=current, loads=log))


def _values(df):
    return {r.booking_id: r.booking_value and int(r.booking_value) for r in df.where("booking_id is not null").collect()}


def test_a_small_load_writes_only_its_bookings(spark):
    wh = _warehouse(spark, {1: [("B5", 10), ("B6", 11), (None, 1)], 2: [("B6", 12), ("New", 13), (None, 2)]}, old=100_000)
    wh.store.replace(TYPED, wh.typed())
    before, full = _values(wh.typed()), wh.store.current_paths(TYPED)
    typed.upsert_load(wh, 1)
    merged = typed.upsert_load(wh, 2)
    assert wh.store.current_paths(TYPED) == full
    assert [wh.spark.read.parquet(p).count() for p in wh.store.change_paths(TYPED)] == [3, 3]
    assert _values(merged) == before | {"B5": 10, "B6": 12, "New": 13}
    assert merged.where("booking_id is null").count() == 2 and merged.count() == 100_003
    wh.fold_typed(share=0)
    assert wh.store.change_paths(TYPED) == [] and wh.store.current_paths(TYPED) != full
    assert sorted(map(repr, wh.typed().collect())) == sorted(map(repr, merged.collect()))


def test_large_merges_are_written_out_by_the_next_one(spark):
    wh = _warehouse(spark, {1: [(f"N{i}", i) for i in range(500)], 2: [("N7", 70)]}, old=5)
    typed.upsert_load(wh, 1)
    assert wh.store.current_paths(TYPED) == []
    after = _values(typed.upsert_load(wh, 2))
    assert len(wh.store.current_paths(TYPED)) == len(wh.store.change_paths(TYPED)) == 1
    assert after == {f"B{i}": None for i in range(5)} | {f"N{i}": i for i in range(500)} | {"N7": 70}


def test_a_merge_that_fails_while_writing_leaves_the_table_as_it_was(spark):
    wh = _warehouse(spark, {1: [("B5", 10)]}, old=20)
    typed.upsert_load(wh, 1)
    before = _values(wh.typed())
    broken = wh.typed().withColumn("booking_status", F.when(F.col("booking_id") == "B7", F.raise_error(F.lit("lost"))).otherwise("x"))
    with pytest.raises(Exception, match="lost"):
        wh.store.change(TYPED, broken.select(*FEED_COLUMNS))
    assert _values(wh.typed()) == before and len(wh.store.change_paths(TYPED)) == 1


def test_changes_equal_upserts_one_after_another(spark):
    schema = "id string, value int"
    base = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], schema)
    batches = [[("a", 10), ("c", 11), (None, 12)], [("c", None), ("d", 21)], [("a", 30), (None, 31)]]
    expected, changes = base, spark.createDataFrame([], schema + ", _change int")
    for number, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, schema)
        expected = upsert(expected, batch, "id")
        changes = changes.union(batch.withColumn("_change", F.lit(number)))
    assert sorted(map(repr, with_changes(base, changes, "id").collect())) == sorted(map(repr, expected.collect()))
