"""The work of a task stays bounded as tables grow, and results stay the same."""

import re

from pyspark.sql import functions as F

from ridelake.layout import STAGE_SCHEMA
from ridelake.operators import checks, gathering
from ridelake.operators.latest import latest_per_key
from ridelake.operators.upsert import with_changes
from ridelake.plans import analytics, quality
from ridelake.session import run_folder
from ridelake.sources.store import TableStore
from ridelake.streaming import feed, hourly


def _stage(spark, rows):
    """Staged records made up for the test from a few columns each."""
    names = [f.name for f in STAGE_SCHEMA]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], STAGE_SCHEMA)


def test_tasks_follow_the_number_of_rows(spark):
    df = spark.range(1000)
    assert gathering.gathered(df, 1000, "id", per_task=50).rdd.getNumPartitions() == 21
    latest = latest_per_key(df.withColumn("k", F.col("id") % 100), ["k"], [F.col("id").desc()],
                            100 * gathering.ROWS_PER_TASK)
    assert latest.rdd.getNumPartitions() == 101
    assert sorted(r.id for r in latest.collect()) == list(range(900, 1000))


def test_published_loads_are_written_in_ranges(spark, monkeypatch):
    monkeypatch.setattr(gathering.task_count, "__defaults__", (10,))
    source = f"{run_folder(spark, 'test-publish')}/source"
    stage = _stage(spark, [{"booking_id": f"B{i}", "load_id": i % 2, "line_no": i} for i in range(100)]).coalesce(1)
    feed.publish_all(stage, source)
    assert len(spark.read.parquet(source).inputFiles()) >= 10
    assert spark.read.parquet(source).select("booking_id").distinct().count() == 100


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_whole_records_are_compared_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(quality, "RECORDS_PER_TASK", 1)
    stage = _stage(spark, [{"booking_id": f"B{i}", "load_id": 1, "line_no": i} for i in range(20)])
    loads = spark.createDataFrame([(1, "ok")], "load_id long, fetch_status string")
    report = quality.load_reconciliation(loads, stage)
    assert re.search(r"hashpartitioning\(load_id#\d+L?, booking_id#\d+, 21\)", _plan(report))
    assert [tuple(r) for r in report.collect()] == [(1, "ok", 20, 20, 0, 0)]


def test_streamed_events_are_written_not_kept_in_memory(spark):
    store = TableStore(spark, run_folder(spark, "test-hourly"))
    rows = [{"booking_date": "2026-01-02", "booking_time": t, "booking_status": "Completed", "load_id": 1, "line_no": i}
            for i, t in enumerate(["10:05:00", "10:55:00", "11:00:00", "bad"])]
    hourly._merge(store, _stage(spark, rows), 0, hourly.ALLOWANCE)
    assert store.read(hourly.EVENTS).count() == 3
    assert sorted((r.window_start.hour, r.bookings) for r in hourly.hourly_table(store).collect()) == [(10, 2), (11, 1)]


def test_orphans_count_rows_not_values(spark):
    child = spark.createDataFrame([("a",), ("x",), ("x",), ("y",), (None,)], "v string")
    parent = spark.createDataFrame([("a",), ("a",)], "w string")
    assert checks.relationship_failures(child, "v", parent, "w").first()[0] == 3
    assert checks.relationship_failures(child.where("v = 'a'"), "v", parent, "w").first()[0] == 0


def test_single_upsert_is_not_ranked(spark):
    base = spark.createDataFrame([(1, "old"), (2, "kept"), (None, "n")], "id int, v string")
    changes = spark.createDataFrame([(1, "new", 5), (None, "m", 5)], "id int, v string, _change int")
    merged = with_changes(base, changes, "id", 1)
    assert "Window" not in merged._jdf.queryExecution().toString()
    assert sorted(map(tuple, merged.collect()), key=str) == sorted([(1, "new"), (2, "kept"), (None, "n"), (None, "m")], key=str)


def test_reconciliation_counts_copies_per_load(spark):
    one = {"booking_id": "A", "load_id": 1, "line_no": 1}
    stage = _stage(spark, [one, one, {**one, "line_no": 2}, {"load_id": 1, "line_no": 3}, {**one, "load_id": 2}])
    loads = spark.createDataFrame([(1, "ok"), (2, "ok"), (3, "ok")], "load_id long, fetch_status string")
    got = {tuple(r) for r in quality.load_reconciliation(loads, stage).collect()}
    assert got == {(1, "ok", 4, 1, 2, 1), (2, "ok", 1, 1, 0, 0), (3, "ok", 0, 0, 0, 0)}
    assert quality.dedupe_restaged_rows(stage).count() == 4


def test_cube_keeps_null_apart_from_subtotals(spark):
    rows = [{"booking_id": b, "customer_id": c, "vehicle_type": v, "booking_value": "2", "load_id": 1, "line_no": i}
            for i, (b, c, v) in enumerate([("A", "c1", "Auto"), ("B", "c1", None), ("C", None, None)])]
    cube = analytics.dashboard_cube(analytics.bookings(_stage(spark, rows)))
    total = cube.where("month = 'ALL' and booking_status = 'ALL' and payment_method = 'ALL'")
    got = {(r.vehicle_type, r.bookings, r.customers, int(r.booking_value)) for r in total.collect()}
    assert got == {("ALL", 3, 1, 6), ("auto", 1, 1, 2), (None, 2, 1, 4)}
    assert cube.count() == 3 * 8
