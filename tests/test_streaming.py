"""Streaming jobs equal their batch statement and survive restarts."""

import os

from pyspark.sql import functions as F

from ridelake import jobs
from ridelake.session import run_folder
from ridelake.sources import tables
from ridelake.sources.store import TableStore
from ridelake.streaming import feed, first_seen, hourly

from .compare import duck, rows_of
from ridelake.plans import reference_sql


def test_stream_results_match_batch_statements(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    for name in ("stream_latest_booking", "stream_first_seen_booking", "stream_hourly_status_counts"):
        got = getattr(jobs, name)(spark, data_dir).collect()
        want = duck(data_dir, reference_sql.all_queries()[name])
        assert rows_of(got) == rows_of(want), name


def test_restart_neither_loses_nor_repeats(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    stage = tables.stage(spark, data_dir)
    store = TableStore(spark, run_folder(spark, "test-restart"))
    source, checkpoint = store.path("src"), store.path("cp")
    loads = feed.load_ids(stage)
    for load in loads:
        feed.publish_load(stage, source, load)
        feed.run_available(lambda: first_seen.start_first_seen(feed.stage_stream(spark, source), store, checkpoint))
    # A run with nothing new must change nothing.
    feed.run_available(lambda: first_seen.start_first_seen(feed.stage_stream(spark, source), store, checkpoint))
    assert store.read(first_seen.TABLE).count() >= first_seen.compact(store).count()
    got = first_seen.first_seen_table(store)
    want = stage.where(F.col("booking_id").isNotNull()).select("booking_id").distinct().count()
    assert got.count() == want and got.select("booking_id").distinct().count() == want


def test_hourly_counts_do_not_depend_on_batching(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    stage = tables.stage(spark, data_dir)
    store = TableStore(spark, run_folder(spark, "test-hourly-batches"))
    source, checkpoint = store.path("src"), store.path("cp")
    for load in feed.load_ids(stage):
        feed.publish_load(stage, source, load)
        feed.run_available(lambda: hourly.start_hourly(feed.stage_stream(spark, source), store, checkpoint))
    # A run with nothing new must change nothing.
    feed.run_available(lambda: hourly.start_hourly(feed.stage_stream(spark, source), store, checkpoint))
    one_by_one = hourly.hourly_table(store).collect()
    all_at_once = jobs.stream_hourly_status_counts(spark, data_dir).collect()
    assert rows_of(one_by_one) == rows_of(all_at_once)
    want = duck(data_dir, reference_sql.all_queries()["stream_hourly_status_counts"])
    assert rows_of(one_by_one) == rows_of(want)
