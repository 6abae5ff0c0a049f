"""Streaming hourly booking counts by status with a 48-hour lateness allowance.

The watermark of a load is the greatest event time of all loads with a smaller
load id, minus the allowance; rows of the load older than it are dropped
(strictly older: a row exactly at the watermark is kept), the rest are counted
per one-hour window and status and added to the stored counts.

A micro-batch may carry several loads. The greatest event time of every load is
kept in a marks table (one row per load and batch), and each batch derives the
watermark of each of its loads from the marks of earlier batches plus its own
smaller loads, so the result does not depend on how loads are split into
batches as long as they arrive in load order. Marks and counts carry the id of
the batch that produced them, so a batch replayed after a restart finds its own
result and changes nothing.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.casts import parse_date, parse_time
from ..functions.text import normal_form
from ..sources.store import TableStore

COUNTS = "stream_hourly_counts"
MARKS = "stream_hourly_marks"
EVENTS = "stream_hourly_events"
ALLOWANCE = timedelta(hours=48)
MARKS_SCHEMA = "batch_id long, load_id long, max_event_time timestamp_ntz"


def event_rows(batch: DataFrame) -> DataFrame:
    d, t = parse_date("booking_date").value, parse_time("booking_time").value
    ts = F.to_timestamp_ntz(F.concat(d.cast("string"), F.lit(" "), t), F.lit("yyyy-MM-dd HH:mm:ss"))
    return (batch.select("load_id", ts.alias("event_time"), normal_form("booking_status").alias("booking_status"))
            .where(F.col("event_time").isNotNull()))


def load_watermarks(marks: DataFrame, allowance: timedelta) -> DataFrame:
    """(load_id, watermark): the greatest event time of all smaller loads minus the allowance.

    The input has one row per load, and the number of loads grows slowly, so the
    running maximum over all loads runs as one small window.
    """
    per_load = marks.groupBy("load_id").agg(F.max("max_event_time").alias("_top"))
    earlier = Window.orderBy("load_id").rowsBetween(Window.unboundedPreceding, -1)
    hours = int(allowance.total_seconds() // 3600)
    return per_load.select("load_id", (F.max("_top").over(earlier) - F.make_interval(hours=F.lit(hours)))
                           .alias("watermark"))


def _merge(store: TableStore, batch: DataFrame, batch_id: int, allowance: timedelta) -> None:
    if store.exists(COUNTS):
        done = store.read(COUNTS).agg(F.max("_batch")).first()[0]
        if done is not None and done >= batch_id:
            return  # this batch committed its counts before a restart
    # Written once and read twice: kept in memory, the events of a large batch would grow with it.
    events = store.replace(EVENTS, event_rows(batch))
    store.vacuum(EVENTS)
    mine = (events.groupBy("load_id").agg(F.max("event_time").alias("max_event_time"))
            .select(F.lit(batch_id).cast("long").alias("batch_id"), "load_id", "max_event_time"))
    store.append(MARKS, mine)
    marks = store.read(MARKS).where(F.col("batch_id") <= batch_id)
    # One row per load: its broadcast is bounded by the number of loads.
    kept = (events.join(F.broadcast(load_watermarks(marks, allowance)), "load_id", "left")
            .where(F.col("watermark").isNull() | (F.col("event_time") >= F.col("watermark"))))
    counts = (kept.groupBy(F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("window_start"),
                           "booking_status")
              .agg(F.count(F.lit(1)).cast("long").alias("bookings")))
    if store.exists(COUNTS):
        counts = (store.read(COUNTS).drop("_batch").unionByName(counts)
                  .groupBy("window_start", "booking_status")
                  .agg(F.sum("bookings").cast("long").alias("bookings")))
    store.replace(COUNTS, counts.withColumn("_batch", F.lit(batch_id).cast("long")))


def start_hourly(stream: DataFrame, store: TableStore, checkpoint: str, allowance: timedelta = ALLOWANCE):
    return (stream.writeStream
            .foreachBatch(lambda df, batch_id: _merge(store, df, batch_id, allowance))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def hourly_table(store: TableStore) -> DataFrame:
    return store.read(COUNTS).drop("_batch")
