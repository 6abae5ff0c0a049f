"""Keep a typed current-booking table up to date as staged loads stream in.

Each micro-batch is cast and checked (failing rows go to a quarantine folder
named by the batch id, so a replayed batch rewrites rather than duplicates it),
reduced to the best row per booking id, and appended to the table. "Best" is the
greatest (load, NULL date first, date, time, other feed columns with NULL lowest),
a total order whose maximum does not depend on how rows are split into batches.
Readers take the best of a booking's appended rows, so replaying a batch after a
restart changes nothing. :func:`compact` folds the appended rows into one per booking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..layout import FEED_COLUMNS, FEED_LAYOUT
from ..operators.latest import booking_order, latest_per_key
from ..plans.typed import checked_rows, failing_values
from ..sources.store import TableStore

TABLE = "stream_current"


def best_per_booking(typed: DataFrame, rows: int) -> DataFrame:
    """One row per booking id, with the load it came from."""
    order = [F.col("load_id").desc(), *booking_order(FEED_COLUMNS, lineage=False)]
    keyed = typed.where(F.col("booking_id").isNotNull()).select(*FEED_COLUMNS, "load_id")
    return latest_per_key(keyed, ["booking_id"], order, rows)


def append_batch(store: TableStore, batch: DataFrame, batch_id: int, layout=FEED_LAYOUT) -> None:
    checked = checked_rows(batch, layout).persist()
    try:
        failing_values(checked).write.mode("overwrite").parquet(
            store.path(f"quarantine/{TABLE}/batch={batch_id}"))
        store.append(TABLE, best_per_booking(checked.where("_failing is null"), checked.count()))
    finally:
        checked.unpersist()


def start_current_table(stream: DataFrame, store: TableStore, checkpoint: str, layout=FEED_LAYOUT):
    return (stream.writeStream
            .foreachBatch(lambda df, batch_id: append_batch(store, df, batch_id, layout))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def _best_rows(store: TableStore) -> DataFrame:
    rows = store.read(TABLE)
    return best_per_booking(rows, rows.count())


def current_table(store: TableStore) -> DataFrame:
    return _best_rows(store).select(*FEED_COLUMNS)


def compact(store: TableStore) -> DataFrame:
    """Rewrite the table with one row per booking, between runs of the stream; return it."""
    return store.replace(TABLE, _best_rows(store)).select(*FEED_COLUMNS)
