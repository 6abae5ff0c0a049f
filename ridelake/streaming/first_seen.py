"""Streaming deduplication: each booking id once, from its first record.

"First" is the least (load_id, line_no), so the state is a running minimum per
booking id kept by Spark's streaming aggregation in the checkpoint. Output mode
``update`` emits a booking whenever its first record changes. The sink appends those
rows and readers take the least per booking, so a replayed batch changes nothing.
:func:`compact` folds the appended rows into one per booking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import TableStore

TABLE = "stream_first_seen"
COLUMNS = ["booking_id", "load_id", "line_no", "booking_status"]


def first_records(rows: DataFrame) -> DataFrame:
    """Least (load, line) record per booking id; records sharing both come in status order, NULL first."""
    firsts = (rows.where(F.col("booking_id").isNotNull())
              .groupBy("booking_id")
              .agg(F.min(F.struct("load_id", "line_no", "booking_status")).alias("_f")))
    return firsts.select("booking_id", "_f.load_id", "_f.line_no", "_f.booking_status")


def _sink(store: TableStore):
    def write(batch: DataFrame, batch_id: int) -> None:
        store.append(TABLE, batch.select(*COLUMNS))
    return write


def start_first_seen(stream: DataFrame, store: TableStore, checkpoint: str):
    return (first_records(stream).writeStream.outputMode("update")
            .foreachBatch(_sink(store))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def first_seen_table(store: TableStore) -> DataFrame:
    return first_records(store.read(TABLE))


def compact(store: TableStore) -> DataFrame:
    """Rewrite the table with one row per booking, between runs of the stream; return it."""
    return store.replace(TABLE, first_seen_table(store))
