"""The published daily summary of the typed booking table, kept up to date with each merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..layout import SUM_DECIMAL
from ..operators.upsert import with_changes
from ..warehouse import Warehouse
from .typed import resume_pending_loads

SUMMARY = "daily_summary"
RESTATED = "restated_days"


def daily_summary(bookings: DataFrame) -> DataFrame:
    """Bookings and their total value per ``booking_date``; ``day`` is the date as text, ``none`` without one."""
    return (bookings.where("booking_id is not null").groupBy("booking_date")
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.coalesce(F.sum("booking_value"), F.lit(0)).cast(SUM_DECIMAL).alias("value"))
            .select(F.coalesce(F.col("booking_date").cast("string"), F.lit("none")).alias("day"), "*"))


def published_summary(wh: Warehouse) -> DataFrame | None:
    """The summary as last published, or None."""
    if not wh.store.exists(SUMMARY):
        return None
    changes = wh.store.changes(SUMMARY)
    base = wh.store.read(SUMMARY)
    return base if changes is None else with_changes(base, changes, "day")


def restate_daily_summary(wh: Warehouse) -> DataFrame:
    """Merge the pending loads, then update the published summary on the days whose figures changed.

    Returns those days with their figures before and after; a day without bookings counts
    as 0 and 0. The first run publishes the summary of the table as it finds it. The new
    figures are compared with the published ones, not with the merged rows, so a run that
    stops after the merge is made good by the next one.
    """
    if published_summary(wh) is None:
        wh.store.replace(SUMMARY, daily_summary(wh.typed()))
    before = published_summary(wh).select("day", F.col("booking_date").alias("_before"),
                                          F.col("bookings").alias("bookings_before"), F.col("value").alias("value_before"))
    figures = ["bookings_before", "bookings_after", "value_before", "value_after"]
    both = (before.join(daily_summary(resume_pending_loads(wh)), "day", "full")
            .withColumnsRenamed({"bookings": "bookings_after", "value": "value_after"})
            .withColumn("booking_date", F.coalesce("booking_date", "_before")).fillna(0, figures))
    changed = wh.store.replace(RESTATED, both.where(
        "bookings_before <> bookings_after or value_before <> value_after").select("day", "booking_date", *figures))
    wh.store.change(SUMMARY, changed.select("day", "booking_date", F.col("bookings_after").alias("bookings"),
                                            F.col("value_after").alias("value")))
    return changed.drop("day")
