"""Small staged tables built by the tests (made-up bookings, not real data)."""

from __future__ import annotations

import os
import tempfile

from ridelake.layout import FEED_COLUMNS, STAGE_SCHEMA

# The seven-row edge case: repeated keys, NULL keys and dates, two spellings of
# one rating, a quoted empty value and a customer with two ratings.
EDGE = [
    dict(booking_id="B1", booking_date="2024-03-01", booking_time="08:00:00", customer_id="C1", vehicle_type="Auto",
         driver_ratings="4.5", customer_rating="4.0", booking_value="100.0"),
    dict(booking_id="B1", booking_date="2024-03-05", booking_time="09:00:00", customer_id="C1", vehicle_type="Auto",
         driver_ratings="4.5", customer_rating="5.0", booking_value="120.0"),
    dict(booking_id="B2", booking_date="2024-03-02", booking_time="10:00:00", customer_id="C2", vehicle_type="Sedan"),
    dict(booking_id="B3", booking_date=None, booking_time="11:00:00", customer_id="C3", vehicle_type="Sedan",
         driver_ratings="4.5", customer_rating="4.5", booking_value="250.5"),
    dict(booking_id="B3", booking_date="2024-03-09", booking_time="12:00:00", customer_id="C3", vehicle_type="Sedan",
         driver_ratings="4.50", customer_rating="4.50", booking_value="80.0"),
    dict(booking_id=None, booking_date="2024-03-03", booking_time="13:00:00", customer_id=None, vehicle_type="Auto",
         driver_ratings="10.0", booking_value=""),
    dict(booking_id=None, booking_date="2024-03-04", booking_time="14:00:00", customer_id="C4", vehicle_type=None,
         driver_ratings="3.0", customer_rating="3.0", booking_value="60.0"),
]


def stage_rows(rows, load_id=1, first_line=2):
    return [tuple(r.get(c) for c in FEED_COLUMNS) + (load_id, first_line + i) for i, r in enumerate(rows)]


def write_dataset(spark, stage_rows_, current_rows=None, loads=None):
    """Write a data set folder holding ride_stage (and optionally ride_current, ride_loads)."""
    folder = tempfile.mkdtemp(prefix="ridelake-data-", dir=os.environ.get("TMPDIR"))
    spark.createDataFrame(stage_rows_, STAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/ride_stage.parquet")
    if current_rows is not None:
        from ridelake.layout import TYPED_SCHEMA
        spark.createDataFrame(current_rows, TYPED_SCHEMA).write.parquet(f"{folder}/ride_current.parquet")
    if loads is not None:
        spark.createDataFrame(loads, "load_id long, landing_path string, fetched_at timestamp_ntz, "
                                     "fetch_status string, staged_at timestamp_ntz, applied_at timestamp_ntz"
                              ).write.parquet(f"{folder}/ride_loads.parquet")
    return folder
