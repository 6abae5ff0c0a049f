"""The ride-booking feed layout: column names, CSV headers, typed types and limits.

The feed is a 21-column CSV bound to columns by position. Staging keeps every
column as text; the typed booking table parses dates, times and nine numbers and
limits the length of ten text columns. The same layout is published as the
``feed_columns`` table; :func:`read_layout` loads it so that changed limits reach
the jobs without code changes, and :data:`FEED_LAYOUT` is the built-in default.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DECIMAL = T.DecimalType(18, 6)
SUM_DECIMAL = T.DecimalType(28, 6)


@dataclass(frozen=True)
class FeedColumn:
    position: int
    csv_header: str
    name: str
    typed_type: str  # DATE, TIME, VARCHAR or DECIMAL
    max_length: int | None


# The 21 feed columns in file order: (CSV header, column name, typed type, length limit).
_FEED = [
    ("Date", "booking_date", "DATE", None),
    ("Time", "booking_time", "TIME", None),
    ("Booking ID", "booking_id", "VARCHAR", 50),
    ("Booking Status", "booking_status", "VARCHAR", 50),
    ("Customer ID", "customer_id", "VARCHAR", 50),
    ("Vehicle Type", "vehicle_type", "VARCHAR", 50),
    ("Pickup Location", "pickup_location", "VARCHAR", 100),
    ("Drop Location", "drop_location", "VARCHAR", 100),
    ("Avg VTAT", "avg_vtat", "DECIMAL", None),
    ("Avg CTAT", "avg_ctat", "DECIMAL", None),
    ("Cancelled Rides by Customer", "cancelled_rides_by_customer", "DECIMAL", None),
    ("Reason for Cancelling by Customer", "reason_for_cancelling_by_customer", "VARCHAR", 255),
    ("Cancelled Rides by Driver", "cancelled_rides_by_driver", "DECIMAL", None),
    ("Driver Cancellation Reason", "driver_cancellation_reason", "VARCHAR", 255),
    ("Incomplete Rides", "incomplete_rides", "DECIMAL", None),
    ("Incomplete Rides Reason", "incomplete_rides_reason", "VARCHAR", 255),
    ("Booking Value", "booking_value", "DECIMAL", None),
    ("Ride Distance", "ride_distance", "DECIMAL", None),
    ("Driver Ratings", "driver_ratings", "DECIMAL", None),
    ("Customer Rating", "customer_rating", "DECIMAL", None),
    ("Payment Method", "payment_method", "VARCHAR", 50),
]

FEED_LAYOUT: tuple[FeedColumn, ...] = tuple(
    FeedColumn(i + 1, header, name, kind, limit) for i, (header, name, kind, limit) in enumerate(_FEED)
)
FEED_COLUMNS: list[str] = [c.name for c in FEED_LAYOUT]
CSV_HEADERS: list[str] = [c.csv_header for c in FEED_LAYOUT]
NUMBER_COLUMNS: list[str] = [c.name for c in FEED_LAYOUT if c.typed_type == "DECIMAL"]
PARSED_COLUMNS: list[str] = ["booking_date", "booking_time", *NUMBER_COLUMNS]
LINEAGE_COLUMNS: list[str] = ["load_id", "line_no"]
STAGE_COLUMNS: list[str] = FEED_COLUMNS + LINEAGE_COLUMNS

# Missing-value tokens that the upstream export writes for an absent value
# (the default NA markers of a pandas CSV round trip), matched exactly.
MISSING_TOKENS: list[str] = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

STAGE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in FEED_COLUMNS]
    + [T.StructField(c, T.LongType()) for c in LINEAGE_COLUMNS]
)
FEED_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in FEED_COLUMNS])


def spark_type(col: FeedColumn) -> T.DataType:
    return {
        "DATE": T.DateType(),
        "TIME": T.StringType(),
        "VARCHAR": T.StringType(),
        "DECIMAL": DECIMAL,
    }[col.typed_type]


def typed_schema(layout=FEED_LAYOUT) -> T.StructType:
    return T.StructType([T.StructField(c.name, spark_type(c)) for c in layout])


TYPED_SCHEMA = typed_schema()


def layout_from_rows(rows) -> tuple[FeedColumn, ...]:
    cols = [
        FeedColumn(int(r["position"]), r["csv_header"], r["column_name"], r["typed_type"].upper(),
                   None if r["max_length"] is None else int(r["max_length"]))
        for r in rows
    ]
    cols.sort(key=lambda c: c.position)
    if [c.name for c in cols] != FEED_COLUMNS:
        raise ValueError("feed layout does not describe the 21 booking feed columns in order")
    return tuple(cols)


def read_layout(feed_columns: DataFrame) -> tuple[FeedColumn, ...]:
    """Load the feed layout table. It is a fixed 21-row table, so collecting it is bounded."""
    rows = feed_columns.select("position", "csv_header", "column_name", "typed_type", "max_length").collect()
    return layout_from_rows(rows)

