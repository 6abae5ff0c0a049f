"""Approximate aggregates for large staging tables.

* Distinct customers per day use HyperLogLog++ (``approx_count_distinct``) with a
  1% relative standard deviation: fixed-size sketches merged map-side.
* Value quantiles use ``percentile_approx`` with accuracy 10 000 (rank error at
  most n / 10 000), returning values present in the data.
* Heavy-hitter pickup places are counted with a grouped count, which Spark
  pre-aggregates per partition; the share threshold needs one global total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.casts import parse_date
from ..functions.text import trimmed


def approx_daily_distinct_customers(stage: DataFrame, rsd: float = 0.01) -> DataFrame:
    rows = (stage.select(parse_date("booking_date").value.alias("booking_date"), "customer_id")
            .where(F.col("booking_date").isNotNull() & F.col("customer_id").isNotNull()))
    return rows.groupBy("booking_date").agg(
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("customers"),
        F.count(F.lit(1)).cast("long").alias("rows"))


def approx_value_quantiles(bookings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    values = bookings.where(F.col("booking_value").isNotNull())
    q = F.percentile_approx(F.col("booking_value").cast("double"), [0.5, 0.9], accuracy)
    return (values.groupBy("vehicle_type").agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q"))
            .select("vehicle_type", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def approx_top_pickups(stage: DataFrame, share: float = 0.02) -> DataFrame:
    places = stage.select(trimmed("pickup_location").alias("pickup_location")).where(
        F.col("pickup_location").isNotNull())
    counts = places.groupBy("pickup_location").agg(F.count(F.lit(1)).cast("long").alias("bookings"))
    total = places.agg(F.count(F.lit(1)).alias("total"))  # one row
    return (counts.join(F.broadcast(total), F.col("bookings") >= F.lit(share) * F.col("total"))
            .select("pickup_location", "bookings"))
