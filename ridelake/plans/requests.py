"""Ride requests: bookings that a customer makes in quick succession until a ride is completed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import trimmed
from ..operators.neighbours import earlier_ranges, in_range, with_previous, written

SECONDS = ("unix_date(booking_date) * 86400L + cast(substr(booking_time, 1, 2) AS int) * 3600"
           " + cast(substr(booking_time, 4, 2) AS int) * 60 + cast(substr(booking_time, 7, 2) AS int)")


def unmet_demand_by_pickup(bookings: DataFrame, minutes: int = 30) -> DataFrame:
    """Per pickup location: requests, those without a completed ride, and all their bookings.

    A booking more than ``minutes`` after the customer's previous one starts a new request;
    any other continues it. A request belongs to the location of its first booking (of
    several at the same time, that with the least id). Bookings without customer, date or
    time take no part. ``bookings`` has one row per booking, coded text normalised.

    Bookings are counted per range of the order (customer, time), so a customer with a large
    share of all bookings is spread over many tasks. A request that runs on into later
    ranges is put together from one part per range.
    """
    rows = (bookings.where("customer_id is not null and booking_date is not null and booking_time is not null")
            .select("customer_id", F.expr(SECONDS).alias("at"), "booking_id",
                    trimmed("pickup_location").alias("pickup_location"),
                    F.coalesce(F.col("booking_status") == "completed", F.lit(False)).alias("served")))
    rows = with_previous(rows, [F.col("customer_id"), F.col("at"), F.col("booking_id")], ["customer_id", "at"])
    starts = (F.col("_previous").isNull() | (F.col("_previous.customer_id") != F.col("customer_id"))
              | (F.col("at") - F.col("_previous.at") > minutes * 60))
    # Request 0 of a range is the one that runs into it from earlier ranges.
    parts = (rows.withColumn("starts", starts)
             .withColumn("request", F.sum(F.col("starts").cast("int")).over(in_range()))
             .groupBy("_part", "request")
             .agg(F.count(F.lit(1)).alias("attempts"), F.bool_or("served").alias("served"),
                  F.max(F.when(F.col("starts"), F.col("pickup_location"))).alias("pickup_location")))
    parts = written(parts, "request-parts")
    latest = (parts.groupBy("_part").agg(F.max("request").alias("last"))
              .select("_part", F.max(F.when(F.col("last") > 0, F.struct("_part", "last"))).over(earlier_ranges())
                      .alias("running")))
    own = F.struct("_part", F.col("request").alias("last"))
    requests = (parts.join(F.broadcast(latest), "_part")
                .groupBy(F.when(F.col("request") == 0, F.col("running")).otherwise(own).alias("id"))
                .agg(F.sum("attempts").alias("attempts"), F.bool_or("served").alias("served"),
                     F.max("pickup_location").alias("pickup_location")))
    return requests.groupBy("pickup_location").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("served")).alias("unserved"),
        F.sum("attempts").alias("attempts"))
