"""Daily booking demand per pickup location."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HALF_LIFE_DAYS = 56
"""A day this much older than another has half its weight."""

PRIOR_BOOKINGS = 200
"""Bookings with an even spread over the week that are added to what each weekday shows."""


def daily_demand(bookings: DataFrame) -> DataFrame:
    """Bookings per pickup location (without surrounding spaces) and day."""
    return (bookings.where("booking_id is not null and booking_date is not null and pickup_location is not null")
            .groupBy(F.trim("pickup_location").alias("pickup_location"), "booking_date")
            .agg(F.count("*").alias("bookings")))


def demand_forecast(daily: DataFrame, days: int = 28) -> DataFrame:
    """Expected bookings of the last ``days`` days, learned from the days before them only.

    The forecast is the location's average of past days, recent ones weighing more, times a
    factor per weekday that all locations share. Every location with a past booking gets
    a row per day. ``daily`` comes from :func:`daily_demand`; without a past day the result is empty.
    """
    last = daily.agg(F.max("booking_date")).first()[0]
    learned_to = F.date_sub(F.lit(last), days)
    past = daily.where(F.col("booking_date") <= learned_to).withColumn(
        "weighted", F.col("bookings") * F.pow(F.lit(0.5), F.datediff(learned_to, "booking_date") / HALF_LIFE_DAYS))
    seen = {r["day"]: r for r in past.groupBy(F.weekday("booking_date").alias("day")).agg(
        F.min("booking_date").alias("first"), F.sum("weighted").alias("weighted")).collect()}
    weights = dict.fromkeys(range(7), 0.0)
    if seen:
        end, first = last - dt.timedelta(days), min(r["first"] for r in seen.values())
        for age in range((end - first).days + 1):
            weights[(end - dt.timedelta(age)).weekday()] += 0.5 ** (age / HALF_LIFE_DAYS)
    total = sum(weights.values()) or 1.0
    average = sum(r["weighted"] for r in seen.values()) / total
    factors = [((seen[d]["weighted"] if d in seen else 0.0) + PRIOR_BOOKINGS) / (average * weights[d] + PRIOR_BOOKINGS)
               for d in range(7)]
    ahead = F.sequence(F.date_add(learned_to, 1), F.lit(last))
    return (past.groupBy("pickup_location").agg((F.sum("weighted") / total).alias("level"))
            .select("pickup_location", "level", F.explode(ahead).alias("booking_date"))
            .select("pickup_location", "booking_date",
                    (F.col("level") * F.array(*map(F.lit, factors))[F.weekday("booking_date")])
                    .alias("predicted_bookings")))
