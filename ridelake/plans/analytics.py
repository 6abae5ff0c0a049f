"""Booking analytics for dashboards, over one row per booking.

The input of every report is the typed table rebuilt from staging (one row per
non-NULL booking id). Coded text (status, vehicle type, payment method) compares
trimmed and lower-cased; places compare trimmed. All reports aggregate first and
rank or window only over the aggregated rows, whose size is bounded by the
number of groups (days, places, reasons), never by the number of bookings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.casts import lenient_value
from ..functions.text import normal_form, trimmed
from ..layout import FEED_LAYOUT, SUM_DECIMAL
from ..operators.gathering import gathered
from .typed import rebuild

CODED = ("booking_status", "vehicle_type", "payment_method")


def bookings(stage: DataFrame, layout=FEED_LAYOUT) -> DataFrame:
    """One typed row per non-NULL booking id, coded text normalised."""
    table, _ = rebuild(stage, layout)
    out = table.where(F.col("booking_id").isNotNull())
    for c in CODED:
        out = out.withColumn(c, normal_form(c))
    return out


def _n():
    return F.count(F.lit(1)).cast("long")


def daily_status_counts(b: DataFrame) -> DataFrame:
    return (b.where(F.col("booking_date").isNotNull()).groupBy("booking_date", "booking_status")
            .agg(_n().alias("bookings")))


def cancellation_rates_by_vehicle(b: DataFrame) -> DataFrame:
    one = F.lit(1)
    agg = b.groupBy("vehicle_type").agg(
        _n().alias("bookings"),
        F.count_if(F.col("cancelled_rides_by_customer") == one).cast("long").alias("customer_cancels"),
        F.count_if(F.col("cancelled_rides_by_driver") == one).cast("long").alias("driver_cancels"),
        F.count_if(F.col("incomplete_rides") == one).cast("long").alias("incomplete"))
    return agg.withColumn("cancel_rate", (F.col("customer_cancels") + F.col("driver_cancels")) / F.col("bookings"))


def monthly_revenue_by_payment(b: DataFrame) -> DataFrame:
    done = b.where((F.col("booking_status") == "completed") & F.col("booking_date").isNotNull()
                   & F.col("booking_value").isNotNull())
    return (done.groupBy(F.date_format("booking_date", "yyyy-MM").alias("month"), "payment_method")
            .agg(_n().alias("rides"), F.sum("booking_value").cast(SUM_DECIMAL).alias("revenue")))


def top_routes(b: DataFrame, n: int = 20) -> DataFrame:
    routes = (b.select(trimmed("pickup_location").alias("pickup_location"),
                       trimmed("drop_location").alias("drop_location"))
              .where(F.col("pickup_location").isNotNull() & F.col("drop_location").isNotNull())
              .groupBy("pickup_location", "drop_location").agg(_n().alias("bookings")))
    top = routes.orderBy(F.col("bookings").desc(), "pickup_location", "drop_location").limit(n)
    w = Window.orderBy(F.col("bookings").desc(), "pickup_location", "drop_location")
    # The ranking window sees only the n rows kept by the top-n above.
    return top.select(F.row_number().over(w).alias("rank"), "pickup_location", "drop_location", "bookings")


def cancellation_reasons_ranked(b: DataFrame) -> DataFrame:
    sides = F.inline(F.array(
        F.struct(F.lit("customer").alias("side"), trimmed("reason_for_cancelling_by_customer").alias("reason")),
        F.struct(F.lit("driver").alias("side"), trimmed("driver_cancellation_reason").alias("reason")),
        F.struct(F.lit("incomplete").alias("side"), trimmed("incomplete_rides_reason").alias("reason"))))
    reasons = (b.select(sides).where(F.col("reason").isNotNull() & (F.col("reason") != ""))
               .groupBy("side", "reason").agg(_n().alias("bookings")))
    w = Window.partitionBy("side").orderBy(F.col("bookings").desc())
    return reasons.withColumn("rank", F.rank().over(w))


def _weekday(d):
    return (F.dayofweek(d) + 5) % 7 + 1


def _hour(t):
    return F.substring(t, 1, 2).cast("int")


def hourly_demand_profile(b: DataFrame) -> DataFrame:
    rows = b.where(F.col("booking_date").isNotNull() & F.col("booking_time").isNotNull())
    return (rows.groupBy(_weekday("booking_date").alias("weekday"), _hour("booking_time").alias("hour"))
            .agg(_n().alias("bookings"),
                 F.count_if(F.col("booking_status") == "completed").cast("long").alias("completed")))


def customer_booking_summary(b: DataFrame) -> DataFrame:
    return (b.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(_n().alias("bookings"),
                 F.count_if(F.col("booking_status") == "completed").cast("long").alias("completed"),
                 F.sum("booking_value").cast(SUM_DECIMAL).alias("total_value"),
                 F.min("booking_date").alias("first_date"), F.max("booking_date").alias("last_date")))


def turnaround_by_pickup(b: DataFrame) -> DataFrame:
    return (b.select(trimmed("pickup_location").alias("pickup_location"), "avg_vtat", "avg_ctat")
            .where(F.col("pickup_location").isNotNull()).groupBy("pickup_location")
            .agg(_n().alias("bookings"), F.avg("avg_vtat").cast("double").alias("avg_vtat"),
                 F.avg("avg_ctat").cast("double").alias("avg_ctat")))


def rolling_7day_bookings(b: DataFrame) -> DataFrame:
    daily = (b.where(F.col("booking_date").isNotNull()).groupBy("vehicle_type", "booking_date")
             .agg(_n().alias("day_bookings")))
    day_no = F.unix_date("booking_date")
    w = Window.partitionBy("vehicle_type").orderBy(day_no).rangeBetween(-6, 0)
    return daily.withColumn("bookings_7d", F.sum("day_bookings").over(w).cast("long"))


def customer_booking_gaps(b: DataFrame) -> DataFrame:
    """Gaps between consecutive booking dates of each returning customer.

    Bookings collapse to (customer, date, count) first, so the window per customer
    holds at most one row per calendar day even for the busiest customer. Same-day
    repeats are gaps of 0, which never raise the maximum unless every booking of the
    customer is on one day.
    """
    dated = b.where(F.col("customer_id").isNotNull() & F.col("booking_date").isNotNull())
    days = dated.groupBy("customer_id", "booking_date").agg(_n().alias("n"))
    w = Window.partitionBy("customer_id").orderBy("booking_date")
    gaps = days.withColumn("gap", F.datediff("booking_date", F.lag("booking_date").over(w)))
    per = gaps.groupBy("customer_id").agg(
        F.sum("n").cast("long").alias("bookings"), F.min("booking_date").alias("_first"),
        F.max("booking_date").alias("_last"), F.max("gap").alias("_max_gap"))
    return (per.where(F.col("bookings") >= 2)
            .select("customer_id", "bookings",
                    (F.datediff("_last", "_first") / (F.col("bookings") - 1)).cast("double").alias("mean_gap_days"),
                    F.coalesce("_max_gap", F.lit(0)).cast("int").alias("max_gap_days")))


def top_pickups_per_hour(b: DataFrame, n: int = 3) -> DataFrame:
    counts = (b.select(_hour("booking_time").alias("hour"), trimmed("pickup_location").alias("pickup_location"))
              .where(F.col("hour").isNotNull() & F.col("pickup_location").isNotNull())
              .groupBy("hour", "pickup_location").agg(_n().alias("bookings")))
    w = Window.partitionBy("hour").orderBy(F.col("bookings").desc(), F.col("pickup_location"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("hour", F.col("rank").cast("int"), "pickup_location", "bookings")


def monthly_customer_retention(b: DataFrame) -> DataFrame:
    dated = b.where(F.col("customer_id").isNotNull() & F.col("booking_date").isNotNull())
    months = dated.select("customer_id", F.trunc("booking_date", "month").alias("m")).distinct()
    first = months.groupBy("customer_id").agg(F.min("m").alias("cohort"))
    j = months.join(first, "customer_id")
    return (j.groupBy(F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
                      F.months_between("m", "cohort").cast("int").alias("months_since"))
            .agg(_n().alias("customers")))


def payment_mix_by_vehicle(b: DataFrame) -> DataFrame:
    paid = b.where(F.col("payment_method").isNotNull())
    mix = paid.groupBy("vehicle_type", "payment_method").agg(_n().alias("rides"))
    w = Window.partitionBy("vehicle_type")
    return mix.withColumn("share", F.col("rides") / F.sum("rides").over(w))


def driver_group_booking_stats(stage: DataFrame, c_mult: DataFrame, drivers: DataFrame,
                               layout=FEED_LAYOUT) -> DataFrame:
    """Fact rows and mean booking value per driver group, without building the fact.

    A staged row appears in the fact once per dimension row it matches; its rows
    for a driver group number the customer matches (at least one). Weighting each
    staged row by that count gives the fact's counts and means exactly. ``c_mult`` holds
    the matches per customer id (:func:`~ridelake.plans.quality.dimension_matches`).
    """
    rating = lenient_value(next(c for c in layout if c.name == "driver_ratings"))
    value = lenient_value(next(c for c in layout if c.name == "booking_value"))
    rows = stage.select(F.col("customer_id").alias("_cust"), rating.alias("_rating"),
                        F.col("vehicle_type").alias("_vt"), value.alias("_value"))
    keyed = (rows.join(drivers.select("driver_id", F.col("driver_ratings").alias("_dr"),
                                      F.col("vehicle_type").alias("_dvt")),
                       (F.col("_rating") == F.col("_dr")) & (F.col("_vt") == F.col("_dvt")))
             .join(c_mult, F.col("_cust") == F.col("customer_id"), "left")
             .withColumn("_w", F.coalesce("_mc", F.lit(1))))
    per = keyed.groupBy("driver_id").agg(
        F.sum("_w").cast("long").alias("fact_rows"),
        F.sum(F.col("_value") * F.col("_w")).alias("_sum"),
        F.sum(F.when(F.col("_value").isNotNull(), F.col("_w"))).alias("_cnt"))
    return (drivers.join(per, "driver_id", "left")
            .select("driver_id", "driver_ratings", "vehicle_type",
                    F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"),
                    (F.col("_sum").cast("double") / F.col("_cnt")).alias("avg_booking_value")))


CUBE = ("month", "vehicle_type", "booking_status", "payment_method")
CUBE_ROWS_PER_TASK = 50_000


def dashboard_cube(b: DataFrame, rows: int = 0) -> DataFrame:
    """Bookings, distinct customers and value for every combination of month, vehicle, status and payment method.

    There is a row for each subset of the four dimensions; those outside it hold ``ALL``. Bookings
    are first counted per combination and customer, so only these counts are multiplied by
    the 16 subsets. A customer's counts stay in one task until each subset has one row per
    combination and customer; ``rows``, about the number of bookings, sets the number of tasks.
    """
    of_customer = gathered(b.select(F.date_format("booking_date", "yyyy-MM").alias("month"), *CUBE[1:], "customer_id",
                                    "booking_value"), rows, "customer_id", per_task=CUBE_ROWS_PER_TASK)
    counts = of_customer.groupBy(*CUBE, "customer_id").agg(_n().alias("n"), F.sum("booking_value").alias("value"))
    # Bit i of _all is set where dimension i is outside the subset.
    subsets = counts.withColumn("_all", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(CUBE) - 1))))
    outside = {c: F.col("_all").bitwiseAND(F.lit(2 ** i)) != 0 for i, c in enumerate(CUBE)}
    per_customer = (subsets.select("_all", *(F.when(~outside[c], F.col(c)).alias(c) for c in CUBE), "customer_id", "n", "value")
                    .groupBy("_all", *CUBE, "customer_id").agg(F.sum("n").alias("n"), F.sum("value").alias("value")))
    cube = per_customer.groupBy("_all", *CUBE).agg(
        F.sum("n").alias("bookings"), F.count("customer_id").alias("customers"),
        F.sum("value").cast(SUM_DECIMAL).alias("booking_value"))
    return cube.select(*(F.when(outside[c], "ALL").otherwise(F.col(c)).alias(c) for c in CUBE),
                       "bookings", "customers", "booking_value")
