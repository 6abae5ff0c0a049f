"""A star schema with real keys: one row per customer and one fact row per booking.

Sums over this fact are right, unlike those over :mod:`ridelake.plans.star`'s fact, which
holds a booking once per rating of its customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..layout import FEED_COLUMNS
from ..operators.checks import Rule
from ..operators.numbering import global_row_number
from ..warehouse import Warehouse
from . import star, typed

KEY_RULES = [Rule(101, "fact_booking", "booking_id", "unique"), Rule(102, "dim_customer", "customer_id", "unique")]
FACT_COLUMNS = ["booking_id", "customer_id", "driver_id",
                *[c for c in FEED_COLUMNS if c not in ("booking_id", "customer_id")]]


def customer_dimension(bookings: DataFrame) -> DataFrame:
    """Each customer with the rating of the latest booking that has one."""
    latest = F.max(F.struct(F.col("customer_rating").isNotNull().alias("rated"), "booking_date", "booking_time",
                            "booking_id", "customer_rating"))
    return (bookings.where("customer_id is not null").groupBy("customer_id").agg(latest.alias("latest"))
            .select("customer_id", "latest.customer_rating"))


def driver_dimension(bookings: DataFrame) -> DataFrame:
    """Numbered distinct pairs of driver rating and vehicle type, best rating first."""
    order = [F.col("driver_ratings").desc_nulls_first(), F.col("vehicle_type").asc_nulls_last()]
    groups = bookings.select("driver_ratings", "vehicle_type").distinct()
    return global_row_number(groups, order, "driver_id").select("driver_id", "driver_ratings", "vehicle_type")


def build_keyed_star(wh: Warehouse, raise_on_failure: bool = False) -> DataFrame:
    """Write both dimensions and the fact, test them, record the run and return the fact.

    Bookings are the latest valid staged row of each booking id; rows without an id are
    left out. ``driver_id`` is NULL where the booking has no driver rating or vehicle type.
    """
    latest, _ = typed.rebuild(wh.staging(), wh.layout)
    bookings = wh.store.replace("keyed_bookings", latest.where("booking_id is not null"))
    customers = wh.store.replace("dim_customer", customer_dimension(bookings))
    drivers = wh.store.replace("dim_driver", driver_dimension(bookings))
    fact = wh.store.replace("fact_booking", bookings.join(drivers, ["driver_ratings", "vehicle_type"], "left")
                            .select(*FACT_COLUMNS))
    built = {"dim_customer": customers, "dim_driver": drivers, "fact_booking": fact}
    report = wh.store.replace("star_test_report", star.run_rules(wh, built, star.STAR_RULE_IDS, KEY_RULES))
    star.finish_run(wh, "keyed_star", report, raise_on_failure)
    return fact
