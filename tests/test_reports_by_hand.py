"""Booking reports on six made-up bookings, with results worked out by hand."""

import datetime as dt

import pytest

from ridelake.plans import analytics

from .fixtures import stage_rows, write_dataset

BOOKINGS = [
    dict(booking_id="1", customer_id="C1", booking_date="2024-03-04", booking_time="08:10:00", vehicle_type="Auto",
         booking_status="Completed", booking_value="100", payment_method="Cash", pickup_location="A", drop_location="B"),
    dict(booking_id="2", customer_id="C1", booking_date="2024-03-04", booking_time="08:40:00", vehicle_type=" auto",
         booking_status="Cancelled", cancelled_rides_by_customer="1", reason_for_cancelling_by_customer="Late"),
    dict(booking_id="3", customer_id="C1", booking_date="2024-04-01", booking_time="09:00:00", vehicle_type="Auto",
         booking_status="completed ", booking_value="50.5", payment_method="UPI", pickup_location="A", drop_location="C"),
    dict(booking_id="4", customer_id="C2", booking_date="2024-03-10", booking_time="08:00:00", vehicle_type="Sedan",
         booking_status="Completed", booking_value="10", payment_method="cash", pickup_location=" A", drop_location="B"),
    dict(booking_id="5", customer_id="C2", booking_date="2024-03-11", booking_time="08:00:00", vehicle_type="Auto",
         booking_status="Cancelled", cancelled_rides_by_driver="1.0", driver_cancellation_reason="Car"),
    dict(booking_id="6", customer_id="C3", vehicle_type="Sedan", booking_status="Incomplete", incomplete_rides="1"),
]


def _march(day):
    return dt.date(2024, 3, day)


APRIL = dt.date(2024, 4, 1)
EXPECTED = {
    "daily_status_counts": {(_march(4), "completed", 1), (_march(4), "cancelled", 1), (APRIL, "completed", 1),
                            (_march(10), "completed", 1), (_march(11), "cancelled", 1)},
    "cancellation_rates_by_vehicle": {("auto", 4, 1, 1, 0, 0.5), ("sedan", 2, 0, 0, 1, 0.0)},
    "monthly_revenue_by_payment": {("2024-03", "cash", 2, 110), ("2024-04", "upi", 1, 50.5)},
    "top_routes": {(1, "A", "B", 2), (2, "A", "C", 1)},
    "cancellation_reasons_ranked": {("customer", "Late", 1, 1), ("driver", "Car", 1, 1)},
    "hourly_demand_profile": {(1, 8, 3, 1), (1, 9, 1, 1), (7, 8, 1, 1)},
    "customer_booking_summary": {("C1", 3, 2, 150.5, _march(4), APRIL), ("C2", 2, 1, 10, _march(10), _march(11)),
                                 ("C3", 1, 0, None, None, None)},
    "rolling_7day_bookings": {("auto", _march(4), 2, 2), ("auto", _march(11), 1, 1), ("auto", APRIL, 1, 1),
                              ("sedan", _march(10), 1, 1)},
    "customer_booking_gaps": {("C1", 3, 14.0, 28), ("C2", 2, 1.0, 1)},
    "top_pickups_per_hour": {(8, 1, "A", 2), (9, 1, "A", 1)},
    "monthly_customer_retention": {("2024-03", 0, 2), ("2024-03", 1, 1)},
    "payment_mix_by_vehicle": {("auto", "cash", 1, 0.5), ("auto", "upi", 1, 0.5), ("sedan", "cash", 1, 1.0)},
}


@pytest.fixture(scope="module")
def bookings(spark):
    stage = spark.read.parquet(f"{write_dataset(spark, stage_rows(BOOKINGS))}/ride_stage.parquet")
    return analytics.bookings(stage).cache()


@pytest.mark.parametrize("report", sorted(EXPECTED))
def test_report(bookings, report):
    rows = getattr(analytics, report)(bookings).collect()
    assert {tuple(r) for r in rows} == EXPECTED[report] and len(rows) == len(EXPECTED[report])
