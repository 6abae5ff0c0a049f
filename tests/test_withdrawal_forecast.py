"""Withdrawing a load, the keyed star's customers and the demand forecast, on made-up bookings."""

import datetime as dt

from ridelake import jobs
from ridelake.plans import forecast, typed
from ridelake.plans.keyed_star import customer_dimension
from ridelake.plans.withdrawal import withdraw_load
from ridelake.warehouse import Warehouse

from .fixtures import stage_rows, write_dataset

NOON = dt.datetime(2024, 3, 10, 12)


def test_withdrawn_load_is_undone_and_never_returns(spark):
    def booking(key, value, date="2024-03-01"):
        return dict(booking_id=key, booking_date=date, booking_value=value)

    rows = (stage_rows([booking("A", "1"), booking("B", "1")], 1)
            + stage_rows([booking("A", "2", "2024-03-02"), booking("C", "2")], 2)
            + stage_rows([booking("C", "3")], 3))
    loads = [(1, "l/1/", NOON, "fetched", NOON, None), (2, "l/2/", NOON, "fetched", NOON, None)]
    wh = Warehouse(spark, write_dataset(spark, rows[:4], current_rows=[], loads=loads))

    def table():
        return {r.booking_id: int(r.booking_value) for r in wh.typed().collect()}

    typed.resume_pending_loads(wh)
    assert table() == {"A": 2, "B": 1, "C": 2}
    for _ in range(2):
        withdraw_load(wh)
        assert table() == {"A": 1, "B": 1}
    assert {r.load_id for r in wh.staging().collect()} == {1}
    assert typed.pending_loads(wh).count() == 0
    typed.incremental_load(wh)
    assert table() == {"A": 1, "B": 1}


def test_nothing_is_withdrawn_before_a_load_was_applied(spark):
    wh = Warehouse(spark, write_dataset(spark, stage_rows([dict(booking_id="A")]), current_rows=[],
                                        loads=[(1, "l/1/", NOON, "fetched", NOON, None)]))
    assert withdraw_load(wh).count() == 0 and wh.staging().count() == 1


def test_customer_has_one_row_with_the_latest_rating(spark):
    day = dt.date(2024, 3, 1)
    rows = [("C1", 3.0, day, "08:00:00", "B1"), ("C1", 4.0, day, "09:00:00", "B2"),
            ("C1", None, dt.date(2024, 4, 1), "08:00:00", "B3"), ("C2", None, None, None, "B4"),
            (None, 5.0, day, "08:00:00", "B5")]
    frame = spark.createDataFrame(rows, "customer_id string, customer_rating double, booking_date date, "
                                        "booking_time string, booking_id string")
    assert sorted(map(tuple, customer_dimension(frame).collect())) == [("C1", 4.0), ("C2", None)]


def test_forecast_learns_the_week_from_the_past_only(spark):
    last = dt.date(2026, 6, 28)
    days = [last - dt.timedelta(i) for i in range(140)]
    # Weekends have twice the bookings; in the forecast period nothing is booked but on the last day.
    rows = [("p", d, 2000 if d.weekday() > 4 else 1000) for d in days[28:]] + [("p", last, 1), ("new", last, 9)]
    got = forecast.demand_forecast(spark.createDataFrame(rows, "pickup_location string, booking_date date, "
                                                               "bookings long")).collect()
    assert sorted(r.booking_date for r in got) == sorted(days[:28])
    for r in got:
        assert r.pickup_location == "p"
        assert abs(r.predicted_bookings / (2000 if r.booking_date.weekday() > 4 else 1000) - 1) < 0.02


def test_forecast_of_no_bookings_is_empty(spark):
    empty = spark.createDataFrame([], "pickup_location string, booking_date date, bookings long")
    assert forecast.demand_forecast(empty).count() == 0


def test_forecast_quality(spark, sf_mid):
    predicted = {(r[0], r[1]): r[2] for r in jobs.demand_forecast(spark, sf_mid).collect()}
    actual = {(r[0], r[1]): r[2] for r in forecast.daily_demand(jobs.rebuild_typed_table(spark, sf_mid)).collect()}
    pairs = [(p, actual.get(key, 0)) for key, p in predicted.items()]
    assert sum((p - a) ** 2 for p, a in pairs) <= 1.2 * sum(a for _, a in pairs) + 0.01 * sum(a * a for _, a in pairs)
