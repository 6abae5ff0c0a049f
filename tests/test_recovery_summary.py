"""Recovered bookings, the restated summary and ride requests, each against a plain recomputation."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ridelake import jobs
from ridelake.layout import FEED_COLUMNS
from ridelake.plans import daily_summary, recovery, requests, typed
from ridelake.warehouse import Warehouse

from .fixtures import stage_rows, write_dataset

NOON = dt.datetime(2024, 3, 10, 12)


def test_only_bad_values_are_emptied(spark):
    # Made-up bookings. A is known, B and C have bad values, X has an over-long id.
    rows = stage_rows([
        dict(booking_id="A", booking_date="2024-03-01"), dict(booking_id="A", booking_date="soon"),
        dict(booking_id="B", booking_date="2024-03-01", booking_value="1", ride_distance="far"),
        dict(booking_id="B", booking_date="2024-03-02", booking_value="much", ride_distance="2"),
        dict(booking_id="C", booking_date="2024-03-02", vehicle_type="v" * 500, ride_distance="3"),
        dict(booking_id="C", booking_date="never", ride_distance="4"),
        dict(booking_id="X" * 500), dict(booking_id=None, booking_date="never")])
    wh = Warehouse(spark, write_dataset(spark, rows + rows[3:4], current_rows=[], loads=[]))
    typed.incremental_load(wh)
    got = {r.booking_id: r for r in recovery.recover_quarantined_bookings(wh).collect()}
    assert sorted(got) == ["B", "C"]
    assert got["B"].booking_value is None and got["B"].ride_distance == 2
    assert got["C"].booking_date is None and got["C"].ride_distance == 4
    assert {r.booking_id for r in wh.typed().collect()} == {"A", "B", "C"}
    for _ in range(2):
        emptied = {(r.booking_id, r.line_no, r.column) for r in wh.store.read(recovery.EMPTIED).collect()}
        assert emptied == {("B", 5, "booking_value"), ("C", 7, "booking_date")}
        assert recovery.recover_quarantined_bookings(wh).count() == 0
    assert wh.typed().count() == 3


def test_recovery_reuses_the_rows_that_the_load_parsed(spark, monkeypatch):
    rows = stage_rows([dict(booking_id="A"), dict(booking_id="B", booking_date="never")])
    parsed, cast = [], typed.cast_stage
    monkeypatch.setattr(typed, "cast_stage", lambda *a: parsed.append(1) or cast(*a))
    added = jobs.recover_quarantined_bookings(spark, write_dataset(spark, rows, current_rows=[], loads=[]))
    assert [r.booking_id for r in added.collect()] == ["B"]
    assert len(parsed) == 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_recovered_bookings_are_those_with_only_failing_rows(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    wh = Warehouse(spark, data_dir)
    known = {r.booking_id for r in jobs.typed_incremental_load(spark, data_dir).select("booking_id").collect()}
    usable = typed.failing_rows(wh.staging(), wh.layout).where("booking_id is not null").collect()
    got = jobs.recover_quarantined_bookings(spark, data_dir).collect()
    assert sorted(r.booking_id for r in got) == sorted({r.booking_id for r in usable} - known)
    candidates = {tuple(r[c] for c in FEED_COLUMNS) for r in usable}
    assert all(tuple(r) in candidates for r in got)


def _summary(rows):
    out = defaultdict(lambda: (0, Decimal(0)))
    for r in rows:
        if r.booking_id is not None:
            n, value = out[r.booking_date]
            out[r.booking_date] = (n + 1, value + (r.booking_value or 0))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_restated_days(spark, scale):
    wh = Warehouse(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale))
    before = _summary(wh.typed().collect())
    got = {r.booking_date: ((r.bookings_before, r.value_before), (r.bookings_after, r.value_after))
           for r in daily_summary.restate_daily_summary(wh).collect()}
    after = _summary(wh.typed().collect())
    assert got == {d: (before[d], after[d]) for d in {*before, *after} if before[d] != after[d]}
    published = {r.booking_date: (r.bookings, r.value) for r in daily_summary.published_summary(wh).collect()}
    assert {d: f for d, f in published.items() if f[0]} == {d: f for d, f in after.items() if f[0]}
    assert daily_summary.restate_daily_summary(wh).count() == 0


def test_booking_that_moves_to_another_day_changes_both(spark):
    def booking(date):
        return dict(booking_id="A", booking_date=date, booking_value="5")
    rows = stage_rows([booking("2024-03-01")], 1) + stage_rows([booking(None)], 2)
    loads = [(1, "l/1/", NOON, "fetched", NOON, None)]
    wh = Warehouse(spark, write_dataset(spark, rows, current_rows=[], loads=loads))
    assert [tuple(r) for r in daily_summary.restate_daily_summary(wh).collect()] == [
        (dt.date(2024, 3, 1), 0, 1, 0, 5)]
    wh._replace_log(wh.load_log().union(spark.createDataFrame([(2, "l/2/", NOON, "fetched", NOON, None)],
                                                              wh.load_log().schema)))
    got = {r[0]: tuple(r[1:]) for r in daily_summary.restate_daily_summary(wh).collect()}
    assert got == {dt.date(2024, 3, 1): (1, 0, 5, 0), None: (0, 1, 0, 5)}


def _requests(rows, minutes=30):
    out = defaultdict(lambda: [0, 0, 0])
    customers = defaultdict(list)
    for r in rows:
        if None not in (r.customer_id, r.booking_date, r.booking_time):
            at = dt.datetime.combine(r.booking_date, dt.time.fromisoformat(r.booking_time))
            customers[r.customer_id].append((at, r.booking_id, r.booking_status, r.pickup_location))
    for made in customers.values():
        found, last = [], None
        for b in sorted(made, key=lambda b: b[:2]):
            if last is None or b[0] - last > dt.timedelta(minutes=minutes):
                found.append([])
            found[-1].append(b)
            last = b[0]
        for request in found:
            place = out[request[0][3] and request[0][3].strip(" ")]
            place[0] += 1
            place[1] += all(b[2] != "completed" for b in request)
            place[2] += len(request)
    return {k: tuple(v) for k, v in out.items()}


def test_requests_of_a_busy_customer(spark):
    # Made-up bookings: one customer books every 10 minutes for weeks, another now and then.
    start = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(3000):
        at = start + dt.timedelta(minutes=10 * i + (40 if i > 2500 else 0))
        rows.append(("busy", at.date(), at.strftime("%H:%M:%S"), f"b{i:05}", "no driver found", " p "))
    for i in range(300):
        at = start + dt.timedelta(minutes=31 * i if i % 3 else 31 * i - 1)
        rows.append(("other", at.date(), at.strftime("%H:%M:%S"), f"o{i:05}", "completed" if i % 5 else None,
                     f"q{i % 4}" if i % 7 else None))
    bookings = spark.createDataFrame(rows, "customer_id string, booking_date date, booking_time string, "
                                           "booking_id string, booking_status string, pickup_location string")
    got = {r[0]: tuple(r[1:]) for r in requests.unmet_demand_by_pickup(bookings).collect()}
    assert got == _requests(bookings.collect())
    assert got["p"] == (2, 2, 3000)
    assert requests.unmet_demand_by_pickup(bookings.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_requests_match_a_plain_recomputation(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    table = jobs.rebuild_typed_table(spark, data_dir).where("booking_id is not null")
    rows = table.withColumn("booking_status", F.lower(F.trim("booking_status"))).collect()
    got = {r[0]: tuple(r[1:]) for r in jobs.unmet_demand_by_pickup(spark, data_dir).collect()}
    assert got == _requests(rows)
