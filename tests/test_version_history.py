"""Type-2 booking history against a brute-force history built in Python."""

import os

import pytest

from ridelake import jobs
from ridelake.layout import FEED_COLUMNS
from ridelake.plans import typed
from ridelake.sources import tables

from .fixtures import stage_rows, write_dataset

OUT = ["booking_id", "version_no", "valid_from_load", "valid_to_load", "is_current", "booking_status",
       "booking_date", "booking_value"]


def brute_history(typed_rows):
    """Versions from typed rows: per booking, rows in (load, line, values NULL first) order;
    a row whose feed values differ from the previous row's starts a version."""
    def order(r):
        return (r["booking_id"], r["load_id"], r["line_no"],
                tuple((r[c] is not None, r[c]) for c in FEED_COLUMNS))
    rows = sorted((r for r in typed_rows if r["booking_id"] is not None), key=order)
    starts = []
    prev = None
    for r in rows:
        value = tuple(r[c] for c in FEED_COLUMNS)
        if prev is None or prev[0] != r["booking_id"] or prev[1] != value:
            starts.append(r)
        prev = (r["booking_id"], value)
    out = []
    for i, r in enumerate(starts):
        first = i == 0 or starts[i - 1]["booking_id"] != r["booking_id"]
        version = 1 if first else out[-1][1] + 1
        nxt = starts[i + 1] if i + 1 < len(starts) and starts[i + 1]["booking_id"] == r["booking_id"] else None
        out.append((r["booking_id"], version, r["load_id"], nxt["load_id"] if nxt else None, nxt is None,
                    r["booking_status"], r["booking_date"], r["booking_value"]))
    return sorted(out, key=repr)


def _typed_rows(spark, data_dir):
    stage = tables.stage(spark, data_dir)
    return typed.good_rows(typed.cast_stage(stage, tables.layout(spark, data_dir))).collect()


def _history(spark, data_dir):
    return sorted((tuple(r[c] for c in OUT) for r in jobs.booking_version_history(spark, data_dir).collect()),
                  key=repr)


def _row(booking_id, status="Completed", value="10.5", rating=None, time="08:00:00"):
    return dict(booking_id=booking_id, booking_date="2026-03-01", booking_time=time, booking_status=status,
                customer_id="CU1", vehicle_type="Auto", booking_value=value, customer_rating=rating)


def test_history_of_made_up_bookings(spark):
    # Made-up bookings covering equal values spelled differently, a return to an
    # earlier value, NULL against a value, copies sharing a load and line, rows
    # that fail a cast and NULL booking ids.
    load1 = stage_rows([_row("B1"), _row("B1", value="10.50"), _row("B2", status="Cancelled"),
                        _row("B1", value="11"), _row(None), _row("B3", time="24:00:00")], load_id=1)
    load2 = stage_rows([_row("B1"), _row("B2", status="Cancelled"), _row("B2", status="Cancelled", rating="4.0")],
                       load_id=2)
    load3 = stage_rows([_row("B1"), _row("B1"), _row("B4")], load_id=3)
    copies = [tuple(_row("B5").get(c) for c in FEED_COLUMNS) + (3, 9)] * 2
    same_line = [tuple(_row("B6", status=s).get(c) for c in FEED_COLUMNS) + (3, 10) for s in ("b", "a")]
    folder = write_dataset(spark, load1 + load2 + load3 + copies + same_line)
    got = _history(spark, folder)
    assert got == brute_history(_typed_rows(spark, folder))
    b1 = [r for r in got if r[0] == "B1"]
    assert [(r[1], r[2], r[3], r[4]) for r in sorted(b1, key=lambda r: r[1])] == [
        (1, 1, 1, False), (2, 1, 2, False), (3, 2, None, True)]
    assert [(r[1], r[5]) for r in sorted((r for r in got if r[0] == "B6"), key=lambda r: r[1])] == [
        (1, "a"), (2, "b")]
    assert not any(r[0] in (None, "B3") for r in got)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_matches_brute_force(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert _history(spark, data_dir) == brute_history(_typed_rows(spark, data_dir))
