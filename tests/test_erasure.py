"""Erasing a customer, on made-up files and bookings and on the given tables."""

import datetime as dt
import os

import pytest

from ridelake import jobs
from ridelake.layout import CSV_HEADERS, FEED_COLUMNS
from ridelake.plans import landing, typed
from ridelake.plans.erasure import busiest_customer, erase_customer
from ridelake.warehouse import Warehouse

from .brute_csv import parse, render, value
from .fixtures import stage_rows, write_dataset

NOON = dt.datetime(2024, 3, 10, 12)


def _record(booking, customer, note=None):
    values = dict(booking_id=booking, customer_id=customer, reason_for_cancelling_by_customer=note)
    return [values.get(c) for c in FEED_COLUMNS]


def _figures(report):
    return {r.table_name: (r.removed, r.remaining) for r in report.collect()}


def test_customer_never_comes_back(spark):
    # Made-up bookings, and one made-up file that is not staged yet. It has a record over two
    # lines, one with too few fields and one that names the customer in another field.
    rows = stage_rows([dict(booking_id="A", customer_id=" c1 "), dict(booking_id="B", customer_id="C2"),
                       dict(booking_id="C", customer_id="C1", booking_date="never"), dict(booking_id="D")])
    folder = write_dataset(spark, rows, current_rows=[], loads=[
        (1, "l/1/", NOON, "fetched", NOON, None), (2, "l/2/", NOON, "fetched", None, None)])
    text = render([CSV_HEADERS, _record("E", "C1", "gave\nup"), _record("F", "C2", "no\ncar"), ["x", "C1"],
                   _record("G", "C3", "c1"), _record("H", "C11")])
    spark.createDataFrame([("l/2/a.csv", i + 1, t) for i, t in enumerate(text.split("\n"))],
                          "file_name string, line_no long, line string").write.parquet(f"{folder}/ride_lines.parquet")
    spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "check_rules.parquet")).write.parquet(
        f"{folder}/check_rules.parquet")
    wh = Warehouse(spark, folder)
    typed.incremental_load(wh)
    assert wh.store.read("quarantine/incremental").count() == 1

    assert _figures(erase_customer(wh, "C1 ")) == {"ride_stage": (2, 2), "ride_current": (1, 2), "ride_lines": (3, 2)}
    assert wh.store.read("quarantine/incremental").count() == 0
    for name in wh.store.tables():
        for r in wh.store.read(name).collect():
            assert not any(str(v).strip().lower() == "c1" for v in r), name

    staged = landing.stage_landed_files(wh).collect()
    assert {(r.booking_id, r.reason_for_cancelling_by_customer) for r in staged} == {("F", "no\ncar"), ("H", None)}
    typed.rebuild_typed_table(wh)
    assert {r.customer_id for r in wh.typed().collect()} == {"C2", "C11", None}
    assert _figures(erase_customer(wh, "c1")) == {"ride_stage": (0, 4), "ride_current": (0, 4), "ride_lines": (0, 2)}


def test_blank_id_is_nobodys(spark, sf_small):
    with pytest.raises(ValueError):
        erase_customer(Warehouse(spark, sf_small), "  ")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_figures_match_a_plain_recomputation(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    wh = Warehouse(spark, data_dir)
    customer = busiest_customer(wh.staging())

    def mine(v):
        return v is not None and v.strip(" ").lower() == customer

    want = {}
    for name, rows in (("ride_stage", wh.staging()), ("ride_current", wh.typed())):
        hits = [mine(r.customer_id) for r in rows.select("customer_id").collect()]
        want[name] = (sum(hits), len(hits) - sum(hits))
    files = {}
    for r in sorted(wh.lines().select("file_name", "line_no", "line").distinct().collect()):
        files.setdefault(r.file_name, []).append(r.line)
    hits = [any(mine(value(f)) for f in fields)
            for lines in files.values() for _, fields in parse("\n".join(lines))[1:]]
    want["ride_lines"] = (sum(hits), len(hits) - sum(hits))
    assert _figures(jobs.erase_customer(spark, data_dir)) == want
    assert want["ride_stage"][0] > 0
