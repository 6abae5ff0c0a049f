"""Staging real CSV files, and both loads from end to end. All file contents are made up."""

import datetime as dt
import os

import pytest

from ridelake.layout import CSV_HEADERS, FEED_COLUMNS
from ridelake.plans import feed_load, landing
from ridelake.plans.landing import NoSnapshot
from ridelake.sources.csv_files import file_lines
from ridelake.warehouse import Warehouse

from .fixtures import EDGE, stage_rows, write_dataset

NOON = dt.datetime(2024, 3, 10, 12)
HEADER = ",".join(CSV_HEADERS)


def record(**values):
    return ",".join(values.get(c, "") for c in FEED_COLUMNS)


def write(folder, name, lines, end="\n"):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + end for line in lines))


@pytest.fixture
def warehouse(spark):
    loads = [(1, "in/load_1/", NOON, "fetched", NOON, None), (2, "in/load_2/", NOON, "fetched", None, None)]
    return Warehouse(spark, write_dataset(spark, stage_rows(EDGE), current_rows=[], loads=loads))


def test_lines_are_numbered_over_the_pieces_of_a_file(spark, tmp_path):
    texts = {"a b+c%/é.csv": [f"é line {i}" for i in range(500)], "d.csv": ["x", "", "y"]}
    write(tmp_path, "a b+c%/é.csv", texts["a b+c%/é.csv"], "\r\n")
    write(tmp_path, "d.csv", texts["d.csv"])
    sizes = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "10"}
    before = {k: spark.conf.get(k) for k in sizes}
    try:
        for k, v in sizes.items():
            spark.conf.set(k, v)
        got = {(r.file_name, r.line_no): r.line for r in file_lines(spark, str(tmp_path)).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == {(name, i + 1): line for name, lines in texts.items() for i, line in enumerate(lines)}


def test_csv_files_are_staged_by_position_and_once(spark, tmp_path, warehouse):
    good = record(booking_id="B7", booking_status='""', pickup_location='"a, ""b""\nc"', drop_location=" NA ")
    write(tmp_path, "in/load_2/1.csv", [HEADER.replace("Booking ID", "Id"), good, "one,two", record(booking_id="B8")])
    write(tmp_path, "in/load_2/unfinished.csv", [HEADER, record(booking_id="B9"), '"open' + record()])
    write(tmp_path, "in/load_1/staged.csv", [HEADER, record(booking_id="B10")])
    write(tmp_path, "other/no_load.csv", [HEADER, record(booking_id="B11")])
    rows = sorted(landing.stage_csv_files(warehouse, str(tmp_path)).collect(), key=lambda r: r.line_no)
    assert [(r.booking_id, r.load_id, r.line_no) for r in rows] == [("B7", 2, 2), ("B8", 2, 4)]
    assert (rows[0].booking_status, rows[0].pickup_location, rows[0].drop_location) == ("", 'a, "b"\nc', " NA ")
    assert rows[0].customer_id is None
    bad, = spark.read.parquet(*warehouse.store.current_paths("quarantine/ragged")).collect()
    assert (bad.file_name, bad.record_index, bad.field_count) == ("in/load_2/1.csv", 3, 2)
    assert landing.stage_csv_files(warehouse, str(tmp_path)).count() == 0
    assert warehouse.staging().count() == len(EDGE) + 2


def test_feed_reaches_the_typed_table(spark, tmp_path, warehouse):
    write(tmp_path, "feed.csv", [HEADER, record(booking_id="B2", booking_date="2025-01-01", customer_rating="NaN"),
                                 record(booking_id="B20", booking_value="7.5"), "too,short",
                                 record(booking_id="B21", booking_value="seven")])

    def keyed():
        table = feed_load.feed_to_typed_table(warehouse, str(tmp_path))
        return sorted(map(repr, table.where("booking_id is not null").collect()))

    first = keyed()
    table = {r.booking_id: r for r in warehouse.typed().collect()}
    assert set(table) == {"B1", "B2", "B3", "B20", None}
    assert table["B2"].booking_date == dt.date(2025, 1, 1) and table["B2"].customer_rating is None
    assert warehouse.store.read("snapshot_shape").first() == (21, 3)
    assert keyed() == first
    assert warehouse.load_log().count() == 4
    staged = warehouse.staging().count()
    feed_load.land_and_stage(warehouse, str(tmp_path / "missing"))  # the last snapshot is staged again
    assert warehouse.staging().count() == staged + 3


def test_unreadable_feed_without_a_snapshot_fails(tmp_path, warehouse):
    with pytest.raises(NoSnapshot):
        feed_load.land_and_stage(warehouse, str(tmp_path / "missing"))


def test_feed_reaches_the_star_report(spark, tmp_path, sf_small):
    write(tmp_path, "feed.csv", [HEADER, record(booking_id="B30", customer_id="C30", customer_rating="4")])
    wh = Warehouse(spark, sf_small)
    report = {r.rule_id: r for r in feed_load.feed_to_star_report(wh, str(tmp_path)).collect()}
    assert sorted(report) == list(range(1, 11))
    assert all(r.passed == (r.failures == 0) for r in report.values())
    fact = wh.store.read("fact_booking").where("booking_id = 'B30'").collect()
    assert [(r.customer_id, r.customer_rating) for r in fact] == [("C30", 4)]
