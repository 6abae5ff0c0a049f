"""Landing snapshots and staging of landed files."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ridelake import jobs
from ridelake.layout import FEED_COLUMNS
from ridelake.plans import landing
from ridelake.sources.store import TableStore
from ridelake.session import run_folder
from ridelake.sources import tables
from ridelake.warehouse import Warehouse


def _feed(spark, rows):
    return spark.createDataFrame([tuple(r) + (None,) * (21 - len(r)) for r in rows],
                                 ", ".join(f"{c} string" for c in FEED_COLUMNS))


def test_snapshot_round_trip_and_fallback(spark):
    store = TableStore(spark, run_folder(spark, "test-snapshot"))
    # Made-up values covering quotes, commas, line breaks, spaces, tokens and Unicode.
    rows = [("2026-1-1", " 9:05:07 ", 'say "hi", ok', "line\nbreak", "NA", "", "Zürich  ", "null", "4.50", "Null ")]
    snap, status = landing.land_snapshot(store, lambda: _feed(spark, rows))
    got = snap.collect()[0]
    assert status == "fetched"
    assert list(got)[:10] == ["2026-1-1", " 9:05:07 ", 'say "hi", ok', "line\nbreak", None, None, "Zürich  ", None,
                              "4.50", "Null "]

    def broken():
        raise ConnectionError("upstream unavailable")

    again, status = landing.land_snapshot(store, broken)
    assert status == "fallback" and again.count() == 1


def test_no_snapshot_and_failed_fetch_fails(spark):
    store = TableStore(spark, run_folder(spark, "test-snapshot-empty"))

    def broken():
        raise ConnectionError("upstream unavailable")

    with pytest.raises(landing.NoSnapshot):
        landing.land_snapshot(store, broken)


def test_land_feed_snapshot_keeps_every_row(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    snap = jobs.land_feed_snapshot(spark, data_dir)
    stage = tables.stage(spark, data_dir)
    newest = tables.loads(spark, data_dir).where("staged_at IS NOT NULL").agg(F.max("load_id")).first()[0]
    expected = jobs.normalize_missing_tokens(spark, data_dir).where(F.col("load_id") == newest).select(*FEED_COLUMNS)
    assert snap.count() == stage.where(F.col("load_id") == newest).count()
    assert snap.exceptAll(expected).count() == 0 and expected.exceptAll(snap).count() == 0


def test_stage_landed_files_appends_and_marks(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    wh = Warehouse(spark, data_dir)
    before = wh.staging().count()
    appended = landing.stage_landed_files(wh)
    n = appended.count()
    assert n > 0 and wh.staging().count() == before + n
    assert appended.where(F.col("line_no") < 2).count() == 0
    log = {r["load_id"]: r["staged_at"] for r in wh.load_log().collect()}
    assert all(v is not None for v in log.values())
    ragged = wh.store.read("quarantine/ragged")
    shape = landing.feed_shape(tables.lines(spark, data_dir)).first()
    assert n + ragged.count() == shape["record_count"]


def test_quality_gate_verdicts(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    gate = {r["file_name"]: r for r in jobs.stage_quality_gate(spark, data_dir).collect()}
    checks = {r["file_name"]: r["matches"] for r in jobs.header_check(spark, data_dir).collect()}
    assert set(gate) == set(checks)
    for f, r in gate.items():
        assert r["header_ok"] == checks[f]
        assert r["passed"] == (r["header_ok"] and r["ragged_records"] == 0 and r["cast_failures"] == 0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_gated_staging_leaves_out_blocked_files(spark, scale):
    from ridelake.sources.csv_text import parsed_records
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    blocked = [r["file_name"] for r in jobs.stage_quality_gate(spark, data_dir).collect() if not r["passed"]]
    assert blocked, "the data set holds no file that fails the gate"
    everything = jobs.stage_landed_files(spark, data_dir).count()
    gated = jobs.stage_gated_files(spark, data_dir).count()
    recs = parsed_records(tables.lines(spark, data_dir))
    blocked_rows = recs.where(F.col("file_name").isin(blocked) & (F.col("record_index") > 1)
                              & (F.col("field_count") == 21)).count()
    assert gated == everything - blocked_rows


def test_inferred_scan_types(spark):
    # Made-up landed file: whole numbers, decimals, dates, text and a quoted field with a comma.
    lines = ["n,x,d,t", '1,2.5,2026-03-01,"a, b"', "-7,1e3,2026-12-31,plain", ",,,"]
    df = spark.createDataFrame([("f.csv", i + 1, l) for i, l in enumerate(lines)],
                               "file_name string, line_no long, line string")
    out = landing.inferred_scan(df)
    assert [(f.name, f.dataType.simpleString()) for f in out.schema.fields] == [
        ("n", "bigint"), ("x", "double"), ("d", "date"), ("t", "string")]
    rows = sorted(out.collect(), key=lambda r: (r["n"] is None, r["n"] or 0))
    assert [tuple(r) for r in rows][:2] == [(-7, 1000.0, dt.date(2026, 12, 31), "plain"),
                                            (1, 2.5, dt.date(2026, 3, 1), "a, b")]
    assert tuple(rows[2]) == (None, None, None, None)


def test_inferred_scan_reads_one_whole_file(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    lines = tables.lines(spark, data_dir)
    first = lines.agg(F.min("file_name")).first()[0]
    shape = {r["file_name"]: r for r in landing.feed_shape(lines).collect()}[first]
    out = jobs.inferred_csv_scan(spark, data_dir)
    assert out.columns == list(shape["column_names"])
    assert out.count() == shape["record_count"]


def test_gated_staging_keeps_passing_files(spark, tmp_path):
    from ridelake.layout import CSV_HEADERS
    # Made-up landed load: one clean file and one whose record has an impossible time.
    good = ["2026-03-01", "08:00:00", "RB0000000001", "Completed", "CU0000000001", "Auto", "A", "B", "5.0", "10.0",
            "", "", "", "", "", "", "100", "5.5", "4.5", "4.0", "UPI"]
    bad = list(good)
    bad[1], bad[2] = "24:00:00", "RB0000000002"
    header = ",".join(CSV_HEADERS)
    lines = [("landing/load_1/good.csv", 1, header), ("landing/load_1/good.csv", 2, ",".join(good)),
             ("landing/load_1/bad.csv", 1, header), ("landing/load_1/bad.csv", 2, ",".join(bad))]
    folder = str(tmp_path)
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(
        f"{folder}/ride_lines.parquet")
    spark.createDataFrame([(1, "landing/load_1", dt.datetime(2026, 3, 2), "fetched", None, None)],
                          "load_id long, landing_path string, fetched_at timestamp_ntz, fetch_status string, "
                          "staged_at timestamp_ntz, applied_at timestamp_ntz").write.parquet(
        f"{folder}/ride_loads.parquet")
    wh = Warehouse(spark, folder)
    appended = landing.stage_gated_files(wh).collect()
    assert [(r["booking_id"], r["load_id"], r["line_no"]) for r in appended] == [("RB0000000001", 1, 2)]
    assert [r["file_name"] for r in wh.store.read("blocked_files").collect()] == ["landing/load_1/bad.csv"]
