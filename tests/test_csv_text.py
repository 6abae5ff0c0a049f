"""CSV records rebuilt from landed lines, checked against a brute-force reader."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridelake.plans import landing
from ridelake.sources import tables
from ridelake.sources.csv_text import field_values, file_ends, parsed_records, records

from .brute_csv import parse, render, value

FIELD = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab ,"\né')), max_size=6))
RECORD = st.lists(FIELD, min_size=1, max_size=4).filter(lambda r: r != [None])
FILES = st.lists(st.lists(RECORD, min_size=1, max_size=6), min_size=1, max_size=3)


def _lines_frame(spark, files):
    rows = []
    for f, text in files.items():
        for i, line in enumerate(text.split("\n"), start=1):
            rows.append((f, i, line))
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(FILES)
def test_records_match_brute_force(spark, files):
    texts = {f"landing/x/f{i}.csv": render(recs) for i, recs in enumerate(files)}
    df = _lines_frame(spark, texts)
    # Blocks of two lines make quoted line breaks cross block boundaries.
    got = {(r["file_name"], r["start_line"], r["record_index"]): list(r["fields"])
           for r in records(df, block_lines=2).withColumn("fields", field_values(F.col("record"))).collect()}
    want = {}
    for f, text in texts.items():
        for idx, (start, fields) in enumerate(parse(text), start=1):
            want[(f, start, idx)] = [value(x) for x in fields]
    assert got == want


def test_a_file_that_breaks_off_is_reported_and_its_rest_never_joined(spark):
    files = {"whole.csv": 'h\n"a\nb"\nc', "cut.csv": 'h\n"a\nb"\nc\n"d""\ne\nf\ng', "header.csv": '"h\na\nb', "one.csv": "h"}
    df = _lines_frame(spark, files)
    want = {"whole.csv": (True, None, 2), "cut.csv": (False, 5, 2), "header.csv": (False, 1, 0), "one.csv": (True, None, 0)}
    for size in (2, 100):  # blocks of lines within which records are looked for
        ends = {r.file_name: (r.complete, r.unfinished_line, r.intact_records) for r in file_ends(df, size).collect()}
        assert ends == want
        found = sorted((r.file_name, r.start_line, r.record) for r in records(df, size).collect())
        assert found == [("cut.csv", 1, "h"), ("cut.csv", 2, '"a\nb"'), ("cut.csv", 4, "c"), ("one.csv", 1, "h"),
                         ("whole.csv", 1, "h"), ("whole.csv", 2, '"a\nb"'), ("whole.csv", 4, "c")]
    # One more line with a single quote ends the open field.
    closed = _lines_frame(spark, {f: text + '\n"' for f, text in files.items() if not want[f][0]})
    assert {r.complete for r in file_ends(closed).collect()} == {True}


def _brute(spark, data_dir):
    by_file = {}
    for r in tables.lines(spark, data_dir).collect():
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    return {f: parse("\n".join(line for _, line in sorted(ls))) for f, ls in by_file.items()}


def test_feed_shape_and_ragged_records(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    brute = _brute(spark, data_dir)
    shape = {r["file_name"]: (r["column_count"], list(r["column_names"]), r["record_count"])
             for r in landing.feed_shape(tables.lines(spark, data_dir)).collect()}
    want = {f: (len(recs[0][1]), [t for t, _ in recs[0][1]], len(recs) - 1) for f, recs in brute.items()}
    assert shape == want
    ragged = {(r["file_name"], r["line_no"], r["field_count"])
              for r in landing.ragged_records(tables.lines(spark, data_dir)).collect()}
    want_ragged = {(f, start, len(fields)) for f, recs in brute.items() for start, fields in recs[1:] if len(fields) != 21}
    assert ragged == want_ragged and ragged


def test_strict_scan_rejects_whole_files(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    brute = _brute(spark, data_dir)
    rows, failed = landing.strict_scan(parsed_records(tables.lines(spark, data_dir)), file_ends(tables.lines(spark, data_dir)))
    bad_files = {f for f, recs in brute.items() if any(len(fl) != 21 for _, fl in recs[1:])}
    assert {r["file_name"] for r in failed.collect()} == bad_files
    got = sorted((r["file_name"], r["record_no"], r["booking_id"]) for r in rows.collect())
    want = sorted((f, i, value(fl[2])) for f, recs in brute.items() if f not in bad_files
                  for i, (_, fl) in enumerate(recs[1:], start=1))
    assert got == want


def test_strict_scan_keeps_good_files(spark):
    text = render([["Date", "Time"] + [f"c{i}" for i in range(19)],
                   [None, "", *[f"v{i}" for i in range(19)]],
                   ["2026-1-1", 'say "hi"\nthere', *[None] * 19]])
    bad = render([["h"] * 21, ["x"] * 20])
    cut = render([["h"] * 21, ["x"] * 21]) + '\n"a,b\n' + render([["x"] * 21])  # breaks off inside its third record
    df = _lines_frame(spark, {"in/good.csv": text, "in/bad.csv": bad, "in/cut.csv": cut})
    rows, failed = landing.strict_scan(parsed_records(df), file_ends(df))
    got = sorted(rows.collect(), key=lambda r: r["record_no"])
    assert [r["record_no"] for r in got] == [1, 2]
    assert got[0]["booking_date"] is None and got[0]["booking_time"] == ""
    assert got[1]["booking_time"] == 'say "hi"\nthere'
    assert [(r["file_name"], r["first_bad_line"]) for r in failed.orderBy("file_name").collect()] == [("in/bad.csv", 2), ("in/cut.csv", 3)]


def test_header_check_and_schema(spark):
    headers = ["Date", "Time", "Booking Id"] + [f"h{i}" for i in range(18)]
    df = _lines_frame(spark, {"a.csv": render([headers, ["1"] * 21]), "b.csv": render([headers[:2]])})
    checks = {r["file_name"]: (r["field_count"], r["matches"], r["first_mismatch"])
              for r in landing.header_check(df).collect()}
    assert checks == {"a.csv": (21, False, 3), "b.csv": (2, False, 22)}
    schema = landing.header_schema(df).where("file_name = 'a.csv'").orderBy("position").collect()
    assert [r["column_name"] for r in schema][:3] == ["Date", "Time", "Booking Id"]
    assert {r["column_type"] for r in schema} == {"string"}
