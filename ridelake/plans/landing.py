"""Landing and staging of feed files.

* :func:`land_snapshot` writes the fetched feed as a CSV snapshot with a header,
  replacing the previous snapshot only once the new one is complete, and falls
  back to the previous snapshot when fetching fails.
* :func:`feed_shape`, :func:`header_schema`, :func:`header_check` and
  :func:`ragged_records` inspect landed files before staging.
* :func:`strict_scan` parses files into the 21 text columns by position and
  rejects whole files that hold a record of another width.
* :func:`stage_landed_files` appends the records of unstaged loads to staging;
  :func:`stage_csv_files` does so for a folder of CSV files.
* :func:`quality_gate` combines header, width and cast checks per file;
  :func:`stage_gated_files` stages only the files that pass it.
* :func:`inferred_scan` reads one file with inferred column types, for inspection.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.casts import any_failure
from ..functions.text import missing_to_null
from ..layout import CSV_HEADERS, FEED_COLUMNS, FEED_LAYOUT, FEED_TEXT_SCHEMA
from ..sources.csv_files import file_lines
from ..sources.csv_text import file_ends, header_names, parsed_records, records, unfinished_files
from ..sources.store import TableStore
from ..warehouse import STAGING, Warehouse

log = logging.getLogger(__name__)
WIDTH = len(FEED_COLUMNS)


# -- snapshot landing ---------------------------------------------------------------------
class NoSnapshot(RuntimeError):
    pass


def land_snapshot(store: TableStore, fetch: Callable[[], DataFrame], name: str = "snapshot") -> tuple[DataFrame, str]:
    """Land the fetched table as CSV; return (snapshot read back, ``fetched`` or ``fallback``).

    Missing-value tokens and empty strings are written as empty fields and read back
    as NULL; every other value round-trips unchanged (quotes doubled, spaces kept,
    line breaks quoted). The snapshot is a new version folder, committed by Spark's
    ``_SUCCESS`` marker, so an interrupted landing leaves the previous one current.
    """
    status = "fetched"
    try:
        feed = fetch()
        normalized = feed.select(*[missing_to_null(c).alias(c) for c in FEED_COLUMNS])
        path = store.new_version_path(name)
        (normalized.write.mode("errorifexists")
         .option("header", True).option("escape", '"').option("quote", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("nullValue", "").option("emptyValue", '""')
         .csv(path))
    except Exception as exc:
        if isinstance(exc, NoSnapshot):
            raise
        if not store.current_paths(name):
            raise NoSnapshot("fetching the feed failed and no earlier snapshot exists") from exc
        log.warning("fetching the feed failed (%s); keeping the previous snapshot", exc)
        status = "fallback"
    paths = store.current_paths(name)
    if not paths:
        raise NoSnapshot("no snapshot has been landed")
    return read_snapshot(store, paths[-1]), status


def read_snapshot(store: TableStore, path: str) -> DataFrame:
    """Read a landed snapshot: header skipped, 21 text columns, empty fields as NULL.

    ``multiLine`` keeps quoted line breaks inside one record; each part file is
    then read by one task, and a snapshot has as many part files as write tasks.
    """
    return (store.spark.read.schema(FEED_TEXT_SCHEMA)
            .option("header", True).option("multiLine", True).option("escape", '"').option("quote", '"')
            .option("mode", "FAILFAST").option("nullValue", "")
            .csv(path))


# -- inspection of landed lines -----------------------------------------------------------
def _require_rows(lines: DataFrame) -> None:
    if lines.isEmpty():
        raise ValueError("the landed input holds no lines")


def feed_shape(lines: DataFrame) -> DataFrame:
    """Per file: header field count and names, and the number of records after it."""
    _require_rows(lines)
    recs = records(lines)
    header = (recs.where(F.col("record_index") == 1)
              .select("file_name", header_names(F.col("record")).alias("column_names")))
    counts = recs.groupBy("file_name").agg(F.count_if(F.col("record_index") > 1).cast("long").alias("record_count"))
    return (header.join(counts, "file_name", "right")
            .select("file_name", F.size("column_names").cast("int").alias("column_count"), "column_names",
                    "record_count"))


def _headers(lines: DataFrame) -> DataFrame:
    """Line 1 of each file parsed as a CSV record (the filter reaches the Parquet scan)."""
    return lines.where(F.col("line_no") == 1).select("file_name", header_names(F.col("line")).alias("names"))


def header_schema(lines: DataFrame) -> DataFrame:
    """One all-text column per header field of each file."""
    h = _headers(lines)
    return h.select("file_name", F.posexplode("names").alias("pos", "column_name")).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("position"), "column_name",
        F.lit("string").alias("column_type"))


def header_check(lines: DataFrame, layout=FEED_LAYOUT) -> DataFrame:
    """Compare each file's header with the declared layout, field by field."""
    expected = F.array(*[F.lit(c.csv_header) for c in layout])
    h = _headers(lines)
    n = F.size("names")
    width = len(layout)
    diff = F.filter(F.sequence(F.lit(1), F.least(n, F.lit(width))),
                    lambda i: F.element_at("names", i) != F.element_at(expected, i))
    first = F.array_min(diff)
    mismatch = F.when(first.isNotNull(), first).when(n != width, F.lit(width + 1))
    return h.select("file_name", n.cast("int").alias("field_count"), mismatch.isNull().alias("matches"),
                    mismatch.cast("int").alias("first_mismatch"))


def ragged_records(lines: DataFrame) -> DataFrame:
    """Records after the header whose field count is not 21."""
    recs = parsed_records(lines)
    return (recs.where((F.col("record_index") > 1) & (F.col("field_count") != WIDTH))
            .select("file_name", F.col("start_line").alias("line_no"), "field_count", "record"))


def _bind(recs: DataFrame) -> list:
    return [F.try_element_at("fields", F.lit(i + 1)).alias(c) for i, c in enumerate(FEED_COLUMNS)]


def strict_scan(recs: DataFrame, ends: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of files whose records all have 21 fields, failed files with their first bad line).

    ``recs`` are parsed records, best read back from storage as they are used twice. ``ends``
    tells which files break off inside a quoted field; their last record counts as bad.
    """
    recs = recs.where(F.col("record_index") > 1)
    bad = recs.where(F.col("field_count") != WIDTH).select("file_name", "start_line").union(
        ends.where("not complete").select("file_name", "unfinished_line"))
    failed = bad.groupBy("file_name").agg(F.min("start_line").alias("first_bad_line"),
                                          F.count(F.lit(1)).alias("bad_records"))
    good = recs.join(failed.select("file_name"), "file_name", "left_anti")
    rows = good.select("file_name", (F.col("record_index") - 1).alias("record_no"), *_bind(good))
    return rows, failed


def quality_gate(lines: DataFrame, layout=FEED_LAYOUT) -> DataFrame:
    """Per file: header verdict, ragged records and records with a failing cast.

    A record that breaks off at the end of its file counts as ragged.
    """
    recs = parsed_records(lines).where(F.col("record_index") > 1)
    bound = recs.select("file_name", "field_count", *[missing_to_null(F.try_element_at("fields", F.lit(i + 1))).alias(c)
                                                      for i, c in enumerate(FEED_COLUMNS)])
    is_ragged = F.col("field_count") != WIDTH
    per_file = bound.groupBy("file_name").agg(
        F.count_if(is_ragged).cast("long").alias("ragged_records"),
        F.count_if(~is_ragged & any_failure(layout)).cast("long").alias("cast_failures"))
    heads = header_check(lines, layout).select("file_name", F.col("matches").alias("header_ok"))
    broken = unfinished_files(lines).withColumn("broken", F.lit(1))
    out = heads.join(per_file, "file_name", "left").join(broken, "file_name", "left").select(
        "file_name", "header_ok",
        (F.coalesce("ragged_records", F.lit(0)) + F.coalesce("broken", F.lit(0))).alias("ragged_records"),
        F.coalesce("cast_failures", F.lit(0)).alias("cast_failures"))
    return out.withColumn("passed", F.col("header_ok") & (F.col("ragged_records") == 0)
                          & (F.col("cast_failures") == 0))


def file_loads(lines: DataFrame, loads: DataFrame) -> DataFrame:
    """(file_name, load_id): the load whose landing folder is a prefix of the file's path.

    Every folder prefix of a file name is generated and equi-joined with the
    landing paths, so no non-equi join is needed.
    """
    files = lines.select("file_name").distinct()
    parts = F.split("file_name", "/")
    prefixes = F.transform(F.sequence(F.lit(1), F.size(parts) - 1),
                           lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")))
    candidates = files.select("file_name", F.explode(prefixes).alias("_prefix"))
    path = F.col("landing_path")
    folders = loads.select("load_id", F.when(path.endswith("/"), path).otherwise(F.concat(path, F.lit("/")))
                           .alias("_prefix"))
    return candidates.join(folders, "_prefix").select("file_name", "load_id")


def whole_records(wh: Warehouse, recs: DataFrame) -> DataFrame:
    """The records after the headers that have 21 fields, bound to the feed columns.

    Records are parsed once, into the ``landed_records`` table. Those of another width go
    to the ``quarantine/ragged`` table with file and line.
    """
    recs = wh.store.replace("landed_records", recs.where(F.col("record_index") > 1))
    wh.store.append("quarantine/ragged", recs.where(F.col("field_count") != WIDTH).select(
        "file_name", F.col("start_line").alias("line_no"), "record_index", "field_count", "record", "load_id"))
    return recs.where(F.col("field_count") == WIDTH).select(
        *_bind(recs), "load_id", F.col("record_index").cast("long").alias("line_no"))


def set_aside_unfinished(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Add the files that break off inside a quoted field to ``quarantine/unfinished`` and return their names."""
    path = wh.store.append("quarantine/unfinished", unfinished_files(lines))
    return wh.spark.read.schema("file_name string").parquet(path)


def stage_csv_files(wh: Warehouse, folder: str) -> DataFrame:
    """Append the records of the CSV files in ``folder`` to staging; return the appended rows.

    A file belongs to the load whose landing path begins its path below ``folder``. Files of
    no load or of a staged load are skipped, so a repeated run stages nothing twice.
    """
    return stage_landed_files(wh, lines=file_lines(wh.spark, folder))


def report_unfinished(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Write how each file ends to the ``file_ends`` table and return it read back."""
    return wh.store.replace("file_ends", file_ends(lines))


def stage_landed_files(wh: Warehouse, exclude_files: DataFrame | None = None,
                       lines: DataFrame | None = None) -> DataFrame:
    """Append the 21-field records of unstaged loads to staging; return the appended rows.

    Records of another width go to the ``quarantine/ragged`` table with file and
    line. Files that break off inside a quoted field, as a cut-off download does, stay
    landed and are listed in ``quarantine/unfinished``. The load log gets ``staged_at`` for
    each load with a staged file.
    """
    pending = wh.open_loads().where(F.col("staged_at").isNull())
    lines = wh.lines() if lines is None else lines
    owners = file_loads(lines, pending)
    if exclude_files is not None:
        owners = owners.join(exclude_files.select("file_name"), "file_name", "left_anti")
    broken = set_aside_unfinished(wh, lines.join(owners, "file_name", "left_semi"))
    owners = owners.join(broken, "file_name", "left_anti")
    mine = lines.join(owners, "file_name", "left_semi")
    rows = whole_records(wh, parsed_records(mine).join(owners, "file_name"))
    path = wh.store.new_version_path(STAGING, "append")
    wh.mark_loads("staged_at", owners.select("load_id"), path)
    wh.store.append(STAGING, rows, path)
    return wh.spark.read.parquet(path)


def gate_files(wh: Warehouse) -> DataFrame:
    """Write the quality gate's verdict per landed file and the list of blocked files."""
    verdict = wh.store.replace("file_verdicts", quality_gate(wh.lines(), wh.layout))
    wh.store.replace("blocked_files", verdict.where(~F.col("passed")).select("file_name"))
    return verdict


def stage_gated_files(wh: Warehouse) -> DataFrame:
    """Stage only the landed files that pass the quality gate; return the appended rows.

    Files that fail stay landed and are listed in ``blocked_files``; a load is marked
    staged once its passing files are appended, so a blocked file is re-landed with a
    new load after it is fixed.
    """
    gate_files(wh)
    return stage_landed_files(wh, exclude_files=wh.store.read("blocked_files"))


# -- typed inspection scan ----------------------------------------------------------------
_CANDIDATES = [
    ("long", lambda c: c.rlike(r"^[+-]?[0-9]{1,18}$"), lambda c: c.cast("long")),
    ("double", lambda c: c.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"), lambda c: c.cast("double")),
    ("date", lambda c: c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(c, "yyyy-MM-dd").isNotNull(),
     lambda c: F.to_date(c, "yyyy-MM-dd")),
]


def inferred_scan(lines: DataFrame, file_name: str | None = None) -> DataFrame:
    """Read one landed file with a header and inferred column types, for inspection.

    Missing-value tokens are read as NULL. A column becomes ``long``, ``double`` or
    ``date`` when every other value of the file parses as that type, else it stays text.
    Fields beyond the header's get columns ``_c21``, ``_c22`` and so on. The inference is one
    aggregation pass over the file; nothing is collected except one flag per
    column and candidate type.
    """
    if file_name is None:
        file_name = lines.agg(F.min("file_name")).first()[0]
    recs = parsed_records(lines.where(F.col("file_name") == file_name))
    header = recs.where(F.col("record_index") == 1).select(header_names(F.col("record")).alias("h")).first()
    names = list(header["h"]) if header else list(CSV_HEADERS)
    body = recs.where(F.col("record_index") > 1)
    names += [None] * ((body.agg(F.max("field_count")).first()[0] or 0) - len(names))
    cols = [missing_to_null(F.try_element_at("fields", F.lit(i + 1))).alias(f"c{i}") for i in range(len(names))]
    values = body.select(*cols)
    checks = []
    for i in range(len(names)):
        c = F.col(f"c{i}")
        for kind, ok, _ in _CANDIDATES:
            checks.append(F.bool_and(c.isNull() | ok(c)).alias(f"{kind}_{i}"))
    verdict = values.agg(*checks).first()
    out = []
    for i, name in enumerate(names):
        c = F.col(f"c{i}")
        typed = c
        for kind, _, cast in _CANDIDATES:
            if verdict[f"{kind}_{i}"]:
                typed = cast(c)
                break
        out.append(typed.alias(name or f"_c{i}"))
    return values.select(*out)

