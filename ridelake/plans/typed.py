"""From staged text to the typed booking table.

* :func:`cast_stage` parses every staged row and lists the values that fail.
* :func:`split_cast` separates good rows from a quarantine of (load, line, column, reason).
* :func:`latest_bookings` keeps one row per booking id (latest date, a NULL date first).
* :func:`rebuild_typed_table`, :func:`incremental_load`, :func:`upsert_load` and
  :func:`resume_pending_loads` commit with the marker of one write, so a failed
  write leaves the previous table readable.

A merge writes only the bookings it touches, as a change set beside the table. It shuffles
on ``booking_id`` once, for the latest-row window.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.casts import failed_sql, failure_items_sql, quote, value_sql
from ..layout import FEED_COLUMNS, FEED_LAYOUT, LINEAGE_COLUMNS
from ..operators.latest import booking_order, latest_per_key
from ..warehouse import TYPED, Warehouse

QUARANTINE_COLUMNS = ["load_id", "line_no", "column", "reason"]
PARSED = "parsed_rows"


def _checked(layout):
    return [c for c in layout if c.typed_type != "VARCHAR" or c.max_length is not None]


def _raw(name: str) -> str:
    return f"_raw_{name}"


def cast_stage(stage: DataFrame, layout=FEED_LAYOUT) -> DataFrame:
    """Typed feed columns, lineage, ``_failed`` and the text of the checked columns.

    Every value is parsed once: a first projection parses, a second derives the
    failure flag from the parsed values and the text. The ``observe`` node records
    row and failure counts as query metrics and keeps later filters above it, so a
    filter on ``_failed`` does not pull a second copy of the parsing below it.
    The text columns (``_raw_*``) are pruned by the planner wherever nothing reads
    them; :func:`quarantine_rows` uses them to name each failing value.
    """
    checked = _checked(layout)
    parsed = stage.selectExpr(*[f"{value_sql(c)} AS {quote(c.name)}" for c in layout], *LINEAGE_COLUMNS,
                              *[f"{quote(c.name)} AS {quote(_raw(c.name))}" for c in checked])
    failed = " OR ".join(failed_sql(c, _raw(c.name), c.name) for c in checked) or "false"
    out = parsed.selectExpr("*", f"{failed} AS _failed")
    return out.observe(f"cast_checks_{uuid.uuid4().hex[:8]}", F.count(F.lit(1)).alias("rows"),
                       F.count_if("_failed").alias("failed_rows"))


def _failure_list(layout) -> Column:
    """Array of (column, reason) for each failing value of a row, from its text and parsed value."""
    return F.expr(failure_items_sql(_checked(layout), source=_raw, parsed=lambda n: n))


def good_rows(casted: DataFrame) -> DataFrame:
    return casted.where(~F.col("_failed")).select(*[c for c in casted.columns
                                                    if c != "_failed" and not c.startswith("_raw_")])


def quarantine_rows(casted: DataFrame, layout=FEED_LAYOUT) -> DataFrame:
    """(load_id, line_no, column, reason) for every failing value; ``layout`` is the one cast with."""
    return (casted.where(F.col("_failed"))
            .select(*LINEAGE_COLUMNS, F.inline(_failure_list(layout))))


def split_cast(stage: DataFrame, layout=FEED_LAYOUT) -> tuple[DataFrame, DataFrame]:
    casted = cast_stage(stage, layout)
    return good_rows(casted), quarantine_rows(casted, layout)


def strict_cast(stage: DataFrame, layout=FEED_LAYOUT) -> DataFrame:
    """Typed rows, or a task error naming the first failing column of a bad row.

    The check is part of the projection, so the job that writes the result fails
    before its commit and nothing is written.
    """
    casted = cast_stage(stage, layout)
    first = _failure_list(layout)[0]
    msg = F.concat(F.lit("malformed value in column "), first["column"], F.lit(" ("), first["reason"],
                   F.lit(") at load "), F.col("load_id").cast("string"), F.lit(" line "),
                   F.col("line_no").cast("string"))
    checked = casted.withColumn("_check", F.when(F.col("_failed"), F.raise_error(msg)))
    return good_rows(checked.where(F.col("_check").isNull()).drop("_check"))


def latest_bookings(typed_rows: DataFrame, rows: int | None = None) -> DataFrame:
    """One typed row per booking id (NULL ids form one group), lineage kept; ``rows`` as in ``latest_per_key``."""
    return latest_per_key(typed_rows, ["booking_id"], booking_order(FEED_COLUMNS), rows)


def rebuild(stage: DataFrame, layout=FEED_LAYOUT) -> tuple[DataFrame, DataFrame]:
    """(typed table rebuilt from all of ``stage``, quarantine)."""
    good, bad = split_cast(stage, layout)
    return latest_bookings(good, stage.count()).select(*FEED_COLUMNS), bad


def checked_rows(stage: DataFrame, layout=FEED_LAYOUT) -> DataFrame:
    """Every staged row, cast and with lineage; ``_failing`` lists its failing values or is NULL."""
    failing = F.when(F.col("_failed"), _failure_list(layout)).alias("_failing")
    return cast_stage(stage, layout).select(*FEED_COLUMNS, *LINEAGE_COLUMNS, failing)


def with_values_emptied(checked: DataFrame, layout=FEED_LAYOUT) -> DataFrame:
    """Rows of :func:`checked_rows` with a failing value, with just those values NULL; ``_failing`` lists them."""
    # A failing date, time or number is NULL already; text that is too long was only cut.
    limited = {c.name for c in layout if c.typed_type == "VARCHAR" and c.max_length is not None}
    bad = F.transform("_failing", lambda f: f["column"])
    return checked.where("_failing is not null").select(
        *[F.when(~F.array_contains(bad, c), F.col(c)).alias(c) if c in limited else F.col(c) for c in FEED_COLUMNS],
        *LINEAGE_COLUMNS, "_failing")


def failing_rows(stage: DataFrame, layout=FEED_LAYOUT) -> DataFrame:
    """Rows with a failing value, cast with just those values NULL; ``_failing`` lists their column and reason."""
    return with_values_emptied(checked_rows(stage, layout), layout)


def failing_values(checked: DataFrame) -> DataFrame:
    """(load_id, line_no, column, reason) for every failing value of :func:`checked_rows`."""
    return (checked.where("_failing is not null").select(*LINEAGE_COLUMNS, F.inline("_failing"))
            .select(*QUARANTINE_COLUMNS))


def parsed_rows(wh: Warehouse, stage: DataFrame, job: str) -> DataFrame:
    """Good rows of ``stage``, cast and with lineage; the others' failing values go to ``quarantine/<job>``.

    Rows are parsed once, into the ``parsed_rows`` table, which survives lost executors.
    A repeated job replaces its quarantine table, so no value is listed twice.
    """
    parsed = wh.store.replace(PARSED, checked_rows(stage, wh.layout))
    wh.store.replace(f"quarantine/{job}", failing_values(parsed))
    return parsed.where("_failing is null").drop("_failing")


def rebuild_typed_table(wh: Warehouse) -> DataFrame:
    """Replace the typed table with one built from scratch from all of staging."""
    good = parsed_rows(wh, wh.staging(), "rebuild")
    return wh.store.replace(TYPED, latest_bookings(good, good.count()).select(*FEED_COLUMNS))


def _merge(wh: Warehouse, batch: DataFrame, loads: DataFrame) -> DataFrame:
    """Upsert ``batch`` into the typed table and mark ``loads`` applied, both or neither.

    Only the batch is written. Readers put its rows in place of the older ones, until
    the merges are many enough for the table to be written out in full.
    """
    wh.fold_typed()
    version = wh.store.new_version_path(TYPED, "change")
    wh.mark_loads("applied_at", loads, version)
    wh.store.change(TYPED, batch.select(*FEED_COLUMNS), version)
    return wh.typed()


def incremental_load(wh: Warehouse) -> DataFrame:
    """Cast all staged rows, keep the latest per booking and upsert into the typed table."""
    stage = wh.staging()
    good = parsed_rows(wh, stage, "incremental")
    return _merge(wh, latest_bookings(good, good.count()), stage.select("load_id"))


def default_pending_load(wh: Warehouse) -> int:
    """Smallest staged load whose log entry has no ``applied_at``."""
    log = wh.open_loads().where(F.col("applied_at").isNull()).select("load_id")
    staged = wh.staging().select("load_id").distinct()
    row = staged.join(log, "load_id").agg(F.min("load_id")).first()
    if row is None or row[0] is None:
        raise LookupError("no staged load is waiting to be applied")
    return int(row[0])


def upsert_load(wh: Warehouse, load_id: int | None = None) -> DataFrame:
    """Upsert one load's bookings into the typed table."""
    load = default_pending_load(wh) if load_id is None else load_id
    rows = wh.staging().where(F.col("load_id") == F.lit(load))
    good = parsed_rows(wh, rows, f"load_{load}")
    return _merge(wh, latest_bookings(good, good.count()),
                  wh.spark.createDataFrame([(load,)], "load_id long"))


def pending_loads(wh: Warehouse) -> DataFrame:
    return (wh.open_loads().where(F.col("staged_at").isNotNull() & F.col("applied_at").isNull())
            .select("load_id"))


def resume_pending_loads(wh: Warehouse) -> DataFrame:
    """Merge every staged, unapplied load in load order, in one pass.

    Applying loads one after another means: per booking id the surviving row is the
    chosen row of the greatest pending load that has it, and each load adds its own
    NULL-key row. One window partitioned by booking id (and by load for NULL ids)
    ordered by load descending, then by the booking tie-break, yields exactly those
    rows, so there is one merge instead of one per load.
    """
    pending = pending_loads(wh)
    first = pending.agg(F.min("load_id")).first()[0]
    good = parsed_rows(wh, wh.staging().join(pending, "load_id", "left_semi"), f"pending_from_{first}")
    null_group = F.when(F.col("booking_id").isNull(), F.col("load_id"))
    order = [F.col("load_id").desc(), *booking_order(FEED_COLUMNS)]
    return _merge(wh, latest_per_key(good, [F.col("booking_id"), null_group], order, good.count()), pending)


class MalformedValue(ValueError):
    """A staged value failed its cast or length limit during a strict load."""


def strict_cast_table(wh: Warehouse) -> DataFrame:
    """Write the strictly cast staging rows as ``typed_stage``; a bad value fails the write."""
    try:
        return wh.store.replace("typed_stage", strict_cast(wh.staging(), wh.layout))
    except Exception as exc:
        if "malformed value in column " not in str(exc):
            raise
        raise MalformedValue(_root_message(exc)) from exc


def _root_message(exc: Exception) -> str:
    text = str(exc)
    marker = "malformed value in column "
    at = text.find(marker)
    return text[at:].splitlines()[0] if at >= 0 else text.splitlines()[0]
