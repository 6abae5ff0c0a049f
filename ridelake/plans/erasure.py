"""Erase one customer from everything the warehouse holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import normal_form
from ..layout import LINEAGE_COLUMNS
from ..sources.csv_text import field_values, parsed_records
from ..warehouse import LANDED, STAGING, TYPED, Warehouse
from .star import build_star

REPORT = "erasure_report"


def busiest_customer(stage: DataFrame) -> str | None:
    """The customer with the most staged rows (of several, the least id), in the form in which ids compare."""
    row = (stage.select(normal_form("customer_id").alias("id")).where("id <> ''").groupBy("id").count()
           .orderBy(F.col("count").desc(), "id").first())
    return row and row["id"]


def _without_records(lines: DataFrame, removed: DataFrame) -> DataFrame:
    """Lines that belong to none of the ``removed`` records; line numbers stay."""
    last = F.col("start_line") + F.col("line_count") - 1
    gone = removed.select("file_name", F.explode(F.sequence("start_line", last)).alias("line_no"))
    return lines.join(gone, ["file_name", "line_no"], "left_anti")


def erase_customer(wh: Warehouse, customer_id: str) -> DataFrame:
    """Remove a customer's rows everywhere and return, per source table, rows removed and remaining.

    Ids compare without surrounding spaces and case; a blank id is nobody's. Gone are the
    customer's rows in staging and the typed table, and each CSV record of the landed files
    that has the id in any field, as records of a wrong width have shifted fields. For
    ``ride_lines`` the report counts records without headers. All other rows stay as they
    are, also those of other customers with the same booking id. The rest of a file that
    breaks off inside a quoted field has no records; it is never staged and stays landed.

    Then every other table of the store loses the customer, quarantine included, the star
    is rebuilt, and older versions written through this warehouse are removed. The files of
    the data set itself are not changed; delete them once nothing needs them any more.

    Each table is replaced as a whole, so a run that stops leaves every table readable, and
    running it again for the same customer finishes the work.
    """
    wanted = customer_id.strip(" ").lower()
    if not wanted:
        raise ValueError("a blank customer id is nobody's")
    store = wh.store

    def is_customer(value: Column | str) -> Column:
        return F.coalesce(normal_form(value) == F.lit(wanted), F.lit(False))

    def in_fields(fields: Column | str) -> Column:
        return F.exists(fields, is_customer)

    def figures(name: str, rows: DataFrame, hit: Column) -> DataFrame:
        return rows.agg(F.count_if(hit).alias("removed"), F.count_if(~hit).alias("remaining")).select(
            F.lit(name).alias("table_name"), "removed", "remaining")

    staging, typed, lines = wh.staging(), wh.typed(), wh.lines()
    records = store.replace("erasure_records", parsed_records(lines).where("record_index > 1").select(
        "file_name", "start_line", "line_count", in_fields("fields").alias("erased")))
    report = store.replace(REPORT, figures("ride_stage", staging, is_customer("customer_id"))
                           .union(figures("ride_current", typed, is_customer("customer_id")))
                           .union(figures("ride_lines", records, F.col("erased"))))

    places = store.replace("erasure_places", staging.where(is_customer("customer_id")).select(*LINEAGE_COLUMNS).distinct())
    store.replace(LANDED, _without_records(lines, records.where("erased")))
    for name in store.tables():
        if name in (STAGING, TYPED, LANDED, REPORT) or name.startswith("erasure_"):
            continue
        rows = store.read(name)
        if "customer_id" in rows.columns:
            kept = rows.where(~is_customer("customer_id"))
        elif "fields" in rows.columns:
            kept = rows.where(~in_fields("fields"))
        elif "record" in rows.columns:
            kept = rows.where(~in_fields(field_values(F.col("record"))))
        elif name.startswith("quarantine/") and set(LINEAGE_COLUMNS) <= set(rows.columns):
            kept = rows.join(places, LINEAGE_COLUMNS, "left_anti").select(*rows.columns)
        else:
            continue
        store.replace(name, kept)
    store.replace(TYPED, typed.where(~is_customer("customer_id")))
    # Staging is last: quarantine is found through it, also when a stopped run is repeated.
    store.replace(STAGING, staging.where(~is_customer("customer_id")))
    build_star(wh)
    for name in store.tables():
        store.vacuum(name)
    return report
