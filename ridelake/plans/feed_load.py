"""Both loads from end to end: a folder of CSV files to the typed table or to the star report.

The feed is landed as one CSV snapshot, its shape is recorded, and its records are appended
to staging as a new load. Every run stages the feed again, as a new load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..layout import FEED_COLUMNS
from ..sources.csv_files import file_lines
from ..warehouse import STAGING, Warehouse
from . import landing, star, typed


def land_and_stage(wh: Warehouse, folder: str) -> int:
    """Land the CSV files of ``folder`` as a snapshot, append it to staging and return the load's id.

    Records without exactly 21 fields are quarantined. If the files cannot be read, the
    previous snapshot is staged; without one the run fails. ``line_no`` follows the
    snapshot's order, with gaps between its files.
    """
    def fetch() -> DataFrame:
        lines = file_lines(wh.spark, folder)
        lines = lines.join(landing.set_aside_unfinished(wh, lines), "file_name", "left_anti")
        no_load = F.lit(None).cast("long").alias("load_id")
        return landing.whole_records(wh, landing.parsed_records(lines).select("*", no_load)).select(*FEED_COLUMNS)

    snapshot, status = landing.land_snapshot(wh.store, fetch)
    path = wh.store.current_paths("snapshot")[-1]
    width = len(wh.spark.read.option("header", True).csv(path).columns)
    wh.store.replace("snapshot_shape", snapshot.agg(F.lit(width).alias("column_count"),
                                                    F.count("*").alias("record_count")))
    load = wh.new_load(path, status)
    version = wh.store.new_version_path(STAGING, "append")
    wh.mark_loads("staged_at", wh.spark.createDataFrame([(load,)], "load_id long"), version)
    wh.store.append(STAGING, snapshot.select(
        *FEED_COLUMNS, F.lit(load).cast("long").alias("load_id"),
        (F.monotonically_increasing_id() + 2).alias("line_no")), version)
    return load


def feed_to_typed_table(wh: Warehouse, folder: str) -> DataFrame:
    """Stage the feed and upsert all of staging into the typed table."""
    land_and_stage(wh, folder)
    return typed.incremental_load(wh)


def feed_to_star_report(wh: Warehouse, folder: str) -> DataFrame:
    """Stage the feed, rebuild the star from all of staging and report its ten data tests."""
    land_and_stage(wh, folder)
    return star.build_star_with_checks(wh)
