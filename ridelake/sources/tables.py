"""Readers for the ride-booking tables of a data set folder.

A data set folder holds one Parquet file or folder per table: ``ride_stage``
(all-text staged feed records), ``ride_current`` (typed bookings before this run),
``ride_lines`` (landed CSV files as lines), ``ride_loads`` (load log),
``feed_columns`` (feed layout) and ``check_rules`` (declared data tests).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..layout import FEED_LAYOUT, read_layout


def path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(path(data_dir, name))


def stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ride_stage")


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ride_current")


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ride_lines")


def loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ride_loads")


def rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "check_rules")


def feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_columns")


_LAYOUTS: dict[tuple, tuple] = {}


def _files_signature(spark: SparkSession, path: str) -> tuple | None:
    """(name, size, modification time) of the files at ``path``, or None when it is absent."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    return tuple(sorted((st.getPath().toString(), st.getLen(), st.getModificationTime())
                        for st in fs.listStatus(p)))


def layout(spark: SparkSession, data_dir: str):
    """The feed layout from the data set's ``feed_columns`` table, or the built-in one.

    The table is a fixed 21-row list read by every job, so a parsed copy is kept
    per application and table location; it is read again whenever the table's
    files change.
    """
    table = path(data_dir, "feed_columns")
    signature = _files_signature(spark, table)
    if signature is None:
        return FEED_LAYOUT  # a data set without a layout table uses the built-in layout
    key = (spark.sparkContext.applicationId, table, signature)
    if key not in _LAYOUTS:
        _LAYOUTS[key] = read_layout(feed_columns(spark, data_dir))
    return _LAYOUTS[key]
