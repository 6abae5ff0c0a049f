"""The booking warehouse: initial tables from a data set folder, progress in a table store.

A data set folder holds the tables as a run finds them (staging, the typed table,
the load log, the feed layout and the rule table). Every table a job writes goes
to the :class:`~ridelake.sources.store.TableStore`, and later reads prefer the
store, so jobs can be chained: stage, then merge, then build the star schema.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .layout import STAGE_COLUMNS
from .operators.upsert import with_changes
from .session import run_folder
from .sources import tables
from .sources.store import TableStore

STAGING = "stg_bookings"
TYPED = "bookings"
LOAD_LOG = "loads"
LANDED = "landed_lines"

FOLD = 0.1
"""Share of the typed table that merges may add beside it before the next one writes it out in full."""


class Warehouse:
    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.store = TableStore(spark, root or run_folder(spark, "warehouse"))

    @cached_property
    def layout(self):
        return tables.layout(self.spark, self.data_dir)

    def staging(self) -> DataFrame:
        """Staged records: the data set's staging plus appends, or a rewritten staging table."""
        base = tables.stage(self.spark, self.data_dir).select(*STAGE_COLUMNS)
        paths = self.store.current_paths(STAGING)
        if any(p.endswith(".full") for p in paths):
            return self.store.read(STAGING).select(*STAGE_COLUMNS)
        if paths:
            return base.unionByName(self.spark.read.parquet(*paths).select(*STAGE_COLUMNS))
        return base

    def _typed_paths(self) -> list[str]:
        return self.store.current_paths(TYPED) or [tables.path(self.data_dir, "ride_current")]

    def typed(self) -> DataFrame:
        """The typed booking table: its last full version with all later merges applied."""
        base = self.spark.read.parquet(*self._typed_paths())
        changes = self.store.changes(TYPED)
        return base if changes is None else with_changes(
            base, changes, "booking_id", len(self.store.change_paths(TYPED)))

    def fold_typed(self, share: float = FOLD) -> None:
        """Write the typed table out in full if its merges since the last time exceed ``share`` of it in bytes."""
        changes = self.store.change_paths(TYPED)
        if changes and self.store.size(changes) > share * self.store.size(self._typed_paths()):
            self.store.replace(TYPED, self.typed())

    def load_log(self) -> DataFrame:
        """The load log; marks count once the table version that they belong to is committed."""
        if not self.store.exists(LOAD_LOG):
            return tables.loads(self.spark, self.data_dir)
        log = self.store.read(LOAD_LOG)
        mark = log.where("mark_version is not null").select("mark_column", "mark_version").first()
        if mark and self.store.committed(mark["mark_version"]):
            marked = F.when(F.col("mark_version").isNotNull(), F.col("marked_at")).otherwise(F.col(mark["mark_column"]))
            log = log.withColumn(mark["mark_column"], marked)
        return log.drop("mark_column", "mark_version", "marked_at")

    def open_loads(self) -> DataFrame:
        """The load log without withdrawn loads."""
        return self.load_log().where("fetch_status <> 'withdrawn'")

    def _replace_log(self, log: DataFrame) -> None:
        none = F.lit(None)
        self.store.replace(LOAD_LOG, log.select(
            "*", none.cast("string").alias("mark_column"), none.cast("string").alias("mark_version"),
            none.cast(log.schema["staged_at"].dataType).alias("marked_at")))

    def new_load(self, landing_path: str, fetch_status: str) -> int:
        """Add a load to the log, numbered after all others, and return its id."""
        log = self.load_log()
        load_id = (log.agg(F.max("load_id")).first()[0] or 0) + 1
        known = {"load_id": F.lit(load_id), "landing_path": F.lit(landing_path), "fetch_status": F.lit(fetch_status),
                 "fetched_at": F.current_timestamp()}
        row = self.spark.range(1).select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                                           for f in log.schema])
        self._replace_log(log.union(row))
        return load_id

    def mark_withdrawn(self, load_id: int) -> None:
        """Close a load for good: no job stages or merges it again."""
        log = self.load_log()
        self._replace_log(log.withColumn("fetch_status", F.when(F.col("load_id") == load_id, "withdrawn")
                                         .otherwise(F.col("fetch_status"))))

    def lines(self) -> DataFrame:
        """The landed files' lines: those of the data set, or what a job has rewritten them to."""
        return self.store.read(LANDED) if self.store.exists(LANDED) else tables.lines(self.spark, self.data_dir)

    def rules(self) -> DataFrame:
        return tables.rules(self.spark, self.data_dir)

    def mark_loads(self, column: str, load_ids: DataFrame, version: str) -> None:
        """Set ``column`` (``staged_at`` or ``applied_at``) to now for loads where it is NULL.

        Call this before writing the table version at ``version`` that holds the loads'
        rows. The marks take effect with that version, so a run that stops before, between
        or after the two writes can be repeated without losing or doubling a load.
        """
        log = self.load_log()
        hits = load_ids.select("load_id").distinct().withColumn("_hit", F.lit(True))
        hit = F.col("_hit") & F.col(column).isNull()
        self.store.replace(LOAD_LOG, log.join(hits, "load_id", "left").select(
            *log.columns, F.when(hit, F.lit(column)).alias("mark_column"), F.when(hit, F.lit(version)).alias("mark_version"),
            F.when(hit, F.current_timestamp().cast(log.schema[column].dataType)).alias("marked_at")))
