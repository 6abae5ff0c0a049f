"""Streaming plumbing shared by the streaming jobs.

Staged loads arrive as Parquet files in a source folder. :func:`publish_load`
writes one load's staged rows there (a stand-in for the loader of a live system),
and :func:`run_available` runs a query over everything published so far with an
``availableNow`` trigger and waits for it. Each run resumes from the query's
checkpoint, so running after every published load exercises restarts: nothing is
lost and nothing is applied twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..layout import STAGE_COLUMNS, STAGE_SCHEMA
from ..operators.gathering import task_count


def stage_stream(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(STAGE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir).select(*STAGE_COLUMNS)


def publish_load(stage: DataFrame, source_dir: str, load_id: int) -> None:
    """Make one staged load visible to the stream as a new folder of Parquet files."""
    rows = stage.where(F.col("load_id") == F.lit(load_id)).select(*[c for c in STAGE_COLUMNS if c != "load_id"])
    rows.write.mode("errorifexists").parquet(f"{source_dir}/load_id={load_id}")


def publish_all(stage: DataFrame, source_dir: str) -> None:
    """Make every staged load visible at once, one folder per load.

    Writing by load sorts the rows of each task, so they are split into ranges of bounded size first.
    """
    ranges = stage.select(*STAGE_COLUMNS).repartitionByRange(task_count(stage.count()), "load_id", "line_no")
    ranges.write.mode("errorifexists").partitionBy("load_id").parquet(source_dir)


def load_ids(stage: DataFrame) -> list[int]:
    """Load ids in ascending order; the load log grows slowly, so this list is short."""
    return [int(r[0]) for r in stage.select("load_id").distinct().orderBy("load_id").collect()]


def run_available(start: Callable[[], StreamingQuery]) -> None:
    """Run a streaming query over all available input, then return once it stops."""
    query = start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
