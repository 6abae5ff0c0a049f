"""Lines of the CSV files in a folder, numbered per file.

Large files are read in pieces by many tasks. A line's number is its place in its piece
plus the lines of the file's earlier pieces, which come from a table with one row per piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _folder_path(spark: SparkSession, folder: str) -> str:
    """The absolute path of ``folder`` without scheme and host."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toUri().getPath().rstrip("/")


def file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name`` (path below ``folder``), ``line_no`` (from 1) and ``line`` of every file.

    Files are UTF-8 with lines ended by a line feed, or by a carriage return and a line
    feed. Subfolders are read too; names that start with ``_`` or ``.`` are left out.
    """
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    path = F.regexp_replace(full, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(folder)
             .select(F.substr(path, F.lit(len(_folder_path(spark, folder)) + 2)).alias("file_name"),
                     F.col("_metadata.file_block_start").alias("_piece"),
                     F.monotonically_increasing_id().alias("_at"),
                     F.regexp_replace("value", "\r$", "").alias("line")))
    earlier = Window.partitionBy("file_name").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (lines.groupBy("file_name", "_piece").agg(F.min("_at").alias("_first"), F.count("*").alias("_lines"))
              .select("file_name", "_piece",
                      (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) + 1 - F.col("_first")).alias("_shift")))
    return (lines.join(pieces, ["file_name", "_piece"])
            .select("file_name", (F.col("_at") + F.col("_shift")).alias("line_no"), "line"))
