"""A folder of versioned Parquet tables with commit-by-marker replacement.

Parquet has no in-place update, so every replacement writes a complete new
version beside the old one. Spark's file committer writes ``_SUCCESS`` only when
the whole job has committed; readers take the newest committed full version and
every committed append after it. A write that fails part way therefore leaves the
previous version readable, and a lost executor only retries its tasks.

Layout: ``<root>/<table>/<seq>.<id>.full`` (a replacement), ``<seq>.<id>.append``
(rows added to the version before it) and ``<seq>.<id>.change`` (rows that replace
those with the same key, see :meth:`TableStore.changes`). One writer per table is
assumed. Superseded versions stay until :meth:`TableStore.vacuum` removes those this
store wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    # -- listing ---------------------------------------------------------------------------
    def _versions(self, table: str) -> list[tuple[int, str, str]]:
        """Committed versions of a table as (seq, kind, path), oldest first."""
        base = self._Path(f"{self.root}/{table}")
        if not self._fs.exists(base):
            return []
        out = []
        for status in self._fs.listStatus(base):
            name = status.getPath().getName()
            seq, kind = name.partition(".")[0], name.rpartition(".")[2]
            if not seq.isdigit() or kind not in ("full", "append", "change"):
                continue
            path = f"{self.root}/{table}/{name}"
            if self._fs.exists(self._Path(f"{path}/_SUCCESS")):
                out.append((int(seq), kind, path))
        return sorted(out)

    def _next_seq(self, table: str) -> int:
        base = self._Path(f"{self.root}/{table}")
        if not self._fs.exists(base):
            return 1
        seqs = [int(s.getPath().getName().partition(".")[0]) for s in self._fs.listStatus(base)
                if s.getPath().getName().partition(".")[0].isdigit()]
        return max(seqs, default=0) + 1

    def _since_full(self, table: str) -> list[tuple[int, str, str]]:
        versions = self._versions(table)
        fulls = [i for i, v in enumerate(versions) if v[1] == "full"]
        return versions[fulls[-1] if fulls else 0:]

    def current_paths(self, table: str) -> list[str]:
        """The newest full version and all appends after it."""
        return [p for _, kind, p in self._since_full(table) if kind != "change"]

    def change_paths(self, table: str) -> list[str]:
        """The change sets written after the newest full version, oldest first."""
        return [p for _, kind, p in self._since_full(table) if kind == "change"]

    def size(self, paths: list[str]) -> int:
        """Bytes of all files below ``paths``."""
        return sum(self._fs.getContentSummary(self._Path(p)).getLength() for p in paths)

    def exists(self, table: str) -> bool:
        return bool(self._versions(table))

    def tables(self) -> list[str]:
        """Names of all tables with a committed version, those in a folder as ``folder/name``."""
        root = self._Path(self.root)
        if not self._fs.exists(root):
            return []
        top = [s.getPath().getName() for s in self._fs.listStatus(root) if s.isDirectory()]
        names = []
        for name in top:
            inner = [s.getPath().getName() for s in self._fs.listStatus(self._Path(f"{self.root}/{name}")) if s.isDirectory()]
            names += [name, *(f"{name}/{i}" for i in inner if not i[:1].isdigit() and not i.startswith("_"))]
        return sorted(n for n in names if self.exists(n))

    # -- reading and writing -----------------------------------------------------------
    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        paths = self.current_paths(table)
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"table {table!r} has no committed version under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*paths)

    def _write(self, table: str, df: DataFrame, kind: str, partition_by=None, path: str | None = None) -> str:
        path = path or self.new_version_path(table, kind)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def replace(self, table: str, df: DataFrame, partition_by=None, path: str | None = None) -> DataFrame:
        """Write ``df`` as the table's new full version and return it read back.

        ``path`` may name a folder from :meth:`new_version_path`.
        """
        self._write(table, df, "full", partition_by, path)
        return self.read(table)

    def vacuum(self, table: str) -> int:
        """Remove superseded versions of ``table`` that this store object wrote itself.

        DataFrames read from a removed version stop working, so call this only once
        nothing reads the old versions any more.
        """
        current = {p for _, _, p in self._since_full(table)}
        removed = 0
        for _, _, path in self._versions(table):
            if path not in current and path in self._made:
                for part in self._fs.listStatus(self._Path(path)):
                    if part.getPath().getName() != "_SUCCESS":  # load marks refer to it
                        self._fs.delete(part.getPath(), True)
                self._made.discard(path)
                removed += 1
        return removed

    def append(self, table: str, df: DataFrame, path: str | None = None) -> str:
        """Add rows to the table without touching the committed ones."""
        return self._write(table, df, "append", path=path)

    def changes(self, table: str) -> DataFrame | None:
        """All rows of the current change sets with ``_change``, higher in later sets; None without any.

        A change set holds one row per changed key at most. The table's content is its
        full version with these rows put in place of those with equal keys.
        """
        paths = self.change_paths(table)
        if not paths:
            return None
        number = F.regexp_extract(F.col("_metadata.file_path"), r"/([0-9]+)\.[0-9a-f]+\.change/[^/]*$", 1)
        return self.spark.read.parquet(*paths).select("*", number.cast("long").alias("_change"))

    def change(self, table: str, df: DataFrame, path: str | None = None) -> str:
        """Write ``df`` as a change set; only these rows are written."""
        return self._write(table, df, "change", path=path)

    def committed(self, path: str) -> bool:
        """Whether the version at ``path`` was written in full, removed since or not."""
        return self._fs.exists(self._Path(f"{path}/_SUCCESS"))

    def new_version_path(self, table: str, kind: str = "full") -> str:
        """Folder for a version written by the caller; Spark's ``_SUCCESS`` commits it."""
        path = f"{self.root}/{table}/{self._next_seq(table):08d}.{uuid.uuid4().hex[:8]}.{kind}"
        self._made.add(path)
        return path

    def path(self, name: str) -> str:
        """A location under the store for other artefacts (snapshots, checkpoints)."""
        return f"{self.root}/{name}"
