"""Tables rewritten by jobs, kept as immutable versions.

A job never deletes or overwrites a folder: every write goes to a fresh folder
under ``data/`` and becomes visible only when a one-row entry is appended to
the table's commit log under ``_log/``. Readers take the highest committed
version. A stopped run leaves at most an unreferenced folder behind, a
re-run writes a new one, and a version that is already committed is never
written again, which makes batch jobs exactly-once per version number.

The log has one row per commit, so reading it is a small metadata query.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("base", T.BooleanType(), True),
    ]
)


def work_dir(spark: SparkSession) -> str:
    """Shared folder for tables and checkpoints: the session's
    ``spark.checkpoint.dir``. In local mode, when it is unset, a fresh
    temporary folder is created and set; on a cluster it must be set."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(conf)
        return conf
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="skillscope-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for one run of a job under the work folder."""
    return os.path.join(work_dir(spark), *parts, f"run-{uuid.uuid4().hex[:12]}")


class VersionedTable:
    """A table at ``location`` made of committed versions."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    @property
    def _log_path(self) -> str:
        return os.path.join(self.location, "_log")

    def log(self) -> list[tuple[int, str]]:
        """Committed (version, path) pairs, oldest first."""
        return [(v, p) for v, p, _ in self._entries()]

    def _entries(self) -> list[tuple[int, str, bool]]:
        try:
            rows = self.spark.read.schema(LOG_SCHEMA).parquet(self._log_path).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted((r["version"], r["path"], bool(r["base"])) for r in rows)

    def latest_version(self) -> int | None:
        entries = self.log()
        return entries[-1][0] if entries else None

    def has_version(self, version: int) -> bool:
        return any(v == version for v, _ in self.log())

    def read(self, schema: T.StructType | None = None) -> DataFrame | None:
        """The newest committed version, or None for a table never written."""
        entries = self.log()
        if not entries:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(entries[-1][1])

    def read_version(self, version: int, schema: T.StructType | None = None) -> DataFrame | None:
        """A given committed version, or None."""
        paths = [p for v, p in self.log() if v == version]
        if not paths:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(paths[0])

    def read_before(self, version: int, schema: T.StructType | None = None) -> DataFrame | None:
        """The newest committed version lower than ``version``, or None. Jobs
        that derive version v from version v - 1 read through this, so a
        re-run of v after a partial commit still starts from the same state."""
        paths = [p for v, p in self.log() if v < version]
        if not paths:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(paths[-1])

    def read_union(self, before: int | None = None, schema: T.StructType | None = None) -> DataFrame | None:
        """All committed versions (those lower than ``before`` when given)
        from the newest base version on, read as one frame. This is for tables
        whose versions are appended changes; a base version holds the whole
        table and makes the changes before it unnecessary."""
        entries = [e for e in self._entries() if before is None or e[0] < before]
        bases = [i for i, e in enumerate(entries) if e[2]]
        paths = [p for _, p, _ in entries[(bases[-1] if bases else 0):]]
        if not paths:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def commit(self, df: DataFrame, version: int | None = None, base: bool = False) -> int:
        """Write ``df`` as a new version (the next one when not given) and
        record it; ``base`` marks a version that holds the whole table for
        :meth:`read_union`. A version already in the log is left as it is."""
        entries = self.log()
        if version is None:
            version = (entries[-1][0] + 1) if entries else 1
        elif any(v == version for v, _ in entries):
            return version
        path = os.path.join(self.location, "data", f"version={version:010d}-{uuid.uuid4().hex[:12]}")
        df.write.mode("errorifexists").parquet(path)
        entry = self.spark.createDataFrame([(version, path, base)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self._log_path)
        return version


def read_or_empty(table: VersionedTable, schema: T.StructType) -> DataFrame:
    """The table's newest version, or an empty frame of ``schema``."""
    df = table.read(schema)
    if df is None:
        return table.spark.createDataFrame([], schema)
    return df

