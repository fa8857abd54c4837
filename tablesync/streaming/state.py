"""Versioned tables for idempotent ``foreachBatch`` sinks.

A micro-batch that derives the next table state from the previous one writes
it to ``<path>/v=<batch id>``; Spark's ``_SUCCESS`` marker says the version is
complete. A replayed micro-batch reads the newest complete version *below* its
own id, so it recomputes the same state and overwrites its own version:
the sink is exactly-once even though ``foreachBatch`` is at-least-once.

The newest two versions are kept. Older ones are removed once a later one is
complete, but only those that the same job object wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class VersionedTable:
    """A table whose states are kept as one folder per streaming micro-batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._written: list[int] = []

    def _versions(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            ):
                out.append(int(name[2:]))
        return sorted(out)

    def latest_version(self, before: int | None = None) -> int | None:
        versions = [v for v in self._versions() if before is None or v < before]
        return versions[-1] if versions else None

    def read(self, schema: StructType, before: int | None = None) -> DataFrame:
        """The newest complete state (below ``before``), or an empty table of ``schema``."""
        v = self.latest_version(before)
        if v is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/v={v}")

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/v={version}")
        self._written = [v for v in self._written if v != version] + [version]
        for old in self._written[:-2]:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/v={old}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self._written = self._written[-2:]
