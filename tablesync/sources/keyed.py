"""Current-state tables kept in hash buckets of their key, so that a load rewrites only what it touches.

``<path>/buckets=<n>/_bucket=<i>`` holds the rows of one bucket. When buckets grow
beyond their limit the table is written anew with twice as many, which splits each
in two. A layout counts once it is complete; the largest complete one is current.
Smaller ones are left behind, together no larger than the table, and may be removed
when no reader uses them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators import merge_upsert
from tablesync.session import cut_lineage

#: Rows that a bucket holds before the table is split further. One task rewrites one bucket.
BUCKET_ROWS = 1_000_000


class KeyedTable:
    """A table at ``path`` that is kept by ``key``. Rows with a NULL key share a bucket."""

    def __init__(self, spark: SparkSession, path: str, key: str, bucket_rows: int = BUCKET_ROWS):
        self._spark, self._path, self._key, self._limit = spark, path.rstrip("/"), key, bucket_rows

    def buckets(self) -> int:
        """The number of buckets of the current layout; 0 if nothing has been written."""
        hadoop = self._spark.sparkContext._jvm.org.apache.hadoop.fs
        root = hadoop.Path(self._path)
        files = root.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration())
        found = [s.getPath() for s in files.listStatus(root)] if files.exists(root) else []
        complete = [p.getName() for p in found if p.getName().startswith("buckets=") and files.exists(hadoop.Path(p, "_SUCCESS"))]
        return max((int(name.removeprefix("buckets=")) for name in complete), default=0)

    def _rows(self, buckets: int) -> DataFrame:
        # Without a row, the layout holds no file that would tell its columns.
        columns = self._spark.read.parquet(f"{self._path}/columns").schema
        return self._spark.read.schema(columns).parquet(f"{self._path}/buckets={buckets}")

    def read(self) -> DataFrame:
        return self._rows(self.buckets()).drop("_bucket")

    def _in_buckets(self, rows: DataFrame, buckets: int) -> DataFrame:
        return rows.withColumn("_bucket", F.pmod(F.xxhash64(self._key), F.lit(buckets)).cast("int"))

    def _write(self, rows: DataFrame, buckets: int, mode: str) -> None:
        placed = self._in_buckets(rows, buckets).repartition("_bucket")
        writer = placed.write.mode("overwrite").option("partitionOverwriteMode", mode)
        writer.partitionBy("_bucket").parquet(f"{self._path}/buckets={buckets}")

    def replace(self, rows: DataFrame) -> None:
        """Write the whole table, in as many buckets as its rows need and no fewer than it has. They must not come from it."""
        self._in_buckets(rows, 1).limit(0).write.mode("overwrite").parquet(f"{self._path}/columns")
        needed = max(1, -(-rows.count() // self._limit))
        self._write(rows, max(self.buckets(), 1 << (needed - 1).bit_length()), "static")

    def update(self, keys: DataFrame, change: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the buckets in which ``keys`` fall by what ``change`` makes of their rows.

        ``change`` must return all rows of these buckets, also those that stay, and
        no rows of others. Repeating an update that sets values does no harm.
        """
        buckets = self.buckets()
        touched = self._in_buckets(keys.select(self._key), buckets).select("_bucket").distinct()
        # Written aside first: the buckets are replaced while their rows are needed.
        rows = cut_lineage(change(self._rows(buckets).join(touched, "_bucket", "left_semi").drop("_bucket")))
        self._write(rows, buckets, "dynamic")
        while rows.count() > self._limit * max(1, touched.count()):
            self._write(self._rows(buckets).drop("_bucket"), 2 * buckets, "static")
            buckets *= 2
            touched = self._in_buckets(keys.select(self._key), buckets).select("_bucket").distinct()
            rows = self._rows(buckets).join(touched, "_bucket", "left_semi")

    def upsert(self, source: DataFrame, columns: Sequence[str] | None = None) -> None:
        """Merge ``source`` into the table as :func:`tablesync.operators.merge_upsert` does."""
        self.update(source, lambda rows: merge_upsert(rows, source, self._key, columns))
