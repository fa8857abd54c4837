"""Table writes: whole replacement, appends of stamped feed batches, reject splits, drains.

Plain Parquet paths cannot be overwritten while they are being read, so every
step that derives a table from itself writes the next state to a new location
given by the caller, and staging is pruned only after the target is written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators.numbering import number_rows
from tablesync.session import cut_lineage, new_work_dir


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace a table whole (delete all rows, insert the new ones)."""
    df.write.mode("overwrite").parquet(path)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a new table in the shared work folder and read back."""
    path = new_work_dir(df.sparkSession, name)
    overwrite_table(df, path)
    return df.sparkSession.read.parquet(path)


def append_table(df: DataFrame, path: str, by_name_of: DataFrame | None = None) -> None:
    """Append rows; with ``by_name_of`` the rows are first arranged in that table's column order."""
    out = df.select(*by_name_of.columns) if by_name_of is not None else df
    out.write.mode("append").parquet(path)


def stamp_batch(df: DataFrame, batch: int, as_of: datetime, index_order: list[str] | None = None) -> DataFrame:
    """Add loader metadata: ``_batch``, ``_index`` (position in the batch) and ``_synced``.

    ``_index`` counts the batch's rows from 0; it follows ``index_order`` when
    given, else the input's partition order.
    """
    ordered = df.orderBy(*index_order) if index_order else df
    out = number_rows(cut_lineage(ordered), "_index").withColumn("_batch", F.lit(batch).cast("bigint"))
    out = out.select(*df.columns, "_batch", "_index")
    return out.withColumn("_synced", F.lit(as_of).cast("timestamp_ntz"))


def write_batch(stamped: DataFrame, path: str, batch: int, partition_by: Sequence[str] = ()) -> None:
    """Write a stamped load batch to its own partition ``<path>/_batch=<n>``.

    A retried batch replaces what it wrote before, also when it now has no rows.
    """
    stamped.drop("_batch").write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path.rstrip('/')}/_batch={batch}")


def write_runs(stamped: DataFrame, path: str, partition_by: Sequence[str] = ("_batch",), whole: bool = True) -> DataFrame:
    """Write rows stamped with several batch numbers, a partition per batch, and return the table.

    With ``whole`` the table is replaced; without, only the batches that ``stamped``
    has, so that a run can be repeated.
    """
    mode = "static" if whole else "dynamic"
    stamped.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(*partition_by).parquet(path)
    return stamped.sparkSession.read.schema(stamped.schema).parquet(path).select(*stamped.columns)


def append_feed_batch(tables: Mapping[str, DataFrame], root: str, batch: int, as_of: datetime) -> datetime:
    """Append several feeds as one load batch under one cursor; returns ``as_of`` as the next cursor.

    Each feed goes to ``<root>/<name>``, partitioned by ``_batch`` (see :func:`write_batch`).
    """
    for name, df in tables.items():
        write_batch(stamp_batch(df, batch, as_of), f"{root.rstrip('/')}/{name}", batch)
    return as_of


def split_rejects(df: DataFrame, reasons: Column, reasons_col: str = "reasons") -> tuple[DataFrame, DataFrame]:
    """Split rows into (good, rejects) by a reasons array: empty means good."""
    tagged = df.withColumn(reasons_col, reasons)
    good = tagged.where(F.size(reasons_col) == 0).drop(reasons_col)
    bad = tagged.where(F.size(reasons_col) > 0)
    return good, bad


def load_with_rejects(validated: DataFrame, good_path: str, rejects_path: str) -> None:
    """Write rows with ``rejected`` false to the table and the rest, with reasons, apart."""
    validated.where(~F.col("rejected")).drop("rejected", "reasons").write.mode("overwrite").parquet(good_path)
    validated.where(F.col("rejected")).write.mode("overwrite").parquet(rejects_path)


def replace_with_latest_batch(
    spark: SparkSession, staging: DataFrame, target_path: str, pruned_staging_path: str, batch_col: str = "_batch"
) -> bool:
    """Snapshot refresh: the target becomes staging's latest batch, then staging is pruned.

    Nothing happens when staging is empty. Returns whether the refresh ran.
    """
    from tablesync.operators import latest_batch, prune_old_batches

    if staging.isEmpty():
        return False
    overwrite_table(latest_batch(staging, batch_col), target_path)
    overwrite_table(prune_old_batches(staging, batch_col), pruned_staging_path)
    return True


def drain_staging(staging: DataFrame, target_path: str, emptied_staging_path: str) -> bool:
    """The target becomes everything in staging (no filter, no de-duplication); staging is emptied.

    Nothing happens when staging is empty. Returns whether the drain ran.
    """
    if staging.isEmpty():
        return False
    overwrite_table(staging, target_path)
    overwrite_table(staging.limit(0), emptied_staging_path)
    return True


def read_source_table(
    spark: SparkSession,
    name_or_query: str,
    jdbc_url: str | None = None,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Scan a table, view or query result with its column names.

    Without ``jdbc_url`` this is a catalog table or view. With it, the table
    (or a parenthesised query) is read over JDBC; give a numeric
    ``partition_column`` with ``bounds`` and ``partitions`` to read it in
    parallel ranges instead of through one connection.
    """
    if jdbc_url is None:
        return spark.table(name_or_query)
    props = dict(properties or {})
    if partition_column is not None and bounds is not None and partitions:
        return spark.read.jdbc(
            jdbc_url, name_or_query, column=partition_column, lowerBound=bounds[0], upperBound=bounds[1],
            numPartitions=partitions, properties=props,
        )
    return spark.read.jdbc(jdbc_url, name_or_query, properties=props)


def overwrite_jdbc_table(df: DataFrame, jdbc_url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Replace a JDBC table's rows (truncate, keep its definition), inserting in batches."""
    df.write.mode("overwrite").option("truncate", "true").jdbc(jdbc_url, table, properties=dict(properties or {}))


def copy_table(spark: SparkSession, src: str, dst: str) -> None:
    """Independent physical copy of a Parquet table."""
    spark.read.parquet(src).write.mode("overwrite").parquet(dst)


def read_entity_feed(spark: SparkSession, root: str, entity: str, schema) -> DataFrame:
    """Landed JSON records of one telematics entity type (``<root>/<entity>``) with a fixed schema."""
    return spark.read.schema(schema).json(f"{root.rstrip('/')}/{entity}")


def save_bucketed(df: DataFrame, table: str, key: str, buckets: int, mode: str = "overwrite") -> None:
    """Save a catalog table bucketed and sorted by ``key``.

    A current-state table kept bucketed by its merge key lets the next
    refresh join it without shuffling it: only the (much smaller) incoming
    batch is shuffled into the same buckets.
    """
    df.write.mode(mode).format("parquet").bucketBy(buckets, key).sortBy(key).saveAsTable(table)
