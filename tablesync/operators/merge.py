"""Table reconciliation: upsert, soft deletes, hard deletes, mirroring, pruning, retyping.

Plain Parquet tables have no MERGE, UPDATE or DELETE, so each operator takes
the current table and its input as DataFrames and returns the next state of
the table; the caller writes it to a new location.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SRC = "_src_marker"


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    key: str,
    update_cols: Sequence[str] | None = None,
) -> DataFrame:
    """MERGE by ``key``: matched target rows take the source values, unmatched source rows are inserted.

    Every listed column is overwritten on a match, NULLs and older values
    included (never coalesced). Target columns not listed keep their values on
    a match and are NULL on insert. NULL keys never match. Repeated target keys
    stay repeated and are each updated; a key that the source holds more than once
    stops the job (see :func:`tablesync.operators.versions.latest_per_key`).
    Returns the target's columns in the target's order.
    """
    cols = list(update_cols) if update_cols is not None else [c for c in source.columns if c in target.columns]
    t = target.alias("t")
    # Counted on the partitioning that the join needs anyway.
    repeated = F.col(key).isNotNull() & (F.count(F.lit(1)).over(Window.partitionBy(key)) > 1)
    message = F.concat(F.lit("more than one source row for key "), F.col(key).cast("string"))
    once = F.when(repeated, F.raise_error(message).cast("boolean")).otherwise(F.lit(True))
    s = source.select(*[F.col(c) for c in cols], once.alias(_SRC)).alias("s")
    joined = t.join(s, F.col(f"t.{key}") == F.col(f"s.{key}"), "full_outer")
    matched = F.col(f"s.{_SRC}").isNotNull()
    out = []
    for c in target.columns:
        if c in cols:
            out.append(F.when(matched, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return joined.select(*out)


def reconcile_soft_deletes(
    target: DataFrame,
    present_keys: DataFrame,
    key: str,
    in_scope: Column,
    flag: str = "record_deleted",
) -> DataFrame:
    """Set ``flag`` = "key absent from ``present_keys``" on rows in scope.

    Rows in scope with a non-NULL key get the flag set or cleared; all other
    rows keep their flag, NULL included. ``present_keys`` is reduced to its
    distinct non-NULL keys first, so each target row matches at most once.
    """
    keys = present_keys.select(F.col(key).alias("_present_key")).where(F.col("_present_key").isNotNull()).distinct()
    joined = target.join(keys, target[key] == keys["_present_key"], "left")
    missing = F.col("_present_key").isNull()
    new_flag = F.when(in_scope & F.col(key).isNotNull(), missing).otherwise(F.col(flag))
    return joined.select(*[new_flag.alias(c) if c == flag else F.col(c) for c in target.columns])


def delete_missing(target: DataFrame, source_keys: DataFrame, key: str) -> DataFrame:
    """``DELETE FROM target WHERE key NOT IN (SELECT key FROM source)`` with SQL NULL semantics.

    An empty source deletes every row; a NULL among the source keys deletes
    nothing (``NOT IN`` is never true); otherwise rows whose key is NULL or found
    in the source stay. Planned as a left join to the distinct source keys plus
    two scalar subqueries (row count, NULL count) instead of a null-aware
    nested-loop join.
    """
    keys = source_keys.select(F.col(key).alias("_k"))
    n = keys.agg(F.count(F.lit(1))).scalar()
    nulls = keys.agg(F.count_if(F.col("_k").isNull())).scalar()
    found = keys.where(F.col("_k").isNotNull()).distinct().withColumn("_found", F.lit(True))
    j = target.join(found, target[key] == found["_k"], "left")
    keep = (n > 0) & ((nulls > 0) | F.col(key).isNull() | F.col("_found").isNotNull())
    return j.where(keep).select(*target.columns)


def mirror_actions(old_keys: DataFrame, new_keys: DataFrame, key: str, out_key: str | None = None) -> DataFrame:
    """Per key: 'update' when in both, 'insert' when only new, 'delete' when only old.

    Both sides are reduced to distinct non-NULL keys; one full outer join.
    """
    o = old_keys.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct().withColumn("_old", F.lit(True))
    n = new_keys.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct().withColumn("_new", F.lit(True))
    j = o.join(n, on="_k", how="full_outer")
    action = (
        F.when(F.col("_old").isNotNull() & F.col("_new").isNotNull(), F.lit("update"))
        .when(F.col("_new").isNotNull(), F.lit("insert"))
        .otherwise(F.lit("delete"))
    )
    return j.select(F.col("_k").alias(out_key or key), action.alias("action"))


def mirror_sync(target: DataFrame, source: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Make ``target`` equal ``source`` by key: returns (next state, actions).

    The next state is the source itself (every column overwritten, missing keys
    deleted, an empty source empties the target); the actions say which keys
    were updated, inserted or deleted.
    """
    return source, mirror_actions(target, source, key)


def retention_floor(log: DataFrame, key: str, synced: str = "_synced") -> Column:
    """Scalar: the oldest load time that is still some key's newest version.

    Per key the winning load time is its greatest non-NULL one; the floor is
    the smallest of those. NULL when there are no winners.
    """
    winners = log.groupBy(key).agg(F.max(synced).alias("_w"))
    return winners.agg(F.min("_w")).scalar()


def prune_history(log: DataFrame, key: str, synced: str = "_synced") -> DataFrame:
    """Drop versions loaded before the table-wide retention floor.

    The floor is one value for the whole table, not per key, so old versions
    of other keys survive. Rows with a NULL load time stay; with no winners
    nothing is dropped.
    """
    floor = retention_floor(log, key, synced)
    return log.where(~F.coalesce(F.col(synced) < floor, F.lit(False)))


def retype_column(df: DataFrame, name: str, new_value: Column) -> DataFrame:
    """Replace column ``name`` by ``new_value`` and move it to the last position."""
    return df.select(*[F.col(c) for c in df.columns if c != name], new_value.alias(name))


def add_column(df: DataFrame, name: str, data_type: str) -> DataFrame:
    """Append a NULL column of the given type."""
    return df.withColumn(name, F.lit(None).cast(data_type))
