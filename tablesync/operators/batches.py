"""Load-batch operators over staging tables.

A staging table holds many load batches; ``_batch`` numbers them and the highest
is current. Rows with a NULL batch number are neither read as current nor
pruned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def max_of(df: DataFrame, col: str, where: Column | None = None) -> Column:
    """Scalar subquery: the greatest ``col`` in ``df`` (optionally filtered).

    Planned as one aggregation whose single value is broadcast as a literal,
    so the filter that uses it needs no join or shuffle.
    """
    src = df if where is None else df.where(where)
    return src.agg(F.max(col)).scalar()


def latest_batch(df: DataFrame, batch_col: str = "_batch") -> DataFrame:
    """All rows of the highest batch in the table (NULL batches never match)."""
    return df.where(F.col(batch_col) == max_of(df, batch_col))


def second_latest_batch(df: DataFrame, batch_col: str = "_batch") -> DataFrame:
    """All rows of the second-highest distinct batch (empty with one batch)."""
    top = max_of(df, batch_col)
    second = df.where(F.col(batch_col) < top).agg(F.max(batch_col)).scalar()
    return df.where(F.col(batch_col) == second)


def latest_batch_per_feed(
    df: DataFrame,
    feeds: Sequence[str],
    feed_col: str = "feed",
    batch_col: str = "_batch",
) -> DataFrame:
    """Rows whose batch is the highest non-NULL batch of their own feed.

    The feeds are a known, small list (e.g. 'rolling' and 'full'), so each
    feed's maximum is a scalar subquery; the optimizer merges them into a
    single aggregate and the filter stays a plain predicate on the scan.
    """
    cond = F.lit(False)
    for feed in feeds:
        is_feed = F.col(feed_col) == F.lit(feed)
        cond = cond | (is_feed & (F.col(batch_col) == max_of(df, batch_col, is_feed)))
    return df.where(cond)


def latest_batch_by_group(df: DataFrame, group_cols: Sequence[str], batch_col: str = "_batch") -> DataFrame:
    """Rows whose batch is the highest of their group, for data-driven groups.

    The per-group maxima are one row per group; the semi join lets adaptive
    execution broadcast them when their measured size is small and shuffle
    otherwise. Use :func:`latest_batch_per_feed` when the groups are known.
    """
    tops = df.where(F.col(batch_col).isNotNull()).groupBy(*group_cols).agg(F.max(batch_col).alias(batch_col))
    cond = [df[c].eqNullSafe(tops[c]) for c in group_cols] + [df[batch_col] == tops[batch_col]]
    return df.join(tops, on=cond, how="left_semi")


def prune_old_batches(df: DataFrame, batch_col: str = "_batch") -> DataFrame:
    """Keep the latest batch and rows without a batch number."""
    return df.where(F.col(batch_col).isNull() | (F.col(batch_col) == max_of(df, batch_col)))


def prune_old_batches_per_feed(
    df: DataFrame, feeds: Sequence[str], feed_col: str = "feed", batch_col: str = "_batch"
) -> DataFrame:
    """Per feed, keep the highest batch; rows without a batch number always stay.

    Rows of feeds outside ``feeds`` are kept untouched.
    """
    known = F.col(feed_col).isin(list(feeds))
    keep = F.col(batch_col).isNull() | ~F.coalesce(known, F.lit(False))
    for feed in feeds:
        is_feed = F.col(feed_col) == F.lit(feed)
        keep = keep | (is_feed & (F.col(batch_col) == max_of(df, batch_col, is_feed)))
    return df.where(keep)


def batch_stats(df: DataFrame, group_cols: Sequence[str] = (), batch_col: str = "_batch") -> DataFrame:
    """Retained batches per staging group: the guard that decides whether pruning is due."""
    aggs = [
        F.count_distinct(batch_col).alias("batches"),
        F.max(batch_col).alias("max_batch"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col(batch_col).isNull()).alias("null_batch_rows"),
    ]
    grouped = df.groupBy(*group_cols) if group_cols else df.groupBy()
    return grouped.agg(*aggs).withColumn("prune_due", F.col("batches") > 1)
