"""Latest version per key and first/last row per key.

Implemented with ``max_by`` aggregates rather than a ranking window: the
aggregate combines map-side, so a key that holds a large share of the rows is
reduced in every task before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _rank_struct(order: Sequence[str | Column]) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(cols)])


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    ``order`` is compared left to right; a NULL component ranks lowest, so a
    row with a NULL load time loses to any row with one. Rows tied on the whole
    tuple must be interchangeable (exact copies), as any one is returned.
    Output keeps ``columns`` (default: all columns of ``df``) in their order.
    """
    cols = list(columns) if columns is not None else list(df.columns)
    payload = [c for c in cols if c not in keys]
    winner = F.max_by(F.struct(*[F.col(c) for c in payload]), _rank_struct(order)).alias("_w")
    out = df.groupBy(*keys).agg(winner)
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_w.{c}").alias(c) for c in payload]).select(*cols)


def latest_value_per_key(
    df: DataFrame,
    keys: Sequence[str],
    value: str | Column,
    order: Sequence[str | Column],
    alias: str,
) -> DataFrame:
    """One row per key with the single ``value`` of its greatest ``order`` row."""
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(*keys).agg(F.max_by(v, _rank_struct(order)).alias(alias))
