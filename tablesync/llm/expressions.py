"""Column expressions shared by the text operations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space, as a regular-expression class without brackets.
SPACE = r" \t\n\x0B\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it for each item of an array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


#: Columns that tell rows apart. Columns of these names in an input are replaced.
ROW_KEY = ["__doc_key", "__text_key"]


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add the ``ROW_KEY`` columns, which tell rows apart even if ids are null or repeated.

    A null ``doc_id`` sorts before all others. Rows equal in both keys hold the
    same text, so whatever is decided for one of them holds for all.
    """
    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)).cast("long"))
    return docs.withColumns(dict(zip(ROW_KEY, (ids, F.xxhash64(F.coalesce(F.col("text"), F.lit("")))), strict=True)))


def with_own_columns(docs: DataFrame, added: list[str], change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``change(docs)`` with the columns of ``docs`` alone, also where one is called like those that ``change`` adds."""
    aside = {name: f"__own_{name}" for name in docs.columns if name.lower() in added}
    found = change(docs.withColumnsRenamed(aside))
    return found.select(*[F.col(f"`{aside.get(name, name)}`").alias(name) for name in docs.columns])


def small_side(df: DataFrame, rows: int = 10_000) -> DataFrame:
    """``df`` for a join: broadcast if it has at most ``rows`` rows, else left to Spark."""
    taken = df.limit(rows + 1).collect()
    return F.broadcast(df.sparkSession.createDataFrame(taken, df.schema)) if len(taken) <= rows else df


#: Tasks over which the rows of one very frequent key are dealt: as many as a long has bits.
SPREAD = 64


def join_per_key(rows: DataFrame, values: DataFrame, key: str, spread: list[str], how: str = "inner") -> DataFrame:
    """Join ``rows``, of which any number may share a ``key``, with ``values``, one row for each key.

    The rows of a key are dealt over up to ``SPREAD`` tasks by their ``spread``
    columns, and its values are copied as often as that takes, never more often
    than the key has rows.
    """
    dealt = rows.withColumn("__deal", F.pmod(F.xxhash64(*spread), F.lit(SPREAD)))
    copies = dealt.select(key, "__deal").distinct().join(values, key)
    return dealt.join(copies, [key, "__deal"], how).drop("__deal")


def with_key_total(rows: DataFrame, key: str, spread: list[str], name: str, part: Column, total: Callable[[str], Column]) -> DataFrame:
    """Add an aggregate over all rows of a ``key`` as ``name``, for keys with any number of rows.

    ``part`` aggregates the rows that :func:`join_per_key` would deal to one task
    and ``total`` joins the parts of a key.
    """
    dealt = rows.withColumn("__deal", F.pmod(F.xxhash64(*spread), F.lit(SPREAD))).repartition(key, "__deal")
    parts = dealt.groupBy(key, "__deal").agg(part.alias(name))
    totals = parts.groupBy(key).agg(total(name).alias(name), F.bit_or(F.expr("shiftleft(1L, CAST(__deal AS INT))")).alias("__deals"))
    deals = F.filter(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long")), lambda deal: F.getbit("__deals", deal) == 1)
    return dealt.join(totals.select(key, name, F.explode(deals).alias("__deal")), [key, "__deal"]).drop("__deal")
