"""Neighbours on a timeline, for keys of any size.

A ranking window over a busy key would hold all of its rows in one task. Here
every key is cut into spans of time: rows look for their neighbour within their
span, and one row per span carries the value over to the next ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nearest_earlier(
    rows: DataFrame, key: str, span: Column, order: Sequence[str], value: Column, name: str, backwards: bool = False
) -> DataFrame:
    """Add, as ``name``, the value of the last row before each one that has a value.

    Rows follow each other by ``order`` within ``key``; ``backwards`` turns this
    round, so that the next row's value is found. ``span`` must rise with the first
    column of ``order``, for example the day of a time. NULL where no row qualifies;
    rows with a NULL key find nothing.
    """
    sort, last = (F.desc, F.min_by) if backwards else (F.asc, F.max_by)
    rows = rows.withColumns({"_span": span, "_value": value})
    within = Window.partitionBy(key, "_span").orderBy(*map(sort, order)).rowsBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("_near", F.last("_value", ignorenulls=True).over(within))

    place = F.when(F.col("_value").isNotNull(), F.struct(*order))
    spans = rows.where(F.col(key).isNotNull()).groupBy(key, "_span").agg(last("_value", place).alias("_last"))
    before = Window.partitionBy(key).orderBy(sort("_span")).rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select(key, "_span", F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    near = F.when(F.col(key).isNotNull(), F.coalesce("_near", "_carried"))
    return found.join(carried, [key, "_span"], "left").withColumn(name, near).drop("_span", "_value", "_near", "_carried")
