"""Grading results: positional CSV drops loaded into the fixed grading table, then audited."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

# Column layout of the grading table; CSV drops list the values in this order.
GRADING_SCHEMA = StructType([
    StructField("processing_date", DateType()),
    StructField("kill_date", DateType()),
    StructField("farm_name", StringType()),
    StructField("lot_number", StringType()),
    StructField("head_count", LongType()),
    StructField("grade_a_percent", DoubleType()),
])


def results_for_day(grading: DataFrame, day: Column) -> DataFrame:
    """Kill date, farm name and grade-A share of the results for one kill date."""
    return grading.where(F.col("kill_date") == day).select("kill_date", "farm_name", "grade_a_percent")


def audit_by_date(grading: DataFrame, date_col: str = "processing_date") -> DataFrame:
    """Rows per processing date, newest first; the NULL date counts 0 (the column is counted)."""
    return (
        grading.groupBy(date_col)
        .agg(F.count(date_col).alias("row_count"))
        .orderBy(F.col(date_col).desc_nulls_last())
    )
