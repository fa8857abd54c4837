"""Tables kept in hash buckets: merges rewrite only what they touch, and buckets split as the table grows."""

import os

from pyspark.sql import functions as F

from tablesync.operators import merge_upsert
from tablesync.plans import time_off
from tablesync.session import read_table
from tablesync.sources.keyed import KeyedTable
from tests.oracle import normalise


def rows(df):
    return normalise(map(tuple, df.collect()))


def files(path):
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns for folder, _, names in os.walk(path) for name in names if "_bucket=" in folder and name.endswith(".parquet")}


def test_merge_leaves_untouched_buckets_as_they_were(spark, tmp_dir):
    table = KeyedTable(spark, tmp_dir, "id", bucket_rows=50)
    stored = spark.range(1000).select(F.col("id").cast("string").alias("id"), F.lit("old").alias("v"), F.lit(1).alias("w"))
    stored = stored.unionByName(spark.createDataFrame([(None, "no key", 2), ("7", "twice", 3)], "id string, v string, w int"))
    table.replace(stored)
    before = files(tmp_dir)
    assert table.buckets() == 32 and len(before) == 32

    load = spark.createDataFrame([("7", "new"), ("x", "new")], "id string, v string")
    table.upsert(load)
    after = files(tmp_dir)
    kept = {path for path, at in before.items() if after.get(path) == at}
    assert 30 <= len(kept) < 32
    expected = rows(merge_upsert(stored, load, "id"))
    assert rows(table.read()) == expected
    table.upsert(load)  # a repeated load changes nothing
    assert rows(table.read()) == expected


def test_buckets_split_without_losing_a_key(spark, tmp_dir):
    table, found = KeyedTable(spark, tmp_dir, "id", bucket_rows=40), []
    table.replace(spark.createDataFrame([], "id bigint, v int"))
    for load in range(5):
        table.upsert(spark.range(load * 60, load * 100 + 60).select("id", F.lit(load).alias("v")))
        found.append(table.buckets())
        assert [r.id for r in table.read().orderBy("id").collect()] == list(range(load * 100 + 60))
    assert found[0] >= 2 and found[-1] >= 8 and found == sorted(found)


def test_merged_time_off_equals_the_batch_upsert(spark, data_root):
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_root, folder)
        expected = time_off.apply_rolling_batch(read_table(spark, root, "timeoff_events"), read_table(spark, root, "timeoff_stage").where("record_id is not null"))
        assert rows(time_off.merge_rolling_time_off(spark, root)) == rows(expected)
