"""Readers and writers on files the tests write themselves."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tablesync.functions import parse_iso_seconds, timestamps_to_iso
from tablesync.sources.tables import read_entity_feed


def test_entity_feed_and_iso_text(spark, tmp_dir):
    root = os.path.join(tmp_dir, "feeds")
    os.makedirs(os.path.join(root, "Trip"))
    # Made-up landed trip records.
    with open(os.path.join(root, "Trip", "part.json"), "w") as f:
        f.write('{"id": "t1", "start": "2024-05-01T10:00:00.250000", "stops": [{"at": "2024-05-01T10:30:00"}]}\n')
    df = read_entity_feed(spark, root, "Trip", "id string, start string, stops array<struct<at:string>>")
    parsed = df.select(
        "id", parse_iso_seconds("start").alias("start"),
        F.transform("stops", lambda s: F.struct(parse_iso_seconds(s["at"]).cast("timestamp").alias("at"))).alias("stops"),
    )
    assert parsed.first()["start"] == dt.datetime(2024, 5, 1, 10, 0, 0)
    iso = timestamps_to_iso(parsed.withColumn("start", F.col("start").cast("timestamp"))).first()
    assert iso["start"] == "2024-05-01T10:00:00+00:00"
    assert iso["stops"][0]["at"] == "2024-05-01T10:30:00+00:00"


def test_landed_lines_keep_unreadable_ones_apart(spark, tmp_dir):
    from tablesync.plans.telematics import run_landed_load

    # Made-up landed lines, some deliberately broken for the test.
    lines = {
        "Trip": ['{"id":"t1","driver":"b1","device":{"id":"d"},"dateTime":"2024-05-01T10:00:00.000001+00:00"}', '{"id":"t2"', "[1]", '"text"', "{}"],
        "ExceptionEvent": ['{"id":"e1","rule":{"id":"r"},"driver":{},"extra":[1,2]}', '{"id":"e1","user":{"id":"u"},"driver":{"id":"UnknownDriverId"}}'],
    }
    for entity, found in lines.items():
        os.makedirs(os.path.join(tmp_dir, "in", entity))
        with open(os.path.join(tmp_dir, "in", entity, "a b.json"), "w") as f:
            f.write("\n".join(found) + "\n")
    loaded = run_landed_load(spark, os.path.join(tmp_dir, "in"), os.path.join(tmp_dir, "out"))
    at = dt.datetime(2024, 5, 1, 10, 0, 0, 1)
    assert sorted(map(repr, map(tuple, loaded.collect()))) == sorted(map(repr, [
        ("Trip", False, "t1", None, at, "b1", "d", None, None), ("Trip", False, *[None] * 7), *[("Trip", True, *[None] * 7)] * 3,
        ("ExceptionEvent", False, "e1", None, None, None, None, "r", None), ("ExceptionEvent", False, "e1", None, None, "UnknownDriverId", None, None, "u"),
    ]))
    rejects = spark.read.parquet(os.path.join(tmp_dir, "out", "rejects")).collect()
    assert sorted(r.line for r in rejects) == sorted(lines["Trip"][1:4]) and all("Trip" in r.file for r in rejects)
