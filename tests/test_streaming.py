"""Streams land in two phases with a restart in between; the final table must equal the batch result."""

import os

from pyspark.sql import functions as F

from tablesync.operators import latest_batch, latest_batch_per_feed, prune_history
from tablesync.plans import devices, duty_logs, profiles, telematics, time_off
from tablesync.session import read_table
from tablesync.streaming import jobs
from tests.oracle import normalise


def land(df, folder, parts):
    df.repartition(parts).write.mode("append").parquet(folder)


def run_in_two_phases(spark, first, second, start_job, tmp, schema=None):
    """Land ``first``, run to the end, land ``second``, restart from the checkpoint, run to the end."""
    landing = os.path.join(tmp, "landing")
    land(first, landing, 3)
    for phase, more in enumerate([None, second]):
        if more is not None:
            land(more, landing, 3)
        stream = jobs.file_stream(spark, landing, "*.parquet", schema or first.schema, max_files_per_trigger=1)
        jobs.run_to_end(start_job(stream))


def same_rows(a, b):
    assert normalise([tuple(r) for r in a.collect()]) == normalise([tuple(r) for r in b.collect()])


def test_ingest_appends_every_row_once(spark, sf001, tmp_dir):
    stage = read_table(spark, sf001, "timeoff_stage")
    first, second = stage.where(F.col("feed") == "full"), stage.where(F.col("feed") != "full")
    out, ckpt = os.path.join(tmp_dir, "table"), os.path.join(tmp_dir, "ckpt")
    run_in_two_phases(spark, first, second, lambda s: jobs.ingest_job(s, out, ckpt), tmp_dir, jobs.TIMEOFF_STAGE_SCHEMA)
    # A rerun with nothing new must not repeat input.
    stream = jobs.file_stream(spark, os.path.join(tmp_dir, "landing"), "*.parquet", jobs.TIMEOFF_STAGE_SCHEMA)
    jobs.run_to_end(jobs.ingest_job(stream, out, ckpt))
    same_rows(spark.read.parquet(out), stage)


def test_ingest_matches_columns_by_name_and_case(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    # Made-up staging rows: columns in another order and case, one column missing, one extra.
    df = spark.createDataFrame(
        [("r1", "rolling", 3, "x"), ("r2", "full", None, "y")], "RECORD_ID string, Feed string, _BATCH long, extra string"
    )
    df.write.parquet(landing)
    out, ckpt = os.path.join(tmp_dir, "t"), os.path.join(tmp_dir, "c")
    jobs.run_to_end(jobs.ingest_job(jobs.file_stream(spark, landing, "*.parquet", jobs.TIMEOFF_STAGE_SCHEMA), out, ckpt))
    rows = sorted((r["record_id"], r["feed"], r["_batch"], r["guid"]) for r in spark.read.parquet(out).collect())
    assert rows == [("r1", "rolling", 3, None), ("r2", "full", None, None)]
    assert spark.read.parquet(out).columns == jobs.TIMEOFF_STAGE_SCHEMA.fieldNames()


def test_load_counts(spark, sf001, tmp_dir):
    stage = read_table(spark, sf001, "timeoff_stage")
    first, second = stage.where(F.col("_index") % 2 == 0), stage.where(~(F.col("_index") % 2 == 0))
    out, ckpt = os.path.join(tmp_dir, "table"), os.path.join(tmp_dir, "ckpt")
    run_in_two_phases(spark, first, second, lambda s: jobs.load_counts_job(s, out, ckpt), tmp_dir)
    expected = stage.groupBy("feed", "_batch").agg(F.count(F.lit(1)).alias("row_count"), F.max("_synced").alias("last_synced"))
    same_rows(spark.read.parquet(out).select(*expected.columns), expected)


def test_latest_batch_view_drops_lower_batches(spark, sf001, tmp_dir):
    stage = read_table(spark, sf001, "timeoff_stage")
    # Higher batches first, then the lower ones arrive late.
    cut = stage.where(F.col("feed") == "rolling").agg(F.max("_batch")).first()[0]
    first, second = stage.where(F.col("_batch") >= cut - 1), stage.where(~(F.col("_batch") >= cut - 1) | F.col("_batch").isNull())
    view, ckpt = os.path.join(tmp_dir, "view"), os.path.join(tmp_dir, "ckpt")
    run_in_two_phases(spark, first, second, lambda s: jobs.latest_batch_view_job(s, view, ckpt), tmp_dir, jobs.TIMEOFF_STAGE_SCHEMA)
    same_rows(jobs.read_versioned(spark, view, jobs.TIMEOFF_STAGE_SCHEMA), latest_batch_per_feed(stage, time_off.FEEDS))


def test_snapshot_stream_keeps_highest_batch(spark, sf001, tmp_dir):
    status = read_table(spark, sf001, "device_status_log")
    first, second = status.where(F.col("_index") % 3 == 0), status.where(~(F.col("_index") % 3 == 0))
    view, ckpt = os.path.join(tmp_dir, "view"), os.path.join(tmp_dir, "ckpt")
    run_in_two_phases(spark, first, second, lambda s: jobs.latest_batch_view_job(s, view, ckpt, feeds=None), tmp_dir)
    same_rows(jobs.read_versioned(spark, view, status.schema), latest_batch(status))


def test_latest_profile_ignores_late_older_versions(spark, sf001, tmp_dir):
    log = read_table(spark, sf001, "profile_log")
    cut = log.agg(F.percentile_approx("_synced", 0.5)).first()[0]
    newer, older = log.where(F.col("_synced") >= cut), log.where(F.col("_synced") < cut)
    out, ckpt = os.path.join(tmp_dir, "table"), os.path.join(tmp_dir, "ckpt")
    run_in_two_phases(spark, newer, older, lambda s: jobs.latest_per_key_job(s, out, ckpt, bucket_rows=200), tmp_dir)
    got = jobs.read_latest_per_key(spark, out, profiles.live_winners).select(*log.columns)
    same_rows(got, profiles.live_profiles(log))


def test_group_stream(spark, sf001, tmp_dir):
    log = read_table(spark, sf001, "group_log")
    first, second = log.where(F.col("count") % 2 == 0), log.where(~(F.col("count") % 2 == 0) | F.col("count").isNull())
    out, ckpt = os.path.join(tmp_dir, "table"), os.path.join(tmp_dir, "ckpt")
    run_in_two_phases(spark, first, second, lambda s: jobs.latest_per_key_job(s, out, ckpt, bucket_rows=200), tmp_dir)
    same_rows(jobs.read_latest_per_key(spark, out).select(*log.columns), profiles.current_groups(log))


def test_duty_log_projection_once_per_version(spark, sf001, tmp_dir):
    logs = read_table(spark, sf001, "hos_logs")
    first, second = logs.where(F.col("eventRecordStatus") % 2 == 0), logs
    out, ckpt = os.path.join(tmp_dir, "table"), os.path.join(tmp_dir, "ckpt")
    run_in_two_phases(spark, first, second, lambda s: jobs.duty_log_projection_job(s, out, ckpt), tmp_dir)
    result = spark.read.parquet(out)
    assert result.count() == result.select("log_id", "log_version").distinct().count()
    expected = duty_logs.project_duty_logs(logs).dropDuplicates(["log_id", "log_version"])
    same_rows(result, expected)


def test_exception_feed(spark, sf001, tmp_dir):
    feed = read_table(spark, sf001, "fleet_feed")
    first, second = feed.where(F.col("dateTime") < "2024-07-01"), feed.where(~(F.col("dateTime") < "2024-07-01"))
    out, ckpt = os.path.join(tmp_dir, "table"), os.path.join(tmp_dir, "ckpt")
    run_in_two_phases(spark, first, second, lambda s: jobs.exception_feed_job(s, out, ckpt), tmp_dir)
    same_rows(spark.read.parquet(out), telematics.project_rule_events(telematics.all_rule_events(feed)))


def test_device_mirror_stream(spark, sf001, tmp_dir):
    status = read_table(spark, sf001, "device_status_log")
    feed = read_table(spark, sf001, "fleet_feed")
    land(status.where(F.col("_batch") < 40), os.path.join(tmp_dir, "status"), 2)
    land(feed.where(F.col("dateTime") < "2024-06-01"), os.path.join(tmp_dir, "feed"), 2)
    locations, state, ckpt = (os.path.join(tmp_dir, n) for n in ("loc", "state", "ckpt"))
    for phase in range(2):
        if phase == 1:
            land(status.where(~(F.col("_batch") < 40) | F.col("_batch").isNull()), os.path.join(tmp_dir, "status"), 2)
            land(feed.where(~(F.col("dateTime") < "2024-06-01")), os.path.join(tmp_dir, "feed"), 2)
        events = jobs.device_events(
            jobs.file_stream(spark, os.path.join(tmp_dir, "status"), "*.parquet", status.schema, 1),
            jobs.file_stream(spark, os.path.join(tmp_dir, "feed"), "*.parquet", feed.schema, 1),
        )
        jobs.run_to_end(jobs.device_mirror_job(events, locations, state, ckpt))
    expected = devices.named_positions(status, feed)
    got = jobs.read_versioned(spark, locations, expected.schema)
    same_rows(got, expected)


def test_time_off_stream_applies_loads(spark, sf001, tmp_dir):
    stage = read_table(spark, sf001, "timeoff_stage")
    events = read_table(spark, sf001, "timeoff_events").select(*time_off.EVENT_COLUMNS)
    first, second = stage.where(F.col("feed") == "full"), stage.where(F.col("feed") == "rolling")
    target, staging, ckpt = (os.path.join(tmp_dir, n) for n in ("target", "staging", "ckpt"))
    run_in_two_phases(
        spark, first, second, lambda s: jobs.refresh_time_off_job(s, events, target, staging, ckpt), tmp_dir,
        jobs.TIMEOFF_STAGE_SCHEMA,
    )
    result = jobs.read_versioned(spark, target, events.schema)
    # Every request of the latest rolling batch is present with its staged values.
    latest = time_off.latest_feed_batch(stage, "rolling").select("record_id").distinct()
    assert latest.join(result, "record_id", "left_anti").count() == 0
    # Staging was pruned to the highest batch of each feed (plus rows without a batch).
    pruned = jobs.read_versioned(spark, staging, jobs.TIMEOFF_STAGE_SCHEMA)
    same_rows(pruned, time_off.prune_staging(stage))


def test_profile_refresh_stream_prunes_and_matches_batch(spark, sf001, tmp_dir):
    log = read_table(spark, sf001, "profile_log")
    cut = log.agg(F.percentile_approx("_synced", 0.5)).first()[0]
    newer, older = log.where(F.col("_synced") >= cut), log.where(F.col("_synced") < cut)
    table, pruned, ckpt = (os.path.join(tmp_dir, n) for n in ("table", "log", "ckpt"))
    empty = spark.createDataFrame([], log.schema)
    run_in_two_phases(
        spark, newer, older,
        lambda s: jobs.stream_apply_job(
            s, empty, lambda _p, staged: profiles.live_profiles(staged), lambda staged: prune_history(staged, "id"),
            table, pruned, ckpt,
        ),
        tmp_dir,
    )
    same_rows(jobs.read_versioned(spark, table, log.schema), profiles.live_profiles(log))


def test_csv_drops_stream_by_position(spark, tmp_dir):
    from tablesync.plans.grading import GRADING_SCHEMA

    landing = os.path.join(tmp_dir, "landing")
    os.makedirs(landing)
    # Made-up grading drops; header names differ from the table's columns.
    for i, day in enumerate(["2024-01-02", "2024-01-03"]):
        with open(os.path.join(landing, f"drop{i}.csv"), "w") as f:
            f.write(f"a,b,c,d,e,f\n{day},{day},Farm {i},L{i},{10 + i},55.5\n")
    out, ckpt = os.path.join(tmp_dir, "t"), os.path.join(tmp_dir, "c")
    stream = jobs.file_stream(spark, landing, "*.csv", GRADING_SCHEMA, 1, fmt="csv", header="true")
    jobs.run_to_end(jobs.ingest_job(stream, out, ckpt))
    rows = sorted((r["farm_name"], r["head_count"]) for r in spark.read.parquet(out).collect())
    assert rows == [("Farm 0", 10), ("Farm 1", 11)]


def test_latest_per_key_stream_tombstones_and_late_versions(spark, tmp_dir):
    import datetime as dt

    schema = "id string, _synced timestamp_ntz, _deleted boolean, name string"
    t = [dt.datetime(2024, 1, d) for d in range(1, 5)]
    # Made-up change-log rows arriving in three loads.
    loads = [
        [("a", t[0], False, "a1"), ("b", t[0], False, "b1"), ("c", t[1], False, "c2")],
        [("a", t[2], True, "a3"), ("b", t[2], False, "b3")],          # a is deleted, b updated
        [("a", t[1], False, "a2"), ("b", t[1], False, "b2"), ("d", t[3], None, "d4")],  # late older versions
    ]
    landing, out, ckpt = (os.path.join(tmp_dir, n) for n in ("landing", "table", "ckpt"))
    for rows in loads:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        stream = jobs.file_stream(spark, landing, "*.parquet", spark.createDataFrame([], schema).schema, 1)
        jobs.run_to_end(jobs.latest_per_key_job(stream, out, ckpt, bucket_rows=200))
    live = jobs.read_latest_per_key(spark, out, lambda w: w.where(F.col("_deleted") == F.lit(False)))
    assert sorted((r["id"], r["name"]) for r in live.collect()) == [("b", "b3"), ("c", "c2")]
    everything = sorted((r["id"], r["name"]) for r in jobs.read_latest_per_key(spark, out).collect())
    assert everything == [("a", "a3"), ("b", "b3"), ("c", "c2"), ("d", "d4")]


def test_streams_read_tables_stored_as_folders(spark, sf001, tmp_dir):
    """The same rows come from a table in one file and from its copy in several part files."""
    for table in ("timeoff_stage", "group_log"):
        spark.read.parquet(f"{sf001}/{table}.parquet").repartition(3).write.parquet(f"{tmp_dir}/{table}.parquet")
    for job in (jobs.ingest_time_off_stream, jobs.stream_latest_batch, jobs.stream_group_refresh):
        found = job(spark, tmp_dir)
        assert found.count() > 0
        same_rows(found, job(spark, sf001))


def test_versioned_table_keeps_two_versions(spark, tmp_dir):
    table = jobs.VersionedTable(spark, f"{tmp_dir}/table")
    for version in range(5):
        table.write(spark.range(version + 1), version)
    assert table._versions() == [3, 4]
    assert table.read(spark.range(1).schema).count() == 5
