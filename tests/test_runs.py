"""Runs that write tables: each writes its next states and leaves inputs untouched."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tablesync.operators import latest_batch
from tablesync.plans import contacts, devices, duty_logs, profiles, telematics, time_off
from tablesync.session import table_path
from tablesync.sources.tables import drain_staging, replace_with_latest_batch
from tests.oracle import assert_same, normalise


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_time_off_refresh_writes_table_then_prunes(spark, sf001, tmp_dir):
    new_events, new_stage = os.path.join(tmp_dir, "events"), os.path.join(tmp_dir, "stage")
    time_off.run_time_off_refresh(
        spark, table_path(sf001, "timeoff_events"), table_path(sf001, "timeoff_stage"), new_events, new_stage
    )
    assert rows(spark.read.parquet(new_events)) == rows(time_off.refresh_time_off(spark, sf001))
    assert rows(spark.read.parquet(new_stage)) == rows(time_off.prune_time_off_staging(spark, sf001))


def test_profile_refresh_keeps_all_columns(spark, sf001, tmp_dir):
    table, pruned = os.path.join(tmp_dir, "profiles"), os.path.join(tmp_dir, "log")
    assert profiles.run_profile_refresh(spark, table_path(sf001, "profile_log"), table, pruned)
    written = spark.read.parquet(table)
    assert len(written.columns) == 61
    assert rows(written.select(*profiles.PROFILE_SUMMARY_COLUMNS)) == rows(profiles.refresh_profiles(spark, sf001))
    assert spark.read.parquet(pruned).count() == profiles.prune_profile_history(spark, sf001).count()


def test_group_refresh_and_prune(spark, sf001, tmp_dir):
    table, pruned = os.path.join(tmp_dir, "groups"), os.path.join(tmp_dir, "log")
    assert profiles.run_group_refresh(spark, table_path(sf001, "group_log"), table, pruned)
    assert rows(spark.read.parquet(table)) == rows(profiles.refresh_groups(spark, sf001))


def test_snapshot_refresh_skips_empty_staging(spark, sf001, tmp_dir):
    status = spark.read.parquet(table_path(sf001, "device_status_log"))
    target, pruned = os.path.join(tmp_dir, "t"), os.path.join(tmp_dir, "s")
    assert not replace_with_latest_batch(spark, status.limit(0), target, pruned)
    assert not os.path.exists(target)
    assert replace_with_latest_batch(spark, status, target, pruned)
    assert rows(spark.read.parquet(target)) == rows(latest_batch(status))
    kept = spark.read.parquet(pruned)
    assert kept.where(F.col("_batch").isNotNull()).select("_batch").distinct().count() == 1


def test_drain_staging(spark, sf001, tmp_dir):
    log = spark.read.parquet(table_path(sf001, "group_log"))
    target, emptied = os.path.join(tmp_dir, "t"), os.path.join(tmp_dir, "s")
    assert drain_staging(log, target, emptied)
    assert spark.read.parquet(target).count() == log.count()
    assert spark.read.parquet(emptied).count() == 0
    assert not drain_staging(log.limit(0), os.path.join(tmp_dir, "t2"), os.path.join(tmp_dir, "s2"))


def test_driver_log_refresh_with_rejects(spark, sf001, tmp_dir):
    logs, drivers, rejects = (os.path.join(tmp_dir, n) for n in ("logs", "drivers", "rejects"))
    duty_logs.run_driver_log_refresh(
        spark, table_path(sf001, "hos_logs"), table_path(sf001, "fleet_users"), logs, drivers, rejects_path=rejects
    )
    validated = duty_logs.validate_duty_log_refresh(spark, sf001)
    assert spark.read.parquet(logs).count() == validated.where(~F.col("rejected")).count()
    assert spark.read.parquet(rejects).count() == validated.where(F.col("rejected")).count()
    assert spark.read.parquet(drivers).count() == spark.read.parquet(table_path(sf001, "fleet_users")).count()


def test_location_sync_mirrors_and_reports_actions(spark, sf001, tmp_dir):
    first, second = os.path.join(tmp_dir, "l1"), os.path.join(tmp_dir, "l2")
    status, feed = table_path(sf001, "device_status_log"), table_path(sf001, "fleet_feed")
    actions = devices.run_location_sync(spark, status, feed, None, first)
    assert {r[0] for r in actions.select("action").distinct().collect()} == {"insert"}
    # A previous table with an extra device and a changed position.
    prev = spark.read.parquet(first).union(
        spark.createDataFrame([("gone", 1.0, 2.0, True, 3.0, "x")], spark.read.parquet(first).schema)
    )
    prev_path = os.path.join(tmp_dir, "prev")
    prev.write.parquet(prev_path)
    actions = {r[0]: r[1] for r in devices.run_location_sync(spark, status, feed, prev_path, second).collect()}
    assert actions["gone"] == "delete" and set(actions.values()) == {"delete", "update"}
    assert rows(spark.read.parquet(second)) == rows(devices.sync_device_locations(spark, sf001))


def test_telematics_extract_appends_stamped_batch(spark, sf001, tmp_dir):
    as_of = dt.datetime(2024, 12, 31, 12, tzinfo=dt.timezone.utc)
    paths = [table_path(sf001, name) for name in ("fleet_feed", "fleet_users", "device_status_log")]
    # A retried batch replaces its own partition instead of appending twice.
    for batch in (7, 8, 8):
        assert telematics.run_telematics_extract(spark, *paths, tmp_dir, batch, as_of) == as_of
    trips = spark.read.parquet(os.path.join(tmp_dir, "Trip")).groupBy("_batch").count().collect()
    expected = telematics.extract_telematics(spark, sf001).where(F.col("entity") == "Trip").count()
    assert sorted(map(tuple, trips)) == [(7, expected), (8, expected)] and expected
    snapshot = spark.read.parquet(os.path.join(tmp_dir, "DeviceStatusInfo")).where("_batch = 7")
    assert snapshot.count() == latest_batch(spark.read.parquet(paths[2])).count()
    assert not os.path.exists(os.path.join(tmp_dir, "User"))


def test_full_telematics_extract(spark, data_root):
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_root, folder)
        found = telematics.telematics_feed_batches(spark, root)
        assert_same(found.drop("_index"), root, telematics.FEED_BATCHES_SQL)
        places = found.groupBy("entity").agg(F.sort_array(F.collect_list("_index")).alias("found")).collect()
        assert all(p.found == list(range(len(p.found))) for p in places) and {"Trip", "User"} <= {p.entity for p in places}

        # Devices come from a longer window than events, its ends included.
        tables = [spark.read.parquet(table_path(root, name)) for name in ("fleet_feed", "fleet_users", "device_status_log")]
        devices_at = [r[0] for r in tables[0].where("entity = 'Device'").select("dateTime").collect()]
        last = max(devices_at).astimezone(dt.timezone.utc)
        recent = telematics.telematics_feeds(*tables, last, with_devices=True)["Device"].count()
        assert recent == sum(last - dt.timedelta(hours=36) <= at.astimezone(dt.timezone.utc) <= last for at in devices_at)


def test_contact_sync_writes_plan_and_request_bodies(spark, sf001, tmp_dir):
    box = contacts.run_contact_sync_plan(
        spark, table_path(sf001, "contact_people"), table_path(sf001, "contact_pages"), tmp_dir
    )
    plan = spark.read.parquet(os.path.join(tmp_dir, "plan"))
    assert rows(plan) == rows(contacts.plan_contact_sync(spark, sf001))
    requests = spark.read.json(os.path.join(tmp_dir, "requests")).collect()
    assert len(requests) == box.count()
    for r in requests:
        body = json.loads(r["body"])
        if r["action"] == "delete":
            assert len(body["resourceNames"]) <= 500
        elif r["action"] == "update":
            assert body["updateMask"] == body["readMask"] and len(body["contacts"]) <= 199
        else:
            assert body["readMask"].count(",") == 8 and all("contactPerson" in c for c in body["contacts"])


def test_bucketed_time_off_refresh_does_not_shuffle_the_table(spark, sf001, tmp_dir):
    from tablesync.sources.tables import save_bucketed

    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    save_bucketed(spark.read.parquet(table_path(sf001, "timeoff_events")), "timeoff_events_b", "record_id", buckets)
    stage = spark.read.parquet(table_path(sf001, "timeoff_stage"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for refresh, moved in ((time_off.apply_rolling_batch, 1), (time_off.refresh_time_off_table, 3)):
            df = refresh(spark.table("timeoff_events_b"), stage)
            df.write.format("noop").mode("overwrite").save()
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert plan.count("timeoff_events_b[") == 1 and "Bucketed: true" in plan
            # Only the incoming batch, the reported keys and what comes of joining them move.
            assert plan.count("Exchange hashpartitioning(") == moved
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    time_off.run_time_off_refresh_bucketed(
        spark, "timeoff_events_b", table_path(sf001, "timeoff_stage"), "timeoff_events_b2", os.path.join(tmp_dir, "s")
    )
    assert rows(spark.table("timeoff_events_b2")) == rows(time_off.refresh_time_off(spark, sf001))


def test_staging_prune_runs_only_when_due(spark, sf001, tmp_dir):
    out = os.path.join(tmp_dir, "pruned")
    assert time_off.run_staging_prune(spark, table_path(sf001, "timeoff_stage"), out)
    assert rows(spark.read.parquet(out)) == rows(time_off.prune_time_off_staging(spark, sf001))
    assert not time_off.run_staging_prune(spark, out, os.path.join(tmp_dir, "again"))
