"""Physical plans: no Python evaluation, no cartesian or nested-loop joins, pruned scans."""

import pytest

from tablesync.operators import latest_batch, prune_history
from tablesync.plans import contacts, devices, duty_logs, profiles, telematics, time_off
from tablesync.session import read_table

BATCH_QUERIES = [
    time_off.refresh_time_off, time_off.time_off_audit_by_date, time_off.time_off_latest_rolling,
    time_off.reconcile_time_off_deletes, time_off.prune_time_off_staging, time_off.full_report_diff,
    time_off.time_off_key_collisions, time_off.retype_time_off_dates, time_off.staging_batch_counts,
    time_off.load_freshness,
    profiles.refresh_profiles, profiles.refresh_groups,
    profiles.prune_profile_history, profiles.prune_group_history, profiles.top_recent_profiles,
    profiles.group_ids_of_type, profiles.profile_version_stats, profiles.resolve_work_locations,
    contacts.plan_contact_sync, contacts.stale_contacts, contacts.duplicate_external_ids,
    contacts.family_relations, contacts.contact_bodies, duty_logs.refresh_driver_logs,
    duty_logs.validate_duty_log_refresh, duty_logs.driver_daily_log_counts, duty_logs.driver_last_duty_status,
    duty_logs.duty_log_duplicates, duty_logs.orphan_duty_log_drivers, duty_logs.approx_distinct_drivers_per_day,
    duty_logs.approx_top_drivers, devices.sync_device_locations, devices.device_last_position,
    devices.device_mirror_actions, devices.refresh_device_status_snapshot, telematics.extract_telematics,
    telematics.exception_counts_by_rule_day, telematics.violations_for_users,
]
# What the queries above write before they return the written table.
WRITTEN_ROWS = {
    "time_off": lambda read: time_off.refresh_time_off_table(read("timeoff_events"), read("timeoff_stage")),
    "time_off_stage": lambda read: time_off.prune_staging(read("timeoff_stage")),
    "profiles": lambda read: profiles.live_profiles(read("profile_log")),
    "profile_log": lambda read: prune_history(read("profile_log"), "id"),
    "groups": lambda read: profiles.current_groups(read("group_log")),
    "contact_plan": lambda read: contacts.plan_sync(
        contacts.desired_contacts(read("contact_people")), contacts.existing_entries(read("contact_pages")),
        read("contact_people").where("NOT active_employee").select("id"),
    ),
    "duty_logs": lambda read: duty_logs.validate_duty_logs(duty_logs.project_duty_logs(duty_logs.logs_since(read("hos_logs")))),
    "drivers": lambda read: duty_logs.project_drivers(read("fleet_users")),
    "locations": lambda read: devices.named_positions(read("device_status_log"), read("fleet_feed")),
    "device_status": lambda read: latest_batch(read("device_status_log")),
    **{
        f"telematics_{name}": lambda read, name=name: telematics.telematics_feeds(
            read("fleet_feed"), read("fleet_users"), read("device_status_log"), with_devices=True, with_users=True
        )[name]
        for name in (*telematics.FEED_ENTITIES, "DeviceStatusInfo", "Device", "User")
    },
}
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_plan_stays_in_the_jvm_without_cartesian_joins(spark, sf001, query):
    text = plan_text(query(spark, sf001))
    for node in FORBIDDEN:
        assert node not in text, f"{node} in plan of {query.__name__}"


@pytest.mark.parametrize("name", WRITTEN_ROWS)
def test_plan_of_written_rows_stays_in_the_jvm(spark, sf001, name):
    text = plan_text(WRITTEN_ROWS[name](lambda table: read_table(spark, sf001, table)))
    for node in FORBIDDEN:
        assert node not in text, f"{node} in plan of {name}"


def test_duty_log_counts_read_only_needed_columns(spark, sf001):
    df = duty_logs.driver_daily_log_counts(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:string,driver:string,dateTime:timestamp,status:string,version:string>" in text


def test_latest_batch_filter_is_pushed_to_the_scan(spark, sf001):
    df = time_off.time_off_latest_rolling(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text and "ScalarSubquery" in text
    assert "SortMergeJoin" not in text and "BroadcastHashJoin" not in text


def test_latest_batch_prunes_partitions_of_a_batch_partitioned_table(spark, sf001, tmp_dir):
    import os

    status = read_table(spark, sf001, "device_status_log")
    path = os.path.join(tmp_dir, "staging")
    status.write.partitionBy("_batch").parquet(path)
    df = latest_batch(spark.read.parquet(path))
    df.write.format("noop").mode("overwrite").save()
    text = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in text.splitlines() if "PartitionFilters: [isnotnull(_batch" in line]
    assert scan and "= Subquery subquery" in scan[0]
    assert df.count() == latest_batch(status).count()
