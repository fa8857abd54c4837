"""Laws of duty hours, duty status at a moment and validity periods."""

import datetime as dt
import os
from collections import defaultdict

from pyspark.sql import functions as F

from tablesync.functions import utc_date
from tablesync.operators.timeline import nearest_earlier
from tablesync.plans import driver_days, profiles
from tablesync.session import read_table

UTC = dt.timezone.utc


def test_hours_add_up_from_first_to_last_change(spark, data_root):
    logs = read_table(spark, os.path.join(data_root, "sf0.01"), "hos_logs")
    spans = {r.driver_id: (r.b - r.a).total_seconds() / 3600 for r in driver_days.duty_changes(logs).groupBy("driver_id").agg(F.min("since").alias("a"), F.max("since").alias("b")).collect()}
    found, days = defaultdict(float), defaultdict(lambda: defaultdict(float))
    for r in driver_days.duty_hours(logs).collect():
        found[r.driver_id] += r.hours
        days[r.driver_id][r.local_date] += r.hours
    assert all(abs(found[driver] - hours) < 1e-6 for driver, hours in spans.items())
    for by_day in days.values():
        first, last = min(by_day), max(by_day)
        assert set(by_day) == {first + dt.timedelta(i) for i in range((last - first).days + 1)}
        assert {round(by_day[day], 6) for day in by_day if first < day < last} <= {23.0, 24.0, 25.0}


def test_days_with_clock_changes(spark):
    # Made-up duty changes over the days on which clocks change, with an edit that is older than the log.
    def log(id, version, moment, status, event_type=1):
        return id, version, '{"id":"b9"}', dt.datetime(*moment, tzinfo=UTC), status, event_type

    logs = spark.createDataFrame(
        [log("a", "1", (2024, 3, 9, 12), "D"), log("a", "2", (2024, 3, 9, 17), "OFF"), log("b", None, (2024, 11, 4, 5), "D"), log("c", "1", (2024, 11, 5, 5), "ON", 2)],
        "id string, version string, driver string, dateTime timestamp, status string, eventType int",
    )
    hours = {r.local_date: (r.status, r.hours) for r in driver_days.duty_hours(logs).collect()}
    assert hours[dt.date(2024, 3, 9)] == ("OFF", 12) and hours[dt.date(2024, 3, 10)] == ("OFF", 23)
    assert hours[dt.date(2024, 11, 3)] == ("OFF", 25) and max(hours) == dt.date(2024, 11, 3)
    assert driver_days.duty_hours(logs.limit(0)).count() == 0


def test_later_changes_leave_an_event_as_it_was(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    feed, logs, users = (read_table(spark, root, name) for name in ("fleet_feed", "hos_logs", "fleet_users"))
    rows = driver_days.safety_events(feed, logs, users).collect()
    assert all(r.duty_since is None or r.duty_since <= r.event_time for r in rows) and any(r.duty_since for r in rows)
    limit = sorted(r.event_time for r in rows)[len(rows) // 2]
    early = driver_days.safety_events(feed, logs.where(F.col("dateTime") <= F.lit(limit)), users).where(F.col("event_time") <= F.lit(limit))
    assert sorted(map(str, early.collect())) == sorted(str(r) for r in rows if r.event_time <= limit)


def test_neighbours_over_empty_spans(spark):
    rows = [("k", dt.datetime(2024, 1, d, h), v) for d, h, v in ((1, 1, 1), (1, 2, None), (4, 1, None), (9, 1, 2), (9, 3, None))]
    df = spark.createDataFrame([*rows, (None, dt.datetime(2024, 1, 1), 5)], "key string, at timestamp, v int")
    for backwards, expected in ((False, [None, 1, 1, 1, 2]), (True, [2, 2, 2, None, None])):
        found = nearest_earlier(df, "key", utc_date("at"), ["at"], F.col("v"), "near", backwards).where("key is not null")
        assert [r.near for r in found.orderBy("at").collect()] == expected


def test_open_periods_are_the_live_profiles(spark, data_root):
    log = read_table(spark, os.path.join(data_root, "sf0.01"), "profile_log")
    periods = profiles.validity_periods(log).collect()
    current = {r.id for r in profiles.live_profiles(log, exclude=[]).select("id").collect()}
    assert {p.id for p in periods if p.valid_to is None} == current
    by_id = defaultdict(list)
    for p in periods:
        by_id[p.id].append((p.valid_from, p.valid_to or dt.datetime.max))
    assert all(a[1] <= b[0] for found in by_id.values() for a, b in zip(sorted(found), sorted(found)[1:], strict=False))
