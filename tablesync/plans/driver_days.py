"""What drivers did: hours per duty status and day, a report line per day, and the duty status behind safety events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions import local_date, ref_id, utc_date
from tablesync.functions.json_refs import UNKNOWN_DRIVER_ID
from tablesync.functions.times import FLEET_TIME_ZONE, local_midnight
from tablesync.operators import latest_per_key
from tablesync.operators.timeline import nearest_earlier
from tablesync.plans.devices import device_names
from tablesync.plans.duty_logs import _DRIVER, _ref_id_sql, filter_event_type, project_drivers
from tablesync.session import read_table

DRIVING = "D"
_MICROS_PER_HOUR = 3_600_000_000
# Entities counted per driver and day, and the column of each.
DAY_COUNTS = {"Trip": "trips", "DVIRLog": "inspections", "ExceptionEvent": "safety_events", "DutyStatusViolation": "violations"}


def _is_driver(driver_id: str) -> Column:
    return F.col(driver_id).isNotNull() & (F.col(driver_id) != F.lit(UNKNOWN_DRIVER_ID))


def duty_changes(logs: DataFrame) -> DataFrame:
    """Changes of duty status: ``driver_id, since, id, status``.

    A log's greatest version counts (as text, NULL lowest), whatever the others say.
    """
    latest = latest_per_key(logs.select("id", "version", "driver", "dateTime", "status", "eventType"), ["id"], ["version"])
    changes = filter_event_type(latest, 1).where(F.col("status").isNotNull())
    return changes.select(ref_id("driver").alias("driver_id"), F.col("dateTime").alias("since"), "id", "status").where(_is_driver("driver_id"))


def duty_hours(logs: DataFrame, tz: str = FLEET_TIME_ZONE) -> DataFrame:
    """Hours per driver, local day and duty status.

    A status holds until the driver's next change, however far off; the last one is
    still open and isn't counted. Time is cut at local midnight.
    """
    changes = nearest_earlier(duty_changes(logs), "driver_id", utc_date("since"), ["since", "id"], F.col("since"), "until", backwards=True)
    held = changes.where(F.col("until") > F.col("since"))
    day = F.explode(F.sequence(local_date("since", tz), local_date("until", tz)))
    parts = held.select("driver_id", "status", "since", "until", day.alias("local_date"))
    end = F.least("until", local_midnight(F.date_add("local_date", 1), tz))
    start = F.greatest("since", local_midnight("local_date", tz))
    spent = parts.withColumn("_micros", F.unix_micros(end) - F.unix_micros(start))
    total = spent.groupBy("driver_id", "local_date", "status").agg(F.sum("_micros").alias("_micros")).where(F.col("_micros") > 0)
    return total.select("driver_id", "local_date", "status", (F.col("_micros") / _MICROS_PER_HOUR).alias("hours"))


def day_report(feed: DataFrame, logs: DataFrame, users: DataFrame, tz: str = FLEET_TIME_ZONE) -> DataFrame:
    """One line per driver and local day: driving hours, and the distinct records of each kind."""
    driver = F.when(F.col("entity") == "DutyStatusViolation", F.col("user.id")).otherwise(ref_id("driver"))
    records = feed.where(F.col("entity").isin(list(DAY_COUNTS))).select(
        driver.alias("driver_id"), local_date("dateTime", tz).alias("local_date"), "entity", "id"
    )
    distinct = records.where(_is_driver("driver_id")).distinct()
    counts = distinct.groupBy("driver_id", "local_date").agg(
        *[F.count_if(F.col("entity") == kind).alias(name) for kind, name in DAY_COUNTS.items()]
    )
    driving = duty_hours(logs, tz).where(F.col("status") == DRIVING).select("driver_id", "local_date", F.col("hours").alias("driving_hours"))
    names = project_drivers(users).select("driver_id", F.col("full_name").alias("driver_name"))
    days = counts.join(driving, ["driver_id", "local_date"], "full_outer").join(names, "driver_id", "left")
    filled = days.fillna(0, ["driving_hours", *DAY_COUNTS.values()])
    return filled.select("driver_id", "local_date", "driver_name", "driving_hours", *DAY_COUNTS.values())


def safety_events(feed: DataFrame, logs: DataFrame, users: DataFrame) -> DataFrame:
    """Every safety exception once, with names and the duty status in force at that moment.

    The status is that of the driver's last change at or before the event; what isn't
    found is NULL.
    """
    events = feed.where(F.col("entity") == "ExceptionEvent").distinct().select(
        F.col("id").alias("event_id"), F.col("dateTime").alias("event_time"), F.col("rule.id").alias("rule_id"),
        ref_id("driver").alias("driver_id"), ref_id("device").alias("device_id"),
    )
    # On one line, with changes before the events of the same moment.
    changes = duty_changes(logs).select(
        "driver_id", F.col("since").alias("event_time"), F.col("id").alias("event_id"), F.lit(0).alias("_kind"), F.struct("status", "since").alias("_duty")
    )
    line = events.withColumn("_kind", F.lit(1)).unionByName(changes, allowMissingColumns=True)
    dated = nearest_earlier(line, "driver_id", utc_date("event_time"), ["event_time", "_kind", "event_id"], F.col("_duty"), "_in_force")
    names = project_drivers(users).select("driver_id", F.col("full_name").alias("driver_name"))
    named = dated.where(F.col("_kind") == 1).join(names, "driver_id", "left").join(device_names(feed), "device_id", "left")
    return named.select(
        "event_id", "event_time", "rule_id", "driver_id", "driver_name", "device_id", "device_name",
        F.col("_in_force.status").alias("duty_status"), F.col("_in_force.since").alias("duty_since"),
    )


# ---------------------------------------------------------------------------
# Table-level entry points.


def driver_duty_hours_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Hours each driver spent in each duty status per local day."""
    return duty_hours(read_table(spark, root, "hos_logs"))


def driver_day_report(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's day on one line."""
    return day_report(*(read_table(spark, root, name) for name in ("fleet_feed", "hos_logs", "fleet_users")))


def safety_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Every safety exception with the duty status in force at that moment."""
    return safety_events(*(read_table(spark, root, name) for name in ("fleet_feed", "hos_logs", "fleet_users")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the tables registered by name; the tests
# run each statement beside its query and compare the rows.

_CHANGES = f"""
changes AS MATERIALIZED (
  SELECT * FROM (
    SELECT {_DRIVER} AS driver_id, id, status, eventType, dateTime AS since,
           row_number() OVER (PARTITION BY id ORDER BY version DESC NULLS LAST) AS rn
    FROM hos_logs)
  WHERE rn = 1 AND eventType = 1 AND status IS NOT NULL AND driver_id <> 'UnknownDriverId')
"""

_HOURS = f"""
{_CHANGES}, held AS (
  SELECT *, lead(since) OVER (PARTITION BY driver_id ORDER BY since, id) AS until FROM changes),
parts AS (
  SELECT *, CAST(unnest(generate_series(CAST(CAST(timezone('America/Toronto', since) AS DATE) AS TIMESTAMP),
                                        timezone('America/Toronto', until), INTERVAL 1 DAY)) AS DATE) AS local_date
  FROM held WHERE until > since),
hours AS (
  SELECT driver_id, local_date, status,
         sum(epoch_us(least(until, timezone('America/Toronto', CAST(local_date + 1 AS TIMESTAMP))))
             - epoch_us(greatest(since, timezone('America/Toronto', CAST(local_date AS TIMESTAMP))))) / 3.6e9 AS hours
  FROM parts GROUP BY ALL HAVING hours > 0)
"""

DUTY_HOURS_SQL = f"WITH {_HOURS} SELECT driver_id, local_date, status, hours FROM hours"

DAY_REPORT_SQL = f"""
WITH {_HOURS}, records AS (
  SELECT CASE WHEN entity = 'DutyStatusViolation' THEN "user".id ELSE {_DRIVER} END AS driver_id,
         CAST(timezone('America/Toronto', dateTime) AS DATE) AS local_date, entity, id
  FROM fleet_feed WHERE entity IN ('Trip', 'DVIRLog', 'ExceptionEvent', 'DutyStatusViolation')),
days AS (
  SELECT driver_id, local_date FROM records UNION SELECT driver_id, local_date FROM hours WHERE status = 'D')
SELECT d.driver_id, d.local_date,
       (SELECT any_value(firstName || ' ' || lastName) FROM fleet_users u WHERE u.id = d.driver_id) AS driver_name,
       coalesce((SELECT any_value(hours) FROM hours h WHERE h.driver_id = d.driver_id AND h.local_date = d.local_date AND h.status = 'D'), 0) AS driving_hours,
       count(DISTINCT r.id) FILTER (WHERE entity = 'Trip') AS trips,
       count(DISTINCT r.id) FILTER (WHERE entity = 'DVIRLog') AS inspections,
       count(DISTINCT r.id) FILTER (WHERE entity = 'ExceptionEvent') AS safety_events,
       count(DISTINCT r.id) FILTER (WHERE entity = 'DutyStatusViolation') AS violations
FROM days d LEFT JOIN records r ON r.driver_id = d.driver_id AND r.local_date = d.local_date
WHERE d.driver_id <> 'UnknownDriverId' GROUP BY ALL
"""

SAFETY_EVENTS_SQL = f"""
WITH {_CHANGES}, last_changes AS (
  SELECT driver_id, since, arg_max(status, id) AS status FROM changes GROUP BY ALL),
names AS (
  SELECT id, name FROM (
    SELECT id, name, row_number() OVER (PARTITION BY id ORDER BY dateTime DESC, name DESC NULLS LAST) AS rn
    FROM fleet_feed WHERE entity = 'Device') WHERE rn = 1),
events AS (
  SELECT id AS event_id, dateTime AS event_time, rule.id AS rule_id, {_DRIVER} AS driver_id, {_ref_id_sql("device")} AS device_id
  FROM (SELECT DISTINCT * FROM fleet_feed WHERE entity = 'ExceptionEvent'))
SELECT e.event_id, e.event_time, e.rule_id, e.driver_id, u.firstName || ' ' || u.lastName AS driver_name,
       e.device_id, n.name AS device_name, c.status AS duty_status, c.since AS duty_since
FROM events e ASOF LEFT JOIN last_changes c ON e.driver_id = c.driver_id AND e.event_time >= c.since
LEFT JOIN fleet_users u ON u.id = e.driver_id LEFT JOIN names n ON n.id = e.device_id
"""
