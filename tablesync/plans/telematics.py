"""Telematics feeds: inspections, trips, rule exceptions and per-user violations.

The periodic extract reads a trailing window of landed telematics records,
keeps events of the configured safety rules and known drivers, and hands each
entity to the loader as a batch stamped with the run's ``as_of`` cursor.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions import is_known_reference, iso_utc_text, ref_id, utc_date
from tablesync.operators import latest_batch
from tablesync.session import new_work_dir, read_table, table_path
from tablesync.sources.tables import append_feed_batch

DEFAULT_AS_OF = datetime(2024, 12, 31, 12, 0, 0, tzinfo=timezone.utc)
EVENT_LOOKBACK = timedelta(hours=4)
# Device records are read from a longer window: they change rarely.
DEVICE_LOOKBACK = timedelta(hours=36)
# Exception rules forwarded by the extract: the built-in safety rules, then three custom rule ids.
SAFETY_RULES = [
    "RuleOverspeedPostedId",
    "RuleHardStopId",
    "RuleSharpTurnId",
    "RuleBeltOffId",
    "RuleQuickLaunchId",
    "rX7kq2Vd0Lm4Nw8Pz1Ty6Ab",
    "rQ3hs9Jf5Ku2Ce7Rg0Wx4Mn",
    "rB8vn1Ty6Zp3Lq9Hd2Sk5Gf",
]

FEED_COLUMNS = ["entity", "id", "date_time", "driver", "rule_id", "user_id"]
# Entities the periodic extract forwards, besides the device-status snapshot.
FEED_ENTITIES = ["DVIRLog", "Trip", "ExceptionEvent", "DutyStatusViolation"]


def entity(feed: DataFrame, name: str) -> DataFrame:
    return feed.where(F.col("entity") == F.lit(name))


def in_window(start: datetime, end: datetime | None = None):
    c = F.col("dateTime") >= F.lit(start)
    return c if end is None else c & (F.col("dateTime") <= F.lit(end))


def rule_events(feed: DataFrame, since: datetime, rules: Sequence[str] = SAFETY_RULES) -> DataFrame:
    """Exception events of the listed rules at or after ``since``, known drivers only."""
    return entity(feed, "ExceptionEvent").where(
        in_window(since) & F.col("rule.id").isin(list(rules)) & is_known_reference("driver")
    )


def all_rule_events(feed: DataFrame, rules: Sequence[str] = SAFETY_RULES) -> DataFrame:
    """Exception events of the listed rules with known drivers, with no time bound."""
    return entity(feed, "ExceptionEvent").where(F.col("rule.id").isin(list(rules)) & is_known_reference("driver"))


def project_rule_events(events: DataFrame) -> DataFrame:
    return events.select(
        "id", "dateTime", F.col("rule.id").alias("rule_id"), F.get_json_object("driver", "$.id").alias("driver_id")
    )


def user_violations(feed: DataFrame, users: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Duty-status violations in the window whose user is a known telematics user."""
    violations = entity(feed, "DutyStatusViolation").where(in_window(start, end))
    known = users.select(F.col("id").alias("_uid"))
    return violations.join(known, violations["user.id"] == known["_uid"], "left_semi")


def telematics_feeds(
    feed: DataFrame,
    users: DataFrame,
    status: DataFrame,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = EVENT_LOOKBACK,
    rules: Sequence[str] = SAFETY_RULES,
    with_devices: bool = False,
    with_users: bool = False,
) -> dict[str, DataFrame]:
    """The whole records of one extract run, by entity.

    Inspections and trips in the window with a known driver, exceptions of the listed
    rules since its start, violations of known users, and the last device-status
    snapshot. On request also the devices active from the last 36 hours on, and all
    users, which carry no time.
    """
    start = as_of - lookback
    known = is_known_reference("driver")
    feeds = {name: entity(feed, name).where(in_window(start, as_of) & known) for name in ("DVIRLog", "Trip")}
    feeds["ExceptionEvent"] = rule_events(feed, start, rules)
    feeds["DutyStatusViolation"] = user_violations(feed, users, start, as_of)
    feeds["DeviceStatusInfo"] = latest_batch(status).drop("_batch", "_index", "_synced")
    if with_devices:
        feeds["Device"] = entity(feed, "Device").where(in_window(as_of - DEVICE_LOOKBACK, as_of))
    if with_users:
        feeds["User"] = users
    return feeds


def serialise(records: DataFrame) -> DataFrame:
    """Feed layout: entity, id, ISO UTC time text, raw driver, rule id, user id."""
    return records.select(
        "entity",
        "id",
        iso_utc_text("dateTime").alias("date_time"),
        "driver",
        F.col("rule.id").alias("rule_id"),
        F.col("user.id").alias("user_id"),
    )


def landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line that telematics responses left under ``<root>/<entity>``, read into its fields.

    ``rejected`` marks lines that are no complete JSON object; ``line`` and ``file``
    say what they hold and where they came from. A field that a record lacks is NULL.
    """
    lines = spark.read.text(f"{root.rstrip('/')}/*").select("value", F.col("_metadata.file_path").alias("file"))
    parsed = lines.withColumn("_v", F.try_parse_json("value"))
    whole = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))

    def text(path: str) -> Column:
        return F.when(whole, F.try_variant_get("_v", f"$.{path}", "string"))

    def reference(name: str) -> Column:
        return F.when(whole, ref_id(F.to_json(F.try_variant_get("_v", f"$.{name}", "variant"))))

    return parsed.select(
        F.url_decode(F.element_at(F.split("file", "/"), -2)).alias("entity"), (~whole).alias("rejected"),
        text("id").alias("id"), text("name").alias("name"), text("dateTime").try_cast("timestamp").alias("dateTime"),
        reference("driver").alias("driver_id"), reference("device").alias("device_id"),
        text("rule.id").alias("rule_id"), text("user.id").alias("user_id"), F.col("value").alias("line"), "file",
    )


def exception_counts(feed: DataFrame) -> DataFrame:
    """Daily exception counts per rule, with distinct drivers involved."""
    events = entity(feed, "ExceptionEvent").select(
        F.col("rule.id").alias("rule_id"), utc_date("dateTime").alias("day"), "id", ref_id("driver").alias("_driver")
    )
    return events.groupBy("rule_id", "day").agg(
        F.count_distinct("id").alias("events"), F.count_distinct("_driver").alias("drivers")
    )


# ---------------------------------------------------------------------------
# Table-level entry points.


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fleet_feed")


def extract_telematics(spark: SparkSession, root: str) -> DataFrame:
    """All records of the periodic telematics extract, serialised, as landed in a stamped batch."""
    work = new_work_dir(spark, "telematics")
    paths = [table_path(root, name) for name in ("fleet_feed", "fleet_users", "device_status_log")]
    run_telematics_extract(spark, *paths, work, 1)
    landed = [serialise(spark.read.parquet(f"{work}/{name}")) for name in FEED_ENTITIES]
    return reduce(DataFrame.unionByName, landed)


def telematics_feed_batches(spark: SparkSession, root: str) -> DataFrame:
    """The stamped load rows of one full extract run, users and devices included."""
    work = new_work_dir(spark, "telematics")
    paths = [table_path(root, name) for name in ("fleet_feed", "fleet_users", "device_status_log")]
    run_telematics_extract(spark, *paths, work, 1, with_devices=True, with_users=True)

    def rows(name: str) -> DataFrame:
        landed = spark.read.parquet(f"{work}/{name}")
        key = F.col("device.id") if name == "DeviceStatusInfo" else F.col("id")
        at = iso_utc_text("dateTime") if "dateTime" in landed.columns else F.lit(None).cast("string")
        return landed.select(F.lit(name).alias("entity"), F.col("_batch").cast("bigint").alias("_batch"), "_index", "_synced", key.alias("id"), at.alias("date_time"))

    return reduce(DataFrame.unionByName, [rows(name) for name in (*FEED_ENTITIES, "DeviceStatusInfo", "Device", "User")])


def exception_events_for_rules(spark: SparkSession, root: str) -> DataFrame:
    """Exception events of the configured rules since the window start."""
    return project_rule_events(rule_events(_feed(spark, root), DEFAULT_AS_OF - EVENT_LOOKBACK))


def violations_for_users(spark: SparkSession, root: str) -> DataFrame:
    """Duty-status violations in the window for known users."""
    v = user_violations(_feed(spark, root), read_table(spark, root, "fleet_users"), DEFAULT_AS_OF - EVENT_LOOKBACK, DEFAULT_AS_OF)
    return v.select("id", "dateTime", F.col("user.id").alias("user_id"), "driver")


def exception_counts_by_rule_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily exception counts per rule."""
    return exception_counts(_feed(spark, root))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the tables registered by name; the tests
# run each statement beside its query and compare the rows.

_RULES = ", ".join(f"'{r}'" for r in SAFETY_RULES)
_START = "TIMESTAMPTZ '2024-12-31 08:00:00+00'"
_END = "TIMESTAMPTZ '2024-12-31 12:00:00+00'"
_KNOWN = (
    "coalesce(json_valid(driver) AND (CASE WHEN json_valid(driver) THEN json_type(driver) = 'OBJECT' "
    "AND coalesce(json_extract_string(driver, '$.id') <> 'UnknownDriverId', true) END), false)"
)
_ISO = (
    "strftime(timezone('UTC', dateTime), '%Y-%m-%dT%H:%M:%S') || "
    "CASE WHEN microsecond(timezone('UTC', dateTime)) % 1000000 <> 0 "
    "THEN '.' || lpad(CAST(microsecond(timezone('UTC', dateTime)) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+00:00'"
)

RULE_EVENTS_SQL = f"""
SELECT id, dateTime, rule.id AS rule_id, json_extract_string(driver, '$.id') AS driver_id FROM fleet_feed
WHERE entity = 'ExceptionEvent' AND dateTime >= {_START} AND rule.id IN ({_RULES}) AND {_KNOWN}
"""

USER_VIOLATIONS_SQL = f"""
SELECT id, dateTime, "user".id AS user_id, driver FROM fleet_feed
WHERE entity = 'DutyStatusViolation' AND dateTime BETWEEN {_START} AND {_END}
  AND "user".id IN (SELECT id FROM fleet_users)
"""

TELEMATICS_FEEDS_SQL = f"""
SELECT entity, id, {_ISO} AS date_time, driver, rule.id AS rule_id, "user".id AS user_id FROM fleet_feed
WHERE (entity IN ('DVIRLog', 'Trip') AND dateTime BETWEEN {_START} AND {_END} AND {_KNOWN})
   OR (entity = 'ExceptionEvent' AND dateTime >= {_START} AND rule.id IN ({_RULES}) AND {_KNOWN})
   OR (entity = 'DutyStatusViolation' AND dateTime BETWEEN {_START} AND {_END}
       AND "user".id IN (SELECT id FROM fleet_users))
"""

EXCEPTION_COUNTS_SQL = """
SELECT rule.id AS rule_id, CAST(timezone('UTC', dateTime) AS DATE) AS day, count(DISTINCT id) AS events,
       count(DISTINCT CASE WHEN json_valid(driver) THEN (CASE json_type(driver)
             WHEN 'OBJECT' THEN json_extract_string(driver, '$.id')
             WHEN 'VARCHAR' THEN json_extract_string(driver, '$') END) END) AS drivers
FROM fleet_feed WHERE entity = 'ExceptionEvent' GROUP BY ALL
"""

# Without ``_index``: which row of an entity gets which number is open.
FEED_BATCHES_SQL = f"""
SELECT entity, CAST(1 AS BIGINT) AS _batch, TIMESTAMP '2024-12-31 12:00:00' AS _synced, id, date_time FROM (
  SELECT entity, id, date_time FROM ({TELEMATICS_FEEDS_SQL})
  UNION ALL
  SELECT entity, id, {_ISO} FROM fleet_feed
  WHERE entity = 'Device' AND dateTime BETWEEN TIMESTAMPTZ '2024-12-30 00:00:00+00' AND {_END}
  UNION ALL
  SELECT 'User', id, NULL FROM fleet_users
  UNION ALL
  SELECT 'DeviceStatusInfo', device.id, {_ISO} FROM device_status_log
  WHERE _batch = (SELECT max(_batch) FROM device_status_log))
"""

ALL_RULE_EVENTS_SQL = f"""
SELECT id, dateTime, rule.id AS rule_id, json_extract_string(driver, '$.id') AS driver_id FROM fleet_feed
WHERE entity = 'ExceptionEvent' AND rule.id IN ({_RULES}) AND {_KNOWN}
"""


# ---------------------------------------------------------------------------
# Runs


def run_landed_load(spark: SparkSession, landed_root: str, out_root: str) -> DataFrame:
    """Load landed responses: good records to ``<out_root>/records``, rejected lines with their file's name to ``rejects``.

    Returns one row per line, without its text.
    """
    lines, root = landed_lines(spark, landed_root), out_root.rstrip("/")
    lines.where(~F.col("rejected")).drop("rejected", "line", "file").write.parquet(f"{root}/records")
    lines.where("rejected").select("entity", "file", "line").write.parquet(f"{root}/rejects")
    good = spark.read.parquet(f"{root}/records").withColumn("rejected", F.lit(False))
    bad = spark.read.parquet(f"{root}/rejects").select("entity", F.lit(True).alias("rejected"))
    return good.unionByName(bad, allowMissingColumns=True).select(*lines.drop("line", "file").columns)


def run_telematics_extract(
    spark: SparkSession, feed_path: str, users_path: str, status_path: str, out_root: str, batch: int,
    as_of: datetime = DEFAULT_AS_OF, with_devices: bool = False, with_users: bool = False,
) -> datetime:
    """Append each entity's whole records to its own staging table as one load batch; return the cursor.

    The tables lie in ``<out_root>/<entity>/_batch=<n>``, each with its own gapless
    ``_index``. A retried batch replaces its own partitions.
    """
    tables = (spark.read.parquet(path) for path in (feed_path, users_path, status_path))
    feeds = telematics_feeds(*tables, as_of, with_devices=with_devices, with_users=with_users)
    return append_feed_batch(feeds, out_root, batch, as_of)
