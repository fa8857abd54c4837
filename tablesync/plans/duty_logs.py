"""Hours-of-service duty logs and telematics users.

Duty logs land as raw API records whose ``driver`` and ``device`` are JSON
text (an object with an id, a bare string, ``{}`` or NULL). The refresh
flattens the last days of logs into the duty-log table with UTC and local
time; audits count logs per driver and day and find repeated or orphan logs.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.functions import local_date, local_time_text, ref_id, utc_date
from tablesync.functions.times import FLEET_TIME_ZONE
from tablesync.operators import latest_per_key
from tablesync.session import new_work_dir, read_table, table_path
from tablesync.sources.tables import written

# Default run time of the scheduled refresh and how far back it reads logs.
DEFAULT_AS_OF = datetime(2024, 12, 31, 12, 0, 0, tzinfo=timezone.utc)
LOG_LOOKBACK = timedelta(days=4)

# Log fields copied into the duty-log table as log_<field>.
COPIED_FIELDS = [
    "origin", "state", "malfunction", "version", "sequence", "eventRecordStatus", "eventCode",
    "eventType", "deferralStatus", "deferralMinutes", "isIgnored", "eventCheckSum", "isTransitioning",
]
DUTY_LOG_COLUMNS = [
    "driver_id", "log_id", "log_datetime_local", "log_datetime_utc", "device_id", "device_status",
    *[f"log_{f}" for f in COPIED_FIELDS],
]
# Fields a duty-log row must have to be loaded, in reporting order.
REQUIRED_FIELDS = ["log_id", "driver_id", "device_id", "log_datetime_utc"]


def with_driver_id(logs: DataFrame) -> DataFrame:
    return logs.withColumn("driver_id", ref_id("driver"))


def project_duty_logs(logs: DataFrame, tz: str = FLEET_TIME_ZONE) -> DataFrame:
    """Flatten logs: driver and device ids, UTC and local time, copied fields."""
    return logs.select(
        ref_id("driver").alias("driver_id"),
        F.col("id").alias("log_id"),
        local_time_text("dateTime", tz).alias("log_datetime_local"),
        F.col("dateTime").alias("log_datetime_utc"),
        ref_id("device").alias("device_id"),
        F.col("status").alias("device_status"),
        *[F.col(f).alias(f"log_{f}") for f in COPIED_FIELDS],
    )


def logs_since(logs: DataFrame, as_of: datetime = DEFAULT_AS_OF, lookback: timedelta = LOG_LOOKBACK) -> DataFrame:
    """Logs at or after ``as_of - lookback`` (no upper bound: late edits count)."""
    return logs.where(F.col("dateTime") >= F.lit(as_of - lookback))


def filter_event_type(logs: DataFrame, value: int = 1) -> DataFrame:
    """Keep logs of one event type; a missing type is dropped."""
    return logs.where(F.col("eventType") == F.lit(value))


def validate_duty_logs(projected: DataFrame) -> DataFrame:
    """Add ``reasons`` (required fields that are NULL, in order) and ``rejected``."""
    reasons = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_FIELDS]))
    return projected.withColumn("reasons", reasons).withColumn("rejected", F.size("reasons") > 0).select(
        *DUTY_LOG_COLUMNS, "rejected", "reasons"
    )


def project_drivers(users: DataFrame) -> DataFrame:
    """Driver table from telematics users, drivers and non-drivers alike."""
    return users.select(
        F.col("id").alias("driver_id"),
        F.concat(F.col("firstName"), F.lit(" "), F.col("lastName")).alias("full_name"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        F.col("employeeNo").alias("guid"),
        F.col("licenseNumber").alias("license_number"),
        F.col("name").alias("email"),
        F.col("isDriver"),
    )


def daily_log_counts(logs: DataFrame, tz: str = FLEET_TIME_ZONE) -> DataFrame:
    """Distinct log versions (and drive-status ones) per driver and local day.

    Copies of a log version are identical, so versions are first reduced per
    raw driver text and day; the JSON reference is parsed only once per
    (text, day) group and the counts are then summed per driver id. Every step
    aggregates map-side, so a pool account holding a large share of the logs
    is combined before the shuffle.
    """
    base = logs.select(
        "driver", local_date("dateTime", tz).alias("local_date"), "id", "version",
        F.coalesce(F.col("status") == F.lit("D"), F.lit(False)).alias("_drive"),
    ).where(F.col("driver").isNotNull())
    versions = base.groupBy("driver", "local_date", "id", "version").agg(F.max("_drive").alias("_drive"))
    per_text = versions.groupBy("driver", "local_date").agg(
        F.count(F.lit(1)).alias("logs"), F.count_if(F.col("_drive")).alias("drive_logs")
    )
    return (
        per_text.withColumn("driver_id", ref_id("driver"))
        .where(F.col("driver_id").isNotNull())
        .groupBy("driver_id", "local_date")
        .agg(F.sum("logs").alias("logs"), F.sum("drive_logs").alias("drive_logs"))
    )


def last_duty_status(logs: DataFrame) -> DataFrame:
    """Each driver's latest log (ties: greatest log id, then version).

    The latest log is picked per raw driver text first, so the JSON reference
    is parsed once per text, then once more per driver id.
    """
    order = ["dateTime", "log_id", "version"]
    cols = ["driver", F.col("id").alias("log_id"), "dateTime", "status", "state", "version"]
    per_text = latest_per_key(logs.where(F.col("driver").isNotNull()).select(*cols), ["driver"], order)
    with_id = per_text.withColumn("driver_id", ref_id("driver")).where(F.col("driver_id").isNotNull())
    latest = latest_per_key(with_id.drop("driver"), ["driver_id"], order)
    return latest.select("driver_id", "log_id", "dateTime", "status", "state")


def _rows_per_driver(logs: DataFrame) -> DataFrame:
    """Log rows per driver id, counted per raw driver text first (one JSON parse per text)."""
    per_text = logs.where(F.col("driver").isNotNull()).groupBy("driver").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_text.withColumn("driver_id", ref_id("driver"))
        .where(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(F.sum("_n").alias("logs"))
    )


def repeated_logs(logs: DataFrame) -> DataFrame:
    """(id, version) pairs landed more than once, and whether all copies are identical.

    Repeated pairs are found on the narrow (id, version) key first; only their
    rows (a small share of the table) are then grouped by every column to
    count distinct rows (NULL equal to NULL). NULL ids and versions compare as
    values throughout.
    """
    pairs = (
        logs.groupBy("id", "version").agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1)
        .select(F.col("id").alias("_rid"), F.col("version").alias("_rversion"))
    )
    cond = [logs["id"].eqNullSafe(pairs["_rid"]), logs["version"].eqNullSafe(pairs["_rversion"])]
    repeated = logs.join(pairs, cond, "left_semi")
    per_row = repeated.groupBy(*logs.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy("id", "version").agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("_distinct")
    ).select("id", "version", "copies", (F.col("_distinct") == 1).alias("identical"))


def orphan_drivers(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Driver ids in logs matching no telematics user, with their log counts.

    Counts are aggregated before the anti join, so the join sees one row per driver.
    """
    known = users.select(F.col("id").alias("driver_id"))
    return _rows_per_driver(logs).join(known, on="driver_id", how="left_anti")


def distinct_drivers_per_day(logs: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct drivers per UTC day (HyperLogLog++ sketches, merged map-side).

    Raw driver texts are reduced per day first, so each text is parsed once per day.
    """
    per_text = logs.select(utc_date("dateTime").alias("day"), "driver").distinct()
    return per_text.groupBy("day").agg(
        F.approx_count_distinct(ref_id("driver"), relative_error).cast("double").alias("drivers")
    )


def top_drivers(logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` drivers with the most log rows, ranked by count then id.

    Per-driver counts are exact (partial aggregation makes the skewed pool
    account cheap) and the top ``k`` is a bounded take-ordered step.
    """
    counts = _rows_per_driver(logs).withColumn("logs", F.col("logs").cast("double"))
    top = counts.orderBy(F.col("logs").desc(), F.col("driver_id").asc()).limit(k)
    # The ranking window runs over the k rows of the top list only.
    rank = F.row_number().over(Window.orderBy(F.col("logs").desc(), F.col("driver_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "driver_id", "logs")


# ---------------------------------------------------------------------------
# Table-level entry points.


def _logs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hos_logs")


def refresh_driver_logs(spark: SparkSession, root: str) -> DataFrame:
    """The duty-log table as written: the last four days of logs, flattened. The driver table is replaced in the same run."""
    work = new_work_dir(spark, "duty-logs")
    run_driver_log_refresh(spark, table_path(root, "hos_logs"), table_path(root, "fleet_users"), f"{work}/logs", f"{work}/drivers")
    return spark.read.parquet(f"{work}/logs")


def validate_duty_log_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The windowed duty-log rows with reject flags and reasons, read from the table and the rejects kept apart from it."""
    work = new_work_dir(spark, "duty-logs")
    run_driver_log_refresh(
        spark, table_path(root, "hos_logs"), table_path(root, "fleet_users"), f"{work}/logs", f"{work}/drivers", rejects_path=f"{work}/rejects"
    )
    rejects = spark.read.parquet(f"{work}/rejects")
    loaded = spark.read.parquet(f"{work}/logs").withColumns({"rejected": F.lit(False), "reasons": F.array().cast("array<string>")})
    return loaded.select(*rejects.columns).unionByName(rejects)


def refresh_fleet_drivers(spark: SparkSession, root: str) -> DataFrame:
    """The driver table as written, from all telematics users."""
    return written(project_drivers(read_table(spark, root, "fleet_users")), "drivers")


def driver_daily_log_counts(spark: SparkSession, root: str) -> DataFrame:
    """Duty-log volume per driver and local day."""
    return daily_log_counts(_logs(spark, root))


def driver_last_duty_status(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's most recent duty status."""
    return last_duty_status(_logs(spark, root))


def duty_log_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Duty logs landed more than once."""
    return repeated_logs(_logs(spark, root))


def orphan_duty_log_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Driver ids in duty logs that match no telematics user."""
    return orphan_drivers(_logs(spark, root), read_table(spark, root, "fleet_users"))


def approx_distinct_drivers_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct drivers logging each UTC day."""
    return distinct_drivers_per_day(_logs(spark, root))


def approx_top_drivers(spark: SparkSession, root: str) -> DataFrame:
    """The ten drivers with the most duty-log rows."""
    return top_drivers(_logs(spark, root))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the tables registered by name; the tests
# run each statement beside its query and compare the rows.


def _ref_id_sql(c: str) -> str:
    return (
        f"(CASE WHEN json_valid({c}) THEN (CASE json_type({c}) WHEN 'OBJECT' THEN json_extract_string({c}, '$.id') "
        f"WHEN 'VARCHAR' THEN json_extract_string({c}, '$') END) END)"
    )


_DRIVER = _ref_id_sql("driver")
_WINDOW_START = "TIMESTAMPTZ '2024-12-27 12:00:00+00'"
_COPIED = ", ".join(f"{f} AS log_{f}" for f in COPIED_FIELDS)
_PROJECTED = f"""
SELECT {_DRIVER} AS driver_id, id AS log_id,
       strftime(timezone('America/Toronto', dateTime), '%Y-%m-%d %I:%M:%S %p') AS log_datetime_local,
       dateTime AS log_datetime_utc, {_ref_id_sql("device")} AS device_id, status AS device_status, {_COPIED}
FROM hos_logs WHERE dateTime >= {_WINDOW_START}
"""

DUTY_LOG_TABLE_SQL = _PROJECTED

VALIDATED_DUTY_LOGS_SQL = f"""
SELECT * EXCLUDE (reasons), len(reasons) > 0 AS rejected, reasons FROM (
  SELECT *, list_filter([CASE WHEN log_id IS NULL THEN 'log_id' END, CASE WHEN driver_id IS NULL THEN 'driver_id' END,
                         CASE WHEN device_id IS NULL THEN 'device_id' END,
                         CASE WHEN log_datetime_utc IS NULL THEN 'log_datetime_utc' END], lambda x: x IS NOT NULL) AS reasons
  FROM ({_PROJECTED}))
"""

DRIVER_TABLE_SQL = """
SELECT id AS driver_id, firstName || ' ' || lastName AS full_name, firstName AS first_name, lastName AS last_name,
       employeeNo AS guid, licenseNumber AS license_number, name AS email, isDriver
FROM fleet_users
"""

DAILY_LOG_COUNTS_SQL = f"""
SELECT driver_id, local_date, count(*) AS logs, count(*) FILTER (WHERE drive) AS drive_logs FROM (
  SELECT {_DRIVER} AS driver_id, CAST(timezone('America/Toronto', dateTime) AS DATE) AS local_date, id, version,
         bool_or(coalesce(status = 'D', false)) AS drive
  FROM hos_logs GROUP BY ALL)
WHERE driver_id IS NOT NULL GROUP BY driver_id, local_date
"""

LAST_DUTY_STATUS_SQL = f"""
SELECT driver_id, log_id, dateTime, status, state FROM (
  SELECT {_DRIVER} AS driver_id, id AS log_id, dateTime, status, state,
         row_number() OVER (PARTITION BY {_DRIVER} ORDER BY dateTime DESC, id DESC NULLS LAST, version DESC NULLS LAST) AS rn
  FROM hos_logs)
WHERE rn = 1 AND driver_id IS NOT NULL
"""

REPEATED_LOGS_SQL = """
SELECT id, version, count(*) AS copies, count(DISTINCT h) = 1 AS identical
FROM hos_logs h GROUP BY id, version HAVING count(*) > 1
"""

ORPHAN_DRIVERS_SQL = f"""
SELECT driver_id, count(*) AS logs FROM (SELECT {_DRIVER} AS driver_id FROM hos_logs)
WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT id FROM fleet_users) GROUP BY driver_id
"""

TOP_DRIVERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY logs DESC, driver_id) AS INTEGER) AS rank, driver_id, logs FROM (
  SELECT driver_id, CAST(count(*) AS DOUBLE) AS logs FROM (SELECT {_DRIVER} AS driver_id FROM hos_logs)
  WHERE driver_id IS NOT NULL GROUP BY driver_id)
ORDER BY logs DESC, driver_id LIMIT 10
"""


# ---------------------------------------------------------------------------
# Runs


def run_driver_log_refresh(
    spark: SparkSession, logs_path: str, users_path: str, log_table_path: str, driver_table_path: str,
    as_of: datetime = DEFAULT_AS_OF, lookback: timedelta = LOG_LOOKBACK, rejects_path: str | None = None,
    event_type: int | None = None,
) -> None:
    """Replace the duty-log table and the driver table in one run.

    With ``rejects_path`` rows lacking a required field are kept apart with
    their reasons and only the others are loaded; ``event_type`` keeps only
    logs of that type (the variant of the refresh that loads type 1 only).
    """
    from tablesync.sources.tables import load_with_rejects, overwrite_table

    logs = logs_since(spark.read.parquet(logs_path), as_of, lookback)
    if event_type is not None:
        logs = filter_event_type(logs, event_type)
    projected = project_duty_logs(logs)
    if rejects_path is None:
        overwrite_table(projected, log_table_path)
    else:
        load_with_rejects(validate_duty_logs(projected), log_table_path, rejects_path)
    overwrite_table(project_drivers(spark.read.parquet(users_path)), driver_table_path)
