"""Device status snapshots and device names.

Device-status staging holds one snapshot batch every 30 minutes. The snapshot
table is replaced by the latest batch; the location table mirrors the latest
positions with device names; audits report last positions and silent devices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators import latest_batch, latest_per_key, mirror_actions, second_latest_batch
from tablesync.session import new_work_dir, read_table, table_path
from tablesync.sources.tables import replace_with_latest_batch

# What decides between rows of one device in a snapshot, from the most important on.
POSITION_ORDER = ["_index", "_synced", "dateTime", "latitude", "longitude", "is_communicating", "speed"]
LOCATION_COLUMNS = ["device_id", "latitude", "longitude", "is_communicating", "speed", "device_name"]


def device_names(feed: DataFrame) -> DataFrame:
    """Per device id, the name of its latest Device record (ties: greatest name)."""
    devices = feed.where(F.col("entity") == F.lit("Device")).select(F.col("id").alias("device_id"), "dateTime", "name")
    return latest_per_key(devices, ["device_id"], ["dateTime", "name"], columns=["device_id", "name"]).withColumnRenamed(
        "name", "device_name"
    )


def latest_positions(status: DataFrame) -> DataFrame:
    """Devices of the highest batch, one row each: the greatest by ``POSITION_ORDER``, NULL lowest."""
    rows = latest_batch(status).where(F.col("device.id").isNotNull()).select(
        F.col("device.id").alias("device_id"),
        "_index",
        "_synced",
        "dateTime",
        "latitude",
        "longitude",
        F.col("isDeviceCommunicating").alias("is_communicating"),
        "speed",
    )
    return latest_per_key(rows, ["device_id"], POSITION_ORDER).drop("_index", "_synced", "dateTime")


def named_positions(status: DataFrame, feed: DataFrame) -> DataFrame:
    """Latest positions with device names: the rows the location table must hold."""
    return latest_positions(status).join(device_names(feed), on="device_id", how="left").select(*LOCATION_COLUMNS)


def last_positions(status: DataFrame) -> DataFrame:
    """Every device's last known row across all snapshots.

    Greatest load time wins, then greatest batch (NULL lowest), then greatest index.
    """
    rows = status.where(F.col("device.id").isNotNull()).select(
        F.col("device.id").alias("device_id"),
        "latitude",
        "longitude",
        F.col("isDeviceCommunicating").alias("is_communicating"),
        "speed",
        F.col("_synced").alias("last_synced"),
        "_batch",
        "_index",
    )
    return latest_per_key(rows, ["device_id"], ["last_synced", "_batch", "_index"]).drop("_batch", "_index")


def snapshot_changes(status: DataFrame) -> DataFrame:
    """Update, insert and delete actions from the previous snapshot to the latest one."""
    new = latest_batch(status).select(F.col("device.id").alias("device_id"))
    old = second_latest_batch(status).select(F.col("device.id").alias("device_id"))
    return mirror_actions(old, new, "device_id")


def latest_sync_rows(status: DataFrame) -> DataFrame:
    """All rows loaded at the newest load time, whatever their batch."""
    return status.where(F.col("_synced") == status.agg(F.max("_synced")).scalar())


# ---------------------------------------------------------------------------
# Table-level entry points.


def _status(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "device_status_log")


def sync_device_locations(spark: SparkSession, root: str) -> DataFrame:
    """The mirrored location table as written: latest named device positions."""
    path = new_work_dir(spark, "locations")
    run_location_sync(spark, table_path(root, "device_status_log"), table_path(root, "fleet_feed"), None, path)
    return spark.read.parquet(path)


def non_communicating_devices(spark: SparkSession, root: str) -> DataFrame:
    """Devices of the newest snapshot that are not communicating."""
    rows = named_positions(_status(spark, root), read_table(spark, root, "fleet_feed"))
    return rows.where(~F.coalesce(F.col("is_communicating"), F.lit(False))).select(
        "device_id", "device_name", "is_communicating"
    )


def device_last_position(spark: SparkSession, root: str) -> DataFrame:
    """Last known position of every device."""
    return last_positions(_status(spark, root))


def device_mirror_actions(spark: SparkSession, root: str) -> DataFrame:
    """Actions turning the previous device snapshot into the latest one."""
    return snapshot_changes(_status(spark, root))


def refresh_device_status_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot table as replaced by the latest batch, before staging is pruned; empty staging changes nothing."""
    work, staging = new_work_dir(spark, "device-status"), _status(spark, root)
    replaced = replace_with_latest_batch(spark, staging, f"{work}/table", f"{work}/stage")
    return spark.read.parquet(f"{work}/table") if replaced else staging


def device_status_pruned_staging(spark: SparkSession, root: str) -> DataFrame:
    """Device-status staging as pruned after the snapshot table was replaced: the last batch, and rows without one."""
    work, staging = new_work_dir(spark, "device-status"), _status(spark, root)
    replaced = replace_with_latest_batch(spark, staging, f"{work}/table", f"{work}/stage")
    return spark.read.parquet(f"{work}/stage") if replaced else staging


def device_status_latest_sync(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows tied on the newest load time."""
    return latest_sync_rows(_status(spark, root))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the tables registered by name; the tests
# run each statement beside its query and compare the rows.

_LATEST_BATCH = "SELECT * FROM device_status_log WHERE _batch = (SELECT max(_batch) FROM device_status_log)"

_NAMED_POSITIONS = f"""
WITH flat AS MATERIALIZED (
  SELECT device.id AS device_id, _index, _synced, dateTime, latitude, longitude, isDeviceCommunicating AS is_communicating, speed
  FROM ({_LATEST_BATCH})),
src AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY _index DESC NULLS LAST, _synced DESC NULLS LAST, dateTime DESC NULLS LAST,
    latitude DESC NULLS LAST, longitude DESC NULLS LAST, is_communicating DESC NULLS LAST, speed DESC NULLS LAST) AS rn FROM flat WHERE device_id IS NOT NULL),
names AS (
  SELECT id AS device_id, name AS device_name FROM (
    SELECT id, name, row_number() OVER (PARTITION BY id ORDER BY dateTime DESC, name DESC NULLS LAST) AS rn
    FROM fleet_feed WHERE entity = 'Device') WHERE rn = 1)
SELECT s.device_id, latitude, longitude, is_communicating, speed, n.device_name
FROM src s LEFT JOIN names n ON s.device_id = n.device_id WHERE s.rn = 1
"""

NAMED_POSITIONS_SQL = _NAMED_POSITIONS

NON_COMMUNICATING_SQL = f"""
SELECT device_id, device_name, is_communicating FROM ({_NAMED_POSITIONS})
WHERE is_communicating IS NULL OR NOT is_communicating
"""

LAST_POSITIONS_SQL = """
WITH flat AS MATERIALIZED (
  SELECT device.id AS device_id, latitude, longitude, isDeviceCommunicating AS is_communicating, speed,
         _synced AS last_synced, _batch, _index FROM device_status_log)
SELECT device_id, latitude, longitude, is_communicating, speed, last_synced FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY last_synced DESC NULLS LAST, _batch DESC NULLS LAST,
                                                           _index DESC NULLS LAST) AS rn
  FROM flat WHERE device_id IS NOT NULL)
WHERE rn = 1
"""

SNAPSHOT_CHANGES_SQL = """
WITH d AS MATERIALIZED (SELECT _batch, device.id AS device_id FROM device_status_log),
b AS (SELECT DISTINCT _batch FROM d WHERE _batch IS NOT NULL),
top AS (SELECT max(_batch) AS v FROM b),
sec AS (SELECT max(_batch) AS v FROM b WHERE _batch < (SELECT v FROM top)),
n AS (SELECT DISTINCT device_id FROM d WHERE _batch = (SELECT v FROM top) AND device_id IS NOT NULL),
o AS (SELECT DISTINCT device_id FROM d WHERE _batch = (SELECT v FROM sec) AND device_id IS NOT NULL)
SELECT coalesce(n.device_id, o.device_id) AS device_id,
       CASE WHEN n.device_id IS NOT NULL AND o.device_id IS NOT NULL THEN 'update'
            WHEN n.device_id IS NOT NULL THEN 'insert' ELSE 'delete' END AS action
FROM n FULL OUTER JOIN o ON n.device_id = o.device_id
"""

LATEST_SNAPSHOT_SQL = _LATEST_BATCH

PRUNED_DEVICE_STATUS_SQL = """
SELECT * FROM device_status_log
WHERE _batch IS NULL OR _batch = (SELECT max(_batch) FROM device_status_log)
"""

LATEST_SYNC_ROWS_SQL = "SELECT * FROM device_status_log WHERE _synced = (SELECT max(_synced) FROM device_status_log)"


# ---------------------------------------------------------------------------
# Runs


def run_location_sync(
    spark: SparkSession, status_path: str, feed_path: str, previous_path: str | None, new_path: str
) -> DataFrame:
    """Write the location table's next state and return the update/insert/delete actions.

    The new table equals the named latest positions whatever it held before;
    an empty source empties it.
    """
    from tablesync.operators import mirror_sync
    from tablesync.sources.tables import overwrite_table

    source = named_positions(spark.read.parquet(status_path), spark.read.parquet(feed_path))
    previous = spark.read.parquet(previous_path) if previous_path else source.limit(0)
    state, actions = mirror_sync(previous, source, "device_id")
    overwrite_table(state, new_path)
    return actions
