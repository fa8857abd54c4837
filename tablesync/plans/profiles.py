"""HR profiles and groups: change logs applied to current-state tables.

The loader appends every version of a profile or group to a change log with
its load time (``_synced``) and a tombstone flag (``_deleted``). The current
table holds each id's newest version: profiles drop tombstoned and excluded
ids, groups keep tombstones with their flag. Keys absent from the live winners
are hard-deleted, so the result never depends on the previous table. After a
refresh the log is pruned below one table-wide retention floor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.operators import latest_per_key, prune_history
from tablesync.session import new_work_dir, read_table, table_path
from tablesync.sources.tables import drain_staging, written

# HR system accounts that are never mirrored into the profile table.
EXCLUDED_PROFILE_IDS = [
    "00000000-0000-4000-8000-00000000a001",
    "00000000-0000-4000-8000-00000000a002",
]
# Columns returned by the profile queries; written tables keep all 61 log columns.
PROFILE_SUMMARY_COLUMNS = [
    "id", "_synced", "_deleted", "updated_at", "created_at", "employee_id", "employee_type",
    "user_status", "start_date", "departure_date", "first_name", "last_name", "full_name",
    "preferred_name", "email", "mobile_phone", "home_city", "office_city", "salary_guid",
    "salary_yearly_amount",
]
# Group type that marks work locations.
WORK_LOCATION_TYPE = "work_location"
# How many recently updated profiles the HR extract fetches (8 pages of 50).
RECENT_PROFILE_LIMIT = 400


def current_versions(log: DataFrame, key: str = "id", synced: str = "_synced") -> DataFrame:
    """Each id's winning version: greatest load time, NULL load time ranking last."""
    return latest_per_key(log, [key], [synced])


def live_winners(winners: DataFrame, exclude: Sequence[str] = EXCLUDED_PROFILE_IDS) -> DataFrame:
    """Winning versions whose ``_deleted`` is false (true or NULL removes the id) and id not excluded."""
    return winners.where((F.col("_deleted") == F.lit(False)) & ~F.col("id").isin(list(exclude)))


def live_profiles(log: DataFrame, exclude: Sequence[str] = EXCLUDED_PROFILE_IDS) -> DataFrame:
    """Current profile table: winners whose ``_deleted`` is false and id not excluded.

    Ranking happens before filtering, so a newest tombstone (or NULL flag)
    removes the id even when older versions were live.
    """
    return live_winners(current_versions(log), exclude)


def current_groups(log: DataFrame) -> DataFrame:
    """Current group table: every id's winning version, tombstones kept."""
    return current_versions(log)


def groups_of_type(log: DataFrame, group_type: str = WORK_LOCATION_TYPE) -> DataFrame:
    """Ids of current groups of one type (exact, case-sensitive)."""
    versions = current_groups(log.select("id", "_synced", "group_type_id"))
    return versions.where(F.col("group_type_id") == F.lit(group_type)).select("id")


def recent_profiles(log: DataFrame, limit: int = RECENT_PROFILE_LIMIT) -> DataFrame:
    """The ``limit`` current profiles updated most recently, ranked (NULL last, ties by id)."""
    order = [F.col("updated_at").desc_nulls_last(), F.col("id").asc()]
    columns = ["id", "updated_at", "user_status", "first_name", "last_name", "email"]
    top = current_versions(log.select(*columns, "_synced")).orderBy(*order).limit(limit)
    # The ranking window runs over the bounded top list only.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *columns)


def version_stats(log: DataFrame) -> DataFrame:
    """Per profile: versions, distinct loads, first and last load, newest tombstone flag."""
    return log.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("_synced").alias("loads"),
        F.min("_synced").alias("first_synced"),
        F.max("_synced").alias("last_synced"),
        F.max_by(F.struct(F.col("_deleted").alias("flag")), F.struct("_synced")).getField("flag").alias("tombstone"),
    )


def validity_periods(log: DataFrame, values: Sequence[str] = ("user_status", "employee_type")) -> DataFrame:
    """How long each profile held the same values: one row per unbroken run of live versions.

    A period runs from the load time of its first version to that of the profile's
    next version after it, live or not, and stays open without one. A tombstone or
    a NULL flag ends the profile until a later live version. Copies of a version
    (same id and load time) count once. NULL values equal each other.
    """
    versions = log.select("id", "_synced", "_deleted", *values).dropDuplicates(["id", "_synced"])
    in_order = Window.partitionBy("id").orderBy("_synced")
    live = F.coalesce(~F.col("_deleted"), F.lit(False))
    held = F.struct(live.alias("live"), *values)
    dated = versions.select(
        "id", "_synced", *values, live.alias("_live"), F.lead("_synced").over(in_order).alias("_next"),
        held.eqNullSafe(F.lag(held).over(in_order)).alias("_same"),
    )
    run = F.count_if(~F.col("_same")).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    periods = dated.withColumn("_run", run).where("_live").groupBy("id", "_run", *values).agg(
        F.min("_synced").alias("valid_from"),
        F.max_by(F.struct("_next"), "_synced").getField("_next").alias("valid_to"),
        F.count(F.lit(1)).alias("versions"),
    )
    return periods.select("id", "valid_from", "valid_to", *values, "versions")


def team_links(profiles: DataFrame) -> DataFrame:
    """A profile's group links in order, from its ``team_positions`` JSON array."""
    teams = F.from_json("team_positions", "array<struct<team:string,title:string>>")
    return profiles.select(F.col("id").alias("profile_id"), F.posexplode_outer(teams).alias("link_pos", "_link")).where(
        F.col("_link").isNotNull()
    ).select("profile_id", F.col("link_pos").cast("int").alias("link_pos"), F.col("_link.team").alias("group_id"))


def work_locations(profiles: DataFrame, group_log: DataFrame) -> DataFrame:
    """Each profile's group links that are work locations, in order; the last is the main one."""
    locations = current_groups(group_log).where(F.col("group_type_id") == F.lit(WORK_LOCATION_TYPE)).select(
        F.col("id").alias("group_id"), F.col("title").alias("location_title")
    )
    kept = team_links(profiles).join(locations, on="group_id", how="inner")
    # One profile's links come from one array, so each window partition is small.
    last = F.max("link_pos").over(Window.partitionBy("profile_id"))
    return kept.select(
        "profile_id", "link_pos", "group_id", "location_title", (F.col("link_pos") == last).alias("is_main")
    )


# ---------------------------------------------------------------------------
# Table-level entry points.


def _profiles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "profile_log")


def _groups(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "group_log")


def refresh_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The current profile table (summary columns), written before its change log is pruned."""
    work = new_work_dir(spark, "profiles")
    run_profile_refresh(spark, table_path(root, "profile_log"), f"{work}/table", f"{work}/log")
    return spark.read.parquet(f"{work}/table").select(*PROFILE_SUMMARY_COLUMNS)


def refresh_groups(spark: SparkSession, root: str) -> DataFrame:
    """The current group table, written before its change log is pruned."""
    work = new_work_dir(spark, "groups")
    run_group_refresh(spark, table_path(root, "group_log"), f"{work}/table", f"{work}/log")
    return spark.read.parquet(f"{work}/table")


def prune_profile_history(spark: SparkSession, root: str) -> DataFrame:
    """The pruned profile change log as written (summary columns)."""
    return written(prune_history(_profiles(spark, root), "id"), "profile-log").select(*PROFILE_SUMMARY_COLUMNS)


def prune_group_history(spark: SparkSession, root: str) -> DataFrame:
    """Group change log after pruning."""
    return prune_history(_groups(spark, root), "id")


def top_recent_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The 400 most recently updated current profiles."""
    return recent_profiles(_profiles(spark, root))


def group_ids_of_type(spark: SparkSession, root: str) -> DataFrame:
    """Ids of current work-location groups."""
    return groups_of_type(_groups(spark, root))


def profile_version_stats(spark: SparkSession, root: str) -> DataFrame:
    """Change-log audit per profile."""
    return version_stats(_profiles(spark, root))


def profile_history(spark: SparkSession, root: str) -> DataFrame:
    """Each employee's status and employment type over time, as validity periods."""
    return validity_periods(_profiles(spark, root))


def resolve_work_locations(spark: SparkSession, root: str) -> DataFrame:
    """Work-location links of every current profile, with the main location marked."""
    log = _profiles(spark, root).select("id", "_synced", "_deleted", "team_positions")
    return work_locations(live_profiles(log), _groups(spark, root))


def drain_profile_groups(spark: SparkSession, root: str) -> DataFrame:
    """The profile-to-group table after its staging table, here the group change log, was drained into it."""
    work, staging = new_work_dir(spark, "profile-groups"), _groups(spark, root)
    drained = drain_staging(staging, f"{work}/table", f"{work}/staging")
    return spark.read.parquet(f"{work}/table") if drained else staging


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the tables registered by name; the tests
# run each statement beside its query and compare the rows.

_SUMMARY = ", ".join(PROFILE_SUMMARY_COLUMNS)
_WINNERS = "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _synced DESC NULLS LAST) AS rn FROM {t}) WHERE rn = 1"

LIVE_PROFILES_SQL = f"""
SELECT {_SUMMARY} FROM ({_WINNERS.format(t="profile_log")})
WHERE _deleted = false AND id NOT IN ('00000000-0000-4000-8000-00000000a001', '00000000-0000-4000-8000-00000000a002')
"""

CURRENT_GROUPS_SQL = _WINNERS.format(t="group_log")

_FLOOR = "(SELECT min(w) FROM (SELECT max(_synced) AS w FROM {t} GROUP BY id))"

PRUNED_PROFILE_LOG_SQL = f"""
SELECT {_SUMMARY} FROM profile_log
WHERE _synced IS NULL OR {_FLOOR.format(t="profile_log")} IS NULL OR _synced >= {_FLOOR.format(t="profile_log")}
"""

PRUNED_GROUP_LOG_SQL = f"""
SELECT * FROM group_log
WHERE _synced IS NULL OR {_FLOOR.format(t="group_log")} IS NULL OR _synced >= {_FLOOR.format(t="group_log")}
"""

RECENT_PROFILES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY updated_at DESC NULLS LAST, id) AS INTEGER) AS rank,
       id, updated_at, user_status, first_name, last_name, email
FROM ({_WINNERS.format(t="profile_log")})
ORDER BY updated_at DESC NULLS LAST, id LIMIT 400
"""

WORK_LOCATION_GROUP_IDS_SQL = f"""
SELECT id FROM ({_WINNERS.format(t="group_log")}) WHERE group_type_id = 'work_location'
"""

PROFILE_VERSION_STATS_SQL = """
SELECT id, count(*) AS versions, count(DISTINCT _synced) AS loads, min(_synced) AS first_synced,
       max(_synced) AS last_synced,
       max(CASE WHEN rn = 1 THEN CAST(_deleted AS INTEGER) END) = 1 AS tombstone
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _synced DESC NULLS LAST) AS rn FROM profile_log)
GROUP BY id
"""

PROFILE_PERIODS_SQL = """
WITH versions AS (SELECT DISTINCT ON (id, _synced) id, _synced, coalesce(NOT _deleted, false) AS live, user_status, employee_type FROM profile_log),
numbered AS (
  SELECT *, lead(_synced) OVER w AS next_synced, row_number() OVER w AS place,
         row_number() OVER (PARTITION BY id, live, user_status, employee_type ORDER BY _synced) AS place_among_equals
  FROM versions WINDOW w AS (PARTITION BY id ORDER BY _synced))
SELECT id, min(_synced) AS valid_from, CASE WHEN count(next_synced) = count(*) THEN max(next_synced) END AS valid_to,
       user_status, employee_type, count(*) AS versions
FROM numbered WHERE live GROUP BY id, user_status, employee_type, place - place_among_equals
"""


# ---------------------------------------------------------------------------
# Runs: write the current table, then prune the change log.


def run_profile_refresh(
    spark: SparkSession, log_path: str, table_path: str, pruned_log_path: str,
    exclude: Sequence[str] = EXCLUDED_PROFILE_IDS,
) -> bool:
    """Write the current profile table (all log columns), then the pruned log.

    The prune is skipped when the log has no winners. Returns whether it ran.
    """
    from tablesync.sources.tables import overwrite_table

    log = spark.read.parquet(log_path)
    overwrite_table(live_profiles(log, exclude), table_path)
    if log.where(F.col("_synced").isNotNull()).isEmpty():
        return False
    overwrite_table(prune_history(log, "id"), pruned_log_path)
    return True


def run_group_refresh(spark: SparkSession, log_path: str, table_path: str, pruned_log_path: str) -> bool:
    """Write the current group table, then the log pruned below the oldest winning load time."""
    from tablesync.sources.tables import overwrite_table

    log = spark.read.parquet(log_path)
    overwrite_table(current_groups(log), table_path)
    if log.where(F.col("_synced").isNotNull()).isEmpty():
        return False
    overwrite_table(prune_history(log, "id"), pruned_log_path)
    return True
