"""Time-off requests: staging feeds, the current table, soft deletes and audits.

The HR extract lands two feeds in one staging table: 'rolling' (recently
updated requests, hourly) and 'full' (the whole report, daily). The refresh
applies the highest rolling batch to the current table by ``record_id`` and
then flags in-scope requests that are missing from the highest full batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators import (
    batch_stats,
    latest_batch_per_feed,
    latest_per_key,
    max_of,
    merge_upsert,
    prune_old_batches_per_feed,
    reconcile_soft_deletes,
    retype_column,
)
from tablesync.session import new_work_dir, read_table, table_path
from tablesync.sources.keyed import KeyedTable
from tablesync.sources.tables import written

FEEDS = ("rolling", "full")
# Requests submitted after this day (compared as text) are checked against the full report.
SOFT_DELETE_CUTOFF = "2024-01-01"
KEY = "record_id"

# The 18 time-off columns shared by staging (after 'feed') and the current table.
TIME_OFF_COLUMNS = [
    "_batch", "_index", "_synced", "legal_first_name", "approved", "guid", "date_updated",
    "job_title", "last_name", "days_off", "units", "record_id", "type", "employee_notes",
    "date_submitted", "manager_notes", "leave_start", "leave_end",
]
STAGE_COLUMNS = ["feed", *TIME_OFF_COLUMNS]
EVENT_COLUMNS = [*TIME_OFF_COLUMNS, "record_deleted"]
# Columns that make up a request's content when two full reports are compared.
CONTENT_COLUMNS = TIME_OFF_COLUMNS[3:]


def feed_rows(stage: DataFrame, feed: str) -> DataFrame:
    return stage.where(F.col("feed") == F.lit(feed))


def latest_feed_batch(stage: DataFrame, feed: str) -> DataFrame:
    """Rows of one feed's highest non-NULL batch."""
    rows = feed_rows(stage, feed)
    return rows.where(F.col("_batch") == max_of(stage, "_batch", F.col("feed") == F.lit(feed)))


def full_report_keys(stage: DataFrame) -> DataFrame:
    """Non-NULL record ids of the latest full report."""
    return latest_feed_batch(stage, "full").select(KEY).where(F.col(KEY).isNotNull())


def in_scope(cutoff: str = SOFT_DELETE_CUTOFF) -> Column:
    """Requests whose soft-delete flag follows the full report (text comparison)."""
    return F.col("date_submitted") > F.lit(cutoff)


def apply_rolling_batch(target: DataFrame, stage: DataFrame) -> DataFrame:
    """Upsert the highest rolling batch into the current table.

    Within the batch a request landed twice keeps its row with the highest
    ``_index``. Matched rows take all 18 staging columns (NULLs and older
    values too) and keep ``record_deleted``; new requests get NULL.
    """
    rolling = latest_feed_batch(stage, "rolling")
    kept = latest_per_key(rolling, [KEY], ["_index"], columns=TIME_OFF_COLUMNS)
    return merge_upsert(target.select(*EVENT_COLUMNS), kept, KEY, TIME_OFF_COLUMNS)


def refresh_time_off_table(target: DataFrame, stage: DataFrame, cutoff: str = SOFT_DELETE_CUTOFF) -> DataFrame:
    """Next state of the current time-off table: rolling upsert, then soft deletes.

    Equals :func:`apply_rolling_batch` followed by :func:`reconcile_deletes`, but
    joins the current table once: the rolling rows and the full report's keys,
    both small beside it, are joined with each other first. An empty latest full
    report flags every in-scope request as deleted.
    """
    rolling = latest_per_key(latest_feed_batch(stage, "rolling"), [KEY], ["_index"], columns=TIME_OFF_COLUMNS)
    rolling = rolling.select(KEY, *[F.col(c).alias(f"_new_{c}") for c in TIME_OFF_COLUMNS], F.lit(True).alias("_rolled"))
    reported = full_report_keys(stage).distinct().withColumn("_reported", F.lit(True))
    changes = rolling.join(reported, KEY, "full_outer").withColumnRenamed(KEY, "_change_key")
    current = target.select(*EVENT_COLUMNS, F.lit(True).alias("_current"))
    joined = current.join(changes, F.col(KEY) == F.col("_change_key"), "full_outer")
    table = joined.where(F.col("_current") | F.col("_rolled")).select(
        *[F.when(F.col("_rolled"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in TIME_OFF_COLUMNS],
        "record_deleted", "_reported",
    )
    flag = F.when(in_scope(cutoff) & F.col(KEY).isNotNull(), F.col("_reported").isNull()).otherwise(F.col("record_deleted"))
    return table.select(*TIME_OFF_COLUMNS, flag.alias("record_deleted"))


def reconcile_deletes(target: DataFrame, stage: DataFrame, cutoff: str = SOFT_DELETE_CUTOFF) -> DataFrame:
    """Recompute soft-delete flags against the latest full report only."""
    return reconcile_soft_deletes(target.select(*EVENT_COLUMNS), full_report_keys(stage), KEY, in_scope(cutoff))


def prune_staging(stage: DataFrame) -> DataFrame:
    """Staging after pruning: per feed the highest batch, plus rows without a batch."""
    return prune_old_batches_per_feed(stage, FEEDS)


def audit_by_leave_start(table: DataFrame) -> DataFrame:
    """Records and soft-deleted records per leave start date, newest first."""
    return (
        table.groupBy("leave_start")
        .agg(F.count("leave_start").alias("record_count"), F.count_if(F.col("record_deleted")).alias("deleted_count"))
        .orderBy(F.col("leave_start").desc_nulls_last())
    )


def diff_full_reports(stage: DataFrame) -> DataFrame:
    """Requests added, removed or changed between the two latest full reports.

    A request's content is its set of distinct rows. Both sides are reduced to
    distinct (record_id, content) pairs, tagged, and compared by aggregation,
    so no request is ever collected whole.
    """
    full = feed_rows(stage, "full")
    top = max_of(stage, "_batch", F.col("feed") == F.lit("full"))
    second = stage.where((F.col("feed") == F.lit("full")) & (F.col("_batch") < top)).agg(F.max("_batch")).scalar()
    content = F.struct(*[F.col(c) for c in CONTENT_COLUMNS]).alias("_content")
    sides = (
        full.where(F.col(KEY).isNotNull() & ((F.col("_batch") == top) | (F.col("_batch") == second)))
        .select(KEY, content, (F.col("_batch") == top).alias("_new"))
    )
    pairs = sides.groupBy(KEY, "_content").agg(
        F.max(F.col("_new").cast("int")).alias("_in_new"), F.max((~F.col("_new")).cast("int")).alias("_in_old")
    )
    per_key = pairs.groupBy(KEY).agg(
        F.max("_in_new").alias("_any_new"),
        F.max("_in_old").alias("_any_old"),
        F.min(F.col("_in_new") + F.col("_in_old")).alias("_min_both"),
    )
    change = (
        F.when((F.col("_any_new") == 1) & (F.col("_any_old") == 0), F.lit("added"))
        .when((F.col("_any_new") == 0) & (F.col("_any_old") == 1), F.lit("removed"))
        .when(F.col("_min_both") < 2, F.lit("changed"))
    )
    return per_key.select(KEY, change.alias("change")).where(F.col("change").isNotNull())


def key_collisions(target: DataFrame, stage: DataFrame) -> DataFrame:
    """Keys a merge could apply ambiguously: repeated record ids in the target or within one staging batch.

    Every step is a partially aggregated hash aggregation; the wide grouping by
    all columns runs only over the rows of repeated keys.
    """

    def collide(df: DataFrame, groups: list[str]) -> DataFrame:
        keyed = df.where(F.col(KEY).isNotNull())
        # Repeated keys are found on the narrow key first; only their rows are grouped by every column.
        repeated = (
            keyed.groupBy(*groups, KEY).agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1)
            .select(*[F.col(c).alias(f"_r_{c}") for c in [*groups, KEY]])
        )
        cond = [keyed[c].eqNullSafe(repeated[f"_r_{c}"]) for c in [*groups, KEY]]
        rows = keyed.join(repeated, cond, "left_semi")
        per_row = rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        return per_row.groupBy(*groups, KEY).agg(
            F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
        )

    t = collide(target, []).select(
        F.lit("target").alias("source"),
        F.lit(None).cast("string").alias("feed"),
        F.lit(None).cast("bigint").alias("_batch"),
        KEY, "row_count", "distinct_rows",
    )
    s = collide(stage, ["feed", "_batch"]).select(
        F.lit("stage").alias("source"), "feed", "_batch", KEY, "row_count", "distinct_rows"
    )
    return t.unionByName(s)


# Text accepted as a submit date: 'yyyy-MM-dd', optionally followed by ' HH:mm:ss'.
_SUBMIT_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"


def retype_submit_date(table: DataFrame) -> DataFrame:
    """Retype ``date_submitted`` text to DATE and move it last; other text stops the job."""
    c = F.col("date_submitted")
    as_date = (
        F.when(c.isNull(), F.lit(None).cast("date"))
        .when(c.rlike(_SUBMIT_DATE_SHAPE) & F.try_to_timestamp(c).isNotNull(), F.to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))
        .otherwise(F.raise_error(F.concat(F.lit("date_submitted is not a date: "), c)).cast("date"))
    )
    return retype_column(table, "date_submitted", as_date)


def staging_stats(stage: DataFrame, device_status: DataFrame) -> DataFrame:
    """Retained batches per staging table and feed, and whether pruning is due."""
    t = batch_stats(stage.where(F.col("feed").isin(list(FEEDS))), ["feed"]).select(
        F.lit("timeoff_stage").alias("table_name"), "*"
    )
    d = batch_stats(device_status).select(
        F.lit("device_status_log").alias("table_name"), F.lit(None).cast("string").alias("feed"), "*"
    )
    cols = ["table_name", "feed", "batches", "max_batch", "row_count", "null_batch_rows", "prune_due"]
    return t.select(*cols).unionByName(d.select(*cols))


# ---------------------------------------------------------------------------
# Table-level entry points: each reads the tables under ``root``.


def _stage(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "timeoff_stage")


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "timeoff_events")


def refresh_time_off(spark: SparkSession, root: str) -> DataFrame:
    """The time-off table after the latest rolling batch and full report, written before staging is pruned."""
    work = new_work_dir(spark, "time-off")
    run_time_off_refresh(spark, table_path(root, "timeoff_events"), table_path(root, "timeoff_stage"), f"{work}/table", f"{work}/stage")
    return spark.read.parquet(f"{work}/table")


def merge_rolling_time_off(spark: SparkSession, root: str) -> DataFrame:
    """The stored time-off table after the latest rolling batch was merged into it, without soft deletes."""
    work = new_work_dir(spark, "time-off-merge")
    KeyedTable(spark, work, KEY).replace(_events(spark, root).select(*EVENT_COLUMNS))
    run_rolling_merge(spark, work, table_path(root, "timeoff_stage"))
    return KeyedTable(spark, work, KEY).read()


def time_off_audit_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Load audit after the refresh: records and soft deletes per leave start."""
    return audit_by_leave_start(refresh_time_off_table(_events(spark, root), _stage(spark, root)))


def time_off_latest_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Rows waiting to be applied: the highest batch of each staging feed."""
    return latest_batch_per_feed(_stage(spark, root), FEEDS)


def reconcile_time_off_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Soft-delete flags recomputed against the latest full report."""
    return reconcile_deletes(_events(spark, root), _stage(spark, root))


def prune_time_off_staging(spark: SparkSession, root: str) -> DataFrame:
    """The pruned staging table as written."""
    return written(prune_staging(_stage(spark, root)), "time-off-stage")


def full_report_diff(spark: SparkSession, root: str) -> DataFrame:
    """Requests added, removed or changed between the two latest full reports."""
    return diff_full_reports(_stage(spark, root))


def time_off_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Repeated record ids in the current table or within one staging batch."""
    return key_collisions(_events(spark, root), _stage(spark, root))


def retype_time_off_dates(spark: SparkSession, root: str) -> DataFrame:
    """The current table with ``date_submitted`` retyped to DATE, moved last."""
    return retype_submit_date(_events(spark, root))


def staging_batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many batches each staging table retains."""
    return staging_stats(_stage(spark, root), read_table(spark, root, "device_status_log"))


# Tables whose loads carry a ``_synced`` load time, checked after every sync.
LOADED_TABLES = ["profile_log", "group_log", "timeoff_stage", "timeoff_events", "device_status_log"]


def load_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Time of the last load and row count of each loaded table."""
    parts = [
        read_table(spark, root, name).agg(
            F.max("_synced").alias("last_synced"), F.count(F.lit(1)).alias("row_count")
        ).select(F.lit(name).alias("table_name"), "last_synced", "row_count")
        for name in LOADED_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the tables registered by name; the tests
# run each statement beside its query and compare the rows.
_COLS18 = (
    "_batch, _index, _synced, legal_first_name, approved, guid, date_updated, job_title, last_name, "
    "days_off, units, record_id, type, employee_notes, date_submitted, manager_notes, leave_start, leave_end"
)
_K_COLS18 = ", ".join(f"k.{c.strip()}" for c in _COLS18.split(","))

LATEST_BATCH_PER_FEED_SQL = """
SELECT s.* FROM timeoff_stage s
WHERE s._batch = (SELECT max(t._batch) FROM timeoff_stage t WHERE t.feed = s.feed)
"""

PRUNED_STAGING_SQL = """
SELECT s.* FROM timeoff_stage s
WHERE s._batch IS NULL OR s._batch = (SELECT max(t._batch) FROM timeoff_stage t WHERE t.feed = s.feed)
"""

_FULL_KEYS = """
SELECT DISTINCT record_id FROM timeoff_stage
WHERE feed = 'full' AND record_id IS NOT NULL
  AND _batch = (SELECT max(_batch) FROM timeoff_stage WHERE feed = 'full')
"""

REFRESHED_TIME_OFF_SQL = f"""
WITH rolling AS (
  SELECT * EXCLUDE (feed) FROM timeoff_stage
  WHERE feed = 'rolling' AND _batch = (SELECT max(_batch) FROM timeoff_stage WHERE feed = 'rolling')),
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY _index DESC) AS rn FROM rolling) WHERE rn = 1),
merged AS (
  SELECT {_K_COLS18}, t.record_deleted FROM timeoff_events t JOIN kept k ON t.record_id = k.record_id
  UNION ALL
  SELECT t.* FROM timeoff_events t WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.record_id = t.record_id)
  UNION ALL
  SELECT k.*, CAST(NULL AS BOOLEAN) FROM kept k
  WHERE NOT EXISTS (SELECT 1 FROM timeoff_events t WHERE t.record_id = k.record_id))
SELECT {_COLS18},
  CASE WHEN date_submitted > '2024-01-01' AND record_id IS NOT NULL
       THEN record_id NOT IN ({_FULL_KEYS}) ELSE record_deleted END AS record_deleted
FROM merged
"""

RECONCILED_DELETES_SQL = f"""
SELECT {_COLS18},
  CASE WHEN date_submitted > '2024-01-01' AND record_id IS NOT NULL
       THEN record_id NOT IN ({_FULL_KEYS}) ELSE record_deleted END AS record_deleted
FROM timeoff_events
"""

AUDIT_BY_LEAVE_START_SQL = f"""
WITH refreshed AS ({REFRESHED_TIME_OFF_SQL})
SELECT leave_start, count(leave_start) AS record_count,
       count(*) FILTER (WHERE record_deleted) AS deleted_count
FROM refreshed GROUP BY leave_start ORDER BY leave_start DESC NULLS LAST
"""

_CONTENT = (
    "legal_first_name, approved, guid, date_updated, job_title, last_name, days_off, units, record_id, type, "
    "employee_notes, date_submitted, manager_notes, leave_start, leave_end"
)

FULL_REPORT_DIFF_SQL = f"""
WITH f AS (SELECT * FROM timeoff_stage WHERE feed = 'full' AND _batch IS NOT NULL),
top AS (SELECT max(_batch) AS b FROM f),
sec AS (SELECT max(_batch) AS b FROM f WHERE _batch < (SELECT b FROM top)),
n AS (SELECT DISTINCT {_CONTENT} FROM f WHERE _batch = (SELECT b FROM top) AND record_id IS NOT NULL),
o AS (SELECT DISTINCT {_CONTENT} FROM f WHERE _batch = (SELECT b FROM sec) AND record_id IS NOT NULL),
nk AS (SELECT DISTINCT record_id FROM n),
ok AS (SELECT DISTINCT record_id FROM o),
differ AS (
  SELECT record_id FROM (SELECT * FROM n EXCEPT SELECT * FROM o)
  UNION SELECT record_id FROM (SELECT * FROM o EXCEPT SELECT * FROM n))
SELECT record_id, 'added' AS change FROM nk WHERE record_id NOT IN (SELECT record_id FROM ok)
UNION ALL SELECT record_id, 'removed' FROM ok WHERE record_id NOT IN (SELECT record_id FROM nk)
UNION ALL SELECT record_id, 'changed' FROM nk
  WHERE record_id IN (SELECT record_id FROM ok) AND record_id IN (SELECT record_id FROM differ)
"""

KEY_COLLISIONS_SQL = """
SELECT 'target' AS source, CAST(NULL AS VARCHAR) AS feed, CAST(NULL AS BIGINT) AS _batch, record_id,
       count(*) AS row_count, count(DISTINCT t) AS distinct_rows
FROM timeoff_events t WHERE record_id IS NOT NULL GROUP BY record_id HAVING count(*) > 1
UNION ALL
SELECT 'stage', feed, _batch, record_id, count(*), count(DISTINCT s)
FROM timeoff_stage s WHERE record_id IS NOT NULL GROUP BY feed, _batch, record_id HAVING count(*) > 1
"""

RETYPED_SUBMIT_DATE_SQL = """
SELECT * EXCLUDE (date_submitted), CAST(substr(date_submitted, 1, 10) AS DATE) AS date_submitted
FROM timeoff_events
"""

STAGING_BATCH_COUNTS_SQL = """
SELECT 'timeoff_stage' AS table_name, feed, count(DISTINCT _batch) AS batches, max(_batch) AS max_batch,
       count(*) AS row_count, count(*) FILTER (WHERE _batch IS NULL) AS null_batch_rows,
       count(DISTINCT _batch) > 1 AS prune_due
FROM timeoff_stage WHERE feed IN ('rolling', 'full') GROUP BY feed
UNION ALL
SELECT 'device_status_log', CAST(NULL AS VARCHAR), count(DISTINCT _batch), max(_batch), count(*),
       count(*) FILTER (WHERE _batch IS NULL), count(DISTINCT _batch) > 1
FROM device_status_log
"""

LOAD_FRESHNESS_SQL = """
SELECT 'profile_log' AS table_name, max(_synced) AS last_synced, count(*) AS row_count FROM profile_log
UNION ALL SELECT 'group_log', max(_synced), count(*) FROM group_log
UNION ALL SELECT 'timeoff_stage', max(_synced), count(*) FROM timeoff_stage
UNION ALL SELECT 'timeoff_events', max(_synced), count(*) FROM timeoff_events
UNION ALL SELECT 'device_status_log', max(_synced), count(*) FROM device_status_log
"""

LOAD_COUNTS_SQL = """
SELECT feed, _batch, count(*) AS row_count, max(_synced) AS last_synced FROM timeoff_stage GROUP BY feed, _batch
"""


# ---------------------------------------------------------------------------
# Runs: read the current table and staging, write their next states.


def run_time_off_refresh(
    spark: SparkSession, events_path: str, stage_path: str, new_events_path: str, new_stage_path: str,
    cutoff: str = SOFT_DELETE_CUTOFF,
) -> None:
    """Write the refreshed time-off table, then the pruned staging table.

    Staging is pruned only after the table was written: if the write fails the
    run stops before pruning, so no load is lost.
    """
    from tablesync.sources.tables import overwrite_table

    events = spark.read.parquet(events_path)
    stage = spark.read.parquet(stage_path)
    overwrite_table(refresh_time_off_table(events, stage, cutoff), new_events_path)
    overwrite_table(prune_staging(stage), new_stage_path)


def run_rolling_merge(spark: SparkSession, table_path: str, stage_path: str) -> None:
    """Merge the latest rolling batch into a stored table kept by ``record_id``, rewriting only the buckets it touches.

    For the hourly runs between two full reports: the batch is small beside the table.
    """
    rolling = latest_feed_batch(spark.read.parquet(stage_path), "rolling")
    kept = latest_per_key(rolling.where(F.col(KEY).isNotNull()), [KEY], ["_index"], columns=TIME_OFF_COLUMNS)
    KeyedTable(spark, table_path, KEY).upsert(kept, TIME_OFF_COLUMNS)


def run_submit_date_retype(spark: SparkSession, events_path: str, new_events_path: str) -> None:
    """Write the table with ``date_submitted`` as DATE (last column); bad text fails the run."""
    from tablesync.sources.tables import overwrite_table

    overwrite_table(retype_submit_date(spark.read.parquet(events_path)), new_events_path)


def run_time_off_refresh_bucketed(
    spark: SparkSession, events_table: str, stage_path: str, new_events_table: str, new_stage_path: str,
    buckets: int | None = None, cutoff: str = SOFT_DELETE_CUTOFF,
) -> None:
    """As :func:`run_time_off_refresh`, for a current table kept as a catalog table bucketed by ``record_id``.

    The refresh reads the bucketed table without an exchange; the next
    state is saved bucketed the same way, so every refresh stays shuffle-free
    on the large side. Spark reuses the buckets only when there are at least
    as many as ``spark.sql.shuffle.partitions``, which is the default count.
    """
    from tablesync.sources.tables import overwrite_table, save_bucketed

    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    events = spark.table(events_table)
    stage = spark.read.parquet(stage_path)
    save_bucketed(refresh_time_off_table(events, stage, cutoff), new_events_table, KEY, buckets)
    overwrite_table(prune_staging(stage), new_stage_path)


def run_staging_prune(spark: SparkSession, stage_path: str, new_stage_path: str) -> bool:
    """Replace staging with its pruned rows when some feed retains more than one batch.

    Returns whether pruning was due (the batch-count guard) and so ran.
    """
    from tablesync.sources.tables import overwrite_table

    stage = spark.read.parquet(stage_path)
    due = stage.where(F.col("_batch").isNotNull()).groupBy("feed").agg(F.count_distinct("_batch").alias("n")).where(
        F.col("n") > 1
    )
    if due.isEmpty():
        return False
    overwrite_table(prune_staging(stage), new_stage_path)
    return True
