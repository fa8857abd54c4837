"""Structured Streaming versions of the jobs.

Sources are file streams over a landing folder (files matched by a name
glob); every job keeps its progress in a checkpoint folder and can be stopped
and restarted without losing or repeating input. Stateless feeds append
through the exactly-once file sink. Keyed state (latest version per id,
counts per batch) lives in Spark's state store. Jobs whose table depends on
the previous table state use ``foreachBatch`` with versioned tables (see
:mod:`tablesync.streaming.state`). No watermark is set: late rows are applied,
never dropped.

Each ``*_job`` function starts one query and returns it; each table-level
entry point (spark, root) runs its job over the landed table until all
available input is processed and returns the resulting table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tablesync.operators import latest_batch, latest_batch_per_feed, latest_per_key, mirror_actions, prune_history
from tablesync.plans import devices, duty_logs, profiles, telematics, time_off
from tablesync.session import cut_lineage, new_work_dir, read_table, table_path
from tablesync.sources.keyed import BUCKET_ROWS, KeyedTable
from tablesync.streaming.state import VersionedTable



def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, t) for name, t in fields])


_S, _L, _D, _B = StringType(), LongType(), DoubleType(), BooleanType()

# Column layout of time-off staging as the loader lands it.
TIMEOFF_STAGE_SCHEMA = _schema(
    ("feed", _S), ("_batch", _L), ("_index", _L), ("_synced", TimestampNTZType()), ("legal_first_name", _S),
    ("approved", _B), ("guid", _S), ("date_updated", _S), ("job_title", _S), ("last_name", _S),
    ("days_off", _D), ("units", _S), ("record_id", _S), ("type", _S), ("employee_notes", _S),
    ("date_submitted", _S), ("manager_notes", _S), ("leave_start", DateType()), ("leave_end", DateType()),
)
# Rows of the mirrored device location table.
LOCATION_SCHEMA = _schema(
    ("device_id", _S), ("latitude", _D), ("longitude", _D), ("is_communicating", _B), ("speed", _D),
    ("device_name", _S),
)


def file_stream(
    spark: SparkSession,
    folder: str,
    glob: str,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream the files of ``folder`` whose names match ``glob``, each file once.

    ``fmt`` is 'parquet' (columns matched by name, any case) or 'csv' (columns
    by position, e.g. ``header='true'``). Without ``schema`` the schema of the
    Parquet files already landed is used.
    """
    if schema is None:
        schema = spark.read.option("pathGlobFilter", glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.format(fmt).load(folder)


def table_stream(spark: SparkSession, root: str, table: str, schema: StructType | None = None) -> DataFrame:
    """Stream the files of a table of ``root``, each file once, whether it is a single file or a folder of part files.

    The path is a pattern that only the table's own name matches: a stream
    accepts a single file as a match of a pattern, but not as its plain path.
    """
    schema = schema or read_table(spark, root, table).schema
    return spark.readStream.schema(schema).parquet(f"{table_path(root, table)[:-1]}[t]")


def _start(writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait until the query has processed all available input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------------------
# Append-only feeds (file sink, exactly once)


def ingest_job(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each newly landed file's rows to a Parquet table."""
    return _start(stream.writeStream.format("parquet").option("path", table_path).outputMode("append"), checkpoint, available_now)


def duty_log_projection_job(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Flatten duty logs as they land, once per (log id, version).

    The de-duplication state holds every (id, version) seen, because late
    edits are accepted whatever their time.
    """
    unique = stream.dropDuplicates(["id", "version"])
    return ingest_job(duty_logs.project_duty_logs(unique), table_path, checkpoint, available_now)


def exception_feed_job(
    stream: DataFrame, table_path: str, checkpoint: str, rules: Sequence[str] = telematics.SAFETY_RULES,
    available_now: bool = True,
) -> StreamingQuery:
    """Forward exception events of the configured rules with known drivers."""
    events = telematics.project_rule_events(telematics.all_rule_events(stream, rules))
    return ingest_job(events, table_path, checkpoint, available_now)


# ---------------------------------------------------------------------------
# Keyed state in the state store


def _overwrite_sink(table_path: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    return sink


def load_counts_job(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Rows and last load time per (feed, batch), a NULL batch forming its own group."""
    counts = stream.groupBy("feed", "_batch").agg(
        F.count(F.lit(1)).alias("row_count"), F.max("_synced").alias("last_synced")
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(_overwrite_sink(table_path))
    return _start(writer, checkpoint, available_now)


def latest_per_key_job(
    stream: DataFrame,
    table_path: str,
    checkpoint: str,
    key: str = "id",
    synced: str = "_synced",
    bucket_rows: int = BUCKET_ROWS,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep each key's newest version (tombstones included) in state and in a keyed table.

    A version arriving after a newer one never replaces it. The aggregate
    runs in update mode, so each trigger sees only the keys that received
    rows; their winners replace those keys in the table, and only the hash
    buckets they fall in are rewritten. Buckets split as the table grows. The
    table keeps tombstoned winners, so a late older live version cannot revive
    a deleted key; readers filter with :func:`read_latest_per_key`. A
    replayed trigger rewrites the same buckets with the same rows.
    """
    cols = stream.columns
    payload = [c for c in cols if c != key]
    winners = stream.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in payload]), F.struct(F.col(synced))).alias("_w")
    )
    flat = winners.select(F.col(key), *[F.col(f"_w.{c}").alias(c) for c in payload])
    table = KeyedTable(stream.sparkSession, table_path, key, bucket_rows)

    def sink(batch: DataFrame, batch_id: int) -> None:
        changed = cut_lineage(batch.select(*cols))
        if table.buckets():
            table.update(changed, lambda rows: rows.join(changed.select(key), on=key, how="left_anti").unionByName(changed))
        else:
            table.replace(changed)

    writer = flat.writeStream.outputMode("update").foreachBatch(sink)
    return _start(writer, checkpoint, available_now)


def read_latest_per_key(
    spark: SparkSession, table_path: str, publish: Callable[[DataFrame], DataFrame] = lambda d: d, key: str = "id"
) -> DataFrame:
    """The table maintained by :func:`latest_per_key_job`, filtered by ``publish`` (e.g. live rows only)."""
    return publish(KeyedTable(spark, table_path, key).read())


# ---------------------------------------------------------------------------
# Table state derived from the previous state (foreachBatch + versioned tables)


def latest_batch_view_job(
    stream: DataFrame,
    view_path: str,
    checkpoint: str,
    feeds: Sequence[str] | None = time_off.FEEDS,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain the rows of the highest batch seen (per feed, or overall when ``feeds`` is None).

    Rows of lower batches leave the view when a higher batch arrives; rows of
    one batch arriving in several triggers are all kept; a lower batch arriving
    late changes nothing.
    """
    schema = stream.schema
    view = VersionedTable(stream.sparkSession, view_path)

    def sink(batch: DataFrame, batch_id: int) -> None:
        combined = view.read(schema, before=batch_id).unionByName(batch.where(F.col("_batch").isNotNull()))
        nxt = latest_batch(combined) if feeds is None else latest_batch_per_feed(combined, feeds)
        view.write(nxt, batch_id)

    return _start(stream.writeStream.foreachBatch(sink), checkpoint, available_now)


def stream_apply_job(
    stream: DataFrame,
    initial_target: DataFrame,
    refresh: Callable[[DataFrame, DataFrame], DataFrame],
    prune: Callable[[DataFrame], DataFrame],
    target_path: str,
    staging_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Apply a table refresh to every arriving staging load.

    Per trigger: staging = previous pruned staging plus the new rows; the
    target's next state ``refresh(previous target, staging)`` is written first
    and ``prune(staging)`` second, each as the trigger's version, so a replayed
    trigger recomputes and overwrites the same versions.
    """
    stage_schema = stream.schema
    target_schema = initial_target.schema
    target = VersionedTable(stream.sparkSession, target_path)
    staging = VersionedTable(stream.sparkSession, staging_path)

    def sink(batch: DataFrame, batch_id: int) -> None:
        if target.latest_version(batch_id) is None:
            previous = initial_target
        else:
            previous = target.read(target_schema, before=batch_id)
        stage = staging.read(stage_schema, before=batch_id).unionByName(batch)
        target.write(refresh(previous, stage), batch_id)
        staging.write(prune(stage), batch_id)

    return _start(stream.writeStream.foreachBatch(sink), checkpoint, available_now)


def refresh_time_off_job(
    stream: DataFrame,
    initial_target: DataFrame,
    target_path: str,
    staging_path: str,
    checkpoint: str,
    cutoff: str = time_off.SOFT_DELETE_CUTOFF,
    available_now: bool = True,
) -> StreamingQuery:
    """Apply each arriving time-off staging load to the time-off table, then prune staging."""
    return stream_apply_job(
        stream,
        initial_target,
        lambda target, stage: time_off.refresh_time_off_table(target, stage, cutoff),
        time_off.prune_staging,
        target_path,
        staging_path,
        checkpoint,
        available_now,
    )


_POSITION_SCHEMA = _schema(
    ("kind", _S), ("device_id", _S), ("_batch", _L), ("_index", _L), ("_synced", TimestampNTZType()),
    ("latitude", _D), ("longitude", _D),
    ("is_communicating", _B), ("speed", _D), ("dateTime", TimestampType()), ("name", _S),
)


def device_events(status_stream: DataFrame, feed_stream: DataFrame) -> DataFrame:
    """One stream of status rows and Device records in a shared layout."""
    status = status_stream.select(
        F.lit("status").alias("kind"), F.col("device.id").alias("device_id"), "_batch", "_index", "_synced", "latitude",
        "longitude", F.col("isDeviceCommunicating").alias("is_communicating"), "speed",
        "dateTime", F.lit(None).cast("string").alias("name"),
    )
    names = feed_stream.where(F.col("entity") == F.lit("Device")).select(
        F.lit("device").alias("kind"), F.col("id").alias("device_id"), F.lit(None).cast("bigint").alias("_batch"),
        F.lit(None).cast("bigint").alias("_index"), F.lit(None).cast("timestamp_ntz").alias("_synced"),
        F.lit(None).cast("double").alias("latitude"),
        F.lit(None).cast("double").alias("longitude"), F.lit(None).cast("boolean").alias("is_communicating"),
        F.lit(None).cast("double").alias("speed"), "dateTime", "name",
    )
    return status.unionByName(names)


def device_mirror_job(
    events: DataFrame, location_path: str, state_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Mirror named device positions into the location table as snapshots and device records arrive.

    State: rows of the highest status batch seen and the latest name per
    device. Each trigger writes the location table's next state and the
    update/insert/delete actions against the previous one.
    """
    state, table, actions = (
        VersionedTable(events.sparkSession, path) for path in (f"{state_path}/state", location_path, f"{state_path}/actions")
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        prev = state.read(_POSITION_SCHEMA, before=batch_id)
        combined = prev.unionByName(batch)
        status = combined.where((F.col("kind") == "status") & F.col("_batch").isNotNull())
        positions = latest_batch(status)
        names = latest_per_key(combined.where(F.col("kind") == "device"), ["device_id"], ["dateTime", "name"])
        state.write(positions.unionByName(names.select(*_POSITION_SCHEMA.fieldNames())), batch_id)
        current = state.read(_POSITION_SCHEMA, before=batch_id + 1)
        rows = latest_per_key(
            current.where((F.col("kind") == "status") & F.col("device_id").isNotNull()), ["device_id"], devices.POSITION_ORDER
        )
        name_rows = current.where(F.col("kind") == "device").select("device_id", F.col("name").alias("device_name"))
        mirrored = rows.join(name_rows, on="device_id", how="left").select(*devices.LOCATION_COLUMNS)
        old = table.read(LOCATION_SCHEMA, before=batch_id)
        table.write(mirrored, batch_id)
        actions.write(mirror_actions(old, mirrored, "device_id"), batch_id)

    return _start(events.writeStream.foreachBatch(sink), checkpoint, available_now)


def read_versioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest state of a table maintained by a ``foreachBatch`` job."""
    return VersionedTable(spark, path).read(schema)


# ---------------------------------------------------------------------------
# Table-level entry points: run each job over the landed table in ``root``.


def ingest_time_off_stream(spark: SparkSession, root: str) -> DataFrame:
    """Time-off staging as ingested from landed files, each file once."""
    work = new_work_dir(spark, "ingest_time_off_stream")
    stream = table_stream(spark, root, "timeoff_stage", TIMEOFF_STAGE_SCHEMA)
    run_to_end(ingest_job(stream, f"{work}/table", f"{work}/checkpoint"))
    return spark.read.schema(TIMEOFF_STAGE_SCHEMA).parquet(f"{work}/table")


def stream_load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running load audit of time-off staging."""
    work = new_work_dir(spark, "stream_load_counts")
    stream = table_stream(spark, root, "timeoff_stage", TIMEOFF_STAGE_SCHEMA)
    run_to_end(load_counts_job(stream, f"{work}/table", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/table")


def stream_latest_batch(spark: SparkSession, root: str) -> DataFrame:
    """The latest-batch view of each time-off feed, maintained from the stream."""
    work = new_work_dir(spark, "stream_latest_batch")
    stream = table_stream(spark, root, "timeoff_stage", TIMEOFF_STAGE_SCHEMA)
    run_to_end(latest_batch_view_job(stream, f"{work}/view", f"{work}/checkpoint"))
    return read_versioned(spark, f"{work}/view", TIMEOFF_STAGE_SCHEMA)


def stream_latest_profile(spark: SparkSession, root: str) -> DataFrame:
    """The current profile table, maintained from the change-log stream."""
    work = new_work_dir(spark, "stream_latest_profile")
    stream = table_stream(spark, root, "profile_log")

    run_to_end(latest_per_key_job(stream, f"{work}/table", f"{work}/checkpoint"))
    table = read_latest_per_key(spark, f"{work}/table", profiles.live_winners)
    return table.select(*profiles.PROFILE_SUMMARY_COLUMNS)


def stream_group_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The current group table, maintained from the change-log stream."""
    work = new_work_dir(spark, "stream_group_refresh")
    stream = table_stream(spark, root, "group_log")
    run_to_end(latest_per_key_job(stream, f"{work}/table", f"{work}/checkpoint"))
    return read_latest_per_key(spark, f"{work}/table").select(*stream.columns)


def stream_refresh_time_off(spark: SparkSession, root: str) -> DataFrame:
    """The time-off table after applying every arriving staging load."""
    work = new_work_dir(spark, "stream_refresh_time_off")
    initial = read_table(spark, root, "timeoff_events").select(*time_off.EVENT_COLUMNS)
    stream = table_stream(spark, root, "timeoff_stage", TIMEOFF_STAGE_SCHEMA)
    run_to_end(refresh_time_off_job(stream, initial, f"{work}/target", f"{work}/staging", f"{work}/checkpoint"))
    return read_versioned(spark, f"{work}/target", initial.schema)


def stream_device_status_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The device-status snapshot table, replaced per trigger by the newest batch seen."""
    work = new_work_dir(spark, "stream_device_status_snapshot")
    stream = table_stream(spark, root, "device_status_log")
    run_to_end(latest_batch_view_job(stream, f"{work}/view", f"{work}/checkpoint", feeds=None))
    return read_versioned(spark, f"{work}/view", stream.schema)


def stream_device_mirror(spark: SparkSession, root: str) -> DataFrame:
    """The location table mirrored from streaming status snapshots and device records."""
    work = new_work_dir(spark, "stream_device_mirror")
    events = device_events(
        table_stream(spark, root, "device_status_log"), table_stream(spark, root, "fleet_feed")
    )
    run_to_end(device_mirror_job(events, f"{work}/locations", f"{work}/state", f"{work}/checkpoint"))
    return read_versioned(spark, f"{work}/locations", LOCATION_SCHEMA)


def stream_duty_log_projection(spark: SparkSession, root: str) -> DataFrame:
    """Duty logs flattened as they land, once per log version."""
    work = new_work_dir(spark, "stream_duty_log_projection")
    stream = table_stream(spark, root, "hos_logs")
    run_to_end(duty_log_projection_job(stream, f"{work}/table", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/table")


def stream_exception_feed(spark: SparkSession, root: str) -> DataFrame:
    """Exception events of the configured rules with known drivers, forwarded as they land."""
    work = new_work_dir(spark, "stream_exception_feed")
    stream = table_stream(spark, root, "fleet_feed")
    run_to_end(exception_feed_job(stream, f"{work}/table", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/table")


def stream_refresh_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The current profile table, refreshed per arriving change-log load with the log pruned after each run."""
    work = new_work_dir(spark, "stream_refresh_profiles")
    stream = table_stream(spark, root, "profile_log")
    empty = spark.createDataFrame([], stream.schema)
    run_to_end(stream_apply_job(
        stream,
        empty,
        lambda _previous, log: profiles.live_profiles(log),
        lambda log: prune_history(log, "id"),
        f"{work}/table",
        f"{work}/log",
        f"{work}/checkpoint",
    ))
    return read_versioned(spark, f"{work}/table", stream.schema).select(*profiles.PROFILE_SUMMARY_COLUMNS)
