"""Column expressions used across the jobs. All are native Spark expressions."""

from tablesync.functions.json_refs import (
    is_json_object,
    is_known_reference,
    json_member,
    json_object_state,
    ref_id,
)
from tablesync.functions.times import (
    iso_utc_text,
    local_date,
    local_time_text,
    local_wall,
    parse_iso_seconds,
    parse_report_time,
    timestamps_to_iso,
    utc_date,
    utc_wall,
)

__all__ = [
    "is_json_object",
    "is_known_reference",
    "iso_utc_text",
    "json_member",
    "json_object_state",
    "local_date",
    "local_time_text",
    "local_wall",
    "parse_iso_seconds",
    "parse_report_time",
    "timestamps_to_iso",
    "ref_id",
    "utc_date",
    "utc_wall",
]
