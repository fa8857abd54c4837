"""Time expressions: UTC and local wall time, report time parsing, ISO text.

Wall-time conversions go through ``convert_timezone`` from the session time
zone, so results are exact when the session time zone is UTC (the recommended
setting for these jobs) and correct outside the ambiguous autumn hour otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, TimestampNTZType, TimestampType

from tablesync.functions.util import as_col

# Local zone of the fleet's duty logs.
FLEET_TIME_ZONE = "America/Toronto"

# HR report update time: 'year-month-day hour:minute AM/PM', numbers possibly
# without leading zeros, marker in any case, 12-hour clock.
_REPORT_TIME_SHAPE = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2} [AaPp][Mm]$"
_REPORT_TIME_PATTERN = "yyyy-M-d h:m a"


def local_wall(ts, tz: str) -> Column:
    """Wall-clock time (TIMESTAMP_NTZ) of an instant in time zone ``tz``."""
    return F.convert_timezone(F.current_timezone(), F.lit(tz), as_col(ts).cast("timestamp_ntz"))


def utc_wall(ts) -> Column:
    """UTC wall-clock time (TIMESTAMP_NTZ) of an instant."""
    return local_wall(ts, "UTC")


_MICROS_PER_DAY = 86_400_000_000


def _epoch_day(micros: Column) -> Column:
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC (integer arithmetic, independent of the session time zone)."""
    return _epoch_day(F.unix_micros(as_col(ts)))


def local_date(ts, tz: str = FLEET_TIME_ZONE) -> Column:
    """Calendar date of an instant in time zone ``tz`` (daylight saving applied).

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that
    instant, so the shifted value's UTC day is the local day; this does not
    depend on the session time zone.
    """
    return _epoch_day(F.unix_micros(F.from_utc_timestamp(as_col(ts), tz)))


def local_midnight(day, tz: str = FLEET_TIME_ZONE) -> Column:
    """The instant at which a calendar date starts in time zone ``tz`` (independent of the session time zone)."""
    utc = F.timestamp_micros(F.unix_date(as_col(day)).cast("bigint") * F.lit(_MICROS_PER_DAY))
    return F.to_utc_timestamp(utc, tz)


def local_time_text(ts, tz: str = FLEET_TIME_ZONE) -> Column:
    """Local time as 'yyyy-MM-dd hh:mm:ss AM' (12-hour, zero-padded, upper-case marker)."""
    return F.date_format(local_wall(ts, tz), "yyyy-MM-dd hh:mm:ss a")


def iso_utc_text(ts) -> Column:
    """ISO text of an instant in UTC: 'yyyy-MM-ddTHH:mm:ss[.ffffff]+00:00'.

    The fraction is printed only when the microseconds are non-zero.
    """
    c = as_col(ts)
    micros = F.pmod(F.unix_micros(c), F.lit(1_000_000))
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(F.date_format(utc_wall(c), "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("+00:00"))


def parse_report_time(text) -> Column:
    """Parse an HR report update time into TIMESTAMP_NTZ; NULL when unparsable."""
    c = as_col(text)
    parsed = F.try_to_timestamp(F.upper(c), F.lit(_REPORT_TIME_PATTERN)).cast("timestamp_ntz")
    return F.when(c.rlike(_REPORT_TIME_SHAPE), parsed)


def parse_iso_seconds(text) -> Column:
    """ISO text 'yyyy-MM-ddTHH:mm:ss[.fraction]' to TIMESTAMP_NTZ, dropping the fraction."""
    return F.to_timestamp_ntz(F.substring_index(as_col(text), ".", 1), F.lit("yyyy-MM-dd'T'HH:mm:ss"))


def iso_wall_text(ts) -> Column:
    """ISO text of a wall-clock time, 'yyyy-MM-ddTHH:mm:ss[.ffffff]', without a zone."""
    c = as_col(ts)
    micros = F.date_format(c, "SSSSSS")
    return F.concat(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss"), F.when(micros != "000000", F.concat(F.lit("."), micros)).otherwise(F.lit("")))


def timestamps_to_iso(df: DataFrame) -> DataFrame:
    """Convert every timestamp in ``df`` to ISO text, inside structs, arrays and map values too. NULLs stay NULL."""

    def convert(c: Column, t: DataType) -> Column:
        if isinstance(t, TimestampType):
            return iso_utc_text(c)
        if isinstance(t, TimestampNTZType):
            return iso_wall_text(c)
        if isinstance(t, StructType):
            return F.when(c.isNotNull(), F.struct(*[convert(c.getField(f.name), f.dataType).alias(f.name) for f in t.fields]))
        if isinstance(t, ArrayType):
            return F.transform(c, lambda x: convert(x, t.elementType))
        if isinstance(t, MapType):
            return F.transform_values(c, lambda _, x: convert(x, t.valueType))
        return c

    return df.select(*[convert(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields])
