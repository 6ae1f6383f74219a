"""Conversion and formatting of timestamps, independent of the session's time zone.

All values are ``timestamp_ntz``. Spark's ``date_format`` and ``timestampdiff`` first cast such a
value to the session's zone, which shifts it around daylight-saving changes, so neither is applied
to a timestamp here.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from creektally.codes import LOCAL_ZONE, UTC
from creektally.functions import ColumnOrName, as_column

# Report formats for dates, timestamps, and timestamps with a time zone.
DATE_PATTERN = "MM/dd/yyyy"
TIME_PATTERN = "MM/dd/yyyy HH:mm:ss"
ZONED_PATTERN = "MM/dd/yyyy HH:mm:ss zzzZ"

WEEKS_PER_YEAR = 52

_EPOCH = datetime(1970, 1, 1)
# Timestamps are 64-bit microseconds. Leave a day of headroom so time zone shifts cannot overflow.
_MAX_EPOCH_MS = 2**63 // 1000 - 86_400_000


def utc_literal(dt: datetime) -> Column:
    """Return a UTC timestamp literal. A naive ``dt`` is treated as UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{dt.isoformat()}'")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in wall-clock seconds as an exact decimal. May be negative."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def from_epoch_ms(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC timestamp, or null on overflow (about 292,000 years)."""
    millis = as_column(millis)
    valid_millis = F.when(millis.between(-_MAX_EPOCH_MS, _MAX_EPOCH_MS), millis)
    return F.timestamp_add("MILLISECOND", valid_millis, utc_literal(_EPOCH))


def to_epoch_ms(utc: ColumnOrName) -> Column:
    """Convert a UTC timestamp to epoch milliseconds."""
    return F.floor(seconds_between(utc_literal(_EPOCH), utc) * 1000).cast("long")


def convert_time_zone(
    wall_time: ColumnOrName, source_zone: str, target_zone: str
) -> Column:
    """Convert ``wall_time`` from ``source_zone`` to ``target_zone``."""
    return F.convert_timezone(F.lit(source_zone), F.lit(target_zone), wall_time)


def local_day(utc: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Return the local date in ``zone`` for a UTC timestamp."""
    return convert_time_zone(utc, UTC, zone).cast("date")


def unambiguous_utc(wall_time: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert a local time to UTC, or null if it falls in a daylight-saving gap or overlap."""
    utc = convert_time_zone(wall_time, zone, UTC)
    exists = convert_time_zone(utc, UTC, zone) == wall_time
    is_ambiguous = (
        convert_time_zone(utc + F.expr("INTERVAL 1 HOUR"), UTC, zone) == wall_time
    )
    return F.when(exists & ~is_ambiguous, utc)


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def week_of_year(day: ColumnOrName) -> Column:
    """Return whole weeks since 1 January, from 0 to 51. Week 51 includes any remaining days."""
    return F.least(F.floor((F.dayofyear(day) - 1) / 7), F.lit(WEEKS_PER_YEAR - 1)).cast(
        "int"
    )


def format_date(day: ColumnOrName) -> Column:
    """Format a date or timestamp like ``11/05/2021``."""
    return F.date_format(as_column(day).cast("date"), DATE_PATTERN)


def format_in_zone(
    utc: ColumnOrName, zone: str = LOCAL_ZONE, pattern: str = ZONED_PATTERN
) -> Column:
    """A UTC time as read in ``zone``, by default like ``11/05/2021 00:00:00 PDT-0700``."""
    instant = F.timestamp_seconds(seconds_between(utc_literal(_EPOCH), utc))
    # Unlike date_format, the CSV formatter takes its zone as an argument.
    text = F.to_csv(F.struct(instant), {"timeZone": zone, "timestampFormat": pattern})
    return F.when(as_column(utc).isNotNull(), text)


def format_with_offset(utc: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Format a UTC timestamp like ``2021-11-05 00:00:00-07:00``, with microseconds if nonzero."""
    text = format_in_zone(utc, zone, "yyyy-MM-dd HH:mm:ss.SSSSSSxxx")
    return F.replace(text, F.lit(".000000"))


def parse_utc_text(text: ColumnOrName) -> Column:
    """Read ``11/05/2021 07:00:00 UTC+0000`` back into a timestamp."""
    return F.to_timestamp_ntz(text, F.lit(f"{TIME_PATTERN} 'UTC+0000'"))
