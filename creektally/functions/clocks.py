"""Parse manually entered clock times such as ``9:05`` and compute durations between them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from creektally.functions import ColumnOrName, as_column
from creektally.functions.times import seconds_between

_CLOCK_TIME_PATTERN = r"\A([01]?[0-9]|2[0-3]):[0-5]?[0-9]\z"
_SECONDS_PER_DAY = 86_400

# Placeholder shown in reports when a duration cannot be computed.
NO_DURATION = "NaT"


def is_clock_time(text: ColumnOrName) -> Column:
    """Return whether the text is exactly a 24-hour hour:minute time, or null for null input."""
    return as_column(text).rlike(_CLOCK_TIME_PATTERN)


def clock_minutes(text: ColumnOrName) -> Column:
    """Parse a clock time into minutes since midnight, returning null for malformed input."""
    hour, minute = (
        F.substring_index(text, ":", index).try_cast("long") for index in (1, -1)
    )
    return F.when(is_clock_time(text), hour * 60 + minute)


def combine_date_and_time(date: ColumnOrName, clock_time: ColumnOrName) -> Column:
    """Combine ``date`` and ``clock_time`` into a timestamp without a time zone."""
    midnight = as_column(date).cast("timestamp_ntz")
    return F.timestamp_add("MINUTE", clock_minutes(clock_time), midnight)


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return whole seconds between two wall-clock timestamps, negative if ``end`` is earlier."""
    return seconds_between(start, end).cast("long")


def duration_text(seconds: ColumnOrName) -> Column:
    """Format seconds as a duration string such as ``0 days 02:30:00`` or ``-1 days +02:00:00``."""
    seconds = as_column(seconds)
    remainder = F.pmod(seconds, F.lit(_SECONDS_PER_DAY))
    text = F.format_string(
        "%d days %s%02d:%02d:%02d",
        F.floor(seconds / _SECONDS_PER_DAY),
        F.when(seconds < 0, "+").otherwise(""),
        F.floor(remainder / 3600),
        F.floor(remainder / 60) % 60,
        remainder % 60,
    )
    return F.when(seconds.isNull(), NO_DURATION).otherwise(text)
