"""Time zone conversion, time filtering and timestamp formatting for DataFrames.

Spark has no per-column time zone. Timestamp columns hold wall-clock time, and the zone is stored in
column metadata once known; a column without it is *naive*. A local copy also records its source
column, because wall-clock time alone is ambiguous in the hour repeated when daylight saving ends.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from creektally.codes import LOCAL_SUFFIX, LOCAL_ZONE, UTC
from creektally.functions import quoted, stored_column
from creektally.functions.times import (
    TIME_PATTERN,
    from_epoch_ms,
    parse_utc_text,
    convert_time_zone,
    utc_literal,
    format_in_zone,
)
from creektally.operators.columns import columns_of_type

_ZONE, _COPY_OF = "zone", "copy_of"


def filter_year(rows: DataFrame, column: str, year: int) -> DataFrame:
    """Filter to one calendar year, using a range condition to allow predicate pushdown."""
    start, end = (utc_literal(datetime(y, 1, 1)) for y in (year, year + 1))
    return rows.filter((F.col(column) >= start) & (F.col(column) < end))


def split_at(
    rows: DataFrame, column: str, cutover: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split into rows before a UTC cutover and rows at or after it, dropping null timestamps."""
    cutover_ts = utc_literal(cutover)
    return rows.filter(F.col(column) < cutover_ts), rows.filter(
        F.col(column) >= cutover_ts
    )


def decode_epoch_ms(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert epoch milliseconds to UTC timestamps. Existing timestamps are only tagged as UTC."""
    timestamp_columns = columns_of_type(rows, TimestampNTZType)

    def to_utc(name: str) -> Column:
        value = (
            stored_column(name)
            if name in timestamp_columns
            else from_epoch_ms(stored_column(name))
        )
        return value.alias(name, metadata={_ZONE: UTC})

    return _replace(rows, {name: to_utc(name) for name in columns})


def with_local_time(
    rows: DataFrame,
    *columns: str,
    suffix: str = LOCAL_SUFFIX,
    source_zone: str = UTC,
    target_zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Tag timestamp columns with ``source_zone`` and append suffixed copies in ``target_zone``."""
    updates = {}
    for name in columns:
        local_name = name + suffix
        if local_name in rows.columns:
            raise ValueError(
                f"The local copy of {name} would overwrite the column {local_name}"
            )
        value = stored_column(name)
        updates[name] = value.alias(name, metadata={_ZONE: source_zone})
        updates[local_name] = convert_time_zone(value, source_zone, target_zone).alias(
            local_name, metadata={_ZONE: target_zone, _COPY_OF: name}
        )
    return _replace(rows, updates)


def with_local_times(
    rows: DataFrame,
    suffix: str = LOCAL_SUFFIX,
    source_zone: str = UTC,
    target_zone: str = LOCAL_ZONE,
    include_zoned: bool = False,
) -> DataFrame:
    """Add a local-time copy of every naive timestamp column.

    Columns already tagged with ``source_zone`` are included only if ``include_zoned`` is set.
    """
    zones = (None, source_zone) if include_zoned else (None,)
    timestamp_columns = columns_of_type(rows, TimestampNTZType)
    to_convert = [
        name
        for name in timestamp_columns
        if rows.schema[name].metadata.get(_ZONE) in zones
    ]
    return with_local_time(
        rows,
        *to_convert,
        suffix=suffix,
        source_zone=source_zone,
        target_zone=target_zone,
    )


def format_timestamps(rows: DataFrame) -> DataFrame:
    """Rewrite every timestamp as text in its own zone, like ``11/05/2021 00:00:00 PDT-0700``.

    A naive value has nothing after the last space. Fractions are cut and null stays null.
    """
    formatted = {
        field.name: _format_timestamp(field, rows.schema).alias(
            field.name, metadata=field.metadata
        )
        for field in rows.schema
        if isinstance(field.dataType, TimestampNTZType)
    }
    return _replace(rows, formatted)


def without_local_copies(rows: DataFrame) -> DataFrame:
    """Drop the columns that ``with_local_times`` added."""
    return rows.drop(
        *(field.name for field in rows.schema if _COPY_OF in field.metadata)
    )


def parse_timestamps(rows: DataFrame) -> DataFrame:
    """Reverse ``with_local_times`` and ``format_timestamps`` using their column metadata."""
    originals = without_local_copies(rows)
    utc_columns = [
        field.name for field in originals.schema if field.metadata.get(_ZONE) == UTC
    ]
    return originals.withColumns(
        {name: parse_utc_text(stored_column(name)) for name in utc_columns}
    )


def _format_timestamp(field: StructField, schema: StructType) -> Column:
    if _ZONE not in field.metadata:
        return F.concat(
            format_in_zone(stored_column(field.name), UTC, TIME_PATTERN), F.lit(" ")
        )
    zoned_fields = {other.name: other for other in schema if _ZONE in other.metadata}
    source_field = zoned_fields.get(field.metadata.get(_COPY_OF), field)
    value = stored_column(source_field.name)
    zone = source_field.metadata[_ZONE]
    utc = value if zone == UTC else convert_time_zone(value, zone, UTC)
    return format_in_zone(utc, field.metadata[_ZONE])


def _replace(rows: DataFrame, updates: dict[str, Column]) -> DataFrame:
    """Add or replace columns like ``withColumns``, but preserve alias metadata."""
    existing = {name: quoted(name) for name in rows.columns}
    return rows.select(*(existing | updates).values())
