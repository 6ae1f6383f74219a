"""Visits: surveys enriched with the derived columns that all jobs share.

This is the only place where the time zone and the protocol cutover are applied. Jobs take visits
rather than raw surveys, so another region's settings apply consistently to all of them.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creektally.codes import LOCAL_ZONE, PROTOCOL_CUTOVER
from creektally.functions import ColumnOrName
from creektally.functions.clocks import (
    combine_date_and_time,
    clock_minutes,
    duration_text,
    elapsed_seconds,
)
from creektally.functions.numbers import or_zero
from creektally.functions.times import (
    format_date,
    local_day,
    format_with_offset,
    utc_literal,
    format_in_zone,
)
from creektally.operators.columns import drop_null_rows
from creektally.operators.timestamps import filter_year
from creektally.sources.snapshot import load_all

# The year of the protocol change, which is the default year for report tables.
DEFAULT_YEAR = PROTOCOL_CUTOVER.year
# The latest complete season, which the season job reports and the models hold out by default.
LAST_FULL_YEAR = 2024


def to_visits(
    surveys: DataFrame,
    time_zone: str = LOCAL_ZONE,
    cutover: datetime = PROTOCOL_CUTOVER,
) -> DataFrame:
    """Add ``survey_year``, ``survey_day`` and ``new_protocol`` to surveys.

    The year is the UTC year of the visit while the day is its local date, so a year can begin on
    31 December. The protocol depends on when the survey was *created*, and is null if the creation
    time is missing.
    """
    return surveys.withColumns(
        {
            "survey_year": F.year("dtmDate"),
            "survey_day": local_day("dtmDate", time_zone),
            "new_protocol": F.col("CreationDate") >= utc_literal(cutover),
        }
    )


def build_report_visits(
    surveys: DataFrame,
    year: int | None,
    time_zone: str = LOCAL_ZONE,
    cutover: datetime = PROTOCOL_CUTOVER,
) -> DataFrame:
    """Return the visits for ``year`` (all years if None), with times formatted for the report.

    The duration is the end time minus the start time on the day of the visit. It does not account
    for crossing midnight or for daylight saving.
    """
    dated_surveys = (
        drop_null_rows(surveys, "dtmDate")
        if year is None
        else filter_year(surveys, "dtmDate", year)
    )
    start = combine_date_and_time("survey_day", "dtmManualTimeStart")
    end = combine_date_and_time("survey_day", "dtmManualTimeEnd")
    visits = to_visits(dated_surveys, time_zone, cutover).withColumn(
        "seconds", elapsed_seconds(start, end)
    )
    return visits.withColumns(
        {
            "dtmDate_Pacific": format_date("survey_day"),
            "dtmManualTimeTotal": duration_text("seconds"),
            "CreationDate_Pacific": format_in_zone("CreationDate", time_zone),
            "created_with_offset": format_with_offset("CreationDate", time_zone),
        }
    )


def survey_duration_minutes() -> Column:
    """Return the survey duration in minutes, or null unless both times are valid and end > start."""
    minutes = clock_minutes("dtmManualTimeEnd") - clock_minutes("dtmManualTimeStart")
    return F.when(minutes > 0, minutes)


def filter_located_visits(visits: DataFrame) -> DataFrame:
    """Keep visits that have a creek and a date."""
    return drop_null_rows(visits, "strStream", "dtmDate")


def filter_countable_visits(visits: DataFrame) -> DataFrame:
    """Keep visits that have a creek, a date and a known protocol for counting live fish."""
    return drop_null_rows(visits, "strStream", "dtmDate", "CreationDate")


def join_to_visits(
    records: DataFrame, visits: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join records to their parent visits on ``parentglobalid``, adding the given visit columns.

    Adaptive query execution splits partitions skewed by bulk uploads, so no skew detection pass
    is needed.
    """
    parent_visits = visits.select(F.col("globalid").alias("parentglobalid"), *columns)
    return records.join(parent_visits, "parentglobalid", how)


def try_total(value: ColumnOrName) -> Column:
    """Sum a group like ``total``, but return null instead of raising on overflow.

    This allows records to be pre-aggregated before visits are filtered. See ``checked_total``.
    """
    return F.try_sum(or_zero(value))


def checked_total(total_sql: str, name: str, row_count_sql: str) -> Column:
    """Return a visit's ``try_total``, given as SQL, raising an error with the visit id on overflow.

    The result is null where ``row_count_sql`` is null, which means a left join matched no group.
    """
    overflow_error = f"raise_error('The sum of {name} overflows in ' || globalid)"
    return F.expr(
        f"CASE WHEN {row_count_sql} IS NOT NULL THEN coalesce({total_sql}, {overflow_error}) END"
    )


def load_visits(spark: SparkSession, folder: str, *table_names: str) -> list[DataFrame]:
    """Load all visits from a data folder, followed by the named tables."""
    surveys, *tables = load_all(spark, folder, "surveys", *table_names)
    return [to_visits(surveys), *tables]


def load_season(
    spark: SparkSession, folder: str, year: int, *table_names: str
) -> list[DataFrame]:
    """Load one year's report visits from a data folder, followed by the named tables."""
    surveys, *tables = load_all(spark, folder, "surveys", *table_names)
    return [build_report_visits(surveys, year), *tables]
