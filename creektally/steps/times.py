"""Steps that decode, localize and format timestamps."""

from pyspark.sql import Column, DataFrame, SparkSession

from creektally import schemas
from creektally.functions.clocks import (
    combine_date_and_time,
    duration_text,
    elapsed_seconds,
)
from creektally.functions.times import format_date, local_day
from creektally.operators.timestamps import (
    decode_epoch_ms,
    format_timestamps,
    with_local_time,
    with_local_times,
)
from creektally.sources.snapshot import load

_START = "dtmManualTimeStart"
_END = "dtmManualTimeEnd"


def decode_carcass_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the carcass audit columns from epoch milliseconds to UTC timestamps."""
    df = load(spark, folder, "carcasses").select(
        "globalid", *schemas.CARCASS_EPOCH_COLUMNS
    )
    return decode_epoch_ms(df, schemas.CARCASS_EPOCH_COLUMNS)


def localize_sighting_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sighting's creation time in both UTC and local time."""
    df = load(spark, folder, "live_fish").select("globalid", "CreationDate")
    return with_local_time(df, "CreationDate")


def localize_survey_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Add a local time column for each survey timestamp column."""
    surveys = load(spark, folder, "surveys")
    return with_local_times(
        surveys.select("globalid", "dtmDate", "CreationDate", "EditDate")
    )


def format_survey_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Format the UTC and local survey timestamps as output strings."""
    return format_timestamps(localize_survey_timestamps(spark, folder))


def format_survey_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each survey's UTC timestamp and its local date as formatted in the report."""
    formatted_date = format_date(local_day("dtmDate")).alias("dtmDate_Pacific")
    return load(spark, folder, "surveys").select("globalid", "dtmDate", formatted_date)


def parse_survey_clock_times(spark: SparkSession, folder: str) -> DataFrame:
    """Combine survey start and end times with the local date. Malformed times become null."""
    return _select_with_clock_times(
        spark, folder, _wall(_START).alias("started"), _wall(_END).alias("ended")
    )


def compute_survey_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each survey's wall-clock duration in seconds, negative if end precedes start."""
    return _select_with_clock_times(
        spark, folder, elapsed_seconds(_wall(_START), _wall(_END)).alias("seconds")
    )


def format_survey_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Format each survey's duration as it appears in the report."""
    durations = compute_survey_durations(spark, folder)
    return durations.withColumn("dtmManualTimeTotal", duration_text("seconds")).drop(
        "seconds"
    )


def _wall(time_column: str) -> Column:
    return combine_date_and_time(local_day("dtmDate"), time_column)


def _select_with_clock_times(
    spark: SparkSession, folder: str, *columns: Column
) -> DataFrame:
    return load(spark, folder, "surveys").select("globalid", _START, _END, *columns)
