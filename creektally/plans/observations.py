"""Normalize field records for joining with other timestamped data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creektally.codes import LOCAL_ZONE, UTC
from creektally.functions.clocks import combine_date_and_time, elapsed_seconds
from creektally.functions.times import (
    from_epoch_ms,
    local_day,
    convert_time_zone,
    unambiguous_utc,
)
from creektally.operators.joins import union_by_name
from creektally.plans.visits import load_visits, join_to_visits
from creektally.sources.snapshot import load


def union_observations(live_fish: DataFrame, carcasses: DataFrame) -> DataFrame:
    """Union live fish and carcass records, aligning column names and the ``created_utc`` type."""
    common_columns = ("globalid", "parentglobalid", "SHAPE")
    sightings = live_fish.select(
        F.lit("live_fish").alias("layer"),
        *common_columns,
        F.col("strLiveSpecies").alias("species"),
        F.col("strLiveSex").alias("sex"),
        F.col("CreationDate").alias("created_utc"),
        "intNumRedds",
    )
    carcass_records = carcasses.select(
        F.lit("carcasses").alias("layer"),
        *common_columns,
        F.col("strCarcassSpecies").alias("species"),
        F.col("strCarcassSex").alias("sex"),
        from_epoch_ms("CreationDate").alias("created_utc"),
        "intNumCarcasses",
    )
    return union_by_name([sightings, carcass_records])


def convert_clock_times_to_utc(surveys: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Convert each survey's three local times to UTC, and add wall-clock and elapsed durations.

    The two durations differ across a daylight saving transition. Nonexistent or ambiguous local
    times convert to null. Midnight rollover is not applied.
    """
    time_columns = {
        "start": "dtmManualTimeStart",
        "turn": "dtmManualTimeTurn",
        "end": "dtmManualTimeEnd",
    }
    converted = (
        surveys.withColumn("survey_day", local_day("dtmDate", zone))
        .withColumns(
            {
                f"{event}_wall": combine_date_and_time("survey_day", column)
                for event, column in time_columns.items()
            }
        )
        .withColumns(
            {
                f"{event}_utc": unambiguous_utc(F.col(f"{event}_wall"), zone)
                for event in time_columns
            }
        )
    )
    return converted.select(
        "globalid",
        "survey_day",
        "start_utc",
        "turn_utc",
        "end_utc",
        (elapsed_seconds("start_wall", "end_wall") / 60)
        .cast("long")
        .alias("wall_minutes"),
        (elapsed_seconds("start_utc", "end_utc") / 60)
        .cast("long")
        .alias("elapsed_minutes"),
    )


def observations_union(spark: SparkSession, folder: str) -> DataFrame:
    """Return live fish and carcass records from all years, with creek and day where known."""
    visits, live_fish, carcasses = load_visits(spark, folder, "live_fish", "carcasses")
    observations = union_observations(live_fish, carcasses)
    return join_to_visits(
        observations, visits, "strStream", "survey_day", how="left"
    ).select(
        "layer",
        "globalid",
        "parentglobalid",
        "strStream",
        "survey_day",
        "species",
        "sex",
        "intNumRedds",
        "intNumCarcasses",
        "SHAPE.*",
        convert_time_zone("created_utc", UTC, LOCAL_ZONE).alias("created_pacific"),
    )


def survey_clocks_to_utc(spark: SparkSession, folder: str) -> DataFrame:
    """Convert every survey's manually entered local times to UTC timestamps and durations."""
    return convert_clock_times_to_utc(load(spark, folder, "surveys"))
