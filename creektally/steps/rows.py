"""Steps that select columns and filter, sort and union rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, TimestampNTZType

from creektally.codes import PROTOCOL_CUTOVER
from creektally.operators.columns import select_types
from creektally.operators.joins import union_by_name
from creektally.operators.ordering import sort_report
from creektally.operators.timestamps import filter_year, split_at
from creektally.plans import layouts
from creektally.plans.visits import DEFAULT_YEAR, build_report_visits
from creektally.sources.snapshot import load, load_all


def select_survey_report_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Select the survey columns that pass through to the report unchanged, in report order."""
    surveys = load(spark, folder, "surveys")
    return surveys.select(
        *(c for c in layouts.REPORT[layouts.METADATA] if c in surveys.columns)
    )


def select_survey_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Select the survey's numeric ID and timestamp columns by data type rather than by name."""
    return select_types(load(spark, folder, "surveys"), LongType, TimestampNTZType)


def surveys_of_year(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the surveys whose UTC date falls in the given report year."""
    surveys = filter_year(load(spark, folder, "surveys"), "dtmDate", year)
    return surveys.select("globalid", "strStream", "dtmDate")


def split_surveys_by_protocol(spark: SparkSession, folder: str) -> DataFrame:
    """Label surveys as old or new by the protocol cutover, dropping null creation times."""
    protocol_dfs = split_at(
        load(spark, folder, "surveys"), "CreationDate", PROTOCOL_CUTOVER
    )
    return union_by_name(
        df.select("globalid", "CreationDate", F.lit(protocol).alias("protocol"))
        for protocol, df in zip(("old", "new"), protocol_dfs)
    )


def surveys_in_report_order(spark: SparkSession, folder: str) -> DataFrame:
    """Sort all dated surveys in report order: by creek, then by date string, nulls last."""
    visits = build_report_visits(load(spark, folder, "surveys"), year=None)
    sorted_df = sort_report(
        visits, ["strStream", "dtmDate_Pacific"], ["objectid", "globalid"]
    )
    return sorted_df.select("strStream", "dtmDate_Pacific", "objectid", "globalid")


def union_sightings_and_finds(spark: SparkSession, folder: str) -> DataFrame:
    """Union sightings and carcass records by column name, filling missing columns with null."""
    live_fish, carcasses = load_all(spark, folder, "live_fish", "carcasses")
    sightings = live_fish.select(
        "globalid", "parentglobalid", "strLiveSpecies", "intNumRedds"
    )
    carcass_records = carcasses.select(
        "parentglobalid", "globalid", "strCarcassSpecies", "intNumCarcasses"
    )
    return union_by_name([sightings, carcass_records])
