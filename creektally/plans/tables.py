"""Build the season report tables.

The builders take the output of ``build_report_visits`` and return rows in report order: by creek,
then by the date as a *string*, with nulls last and ties in source order. Intermediate columns are
retained; ``layouts`` defines which columns are published.

Summaries and reviews pre-aggregate records map-side before joining to visits. Individual records
are never shuffled for these tables, regardless of how many a survey has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creektally import schemas
from creektally.functions.numbers import or_zero
from creektally.operators.columns import unpack_position
from creektally.operators.joins import join_children
from creektally.operators.ordering import sort_report, with_row_number
from creektally.plans import layouts
from creektally.plans.carcasses import carcasses_by_species
from creektally.plans.live_fish import live_totals, with_counters
from creektally.plans.roster import with_roster
from creektally.plans.visits import DEFAULT_YEAR, load_season

# Sort by year first so a multi-year table can be written per year without another sort.
REPORT_ORDER = ("survey_year", "strStream", "dtmDate_Pacific")
_SOURCE_ORDER = ("objectid_x", "objectid_y", "globalid_y")


def join_sightings_to_visits(visits: DataFrame, live_fish: DataFrame) -> DataFrame:
    """Join sightings to their visits, dropping orphan records. The result is unsorted."""
    created_at = F.col("CreationDate_Pacific").alias("CreationDate_Pacific_x")
    visit_context = _select_visit_context(
        visits, "ysnLiveFish", created_at, "created_with_offset", "new_protocol"
    )
    return join_children(
        visit_context, _select_non_audit_columns(live_fish, schemas.LIVE_FISH.names)
    )


def build_detail_table(df: DataFrame) -> DataFrame:
    """Sort sighting or carcass records in report order.

    The sort key includes record ids so that a very large survey can span multiple partitions.
    """
    return sort_report(df, REPORT_ORDER, _SOURCE_ORDER)


def find_rows(visits: DataFrame, carcasses: DataFrame) -> DataFrame:
    """Join carcasses to their visits, dropping orphan records. The result is unsorted."""
    visit_context = _select_visit_context(
        visits, "ysnCarcasses", "CreationDate_Pacific"
    )
    return join_children(
        visit_context, _select_non_audit_columns(carcasses, schemas.CARCASSES.names)
    )


def build_protocol_table(sightings: DataFrame, new_protocol: bool = True) -> DataFrame:
    """Filter joined sightings to one protocol, add counts, and apply the CSV extract layout."""
    with_counts = with_counters(sightings.filter(F.col("new_protocol") == new_protocol))
    extract = with_counts.withColumn(
        "CreationDate_Pacific_x", F.col("created_with_offset")
    )
    return build_detail_table(extract).selectExpr(*layouts.EXTRACT)


def build_live_summary_table(
    visits_with_roster: DataFrame, sightings: DataFrame
) -> DataFrame:
    """Aggregate live fish counts by visit and species, keeping visits with no sightings."""
    return _sort_species_summary(
        live_totals(visits_with_roster, sightings, "left"), "strLiveSpecies"
    )


def build_carcass_summary_table(
    visits_with_roster: DataFrame, carcasses: DataFrame
) -> DataFrame:
    """Aggregate carcass counts by visit and non-null species, keeping visits with no carcasses."""
    totals = carcasses_by_species(visits_with_roster, carcasses, "left")
    summary = totals.withColumn("intTotalCarcasses", or_zero("intNumCarcasses"))
    return _sort_species_summary(summary, "strCarcassSpecies")


def _select_visit_context(visits: DataFrame, *columns) -> DataFrame:
    return visits.select("globalid", "objectid", *REPORT_ORDER, *columns)


def _select_non_audit_columns(
    df: DataFrame, schema_columns: Sequence[str]
) -> DataFrame:
    return df.selectExpr(*schema_columns).drop(
        "CreationDate", "Creator", "EditDate", "Editor"
    )


def _sort_species_summary(df: DataFrame, species: str) -> DataFrame:
    return sort_report(df, REPORT_ORDER, ["objectid", "globalid", species])


def survey_metadata(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Build the Metadata table: a year's surveys with roster, local date and duration."""
    visits_with_roster = with_roster(*load_season(spark, folder, year, "observers"))
    return visits_with_roster.selectExpr(*layouts.REPORT[layouts.METADATA])


def live_fish_detail(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Build the Live Fish table: a year's sightings with survey columns and coordinates."""
    detail = build_detail_table(
        join_sightings_to_visits(*load_season(spark, folder, year, "live_fish"))
    )
    return unpack_position(detail.selectExpr(*layouts.REPORT[layouts.LIVE_FISH]))


def carcass_detail(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Build the Carcasses table: a year's carcass records with survey columns and coordinates."""
    detail = build_detail_table(
        find_rows(*load_season(spark, folder, year, "carcasses"))
    )
    return unpack_position(detail.selectExpr(*layouts.REPORT[layouts.CARCASSES]))


def live_fish_summary(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Build the main table: a year's live fish, pair and redd counts by survey and species.

    A survey with no counts keeps one row with 0 fish, because a zero count is still a valid
    observation.
    """
    visits, observers, live_fish = load_season(
        spark, folder, year, "observers", "live_fish"
    )
    summary = build_live_summary_table(with_roster(visits, observers), live_fish)
    return summary.selectExpr(*layouts.REPORT[layouts.LIVE_FISH_SUMMARY])


def carcass_summary(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return a year's surveys with total, recounted and new carcasses per non-null species."""
    visits, observers, carcasses = load_season(
        spark, folder, year, "observers", "carcasses"
    )
    summary = build_carcass_summary_table(with_roster(visits, observers), carcasses)
    return summary.selectExpr(*layouts.REPORT[layouts.CARCASS_SUMMARY])


def live_fish_review(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return a year's live counts by survey, creek, date and species, excluding empty surveys."""
    totals = live_totals(*load_season(spark, folder, year, "live_fish"))
    review = _sort_species_summary(totals, "strLiveSpecies").withColumnRenamed(
        "globalid", "globalid_x"
    )
    return review.selectExpr(*layouts.LIVE_FISH_REVIEW)


def carcass_review(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return a year's carcass counts by survey and species.

    Unlike the summary, this includes records with no species.
    """
    totals = carcasses_by_species(
        *load_season(spark, folder, year, "carcasses"), keep_unnamed=True
    )
    review = _sort_species_summary(totals, "strCarcassSpecies").withColumnRenamed(
        "globalid", "globalid_x"
    )
    return review.selectExpr(*layouts.CARCASS_REVIEW)


def live_counts_old_protocol(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return a year's sightings with count columns for surveys created before the cutover."""
    sightings = join_sightings_to_visits(*load_season(spark, folder, year, "live_fish"))
    return unpack_position(build_protocol_table(sightings, new_protocol=False))


def live_counts_new_protocol(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return a year's sightings with count columns for surveys created at or after the cutover."""
    sightings = join_sightings_to_visits(*load_season(spark, folder, year, "live_fish"))
    return unpack_position(build_protocol_table(sightings, new_protocol=True))


def report_row_order(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Assign global row numbers to the Live Fish table so rows can be referenced across files."""
    sort_columns = [*REPORT_ORDER, *_SOURCE_ORDER]
    sightings = join_sightings_to_visits(*load_season(spark, folder, year, "live_fish"))
    numbered = with_row_number(
        sightings.select("globalid_x", *sort_columns), sort_columns
    )
    return numbered.select(
        "row_no", "strStream", "dtmDate_Pacific", "globalid_x", "globalid_y"
    )
