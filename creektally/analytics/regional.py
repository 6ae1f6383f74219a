"""Regional live counts: subtotals, creek rankings and the impact of the protocol change."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creektally.codes import PROTOCOL_CUTOVER
from creektally.execution import materialize
from creektally.functions.times import utc_literal
from creektally.operators.aggregates import sum_by
from creektally.operators.columns import drop_null_rows
from creektally.operators.joins import skew_safe_join, union_by_name
from creektally.plans.live_fish import RUN_KEYS, count_fish_by_species
from creektally.plans.visits import filter_countable_visits, load_visits

_YEAR_SPECIES_KEYS = ("survey_year", "strLiveSpecies")
# Subtotal grain labels, indexed by the cube's grouping id.
_GRAINS = ["year_species", "year", "species", "all"]


def compute_regional_subtotals(visits: DataFrame, live_fish: DataFrame) -> DataFrame:
    """Compute fish totals and exact counts of surveys and creeks with fish, at four grains.

    Flagging the first species row of each survey makes survey counts additive, so the cube can run
    on pre-aggregated creek totals instead of survey-level rows.
    """
    is_first_row = (
        F.row_number().over(Window.partitionBy("globalid").orderBy("strLiveSpecies"))
        == 1
    )
    creek_totals = (
        count_fish_by_species(filter_countable_visits(visits), live_fish)
        .filter("fish > 0")
        .withColumn("first", is_first_row)
        .groupBy(*RUN_KEYS)
        .agg(
            F.sum("fish").alias("fish"),
            F.count("*").alias("surveys"),
            F.count_if("first").alias("first_surveys"),
        )
    )
    is_all_species = F.grouping("strLiveSpecies") == 1
    survey_count = F.when(is_all_species, F.sum("first_surveys")).otherwise(
        F.sum("surveys")
    )
    cube = creek_totals.cube(*_YEAR_SPECIES_KEYS).agg(
        F.lit(_GRAINS)[F.grouping_id().cast("int")].alias("grain"),
        F.sum("fish").alias("live_total"),
        survey_count.alias("survey_count"),
        F.count_distinct("strStream").alias("creek_count"),
    )
    # A cube on empty input has no grand total, so add a zero row to guarantee one.
    default_total_row = visits.sparkSession.sql("SELECT 'all' AS grain")
    return sum_by(
        union_by_name([cube, default_total_row]), ["grain", *_YEAR_SPECIES_KEYS]
    )


def rank_top_creeks(
    visits: DataFrame, live_fish: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top creeks by fish count per year and species, with prior-year total and rank.

    Only the top N are ranked, so Spark can apply the limit in each task before the shuffle. The
    prior-year rank is computed by counting the creeks that sorted at or above the creek that year.
    """
    visits = filter_countable_visits(visits)
    fish_counts = count_fish_by_species(
        visits, drop_null_rows(live_fish, "strLiveSpecies")
    ).filter("fish > 0")
    creek_totals = materialize(
        fish_counts.groupBy(*RUN_KEYS).agg(F.sum("fish").alias("live_total"))
    )
    next_year = (F.col("survey_year") + 1).alias("survey_year")
    previous_totals = creek_totals.withColumn("survey_year", next_year)

    rank_window = Window.partitionBy(*_YEAR_SPECIES_KEYS).orderBy(
        F.desc("live_total"), "strStream"
    )
    top_creeks = materialize(
        creek_totals.withColumn("creek_rank", F.row_number().over(rank_window))
        .filter(F.col("creek_rank") <= top_n)
        .join(
            previous_totals.withColumnRenamed("live_total", "previous_total"),
            list(RUN_KEYS),
            "left",
        )
    )

    comparison_totals = previous_totals.withColumnsRenamed(
        {"strStream": "rival", "live_total": "rival_total"}
    )
    previous_ranks = (
        skew_safe_join(
            comparison_totals, top_creeks, _YEAR_SPECIES_KEYS, spread_by="rival"
        )
        .filter("(-rival_total, rival) <= (-previous_total, strStream)")
        .groupBy(*RUN_KEYS)
        .agg(F.count("*").alias("previous_rank"))
    )
    surveyed_previous_year = visits.select(
        "strStream", next_year, F.lit(0).alias("no_fish")
    ).distinct()
    return (
        top_creeks.join(previous_ranks, list(RUN_KEYS), "left")
        .join(surveyed_previous_year, ["strStream", "survey_year"], "left")
        .select(
            *_YEAR_SPECIES_KEYS,
            F.col("creek_rank").cast("long"),
            "strStream",
            "live_total",
            F.coalesce("previous_total", "no_fish").alias("previous_total"),
            "previous_rank",
        )
    )


def count_fish_by_protocol(
    visits: DataFrame, live_fish: DataFrame, cutover: datetime = PROTOCOL_CUTOVER
) -> DataFrame:
    """Count fish per year and species under each protocol, as reported, and by visit date."""
    is_post_cutover = F.col("dtmDate") >= utc_literal(cutover)
    fish_by_visit_date = F.when(is_post_cutover, F.col("new_fish")).otherwise(
        F.col("old_fish")
    )
    return (
        count_fish_by_species(drop_null_rows(visits, "dtmDate"), live_fish)
        .groupBy(*_YEAR_SPECIES_KEYS)
        .agg(
            F.sum("sightings").alias("sightings"),
            F.sum("old_fish").alias("fish_old_rule"),
            F.sum("new_fish").alias("fish_new_rule"),
            F.sum("fish").alias("fish_reported"),
            F.sum(fish_by_visit_date).alias("fish_by_visit_date"),
        )
    )


def species_year_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Report regional live counts and occupied creeks by year and species, with all subtotals."""
    return compute_regional_subtotals(*load_visits(spark, folder, "live_fish"))


def top_creeks_year_over_year(
    spark: SparkSession, folder: str, top_n: int = 10
) -> DataFrame:
    """Report the top creeks by live count per year and species, compared with the previous year."""
    return rank_top_creeks(*load_visits(spark, folder, "live_fish"), top_n)


def protocol_cutover_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the protocol change's effect on live counts so years before and after can be compared."""
    return count_fish_by_protocol(*load_visits(spark, folder, "live_fish"))
