"""Fish abundance metrics per creek, year and species."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creektally.codes import SPECIES
from creektally.functions.numbers import or_zero, total
from creektally.functions.text import coded_or_other
from creektally.operators.aggregates import get_latest_by_key, sum_by
from creektally.operators.columns import drop_null_rows
from creektally.operators.joins import union_by_name
from creektally.plans.carcasses import COUNTED_COLUMNS, new_carcasses
from creektally.plans.live_fish import (
    RUN_KEYS,
    count_fish_by_species,
    fish_measure,
    sum_per_visit,
)
from creektally.plans.visits import filter_countable_visits, load_visits

_SPECIES_RUN_KEYS = ("strStream", "survey_year", "species")


def count_live_and_dead(
    visits: DataFrame, live_fish: DataFrame, carcasses: DataFrame
) -> DataFrame:
    """Count live fish, total carcasses and new carcasses per visit and recorded ``species``."""

    def build_measures(new_protocol: Column) -> dict[str, Column]:
        return {
            "live_total": fish_measure(new_protocol)["fish"],
            "dead_total": F.col("intNumCarcasses"),
            "new_carcasses": new_carcasses(),
        }

    sightings = live_fish.select(
        "parentglobalid", "strLiveSpecies", "strLiveSex", "ysnPairs"
    )
    carcass_records = drop_null_rows(carcasses, "strCarcassSpecies").select(
        *COUNTED_COLUMNS
    )
    species = F.coalesce("strLiveSpecies", "strCarcassSpecies")
    records = union_by_name([sightings, carcass_records]).withColumn("species", species)
    return sum_per_visit(
        filter_countable_visits(visits), records, build_measures, ["species"], "inner"
    )


def run_totals(
    visits: DataFrame, live_fish: DataFrame, carcasses: DataFrame
) -> DataFrame:
    """Count live fish, new carcasses and surveys with records per creek, year and species."""
    return (
        count_live_and_dead(visits, live_fish, carcasses)
        .groupBy(*_SPECIES_RUN_KEYS)
        .agg(
            total("live_total").alias("live_total"),
            total("new_carcasses").alias("new_carcasses"),
            F.count("*").alias("surveys_with_records"),
        )
    )


def get_peak_counts(
    visits: DataFrame, live_fish: DataFrame, carcasses: DataFrame
) -> DataFrame:
    """Return each run's earliest day with the highest live-plus-dead count, including recounts."""
    records = count_live_and_dead(
        visits, drop_null_rows(live_fish, "strLiveSpecies"), carcasses
    )
    daily_counts = (
        sum_by(
            records, [*_SPECIES_RUN_KEYS, "survey_day"], ["live_total", "dead_total"]
        )
        .withColumnRenamed("survey_day", "peak_day")
        .withColumn("peak_count", F.col("live_total") + F.col("dead_total"))
        .filter("peak_count > 0")
    )
    return get_latest_by_key(
        daily_counts,
        _SPECIES_RUN_KEYS,
        F.struct("peak_count", -F.unix_date("peak_day")),
    )


def estimate_auc_escapement(
    visits: DataFrame,
    live_fish: DataFrame,
    residence_days: float = 10,
    max_gap_days: int = 30,
) -> DataFrame:
    """Estimate escapement as the area under each run's count curve divided by residence time.

    The trapezoidal rule weights each survey day by half of its adjacent gaps, so days without fish
    do not need zero-filled rows. Gaps longer than ``max_gap_days`` are not interpolated.
    """
    day = F.col("day")
    creek_year_window = Window.partitionBy("strStream", "survey_year")

    def get_preceding_gap(order_col: Column) -> Column:
        preceding_window = creek_year_window.orderBy(order_col).rangeBetween(
            Window.unboundedPreceding, -1
        )
        gap = order_col - F.max(order_col).over(preceding_window)
        return or_zero(F.when(gap <= max_gap_days, gap))

    fish_counts = count_fish_by_species(
        filter_countable_visits(visits),
        drop_null_rows(live_fish, "strLiveSpecies"),
        "left",
    )
    daily_counts = sum_by(
        fish_counts.withColumn("day", F.unix_date("survey_day")),
        [*RUN_KEYS, "day"],
        ["fish"],
    )
    return (
        daily_counts.withColumn(
            "days_covered", (get_preceding_gap(day) + get_preceding_gap(-day)) / 2
        )
        .withColumn(
            "day_no", F.dense_rank().over(creek_year_window.orderBy(day)).cast("long")
        )
        .withColumn("survey_days", F.max("day_no").over(creek_year_window))
        .filter("fish > 0")
        .groupBy(*RUN_KEYS, "survey_days")
        .agg(F.sum(F.col("fish") * F.col("days_covered")).alias("fish_days"))
        .withColumn("spawners", F.col("fish_days") / residence_days)
    )


def build_species_matrix(visits: DataFrame, live_fish: DataFrame) -> DataFrame:
    """Pivot counts to one row per visit and one column per species, with 0 for unseen species."""
    column_names = {
        **{species: species.lower() for species in SPECIES},
        "other": "other_species",
    }
    species = coded_or_other("strLiveSpecies", SPECIES)
    agg_exprs = (
        total(F.when(species == code, F.col("fish"))).alias(name)
        for code, name in column_names.items()
    )
    fish_counts = count_fish_by_species(
        filter_countable_visits(visits), live_fish, "left"
    )
    return fish_counts.groupBy("globalid", "strStream", "survey_day").agg(*agg_exprs)


def creek_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Report season totals of live fish and new carcasses per creek, year and species."""
    return run_totals(*load_visits(spark, folder, "live_fish", "carcasses"))


def peak_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Report the peak live-plus-dead count (a standard abundance index) per creek, year and species."""
    return get_peak_counts(*load_visits(spark, folder, "live_fish", "carcasses"))


def escapement_area_under_curve(
    spark: SparkSession, folder: str, residence_days: float = 10
) -> DataFrame:
    """Estimate spawners per creek, year and species from repeated live counts."""
    return estimate_auc_escapement(
        *load_visits(spark, folder, "live_fish"), residence_days
    )


def survey_species_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build a survey-by-species count matrix with explicit zeros for statistical analysis."""
    return build_species_matrix(*load_visits(spark, folder, "live_fish"))
