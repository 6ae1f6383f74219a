"""Run timing analytics: weekly fish counts and cumulative percentile dates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creektally.execution import materialize
from creektally.functions.times import week_start
from creektally.operators.columns import drop_null_rows
from creektally.plans.live_fish import RUN_KEYS, count_daily_fish, count_fish_by_species
from creektally.plans.visits import filter_countable_visits, load_visits


def compute_weekly_runs(visits: DataFrame, live_fish: DataFrame) -> DataFrame:
    """Compute fish counts, fish per survey and running totals by year, species and surveyed week."""
    week_keys = ["survey_year", "week_start"]
    visits = filter_countable_visits(visits).withColumn(
        "week_start", week_start("survey_day")
    )
    survey_counts = visits.groupBy(*week_keys).agg(F.count("*").alias("survey_count"))
    fish_counts = materialize(
        count_fish_by_species(visits, drop_null_rows(live_fish, "strLiveSpecies"))
        .groupBy(*week_keys, "strLiveSpecies")
        .agg(F.sum("fish").alias("live_total"))
    )
    # Each week gets a row per species seen that year. The fan-out is bounded at 54 weeks per year.
    species_by_year = fish_counts.select("survey_year", "strLiveSpecies").distinct()
    cumulative_window = Window.partitionBy("survey_year", "strLiveSpecies").orderBy(
        "week_start"
    )
    return (
        survey_counts.join(species_by_year, "survey_year")
        .join(fish_counts, [*week_keys, "strLiveSpecies"], "left")
        .fillna(0, ["live_total"])
        .withColumn("fish_per_survey", F.col("live_total") / F.col("survey_count"))
        .withColumn("running_total", F.sum("live_total").over(cumulative_window))
    )


def compute_run_milestones(
    visits: DataFrame, live_fish: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute each run's first and last day, and the day it reached each cumulative percentile."""
    run_window = Window.partitionBy(*RUN_KEYS)
    daily_counts = count_daily_fish(visits, live_fish).withColumns(
        {
            "so_far": F.sum("fish").over(run_window.orderBy("survey_day")),
            "live_total": F.sum("fish").over(run_window),
        }
    )

    def percentile_day(percentile: int) -> Column:
        is_reached = 100 * F.col("so_far") >= percentile * F.col("live_total")
        return F.min(F.when(is_reached, F.col("survey_day"))).alias(f"day_{percentile}")

    return daily_counts.groupBy(*RUN_KEYS, "live_total").agg(
        F.min("survey_day").alias("first_day"),
        *map(percentile_day, percentiles),
        F.max("survey_day").alias("last_day"),
    )


def weekly_run_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly fish counts per species across all creeks, normalized by survey effort."""
    return compute_weekly_runs(*load_visits(spark, folder, "live_fish"))


def run_timing_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dates on which each creek's run reached 10%, 50% and 90% of its total count."""
    return compute_run_milestones(*load_visits(spark, folder, "live_fish"))
