"""Survey effort metrics: creek coverage, observer effort and sighting rates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creektally.functions.numbers import total
from creektally.operators.columns import drop_null_rows
from creektally.plans.live_fish import count_fish_by_visit
from creektally.plans.roster import get_crew_members
from creektally.plans.visits import (
    filter_countable_visits,
    survey_duration_minutes,
    load_visits,
    filter_located_visits,
)


def compute_sighting_rates(visits: DataFrame, live_fish: DataFrame) -> DataFrame:
    """Compute fish per hour by year, viewing condition and flow for surveys with a valid duration."""
    timed_visits = drop_null_rows(
        filter_countable_visits(visits).withColumn(
            "minutes", survey_duration_minutes()
        ),
        "minutes",
    )
    return (
        count_fish_by_visit(timed_visits, live_fish)
        .groupBy("survey_year", "strViewingConditions", "strStreamFlow")
        .agg(
            F.count("*").alias("survey_count"),
            F.sum("minutes").alias("total_minutes"),
            F.sum("fish").alias("live_total"),
        )
        .withColumn("fish_per_hour", 60 * F.col("live_total") / F.col("total_minutes"))
    )


def compute_creek_coverage(visits: DataFrame, long_gap_days: int = 14) -> DataFrame:
    """Summarize surveys, survey days and gaps between survey days per creek and year."""
    creek_year_keys = ["strStream", "survey_year"]
    day = F.col("survey_day")
    gap = F.col("gap")
    next_day = F.lead(day).over(Window.partitionBy(*creek_year_keys).orderBy(day))
    daily_counts = filter_located_visits(visits).groupBy(*creek_year_keys, day).count()
    return (
        daily_counts.withColumn("gap", F.datediff(next_day, day))
        .groupBy(*creek_year_keys)
        .agg(
            F.sum("count").alias("survey_count"),
            F.count("*").alias("survey_days"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            F.max(gap).alias("longest_gap"),
            F.min_by(day, F.when(gap.isNotNull(), F.struct(-gap, day))).alias(
                "longest_gap_from"
            ),
            F.count_if(gap > long_gap_days).alias("long_gaps"),
        )
    )


def compute_observer_effort(visits: DataFrame, observers: DataFrame) -> DataFrame:
    """Total surveys, creeks, days and minutes per observer and year, counting each survey once."""
    dated_visits = drop_null_rows(visits, "dtmDate").withColumn(
        "minutes", survey_duration_minutes()
    )
    return (
        get_crew_members(
            dated_visits, observers, "survey_year", "survey_day", "strStream", "minutes"
        )
        .groupBy("observer_name", "survey_year")
        .agg(
            F.count("*").alias("survey_count"),
            F.count_distinct("strStream").alias("creek_count"),
            F.count_distinct("survey_day").alias("field_days"),
            total("minutes").alias("total_minutes"),
            F.count_if(F.col("minutes").isNull()).alias("untimed_surveys"),
        )
    )


def fish_per_survey_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Report live fish per hour by viewing and flow condition, to show where counts tend to be low."""
    return compute_sighting_rates(*load_visits(spark, folder, "live_fish"))


def survey_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report survey frequency per creek and year, and long gaps that make counts less reliable."""
    return compute_creek_coverage(*load_visits(spark, folder))


def observer_effort(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize field work per observer and year for staff and volunteer reporting."""
    return compute_observer_effort(*load_visits(spark, folder, "observers"))
