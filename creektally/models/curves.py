"""Least-squares fits per run and per creek, solved in closed form from grouped sums."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creektally.plans.live_fish import RUN_KEYS, count_daily_fish, count_fish_by_visit
from creektally.plans.visits import filter_countable_visits, load_visits

# A flatter parabola implies a standard deviation above 100 days, which is implausible for a run.
_MAX_QUADRATIC_COEFFICIENT = -0.00005


def fit_bell_curves(
    visits: DataFrame, live_fish: DataFrame, min_days: int = 4
) -> DataFrame:
    """Fit a parabola to each run's log counts to get its peak (days since 1 January) and spread."""
    day_offset = F.datediff(
        "survey_day", F.make_date("survey_year", F.lit(1), F.lit(1))
    )
    daily_counts_df = count_daily_fish(visits, live_fish).withColumn(
        "centre", F.avg(day_offset).over(Window.partitionBy(*RUN_KEYS))
    )
    # Centre days on the run's mean day to keep the normal equations well conditioned.
    t, y = day_offset - F.col("centre"), F.log("fish")
    moments_df = daily_counts_df.groupBy(*RUN_KEYS).agg(
        F.count("*").alias("fit_days"),
        F.first("centre").alias("centre"),
        F.var_pop(t).alias("tt"),
        F.covar_pop(t, t * t).alias("tq"),
        F.var_pop(t * t).alias("qq"),
        F.covar_pop(t, y).alias("ty"),
        F.covar_pop(t * t, y).alias("qy"),
    )
    linear_coef = F.expr("try_divide(ty * qq - qy * tq, tt * qq - tq * tq)")
    quadratic_coef = F.expr("try_divide(qy * tt - ty * tq, tt * qq - tq * tq)")
    is_bell_shaped = quadratic_coef < _MAX_QUADRATIC_COEFFICIENT
    return moments_df.filter(F.col("fit_days") >= min_days).select(
        *RUN_KEYS,
        "fit_days",
        F.when(
            is_bell_shaped, F.col("centre") - linear_coef / (2 * quadratic_coef)
        ).alias("peak_t"),
        F.when(is_bell_shaped, F.sqrt(-1 / (2 * quadratic_coef))).alias("spread_days"),
    )


def fit_creek_trends(
    visits: DataFrame, live_fish: DataFrame, min_surveys: int = 3, min_years: int = 3
) -> DataFrame:
    """Fit a line to each creek's yearly ln(1 + fish per survey). A factor below 1 is a decline."""
    yearly_levels_df = (
        count_fish_by_visit(filter_countable_visits(visits), live_fish)
        .groupBy("strStream", "survey_year")
        .agg(F.count("*").alias("surveys"), F.log1p(F.avg("fish")).alias("level"))
        .filter(F.col("surveys") >= min_surveys)
    )
    year = F.col("survey_year")
    slope = F.regr_slope("level", year)
    trends_df = yearly_levels_df.groupBy("strStream").agg(
        F.count("*").alias("year_count"),
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
        F.exp(slope).alias("yearly_factor"),
        F.exp(F.avg("level") + slope * (F.max(year) - F.avg(year))).alias(
            "last_fitted"
        ),
    )
    return trends_df.filter(F.col("year_count") >= min_years)


def run_curve_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a bell curve per creek, year and species to estimate peak timing between visits."""
    return fit_bell_curves(*load_visits(spark, folder, "live_fish"))


def creek_trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each creek's multi-year trend in live fish per survey to identify declining runs."""
    return fit_creek_trends(*load_visits(spark, folder, "live_fish"))
