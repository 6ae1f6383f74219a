"""Forecast the live fish count of each visit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creektally.codes import VIEWING_CONDITIONS
from creektally.execution import materialize
from creektally.functions.numbers import or_zero, ratio_or_zero, deterministic_sum
from creektally.functions.text import coded_or_other
from creektally.functions.times import week_of_year
from creektally.operators.joins import skew_safe_join
from creektally.plans.live_fish import count_fish_by_visit
from creektally.plans.visits import LAST_FULL_YEAR, filter_countable_visits, load_visits

# (grouping keys, prior weight) for each effect, in fitting order. The prior weight is the number of
# visits at which a group's mean residual is shrunk by half.
_EFFECTS = (
    (["week"], 5),
    (["viewing"], 10),
    (["strStream"], 4),
    (["strStream", "three_weeks"], 3),
)


def forecast_counts(
    visits: DataFrame, live_fish: DataFrame, year: int = LAST_FULL_YEAR
) -> DataFrame:
    """Return actual and predicted counts for each visit in ``year``, training on earlier years.

    ln(1 + fish) is modelled as a global mean plus effects for week, viewing conditions, creek and
    creek-specific timing. Each effect is the shrunken mean residual after the preceding effects,
    and is 0 for a group with no training data, such as a new creek.
    """
    visit_counts = count_fish_by_visit(
        filter_countable_visits(visits).filter(F.col("survey_year") <= year), live_fish
    )
    features = materialize(
        visit_counts.select(
            "globalid",
            "strStream",
            "survey_year",
            "fish",
            week_of_year("survey_day").alias("week"),
            F.floor(week_of_year("survey_day") / 3).alias("three_weeks"),
            coded_or_other("strViewingConditions", VIEWING_CONDITIONS).alias("viewing"),
            F.when(F.col("survey_year") < year, F.log1p("fish")).alias("level"),
        )
    )
    mean_log_count = features.select(
        ratio_or_zero(deterministic_sum("level"), F.count("level"))
    ).first()[0]
    fitted = features.withColumn("fit", F.lit(mean_log_count))
    for keys, prior_weight in _EFFECTS:
        shrunken_residual = deterministic_sum(F.col("level") - F.col("fit")) / (
            F.count("level") + prior_weight
        )
        effects = materialize(
            fitted.groupBy(*keys).agg(shrunken_residual.alias("effect"))
        )
        fitted = (
            skew_safe_join(fitted, effects, keys, "left", spread_by="globalid")
            .withColumn("fit", F.col("fit") + or_zero("effect"))
            .drop("effect")
        )
    return fitted.filter(F.col("survey_year") == year).select(
        "globalid",
        F.col("fish").alias("actual_fish"),
        F.expm1(F.greatest("fit", F.lit(0.0))).alias("predicted_fish"),
    )


def live_count_forecast(
    spark: SparkSession, folder: str, year: int = LAST_FULL_YEAR
) -> DataFrame:
    """Compare a year's predicted and actual counts per survey, to plan crews and spot weak runs."""
    return forecast_counts(*load_visits(spark, folder, "live_fish"), year)
