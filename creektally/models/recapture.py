"""Estimate total dead spawners by mark-recapture.

Counting a carcass marks it, and a carcass flagged as already counted is a recapture. The recapture
rate estimates the probability that a carcass is found before floods or scavengers remove it.
Dividing the number of new carcasses by that probability corrects the count for carcasses that
were never found.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creektally.execution import materialize
from creektally.functions.numbers import ratio_or_zero, deterministic_sum, total
from creektally.models.intervals import confidence_interval_columns
from creektally.operators.aggregates import sum_by, with_group_aggregates
from creektally.plans.carcasses import classify_carcasses
from creektally.plans.visits import load_visits, filter_located_visits

_RUN_KEYS = ("strStream", "survey_year", "strCarcassSpecies")


def estimate_dead_spawners(
    visits: DataFrame, carcasses: DataFrame, prior_weight: float = 15
) -> DataFrame:
    """Estimate dead spawners per creek, year and species, with a 95% confidence interval.

    Carcasses in the same record are not independent, so a run's recovery rate is weighted by its
    effective sample size of marked records: about one if a single large count dominates. The rate
    is shrunk toward the species' pooled rate across all creeks, which has weight ``prior_weight``.
    """
    weighted_rate = F.col("marked_finds") * ratio_or_zero("recaptured", "marked")
    pooled_rate = (deterministic_sum(weighted_rate) + 1) / (
        deterministic_sum("marked_finds") + 2
    )
    runs = with_group_aggregates(
        materialize(
            _count_marks_and_recaptures(filter_located_visits(visits), carcasses)
        ),
        ["strCarcassSpecies"],
        pooled_rate.alias("pooled_rate"),
        spread_by="strStream",
    )
    total_weight = F.col("marked_finds") + prior_weight
    rate = (weighted_rate + prior_weight * F.col("pooled_rate")) / total_weight
    observed_count = F.col("new_carcasses")
    estimate = observed_count / rate
    # Combine the sampling variance of carcass recovery with the uncertainty in the estimated rate.
    variance = estimate * (1 - rate) / rate + estimate**2 * (1 - rate) / (
        rate * (total_weight + 1)
    )
    return runs.select(
        *_RUN_KEYS,
        "survey_days",
        "new_carcasses",
        "marked",
        "recaptured",
        F.round(rate, 4).alias("recovery_rate"),
        *confidence_interval_columns(
            "dead_spawners", estimate, variance, at_least=observed_count
        ),
    )


def _count_marks_and_recaptures(visits: DataFrame, carcasses: DataFrame) -> DataFrame:
    day = F.col("survey_day")
    creek_year_keys = ["strStream", "survey_year"]
    seasons = visits.groupBy(*creek_year_keys).agg(
        F.count_distinct(day).alias("survey_days"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )
    # A season's first day cannot have recaptures, and marks from its last day cannot be recaptured.
    recounted = total(F.when(day > F.col("first_day"), F.col("intCountedLast")))
    marked = total(F.when(day < F.col("last_day"), F.col("intNumCarcasses")))
    sum_of_squares = total(F.when(day < F.col("last_day"), F.col("squared")))
    recaptured = F.least(recounted, marked)
    distinct_count = F.greatest(
        F.sum("intNumCarcasses") - recaptured, F.max("intNumCarcasses")
    )
    return (
        _count_daily_carcasses(visits, carcasses)
        .join(seasons, creek_year_keys)
        .groupBy(*_RUN_KEYS, "survey_days")
        .agg(
            distinct_count.alias("new_carcasses"),
            marked.alias("marked"),
            recaptured.alias("recaptured"),
            ratio_or_zero(marked**2, sum_of_squares).alias("marked_finds"),
        )
    )


def _count_daily_carcasses(visits: DataFrame, carcasses: DataFrame) -> DataFrame:
    count = F.col("intNumCarcasses")
    measures = ["intNumCarcasses", "intCountedLast", "squared"]
    classified = classify_carcasses(carcasses.filter(count > 0)).withColumn(
        "squared", count**2
    )
    visit_totals = sum_by(
        classified,
        ["parentglobalid", "strCarcassSpecies"],
        measures,
        keep_null_keys=False,
    )
    joined = visits.join(visit_totals, F.col("globalid") == F.col("parentglobalid"))
    return sum_by(joined, [*_RUN_KEYS, "survey_day"], measures)


def carcass_mark_recapture(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate dead spawners per creek, year and species, including undetected carcasses."""
    return estimate_dead_spawners(*load_visits(spark, folder, "carcasses"))
