"""Spawner estimates from live counts, adjusted for visibility, observer skill and missed weeks.

1. Divide counts by each visit's detection probability, average them per week, and sum them to get
   fish-days.
2. Use the species' regional run curve to estimate the fraction of the run covered by the surveyed
   weeks, and extrapolate fish-days to the whole run.
3. Divide fish-days by residence time to get spawners.
4. If the new carcass count exceeds that estimate, combine the two by inverse-variance weighting.
   Errors within one carcass record are correlated, so a single very large count gets little weight.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creektally.codes import SPECIES
from creektally.execution import materialize, release
from creektally.functions.numbers import ratio_or_zero, deterministic_sum, total
from creektally.functions.text import coded_or_other
from creektally.models.detection import (
    estimate_detection_probabilities,
    with_conditions,
)
from creektally.models.intervals import confidence_interval_columns
from creektally.operators.aggregates import sum_by
from creektally.operators.joins import join_on, union_by_name
from creektally.plans.carcasses import new_carcasses
from creektally.plans.live_fish import RUN_KEYS, count_fish_by_species
from creektally.plans.visits import (
    filter_countable_visits,
    load_visits,
    filter_located_visits,
)

_CREEK_YEAR = ["strStream", "survey_year"]
_VISIT = ["globalid", *_CREEK_YEAR, "survey_day", "week", "viewing"]

# Pseudo-count of creeks with no fish, added to each week of the regional curve.
_WEEK_PRIOR = 1
# Relative error when a small part of a run is imputed from the regional curve. The error grows
# without bound as survey coverage approaches zero.
_IMPUTATION_ERROR = 0.5


def estimate_spawners(
    visits: DataFrame,
    live_fish: DataFrame,
    carcasses: DataFrame,
    observers: DataFrame,
    residence_days: float = 10,
    best_detection: float = 0.9,
    min_coverage: float = 0.01,
) -> DataFrame:
    """Estimate spawners and a 95% interval per creek, year and species with any live or dead fish.

    Species values are used as entered, including null. Species not listed on the survey form share
    one regional curve. ``basis`` gives the source of each estimate: ``live_counts``, ``carcasses``,
    ``both``, or ``none``. Live counts are not used if their weeks cover less than ``min_coverage``
    of the run, and a row with no basis has only a ``low`` bound. Carcass-only estimates are a
    minimum, because many carcasses are never recovered.
    """
    counts_df = materialize(
        count_fish_by_species(
            with_conditions(filter_countable_visits(visits)), live_fish, "left"
        ).select(*_VISIT, "strLiveSpecies", "fish")
    )
    detection_df = estimate_detection_probabilities(
        sum_by(counts_df, _VISIT, ["fish"]), observers, best_detection
    )
    effort_df = materialize(_compute_weekly_effort(counts_df))
    weekly_df = materialize(
        _compute_weekly_presence(counts_df.join(detection_df, "globalid"), effort_df)
    )
    release(counts_df)

    sum_cols = ("fish_seen", "corrected", "present", "variance", "new_carcasses")
    runs_df = materialize(
        union_by_name(
            [weekly_df, _count_carcasses(filter_located_visits(visits), carcasses)]
        )
        .groupBy(*RUN_KEYS)
        .agg(
            *(deterministic_sum(name).alias(name) for name in sum_cols),
            total("squares").alias("squares"),
        )
    )
    runs_with_coverage_df = join_on(
        runs_df, _compute_run_coverage(runs_df, weekly_df, effort_df), RUN_KEYS, "left"
    ).fillna(0)
    return _combine_estimates(
        _extrapolate_live_counts(runs_with_coverage_df, residence_days, min_coverage)
    )


def _extrapolate_live_counts(
    runs_df: DataFrame, residence_days: float, min_coverage: float
) -> DataFrame:
    """Add the live-count spawner estimate ``alive`` and its variance, null on insufficient data."""
    coverage = F.col("coverage")
    has_sufficient_data = (
        (F.col("fish_seen") > 0) & (coverage > 0) & (coverage >= min_coverage)
    )
    scale = F.when(has_sufficient_data, 7 / residence_days / coverage)
    live_estimate = scale * F.col("present")
    imputation_variance = F.try_divide(
        (_IMPUTATION_ERROR * (1 - coverage) * live_estimate) ** 2, coverage
    )
    variance = scale**2 * F.col("variance") + imputation_variance
    return runs_df.withColumns({"alive": live_estimate, "variance": variance})


def _combine_estimates(runs_df: DataFrame) -> DataFrame:
    live_estimate = F.col("alive")
    live_variance = F.col("variance")
    carcass_count = F.col("new_carcasses")
    carcass_variance = F.col("squares")
    carcass_weight = F.when(
        carcass_count > live_estimate,
        live_variance / (live_variance + carcass_variance),
    ).otherwise(0.0)
    spawners = F.coalesce(
        live_estimate + carcass_weight * (carcass_count - live_estimate),
        F.when(carcass_count > 0, carcass_count),
    )
    variance = F.coalesce((1 - carcass_weight) * live_variance, carcass_variance)
    basis = (
        F.when(carcass_count > live_estimate, "both")
        .when(live_estimate > 0, "live_counts")
        .when(carcass_count > 0, "carcasses")
    )
    # Equals the number of carcass records if their counts are equal, and about 1 if one dominates.
    effective_sample_size = ratio_or_zero(carcass_count**2, carcass_variance)
    return runs_df.select(
        *_CREEK_YEAR,
        F.col("strLiveSpecies").alias("species"),
        "surveyed_weeks",
        F.round("coverage", 4).alias("run_coverage"),
        F.col("fish_seen").cast("long"),
        F.round(F.try_divide("fish_seen", "corrected"), 4).alias("detection"),
        carcass_count.try_cast("long").alias("new_carcasses"),
        F.round(effective_sample_size, 2).alias("certain_carcasses"),
        basis.otherwise("none").alias("basis"),
        *confidence_interval_columns(
            "spawners",
            spawners,
            variance,
            at_least=F.greatest(effective_sample_size, F.lit(1)),
        ),
    )


def _count_carcasses(visits: DataFrame, carcasses: DataFrame) -> DataFrame:
    records_df = carcasses.filter("intNumCarcasses > 0").select(
        F.col("parentglobalid").alias("globalid"),
        F.col("strCarcassSpecies").alias("strLiveSpecies"),
        new_carcasses().cast("double").alias("new_carcasses"),
        (new_carcasses() ** 2).alias("squares"),
    )
    totals_df = sum_by(records_df, ["globalid", "strLiveSpecies"])
    return visits.select("globalid", *_CREEK_YEAR).join(totals_df, "globalid")


def _compute_weekly_effort(counts_df: DataFrame) -> DataFrame:
    return (
        counts_df.groupBy(*_CREEK_YEAR, "week")
        .agg(F.count_distinct("survey_day").alias("days"))
        .withColumn(
            "surveyed_weeks", F.count("*").over(Window.partitionBy(*_CREEK_YEAR))
        )
    )


def _compute_weekly_presence(counts_df: DataFrame, effort_df: DataFrame) -> DataFrame:
    """Compute the mean corrected count per survey day (``present``) by run and week with fish."""
    detection_prob = F.least("chance", F.lit(1.0))
    corrected_count = F.col("fish") / detection_prob
    weekly_df = (
        counts_df.filter("fish > 0")
        .groupBy(*RUN_KEYS, "week")
        .agg(
            F.sum("fish").alias("fish_seen"),
            deterministic_sum(corrected_count).alias("corrected"),
            deterministic_sum(corrected_count / detection_prob).alias("variance"),
        )
    )
    return weekly_df.join(effort_df, [*_CREEK_YEAR, "week"]).withColumns(
        {
            "present": F.expr("corrected / days"),
            "variance": F.expr("variance / (days * days)"),
        }
    )


def _compute_run_coverage(
    runs_df: DataFrame, weekly_df: DataFrame, effort_df: DataFrame
) -> DataFrame:
    """Compute the fraction of the species' regional curve covered by each run's surveyed weeks.

    Each run's contribution to the curve is weighted by its number of surveyed weeks minus one,
    since a single week carries no timing information. Weeks with few surveyed creeks are shrunk
    toward zero.
    """
    run_weight = F.col("surveyed_weeks") - 1
    share_of_run = F.col("present") / F.sum("present").over(
        Window.partitionBy(*RUN_KEYS)
    )
    regional_effort_df = effort_df.groupBy("week").agg(
        deterministic_sum(run_weight / F.col("surveyed_weeks")).alias("walked")
    )
    curve_height = F.col("shares") / (F.col("walked") + _WEEK_PRIOR)
    species_total = F.sum(curve_height).over(Window.partitionBy("kind"))
    species_group = coded_or_other("strLiveSpecies", SPECIES).alias("kind")
    # Small enough to broadcast: at most 52 weeks per known species, plus one group for all others.
    curve_df = (
        weekly_df.withColumn("share", share_of_run * run_weight)
        .groupBy(species_group, "week")
        .agg(deterministic_sum("share").alias("shares"))
        .join(regional_effort_df, "week")
        .withColumn("share", ratio_or_zero(curve_height, species_total))
    )
    return (
        runs_df.select(*RUN_KEYS, species_group)
        .join(effort_df, _CREEK_YEAR)
        .join(F.broadcast(curve_df), ["kind", "week"], "left")
        .groupBy(*RUN_KEYS, "surveyed_weeks")
        .agg(deterministic_sum("share").alias("coverage"))
    )


def detection_adjusted_escapement(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate spawner abundance and its uncertainty per creek, year and species."""
    return estimate_spawners(
        *load_visits(spark, folder, "live_fish", "carcasses", "observers")
    )
