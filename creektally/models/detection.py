"""Per-visit fish detection probability, based on viewing conditions and crew.

Each count is compared with the expected count for its creek, year and week. The ratio of observed
to expected counts gives the relative effect of each viewing condition and observer. The absolute
probability is not identifiable from counts alone, so its value under the best conditions is a
parameter.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creektally.codes import VIEWING_CONDITIONS
from creektally.execution import materialize
from creektally.functions.numbers import fractions, or_zero, deterministic_sum
from creektally.functions.times import WEEKS_PER_YEAR, week_of_year
from creektally.operators.aggregates import with_group_aggregates
from creektally.operators.joins import skew_safe_join
from creektally.plans.roster import get_crew_members

_CREEK_YEAR = ["strStream", "survey_year"]

_FITTING_PASSES = 4
# Prior strengths: the number of typical visits at which the data and the prior have equal weight.
_WEEK_PRIOR = 1
_CONDITION_PRIOR = 3
_OBSERVER_PRIOR = 20


def with_conditions(visits: DataFrame) -> DataFrame:
    """Add ``week`` and ``viewing`` (1-based index in ``VIEWING_CONDITIONS``, or 0 if unknown)."""
    viewing_index = F.array_position(
        F.lit(list(VIEWING_CONDITIONS)), F.col("strViewingConditions")
    )
    return visits.withColumns(
        {
            "week": week_of_year("survey_day"),
            "viewing": or_zero(viewing_index).cast("int"),
        }
    )


def estimate_detection_probabilities(
    counts_df: DataFrame, observers: DataFrame, best_detection: float
) -> DataFrame:
    """Estimate each visit's detection probability (``chance``), which may exceed 1 for good crews.

    ``counts_df`` has one row per visit, with its conditions and its total ``fish`` across species.
    Visits are excluded if their creek had no fish for the entire year.
    """
    counts_df = materialize(counts_df)
    seasons_df = materialize(_aggregate_seasons(counts_df))
    week_factors, viewing_factors = _fit_conditions(seasons_df)
    levels_df = seasons_df.select(
        *_CREEK_YEAR, _season_level(week_factors, viewing_factors).alias("level")
    )
    normalized_df = skew_safe_join(
        counts_df, levels_df, _CREEK_YEAR, spread_by="globalid"
    ).select(
        "globalid",
        fractions(viewing_factors)[F.col("viewing")].alias("view"),
        (
            fractions(week_factors)[F.col("week")]
            * fractions(viewing_factors)[F.col("viewing")]
        ).alias("due"),
        (F.col("fish") / F.col("level")).alias("seen"),
    )

    crew_members_df = materialize(
        get_crew_members(normalized_df, observers, "seen", "due")
    )
    skill = (deterministic_sum("seen") + _OBSERVER_PRIOR) / (
        deterministic_sum("due") + _OBSERVER_PRIOR
    )
    observer_skill_df = with_group_aggregates(
        crew_members_df,
        ["observer_name"],
        skill.alias("skill"),
        spread_by="parentglobalid",
    )
    crew_skill_df = observer_skill_df.groupBy(
        F.col("parentglobalid").alias("globalid")
    ).agg((deterministic_sum("skill") / F.count("*")).alias("skill"))
    detection_prob = best_detection * F.col("view") * F.coalesce("skill", F.lit(1.0))
    return normalized_df.join(crew_skill_df, "globalid", "left").select(
        "globalid", detection_prob.alias("chance")
    )


def _aggregate_seasons(counts_df: DataFrame) -> DataFrame:
    """Return one row per creek and year with fish. ``cells`` has up to 52 weeks x 5 conditions."""
    cells = F.sort_array(F.collect_list(F.struct("week", "viewing", "visits", "fish")))
    return (
        counts_df.groupBy(*_CREEK_YEAR, "week", "viewing")
        .agg(F.count("*").alias("visits"), F.sum("fish").alias("fish"))
        .groupBy(*_CREEK_YEAR)
        .agg(cells.alias("cells"), F.sum("fish").alias("all_fish"))
        .filter("all_fish > 0")
    )


def _fit_conditions(seasons_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit counts as the product of a season level, a week factor and a viewing condition factor.

    Viewing factors are capped at 1 and scaled so that the best observed condition, in survey form
    order, equals 1. Counts are normalized by season level so that large rivers do not dominate.
    """
    week_factors, viewing_factors = np.ones(WEEKS_PER_YEAR), np.ones(
        len(VIEWING_CONDITIONS) + 1
    )
    visit_counts, observed = np.zeros((2, len(week_factors), len(viewing_factors)))
    for _ in range(_FITTING_PASSES):
        levels_df = seasons_df.select(
            _season_level(week_factors, viewing_factors).alias("level"), "cells"
        )
        totals_df = (
            levels_df.select("level", F.inline("cells"))
            .groupBy("week", "viewing")
            .agg(F.sum("visits"), deterministic_sum(F.col("fish") / F.col("level")))
        )
        for week, viewing, *totals in totals_df.collect():
            visit_counts[week, viewing], observed[week, viewing] = totals
        week_factors = (observed.sum(axis=1) + _WEEK_PRIOR) / (
            visit_counts @ viewing_factors + _WEEK_PRIOR
        )
        viewing_factors = (observed.sum(axis=0) + _CONDITION_PRIOR) / (
            week_factors @ visit_counts + _CONDITION_PRIOR
        )
    reference_factor = viewing_factors[
        next((n for n in range(1, len(viewing_factors)) if visit_counts[:, n].any()), 0)
    ]
    return week_factors * reference_factor, np.minimum(
        viewing_factors / reference_factor, 1
    )


def _season_level(week_factors: np.ndarray, viewing_factors: np.ndarray) -> Column:
    """Return a season's total fish count divided by its expected count at a level of 1."""

    def add_expected_count(acc: Column, cell: Column) -> Column:
        expected_per_visit = (
            fractions(week_factors)[cell["week"]]
            * fractions(viewing_factors)[cell["viewing"]]
        )
        return acc + cell["visits"] * expected_per_visit

    return F.col("all_fish") / F.aggregate("cells", F.lit(0.0), add_expected_count)
