"""A yearly abundance index that adjusts for which creeks were surveyed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creektally.execution import cached, materialize
from creektally.functions.numbers import fractions, or_zero, ratio_or_zero
from creektally.plans.live_fish import count_fish_by_visit
from creektally.plans.visits import filter_countable_visits, load_visits


def fit_abundance_index(
    visits: DataFrame, live_fish: DataFrame, num_iterations: int = 20
) -> DataFrame:
    """Fit fish per survey as a creek factor times a year index, for every creek and year.

    The two terms are fitted alternately. Each creek is one row containing all its years, so an
    iteration computes the creek factors row by row and shuffles only one sum per year. The year
    index is the only state carried between iterations.
    """
    creeks_df = materialize(
        count_fish_by_visit(filter_countable_visits(visits), live_fish)
        .groupBy("strStream", "survey_year")
        .agg(
            F.struct(F.count("*").alias("surveys"), F.sum("fish").alias("fish")).alias(
                "seen"
            )
        )
        .groupBy("strStream")
        .agg(
            F.collect_list(F.struct("survey_year", "seen")).alias("years"),
            F.sum("seen.fish").alias("all_fish"),
        )
    )
    with cached(creeks_df):
        years = creeks_df.select(F.explode("years.survey_year")).distinct().collect()
        year_index = {year: 1.0 for (year,) in years}
        creek_factor = _creek_factor(year_index)
        for _ in range(num_iterations):
            creek_factor = _creek_factor(year_index)
            year_index = _fit_year_index(creeks_df, creek_factor)

    creek_years_df = creeks_df.select(
        "strStream",
        F.map_from_entries("years").alias("by_year"),
        creek_factor.alias("creek_factor"),
    ).select(
        "*", F.explode(_to_map_column(year_index)).alias("survey_year", "year_index")
    )
    observed = F.try_element_at("by_year", "survey_year")
    return creek_years_df.select(
        "strStream",
        "survey_year",
        or_zero(observed["surveys"]).alias("survey_count"),
        or_zero(observed["fish"]).alias("live_total"),
        "creek_factor",
        "year_index",
        (F.col("creek_factor") * F.col("year_index")).alias("expected_per_survey"),
    )


def _to_map_column(year_index: dict[int, float]) -> Column:
    return F.map_from_arrays(
        fractions(year_index).cast("array<int>"), fractions(year_index.values())
    )


def _creek_factor(year_index: dict[int, float]) -> Column:
    year_index_map = _to_map_column(year_index)
    exposure = F.aggregate(
        "years",
        F.lit(0.0),
        lambda acc, year: acc
        + year["seen"]["surveys"] * year_index_map[year["survey_year"]],
    )
    return ratio_or_zero("all_fish", exposure)


def _fit_year_index(creeks_df: DataFrame, creek_factor: Column) -> dict[int, float]:
    creek_years_df = creeks_df.select(creek_factor.alias("factor"), "years").select(
        "factor", F.inline("years")
    )
    exposure = F.sum(F.col("seen.surveys") * F.col("factor"))
    year_index_df = creek_years_df.groupBy("survey_year").agg(
        ratio_or_zero(F.sum("seen.fish"), exposure)
    )
    return dict(year_index_df.collect())


def abundance_index_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate fish per survey for every creek and year, imputing unsurveyed combinations."""
    return fit_abundance_index(*load_visits(spark, folder, "live_fish"))
