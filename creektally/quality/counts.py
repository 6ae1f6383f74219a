"""Detect implausible entered counts, which the report sums without validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creektally.execution import materialize
from creektally.operators.joins import skew_safe_join, union_by_name
from creektally.operators.ordering import with_running_total
from creektally.plans.visits import load_visits, filter_located_visits, join_to_visits

_LAYER_SPECIES = ("layer", "species")
_CREEK_YEAR = ("strStream", "survey_year")


def get_entered_counts(live_fish: DataFrame, carcasses: DataFrame) -> DataFrame:
    """Union the non-null redd and carcass counts as ``entered``, with their layer and species."""
    layers = {
        "live_fish": (live_fish, "strLiveSpecies", "intNumRedds"),
        "carcasses": (carcasses, "strCarcassSpecies", "intNumCarcasses"),
    }
    return union_by_name(
        df.filter(F.isnotnull(count_col))
        .select(F.lit(layer), species_col, "globalid", "parentglobalid", count_col)
        .toDF(*_LAYER_SPECIES, "globalid", "parentglobalid", "entered")
        for layer, (df, species_col, count_col) in layers.items()
    )


def compute_count_percentiles(counts: DataFrame, percentile: int) -> DataFrame:
    """Compute the nearest-rank percentile of the positive counts per layer and species.

    The result is exact. It uses a frequency table of distinct counts to avoid sorting the records.
    """
    frequencies = (
        counts.filter("entered > 0").groupBy(*_LAYER_SPECIES, "entered").count()
    )
    cumulative = with_running_total(
        frequencies, _LAYER_SPECIES, ["entered"], F.col("count")
    )
    upper_tail = cumulative.filter(
        100 * F.col("running_total") >= percentile * F.col("group_total")
    )
    return upper_tail.groupBy(*_LAYER_SPECIES).agg(F.min("entered").alias("usual_max"))


def find_outlier_counts(
    visits: DataFrame, counts: DataFrame, percentile: int = 95, factor: int = 5
) -> DataFrame:
    """Find ``get_entered_counts`` values that are negative or above ``factor`` times the percentile.

    ``creek_total`` is the total that the outlier distorts, by layer, species, creek and year.
    It is null if the creek or year is missing, or if the sum overflows a long.
    """
    # Cast to decimal so that products and sums of longs do not overflow.
    entered = F.col("entered").cast("decimal(28,0)")
    threshold = factor * F.col("usual_max").cast("decimal(28,0)")
    problem = F.when(entered < 0, "negative").when(entered > threshold, "too_large")
    percentiles = materialize(compute_count_percentiles(counts, percentile))
    counts_with_percentiles = skew_safe_join(
        counts,
        percentiles,
        _LAYER_SPECIES,
        "left",
        spread_by="globalid",
        match_nulls=True,
    )
    outliers = counts_with_percentiles.withColumn("problem", problem).filter(
        F.isnotnull("problem")
    )
    outliers_with_visits = materialize(
        join_to_visits(outliers, visits, *_CREEK_YEAR, how="left")
    )

    survey_totals = counts.groupBy(*_LAYER_SPECIES, "parentglobalid").agg(
        F.sum(entered).alias("sum")
    )
    creek_totals = (
        join_to_visits(survey_totals, filter_located_visits(visits), *_CREEK_YEAR)
        .groupBy(*_LAYER_SPECIES, *_CREEK_YEAR)
        .agg(F.sum("sum").try_cast("long").alias("creek_total"))
    )
    joined = skew_safe_join(
        outliers_with_visits,
        creek_totals,
        _LAYER_SPECIES + _CREEK_YEAR,
        "left",
        spread_by="globalid",
        match_nulls=True,
    )
    return joined.select(
        "layer",
        "globalid",
        "species",
        "entered",
        "usual_max",
        "problem",
        *_CREEK_YEAR,
        "creek_total"
    )


def implausible_counts(spark: SparkSession, folder: str, factor: int = 5) -> DataFrame:
    """Report negative or implausibly large redd and carcass counts, with their creek totals."""
    visits, *child_tables = load_visits(spark, folder, "live_fish", "carcasses")
    return find_outlier_counts(visits, get_entered_counts(*child_tables), factor=factor)
