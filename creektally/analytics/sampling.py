"""Reproducible sampling for manual survey review and bootstrap confidence intervals."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creektally.operators.ordering import with_running_total
from creektally.plans.live_fish import count_fish_by_visit
from creektally.plans.visits import filter_countable_visits, load_visits

_INTERVAL_SCHEMA = """
    survey_year int, survey_count long, mean_fish double, std_error double, low double, high double
"""


def draw_stratified_sample(
    visits: DataFrame, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(n / downsample_factor)`` of the ``n`` surveys in each creek and year.

    Surveys are ordered by a seeded hash of their id, and the lowest in each stratum are selected.
    """
    stratum_keys = ["strStream", "survey_year"]
    hashed_visits = visits.select(
        "globalid", *stratum_keys, F.xxhash64(F.lit(seed), "globalid").alias("lot")
    )
    return (
        with_running_total(hashed_visits, stratum_keys, ["lot", "globalid"])
        .withColumn("sample_size", F.ceil(F.col("group_total") / downsample_factor))
        .where("running_total <= sample_size")
        .select(
            "globalid",
            *stratum_keys,
            F.col("group_total").alias("stratum_size"),
            "sample_size"
        )
    )


def bootstrap_mean_counts(
    visits: DataFrame,
    live_fish: DataFrame,
    num_resamples: int = 500,
    min_surveys: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Compute yearly mean fish per survey with a bootstrap standard error and 95% confidence interval.

    Resampling surveys is equivalent to one multinomial draw from the histogram of their counts.
    Spark builds the histogram, which has fewer than sqrt(2 * yearly fish total) bins, so resampling
    cost depends on the number of bins rather than the number of surveys.
    """

    def bootstrap_year(histogram: pd.DataFrame) -> pd.DataFrame:
        year = histogram["survey_year"].iloc[0]
        fish_counts, frequencies = (
            histogram.sort_values("fish")[["fish", "count"]].to_numpy().T
        )
        n = frequencies.sum()
        rng = np.random.default_rng([seed, abs(year)])
        means = [
            rng.multinomial(n, frequencies / n) @ fish_counts / n
            for _ in range(num_resamples)
        ]
        bootstrap_stats = np.std(means, ddof=1), *np.percentile(means, [2.5, 97.5])
        return pd.DataFrame(
            [(year, n, frequencies @ fish_counts / n, *bootstrap_stats)]
        )

    histograms = (
        count_fish_by_visit(filter_countable_visits(visits), live_fish)
        .groupBy("survey_year", "fish")
        .count()
    )
    intervals = histograms.groupBy("survey_year").applyInPandas(
        bootstrap_year, _INTERVAL_SCHEMA
    )
    return intervals.where(F.col("survey_count") >= min_surveys)


def review_sample(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible 10% sample of surveys per creek and year for manual review."""
    return draw_stratified_sample(*load_visits(spark, folder), seed=seed)


def mean_count_bootstrap(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Bootstrap a confidence interval for each year's mean count, since counts are highly skewed."""
    return bootstrap_mean_counts(*load_visits(spark, folder, "live_fish"), seed=seed)
