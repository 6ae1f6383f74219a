"""Estimate creek occupancy by species, accounting for imperfect detection.

A species is present in a creek with probability ``occupancy`` and, if present, is detected on each
survey day with probability ``detection`` (MacKenzie et al., "Estimating site occupancy rates when
detection probabilities are less than one", 2002). The likelihood depends only on creek counts by
number of days, so each year and species is fitted from at most a few hundred aggregated rows.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creektally.execution import materialize, materialize_all
from creektally.operators.joins import skew_safe_join
from creektally.plans.live_fish import RUN_KEYS
from creektally.plans.visits import load_visits, filter_located_visits, join_to_visits

_CREEK_YEAR, _SEASON = RUN_KEYS[:2], RUN_KEYS[1:]


def build_detection_histories(
    visits: DataFrame, live_fish: DataFrame, coded_values: DataFrame
) -> DataFrame:
    """Count ``survey_days`` and ``seen_days`` per surveyed creek and valid species seen that year.

    Any sighting counts as a detection, including a redd. Duplicate sightings have no effect.
    """
    valid_species = coded_values.filter("field_name = 'strLiveSpecies'").selectExpr(
        "code strLiveSpecies"
    )
    detections = live_fish.select("parentglobalid", "strLiveSpecies").distinct()
    day_count = F.count_distinct("survey_day")
    survey_counts, detection_counts = materialize_all(
        filter_located_visits(visits)
        .groupBy(*_CREEK_YEAR)
        .agg(day_count.alias("survey_days")),
        join_to_visits(
            detections, filter_located_visits(visits), *_CREEK_YEAR, "survey_day"
        )
        .groupBy(*RUN_KEYS)
        .agg(day_count.alias("seen_days")),
    )
    seasons = (
        detection_counts.select(*_SEASON)
        .distinct()
        .join(valid_species, "strLiveSpecies", "left_semi")
    )
    candidate_runs = skew_safe_join(
        survey_counts, materialize(seasons), ["survey_year"], spread_by="strStream"
    )
    histories = candidate_runs.join(detection_counts, list(RUN_KEYS), "left").fillna(
        0, ["seen_days"]
    )
    return histories.select(*RUN_KEYS, "survey_days", "seen_days")


def fit_occupancy(histories: DataFrame) -> DataFrame:
    """Fit ``occupancy`` and ``detection`` by maximum likelihood for each year and species.

    Both are null if no creek was surveyed on multiple days, as only their product is identifiable.
    """
    history_counts = histories.groupBy(
        *_SEASON, "survey_days", F.expr("seen_days > 0 AS seen")
    ).agg(F.count("*").alias("creeks"), F.sum("seen_days").alias("seen_days"))
    output_schema = (
        "survey_year int, strLiveSpecies string, occupancy double, detection double"
    )
    return history_counts.groupBy(*_SEASON).applyInArrow(
        _make_occupancy_fitter(), output_schema
    )


def with_presence(histories: DataFrame) -> DataFrame:
    """Add the fitted parameters per year and species, and each creek's ``presence`` probability."""
    estimates = materialize(fit_occupancy(histories))
    fitted = skew_safe_join(histories, estimates, _SEASON, spread_by="strStream")
    occupancy = F.col("occupancy")
    p_missed = occupancy * F.pow(1 - F.col("detection"), "survey_days")
    p_present_if_undetected = F.try_divide(p_missed, p_missed + (1 - occupancy))
    presence = F.when((F.col("seen_days") > 0) | (occupancy == 1), 1.0).otherwise(
        p_present_if_undetected
    )
    return fitted.select(
        *histories.columns, occupancy, "detection", presence.alias("presence")
    )


def _make_occupancy_fitter(
    grid_size: int = 1_000, grid_passes: int = 3, bisection_steps: int = 50
) -> Callable:
    """Build a self-contained Arrow UDF, so executors do not need this package installed.

    For a fixed detection probability, the log-likelihood is concave in occupancy and is maximized
    by bisection. Detection is fitted by a grid search, iteratively refined around the best point.
    """

    def fit(history_counts: pa.Table) -> pa.Table:
        columns = "survey_days", "seen_days", "creeks"
        survey_days, seen_days, creek_counts = (
            history_counts[name].to_numpy() for name in columns
        )
        detected_creeks = creek_counts @ (seen_days > 0)
        hits = seen_days.sum()
        misses = (creek_counts * survey_days - seen_days) @ (seen_days > 0)
        undetected_counts, (low, high) = creek_counts * (seen_days == 0), (1e-12, 1.0)
        for _ in range(grid_passes):
            detection = np.linspace(low, high, grid_size)
            p_any_detection = 1 - (1 - detection[:, None]) ** survey_days
            occupancy = np.zeros(grid_size)
            for step in 0.5 ** np.arange(1, bisection_steps + 1):
                candidate = occupancy + step
                gradient = (
                    detected_creeks / candidate
                    - p_any_detection
                    / (1 - candidate[:, None] * p_any_detection)
                    @ undetected_counts
                )
                occupancy += step * (gradient > 0)
            log_likelihood = (
                detected_creeks * np.log(occupancy)
                + hits * np.log(detection)
                + misses * np.log(np.maximum(1 - detection, np.finfo(float).tiny))
                + np.log1p(-occupancy[:, None] * p_any_detection) @ undetected_counts
            )
            best_index = log_likelihood.argmax()
            low = detection[max(best_index - 1, 0)]
            high = detection[min(best_index + 1, grid_size - 1)]

        result = history_counts.select(_SEASON).slice(0, 1)
        for name, values in {"occupancy": occupancy, "detection": detection}.items():
            value = round(values[best_index], 7) if survey_days.max() > 1 else None
            result = result.append_column(name, pa.array([value], pa.float64()))
        return result

    return fit


def creek_occupancy_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each species' annual occupancy and its presence probability where undetected."""
    tables = load_visits(spark, folder, "live_fish", "coded_values")
    return with_presence(build_detection_histories(*tables))
