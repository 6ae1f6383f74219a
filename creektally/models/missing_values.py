"""Impute missing survey values with models trained on the years before a holdout year.

Records with a valid label are split into ``train`` and ``test`` by year; the rest are
``unlabelled``. Only training labels are used for fitting.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creektally.codes import DECOMPOSED, FLOWS, FRESH, NO, SPECIES, YES
from creektally.execution import materialize
from creektally.functions.geo import grid_cell, is_usable
from creektally.functions.numbers import fractions, row_sum, deterministic_sum
from creektally.functions.text import coded_or_other
from creektally.functions.times import WEEKS_PER_YEAR, week_of_year
from creektally.operators.aggregates import with_group_aggregates
from creektally.operators.columns import drop_null_rows
from creektally.operators.joins import skew_safe_join
from creektally.plans.carcasses import NEW_BY_SEX
from creektally.plans.visits import LAST_FULL_YEAR, load_visits, join_to_visits

# Smoothing weights: the record count at which a group and its parent group are weighted equally.
_FIND_PRIOR = 30
_WEEK_PRIOR = 30
_CREEK_PRIOR = 2
_GRID_CELL_PRIOR = 50

_CELLS_PER_DEGREE = 100


def predict_counted_last(
    visits: DataFrame, carcasses: DataFrame, test_from: int = LAST_FULL_YEAR
) -> DataFrame:
    """Predict the probability that each carcass record was previously counted.

    The ``yes`` rate is computed hierarchically by decay, sex, month, flow and species, with each
    group shrunk toward its parent. Every feature has fixed cardinality, so the model has at most
    5,400 rows regardless of input size.
    """
    features = {
        "decay": coded_or_other("strDecomposedFresh", [FRESH, DECOMPOSED]),
        "sex": coded_or_other("strCarcassSex", list(NEW_BY_SEX)),
        "month": F.month("survey_day"),
        "flow": coded_or_other("strStreamFlow", FLOWS),
        "species": coded_or_other("strCarcassSpecies", SPECIES),
    }
    label = F.col("ysnCountedLast")
    visit_columns = ("survey_year", "survey_day", "strStreamFlow")
    records = join_to_visits(
        carcasses, drop_null_rows(visits, "dtmDate"), *visit_columns
    ).withColumns({**features, "split": _assign_split(label.isin(YES, NO), test_from)})
    is_train = F.col("split") == "train"
    group_counts = records.groupBy(*features).agg(
        F.count_if(is_train).alias("known"),
        F.count_if(is_train & (label == YES)).alias("counted"),
    )

    probability = F.lit(0.5)
    prior_weight = 2
    group_keys = []
    for feature in features:
        group_keys.append(feature)
        positive_count, train_count = (
            F.sum(n).over(Window.partitionBy(*group_keys)) for n in ("counted", "known")
        )
        probability = (positive_count + prior_weight * probability) / (
            train_count + prior_weight
        )
        prior_weight = _FIND_PRIOR
    model = group_counts.select(*features, probability.alias("p_counted"))
    scored = records.join(F.broadcast(model), list(features))
    return scored.select("globalid", "survey_year", "split", "p_counted")


def predict_species(
    visits: DataFrame, live_fish: DataFrame, test_from: int = LAST_FULL_YEAR
) -> DataFrame:
    """Predict the most likely species for each sighting, with its probability.

    A species' score is its regional share for the week of the year, multiplied by adjustment
    factors for its relative frequency in the creek and in the grid cell within that creek.
    """
    location_keys = ["strStream", "cell_x", "cell_y"]
    species = F.col("strLiveSpecies")
    visit_columns = ("strStream", "survey_year", "survey_day")
    dated_sightings = join_to_visits(
        live_fish, drop_null_rows(visits, "dtmDate"), *visit_columns
    )
    sightings = materialize(
        dated_sightings.select(
            "globalid",
            "strStream",
            *grid_cell(_CELLS_PER_DEGREE, F.when(is_usable(), F.col("SHAPE"))),
            week_of_year("survey_day").alias("week"),
            _assign_split(species.isin(*SPECIES), test_from).alias("split"),
            F.when(F.col("survey_year") < test_from, species).alias("known_species"),
        )
    )
    shares = _weekly_shares(sightings)
    factors = materialize(_compute_location_factors(sightings, location_keys, shares))

    scores = {name: shares[name] * F.col(f"factor_{name}") for name in SPECIES}
    best = F.greatest(
        *(F.struct(scores[n].alias("odds"), F.lit(n).alias("name")) for n in SPECIES)
    )
    return skew_safe_join(
        sightings, factors, location_keys, spread_by="globalid", match_nulls=True
    ).select(
        "globalid",
        "split",
        best["name"].alias("predicted_species"),
        (best["odds"] / row_sum(*scores.values())).alias("confidence"),
    )


def _assign_split(is_labelled: Column, test_from: int) -> Column:
    split_by_year = F.when(F.col("survey_year") < test_from, "train").otherwise("test")
    return F.when(is_labelled, split_by_year).otherwise("unlabelled")


def _weekly_shares(sightings: DataFrame) -> dict[str, Column]:
    """Return each species' share for a row's ``week``, smoothing sparse weeks with nearby ones."""
    counts = np.zeros((WEEKS_PER_YEAR, len(SPECIES)))
    count_exprs = (F.count_if(F.col("known_species") == name) for name in SPECIES)
    for week, *species_counts in sightings.groupBy("week").agg(*count_exprs).collect():
        counts[week] = species_counts

    def normalize(values: np.ndarray) -> np.ndarray:
        return values / values.sum(axis=-1, keepdims=True)

    overall_shares = normalize(counts.sum(axis=0) + 1)
    rolling_shares = normalize(
        sum(np.roll(counts, shift, axis=0) for shift in range(-2, 3)) + overall_shares
    )
    shares = normalize(counts + _WEEK_PRIOR * rolling_shares)
    return {
        name: fractions(column)[F.col("week")]
        for name, column in zip(SPECIES, shares.T)
    }


def _compute_location_factors(
    sightings: DataFrame, location_keys: list[str], shares: dict[str, Column]
) -> DataFrame:
    """Compute the smoothed ratio of observed to expected sightings per location and species."""
    count_exprs = {name: F.count_if(F.col("known_species") == name) for name in SPECIES}
    weekly_counts = sightings.groupBy(*location_keys, "week").agg(
        row_sum(*count_exprs.values()).alias("known"),
        *(count.alias(name) for name, count in count_exprs.items()),
    )
    location_counts = weekly_counts.groupBy(*location_keys).agg(
        *(F.sum(name).alias(f"seen_{name}") for name in SPECIES),
        *(
            deterministic_sum(F.col("known") * shares[name]).alias(f"due_{name}")
            for name in SPECIES
        ),
    )

    def compute_creek_factor(name: str) -> Column:
        return (F.sum(f"seen_{name}") + _CREEK_PRIOR) / (
            deterministic_sum(f"due_{name}") + _CREEK_PRIOR
        )

    def compute_cell_factor(name: str) -> Column:
        creek_factor = F.col(f"creek_{name}")
        expected = F.col(f"due_{name}") * creek_factor
        return (
            creek_factor
            * (F.col(f"seen_{name}") + _GRID_CELL_PRIOR)
            / (expected + _GRID_CELL_PRIOR)
        )

    creek_factors = (
        compute_creek_factor(name).alias(f"creek_{name}") for name in SPECIES
    )
    with_creek_factors = with_group_aggregates(
        location_counts,
        ["strStream"],
        *creek_factors,
        spread_by=F.struct(*location_keys),
    )
    return with_creek_factors.select(
        *location_keys,
        *(compute_cell_factor(name).alias(f"factor_{name}") for name in SPECIES),
    )


def counted_last_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict whether each carcass was already counted, improving on the fixed decay rule."""
    return predict_counted_last(*load_visits(spark, folder, "carcasses"))


def missing_species_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a species for every sighting, for imputing missing or invalid values."""
    return predict_species(*load_visits(spark, folder, "live_fish"))
