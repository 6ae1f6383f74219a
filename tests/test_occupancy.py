"""Test the occupancy model against SQL detection counts, a reference EM fit and simulated data."""

import random
from collections import defaultdict

import numpy as np
import pytest

from creektally.models.occupancy import creek_occupancy_model, with_presence
from tests.comparing import assert_same_rows, collect_rows, fetch_sql_rows
from tests.records import rows_to_df

HISTORIES_SCHEMA = """
    strStream string, survey_year int, strLiveSpecies string, survey_days long, seen_days long
"""
DETECTION_COUNTS_SQL = """
    SELECT
        v.strStream, v.survey_year, species, count(DISTINCT v.survey_day),
        count(DISTINCT s.survey_day)
    FROM visits v
    JOIN (SELECT DISTINCT survey_year, strLiveSpecies AS species FROM sightings WHERE located) y
        ON y.survey_year = v.survey_year
    LEFT JOIN sightings s ON s.globalid_x = v.globalid AND s.strLiveSpecies = species
    WHERE v.located
        AND species IN (SELECT code FROM coded_values WHERE field_name = 'strLiveSpecies')
    GROUP BY ALL
"""


def reference_em_fit(survey_days, seen_days):
    occupancy = detection = 0.5
    for _ in range(20_000):
        p_missed = occupancy * (1 - detection) ** survey_days
        p_present = np.where(
            seen_days > 0, 1, p_missed / np.maximum(p_missed + 1 - occupancy, 1e-300)
        )
        occupancy = p_present.mean()
        detection = seen_days.sum() / (p_present @ survey_days)
    return occupancy, detection, p_present


def assert_maximum_likelihood(rows):
    by_year_species = defaultdict(list)
    for row in rows:
        by_year_species[row[1:3]].append(row[3:])
    for group_rows in by_year_species.values():
        survey_days, seen_days, *actual = np.array(group_rows, float).T
        unidentifiable_fit = np.nan, np.nan, np.where(seen_days > 0, 1, np.nan)
        expected = (
            reference_em_fit(survey_days, seen_days)
            if survey_days.max() > 1
            else unidentifiable_fit
        )
        np.testing.assert_allclose(actual, np.broadcast_arrays(*expected), atol=1e-4)


def test_sample_matches_sql_counts_and_reference_fit(spark, sample_folder, as_if_large):
    rows = collect_rows(creek_occupancy_model(spark, sample_folder))
    assert_same_rows(
        [row[:5] for row in rows], fetch_sql_rows(sample_folder, DETECTION_COUNTS_SQL)
    )
    assert_maximum_likelihood(rows)


def test_counts_match_sql_on_edge_case_and_empty_tables(
    spark, awkward_folder, empty_folder
):
    for folder in (awkward_folder, empty_folder):
        rows = collect_rows(creek_occupancy_model(spark, folder))
        assert_same_rows(
            [row[:5] for row in rows], fetch_sql_rows(folder, DETECTION_COUNTS_SQL)
        )


def test_recovers_simulated_parameters_when_naive_occupancy_is_biased(spark):
    rng, histories = random.Random(1), []
    for creek in range(4_000):
        survey_days, is_occupied = rng.randint(1, 6), rng.random() < 0.6
        seen_days = is_occupied * sum(rng.random() < 0.25 for _ in range(survey_days))
        histories.append((str(creek), 2024, "Chum", survey_days, seen_days))
    fitted = with_presence(rows_to_df(spark, histories, HISTORIES_SCHEMA)).first()
    assert (fitted.occupancy, fitted.detection) == pytest.approx((0.6, 0.25), abs=0.03)
    assert np.mean([history[-1] > 0 for history in histories]) < 0.4


def test_handles_boundary_estimates_and_single_visit_years(spark):
    cases = [
        ((2020, 1, 1), (None, None, 1.0)),
        ((2020, 1, 0), (None, None, None)),
        ((2021, 3, 3), (0.5, 1.0, 1.0)),
        ((2021, 2, 0), (0.5, 1.0, 0.0)),
        ((2022, 3, 1), (1.0, 0.25, 1.0)),
        ((2022, 1, 0), (1.0, 0.25, 1.0)),
        ((2023, 366, 366), (1.0, 1.0, 1.0)),
    ]
    histories = [
        (str(n), year, "Chum", *days) for n, ((year, *days), _) in enumerate(cases)
    ]
    expected = [(*history, *fit) for history, (_, fit) in zip(histories, cases)]
    assert_same_rows(
        with_presence(rows_to_df(spark, histories, HISTORIES_SCHEMA)), expected
    )
