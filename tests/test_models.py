"""Test model fits against NumPy, predictions on held-out years and estimates on simulated data."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from creektally.codes import SPECIES
from creektally.models import (
    abundance_index,
    curves,
    escapement,
    forecast,
    missing_values,
    recapture,
    run_types,
)
from creektally.plans.visits import load_visits
from tests.comparing import assert_same_rows, collect_rows, settings, fetch_sql_rows
from tests.records import find, observer, sighting, survey, write_data_folder

OPEN_MODELS = [
    missing_values.counted_last_model,
    missing_values.missing_species_model,
    forecast.live_count_forecast,
    run_types.creek_run_type_clusters,
    escapement.detection_adjusted_escapement,
    recapture.carcass_mark_recapture,
]


@pytest.fixture(params=["sample_folder", "awkward_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_run_curve_fit_matches_numpy_polyfit(spark, folder):
    daily_counts_sql = """
        SELECT strStream, survey_year, strLiveSpecies,
            list([survey_day - make_date(survey_year, 1, 1), fish])
        FROM run_days
        GROUP BY ALL
        HAVING count(*) >= 4
    """
    expected = []
    for *run_key, daily_counts in fetch_sql_rows(folder, daily_counts_sql):
        t, fish = np.transpose(daily_counts)
        c, b, _ = np.polyfit(t, np.log(fish), 2)
        curve_params = (
            (float(-b / (2 * c)), math.sqrt(-1 / (2 * c)))
            if c < -0.00005
            else (None, None)
        )
        expected.append((*run_key, len(daily_counts), *curve_params))
    assert_same_rows(curves.run_curve_fit(spark, folder), expected)


def test_abundance_index_matches_dense_matrix_fit(spark, folder):
    totals_sql = """
        SELECT strStream, survey_year, count(*), sum(fish)::BIGINT FROM counted_visits GROUP BY ALL
    """
    totals = {row[:2]: row[2:] for row in fetch_sql_rows(folder, totals_sql)}
    creeks = sorted({creek for creek, _ in totals})
    years = sorted({year for _, year in totals})
    matrix = [[totals.get((creek, year), (0, 0)) for year in years] for creek in creeks]
    surveys, fish = np.reshape(matrix, (len(creeks), len(years), 2)).transpose(2, 0, 1)

    def safe_divide(numerator, denominator):
        return np.divide(
            numerator, denominator, out=np.zeros(len(numerator)), where=denominator != 0
        )

    year_index = np.ones(len(years))
    for _ in range(20):
        creek_factor = safe_divide(fish.sum(axis=1), surveys @ year_index)
        year_index = safe_divide(fish.sum(axis=0), creek_factor @ surveys)
    expected = [
        (creek, year, *totals.get((creek, year), (0, 0)), f, i, f * i)
        for creek, f in zip(creeks, creek_factor.tolist())
        for year, i in zip(years, year_index.tolist())
    ]
    assert_same_rows(
        abundance_index.abundance_index_imputation(spark, folder), expected
    )


def test_counted_last_model_beats_base_rate(spark, folder):
    labels_sql = """
        SELECT globalid, survey_year,
            if(ysnCountedLast IN ('yes', 'no'), if(survey_year < 2024, 'train', 'test'),
                'unlabelled'),
            ysnCountedLast = 'yes'
        FROM finds
        WHERE dtmDate IS NOT NULL
    """
    labels = {row[:3]: row[3] for row in fetch_sql_rows(folder, labels_sql)}
    rows = collect_rows(missing_values.counted_last_model(spark, folder))
    assert_same_rows([row[:3] for row in rows], labels)
    assert all(0 <= row[3] <= 1 for row in rows)

    test_set = np.array([(row[3], labels[row[:3]]) for row in rows if row[2] == "test"])
    if len(test_set) >= 300:
        base_rate = np.mean(
            [label for key, label in labels.items() if key[2] == "train"]
        )
        probability, label = test_set.T
        assert np.mean((probability - label) ** 2) <= 0.85 * np.mean(
            (base_rate - label) ** 2
        )


def test_species_model_beats_majority_class_baseline(spark, folder):
    labels_sql = """
        SELECT globalid, survey_year < 2024, strLiveSpecies FROM sightings WHERE dtmDate IS NOT NULL
    """
    labels = {
        (
            global_id,
            "unlabelled" if species not in SPECIES else "train" if is_train else "test",
        ): species
        for global_id, is_train, species in fetch_sql_rows(folder, labels_sql)
    }
    rows = collect_rows(missing_values.missing_species_model(spark, folder))
    assert_same_rows([row[:2] for row in rows], labels)
    assert all(
        species in SPECIES and 0 <= confidence <= 1 for *_, species, confidence in rows
    )

    correct_by_class = defaultdict(list)
    for global_id, split, species, _ in rows:
        if split == "test":
            correct_by_class[labels[global_id, split]].append(
                species == labels[global_id, split]
            )
    if sum(map(len, correct_by_class.values())) >= 1_000:
        train_counts = Counter(
            species for (_, split), species in labels.items() if split == "train"
        )
        assert sum(map(sum, correct_by_class.values())) >= len(
            correct_by_class[train_counts.most_common(1)[0][0]]
        )
        assert (
            np.mean([np.mean(correct) for correct in correct_by_class.values()]) >= 0.35
        )


def test_forecast_beats_mean_baseline(spark, folder):
    counts = fetch_sql_rows(
        folder, "SELECT globalid, fish, survey_year FROM counted_visits"
    )
    rows = collect_rows(forecast.live_count_forecast(spark, folder))
    assert_same_rows(
        [row[:2] for row in rows], [row[:2] for row in counts if row[2] == 2024]
    )
    assert all(0 <= row[2] < math.inf for row in rows)
    if len(rows) >= 150:
        actual, predicted = np.log1p([row[1:] for row in rows]).T
        mean = np.mean([math.log1p(fish) for _, fish, year in counts if year < 2024])
        assert np.linalg.norm(predicted - actual) <= 0.95 * np.linalg.norm(
            mean - actual
        )


@pytest.mark.parametrize(
    ("model", "table", "column", "other_value", "prediction"),
    [
        (
            missing_values.predict_counted_last,
            "carcasses",
            "ysnCountedLast",
            "yes",
            "p_counted",
        ),
        (
            missing_values.predict_species,
            "live_fish",
            "strLiveSpecies",
            "Pink",
            "confidence",
        ),
        (forecast.forecast_counts, "live_fish", "strLiveSex", "Unk", "predicted_fish"),
    ],
)
def test_held_out_values_do_not_leak_into_predictions(
    spark, sample_folder, model, table, column, other_value, prediction
):
    visits, records = load_visits(spark, sample_folder, table)
    held_out_ids = [
        global_id
        for (global_id,) in collect_rows(
            visits.filter("survey_year >= 2024").select("globalid")
        )
    ]
    altered_col = F.when(
        F.col("parentglobalid").isin(held_out_ids), other_value
    ).otherwise(F.col(column))
    before, after = (
        sorted(collect_rows(model(visits, df).select("globalid", prediction)))
        for df in (records, records.withColumn(column, altered_col))
    )
    assert before == after


def test_run_type_clusters_have_low_within_cluster_variance(spark, folder):
    counts = defaultdict(Counter)
    sightings_sql = (
        "SELECT strStream, strLiveSpecies FROM sightings WHERE strStream IS NOT NULL"
    )
    for creek, species in fetch_sql_rows(folder, sightings_sql):
        counts[creek][species] += species in SPECIES
    totals = {
        creek: counter.total()
        for creek, counter in counts.items()
        if counter.total() >= 20
    }
    rows = collect_rows(run_types.creek_run_type_clusters(spark, folder))
    assert_same_rows([row[:2] for row in rows], totals.items())

    profiles = np.array(
        [[counts[row[0]][name] / row[1] for name in SPECIES] for row in rows]
    )
    cluster_ids = np.array([row[2] for row in rows])
    for profile, (_, _, run_type, distance) in zip(profiles, rows):
        centroid = profiles[cluster_ids == run_type].mean(axis=0)
        assert distance == pytest.approx(((profile - centroid) ** 2).sum(), abs=1e-12)
    if len(rows) >= 20:
        assert set(cluster_ids) == {0, 1, 2, 3}
        assert (
            sum(row[3] for row in rows)
            <= 0.6 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
        )


def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark, tmp_path):
    species = {"Alder": "Chum", "Birch": "Chum", "Cedar": "Coho"}
    folder = write_data_folder(
        tmp_path,
        surveys=[survey(creek, strStream=creek) for creek in species],
        live_fish=[
            sighting(creek, strLiveSpecies=name) for creek, name in species.items()
        ]
        * 20,
    )
    alder, birch, cedar = sorted(
        collect_rows(run_types.creek_run_type_clusters(spark, folder))
    )
    assert alder[2] == birch[2] != cedar[2] and alder[3] == cedar[3] == 0


@pytest.mark.parametrize("query", OPEN_MODELS)
def test_model_fit_is_independent_of_partitioning(spark, sample_folder, query):
    expected = sorted(collect_rows(query(spark, sample_folder)), key=repr)
    partition_conf = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, partition_conf):
        assert sorted(collect_rows(query(spark, sample_folder)), key=repr) == expected


def test_recapture_intervals_are_ordered_and_at_least_observed_count(spark, folder):
    for row in recapture.carcass_mark_recapture(spark, folder).collect():
        assert None not in tuple(row)
        assert (
            0
            <= row.new_carcasses
            <= row.low
            <= row.dead_spawners
            <= row.high
            < math.inf
        )


def test_escapement_covers_every_run_with_valid_bounds(spark, folder):
    observed_runs_sql = """
        SELECT strStream, survey_year, strLiveSpecies FROM sightings WHERE countable AND fish > 0
        UNION
        SELECT strStream, survey_year, strCarcassSpecies
        FROM finds
        WHERE located AND intNumCarcasses > 0
    """
    estimates = escapement.detection_adjusted_escapement(spark, folder).collect()
    assert_same_rows(
        [row[:3] for row in estimates], fetch_sql_rows(folder, observed_runs_sql)
    )
    for row in estimates:
        assert 0 <= row.certain_carcasses <= min(row.low, row.new_carcasses)
        if row.basis == "none":
            assert row.spawners is row.std_error is row.high is None
        else:
            assert row.low <= row.spawners <= row.high < math.inf and row.std_error > 0


def make_weekly_survey(creek, week, **overrides):
    survey_time = datetime(2022, 9, 13, 20) + timedelta(weeks=week)
    return survey(
        f"{creek}/{week}", survey_time.isoformat(), strStream=creek, **overrides
    )


def assert_recovers(estimates, true_counts, tolerance):
    """Check the total, median relative error and interval coverage against the true counts."""
    by_creek = {
        creek: stats
        for creek, *stats in collect_rows(estimates)
        if creek in true_counts
    }
    assert sum(row[0] for row in by_creek.values()) == pytest.approx(
        sum(true_counts.values()), rel=tolerance
    )
    assert (
        np.median([abs(by_creek[creek][0] / n - 1) for creek, n in true_counts.items()])
        < 0.15
    )
    assert (
        np.mean(
            [
                by_creek[creek][1] <= n <= by_creek[creek][2]
                for creek, n in true_counts.items()
            ]
        )
        >= 0.85
    )


def test_escapement_recovers_simulated_runs_with_imperfect_detection_and_gaps(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    visibility = {"Excellent": 0.9, "Good": 0.7, "Fair": 0.5, "Poor": 0.25}
    skill = {"Keen": 1.1, "Able": 1.1, "Calm": 1.1, "Novice": 0.7}
    curve = np.exp(-(((np.arange(14) - 6.5) / 2.2) ** 2) / 2)
    true_counts = {f"creek-{n}": int(rng.integers(200, 900)) for n in range(50)}
    surveys, live_fish, observers = [], [], []
    for creek, spawners in true_counts.items():
        for week in sorted(rng.choice(14, size=10, replace=False).tolist()):
            conditions = str(rng.choice(list(visibility)))
            observer_name = str(rng.choice(list(skill)))
            visit = make_weekly_survey(creek, week, strViewingConditions=conditions)
            fish_present = spawners * curve[week] / curve.sum() * 10 / 7
            fish_detected = rng.poisson(
                fish_present * visibility[conditions] * skill[observer_name]
            )
            surveys.append(visit)
            observers.append(observer(visit["globalid"], observer_name, "Ash"))
            live_fish += [sighting(visit["globalid"])] * fish_detected

    for outlier_index in range(5):
        surveys.append(
            make_weekly_survey(f"walked-once-{outlier_index}", week=-8 - outlier_index)
        )
        live_fish += [sighting(surveys[-1]["globalid"])] * 3

    assert len(live_fish) * 7 / 10 < 0.5 * sum(true_counts.values())
    folder = write_data_folder(
        tmp_path, surveys=surveys, live_fish=live_fish, observers=observers
    )
    estimates = escapement.detection_adjusted_escapement(spark, folder)
    assert_recovers(
        estimates.select("strStream", "spawners", "low", "high"), true_counts, 0.1
    )


def test_recapture_recovers_simulated_deaths_with_one_third_undetected(spark, tmp_path):
    rng = np.random.default_rng(2)
    persistence_prob, detection_prob = 0.7, 0.7
    true_counts = {f"creek-{n}": int(rng.integers(200, 900)) for n in range(40)}
    surveys, carcasses = [], []
    for creek, total_deaths in true_counts.items():
        unmarked = marked = 0
        for week, deaths in enumerate(
            [*rng.multinomial(total_deaths, [1 / 8] * 8), 0, 0, 0, 0]
        ):
            unmarked, marked = rng.binomial(
                [unmarked + deaths, marked], persistence_prob
            )
            newly_marked, recaptured = rng.binomial(
                [unmarked, marked], detection_prob
            ).tolist()
            unmarked = unmarked - newly_marked
            marked = marked + newly_marked
            visit = make_weekly_survey(creek, week)
            surveys.append(visit)
            carcasses += [
                find(visit["globalid"], newly_marked, "no"),
                find(visit["globalid"], recaptured, "yes"),
            ]

    estimates = recapture.carcass_mark_recapture(
        spark, write_data_folder(tmp_path, surveys=surveys, carcasses=carcasses)
    )
    assert estimates.agg(F.sum("new_carcasses")).first()[0] < 0.67 * sum(
        true_counts.values()
    )
    assert_recovers(
        estimates.select("strStream", "dead_spawners", "low", "high"), true_counts, 0.05
    )


def test_recovery_rate_is_robust_to_outlier_count(spark, tmp_path):
    surveys = [
        make_weekly_survey(creek, week)
        for creek in ("typo", "clean")
        for week in (0, 1)
    ]
    carcasses = [find("typo/0", 999)]
    for creek in ("typo", "clean"):
        carcasses += [find(f"{creek}/0")] * 40 + [
            find(f"{creek}/1", counted="yes")
        ] * 20
    folder = write_data_folder(tmp_path, surveys=surveys, carcasses=carcasses)
    rates = collect_rows(
        recapture.carcass_mark_recapture(spark, folder).select("recovery_rate")
    )
    assert [rate for (rate,) in rates] == pytest.approx([0.5, 0.5], abs=0.06)


@pytest.mark.parametrize("viewing", [None, "Poor"])
def test_bulk_upload_does_not_rescale_detection_for_other_creeks(
    spark, tmp_path, viewing
):
    surveys = [
        make_weekly_survey(f"creek-{n}", week, strViewingConditions="Excellent")
        for n in range(20)
        for week in range(10)
    ]
    live_fish = [sighting(visit["globalid"]) for visit in surveys] * 10 + [
        sighting("bulk")
    ] * 1_000
    surveys.append(
        make_weekly_survey("creek-0", 5, strViewingConditions=viewing)
        | {"globalid": "bulk"}
    )
    folder = write_data_folder(tmp_path, surveys=surveys, live_fish=live_fish)
    other_creek_df = escapement.detection_adjusted_escapement(spark, folder).filter(
        "strStream = 'creek-5'"
    )
    assert collect_rows(other_creek_df.select("detection", "spawners")) == [
        (0.9, 77.78)
    ]


def test_escapement_edge_cases_have_consistent_intervals_or_are_flagged(
    spark, tmp_path
):
    creeks = ("plain", "typo", "undercounted", "dead-only", "odd-species")
    surveys = [
        make_weekly_survey(creek, week) for creek in creeks for week in range(12)
    ]
    live_fish = [
        sighting(f"{creek}/{week}") for creek in creeks[:3] for week in range(12)
    ]
    surveys += [
        make_weekly_survey("one-week", 3),
        make_weekly_survey("off-season", -20),
    ]
    live_fish += [sighting("one-week/3"), sighting("off-season/-20")]
    live_fish += [
        sighting("odd-species/1", strLiveSpecies=name) for name in ("Sockeye", None)
    ]
    carcasses = [
        find("typo/5", 999),
        *[find("undercounted/5")] * 60,
        *[find("dead-only/5", 2)] * 8,
    ]
    folder = write_data_folder(
        tmp_path, surveys=surveys, live_fish=live_fish, carcasses=carcasses
    )
    estimates = escapement.detection_adjusted_escapement(spark, folder).collect()
    runs = {row.strStream: row for row in estimates}

    assert {row.species for row in estimates if row.strStream == "odd-species"} == {
        "Sockeye",
        None,
    }
    assert (runs["dead-only"].basis, runs["dead-only"].spawners) == ("carcasses", 16)
    assert runs["typo"].spawners == pytest.approx(runs["plain"].spawners, rel=0.05)
    assert runs["undercounted"].low >= 60
    assert (runs["off-season"].basis, runs["off-season"].spawners) == ("none", None)
    one_week = runs["one-week"]
    assert one_week.run_coverage < 0.1
    assert one_week.spawners == pytest.approx(
        0.7 / one_week.detection / one_week.run_coverage, rel=0.01
    )
    for row in (row for row in estimates if row.spawners):
        log_std = math.sqrt(math.log1p((row.std_error / row.spawners) ** 2))
        assert row.high == pytest.approx(
            row.spawners * math.exp(1.96 * log_std), rel=0.02
        )
        assert row.low <= row.spawners
