"""Tests comparing sketch and sampling estimates with exact results."""

import math
import statistics
from collections import Counter

import pytest

from creektally.analytics import monitors, sampling
from creektally.plans.visits import load_visits
from tests.comparing import assert_same_rows, collect_rows, fetch_sql_rows
from tests.records import sighting, survey, write_data_folder


@pytest.fixture(params=["sample_folder", "awkward_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def check_distinct_redds(spark, folder):
    exact_sql = """
        SELECT survey_year, strLiveSpecies, count(*),
            count(DISTINCT (strStream, survey_year, redd_id))
        FROM sightings
        WHERE located AND redd_id IS NOT NULL AND strLiveSpecies IS NOT NULL
        GROUP BY ROLLUP (survey_year, strLiveSpecies)
    """
    exact_counts = {row[:3]: row[3] for row in fetch_sql_rows(folder, exact_sql)}
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(monitors.approx_distinct_redds(spark, folder))
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_distinct_redds_within_tolerance(spark, folder):
    check_distinct_redds(spark, folder)


def test_approx_distinct_redds_at_high_cardinality(spark, tmp_path):
    redd_ids = [f"R-{number}" for number in range(40_000)]
    live_fish = [
        sighting("s1", strReddID=r, strLiveSpecies=s)
        for r in redd_ids
        for s in ("a", "b")
    ]
    check_distinct_redds(
        spark, write_data_folder(tmp_path, surveys=[survey("s1")], live_fish=live_fish)
    )


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, folder):
    exact_sql = """
        SELECT survey_year, list_sort(list((epoch_us(CreationDate) - epoch_us(dtmDate)) / 3.6e9))
        FROM sightings
        WHERE dtmDate IS NOT NULL AND CreationDate IS NOT NULL
        GROUP BY survey_year
    """
    lags = dict(fetch_sql_rows(folder, exact_sql))
    rows = collect_rows(monitors.approx_entry_lag_quantiles(spark, folder))
    assert {row[0]: row[1] for row in rows} == {
        year: len(values) for year, values in lags.items()
    }
    for year, n, *quantiles in rows:
        assert quantiles == sorted(quantiles)
        for prob, value in zip((0.5, 0.9, 0.99), quantiles):
            low = max(math.floor((prob - 0.005) * n), 1)
            high = math.ceil((prob + 0.005) * n)
            assert lags[year][low - 1] <= value <= lags[year][high - 1]


def test_review_sample_is_unbiased_ten_percent_of_each_stratum(spark, folder):
    rank_sql = """
        SELECT globalid, strStream, survey_year, count(*) OVER stratum,
            (row_number() OVER (stratum ORDER BY objectid) - 0.5) / count(*) OVER stratum
        FROM visits
        WINDOW stratum AS (PARTITION BY strStream, survey_year)
    """
    surveys = {row[0]: row for row in fetch_sql_rows(folder, rank_sql)}
    sample = collect_rows(sampling.review_sample(spark, folder))
    assert len(set(sample)) == len(sample)
    assert all(row == (*surveys[row[0]][:4], math.ceil(row[3] / 10)) for row in sample)
    expected_sizes = {row[1:3]: math.ceil(row[3] / 10) for row in surveys.values()}
    assert Counter(row[1:3] for row in sample) == expected_sizes
    if sample:
        mean_relative_rank = statistics.mean(surveys[row[0]][4] for row in sample)
        assert abs(mean_relative_rank - 0.5) < 1.5 / math.sqrt(len(sample))


def test_stratified_sample_depends_only_on_seed(spark, sample_folder, request):
    (visits_df,) = load_visits(spark, sample_folder)
    baseline = collect_rows(sampling.draw_stratified_sample(visits_df, seed=1))
    request.getfixturevalue("as_if_large")
    assert_same_rows(
        sampling.draw_stratified_sample(visits_df.repartition(7), seed=1), baseline
    )
    overlap = set(baseline) & set(
        collect_rows(sampling.draw_stratified_sample(visits_df, seed=2))
    )
    assert len(overlap) < len(baseline) / 2


def test_bootstrap_intervals_match_analytical_standard_error(spark, folder):
    exact_sql = """
        SELECT survey_year, count(*), avg(fish), stddev_pop(fish) / sqrt(count(*))
        FROM counted_visits
        GROUP BY survey_year
        HAVING count(*) >= 20
    """
    exact_rows = fetch_sql_rows(folder, exact_sql)
    rows = collect_rows(sampling.mean_count_bootstrap(spark, folder))
    assert_same_rows([row[:3] for row in rows], [row[:3] for row in exact_rows])
    for (_, _, mean, std_error, low, high), (*_, expected) in zip(
        sorted(rows), sorted(exact_rows)
    ):
        assert std_error == pytest.approx(expected, rel=0.25)
        assert low <= mean <= high and 2 * std_error <= high - low <= 5 * std_error

    visits_df, live_fish_df = load_visits(spark, folder, "live_fish")
    rerun_df = sampling.bootstrap_mean_counts(
        visits_df.repartition(3), live_fish_df.repartition(5)
    )
    assert sorted(collect_rows(rerun_df)) == sorted(rows)
