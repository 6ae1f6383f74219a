"""Test observer name resolution and crew networks against brute-force implementations."""

import random
from collections import Counter
from itertools import combinations

import pytest

from creektally.analytics import crews
from creektally.analytics.crews import compute_crew_networks, observer_crew_networks
from creektally.execution import materialize
from creektally.plans.visits import load_visits
from creektally.quality.bookings import observer_double_booking
from creektally.quality.names import observer_name_resolution
from creektally.statements import get_query_sql
from tests.comparing import assert_same_rows, assert_same_table, run_sql, fetch_sql_rows
from tests.graphs import find_connected_components
from tests.records import records_to_df, observer, survey, write_data_folder


def within_one_edit(first, second):
    shorter, longer = sorted(
        (name.encode().lower().decode() for name in (first, second)), key=len
    )
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) <= 1
    has_one_extra_char = len(longer) == len(shorter) + 1
    return has_one_extra_char and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def check_resolution(spark, folder):
    name_rows = fetch_sql_rows(
        folder, "SELECT observer_name FROM named WHERE observer_name IS NOT NULL"
    )
    name_counts = Counter(name for (name,) in name_rows)
    edges = [pair for pair in combinations(name_counts, 2) if within_one_edit(*pair)]
    expected = [
        (
            name,
            name_counts[name],
            min(component, key=lambda n: (-name_counts[n], n)),
            len(component),
        )
        for component in find_connected_components(name_counts, edges)
        for name in component
    ]
    assert_same_rows(observer_name_resolution(spark, folder), expected)


@pytest.mark.parametrize("folder", ["sample_folder", "awkward_folder", "empty_folder"])
def test_name_resolution_matches_all_pairs_comparison(spark, request, folder):
    check_resolution(spark, request.getfixturevalue(folder))


def test_name_resolution_handles_transitive_matches_transpositions_and_long_names(
    spark, tmp_path, as_if_large
):
    # Generate synthetic names from a small alphabet to produce many near-duplicates.
    rng = random.Random(1)
    names = ["".join(rng.choices("abAé🐟", k=rng.randint(0, 7))) for _ in range(400)]
    names += ["x" * 2_000 + suffix for suffix in ("ab", "ba", "abc")]
    observers = [observer(None, name, "Ash") for name in names]
    check_resolution(spark, write_data_folder(tmp_path, observers=observers))


@pytest.mark.parametrize("small_crew", [1, 6])
def test_partner_counts_are_exact_for_overlapping_large_crews(
    spark, tmp_path, small_crew
):
    rng = random.Random(2)
    rosters = [
        rng.sample(range(120), size)
        for size in [70, 50, 20, 20, 9, 7] + [1, 2, 3, 6] * 12
    ]
    rosters += [
        [200],
        [201, 202],
        [202, 203],
        list(range(300, 330)),
        ["\0a", 400],
        ["\0b", 401],
    ]
    folder = write_data_folder(
        tmp_path,
        surveys=[survey(f"s{n}") for n in range(len(rosters))],
        observers=[
            observer(f"s{n}", "Jo", f"No{p}")
            for n, roster in enumerate(rosters)
            for p in roster
        ],
    )
    networks = compute_crew_networks(
        *load_visits(spark, folder, "observers"), small_crew
    )
    assert_same_table(networks, run_sql(folder, get_query_sql(observer_crew_networks)))


def test_materialized_rows_scale_linearly_with_observers_in_large_crews(
    spark, monkeypatch
):
    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts[-1] += materialized_df.count()
        return materialized_df

    monkeypatch.setattr(crews, "materialize", materialize_and_count)
    rng, row_counts = random.Random(4), []
    visits = records_to_df(spark, "surveys", [survey(f"s{n}") for n in range(30)])
    for num_observers in (1_000, 2_000):
        memberships = [set(rng.sample(range(30), 4)) for _ in range(num_observers)]
        observers = [
            observer(f"s{n}", "Jo", str(p))
            for p, crew_ids in enumerate(memberships)
            for n in crew_ids
        ]
        row_counts.append(0)
        networks = compute_crew_networks(
            visits, records_to_df(spark, "observers", observers)
        )
    expected = [
        (f"Jo {p}", sum(bool(crew_ids & s) for s in memberships) - 1)
        for p, crew_ids in enumerate(memberships)
    ]
    assert_same_rows(networks.select("observer_name", "partners"), expected)
    assert row_counts[1] < 2.1 * row_counts[0]


def test_double_booking_handles_placeholder_name_on_many_same_day_surveys(
    spark, tmp_path
):
    rng = random.Random(3)
    surveys = []
    for n in range(400):
        start, end = (
            f"{rng.randrange(6, 18)}:{rng.randrange(0, 60, 5)}" for _ in range(2)
        )
        time_fields = {"dtmManualTimeStart": start, "dtmManualTimeEnd": end}
        creek = rng.choice(["Alder"] * 30 + ["Birch", "Cedar"])
        surveys.append(survey(f"s{n}", strStream=creek, **time_fields))
    guests = [observer(visit["globalid"], "Guest", "Helper") for visit in surveys]
    folder = write_data_folder(tmp_path, surveys=surveys, observers=guests)
    expected = run_sql(folder, get_query_sql(observer_double_booking))
    assert expected.num_rows > 100
    assert_same_table(observer_double_booking(spark, folder), expected)
