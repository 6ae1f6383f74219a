"""Tests comparing distributed operators with brute-force Python implementations."""

import math
import random
import statistics
from collections import defaultdict
from datetime import date, timedelta
from itertools import accumulate, pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from creektally.functions.geo import EARTH_RADIUS_M
from creektally.operators import components
from creektally.operators.medians import compute_exact_medians
from creektally.operators.ordering import with_row_number, with_running_total
from creektally.operators.proximity import RadiusSearch
from tests.comparing import assert_same_rows, collect_rows, settings
from tests.graphs import find_connected_components
from tests.records import rows_to_df


def test_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "a", "a", "é", "🐟", "～", None]), n) for n in range(500)]
    numbered_df = with_row_number(
        rows_to_df(spark, rows, "k string, n long").repartition(3), ["k", "n"]
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or "", row[1]))
    assert_same_rows(
        numbered_df, [(number, *row) for number, row in enumerate(sorted_rows, 1)]
    )


def test_running_totals_accumulate_across_blocks(spark, as_if_large):
    rng = random.Random(2)
    rows = [
        (rng.choice(["a", None]), n * 9_000, rng.randint(-3, 9))
        for n in range(-50, 150)
    ]
    expected = []
    for key in ("a", None):
        group = [row for row in rows if row[0] == key]
        running_totals = list(accumulate(value for _, _, value in group))
        expected += [
            (*row, running_totals[-1], total)
            for row, total in zip(group, running_totals)
        ]
    df = rows_to_df(spark, rows, "k string, n long, value long")
    totals_df = with_running_total(df, ["k"], ["n"], F.col("value"))
    assert_same_rows(totals_df, expected)


def test_medians_are_exact_for_groups_of_any_size(spark, as_if_large):
    rng = random.Random(3)
    sizes = [1, 2, 3, 4, 999, 5_000, 5_001, 10_002, 80_000]
    groups = {
        f"n{size}": [rng.lognormvariate(0, 3) for _ in range(size)] for size in sizes
    }
    groups |= {"ties": [1.0] * 9_000 + [2.0] * 9_000, "flat": [-7.5] * 20_000}
    rows = [(key, value) for key, group in groups.items() for value in group]
    df = rows_to_df(spark, rows, "k string, v double").repartition(5)
    medians_df = compute_exact_medians(df, ["k"], "v", spread_by="v")
    assert dict(collect_rows(medians_df)) == {
        key: statistics.median(v) for key, v in groups.items()
    }


@pytest.mark.parametrize("size", [300_000, 300_001])
def test_median_is_exact_when_merging_many_sketches_of_sorted_data(spark, size):
    df = spark.range(0, size, 1, 150).selectExpr("'k' AS k", "pow(id, 3) AS v")
    expected = (((size - 1) // 2) ** 3 + (size // 2) ** 3) / 2
    assert collect_rows(compute_exact_medians(df, ["k"], "v", spread_by="v")) == [
        ("k", expected)
    ]


def test_connected_components_of_paths_stars_and_isolated_nodes(
    spark, as_if_large, monkeypatch
):
    rng = random.Random(4)
    shuffled_nodes = rng.sample(range(1_000, 1_400), 400)
    edges = [
        *pairwise(range(300)),
        *pairwise(shuffled_nodes),
        *((2_000, leaf) for leaf in range(2_001, 2_200)),
        *(
            (rng.randrange(3_000, 3_300), rng.randrange(3_000, 3_300))
            for _ in range(170)
        ),
        *[(5, 5), (7, 6), (4_000, 4_000)],
    ]
    nodes = sorted({node for edge in edges for node in edge} | {-1})
    monkeypatch.setattr(components, "BATCHES_PER_PIECE", 2)
    monkeypatch.setattr(components, "MIN_LINKS_PER_TASK", 200)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_table_count = len(list(checkpoint_dir.iterdir()))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        labelled_df = components.with_components(
            rows_to_df(spark, [(node,) for node in nodes], "id long"),
            "id",
            rows_to_df(spark, edges, "a long, b long"),
        )
    assert len(list(checkpoint_dir.iterdir())) == initial_table_count + 1
    actual = defaultdict(set)
    for node, component in collect_rows(labelled_df):
        actual[component].add(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, find_connected_components(nodes, edges))
    )


def haversine(a, b):
    (x1, y1), (x2, y2) = (map(math.radians, coords) for coords in (a, b))
    h = (
        math.sin((y2 - y1) / 2) ** 2
        + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(h))


def generate_clustered_records(rng, count):
    """Yield records in dense and sparse clusters at a creek, the date line and the North Pole."""
    for record_id in range(count):
        x, y = rng.choice([(-123.5, 46.25), (-123.5, 46.25), (180, 10), (0, 89.99995)])
        jitter = rng.choice([0, 0.000001, 0.00002, 0.00005])
        x = rng.uniform(-180, 180) if y > 89 else x + rng.uniform(-jitter, jitter)
        day = date(2021, 10, 1) + timedelta(rng.choice([0, 0, 1, 9, 40]))
        coords = (x - 360 if x > 180 else float(x), y + rng.uniform(-jitter, jitter))
        yield record_id, rng.choice("aab"), rng.choice("kkl"), day, *coords


@pytest.mark.parametrize("box_size", [6, 1_000])
@pytest.mark.parametrize("counting_others", [True, False])
def test_radius_search_matches_brute_force(spark, counting_others, box_size):
    rng = random.Random(5)
    probes = list(generate_clustered_records(rng, 300))
    targets = list(generate_clustered_records(rng, 900))
    expected = []
    for probe_id, creek, kind, day, *coords in probes:
        candidates = [
            (haversine(coords, target_coords), label)
            for label, target_creek, target_kind, target_day, *target_coords in targets
            if target_creek == creek and target_day <= day
            if target_kind != kind or not counting_others
        ]
        if matches := [candidate for candidate in candidates if candidate[0] <= 5]:
            expected.append(
                (probe_id, len(matches) if counting_others else None, *min(matches))
            )
        else:
            expected.append((probe_id, None, None, None))

    ddl_suffix = "long, creek string, kind string, day date, x double, y double"
    search = RadiusSearch(["creek"], 5, counting_others, counting_others, box_size)
    result_df = search.run(
        rows_to_df(spark, probes, f"number {ddl_suffix}"),
        rows_to_df(spark, targets, f"label {ddl_suffix}"),
    )
    assert_same_rows(
        result_df.select("number", "matches", "distance_m", "label"), expected
    )
