"""Test the whitening report for integer vectors against exact integer arithmetic and NumPy."""

import math

import numpy as np
import pytest

from creektally.llm.whitening_report import build_component_report
from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.records import rows_to_df


def create_vectors_df(spark, rows):
    return rows_to_df(spark, list(rows), "vec_id long, embedding array<long>").coalesce(
        2
    )


def test_all_columns_match_numpy_reference(spark):
    x = 1_000_000 + np.random.default_rng(1).integers(-9, 9, (40, 5)) * [1, 2, 3, 4, 5]
    left_vectors, singular_values, _ = np.linalg.svd(
        x - x.mean(axis=0), full_matrices=False
    )
    report = build_component_report(
        create_vectors_df(spark, enumerate(x.tolist())), 3
    ).toArrow()
    report = report.sort_by([("vec_id", "ascending"), ("component", "ascending")])
    actual = {
        name: report[name].to_numpy().reshape(40, 3) for name in report.column_names
    }

    expected = left_vectors[:, :3] * math.sqrt(40)
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    np.testing.assert_allclose(actual["whitened"], expected * signs, atol=1e-7)
    assert (actual["component"] == [1, 2, 3]).all() and (actual["n"] == 40).all()
    assert (actual["deviation"].T == ((40 * x - x.sum(axis=0)) ** 2).sum(axis=1)).all()
    assert np.allclose(
        actual["explained"], singular_values[:3] ** 2 / (singular_values**2).sum()
    )
    assert actual["identity_error"].max() < 1e-9


def test_drops_invalid_rows_and_returns_null_deviation_on_overflow(spark):
    valid_rows = [(1, [0, 5]), (1, [0, 5]), (None, [2**31, 5]), (2, [2**31, 5])]
    invalid_rows = [(9, vector) for vector in (None, [], [1], [None, 1], [0] * 50_000)]
    df = corpora.add_conflicting_columns(
        create_vectors_df(spark, valid_rows + invalid_rows), "vector", "deviation", "n"
    )
    assert_same_rows(
        build_component_report(df, 2).select(
            "vec_id", "component", "n", "deviation", "whitened"
        ),
        [
            (vec_id, 1, 4, None, 1.0 if vector[0] else -1.0)
            for vec_id, vector in valid_rows
        ],
    )


@pytest.mark.parametrize("count", [0, 3])
def test_zero_variance_yields_empty_report(spark, count):
    assert not build_component_report(
        create_vectors_df(spark, [(1, [7, 8])] * count), 2
    ).collect()
