"""Test block matrix whitening against a local NumPy reference."""

import math

import numpy as np
import pytest
from pyspark.mllib.linalg.distributed import BlockMatrix

from creektally.llm import whitening
from creektally.llm.whitening import (
    identity_error,
    build_vector_blocks,
    project,
    whiten,
)
from tests.comparing import assert_same_rows, settings
from tests.llm import corpora
from tests.llm.corpora import collect_dicts
from tests.records import rows_to_df


def create_embeddings_df(spark, rows):
    return rows_to_df(
        spark, list(rows), "vec_id long, embedding array<double>"
    ).coalesce(2)


def generate_correlated_vectors(count, dimensions, seed=1):
    rng = np.random.default_rng(seed)
    return 1e6 + rng.normal(size=(count, dimensions)) @ rng.normal(
        size=(dimensions, dimensions)
    )


def reference_svd_whitening(vectors, num_components):
    left_vectors, singular_values, _ = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    return (
        left_vectors[:, :num_components] * math.sqrt(len(vectors)),
        variance_ratios[:num_components],
    )


def collect_whitened_vectors(df):
    return np.array(
        [
            row["whitened"]
            for row in sorted(collect_dicts(df), key=lambda r: r["vec_id"])
        ]
    )


def assert_equal_up_to_signs(actual, expected):
    signs = np.sign((actual * expected).sum(axis=0))
    np.testing.assert_allclose(actual, expected * signs, atol=1e-7)


def test_distributes_blocks_and_strips_across_tasks(spark, monkeypatch):
    def multiply_spy(left, right, multiply=BlockMatrix.multiply):
        products.append(multiply(left, right))
        nonempty_partition_counts.append(
            sum(map(bool, products[-1].blocks.glom().map(len).collect()))
        )
        return products[-1]

    products = []
    nonempty_partition_counts = []
    vectors = generate_correlated_vectors(203, 7)
    monkeypatch.setattr(BlockMatrix, "multiply", multiply_spy)
    for name, value in {
        "BLOCK_VALUES": 77,
        "BLOCKS_PER_TASK": 2,
        "STRIP_COLUMNS": 4,
    }.items():
        monkeypatch.setattr(whitening, name, value)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}):
        whitened_df, model = whiten(
            create_embeddings_df(spark, enumerate(vectors.tolist())), 5
        )

    expected, variance_ratios = reference_svd_whitening(vectors, 5)
    assert_equal_up_to_signs(collect_whitened_vectors(whitened_df), expected)
    assert model.count == 203 and model.explained == pytest.approx(variance_ratios)
    assert (model.axes.max(axis=0) == np.abs(model.axes).max(axis=0)).all()
    assert (
        len(nonempty_partition_counts) == 2
        and min(nonempty_partition_counts) >= 9
        and identity_error(whitened_df) < 1e-9
    )


def test_invalid_and_duplicate_rows_with_conflicting_columns(spark):
    valid_rows = [(1, [1.0, 5.0]), (1, [1.0, 5.0]), (None, [3.0, 5.0]), (2, [3.0, 5.0])]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [0.0] * 50_000,
    ]
    embeddings_df = create_embeddings_df(
        spark, valid_rows + [(9, vector) for vector in invalid_vectors]
    )
    column_names = "vector", "carried", "block", "values", "size"
    conflicting_df = corpora.add_conflicting_columns(
        embeddings_df, *column_names, "whitened"
    )
    whitened_df, model = whiten(conflicting_df, 2, carry=conflicting_df.columns)
    actual = collect_dicts(whitened_df)
    expected = [(1, -1.0), (1, -1.0), (None, 1.0), (2, 1.0)]
    assert_same_rows([(row["vec_id"], *row["whitened"]) for row in actual], expected)
    assert model.explained.tolist() == [1]
    corpora.assert_columns_preserved(actual, *column_names)


@pytest.mark.parametrize("count", [0, 7])
def test_zero_variance_yields_no_components(spark, count):
    whitened_df, model = whiten(
        create_embeddings_df(spark, [(n, [0.1, 1e6 / 3]) for n in range(count)]), 2
    )
    assert [row["whitened"] for row in collect_dicts(whitened_df)] == [[]] * count
    assert (model.count, len(model.explained), identity_error(whitened_df)) == (
        count,
        0,
        0,
    )


def test_model_with_tied_variances_projects_new_vectors(spark):
    training_vectors = [[2.0, 0.0], [-2.0, 0.0], [0.0, 2.0], [0.0, -2.0]]
    model = whitening.fit_whitening(
        build_vector_blocks(create_embeddings_df(spark, enumerate(training_vectors))), 2
    )
    new_df = create_embeddings_df(spark, [(1, [3.0, 3.0]), (2, [3.0]), (3, [3.0])])
    (projected,) = collect_whitened_vectors(
        project(build_vector_blocks(new_df, centre=model.mean), model)
    )
    assert np.linalg.norm(projected) == pytest.approx(3)
    with pytest.raises(ValueError, match="centred"):
        project(build_vector_blocks(new_df), model)


def test_identity_error_is_max_covariance_deviation_from_identity(spark):
    vectors = generate_correlated_vectors(50, 3)
    error = identity_error(
        create_embeddings_df(spark, enumerate(vectors.tolist())), "embedding"
    )
    assert error == pytest.approx(
        np.abs(np.cov(vectors.T, bias=True) - np.eye(3)).max()
    )
