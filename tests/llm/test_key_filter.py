"""Test that the Bloom filter, which changes what a join shuffles and scans, preserves its result."""

import pytest

from creektally.llm import key_filter
from creektally.llm.key_filter import sparse_left_join
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(("words", "filtered"), [(2**20, True), (4, True), (3, False)])
def test_skips_bloom_filter_that_would_saturate(
    spark, as_if_large, monkeypatch, words, filtered
):
    monkeypatch.setattr(key_filter, "FILTER_WORDS", words)
    left_df = spark.range(1_000)
    right_df = spark.range(0, 1_000, 10).selectExpr("id", "-id AS value")
    joined_df = sparse_left_join(left_df, right_df, "id")
    assert (
        "Union" in joined_df._jdf.queryExecution().optimizedPlan().toString()
    ) == filtered
    assert_same_rows(joined_df, left_df.join(right_df, "id", "left"))
