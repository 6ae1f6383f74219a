"""Unit tests for the relational and timestamp operators on small DataFrames."""

import pytest
from pyspark.sql import functions as F

from creektally.operators import joins
from creektally.operators.aggregates import (
    concat_by,
    get_latest_by_key,
    sum_by,
    with_group_aggregates,
)
from creektally.operators.columns import AssignmentRule, apply_rules, strip_braces
from creektally.operators.timestamps import (
    decode_epoch_ms,
    format_timestamps,
    with_local_time,
    with_local_times,
)
from tests.comparing import assert_same_rows, collect_rows, settings


@pytest.fixture
def values(spark):
    return lambda columns, rows: spark.sql(
        f"SELECT * FROM VALUES {rows} AS t({columns})"
    )


def test_apply_rules_uses_last_match_and_preserves_unmatched_rows(values):
    df = values("n, label", "(1, 'a'), (2, 'b'), (3, 'c'), (NULL, 'd')")
    n = F.col("n")
    rules = [
        AssignmentRule(n > 1, "label", "big"),
        AssignmentRule(n > 2, "label", "huge"),
        AssignmentRule(n == 1, "copy", n),
    ]
    expected = [(1, "a", 1), (2, "big", None), (3, "huge", None), (None, "d", None)]
    assert collect_rows(apply_rules(df, rules)) == expected


def test_strip_braces_handles_dotted_column_names(values):
    assert collect_rows(strip_braces(values("`a.b`, n", "('{x}{', 1)"))) == [("x", 1)]


def test_sum_by_keeps_or_drops_null_keys(values):
    df = values("k, note, n, share", "('a', 'x', NULL, 0.5D), (NULL, 'y', 2, NULL)")
    assert_same_rows(sum_by(df, ["k"]), [("a", 0, 0.5), (None, 2, 0.0)])
    assert_same_rows(sum_by(df, ["k"], ["n"], keep_null_keys=False), [("a", 0)])


def test_concat_by_preserves_order_across_blocks_and_partitions(spark):
    text = F.when(F.col("id") != 3, F.col("id").cast("string"))
    df = spark.range(-20, 20).select(
        F.lit("k").alias("k"),
        (F.col("id") * 30_000).alias("position"),
        text.alias("text"),
    )
    result_df = concat_by(
        df.repartition(5), "k", "text", "position", "/", on_null="skip"
    )
    assert collect_rows(result_df) == [
        ("k", "/".join(str(n) for n in range(-20, 20) if n != 3), 39)
    ]


def test_concat_by_rejects_unknown_null_policy(values):
    with pytest.raises(ValueError, match="on_null"):
        concat_by(values("k, n", "('a', 1)"), "k", "k", "n", on_null="ignore")


def test_get_latest_by_key_returns_full_row_including_nulls(values):
    df = values("k, seq, note", "('a', 1, 'old'), ('a', 2, NULL), (NULL, 1, 'x')")
    assert_same_rows(
        get_latest_by_key(df, ["k"], "seq"), [("a", 2, None), (None, 1, "x")]
    )


def test_group_aggregates_treat_null_key_as_group(values, as_if_large):
    df = values("id, k", "(1, 'a'), (2, NULL), (3, NULL), (4, NULL)")
    result_df = with_group_aggregates(
        df, ["k"], F.sum("id").alias("sum"), spread_by="id"
    )
    assert_same_rows(result_df, [(1, "a", 1), (2, None, 9), (3, None, 9), (4, None, 9)])


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame (50% one hot key, 25% null keys) and a lookup table."""
    key = F.when(F.col("id") < 4_000, 0).when(F.col("id") < 6_000, F.col("id"))
    lookup_df = spark.range(0, 5_000).select(
        F.col("id").alias("k"), (-F.col("id")).alias("value")
    )
    return spark.range(8_000).withColumn("k", key), lookup_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(lopsided, as_if_large, how):
    skewed_df, lookup_df = lopsided
    salted_df = joins.skew_safe_join(skewed_df, lookup_df, ["k"], how, spread_by="id")
    assert_same_rows(salted_df, skewed_df.join(lookup_df, "k", how))


def test_salted_join_distributes_hot_and_null_keys_across_partitions(
    lopsided, as_if_large
):
    def max_partition_fraction(joined_df):
        sizes = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("value"))
            .collect()
        )
        return max(size for _, size, _ in sizes) / 8_000

    skewed_df, lookup_df = lopsided
    assert max_partition_fraction(skewed_df.join(lookup_df, "k", "left")) > 0.5
    assert (
        max_partition_fraction(
            joins.skew_safe_join(skewed_df, lookup_df, ["k"], "left", spread_by="id")
        )
        < 0.4
    )


def test_salted_join_handles_struct_keys_with_mismatched_nullability(
    values, as_if_large
):
    skewed_df = values("n, id", ", ".join(f"(1, {n})" for n in range(9))).selectExpr(
        "struct(n) k", "id"
    )
    lookup_df = values("n, value", "(1, 'a'), (NULL, 'b')").selectExpr(
        "struct(n) k", "value"
    )
    assert_same_rows(
        joins.skew_safe_join(skewed_df, lookup_df, ["k"], spread_by="id"),
        skewed_df.join(lookup_df, "k"),
    )


def test_salt_count_is_capped_by_key_row_count(spark, lopsided):
    with settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        hashes_by_salt_count = joins._hot_key_hashes(
            lopsided[0].groupBy(F.xxhash64("k")).count()
        )
    assert {
        salt_count: len(hashes) for salt_count, hashes in hashes_by_salt_count.items()
    } == {4: 2}


def test_precomputed_row_counts_avoid_input_scan(lopsided, as_if_large):
    skewed_df, _ = lopsided
    counts_df = skewed_df.groupBy("k").count()
    fail_on_scan_df = skewed_df.filter(F.assert_true(F.col("id") < 0).isNull())
    joined_df = joins.skew_safe_join(
        fail_on_scan_df, counts_df, ["k"], spread_by="id", row_counts="count"
    )
    assert "_salt" in joined_df._jdf.queryExecution().analyzed().toString()


def test_small_join_skips_hot_key_detection(lopsided, monkeypatch):
    monkeypatch.delattr(joins, "_hot_key_hashes")
    assert joins.skew_safe_join(*lopsided, ["k"], spread_by="id").count() == 5_000


def test_join_children_suffixes_duplicate_column_names(values):
    parents = values("globalid, note", "('s1', 'p'), ('s2', 'childless')")
    children = values(
        "globalid, parentglobalid, note", "('f1', 's1', 'c'), ('f2', NULL, 'orphan')"
    )
    joined_df = joins.join_children(parents, children)
    assert joined_df.columns == [
        "globalid_x",
        "note_x",
        "globalid_y",
        "parentglobalid",
        "note_y",
    ]
    assert collect_rows(joined_df) == [("s1", "p", "f1", "s1", "c")]


def test_format_timestamps_uses_per_column_time_zone(values):
    repeated_hour = "TIMESTAMP_NTZ '2021-11-07 09:30:00.9'"
    df = values("naive, seen, millis", f"({repeated_hour}, {repeated_hour}, 0L)")
    formatted_df = format_timestamps(
        with_local_time(decode_epoch_ms(df, ["millis"]), "seen")
    )
    assert formatted_df.first().asDict() == {
        "naive": "11/07/2021 09:30:00 ",
        "seen": "11/07/2021 09:30:00 UTC+0000",
        "millis": "01/01/1970 00:00:00 UTC+0000",
        "seen_Pacific": "11/07/2021 01:30:00 PST-0800",
    }


def test_with_local_times_converts_only_naive_timestamps_and_is_idempotent(values):
    noon = "TIMESTAMP_NTZ '2021-06-01 12:00:00'"
    df = decode_epoch_ms(values("naive, known", f"({noon}, {noon})"), ["known"])
    result_df = with_local_times(with_local_times(df))
    assert result_df.columns == ["naive", "known", "naive_Pacific"]


def test_with_local_times_rejects_column_name_collision(values):
    df = values(
        "seen, seen_Pacific", "(TIMESTAMP_NTZ '2021-06-01 12:00:00', 'entered')"
    )
    with pytest.raises(ValueError, match="seen_Pacific"):
        with_local_times(df)
