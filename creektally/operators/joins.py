"""Equi-joins between parent and child tables that handle skewed join keys."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creektally.execution import is_broadcastable
from creektally.functions import ColumnOrName, as_column, quoted

# Salt up to HOT_KEY_LIMIT of the most frequent keys with more than HOT_KEY_MIN_ROWS rows. Any other
# key is small or holds under 0.1% of the table, and is shuffled normally.
HOT_KEY_LIMIT = 1_000
HOT_KEY_MIN_ROWS = 1_000
_SALTS_PER_PARTITION = 4


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join on shared key names, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def skew_safe_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: ColumnOrName,
    match_nulls: bool = False,
    row_counts: str | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with few rows per key, salting hot keys to avoid stragglers.

    If either side is within the session's broadcast threshold, this is a plain join. Otherwise, a
    scan of the key columns finds the hot keys. Their rows are salted by ``spread_by``, which
    should vary within a key, and their lookup rows are replicated once per salt. The salt is a
    hash, so partitioning is deterministic across task retries.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If a column of ``lookup``
    already holds the row count per key of ``df``, pass its name as ``row_counts`` to skip the scan.
    """
    join = join_on if match_nulls else DataFrame.join
    if is_broadcastable(lookup) or is_broadcastable(df):
        return join(df, lookup, list(keys), how)
    schema = df.schema.toNullable()
    key_hash = F.xxhash64(*(F.col(key).cast(schema[key].dataType) for key in keys))
    key_counts = (
        lookup.select(key_hash, row_counts)
        if row_counts
        else df.groupBy(key_hash).count()
    )
    if not (hot_keys := _hot_key_hashes(key_counts)):
        return join(df, lookup, list(keys), how)

    salt_count_exprs = (
        F.when(key_hash.isin(hashes), count) for count, hashes in hot_keys.items()
    )
    salt_count = F.coalesce(*salt_count_exprs, F.lit(1)).cast("long")
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), salt_count))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def attach_lookup(
    parents: DataFrame, lookup: DataFrame, key: ColumnOrName, foreign_key: str
) -> DataFrame:
    """Left join pre-aggregated child rows onto their parents. Unmatched parents get nulls."""
    return parents.join(lookup, as_column(key) == F.col(foreign_key), "left").drop(
        foreign_key
    )


def attach_totals(
    parents: DataFrame,
    totals: DataFrame,
    key: str,
    foreign_key: str,
    zero_fill_columns: Sequence[str],
) -> DataFrame:
    """Left join totals onto their parents, filling nulls in ``zero_fill_columns`` with 0."""
    return attach_lookup(parents, totals, key, foreign_key).fillna(
        0, list(zero_fill_columns)
    )


def join_children(
    parents: DataFrame,
    children: DataFrame,
    key: str = "globalid",
    foreign_key: str = "parentglobalid",
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Inner join children to their parents, with the parent columns first.

    ``key`` is the primary key of both tables. Overlapping column names get ``suffixes``. Adaptive
    query execution splits the skewed partition of a parent with many children.
    """
    shared_columns = set(parents.columns) & set(children.columns)
    parents, children = (
        df.withColumnsRenamed({name: name + suffix for name in shared_columns})
        for df, suffix in zip((parents, children), suffixes)
    )
    keyed_parents = parents.withColumn(foreign_key, F.col(key + suffixes[0]))
    output_columns = map(quoted, parents.columns + children.columns)
    return children.join(keyed_parents, foreign_key).selectExpr(*output_columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _hot_key_hashes(key_counts: DataFrame) -> dict[int, list[int]]:
    """Return hot key hashes grouped by salt count, which scales with each key's row count."""
    frequent_keys = key_counts.toDF("key_hash", "count").filter(
        F.col("count") > HOT_KEY_MIN_ROWS
    )
    max_salts = _SALTS_PER_PARTITION * int(
        key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hashes_by_salt_count = defaultdict(list)
    for key_hash, count in frequent_keys.orderBy(F.desc("count")).take(HOT_KEY_LIMIT):
        salt_count = 4 ** math.ceil(math.log(count / HOT_KEY_MIN_ROWS, 4))
        hashes_by_salt_count[min(salt_count, max_salts)].append(key_hash)
    return hashes_by_salt_count
