"""Grouped aggregations that use partial aggregation before the final merge of each group."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from creektally.execution import materialize_for_join
from creektally.functions import ColumnOrName, quoted
from creektally.functions.numbers import total
from creektally.operators.columns import columns_of_type, drop_null_rows
from creektally.operators.joins import skew_safe_join

# Each chunk covers at most 65,536 distinct values of the ordering column.
_CHUNK_BITS = 16


def sum_by(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] | None = None,
    keep_null_keys: bool = True,
) -> DataFrame:
    """Sum ``measures`` (default: all non-key numeric columns) per key. An all-null sum is 0."""
    if measures is None:
        measures = [
            name for name in columns_of_type(rows, NumericType) if name not in keys
        ]
    if not keep_null_keys:
        rows = drop_null_rows(rows, *keys)
    return rows.groupBy(*keys).agg(*(total(name).alias(name) for name in measures))


def concat_by(
    rows: DataFrame,
    key: str,
    column: str,
    order_by: str,
    separator: str = ", ",
    on_null: Literal["error", "skip"] = "error",
    count_alias: str = "value_count",
) -> DataFrame:
    """Concatenate and count the strings for each key, ordered by an integer column.

    Duplicates are kept and null keys are dropped. Null values raise an error or are skipped,
    depending on ``on_null``. Strings are first sorted and concatenated in bounded chunks of
    ``order_by``, so the final aggregation needs little more memory than the output string.
    """
    if on_null not in ("error", "skip"):
        raise ValueError(f"on_null must be 'error' or 'skip', not {on_null!r}")
    text = F.col(column)
    if on_null == "error":
        text = F.coalesce(
            text, F.raise_error(F.concat(F.lit(f"Null {column} for "), key))
        )

    def concat_ordered(sort_key: str, part: Column) -> Column:
        parts = F.sort_array(F.collect_list(F.struct(sort_key, part.alias("part"))))
        return F.when(F.count(part) > 0, F.array_join(parts["part"], separator)).alias(
            column
        )

    chunks = (
        drop_null_rows(rows, key)
        .groupBy(key, F.shiftright(order_by, _CHUNK_BITS).alias("_block"))
        .agg(concat_ordered(order_by, text), F.count(text).alias(count_alias))
    )
    return chunks.groupBy(key).agg(
        concat_ordered("_block", F.col(column)), total(count_alias).alias(count_alias)
    )


def get_latest_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: ColumnOrName, *aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key, plus any additional aggregates."""
    non_key_columns = ", ".join(
        quoted(name) for name in rows.columns if name not in keys
    )
    row_struct = F.expr(f"struct({non_key_columns})")
    grouped = rows.groupBy(*keys).agg(
        F.max_by(row_struct, order_by).alias("_row"), *aggregates
    )
    return grouped.select(
        *("_row.*" if name == "_row" else name for name in grouped.columns)
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column, spread_by: ColumnOrName
) -> DataFrame:
    """Join group aggregates onto every row. A window would shuffle each group into one task."""
    totals = materialize_for_join(
        rows.groupBy(*keys).agg(*aggregates, F.count("*").alias("_rows"))
    )
    joined = skew_safe_join(
        rows, totals, keys, spread_by=spread_by, match_nulls=True, row_counts="_rows"
    )
    return joined.drop("_rows")
