"""Sorting, row numbering and running totals without shuffling a whole group into one task."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creektally.execution import materialize

# monotonically_increasing_id stores the partition ID above this many low-order bits.
_ROW_BITS = 33


def sort_report(
    df: DataFrame, keys: Sequence[str], tiebreak: Sequence[str] = ()
) -> DataFrame:
    """Sort ascending, nulls last. ``tiebreak`` also lets a hot key span multiple partitions."""
    return df.orderBy(*(F.asc_nulls_last(name) for name in (*keys, *tiebreak)))


def with_row_number(
    df: DataFrame, order_by: Sequence[str], name: str = "row_no"
) -> DataFrame:
    """Add a global 1-based row number, ascending by ``order_by`` with nulls last.

    Rows are numbered within each sorted partition, then offset by the preceding partitions' sizes.
    The sorted data is materialized because recomputing it could change the partition boundaries.
    """
    indexed = materialize(
        sort_report(df, order_by).withColumn("_place", F.monotonically_increasing_id())
    ).withColumn("_part", F.shiftright("_place", _ROW_BITS))

    # Safe to collect: one small row per sorted partition.
    partition_sizes = dict(indexed.groupBy("_part").count().collect())
    offsets, first_row_number = [], 1
    for partition_id in range(max(partition_sizes, default=0) + 1):
        offsets.append(first_row_number - (partition_id << _ROW_BITS))
        first_row_number += partition_sizes.get(partition_id, 0)
    offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[
        F.col("_part").cast("int")
    ]
    return indexed.select((F.col("_place") + offset).alias(name), *df.columns)


def with_block_ids(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range partition by ``order_by`` and add the non-decreasing partition ID as ``block``.

    The result is materialized because recomputing it could change the partition boundaries.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("block", F.spark_partition_id())
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column | None = None,
) -> DataFrame:
    """Add ``group_total`` and ``running_total`` of a non-null ``value`` (default: 1 per row).

    Cumulative sums are computed within each block of a group, then offset by the subtotals of the
    preceding blocks, so groups can be arbitrarily large.
    """
    value = F.lit(1) if value is None else value
    # Struct fields are compared null-safely, so the window and the join can share one shuffle.
    block_keys = ["block", "_group"]
    df = with_block_ids(df, [*keys, *order_by]).withColumn("_group", F.struct(*keys))

    group_window = Window.partitionBy("_group")
    subtotals = df.groupBy(*block_keys).agg(F.sum(value).alias("_subtotal"))
    block_offsets = subtotals.select(
        *block_keys,
        (
            F.sum("_subtotal").over(group_window.orderBy("block")) - F.col("_subtotal")
        ).alias("_start"),
        F.sum("_subtotal").over(group_window).alias("group_total"),
    )
    cumulative_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.col("_start") + F.sum(value).over(cumulative_window)
    return (
        df.join(block_offsets, block_keys)
        .withColumn("running_total", running_total)
        .drop("_start", *block_keys)
    )
