"""Exact medians of groups that may be too large for one task."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creektally.execution import materialize_for_join
from creektally.functions import ColumnOrName
from creektally.operators.joins import skew_safe_join

# The sketch's relative rank error is at most 1 / accuracy. The bounds allow five times that error.
_SKETCH_ACCURACY = 10_000
_MEDIAN_QUANTILE_BOUNDS = [0.5 - 5 / _SKETCH_ACCURACY, 0.5 + 5 / _SKETCH_ACCURACY]


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], column: str, spread_by: ColumnOrName
) -> DataFrame:
    """Compute the exact ``median`` of a column of finite numbers for each non-null key.

    Spark's built-in ``median`` buffers all of a group's values in one task's memory. Instead, a
    quantile sketch first bounds the median. A second pass counts the values outside the bounds
    and sorts only those within them, about 0.1% of a large group.
    """
    value = F.col(column)
    bounds = df.groupBy(*keys).agg(
        F.percentile_approx(value, _MEDIAN_QUANTILE_BOUNDS, _SKETCH_ACCURACY).alias(
            "_band"
        ),
        F.count("*").alias("_rows"),
    )
    clamped = (
        F.when(value < F.col("_band")[0], -math.inf)
        .when(value > F.col("_band")[1], math.inf)
        .otherwise(value)
    )
    with_bounds = skew_safe_join(
        df, materialize_for_join(bounds), keys, spread_by=spread_by, row_counts="_rows"
    )
    value_counts = with_bounds.groupBy(*keys, clamped.alias(column)).count()

    group_window = Window.partitionBy(*keys)
    rank_balance = 2 * F.sum("count").over(group_window.orderBy(value)) - F.sum(
        "count"
    ).over(group_window)
    lower_median = F.min(F.when(F.col("_surplus") >= 0, value))
    upper_median = F.min(F.when(F.col("_surplus") > 0, value))
    ranked = value_counts.withColumn("_surplus", rank_balance)
    within_bounds = (lower_median > -math.inf) & (upper_median < math.inf)
    median = F.when(within_bounds, (lower_median + upper_median) / 2).otherwise(
        F.raise_error("Median outside its band")
    )
    return ranked.groupBy(*keys).agg(median.alias("median"))
