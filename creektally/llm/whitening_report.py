"""Whitening with diagnostic metrics for integer vectors, such as quantized embeddings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creektally.functions import stored_column
from creektally.functions.numbers import fractions
from creektally.llm.columns import long_array
from creektally.llm.whitening import identity_error, is_finite_vector, whiten


def build_component_report(
    df: DataFrame, num_components: int, vector_col: str = "embedding"
) -> DataFrame:
    """Return one row per valid vector and ``component``, numbered from 1 by descending variance.

    Each row has ``vec_id``, the ``whitened`` value, the vector count ``n``, the component's
    ``explained`` variance ratio, and the ``identity_error`` of the whole result. ``deviation`` is
    an exact integer score for ranking outliers: the squared norm of
    (n * vector - sum of all vectors), or null if it overflows a long.

    Vectors are dropped if they are null or empty, contain a null element, or are not of the most
    common length. Duplicate rows and null IDs are retained, and other columns are ignored. Empty or
    zero-variance input has no components and produces no rows.
    """
    input_df = df.select(
        "vec_id", stored_column(vector_col).cast("array<long>").alias("vector")
    )
    vectors_df = _with_deviation(input_df.filter(is_finite_vector(F.col("vector"))))
    projected_df, model = whiten(
        vectors_df, num_components, "vector", carry=["vec_id", "deviation"]
    )
    exploded_components = F.posexplode("whitened").alias("index", "whitened")
    return projected_df.select("vec_id", "deviation", exploded_components).select(
        "vec_id",
        (F.col("index") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        fractions(model.explained)[F.col("index")].alias("explained"),
        F.lit(identity_error(projected_df)).alias("identity_error"),
    )


def _with_deviation(vectors_df: DataFrame) -> DataFrame:
    """Filter to vectors of the most common length, as whitening does, and add ``deviation``."""
    length_counts_df = vectors_df.groupBy(
        F.array_size("vector").alias("length")
    ).count()
    n, length = length_counts_df.agg(F.max(F.struct("count", "length"))).first()[0] or (
        0,
        0,
    )
    valid_df = vectors_df.filter(F.array_size("vector") == length)
    totals_df = valid_df.select(F.posexplode("vector")).groupBy("pos").sum("col")
    sums = long_array([total for _, total in sorted(totals_df.collect())])

    def add_square(acc: Column, diff: Column) -> Column:
        return F.try_add(acc, F.try_multiply(diff, diff))

    diffs = F.zip_with("vector", sums, lambda element, total: n * element - total)
    deviation = F.aggregate(diffs, F.lit(0).cast("long"), add_square)
    return valid_df.withColumn("deviation", deviation)
