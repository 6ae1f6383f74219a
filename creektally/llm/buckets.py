"""Buckets of near-duplicate candidates, and cost estimates for comparing their members.

A *member* row has a ``bucket``, a ``node``, its ``n_shingles``, its ``weight`` within a block, and
its current connected ``component``. Nodes flagged ``crowded`` are compared with one another in a
separate step.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creektally.execution import materialize
from creektally.functions.numbers import total
from creektally.operators.joins import skew_safe_join

# Approximate number of shingles per block.
BLOCK_SHINGLES = 2**18
# Above this many blocks, counting a bucket's shingles is cheaper than comparing blocks pairwise.
CROWD_BLOCKS = 4

_OVERSIZED_MARKER = -1


def join_buckets(entries: DataFrame, buckets: DataFrame) -> DataFrame:
    """Inner join entries to their bucket's metadata, handling skewed buckets."""
    return skew_safe_join(
        entries, buckets, ["bucket"], spread_by="node", row_counts="bucket_nodes"
    )


def find_mixed_buckets(members: DataFrame) -> DataFrame:
    """Return buckets with unresolved pairs, each with its ``largest`` subgroup that has none."""
    component_stats = members.groupBy("bucket", "component").agg(
        F.count("*").alias("nodes"),
        F.sum("weight").alias("weight"),
        total(F.when(F.col("crowded"), F.col("weight"))).alias("in_crowd"),
    )
    oversized_part = F.struct(
        F.sum("in_crowd").alias("weight"), F.lit(_OVERSIZED_MARKER).alias("component")
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.sum("nodes").alias("bucket_nodes"),
        F.sum("weight").alias("bucket_weight"),
        F.greatest(F.max(F.struct("weight", "component")), oversized_part).alias(
            "largest"
        ),
    )
    return materialize(buckets.filter("largest.weight < bucket_weight"))


def in_largest_part() -> Column:
    """Return whether a member of a mixed bucket belongs to its ``largest`` subgroup."""
    largest = F.col("largest.component")
    return F.when(largest == _OVERSIZED_MARKER, F.col("crowded")).otherwise(
        F.col("component") == largest
    )


def count_blocks(weight: Column) -> Column:
    """Return the number of blocks needed for nodes with the given total weight."""
    return F.ceil(weight / BLOCK_SHINGLES)


def tiles_per_member() -> Column:
    """Estimate the tiles (block pairs) per mixed-bucket member, within 2x on average."""
    return count_blocks(F.expr("bucket_weight - largest.weight"))


def is_oversized_bucket() -> Column:
    """Return whether a mixed bucket is too large to compare all its blocks pairwise."""
    return tiles_per_member() > CROWD_BLOCKS
