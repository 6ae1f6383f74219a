"""Splitting oversized buckets of texts that share a template or long passage, without losing matches.

Shingles that occur in exactly the same nodes form one *feature* (the ``trait`` column), such as a
form field's value. With features sorted rarest first, two nodes are bucketed by their first shared
feature. All earlier features are unshared, and the similarity threshold limits how much can be, so
a node is assigned only to the buckets of its rarest features. These are the prefix and positional
filters of Xiao et al., "Efficient similarity joins for near duplicate detection", 2008.

A bucket that is still oversized is split by the second shared feature, and so on, as long as each
split at least halves the comparison cost. Hash collisions can only add candidates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from creektally.execution import materialize, materialize_with_cleanup
from creektally.llm.buckets import (
    join_buckets,
    is_oversized_bucket,
    find_mixed_buckets,
    tiles_per_member,
)
from creektally.llm.minhash import MinHash
from creektally.llm.tasks import each
from creektally.operators.joins import skew_safe_join, union_by_name

NODE_COLUMNS = ("node", "n_shingles", "weight", "component")


def rebucket_by_rare_features(
    nodes: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Assign nodes to new buckets so that every similar, not yet connected pair shares a bucket."""
    features = materialize_with_cleanup(
        _extract_shared_features, texts.join(nodes, "node", "left_semi"), minhash
    )
    root_bucket = nodes.selectExpr(
        "*", "0L AS bucket", "0L AS fewest", "0L AS shared", "n_shingles + 1 AS place"
    )
    members = _divided(_expand_by_next_feature(root_bucket, features, minhash), minhash)
    finalized = []
    while not (
        oversized := members.filter(is_oversized_bucket() & (F.col("place") > 0))
    ).isEmpty():
        candidates = _expand_by_next_feature(oversized, features, minhash)
        half_cost = F.sum(tiles_per_member()) / 2
        budgets = oversized.groupBy(F.col("bucket").alias("parent")).agg(
            half_cost.alias("allowance")
        )
        eligible_parents = _filter_within_budget(budgets, candidates, F.lit(1))
        child_members = _divided(_join_parents(candidates, eligible_parents), minhash)
        split_parents = _filter_within_budget(
            eligible_parents, child_members, tiles_per_member()
        )
        parent_members = members.withColumn("parent", F.col("bucket"))
        finalized.append(_join_parents(parent_members, split_parents, "left_anti"))
        members = materialize(_join_parents(child_members, split_parents))
    return union_by_name([*finalized, members]).select(
        "bucket", *NODE_COLUMNS, "crowded"
    )


def _extract_shared_features(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each node's shared features with their ``size`` and its suffix sum, ``remaining``.

    Each node's list ends with an empty sentinel feature, which groups nodes that share no others.
    """

    def hash_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = map(minhash.shingles, each(batch["text"]))
            hashes = [
                np.fromiter(map(xxh3_64_intdigest, shingles), np.uint64)
                for shingles in shingle_sets
            ]
            signed = pa.array(
                [unsigned.view(np.int64) for unsigned in hashes], pa.list_(pa.int64())
            )
            yield pa.record_batch({"node": batch["node"], "shingles": signed})

    schema = "node long, shingles array<long>"
    shingle_lists = materialize(
        texts.select("node", "text").mapInArrow(hash_shingles, schema)
    )
    node_shingles = shingle_lists.select("node", F.explode("shingles").alias("shingle"))
    shared_shingles = materialize(
        node_shingles.groupBy("shingle")
        .agg(
            F.count("*").alias("holders"), F.bit_xor(F.xxhash64("node")).alias("trait")
        )
        .filter("holders > 1")
    )
    features = (
        skew_safe_join(
            node_shingles,
            shared_shingles,
            ["shingle"],
            spread_by="node",
            row_counts="holders",
        )
        .groupBy("node", "holders", "trait")
        .agg(F.count("*").alias("size"))
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "trait")
    sentinels = shingle_lists.selectExpr(
        "node", "0L AS holders", "0L AS size", "0L AS remaining"
    )
    return union_by_name(
        [
            features.withColumn("remaining", F.sum("size").over(frequency_window)),
            sentinels,
        ]
    )


def _expand_by_next_feature(
    members: DataFrame, features: DataFrame, minhash: MinHash
) -> DataFrame:
    """Expand each member to one row per later feature that could be the next shared with a match.

    ``shared`` counts the shingles in the bucket's features, and ``reach`` is the maximum overlap.
    """
    later_features = members.join(features, "node").filter("remaining < place")
    candidates = later_features.select(
        F.col("bucket").alias("parent"),
        F.xxhash64("bucket", "holders", "trait").alias("bucket"),
        *NODE_COLUMNS,
        "fewest",
        F.expr("shared + size").alias("shared"),
        F.expr("shared + remaining").alias("reach"),
        F.col("remaining").alias("place"),
    )
    return candidates.filter(_can_match(minhash)).drop("fewest")


def _divided(offers: DataFrame, minhash: MinHash) -> DataFrame:
    """Keep candidates that can match their new bucket's smallest node, in mixed buckets only."""
    bucket_stats = offers.groupBy("bucket").agg(
        F.count("*").alias("bucket_nodes"), F.min("n_shingles").alias("fewest")
    )
    candidates = join_buckets(
        offers, materialize(bucket_stats.filter("bucket_nodes > 1"))
    ).drop("bucket_nodes")
    members = materialize(
        candidates.filter(_can_match(minhash)).withColumn("crowded", F.lit(False))
    )
    return materialize(join_buckets(members, find_mixed_buckets(members)))


def _can_match(minhash: MinHash) -> Column:
    """Check the Jaccard upper bound, given by the smallest match that shares ``reach`` shingles."""
    return (
        F.expr("reach / (n_shingles + greatest(fewest, reach) - reach)")
        >= minhash.threshold
    )


def _filter_within_budget(
    parents: DataFrame, children: DataFrame, cost: Column
) -> DataFrame:
    costs = children.groupBy("parent").agg(F.sum(cost).alias("cost"))
    within_budget = parents.join(costs, "parent", "left").filter(
        "coalesce(cost, 0) <= allowance"
    )
    return materialize(within_budget.drop("cost"))


def _join_parents(
    df: DataFrame, parents: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return skew_safe_join(df, parents, ["parent"], how, spread_by="node")
