"""Connected components of a graph represented as an edge list."""

import math
from collections.abc import Callable, Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creektally.execution import materialize, release
from creektally.operators.joins import skew_safe_join

# Each task processes edges in chunks of this many Arrow batches to bound memory usage.
BATCHES_PER_PIECE = 100
# Small chunks merge few nodes, so avoid partitioning the edges more finely than this.
MIN_LINKS_PER_TASK = 100_000


def with_components(nodes: DataFrame, node: str, links: DataFrame) -> DataFrame:
    """Add a ``component`` label, shared by nodes if and only if a path in ``links`` connects them.

    ``links`` has two columns of the same type as ``node`` and is read twice. The graph is
    contracted until no edges remain: tasks run union-find on bounded chunks, each node maps to its
    lowest-ranked root across chunks, and the edges between those roots form the next, smaller
    graph. Ranks are hashes reseeded on each pass, so the number of passes is logarithmic even for
    long chains (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges = links.toDF("node", "other")
    levels, size = [], edges.count()
    for seed in count():
        level = materialize(_contract_edges(edges, size, seed))
        levels.append(level)
        labels = level.select("node", "parent")
        size = level.filter("pieces > 1").agg(F.sum("pieces")).first()[0]
        if not size:
            break
        root_edges = level.select(
            F.explode("roots").alias("node"), F.col("parent").alias("other")
        )
        labelled_edges = skew_safe_join(
            root_edges.distinct(), labels, ["node"], spread_by="other"
        )
        edges = labelled_edges.select(F.col("parent").alias("node"), "other")

    if len(levels) > 1:
        for level in reversed(levels[:-1]):
            labels = _apply_labels(
                level.select("node", "parent"), "parent", labels, spread_by="node"
            )
        labels = materialize(labels)
        release(*levels)
    return _apply_labels(
        nodes.withColumn("component", F.col(node)), "component", labels, spread_by=node
    )


def _contract_edges(edges: DataFrame, size: int, seed: int) -> DataFrame:
    """Return each connected node's per-chunk ``roots``, with the lowest-ranked as ``parent``."""

    def hash_rank(column: str):
        return F.xxhash64(F.lit(seed), column)

    node_type = edges.schema["node"].dataType.simpleString()
    # Sorting co-locates adjacent edges and keeps chunks deterministic across task retries.
    chunk_roots = (
        edges.filter("node != other")
        .distinct()
        .orderBy("node", "other")
        .coalesce(max(1, math.ceil(size / MIN_LINKS_PER_TASK)))
        .withColumns({"node_rank": hash_rank("node"), "other_rank": hash_rank("other")})
        .mapInArrow(
            _make_root_finder(BATCHES_PER_PIECE), f"node {node_type}, root {node_type}"
        )
    )
    # The collected set is bounded: even a high-degree node has only one root per chunk.
    node_roots = chunk_roots.groupBy("node").agg(
        F.min_by("root", hash_rank("root")).alias("parent"),
        F.collect_set("root").alias("roots"),
    )
    return node_roots.withColumn("pieces", F.size("roots"))


def _make_root_finder(batches_per_chunk: int) -> Callable:
    """Build a self-contained union-find UDF, so executors do not need this package installed."""

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, batches_per_chunk):
            edges = pa.Table.from_batches(chunk)
            endpoints = pa.concat_arrays(edges["node"].chunks + edges["other"].chunks)
            rank_order = np.argsort(
                np.concatenate([edges["node_rank"], edges["other_rank"]])
            )
            # Dictionary encoding assigns indices by first appearance, which is now rank order.
            encoded = endpoints.take(rank_order).dictionary_encode()
            nodes = encoded.dictionary
            node_indices = np.empty_like(rank_order)
            node_indices[rank_order] = encoded.indices

            left, right = np.split(node_indices, 2)
            root = np.arange(len(nodes))
            while (roots_differ := root[left] != root[right]).any():
                left = root[left[roots_differ]]
                right = root[right[roots_differ]]
                np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
                while (root[root] != root).any():
                    root = root[root]
            yield pa.record_batch({"node": nodes, "root": nodes.take(root)})

    return find_roots


def _apply_labels(
    df: DataFrame, column: str, labels: DataFrame, spread_by: str
) -> DataFrame:
    """Replace values in ``column`` with their labels, leaving unmatched values unchanged."""
    labelled = skew_safe_join(
        df, labels.toDF(column, "_label"), [column], "left", spread_by=spread_by
    )
    return labelled.withColumn(column, F.coalesce("_label", column)).select(*df.columns)
