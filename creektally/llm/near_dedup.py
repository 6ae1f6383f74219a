"""Group near duplicates using MinHash LSH, Bayesian pruning and exact verification.

Identical texts are first collapsed into one *node*. Nodes that match in a band share a *bucket*.
Candidate pairs are never materialized as a table: each bucket is split into *blocks* of bounded
size, and a task processes a *tile* of one or two blocks and returns only the links that merge
separate components. This happens in two passes.

1. Each node is compared with one block of its heaviest bucket and that bucket's most central node.
   This takes linear time and connects a group of near duplicates of any size.
2. Buckets that still contain multiple components are compared exhaustively, skipping pairs within
   a component, so every candidate pair is either evaluated or already connected. A node may now
   belong to many tiles, so tiles are filtered on signatures first, and texts are joined only for
   nodes that pass.

Dissimilar texts that share a template or a long passage can create oversized buckets, which would
make the second pass quadratic. They are rebucketed by their rarest shingles: see ``crowds``.
"""

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creektally.execution import materialize, materialize_with_cleanup, release
from creektally.llm.buckets import (
    BLOCK_SHINGLES,
    count_blocks,
    join_buckets,
    in_largest_part,
    is_oversized_bucket,
    find_mixed_buckets,
)
from creektally.llm.columns import (
    document_key,
    unique_column_name,
    utf8,
    with_struct_fields,
)
from creektally.llm.crowds import NODE_COLUMNS, rebucket_by_rare_features
from creektally.llm.key_filter import filter_possible_matches, split_by_bloom_filter
from creektally.llm.minhash import VALUE_TYPE, MinHash
from creektally.llm.tasks import make_arrow_udf, each
from creektally.operators.components import with_components
from creektally.operators.joins import skew_safe_join, union_by_name

# Approximate maximum number of nodes per block, regardless of how short their texts are.
BLOCK_NODES = 256
# Above this many candidate pairs per node, a tile computes all set intersections in bulk.
PAIRS_PER_NODE = 16

_TILE_KEYS = ("bucket", "low_block", "high_block")
_TILE_ASSIGNMENT_COLUMNS = (
    *_TILE_KEYS,
    "block",
    "band",
    "component",
    "node",
    "signature",
)


def group_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component formed by verified links, and
    ``kept`` flags the rows with that id. Null texts and texts without words are never linked. Each
    row is compared on its own text, even if its id is duplicated. Null ids sort last.
    """
    component_id = F.col("first.doc_id")
    return _assign_duplicate_groups(documents, minhash).select(
        "document.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("document.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group of near or exact duplicates."""
    key_col = unique_column_name(documents, "_document")
    keep_col = unique_column_name(documents, "_stays")
    duplicate_keys = materialize(
        _assign_duplicate_groups(documents, minhash)
        .groupBy("document", "first")
        .count()
        .filter("count > 1 OR document != first")
        .select(
            F.col("document").alias(key_col), F.expr("document = first").alias(keep_col)
        )
    )
    possible_duplicates, unique_rows = split_by_bloom_filter(
        documents.withColumn(key_col, document_key()), duplicate_keys, key_col
    )
    retained = possible_duplicates.join(duplicate_keys, key_col, "left").filter(
        F.coalesce(keep_col, F.lit(True))
    )
    return unique_rows.unionByName(
        retained.dropDuplicates([key_col]).drop(keep_col)
    ).drop(key_col)


def _assign_duplicate_groups(documents: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each row's ``document`` key, ``n_shingles`` and the ``first`` key of its group."""
    sketches = materialize(_compute_sketches(documents, minhash))
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .dropDuplicates(["digest"])
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = _get_bucket_members(nodes, minhash)
    candidates = _with_texts(
        nodes.join(members.select("node").distinct(), "node"), documents
    )
    initial_links = _find_verified_links(
        _assign_tiles_with_centres(members), candidates, minhash
    )
    cross_links = _find_cross_component_links(
        with_components(members, "node", initial_links), candidates, minhash
    )

    digest_components = with_components(
        nodes.select("digest", "node"), "node", initial_links.union(cross_links)
    )
    labelled = skew_safe_join(
        sketches.drop("signature"),
        digest_components,
        ["digest"],
        "left",
        spread_by="document",
    )
    document_components = materialize(
        labelled.select("document", "n_shingles", "component")
    )
    release(sketches, nodes, members, candidates, initial_links, cross_links)
    representatives = document_components.groupBy("component").agg(
        F.min("document").alias("first")
    )
    grouped = skew_safe_join(
        document_components,
        representatives,
        ["component"],
        "left",
        spread_by="document",
    )
    return grouped.withColumn("first", F.coalesce("first", "document"))


def _compute_sketches(documents: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch(texts: pa.Array) -> pa.Array:
        shingle_sets = map(minhash.shingles, each(texts))
        sketches = [
            (len(shingles), minhash.signature(shingles)) for shingles in shingle_sets
        ]
        return pa.array(
            sketches, pa.struct({"n_shingles": pa.int64(), "signature": pa.binary()})
        )

    sketch_udf = make_arrow_udf(
        documents.sparkSession, sketch, "n_shingles long, signature binary"
    )
    digest = F.unhex(F.sha2("text", 256))
    keyed = documents.select(
        document_key().alias("document"), digest.alias("digest"), "text"
    )
    return with_struct_fields(keyed, sketch_udf(utf8("text"))).drop("text")


def _get_bucket_members(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the members of each multi-node bucket, with its node count and total weight."""
    band_bytes = minhash.band_rows * VALUE_TYPE.itemsize
    band = F.col("band")
    banded = nodes.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(minhash.bands - 1)))
    )
    entries = banded.select(
        F.xxhash64(
            band, F.substring("signature", band * band_bytes + 1, band_bytes)
        ).alias("bucket"),
        "band",
        "node",
        "n_shingles",
        F.greatest("n_shingles", F.lit(BLOCK_SHINGLES // BLOCK_NODES)).alias("weight"),
    )
    shared_buckets = materialize(
        entries.groupBy("bucket")
        .agg(F.count("*").alias("bucket_nodes"), F.sum("weight").alias("bucket_weight"))
        .filter("bucket_nodes > 1")
    )
    members = materialize(
        join_buckets(
            filter_possible_matches(entries, shared_buckets, "bucket"), shared_buckets
        )
    )
    release(shared_buckets)
    return members


def _with_texts(nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """Join nodes to their texts. Other documents are scanned but not shuffled."""
    texts = documents.select(document_key().alias("document"), "text")
    candidate_texts = filter_possible_matches(texts, nodes, "document").dropDuplicates(
        ["document"]
    )
    joined = nodes.join(candidate_texts, "document")
    return materialize(joined.select("node", "signature", utf8("text").alias("text")))


def _assign_tiles_with_centres(members: DataFrame) -> DataFrame:
    """Assign each node to one tile of its heaviest bucket, and add the bucket centre to each tile.

    The centre is the member whose buckets have the highest total node count.
    """
    node_window = Window.partitionBy("node")
    bucket_sort_key = F.struct("bucket_weight", "bucket")
    ranked = members.select(
        "bucket",
        _block(count_blocks(F.col("bucket_weight"))).alias("block"),
        "node",
        F.sum("bucket_nodes").over(node_window).alias("company"),
        (F.max(bucket_sort_key).over(node_window) == bucket_sort_key).alias("seated"),
    )
    centre = F.max("best").over(Window.partitionBy("bucket"))["node"]
    centre_assignments = (
        ranked.groupBy("bucket", "block")
        .agg(
            F.max(F.struct("company", "node")).alias("best"),
            F.max("seated").alias("seated"),
        )
        .withColumn("node", centre)
    )
    any_band = F.lit(None).cast("int")
    tile_columns = {
        "low_block": F.col("block"),
        "high_block": F.col("block"),
        "band": any_band,
    }
    return (
        union_by_name([ranked, centre_assignments])
        .filter("seated")
        .withColumns(tile_columns | {"component": F.col("node")})
    )


def _find_cross_component_links(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Find verified links in buckets whose members still span more than one ``component``."""

    def filter_by_signature(tile: pa.Table) -> pa.Table:
        return tile.take(np.unique(_find_candidate_pairs(tile, minhash)))

    members = members.select(
        "bucket", "band", *NODE_COLUMNS, F.lit(False).alias("crowded")
    )
    mixed_buckets = find_mixed_buckets(members)
    if not (oversized_buckets := mixed_buckets.filter(is_oversized_bucket())).isEmpty():
        members = materialize_with_cleanup(
            _split_oversized_buckets, members, oversized_buckets, candidates, minhash
        )
        release(mixed_buckets)
        mixed_buckets = find_mixed_buckets(members)

    assignments = _seats_across_groups(join_buckets(members, mixed_buckets))
    with_signatures = assignments.join(candidates, "node").select(
        *_TILE_ASSIGNMENT_COLUMNS
    )
    filtered = with_signatures.groupBy(*_TILE_KEYS).applyInArrow(
        filter_by_signature, with_signatures.schema
    )
    links = _find_verified_links(filtered.drop("signature"), candidates, minhash)
    release(members, mixed_buckets)
    return links


def _split_oversized_buckets(
    members: DataFrame, crowds: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Rebucket the nodes of the oversized buckets in ``crowds`` by their rare features.

    These nodes are flagged ``crowded`` so they need not be compared with each other in LSH buckets.
    """
    nodes_to_rebucket = materialize(
        join_buckets(members, crowds).select(*NODE_COLUMNS).distinct()
    )
    flags = nodes_to_rebucket.select("node", F.lit(True).alias("crowded"))
    flagged_members = (
        members.drop("crowded").join(flags, "node", "left").fillna(False, ["crowded"])
    )
    return union_by_name(
        [
            flagged_members,
            rebucket_by_rare_features(nodes_to_rebucket, candidates, minhash),
        ]
    )


def _seats_across_groups(members: DataFrame) -> DataFrame:
    """Assign nodes to a tile per block pair, skipping pairs within the bucket's largest part."""
    bucket_weight = F.col("bucket_weight")
    pure_weight = F.when(
        bucket_weight > BLOCK_SHINGLES, F.col("largest.weight")
    ).otherwise(0)
    n_mixed_blocks = count_blocks(bucket_weight - pure_weight)
    n_pure_blocks = count_blocks(pure_weight)
    in_pure_block = (pure_weight > 0) & in_largest_part()
    block_id = F.when(in_pure_block, n_mixed_blocks + _block(n_pure_blocks)).otherwise(
        _block(n_mixed_blocks)
    )
    n_partner_blocks = n_mixed_blocks + F.when(in_pure_block, 0).otherwise(
        n_pure_blocks
    )
    tile_columns = {
        "low_block": F.least("block", "partner"),
        "high_block": F.greatest("block", "partner"),
    }
    return (
        members.withColumn("block", block_id)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partner_blocks - 1)))
        .withColumns(tile_columns)
    )


def _block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks)


def _find_verified_links(
    assignments: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return links, verified on the full texts, that connect the near duplicates in each tile."""

    def verify(tile: pa.Table) -> pa.Table:
        return _find_spanning_links(tile, minhash)

    tiles = (
        assignments.join(candidates, "node")
        .select(*_TILE_ASSIGNMENT_COLUMNS, "text")
        .groupBy(*_TILE_KEYS)
    )
    return materialize(tiles.applyInArrow(verify, "node long, other long"))


def _find_candidate_pairs(tile: pa.Table, minhash: MinHash) -> np.ndarray:
    """Return the row index pairs assigned to this tile that pass signature pruning.

    A pair that matches in multiple bands is assigned to the first of them.
    """
    tile_metadata = (
        tile.select(["low_block", "high_block", "band"]).slice(0, 1).to_pylist()[0]
    )
    component = tile["component"].to_numpy()
    block = tile["block"].to_numpy()
    needs_comparison = component[:, None] != component
    if tile_metadata["low_block"] != tile_metadata["high_block"]:
        needs_comparison &= block[:, None] != block
    values = np.frombuffer(b"".join(tile["signature"].to_pylist()), VALUE_TYPE)
    signatures = values.reshape(len(tile), -1)
    pairs = minhash.survivors(signatures, np.argwhere(np.triu(needs_comparison)))
    band = minhash.first_shared_band(signatures, pairs)
    return pairs[
        band >= 0 if tile_metadata["band"] is None else band == tile_metadata["band"]
    ]


def _find_spanning_links(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Link similar pairs by comparing full shingle sets, skipping pairs already connected."""
    get_shingles = cache(lambda row: minhash.shingles(tile["text"][row].as_py()))
    component = tile["component"].to_numpy().copy()
    links = []
    pairs = _find_candidate_pairs(tile, minhash)
    if len(pairs) > PAIRS_PER_NODE * len(tile):
        pairs = minhash.alike_pairs(list(map(get_shingles, range(len(tile)))), pairs)
    for left, right in pairs.tolist():
        if component[left] != component[right] and minhash.alike(
            get_shingles(left), get_shingles(right)
        ):
            component[component == component[right]] = component[left]
            links.append((left, right))
    node, other = tile["node"].to_numpy()[np.array(links, np.int64).reshape(-1, 2).T]
    return pa.table({"node": node, "other": other})
