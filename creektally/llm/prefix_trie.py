"""Build a prefix trie of conversations by hashing blocks of turns.

Each text is read once to compute its digest and size. Conversations are then split into *blocks*
with a fixed number of turns, and grouped by a hash of the full prefix up to the end of the block.
A block that shares its first turn with no sibling is a linear chain of nodes with the same member
conversations. Only *forked* blocks, which share a prefix with a sibling and then diverge, are
regrouped turn by turn.

There is no per-level iteration. A node's *owner* is its member with the minimum ``conv_id``. Its
subtree consists of the nodes owned by its members, excluding its ancestors with the same owner.
Subtree sums therefore reduce to sums over members and use the same two-stage aggregation.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creektally.execution import materialize, materialize_all, release
from creektally.functions.numbers import total
from creektally.llm.columns import utf8
from creektally.llm.key_filter import mark_possible_matches
from creektally.llm.tasks import prepare_workers
from creektally.operators.joins import skew_safe_join, union_by_name

# A task processes at most 2**SEGMENT_BITS consecutive turn numbers or ids of a group at a time.
SEGMENT_BITS = 12

# A node id is 128 bits: the XOR of the (depth, digest) hashes of all turns on its path.
_HASH_HALVES = ("high", "low")
_ROWS_PER_BATCH = 4096


class PrefixTrie(NamedTuple):
    """All distinct prefixes of a set of conversations.

    Attributes:
        nodes: One row per ``node``, with its ``parent``, ``depth``, the ``size`` of its last text,
            the minimum ``conv_id`` of the node and of its parent, ``n_convs`` and ``n_children``.
            ``n_leaves`` and ``saved_tokens`` cover its subtree, including the node itself. The
            latter is the text bytes saved by processing each node once instead of once per member.
        ends: One row per ``conv_id``, with the terminal ``node`` of that conversation.
    """

    nodes: DataFrame
    ends: DataFrame


def digest_turns(turns: DataFrame) -> DataFrame:
    """Map ``conv_id, turn, role, text`` to ``conv_id``, 1-based ``depth``, ``digest`` and ``size``.

    Null roles and texts are treated as empty. Null turn numbers sort first, ties are broken by role
    and text, and duplicate rows count as separate turns. Rows with a null ``conv_id`` are dropped.
    Other columns are ignored. Text is shuffled only for tied turns.
    """
    keyed = turns.filter(F.isnotnull("conv_id")).select(
        F.struct("conv_id", "turn").alias("slot"),
        F.struct(utf8("role").alias("role"), utf8("text").alias("text")).alias(
            "content"
        ),
    )
    duplicate_keys = keyed.groupBy("slot").count().filter("count > 1")
    hash_input = F.concat(F.unhex(F.sha2("content.role", 256)), "content.text")
    digested = mark_possible_matches(keyed, duplicate_keys, "slot", "tied").select(
        "slot.*",
        F.when(F.col("tied"), F.col("content")).alias("tiebreak"),
        F.substring(F.unhex(F.sha2(hash_input, 256)), 1, 16).alias("digest"),
        F.length("content.text").cast("long").alias("size"),
        F.lit(1).cast("long").alias("depth"),
    )
    numbered = _with_running_aggregates(
        digested, ["turn", "tiebreak"], F.sum, ["depth"]
    )
    return numbered.select("conv_id", "depth", "digest", "size")


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, turns_per_block: int = 4
) -> PrefixTrie:
    """Build the trie from ``digest_turns`` output. The root has depth 0, no text and no parent.

    ``conversations`` may include a ``conv_id`` with no turns, which terminates at the root. With no
    conversations, the trie is empty. ``turns_per_block`` affects performance but not the result.
    """
    if turns_per_block < 1:
        raise ValueError("A block needs at least one turn")
    conv_ids = turns.filter("depth = 1").select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.select("conv_id").dropna()).distinct()
    turns_with_root = union_by_name(
        [turns, conv_ids.selectExpr("conv_id", "0L AS depth", "0L AS size")]
    )
    paths = materialize(_build_paths(turns_with_root, turns_per_block))

    member_measures = {"conv_id": F.min, "n_convs": F.sum}
    blocks, terminal_nodes = materialize_all(
        _aggregate_measures(
            paths.withColumn("n_convs", F.lit(1)), ["node", "turns"], member_measures
        ),
        paths.groupBy("conv_id").agg(F.max_by("node", "block").alias("node")),
    )
    marked_blocks = materialize(_mark_forked_blocks(blocks))
    nodes = materialize(_expand_blocks_to_nodes(marked_blocks, member_measures))
    child_counts = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    shared_nodes = nodes.filter("n_convs > 1").withColumn(
        "saving", F.expr("(n_convs - 1) * size")
    )
    leaves = _aggregate_measures(terminal_nodes, ["node"], {"conv_id": F.min}).join(
        child_counts, "node", "left_anti"
    )
    subtree_sums = materialize(
        _compute_subtree_sums(paths, marked_blocks, shared_nodes, leaves)
    )
    release(paths, blocks, marked_blocks)

    # A single-member node has one leaf and no savings, and its child inherits its owner.
    parent_owners = subtree_sums.select(
        F.col("node").alias("parent"), F.col("conv_id").alias("above")
    )
    enriched_nodes = (
        skew_safe_join(nodes, parent_owners, ["parent"], "left", spread_by="node")
        .join(child_counts, "node", "left")
        .join(subtree_sums.drop("conv_id"), "node", "left")
        .fillna({"n_children": 0, "n_leaves": 1, "saved_tokens": 0})
        .withColumn(
            "parent_conv_id", F.when(F.col("depth") > 0, F.coalesce("above", "conv_id"))
        )
    )
    return PrefixTrie(enriched_nodes.drop("above"), terminal_nodes)


def describe_nodes(trie: PrefixTrie) -> DataFrame:
    """Return nodes keyed by owner and depth, with an ``ends_sha256`` checksum for comparing runs.

    The checksum is the SHA-256 of the ascending, comma-separated conversation ids ending at a node.
    """
    empty_digest = hashlib.sha256().hexdigest()
    return trie.nodes.join(_hash_ending_ids(trie.ends), "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(empty_digest)).alias("ends_sha256"),
    )


def _build_paths(turns: DataFrame, turns_per_block: int) -> DataFrame:
    """Return one row per conversation and ``block``, with its ``turns`` and last ``node``."""
    hashed = turns.withColumns(
        {h: F.xxhash64(F.lit(h), "depth", "digest") for h in _HASH_HALVES}
    )
    blocks = hashed.groupBy(
        "conv_id", F.ceil(F.col("depth") / turns_per_block).alias("block")
    ).agg(
        F.sort_array(F.collect_list(F.struct("depth", "size", *_HASH_HALVES))).alias(
            "turns"
        ),
        *(F.bit_xor(half).alias(half) for half in _HASH_HALVES),
    )
    prefix_hashes = _with_running_aggregates(blocks, ["block"], F.bit_xor, _HASH_HALVES)
    return prefix_hashes.select(
        "conv_id", "block", F.struct(*_HASH_HALVES).alias("node"), "turns"
    )


def _mark_forked_blocks(blocks: DataFrame) -> DataFrame:
    """Flag a block as ``forked`` if it shares its first node with another block."""
    keyed = blocks.withColumn("stem", _node_after(F.lit(1)))
    forks = (
        keyed.groupBy("stem").agg(F.count("*").alias("siblings")).filter("siblings > 1")
    )
    joined = skew_safe_join(
        keyed, forks, ["stem"], "left", spread_by="node", row_counts="siblings"
    )
    return joined.select(*blocks.columns, F.isnotnull("siblings").alias("forked"))


def _expand_blocks_to_nodes(
    blocks: DataFrame, measures: dict[str, Callable]
) -> DataFrame:
    """Explode blocks into one node per turn, aggregating measures across blocks sharing a node."""
    index, depth = F.col("index"), F.col("turn.depth")
    nodes = blocks.select("*", F.posexplode("turns").alias("index", "turn")).select(
        _node_after(index + 1).alias("node"),
        F.when(depth > 0, _node_after(index)).alias("parent"),
        "turn.depth",
        "turn.size",
        "forked",
        *measures,
    )
    merged = _aggregate_measures(
        nodes.filter("forked"), ["node", "parent", "depth", "size"], measures
    )
    return nodes.filter("NOT forked").drop("forked").unionByName(merged)


def _node_after(n_turns: Column) -> Column:
    """Return the node id after ``n_turns`` of a block by XORing later turns out of its last id."""

    def xor_turn(node: Column, turn: Column) -> Column:
        return F.struct(
            *(node[half].bitwiseXOR(turn[half]).alias(half) for half in _HASH_HALVES)
        )

    return F.aggregate(
        F.slice("turns", n_turns + 1, F.array_size("turns")), "node", xor_turn
    )


def _compute_subtree_sums(
    paths: DataFrame, blocks: DataFrame, shared_nodes: DataFrame, leaves: DataFrame
) -> DataFrame:
    """Compute ``n_leaves`` and ``saved_tokens`` for nodes shared by multiple conversations."""
    measures = {"n_leaves": total, "owned": total}
    savings = shared_nodes.selectExpr("conv_id", "saving AS owned")
    contributions = union_by_name(
        [savings, leaves.selectExpr("conv_id", "1L AS n_leaves")]
    )
    path_totals = skew_safe_join(
        paths,
        _aggregate_measures(contributions, ["conv_id"], measures),
        ["conv_id"],
        spread_by="block",
    )
    shared_blocks = blocks.filter("forked OR n_convs > 1")
    member_totals = _expand_blocks_to_nodes(
        shared_blocks.join(
            _aggregate_measures(path_totals, ["node"], measures), "node"
        ),
        measures,
    )

    owner_savings = shared_nodes.select(
        "node", "conv_id", "depth", "saving", F.col("saving").alias("down_to")
    )
    saved_tokens = F.expr("owned - (down_to - saving)").alias("saved_tokens")
    joined = _with_running_aggregates(
        owner_savings, ["depth"], F.sum, ["down_to"]
    ).join(member_totals, "node")
    return joined.select("node", "conv_id", "n_leaves", saved_tokens)


def _with_running_aggregates(
    df: DataFrame, order_by: Sequence[str], agg_func: Callable, columns: Sequence[str]
) -> DataFrame:
    """Replace ``columns`` with their running aggregates within each conversation.

    To scale to any conversation length, the first ``order_by`` column, an integer, splits it into
    segments. Each segment after the first starts with a carry row aggregating the earlier segments.
    """
    segmented = df.withColumn("stretch", F.shiftright(order_by[0], SEGMENT_BITS))
    subtotals = _aggregate_measures(
        segmented, ["conv_id", "stretch"], dict.fromkeys(columns, agg_func)
    )
    conversation_window = Window.partitionBy("conv_id").orderBy("stretch")
    preceding_window = conversation_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_rows = subtotals.withColumns(
        {name: agg_func(name).over(preceding_window) for name in columns}
    )

    segment_window = Window.partitionBy("conv_id", "stretch").orderBy(
        F.isnotnull("given"), *order_by
    )
    running_window = segment_window.rowsBetween(Window.unboundedPreceding, 0)
    combined = union_by_name(
        [
            segmented.withColumn("given", F.lit(True)),
            carry_rows.dropna(subset=columns[0]),
        ]
    )
    cumulative = combined.withColumns(
        {name: agg_func(name).over(running_window) for name in columns}
    )
    return cumulative.filter("given").select(*df.columns)


def _aggregate_measures(
    df: DataFrame, keys: Sequence[str], measures: dict[str, Callable]
) -> DataFrame:
    agg_exprs = (agg_func(name).alias(name) for name, agg_func in measures.items())
    return df.groupBy(*keys).agg(*agg_exprs)


def _hash_ending_ids(terminal_nodes: DataFrame) -> DataFrame:
    """Hash the sorted ids of the conversations that end at each node.

    SHA-256 is sequential, so ids are concatenated in parallel, then streamed through a single task.
    """

    def hash_node(node: dict, segments: Iterator[dict]) -> dict:
        hasher = hashlib.sha256(next(segments)["ids"].encode())
        for segment in segments:
            hasher.update(f",{segment['ids']}".encode())
        return {"node": node, "ends_sha256": hasher.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            hash_node(*group) for group in groupby(rows, lambda row: row["node"])
        )
        return (
            pa.RecordBatch.from_pylist(chunk)
            for chunk in batched(digests, _ROWS_PER_BATCH)
        )

    prepare_workers(terminal_nodes.sparkSession)
    ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    return (
        terminal_nodes.groupBy(
            "node", F.shiftright("conv_id", SEGMENT_BITS).alias("stretch")
        )
        .agg(ids.alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "stretch")
        .mapInArrow(
            hash_partition, "node struct<high: long, low: long>, ends_sha256 string"
        )
    )
