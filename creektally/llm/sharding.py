"""Partition a corpus into size-balanced shards by histogram sort, using Spark built-ins.

Splitters are computed from keys and sizes alone (Kalé and Krishnan, "A comparison based parallel
sorting algorithm", 1993). The documents are then shuffled once.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creektally.execution import materialize, release
from creektally.llm.columns import long_array, range_index, unique_column_name

# Number of low sort key bits taken from the id hash. The high bits come from the text hash.
_ID_BITS = 24
# Approximate probe budget per pass, divided among the ranges being refined (at least four each).
PROBES_PER_PASS = 4096


class KeyRange(NamedTuple):
    """A histogram bucket between adjacent probes: min and max key, row count and size in bytes."""

    low: int
    high: int
    rows: int
    size: int

    @property
    def first_text(self) -> int:
        """Text hash bits of the minimum key, shared by ranges that split one duplicate group."""
        return self.low >> _ID_BITS

    @property
    def one_text(self) -> bool:
        """Whether all documents in the range have the same text hash."""
        return self.first_text == self.high >> _ID_BITS


class SortRun(NamedTuple):
    """A contiguous key range within a shard, sorted by a single task."""

    low: int
    shard: int
    first_slot: int


def assign_shards(
    documents: DataFrame, shards: int, tolerance: float = 0.001, seed: int = 0
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 1), ``shard`` and ``slot`` (contiguous index in the shard).

    Documents are ordered by text hash, seeded with ``seed``, and then by id hash. Identical texts
    form a group that is never split across shards. A group larger than the target shard size gets a
    dedicated shard at the end. The other shards deviate from their mean size by at most
    ``tolerance`` times the mean, or by the size of their largest group if that is greater.

    Null text has size 1, null and duplicate ids get no special handling, and some shards stay empty
    if there are too few texts. Input columns that share an output name are overwritten. Slots are
    numbered in runs of about one shuffle partition, so no task sorts an entire shard or group.
    """
    if shards < 1 or tolerance < 0:
        raise ValueError(
            "There must be at least one shard, and the tolerance cannot be negative"
        )
    key = _sort_key(seed)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_sizes = materialize(documents.select(key.alias("key"), size.alias("size")))
    lower_bounds, run_shards, first_slots = zip(
        *_plan_runs(key_sizes, shards, tolerance, n_partitions)
    )
    release(key_sizes)

    key_col = unique_column_name(documents, "_key")
    run_col = unique_column_name(documents, "_run")
    keyed = documents.withColumn(key_col, key).withColumn(
        run_col, range_index(F.col(key_col), lower_bounds)
    )
    offset_in_run = (
        F.row_number().over(
            Window.partitionBy(run_col).orderBy(key_col, "doc_id", "text")
        )
        - 1
    )
    output_columns = {
        "size": size,
        "shard": long_array(run_shards)[F.col(run_col)].cast("int"),
        "slot": long_array(first_slots)[F.col(run_col)] + offset_in_run,
    }
    return (
        keyed.repartitionById(len(lower_bounds), run_col)
        .withColumns(output_columns)
        .drop(key_col, run_col)
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output as Parquet, partitioned by shard, with files in slot order."""
    df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def _sort_key(seed: int) -> Column:
    text_bits = F.xxhash64(F.lit(seed), "text").bitwiseAND(-(2**_ID_BITS))
    return text_bits.bitwiseOR(F.xxhash64("doc_id").bitwiseAND(2**_ID_BITS - 1))


def _plan_runs(
    key_sizes: DataFrame, shards: int, tolerance: float, n_partitions: int
) -> list[SortRun]:
    """Refine the histogram until every splitter is within tolerance and every range fits a task."""
    full_range = KeyRange(*key_sizes.agg(*_range_aggregates()).first())
    if not full_range.rows:
        return [SortRun(0, 0, 0)]
    histogram, task_size = [full_range], math.ceil(full_range.size / n_partitions)
    while True:
        sizes = Counter()
        for bucket in histogram:
            sizes[bucket.first_text] += bucket.size
        shard_by_range, unbalanced = _assign_ranges_to_shards(sizes, shards, tolerance)
        to_refine = {
            bucket
            for bucket in histogram
            if bucket.first_text in unbalanced and not bucket.one_text
        }
        to_refine |= {
            bucket
            for bucket in histogram
            if 2 * bucket.size > task_size and bucket.low < bucket.high
        }
        if not to_refine:
            return _merge_ranges_into_runs(histogram, shard_by_range, task_size)
        histogram = sorted(
            {*histogram} - to_refine | _refine_ranges(key_sizes, sorted(to_refine))
        )


def _assign_ranges_to_shards(
    sizes: Counter, shards: int, tolerance: float
) -> tuple[dict[int, int], set[int]]:
    """Return the shard for each text hash range, and the ranges that cause shard imbalance."""
    shard_by_range, remaining_size = {}, sizes.total()
    for range_key, size in sizes.most_common(shards - 1):
        if size * shards > remaining_size:
            shards, remaining_size = shards - 1, remaining_size - size
            shard_by_range[range_key] = shards
    unbalanced = set(shard_by_range)
    unassigned = sorted(sizes.keys() - shard_by_range)

    prefix_sums = [0, *accumulate(sizes[range_key] for range_key in unassigned)]
    splitters = []
    for target in (
        remaining_size * shard / shards for shard in range(1, shards) if unassigned
    ):
        index = bisect_right(prefix_sums, target) - 1
        error, boundary = min(
            (target - prefix_sums[index], index),
            (prefix_sums[index + 1] - target, index + 1),
        )
        splitters.append(boundary)
        if error > tolerance * remaining_size / shards / 2:
            unbalanced.add(unassigned[index])
    shard_by_range |= {
        range_key: bisect_right(splitters, index)
        for index, range_key in enumerate(unassigned)
    }
    return shard_by_range, unbalanced


def _refine_ranges(key_sizes: DataFrame, ranges: Sequence[KeyRange]) -> set[KeyRange]:
    """Split the ranges at evenly spaced probes and compute exact statistics for each subrange.

    Probes are multiples of a power of two, so a range holds either complete groups of identical
    texts or part of a single group.
    """
    probe_bits = max(2, (PROBES_PER_PASS // len(ranges)).bit_length() - 1)
    shifts = [
        max(0, (bucket.high - bucket.low).bit_length() - probe_bits)
        for bucket in ranges
    ]
    lower_bounds = [bucket.low for bucket in ranges]
    upper_bounds = [bucket.high for bucket in ranges]
    key, index = F.col("key"), F.col("index")
    subrange_id = F.call_function(
        "shiftright", key, long_array(shifts)[index].cast("int")
    )
    subrange_stats = (
        key_sizes.withColumn("index", range_index(key, lower_bounds))
        .filter(
            key.between(
                long_array(lower_bounds)[index], long_array(upper_bounds)[index]
            )
        )
        .groupBy(index, subrange_id)
        .agg(*_range_aggregates())
    )
    return {
        KeyRange(*row) for row in subrange_stats.select(*KeyRange._fields).collect()
    }


def _range_aggregates() -> list[Column]:
    measures = F.min("key"), F.max("key"), F.count("*"), F.sum("size")
    return [measure.alias(name) for measure, name in zip(measures, KeyRange._fields)]


def _merge_ranges_into_runs(
    histogram: list[KeyRange], shard_by_range: dict[int, int], task_size: int
) -> list[SortRun]:
    runs, next_slots, run_size = [], Counter(), 0
    for bucket in histogram:
        shard = shard_by_range[bucket.first_text]
        if not runs or runs[-1].shard != shard or run_size + bucket.size > task_size:
            runs.append(SortRun(bucket.low, shard, next_slots[shard]))
            run_size = 0
        next_slots[shard] += bucket.rows
        run_size += bucket.size
    return runs
