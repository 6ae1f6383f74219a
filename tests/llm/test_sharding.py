"""Test sharding guarantees: balanced sizes, contiguous slots and co-located duplicate texts."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from creektally.llm import sharding
from creektally.llm.queries import balanced_shards
from creektally.llm.sharding import assign_shards, write_shards
from tests.comparing import assert_same_rows, settings
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    create_documents_df,
    generate_text,
)


def assert_balanced(rows, num_shards, tolerance):
    group_sizes = Counter()
    shard_sizes = [0] * num_shards
    for row in rows:
        group_sizes[row["text"]] += row["size"]
        shard_sizes[row["shard"]] += row["size"]
    for shard in range(num_shards):
        slots = sorted(row["slot"] for row in rows if row["shard"] == shard)
        assert slots == list(range(len(slots)))
    group_sizes = [0, *sorted(group_sizes.values())]
    while group_sizes[-1] * len(shard_sizes) > sum(shard_sizes):
        assert shard_sizes.pop() == group_sizes.pop()
    mean = sum(shard_sizes) / len(shard_sizes)
    assert max(abs(size - mean) for size in shard_sizes) <= max(
        tolerance * mean, group_sizes[-1]
    )
    assert not find_cross_shard_texts(rows)


def find_cross_shard_texts(rows):
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row["text"]].add(row["shard"])
    return {text for text, shard_ids in shards_by_text.items() if len(shard_ids) > 1}


@pytest.mark.parametrize(
    ("shards", "tolerance", "probes"), [(8, 0, 4096), (5, 0.05, 16), (1, 0, 64)]
)
def test_balances_shards_and_tasks_with_many_duplicates(
    spark, monkeypatch, shards, tolerance, probes
):
    monkeypatch.setattr(sharding, "PROBES_PER_PASS", probes)
    rng = random.Random(1)
    hot_text = generate_text(20, 0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng.randint(1, 40), n) for n in range(1, 800)),
        *[hot_text] * 600,
    ]
    texts += [generate_text(3, 1_000 + n) for n in range(150)] * 3
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        sharded_df = assign_shards(
            create_documents_df(spark, enumerate(texts)), shards, tolerance
        )
        rows = collect_dicts(sharded_df.withColumn("task", F.spark_partition_id()))

    expected = [
        (n, text, len((text or "").encode()) + 1) for n, text in enumerate(texts)
    ]
    assert_same_rows(
        [(row["doc_id"], row["text"], row["size"]) for row in rows], expected
    )
    assert_balanced(rows, shards, tolerance)
    bytes_by_task = defaultdict(int)
    for row in rows:
        bytes_by_task[row["task"]] += row["size"]
    assert max(bytes_by_task.values()) <= sum(bytes_by_task.values()) / 16 + 1


def test_shards_match_sort_and_prefix_sum_reference(spark):
    documents_df = create_documents_df(
        spark, enumerate([generate_text(5 + n % 9, n) for n in range(101)] * 4)
    )
    hashed_df = documents_df.select(
        F.xxhash64(F.lit(0), "text"), F.xxhash64("doc_id"), "doc_id", "text"
    )
    groups = defaultdict(list)
    for text_hash, _, doc_id, text in sorted(
        hashed_df.collect(), key=lambda r: (r[0], r[1] % 2**24)
    ):
        groups[text_hash].append((doc_id, len(text.encode()) + 1))
    groups = list(groups.values())
    prefix_sums = [0, *accumulate(sum(size for _, size in group) for group in groups)]
    boundaries = [
        min(range(102), key=lambda n: abs(prefix_sums[n] - prefix_sums[-1] * s / 8))
        for s in range(9)
    ]
    expected = [
        (doc_id, shard, slot)
        for shard in range(8)
        for slot, (doc_id, _) in enumerate(
            sum(groups[boundaries[shard] : boundaries[shard + 1]], [])
        )
    ]
    sharded_df = assign_shards(documents_df, 8, tolerance=0)
    assert_same_rows(sharded_df.select("doc_id", "shard", "slot"), expected)


def test_oversized_duplicate_and_null_id_rows_with_conflicting_columns(spark):
    rows = [
        (1, generate_text(100_000, 1)),
        (2, "b"),
        (2, "b"),
        (None, None),
        (None, "c"),
    ]
    documents_df = corpora.add_conflicting_columns(
        create_documents_df(spark, rows), "key", "_key", "_run", "size"
    )
    sharded_rows = collect_dicts(assign_shards(documents_df, 8))
    assert len(sharded_rows) == len(rows)
    assert_balanced(sharded_rows, 8, 0)
    corpora.assert_columns_preserved(sharded_rows, "key", "_key", "_run")


def test_writes_in_slot_order_determined_by_seed_not_partitioning(spark, tmp_path):
    documents_df = create_documents_df(
        spark, [(n, generate_text(5, n)) for n in range(200)]
    )
    write_shards(assign_shards(documents_df, 2), f"{tmp_path}/out")
    files = sorted(tmp_path.glob("out/shard=1/part-*"))
    written_rows = [
        row for file in files for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert len(files) > 1 and [row["slot"] for row in written_rows] == list(
        range(len(written_rows))
    )

    def collect_second_shard(seed):
        shard_df = assign_shards(documents_df.repartition(5), 2, seed=seed).filter(
            "shard = 1"
        )
        return sorted(
            collect_dicts(shard_df.drop("shard")), key=lambda row: row["slot"]
        )

    assert collect_second_shard(0) == written_rows != collect_second_shard(1)


def test_empty_input(spark):
    assert collect_dicts(assign_shards(create_documents_df(spark, []), 8)) == []


def test_shards_sample_with_single_shuffle(spark, sample_folder):
    sharded_df = balanced_shards(spark, sample_folder)
    assert (
        sharded_df._jdf.queryExecution().executedPlan().toString().count("Exchange ")
        == 1
    )
    corpora.assert_no_python_udfs(sharded_df)
    rows = collect_dicts(sharded_df.withColumn("text", F.col("text_crc32")))
    assert_balanced(rows, 8, 0.001)
    documents = corpora.stored(sample_folder, "documents")
    checksums = {row["doc_id"]: zlib.crc32(row["text"].encode()) for row in documents}
    assert {row["doc_id"]: row["text_crc32"] for row in rows} == checksums
