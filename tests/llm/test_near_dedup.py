"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from creektally.llm import buckets, crowds, near_dedup
from creektally.llm.minhash import VALUE_TYPE, MinHash
from creektally.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from creektally.llm.queries import near_duplicate_groups
from tests.comparing import assert_same_rows
from tests.graphs import find_connected_components
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    create_documents_df,
    generate_text,
    words,
)


def brute_force_near_dedup(texts, shingle_words):
    shingle_sets = []
    for text in texts:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        starts = range(max(1, len(tokens) - shingle_words + 1)) if tokens else ()
        shingle_sets.append(
            {tuple(tokens[start : start + shingle_words]) for start in starts}
        )
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if (shared := len(left & right))
        and 100 * shared >= 80 * (len(left) + len(right) - shared)
    ]
    groups = find_connected_components(range(len(texts)), edges)
    return [
        (n, len(shingle_sets[n]), min(group), n == min(group))
        for group in groups
        for n in group
    ]


def mutate_text(base_words, num_changes, rng):
    changed_indices = dict.fromkeys(rng.sample(range(len(base_words)), num_changes))
    return " ".join(
        f"w{rng.random()}" if n in changed_indices else word
        for n, word in enumerate(base_words)
    )


def make_signature_pairs(minhash, shared, own, count):
    def compute_signature(pair_id, side):
        shingles = [
            *(("both", n) for n in range(shared)),
            *((side, n) for n in range(own)),
        ]
        return minhash.signature(
            {repr((pair_id, shingle)).encode() for shingle in shingles}
        )

    signature_bytes = b"".join(
        compute_signature(pair_id, side) for pair_id in range(count) for side in "ab"
    )
    signatures = np.frombuffer(signature_bytes, VALUE_TYPE).reshape(2 * count, -1)
    return signatures, np.arange(2 * count).reshape(count, 2)


def test_pruning_schedule_matches_posterior():
    minhash = MinHash()
    similarity = np.linspace(0, 1, 200_001)
    batch_miss_probability = minhash.miss_probability / len(minhash.pruning_schedule)

    def compute_posterior_tail(num_matches, num_compared):
        density = similarity**num_matches * (1 - similarity) ** (
            num_compared - num_matches
        )
        return density[similarity >= minhash.threshold].sum() / density.sum()

    for batch, min_matches in minhash.pruning_schedule:
        assert (
            compute_posterior_tail(min_matches - 1, batch.stop)
            < batch_miss_probability
            <= compute_posterior_tail(min_matches, batch.stop)
        )


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    minhash = MinHash()
    signatures, pairs = make_signature_pairs(minhash, shared=40, own=5, count=2_000)
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.8, abs=0.003)
    assert match_rates.std() == pytest.approx(np.sqrt(0.8 * 0.2 / 252), rel=0.1)
    assert len(minhash.survivors(signatures, pairs)) == len(pairs)
    assert minhash.first_shared_band(signatures, pairs).min() >= 0
    assert (
        0.8
        < len(MinHash(miss_probability=0.1).survivors(signatures, pairs)) / len(pairs)
        < 1
    )
    assert (
        len(
            minhash.survivors(
                *make_signature_pairs(minhash, shared=40, own=20, count=200)
            )
        )
        == 0
    )


def test_batch_similarity_matches_pairwise_comparison():
    rng = random.Random(2)
    base_words = words(3_000, 1)
    minhash = MinHash()
    texts = [mutate_text(base_words, rng.randrange(70), rng) for _ in range(40)] + [
        generate_text(9, 2)
    ]
    shingle_sets = [minhash.shingles(t.encode()) for t in texts]
    pairs = list(combinations(range(41), 2))
    expected = [
        [a, b] for a, b in pairs if minhash.alike(shingle_sets[a], shingle_sets[b])
    ]
    assert minhash.alike_pairs(shingle_sets, np.array(pairs)).tolist() == expected
    assert 100 < len(expected) < 700


@pytest.mark.parametrize("crowd_blocks", [1_000, 2])
def test_matches_brute_force_on_hot_buckets_chains_and_borderline_pairs(
    spark, as_if_large, monkeypatch, crowd_blocks
):
    monkeypatch.setattr(near_dedup, "BLOCK_NODES", 8)
    monkeypatch.setattr(buckets, "CROWD_BLOCKS", crowd_blocks)
    rng = random.Random(1)
    cluster_words = words(100, 1)
    chain_words = words(400, 2)
    long_doc_words = words(30_000, 3)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "One  two",
        "one\tTWO",
        "É a b c d",
        "é a b c d",
        *[generate_text(50, 4)] * 40,
    ]
    texts += [
        mutate_text(cluster_words, rng.choice([1, 1, 1, 2, 3, 4]), rng)
        for _ in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        f"{generate_text(60, 5)} {generate_text(rng.randint(4, 14), 100 + n)}"
        for n in range(60)
    ]
    texts += [
        generate_text(83, 6),
        generate_text(103, 6),
        generate_text(83, 7),
        generate_text(104, 7),
    ]
    texts += [
        mutate_text(long_doc_words, 300, rng),
        mutate_text(long_doc_words, 300, rng),
    ]
    rng.shuffle(texts)
    groups_df = group_near_duplicates(
        create_documents_df(spark, enumerate(texts)), MinHash(shingle_words=4)
    )
    assert_same_rows(groups_df, brute_force_near_dedup(texts, 4))


def test_hot_bucket_from_shared_passage_avoids_blockwise_pairing(spark, monkeypatch):
    def record_max_bucket_size(members_df, original_fn=near_dedup._seats_across_groups):
        max_bucket_sizes.append(members_df.agg(F.max("bucket_nodes")).first()[0] or 0)
        return original_fn(members_df)

    monkeypatch.setattr(near_dedup, "BLOCK_NODES", 4)
    monkeypatch.setattr(near_dedup, "_seats_across_groups", record_max_bucket_size)
    max_bucket_sizes = []
    texts = [
        f"{generate_text(80, 1)} {generate_text(6 + n % 20, 100 + n)}"
        for n in range(600)
    ]
    groups_df = group_near_duplicates(create_documents_df(spark, enumerate(texts)))
    assert_same_rows(groups_df, brute_force_near_dedup(texts, 5))
    assert max_bucket_sizes[0] <= buckets.CROWD_BLOCKS * near_dedup.BLOCK_NODES


def generate_form_letters(count, cardinality):
    """Yield letters from a 200-word template with ten fields of `cardinality` possible values each."""
    rng, template = random.Random(1), words(200, 1)
    for _ in range(count):
        fields = {
            position: f"value{rng.randrange(cardinality)}"
            for position in range(10, 200, 20)
        }
        yield " ".join(
            fields.get(position, word) for position, word in enumerate(template)
        )


def test_form_letter_block_assignments_scale_linearly_without_missing_duplicates(
    spark, monkeypatch
):
    def record_assignment_count(
        members_df, original_fn=near_dedup._seats_across_groups
    ):
        assignment_counts.append(original_fn(members_df).count())
        return original_fn(members_df)

    monkeypatch.setattr(near_dedup, "BLOCK_NODES", 64)
    monkeypatch.setattr(near_dedup, "_seats_across_groups", record_assignment_count)
    assignment_counts = []
    texts = list(generate_form_letters(1_600, 30))
    for count in (800, 1_600):
        documents_df = create_documents_df(spark, enumerate(texts[:count]))
        groups_df = group_near_duplicates(documents_df, MinHash(shingle_words=4))
    expected = brute_force_near_dedup(texts, 4)
    assert_same_rows(groups_df, expected)
    assert not all(is_representative for *_, is_representative in expected)
    assert assignment_counts[1] < 2.2 * assignment_counts[0] and assignment_counts[
        1
    ] < 10 * len(texts)


def test_hot_bucket_is_split_repeatedly_while_cost_decreases(
    spark, as_if_large, monkeypatch
):
    def record_max_bucket_size(candidates_df, minhash, original_fn=crowds._divided):
        members_df = original_fn(candidates_df, minhash)
        max_bucket_sizes.append(members_df.agg(F.max("bucket_nodes")).first()[0] or 0)
        return members_df

    monkeypatch.setattr(near_dedup, "BLOCK_NODES", 4)
    monkeypatch.setattr(crowds, "_divided", record_max_bucket_size)
    max_bucket_sizes = []
    texts = list(generate_form_letters(400, 12))
    groups_df = group_near_duplicates(
        create_documents_df(spark, enumerate(texts)), MinHash(shingle_words=4)
    )
    assert_same_rows(groups_df, brute_force_near_dedup(texts, 4))
    assert len(max_bucket_sizes) == 2 and max_bucket_sizes[1] < max_bucket_sizes[0] / 2


def test_keeps_one_row_per_group_with_duplicates_null_ids_and_conflicting_columns(
    spark,
):
    text = generate_text(100, 1)
    other_text = generate_text(100, 2)
    rows = [
        (None, text),
        (7, text + " a"),
        *[(3, text + " b")] * 2,
        (3, other_text),
        (None, "alone"),
    ]
    rows += [(8, None), (9, None), (10, ""), (10, "")]
    conflicting_columns = (
        "_document",
        "_stays",
        "_word",
        "count",
        "first",
        "node",
        "signature",
    )
    documents_df = corpora.add_conflicting_columns(
        create_documents_df(spark, rows), *conflicting_columns
    )
    deduped_df = drop_near_duplicates(documents_df)
    deduped_rows = collect_dicts(deduped_df)
    expected = [
        (3, text + " b"),
        (3, other_text),
        (None, "alone"),
        (8, None),
        (9, None),
        (10, ""),
    ]
    assert_same_rows([(row["doc_id"], row["text"]) for row in deduped_rows], expected)
    assert deduped_df.dtypes == documents_df.dtypes
    corpora.assert_columns_preserved(deduped_rows, *conflicting_columns)


def test_handles_empty_corpus(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_matches_sql_on_sample_corpus(spark, sample_folder):
    corpora.assert_matches_sql(spark, near_duplicate_groups, sample_folder)
