"""Test revision comparison against a pure Python winnowing implementation."""

import hashlib
from collections import defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from creektally.llm.revisions import compare_revisions, with_next_text
from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    create_documents_df,
    generate_text,
)


def hash_ngram(ngram):
    terms = (
        (ord(c) + 1) * pow(0x9E3779B97F4A7C15, n, 2**64) for n, c in enumerate(ngram)
    )
    value = sum(terms) % 2**64
    return ((value ^ value >> 32) * 0xBF58476D1CE4E5B9 + 2**63) % 2**64


@cache
def chosen_hashes(text):
    normalized = "".join(char.lower()[0] for char in text if not char.isspace())
    hashes = [
        hash_ngram(normalized[n : n + 20])
        for n in range(max(len(normalized) - 19, bool(normalized)))
    ]
    return {min(hashes[n : n + 21]) for n in range(max(len(hashes) - 20, bool(hashes)))}


def jaccard_similarity(left, right):
    left_hashes = chosen_hashes(left)
    right_hashes = chosen_hashes(right)
    return (
        len(left_hashes & right_hashes) / len(left_hashes | right_hashes)
        if left_hashes | right_hashes
        else 1.0
    )


def test_compares_each_text_with_its_revision_and_next_text(spark):
    inputs = [
        *EDGE_CASE_TEXTS,
        *(generate_text(20 + 7 * n, n % 3) for n in range(40)),
        *[generate_text(3_000, 1)] * 2,
    ]
    documents_df = corpora.add_conflicting_columns(
        create_documents_df(spark, enumerate(inputs)), "block", "next_text"
    )
    paired_df = with_next_text(documents_df)
    report_df = compare_revisions(
        paired_df.withColumn("edited", F.expr("text || left(next_text, 90)"))
    )
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Exchange "), plan.count("ArrowEvalPython")) == (2, 1)

    texts = [text or "" for text in inputs]
    rows = collect_dicts(report_df)
    digests = defaultdict(set)
    assert sorted(row["doc_id"] for row in rows) == list(range(len(texts)))
    for row in rows:
        text, next_text = texts[row["doc_id"]], texts[row["doc_id"] - 1]
        edited = text + next_text[:90]
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        expected = (
            len(text),
            jaccard_similarity(text, edited),
            jaccard_similarity(text, next_text),
        )
        assert (row["n_chars"], row["near_edited"], row["near_next"]) == expected
        digests[text].add(row["fingerprint"])
        digests[edited].add(row["edited_fingerprint"])
    assert max(map(len, digests.values())) == 1


@pytest.mark.parametrize(
    "ids", [[], [7], [5, 5], [2**63 - 1, 2**62 + 1, 2**62, 0, -5, None]]
)
def test_next_text_with_small_inputs_and_sparse_duplicate_or_null_ids(spark, ids):
    texts = [f"text {index}" for index in range(len(ids))]
    paired_df = with_next_text(create_documents_df(spark, zip(ids, texts)))
    assert_same_rows(paired_df, zip(ids, texts, texts[1:] + texts[:1]))
