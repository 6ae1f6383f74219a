"""Test near-duplicate detection for documents that share lines against word shingle sets. All texts are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from creektally.llm.columns import document_key
from creektally.llm.line_dedup import remove_repeated_lines
from creektally.llm.remnants import find_near_copies_of_sources
from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.records import rows_to_df


def words(start, count):
    return " ".join(f"w{n}" for n in range(start, start + count))


def alike(*texts):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    left, right = (
        {tuple(w[n : n + 5]) for n in range(max(len(w) - 4, bool(w)))}
        for w in tokenized
    )
    return bool(left) and 5 * len(left & right) >= 4 * len(left | right)


def collect_duplicate_ids(spark, rows, pairs):
    documents_df = corpora.add_conflicting_columns(
        corpora.create_documents_df(spark, rows), "document", "size"
    )
    keys_df = documents_df.select("doc_id", document_key()).distinct()
    id_pairs_df = rows_to_df(spark, pairs, "own long, other long")
    candidates_df = id_pairs_df.join(keys_df.toDF("own", "document"), "own")
    candidate_pairs_df = candidates_df.join(keys_df.toDF("other", "lender"), "other")
    duplicates_df = find_near_copies_of_sources(
        documents_df, candidate_pairs_df.select("document", "lender")
    )
    return sorted(row.document.doc_id for row in duplicates_df.collect())


def test_near_duplicates_of_skewed_source_match_reference(spark, as_if_large):
    rng, texts = random.Random(1), {0: words(0, 150)}
    for doc_id in range(1, 60):
        edited_words = texts[0].split()
        for _ in range(rng.randrange(8)):
            edited_words[rng.randrange(150)] = f"x{rng.randrange(3)}"
        texts[doc_id] = rng.choice(" \t\n").join(edited_words)
    pairs = [
        (doc_id, source_id)
        for doc_id in texts
        for source_id in {0, doc_id // 2}
        if doc_id
    ]
    expected = sorted(
        {
            doc_id
            for doc_id, source_id in pairs
            if alike(texts[doc_id], texts[source_id])
        }
    )
    assert 10 < len(expected) < 50
    assert (
        collect_duplicate_ids(spark, [*texts.items(), *texts.items()], pairs)
        == expected
    )


def test_threshold_boundary_and_edge_case_texts(spark):
    cases = [
        (words(0, 12), words(0, 14), True),
        (words(0, 11), words(0, 14), False),
        ("Two  WORDS", "two words", True),
        ("É", "é", False),
        (None, None, False),
        (" ", "", False),
        (words(0, 200_000), words(9, 200_000), True),
        (words(0, 30), words(0, 200_000), False),
    ]
    rows = [
        (2 * n + side, case[side]) for n, case in enumerate(cases) for side in (0, 1)
    ]
    duplicate_ids = collect_duplicate_ids(
        spark, rows, [(2 * n, 2 * n + 1) for n in range(len(cases))]
    )
    assert duplicate_ids == [
        2 * n for n, (*_, is_duplicate) in enumerate(cases) if is_duplicate
    ]


def test_removes_all_lines_of_near_duplicates_and_only_repeated_lines_otherwise(spark):
    lines = [words(40 * n, 40) for n in range(6)]
    repeated_lines = [words(500 + 9 * n, 9) for n in range(3)]
    lines_by_id = {
        1: lines,
        2: [*lines[:3], f"{lines[3]} abc", *lines[4:]],
        3: [*lines[:3], words(900, 120)],
        4: repeated_lines * 2,
        None: [f"abc {lines[0]}", "", *lines[1:]],
    }
    df = corpora.create_documents_df(
        spark, [(key, "\n".join(doc_lines)) for key, doc_lines in lines_by_id.items()]
    )
    deduplicated_df = remove_repeated_lines(df, copy_similarity=0.8)
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "n_removed", F.col("removed")["end"]),
        [
            (1, "\n".join(lines), 0, []),
            (2, "", 6, [6]),
            (3, words(900, 120), 3, [3]),
            (4, "\n".join(repeated_lines), 3, [6]),
            (None, "", 7, [7]),
        ],
    )


def test_rejects_zero_threshold(spark):
    documents_df = corpora.create_documents_df(spark, [])
    with pytest.raises(ValueError, match="threshold"):
        find_near_copies_of_sources(documents_df, documents_df, threshold=0)
