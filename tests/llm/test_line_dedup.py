"""Test line deduplication against a sequential, single-pass reference implementation."""

import random

import pytest

from creektally.llm import key_filter
from creektally.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from creektally.llm.queries import deduplicated_lines
from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_dicts, create_documents_df


def reference_line_dedup(texts, window_size):
    seen_windows = set()
    for doc_id, text in enumerate(texts):
        lines, removed_indices = [] if text is None else text.split("\n"), set()
        non_blank_lines = [
            (n, line.strip(" \t\r"))
            for n, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for start in range(len(non_blank_lines) - window_size + 1):
            indices, window = zip(*non_blank_lines[start : start + window_size])
            if window in seen_windows:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen_windows.add(window)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        yield doc_id, text and deduped_text, len(lines), len(removed_indices)


@pytest.mark.parametrize(("size", "filter_words"), [(3, 2**20), (3, 1), (1, 2**20)])
def test_matches_reference_on_random_lines(
    spark, as_if_large, monkeypatch, size, filter_words
):
    monkeypatch.setattr(key_filter, "FILTER_WORDS", filter_words)
    rng = random.Random(1)
    lines = [*"abcdefé", "ab", "", " ", "a\r", "\tb "]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS, "\n".join(f"line {n % 20_000}" for n in range(50_000))]
    texts += [f"own {n}\nhome\nabout\ncontact" for n in range(100)]
    deduped_df = remove_repeated_lines(
        create_documents_df(spark, enumerate(texts)), size
    )
    assert_same_rows(deduped_df.drop("removed"), reference_line_dedup(texts, size))


def test_merges_overlapping_and_adjacent_windows(spark):
    texts = ["a\nb\nc\nd", "x\ny\nz", "new\na\nb\n\nc\nd\nx\ny\nz\nkept\na\nb\nx\ny\nz"]
    last_row = (
        remove_repeated_lines(create_documents_df(spark, enumerate(texts)))
        .filter("doc_id = 2")
        .first()
    )
    assert last_row.text == "new\nkept\na\nb" and last_row.removed == [(1, 9), (12, 15)]


def test_handles_duplicates_null_ids_and_conflicting_columns(spark):
    rows = [
        (None, "a\nb\nc"),
        (5, "a\nb\nc"),
        (5, "a\nb\nc"),
        (7, "x\ny\nz\n1"),
        (7, "x\ny\nz\n2"),
    ]
    conflicting_columns = (
        "_document",
        "_Spans",
        "_word",
        "_bits",
        "_record",
        "window",
        "start",
    )
    documents_df = corpora.add_conflicting_columns(
        create_documents_df(spark, rows), *conflicting_columns, "n_lines"
    )
    deduped_rows = collect_dicts(remove_repeated_lines(documents_df))
    expected = [(None, 3, 3), (5, 3, 0), (5, 3, 0), (7, 4, 0), (7, 4, 3)]
    assert_same_rows(
        [(r["doc_id"], r["n_lines"], r["n_removed"]) for r in deduped_rows], expected
    )
    corpora.assert_columns_preserved(deduped_rows, *conflicting_columns)


def test_drops_only_documents_left_blank_by_deduplication(spark):
    texts = ["a\nb\nc", "\na\nb\nc\n", "a\nb\nc\nd", "", None]
    documents_df = corpora.add_conflicting_columns(
        create_documents_df(spark, enumerate(texts)), "n_removed", "_given"
    )
    deduped_df = drop_repeated_lines(documents_df)
    assert deduped_df.dtypes == documents_df.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(0, "a\nb\nc"), (2, "d"), (3, ""), (4, None)],
    )
    corpora.assert_columns_preserved(collect_dicts(deduped_df), "n_removed", "_given")


def test_handles_empty_corpus(spark):
    deduped_df = remove_repeated_lines(create_documents_df(spark, []))
    assert deduped_df.isEmpty()


def test_matches_sql_on_sample_corpus_without_python_udfs(spark, sample_folder):
    corpora.assert_matches_sql(spark, deduplicated_lines, sample_folder)
    corpora.assert_no_python_udfs(deduplicated_lines(spark, sample_folder))
