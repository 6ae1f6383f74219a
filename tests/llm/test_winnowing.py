"""Test winnowing against a reference implementation and verify its guarantees."""

import numpy as np
import pytest

from creektally.llm import winnowing
from creektally.llm.winnowing import (
    hash_ngrams,
    jaccard_similarity,
    find_rightmost_minima,
    winnow,
    with_fingerprint,
)
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    create_documents_df,
    generate_text,
)
from tests.records import rows_to_df


def reference_winnowing(hashes, window_size):
    windows = (
        range(start, start + window_size)
        for start in range(len(hashes) - window_size + 1)
    )
    return sorted(
        {min(indices, key=lambda index: (hashes[index], -index)) for indices in windows}
    )


def test_ties_select_rightmost_minimum():
    rng = np.random.default_rng(1)
    for _ in range(500):
        hashes = rng.integers(-2, rng.integers(-1, 6), size=rng.integers(1, 50))
        window_size = rng.integers(1, len(hashes) + 1)
        assert find_rightmost_minima(
            hashes, window_size
        ).tolist() == reference_winnowing(hashes, window_size)


@pytest.mark.parametrize("slice_size", [1, 7, 2**16])
@pytest.mark.parametrize(
    "text", [generate_text(80, 1).title(), "ab" * 100, "🐟 é\n鮭 " * 30]
)
def test_fingerprint_matches_individually_hashed_ngrams(monkeypatch, slice_size, text):
    monkeypatch.setattr(winnowing, "WINDOWS_PER_SLICE", slice_size)
    offsets = [offset for offset, char in enumerate(text) if not char.isspace()]
    codes = np.array([ord(text[offset].lower()) + 1 for offset in offsets], np.uint32)
    hashes = [
        hash_ngrams(codes[start : start + 5], 5)[0] for start in range(len(codes) - 4)
    ]
    expected = [
        (hashes[index], offsets[index]) for index in reference_winnowing(hashes, 9)
    ]
    assert list(zip(*winnow(text, 5, 9))) == expected


def test_always_locates_shared_passage_at_guarantee_threshold():
    for seed in range(200):
        passage = generate_text(20, seed).replace(" ", "")[:40]
        left, right = (
            generate_text(30, seed + 1_000) + "<",
            generate_text(seed % 9, seed + 2_000) + "[",
        )
        left_offsets = dict(
            zip(*winnow(left + passage + "> " + generate_text(9, seed + 3_000), 20, 21))
        )
        right_offsets = dict(zip(*winnow(right + passage.upper(), 20, 21)))
        shared = left_offsets.keys() & right_offsets.keys()
        assert shared and all(
            left_offsets[h] - len(left) == right_offsets[h] - len(right) >= 0
            for h in shared
        )


def test_long_text_has_expected_fingerprint_density_and_coverage():
    text = generate_text(100_000, 1).replace(" ", "")
    _, positions = winnow(text, 20, 21)
    assert len(positions) / len(text) == pytest.approx(2 / 22, rel=0.02)
    assert np.diff(positions).max() <= 21 and positions[-1] >= len(text) - 40


def test_edge_case_and_duplicate_rows_with_conflicting_columns(spark):
    rows = [(None, text) for text in [*EDGE_CASE_TEXTS, generate_text(30_000, 1)] * 2]
    documents_df = corpora.add_conflicting_columns(
        create_documents_df(spark, rows), "hashes", "fingerprint"
    )
    fingerprinted_rows = collect_dicts(with_fingerprint(documents_df))
    assert len(fingerprinted_rows) == len(rows)
    for row in fingerprinted_rows:
        hashes, positions = winnow(row["text"] or "", 20, 21)
        assert row["fingerprint"] == {
            "hashes": hashes.tolist(),
            "positions": positions.tolist(),
        }
        assert bool(len(hashes)) == bool((row["text"] or "").strip())
    corpora.assert_columns_preserved(fingerprinted_rows, "hashes")


def test_jaccard_similarity(spark):
    text = generate_text(900, 1)
    pairs = [
        (text, text.upper()),
        (text, generate_text(600, 1) + generate_text(300, 2)),
        (text, generate_text(900, 3)),
    ]
    pairs_df = rows_to_df(
        spark, [*pairs, (None, " "), ("", "x"), ("x", "y")], "a string, b string"
    )
    fingerprinted_df = with_fingerprint(pairs_df, a="a", b="b")
    scores = [
        score
        for (score,) in fingerprinted_df.select(jaccard_similarity("a", "b")).collect()
    ]
    assert scores == [1, pytest.approx(0.5, abs=0.05), 0, 1, 0, 0]


def test_empty_input(spark):
    assert collect_dicts(with_fingerprint(create_documents_df(spark, []))) == []
