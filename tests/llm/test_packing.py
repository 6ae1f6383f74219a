"""Test sequence packing against the reference tokenizer, best-fit decreasing and known optima."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from creektally.llm import packing
from creektally.llm.packing import assemble_sequences, pack_documents, place_pieces
from creektally.llm.packing_plan import pack_best_fit, plan_layouts
from creektally.llm.queries import packed_pieces
from creektally.llm.tokenizing import ids_to_bytes, id_encoder, vocabulary_path
from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    create_documents_df,
    generate_text,
)
from tests.records import rows_to_df


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def reference_best_fit(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        best_gap = min((gap for gap in gaps if gap >= length), default=None)
        if best_gap is not None:
            gaps.remove(best_gap)
        gaps.append((best_gap or capacity) - length)
    return sorted(gaps)


def get_layout_gaps(layouts, length_counts, capacity):
    placed_counts = Counter()
    for pieces, num_sequences, gap in layouts:
        assert gap >= 0 and sum(pieces.elements()) + gap == capacity
        placed_counts.update(
            {length: count * num_sequences for length, count in pieces.items()}
        )
    assert placed_counts == length_counts
    return sorted(layout.gap for layout in layouts for _ in range(layout.sequences))


def count_sequences(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@pytest.mark.parametrize("file_name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_full_text_tokenization(file_name):
    path = vocabulary_path(file_name)
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(path)
    encode = id_encoder(path, cached_words=50)
    fragments = [*" \t\n\r\x0b\x0c\x1c\x85  ́'sStΣİ1.é鮭🐟", "'ll", "<|endoftext|>"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2_000)
    ]
    latin1_chars = [*map(chr, range(32, 256)), *" .,!" * 9]
    random_texts += ["".join(rng.choices(latin1_chars, k=20)) for _ in range(3_000)]
    assert encode.__name__ == (
        "encode_by_word" if "word" in file_name else "encode_whole"
    )
    for text in [*filter(None, EDGE_CASE_TEXTS), *random_texts, "x" * 5_000]:
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode(text.encode()) == ids_to_bytes(expected)


def test_plans_place_all_pieces_and_outperform_best_fit():
    rng = random.Random(2)
    planned_total = 0
    best_fit_total = 0
    for _ in range(600):
        capacity = rng.randint(1, 120)
        min_length, max_length = sorted(rng.choices(range(1, capacity + 1), k=2))
        length_counts = Counter(
            rng.randint(min_length, max_length) for _ in range(rng.randrange(200))
        )
        expected = reference_best_fit(length_counts.elements(), capacity)
        assert (
            get_layout_gaps(
                pack_best_fit(length_counts, capacity), length_counts, capacity
            )
            == expected
        )
        num_sequences = len(
            get_layout_gaps(
                plan_layouts(length_counts, capacity), length_counts, capacity
            )
        )
        assert num_sequences <= len(expected)
        planned_total += num_sequences
        best_fit_total += len(expected)
    assert planned_total < best_fit_total


@pytest.mark.parametrize(
    "full_sequences",
    [
        [(51, 26, 23), (51, 26, 23), (27, 27, 23, 23)],
        [(40, 30, 30)],
        [(37, 21, 21, 21)],
    ],
)
def test_pairs_and_triples_pack_exactly_where_best_fit_leaves_gaps(full_sequences):
    length_counts = Counter(
        length for lengths in full_sequences * 12 for length in lengths
    )
    assert set(
        get_layout_gaps(plan_layouts(length_counts, 100), length_counts, 100)
    ) == {0}
    assert len(reference_best_fit(length_counts.elements(), 100)) > 12 * len(
        full_sequences
    )


def test_plan_stays_compact_for_100_billion_pieces():
    rng = random.Random(3)
    length_counts = {
        n: int(rng.uniform(1, 2) * 1e8 * math.exp(-n / 700)) for n in range(1, 2049)
    }
    layouts = plan_layouts(length_counts, 2048)
    assert len(layouts) < 4 * 2048
    total_tokens = sum(length * count for length, count in length_counts.items())
    assert sum(layout.sequences for layout in layouts) < 1.0001 * total_tokens / 2048


def test_documents_round_trip_through_packed_sequences(spark, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(20_000, 0),
        "a " * 63,
        "a " * 64,
        *(generate_text(n, n) for n in range(40)),
    ]
    documents_df = corpora.add_conflicting_columns(
        create_documents_df(spark, enumerate(texts)), "length", "ids"
    )
    unpacked_pieces = {}
    for sequence in collect_dicts(
        assemble_sequences(pack_documents(documents_df, capacity=64))
    ):
        token_ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        assert len(token_ids) == sequence["length"] <= 64
        for piece in sequence["pieces"]:
            unpacked_pieces[piece["doc_id"], piece["piece"]] = token_ids[
                piece["offset"] :
            ][: piece["length"]]
    assert unpacked_pieces == {
        (doc_id, start // 64): token_ids[start : start + 64]
        for doc_id, token_ids in enumerate(map(ids_of, texts))
        for start in range(0, len(token_ids), 64)
    }


def test_handles_skewed_lengths_with_null_and_duplicate_ids(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(packing, "RANK_GROUP_ROWS", 7)
    rows = [(n, 0, 3 if n % 2 else 1 + n % 10) for n in range(300)] + [
        (None, 0, 3),
        (1, 0, 3),
    ] * 5
    pieces_df = rows_to_df(spark, rows, "doc_id long, piece int, length long")
    conflicting_columns = "_rank", "_SLOT", "_group", "_before", "count"
    placed_df = place_pieces(
        corpora.add_conflicting_columns(pieces_df, *conflicting_columns, "offset"),
        capacity=10,
    )
    pieces = collect_dicts(placed_df)
    assert_same_rows([(p["doc_id"], p["piece"], p["length"]) for p in pieces], rows)
    assert count_sequences(pieces, 10) <= len(
        reference_best_fit([row[2] for row in rows], 10)
    )
    corpora.assert_columns_preserved(pieces, *conflicting_columns)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        place_pieces(
            rows_to_df(spark, [(1, 0, length)], "doc_id long, piece int, length long"),
            10,
        )


def test_handles_empty_corpus(spark):
    assert assemble_sequences(pack_documents(create_documents_df(spark, []))).isEmpty()


def test_sample_corpus_packs_into_minimum_sequence_count(spark, sample_folder, ids_of):
    pieces = collect_dicts(packed_pieces(spark, sample_folder))
    expected = [
        (
            row["doc_id"],
            start // 2048,
            start,
            len(chunk),
            zlib.crc32(ids_to_bytes(chunk)),
        )
        for row in corpora.stored(sample_folder, "documents")
        for token_ids in [ids_of(row["text"])]
        for start in range(0, len(token_ids), 2048)
        for chunk in [token_ids[start : start + 2048]]
    ]
    assert_same_rows([list(piece.values())[:5] for piece in pieces], expected)
    assert count_sequences(pieces, 2048) == math.ceil(
        sum(row[3] for row in expected) / 2048
    )
