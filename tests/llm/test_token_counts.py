"""Test token attribution against a brute-force comparison of every token with every section."""

import random
import re
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creektally.llm.queries import line_token_counts
from creektally.llm.token_counts import (
    PARAGRAPHS,
    ATTRIBUTION_RULES,
    count_field_tokens,
    count_tokens,
)
from creektally.llm.tokenizing import span_encoder, vocabulary_path
from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    create_documents_df,
    generate_text,
)
from tests.records import rows_to_df

SECTIONED_SCHEMA = (
    "text string, parts array<struct<name: string, start: long, end: long>>"
)


@pytest.fixture(scope="module")
def spans_of():
    """Return a reference span encoder that uses Hugging Face Tokenizers with the same vocabulary."""
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def assign_token_section(span, sections, rule):
    overlaps = {
        name: min(end, span[1]) - max(start, span[0]) for name, start, end in sections
    }
    candidates = [name for name, overlap in overlaps.items() if overlap > 0] or [None]
    section_by_rule = {
        "first": candidates[0],
        "last": candidates[-1],
        "most": max(candidates, key=overlaps.get),
    }
    return section_by_rule[rule], len(candidates) > 1


def shape_of(row):
    return [
        (section["name"], section["start"], section["end"])
        for section in row["sections"]
    ]


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json"])
def test_spans_are_in_code_points(spans_of, file_name):
    encode = span_encoder(vocabulary_path(file_name))
    for text in [*EDGE_CASE_TEXTS[1:], generate_text(300, 1)]:
        assert list(zip(*encode(text))) == spans_of(text)


def test_encodes_very_long_whitespace_run():
    encode = span_encoder(vocabulary_path("byte_bpe_50k.tiktoken"))
    starts, ends = encode("é" + " " * 1_100_000 + "x")
    assert len(starts) == 1_100_001 and (starts[-1], ends[-1]) == (1_100_000, 1_100_002)


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_random_sections_with_gaps(spark, spans_of, rule):
    rng, rows = random.Random(1), []
    for text in [
        *EDGE_CASE_TEXTS,
        generate_text(3_000, 1),
        *["international understanding is important"] * 30,
    ]:
        boundaries = sorted(rng.choices(range(len(text or "") + 1), k=12))
        sections = [
            (f"part {n}", *bounds)
            for n, bounds in enumerate(zip(boundaries, boundaries[1:]))
        ]
        rows.append((text, [section for section in sections if rng.random() < 0.8]))

    actual = collect_dicts(
        count_tokens(rows_to_df(spark, rows, SECTIONED_SCHEMA), F.col("parts"), rule)
    )
    for (text, sections), row in zip(rows, actual, strict=True):
        counts = Counter(
            assign_token_section(span, sections, rule) for span in spans_of(text)
        )
        assert (row["n_tokens"], row["n_outside"]) == (
            counts.total(),
            counts[None, False],
        )
        assert [(s["n_tokens"], s["n_crossing"]) for s in row["sections"]] == [
            (counts[name, False] + counts[name, True], counts[name, True])
            for name, _, _ in sections
        ]


def test_malformed_sections_are_sorted_and_clipped(spark):
    sections = [
        ("c", 8, 99),
        None,
        ("a", None, 5),
        ("b", 3, 7),
        ("inverted", 7, 2),
        ("d", 9, None),
    ]
    df = rows_to_df(
        spark, [("0123456789", sections), ("some text", None)], SECTIONED_SCHEMA
    )
    clipped, unsectioned = collect_dicts(count_tokens(df, F.col("parts")))
    expected = [
        ("a", 0, 5),
        ("b", 5, 7),
        ("inverted", 7, 7),
        ("c", 8, 10),
        ("d", 10, 10),
    ]
    assert shape_of(clipped) == expected
    assert (
        unsectioned["n_tokens"],
        unsectioned["n_outside"],
        unsectioned["sections"],
    ) == (2, 2, [])


def test_fields_are_tokenized_after_concatenation(spark):
    df = rows_to_df(
        spark, [("inter", "national law"), (None, "law")], "title string, text string"
    )
    concatenated, untitled = collect_dicts(
        count_field_tokens(df, ["title", "text"], separator="")
    )
    assert [(s["n_tokens"], s["n_crossing"]) for s in concatenated["sections"]] == [
        (0, 0),
        (2, 1),
    ]
    assert shape_of(untitled) == [("title", 0, 0), ("text", 0, 3)]


def test_paragraphs_of_duplicate_rows_with_conflicting_columns(spark):
    rows = [(None, "one\ntwo\n \nthree\n\n"), (1, None)] * 2
    documents_df = corpora.add_conflicting_columns(
        create_documents_df(spark, rows), "_record", "sections"
    )
    actual = collect_dicts(count_tokens(documents_df, PARAGRAPHS))
    assert (
        list(map(shape_of, actual))
        == [[(None, 0, 10), (None, 10, 17)], [(None, 0, 0)]] * 2
    )
    corpora.assert_columns_preserved(actual, "_record")


def test_empty_input(spark):
    assert collect_dicts(count_tokens(create_documents_df(spark, []))) == []


def test_sample_line_token_counts_match_reference(spark, sample_folder, spans_of):
    expected = []
    for row in corpora.stored(sample_folder, "documents"):
        lines, spans = re.findall(r".*\n|.+", row["text"]) or [""], spans_of(
            row["text"]
        )
        line_by_offset = [
            line_number for line_number, line in enumerate(lines) for _ in line
        ]
        token_overlaps = (Counter(line_by_offset[start:end]) for start, end in spans)
        attributions = Counter(
            (max(overlaps, key=overlaps.get), len(overlaps) > 1)
            for overlaps in token_overlaps
        )
        for n, bounds in enumerate(pairwise([0, *accumulate(map(len, lines))])):
            counts = (
                attributions[n, False] + attributions[n, True],
                attributions[n, True],
            )
            expected.append((row["doc_id"], n, *bounds, *counts, len(spans)))
    assert_same_rows(line_token_counts(spark, sample_folder), expected)
