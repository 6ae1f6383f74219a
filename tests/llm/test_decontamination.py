"""Test benchmark matching against a brute-force n-gram search. Benchmark items are synthetic."""

import random
import re

import pytest

from creektally.llm.decontamination import drop_contaminated, find_benchmark_text
from creektally.llm.queries import benchmark_overlap
from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    create_documents_df,
    generate_text,
)
from tests.records import rows_to_df

ITEMS_SCHEMA = "item_id long, text string"


def find_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_contamination(text, items, window_words):
    doc_words = [word[0] for word in find_words(text)]
    matched_indices = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = [word[0] for word in find_words(item_text)]
        length = min(window_words, len(item_words))
        windows = [
            item_words[n : n + length] for n in range(len(item_words) - length + 1)
        ]
        for start in range(len(doc_words)):
            if item_words and doc_words[start : start + length] in windows:
                matched_indices.update(range(start, start + length))
                item_ids.add(item_id)
    return matched_indices, sorted(map(str, item_ids - {None}))


@pytest.mark.parametrize("max_states", [4_000_000, 100])
def test_matches_brute_force_on_random_texts(spark, max_states):
    rng = random.Random(1)

    def generate_random_text(num_words):
        vocabulary = ["a", "A", "ab", "b", "é", "É", "7", "鮭🐟"]
        separators = [" ", ", ", "\n", "_", "\0"]
        return "".join(
            rng.choice(vocabulary) + rng.choice(separators) for _ in range(num_words)
        )

    items = [(n, generate_random_text(rng.randint(2, 9))) for n in range(25)]
    items += [
        (30, None),
        (31, "?!"),
        (None, "x"),
        items[0],
        (1, "it s"),
        (100, generate_text(9, 1)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_random_text(rng.randrange(60)) for _ in range(80)),
    ]
    texts.append(f"{generate_text(20_000, 2)} {generate_text(4, 1)}")
    documents_df = create_documents_df(
        spark, [(None, text) for text in texts + texts[-20:]]
    )
    benchmark_df = rows_to_df(spark, items, ITEMS_SCHEMA)
    result_df = find_benchmark_text(
        documents_df, benchmark_df, window_words=4, max_states=max_states
    )
    rows = collect_dicts(result_df)

    assert len(rows) == len(texts) + 20
    for row in rows:
        words, (matched_indices, item_ids) = find_words(
            row["text"]
        ), brute_force_contamination(row["text"], items, 4)
        assert (row["n_words"], row["n_hit"]) == (len(words), len(matched_indices))
        assert (row["item_ids"], row["contaminated"]) == (
            item_ids,
            bool(matched_indices),
        )
        word_ranges = [
            range(span["first_word"], span["end_word"]) for span in row["spans"]
        ]
        assert [index for word_range in word_ranges for index in word_range] == sorted(
            matched_indices
        )
        offsets = [
            (words[word_range[0]].start(), words[word_range[-1]].end())
            for word_range in word_ranges
        ]
        assert [(span["start"], span["end"]) for span in row["spans"]] == offsets


def test_matches_each_benchmark_field_and_preserves_conflicting_columns(spark):
    schema = "item_id string, question string, answer string"
    benchmark_df = rows_to_df(
        spark, [("q1", "Which fish digs redds?", "The female salmon")], schema
    )
    texts = [
        "WHICH fish... digs redds",
        "the Female salmon!",
        "digs redds the female",
        "salmons",
    ]
    documents_df = corpora.add_conflicting_columns(
        create_documents_df(spark, enumerate(texts)), "n_hit", "_earlier"
    )
    clean_rows = collect_dicts(
        drop_contaminated(documents_df, benchmark_df, fields=["question", "answer"])
    )
    assert (
        sorted(row["doc_id"] for row in clean_rows) == [2, 3]
        and list(clean_rows[0]) == documents_df.columns
    )
    corpora.assert_columns_preserved(clean_rows, "n_hit", "_earlier")


def test_5mb_benchmark_uses_single_automaton_and_single_pass(spark):
    rng = random.Random(1)
    vocabulary = corpora.words(30_000, 1)
    items = [(n, " ".join(rng.choices(vocabulary, k=70))) for n in range(10_000)]
    assert sum(len(text.encode()) for _, text in items) > 5_000_000
    passages = {
        n: " ".join(items[n][1].split()[n % 59 :][:12]) for n in range(0, 10_000, 97)
    }
    documents_df = create_documents_df(
        spark, [(n, f"🐟 zz, {text}! zz") for n, text in passages.items()]
    )
    result_df = find_benchmark_text(
        documents_df, rows_to_df(spark, items, ITEMS_SCHEMA)
    )

    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Join" not in plan
    expected = [(n, [str(n)], [6], [6 + len(text)]) for n, text in passages.items()]
    assert_same_rows(
        result_df.select("doc_id", "item_ids", "spans.start", "spans.end"), expected
    )


def test_handles_empty_benchmark_or_corpus(spark):
    result_df = find_benchmark_text(
        create_documents_df(spark, [(1, "a b")]), rows_to_df(spark, [], ITEMS_SCHEMA)
    )
    assert tuple(result_df.first()) == (1, "a b", 2, 0, [], [], False)
    benchmark_df = rows_to_df(spark, [(1, "a")], ITEMS_SCHEMA)
    assert (
        collect_dicts(find_benchmark_text(create_documents_df(spark, []), benchmark_df))
        == []
    )


def test_matches_sql_on_sample_corpus(spark, sample_folder):
    corpora.assert_matches_sql(spark, benchmark_overlap, sample_folder)
