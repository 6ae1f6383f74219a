"""Test curriculum mixing against a reference budget allocation and numerically integrated weights."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException

from creektally.llm.mixing import (
    build_mixed_texts,
    plan_mix,
    build_schedule,
    compute_document_usage,
)
from creektally.llm.queries import curriculum_usage
from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_dicts, generate_text
from tests.records import rows_to_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
KNOTS = (0, 0.25, 0.6, 1)
WEIGHTS = {
    "web": (6, 4, 1, 1),
    "code": (0, 0, 3, 9),
    "rare": (5, 0, 0, 5),
    None: (1, 1, 1, 1),
}


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_budget_allocation(sizes, weights, budget, max_epochs):
    targets, remaining_budget = {}, budget * sum(sizes.values())
    while unallocated := [source for source in weights if source not in targets]:
        shares = {
            s: remaining_budget
            * weights[s]
            / sum(weights[other] for other in unallocated)
            for s in unallocated
        }
        capped = {
            s: max_epochs * sizes[s]
            for s in unallocated
            if shares[s] > max_epochs * sizes[s]
        }
        targets |= capped or shares
        remaining_budget -= sum(capped.values())
    return targets


def corpus(spark):
    rng = random.Random(1)
    sources = (
        ["web"] * 300 + ["code"] * 120 + ["rare"] * 8 + [None] * 60 + ["unplanned"] * 12
    )
    rows = [
        (n, generate_text(rng.randint(1, 30), n), source)
        for n, source in enumerate(sources)
    ]
    return rows, rows_to_df(spark, rows, DOCUMENTS_SCHEMA)


def test_targets_positions_and_order_match_schedule(spark, as_if_large):
    rows, documents_df = corpus(spark)
    mix = plan_mix(
        documents_df, build_schedule(spark, WEIGHTS), KNOTS, budget=1.4, max_epochs=2.5
    )
    sizes = Counter()
    grid = np.linspace(0, 1, 200_001)
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    cumulative_weights = {
        s: np.interp(grid, KNOTS, weights).cumsum() for s, weights in WEIGHTS.items()
    }
    weight_integrals = {
        source: np.trapezoid(weights, KNOTS) for source, weights in WEIGHTS.items()
    }
    targets = reference_budget_allocation(sizes, weight_integrals, 1.4, 2.5)
    planned_targets = {
        row["source"]: row["target"] for row in collect_dicts(mix.sources)
    }
    assert planned_targets == pytest.approx(targets | {"unplanned": 0})
    assert [s for s in targets if targets[s] == 2.5 * sizes[s]] == ["rare", "code"]

    draws = sorted(collect_dicts(mix.draws), key=lambda row: row["step"])
    assert [row["step"] for row in draws] == list(range(1, len(draws) + 1))
    assert draws == sorted(draws, key=lambda row: row["position"])
    sampled_words, draw_counts = Counter(), Counter()
    for row in draws:
        source = row["source"]
        assert (row["drawn_before"], row["epoch"]) == (
            sampled_words[source],
            draw_counts[row["row"]],
        )
        assert row["epoch"] == sampled_words[source] // sizes[source]
        weight_fraction = (
            np.interp(row["position"], grid, cumulative_weights[source])
            / cumulative_weights[source][-1]
        )
        midpoint_fraction = (sampled_words[source] + row["words"] / 2) / int(
            targets[source] + 0.5
        )
        assert weight_fraction == pytest.approx(midpoint_fraction, abs=1e-4)
        sampled_words[source] += row["words"]
        draw_counts[row["row"]] += 1
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)
    assert sum(row["words"] < row["size"] for row in draws) <= len(targets)


def test_text_order_depends_on_seed_and_not_partitioning(spark):
    def run_mix(df, seed):
        mix = plan_mix(df, build_schedule(spark, WEIGHTS), KNOTS, seed=seed)
        texts_df = build_mixed_texts(df, mix)
        corpora.assert_no_python_udfs(texts_df)
        return collect_dicts(texts_df), sorted(
            collect_dicts(mix.draws), key=lambda row: row["step"]
        )

    rows, documents_df = corpus(spark)
    text_rows, draws = run_mix(documents_df, 0)
    assert [row["step"] for row in text_rows] == [row["step"] for row in draws]
    for text_row, draw in zip(text_rows, draws):
        assert text_row["text"] == " ".join(
            split_words(rows[text_row["doc_id"]][1])[: draw["words"]]
        )
    assert (
        run_mix(documents_df.repartition(5), 0)[0]
        == text_rows
        != run_mix(documents_df, 1)[0]
    )


def test_handles_edge_cases_long_text_duplicates_and_conflicting_columns(spark):
    rows = [(None, text, "a") for text in EDGE_CASE_TEXTS * 2]
    rows += [
        (1, generate_text(100_000, 1), None),
        (1, "tied id", None),
        (2, "", "wordless"),
    ]
    documents_df = corpora.add_conflicting_columns(
        rows_to_df(spark, rows, DOCUMENTS_SCHEMA), "size", "row", "target"
    )
    schedule_df = build_schedule(
        spark, dict.fromkeys(["a", None, "wordless", "absent"], (1, 2))
    )
    mix = plan_mix(documents_df, schedule_df, budget=9, max_epochs=2)
    expected = [
        (doc_id, len(split_words(text)), 2 * len(split_words(text)))
        for doc_id, text, _ in rows
    ]
    assert_same_rows(
        compute_document_usage(mix).select("doc_id", "size", "taken"), expected
    )
    texts_df = build_mixed_texts(documents_df, mix).select("doc_id", "text", "source")
    assert_same_rows(texts_df, [row for row in rows * 2 if split_words(row[1])])


@pytest.mark.parametrize(
    ("rows", "weights"), [([], {"a": (1, 1)}), ([(1, "word", "a")], {})]
)
def test_handles_empty_corpus_or_schedule(spark, rows, weights):
    mix = plan_mix(
        rows_to_df(spark, rows, DOCUMENTS_SCHEMA), build_schedule(spark, weights)
    )
    assert [
        (row["target"], row["taken"])
        for row in collect_dicts(compute_document_usage(mix))
    ] == [(0, 0)] * len(rows)


@pytest.mark.parametrize(
    "weights", [[[1.0]], [[1.0, -1.0]], [[1.0, None]], [[1.0, 1.0]] * 2]
)
def test_invalid_schedule_raises_with_source_name(spark, weights):
    schedule_df = rows_to_df(
        spark, [("a", w) for w in weights], "source string, weights array<double>"
    )
    with pytest.raises(PySparkException, match="Source a needs one schedule of 2"):
        plan_mix(rows_to_df(spark, [(1, "word", "a")], DOCUMENTS_SCHEMA), schedule_df)


def test_usage_matches_reference_on_sample_corpus(spark, sample_folder):
    documents = corpora.stored(sample_folder, "documents")
    sizes = Counter()
    for row in documents:
        row["size"] = len(split_words(row["text"]))
        sizes[row["source"]] += row["size"]
    weights = {source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted(sizes))}
    targets = reference_budget_allocation(sizes, weights, 1.5, 2.0)

    usage_df = curriculum_usage(spark, sample_folder)
    corpora.assert_no_python_udfs(usage_df)
    source_stats = {source: (size, targets[source]) for source, size in sizes.items()}
    expected = [
        (row["doc_id"], row["size"], *source_stats[row["source"]]) for row in documents
    ]
    assert_same_rows(
        usage_df.select("doc_id", "size", "source_size", "target"), expected
    )
    sampled_words = defaultdict(int)
    for row in collect_dicts(usage_df):
        assert 0 <= row["taken"] <= 2 * row["size"]
        sampled_words[row["source"]] += row["taken"]
    assert sampled_words == pytest.approx(targets, abs=0.5)
