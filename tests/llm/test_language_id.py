"""Test the CNN against numerical gradients and the language classifier against held-out labels."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from creektally.llm import byte_cnn, language_id
from creektally.llm.language_id import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from creektally.llm.queries import predicted_languages
from tests.comparing import collect_rows
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    create_documents_df,
    generate_language_text,
)
from tests.records import rows_to_df

LABELLED_SCHEMA = "text string, lang string"
EXAMPLES = [
    (generate_language_text(lang, 30, n), lang)
    for lang in corpora.LANGUAGES
    for n in range(40)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_examples = [(None, "none"), ("123", "digits"), ("unlabelled words", None)]
    return fit_language_model(
        rows_to_df(spark, EXAMPLES + invalid_examples, LABELLED_SCHEMA), steps=150
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = byte_cnn.Weights(*map(np.float64, byte_cnn.init_weights(rng, 2, 3)))
    windows = rng.integers(256, size=(5, byte_cnn.WINDOW_BYTES), dtype=np.uint8)
    labels = rng.integers(3, size=5)

    def compute_loss(name, delta):
        perturbed_weights = weights._replace(**{name: getattr(weights, name) + delta})
        return -np.log(
            byte_cnn.predict_probabilities(perturbed_weights, windows)[range(5), labels]
        ).mean()

    for name, gradient in (
        byte_cnn.compute_gradient(weights, windows, labels)._asdict().items()
    ):
        delta = 1e-7 * rng.normal(size=gradient.shape)
        if name == "filters":
            assert not gradient[weights.filters == 0].any()
            delta *= weights.filters != 0
        assert compute_loss(name, delta) - compute_loss(name, -delta) == pytest.approx(
            2 * (gradient * delta).sum(), 1e-4
        )


def test_forward_pass_matches_loop_reference():
    rng = np.random.default_rng(2)
    text = f"É {generate_language_text('up', 60, 1)}".title().encode()
    weights = byte_cnn.init_weights(rng, 2, 3)
    weights = weights._replace(
        filter_bias=rng.normal(size=8), output_bias=rng.normal(size=3)
    )
    input_bytes = b" " + text.lower()
    stride = byte_cnn.WINDOW_BYTES - max(byte_cnn.FILTER_WIDTHS) + 1

    def compute_feature(window, filter_index):
        width = byte_cnn.FILTER_WIDTHS[filter_index // 2]
        kernel = weights.filters[:, filter_index].reshape(-1, byte_cnn.EMBEDDING_SIZE)
        responses = (
            sum(
                weights.embedding[window[position + offset]] @ kernel[offset]
                for offset in range(width)
            )
            for position in range(stride)
        )
        return max(0, max(responses) + weights.filter_bias[filter_index])

    expected = np.zeros(3)
    for start in range(0, len(input_bytes), stride):
        window = input_bytes[start:] + byte_cnn.PADDING * byte_cnn.WINDOW_BYTES
        exp_logits = np.exp(
            [compute_feature(window, n) for n in range(8)] @ weights.output
            + weights.output_bias
        )
        expected += (
            exp_logits
            / exp_logits.sum()
            * len(input_bytes[start : start + stride])
            / len(input_bytes)
        )
    assert byte_cnn.classify(weights, [b"other", text])[1] == pytest.approx(
        expected, abs=1e-5
    )


@pytest.mark.parametrize("length", [0, 1, 123, 124, 125, 1_000])
def test_windows_cover_every_byte_once(length):
    text = bytes(97 + n % 26 for n in range(length))
    chunks = (
        window[:size].tobytes() for window, size in zip(*byte_cnn.windows_of(text))
    )
    assert b"".join(chunks) == b" " + text


def test_prediction_uses_full_text(spark, model):
    texts = [generate_language_text(lang, 6, 100) for lang in corpora.LANGUAGES]
    texts.append(
        f"{generate_language_text('up', 10_000, 1)} {generate_language_text('down', 30_000, 2)}"
    )
    rows = collect_dicts(
        identify_languages(create_documents_df(spark, enumerate(texts)), model)
    )
    assert [row["lang_pred"] for row in rows] == [*corpora.LANGUAGES, "down"]
    assert rows[-1]["score"] == pytest.approx(0.75, abs=0.03)


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark, model):
    assert model.languages == sorted(corpora.LANGUAGES)
    documents_df = create_documents_df(
        spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]
    )
    rows = collect_dicts(
        identify_languages(
            corpora.add_conflicting_columns(documents_df, "lang", "score"), model
        )
    )
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        if any(char.isalpha() for char in row["text"] or ""):
            assert row["lang_pred"] in model.languages and 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)
    corpora.assert_columns_preserved(rows, "lang")


def test_drops_mixed_language_and_non_alphabetic_texts(spark, model):
    mixed_text = " ".join(
        generate_language_text(lang, 300, 1) for lang in corpora.LANGUAGES
    )
    documents_df = create_documents_df(
        spark, enumerate([generate_language_text("up", 9, 1), mixed_text, "42", None])
    )
    identified_rows = collect_dicts(
        drop_unidentified(
            corpora.add_conflicting_columns(documents_df, "score"), model, 0.5
        )
    )
    assert [row["doc_id"] for row in identified_rows] == [0]
    corpora.assert_columns_preserved(identified_rows, "score")


def test_drops_unseen_scripts_and_gibberish_but_keeps_valid_documents(
    spark, sample_folder
):
    documents_df = spark.read.parquet(f"{sample_folder}/documents.parquet")
    model = fit_language_model(documents_df.filter("doc_id % 2 = 0"))
    # Synthetic sentences in scripts absent from the corpus, plus random letter sequences.
    unknown_texts = [
        "Рыба идёт вверх по реке осенью. ",
        "秋になると鮭が川を上ります。",
        "يصعد السمك النهر في الخريف. ",
    ]
    unknown_texts += ["qzx wvk jjj kkk ", "sdkfj ghqwpo zmxncv lkjasd "]
    unknown_df = create_documents_df(
        spark, enumerate(text * 9 for text in unknown_texts)
    )
    assert drop_unidentified(unknown_df, model, 0).isEmpty()
    labels_df = spark.read.parquet(f"{sample_folder}/labels.parquet")
    high_quality_df = documents_df.join(
        labels_df.filter("quality = 1 AND doc_id % 2 = 1"), "doc_id", "left_semi"
    )
    assert (
        drop_unidentified(high_quality_df, model, 0).count()
        == high_quality_df.count()
        > 50
    )


def collect_sample(spark, rows, max_examples):
    sample_df = language_id._sample_training_examples(
        rows_to_df(spark, rows, LABELLED_SCHEMA).repartition(3), max_examples
    )
    return sorted(collect_rows(sample_df.select("text", "lang")))


def test_sample_is_bounded_and_invariant_to_order_and_duplicates(spark):
    sample = collect_sample(spark, [*EXAMPLES, ("rare", "rare")], 19)
    assert len(sample) == 19 and len({lang for _, lang in sample}) == 4
    assert (
        collect_sample(
            spark, [("rare", "rare"), *EXAMPLES[::-1], *EXAMPLES[:1] * 99], 19
        )
        == sample
    )


def test_sample_balances_languages_and_selects_lowest_hashes(spark):
    labelled_df = spark.range(30_000).selectExpr(
        "concat('w', id) text", "string(id % 10 = 0) lang"
    )
    all_hashes = sorted(collect_rows(labelled_df.select("lang", F.xxhash64("text"))))
    sampled_hashes = sorted(
        collect_rows(
            language_id._sample_training_examples(labelled_df, 2_000).select(
                "lang", "draw"
            )
        )
    )
    for language, count in Counter(lang for lang, _ in sampled_hashes).items():
        lowest_hashes = [row for row in all_hashes if row[0] == language][:count]
        assert 900 < count < 1_100 and set(lowest_hashes) <= set(sampled_hashes)


def test_sample_keeps_all_rows_within_limit_regardless_of_language_count(spark):
    rows = [*EXAMPLES, *(("word", f"language {n}") for n in range(1_100))]
    assert collect_sample(spark, rows, len(rows)) == sorted(rows)


def test_training_windows_span_entire_long_text(spark):
    text = " ".join(f"w{n}" for n in range(100_000, 200_000))
    sample_df = language_id._sample_training_examples(
        rows_to_df(spark, [(text, "numbers")], LABELLED_SCHEMA), 10
    )
    ((_, windows),) = language_id._collect_training_windows(sample_df, steps=50)
    assert len(set(re.findall(rb"w1(\d\d)", windows))) == 100


@pytest.mark.parametrize(
    ("examples", "verdict"), [([], ("und", 0)), ([("a", "xx")], ("xx", 1))]
)
def test_handles_fewer_than_two_languages(spark, examples, verdict):
    model = fit_language_model(rows_to_df(spark, examples, LABELLED_SCHEMA), steps=2)
    assert (
        identify_languages(create_documents_df(spark, [(1, "word")]), model).first()[
            2:4
        ]
        == verdict
    )
    assert (
        collect_dicts(identify_languages(create_documents_df(spark, []), model)) == []
    )
    filtered_df = drop_unidentified(
        create_documents_df(spark, enumerate(["word", "42", None])), model, 0.5
    )
    assert collect_dicts(filtered_df) == [{"doc_id": 0, "text": "word"}]


def test_training_excludes_held_out_and_null_id_documents(spark, tmp_path):
    held_out_id = next(n for n in range(99) if zlib.crc32(b"%d" % n) % 5 == 0)
    train_id = next(n for n in range(99) if zlib.crc32(b"%d" % n) % 5)
    languages = list(corpora.LANGUAGES)
    texts = [generate_language_text(lang, 30, 1) for lang in languages]
    documents = pa.table(
        {"doc_id": [train_id, held_out_id, None], "text": texts, "lang": languages}
    )
    rows = collect_dicts(
        predicted_languages(spark, corpora.write_corpus(tmp_path, documents=documents))
    )
    assert {r["doc_id"]: r["held_out"] for r in rows} == {
        train_id: False,
        held_out_id: True,
        None: None,
    }
    assert {row["lang_pred"] for row in rows} == {languages[0]}


def test_held_out_accuracy(spark, sample_folder):
    true_labels = {
        row["doc_id"]: row["lang"] for row in corpora.stored(sample_folder, "documents")
    }
    rows = collect_dicts(predicted_languages(spark, sample_folder))
    assert sorted(row["doc_id"] for row in rows) == sorted(true_labels)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    assert (
        np.mean(
            [r["lang_pred"] == true_labels[r["doc_id"]] for r in rows if r["held_out"]]
        )
        > 0.98
    )
