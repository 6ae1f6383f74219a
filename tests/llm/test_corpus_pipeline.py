"""Test the pipeline on a synthetic corpus with documents for each filtering stage to remove."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from creektally.execution import materialize
from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import collect_dicts, generate_language_text

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
    }
)
BENCHMARK_TEXT = generate_language_text("up", 25, 900)


def write_pipeline_corpus(corpus_dir, texts):
    rows = [
        {"doc_id": doc_id, "text": text, "lang": lang, "n_chars": text and len(text)}
        for doc_id, (text, lang) in texts.items()
    ]
    benchmark = pa.table({"item_id": [1], "text": [BENCHMARK_TEXT]})
    documents = pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA)
    return corpora.write_corpus(corpus_dir, documents=documents, benchmark=benchmark)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    footer = "\n".join(generate_language_text("up", 20, 800 + n) for n in range(3))
    lines = [generate_language_text("up", 12, 700 + n) for n in range(20)]
    paragraphs = [generate_language_text("up", 40, 750 + n) for n in range(6)]
    languages = list(corpora.LANGUAGES) * 10
    texts = {
        n: (generate_language_text(lang, 120, n), lang)
        for n, lang in enumerate(languages)
    }
    injected_texts = {
        40: None,
        41: "404 404 404",
        42: "рыба идёт вверх по реке " * 9,
        43: "qzx wvk jjj kkk " * 9,
        50: f"{generate_language_text('up', 50, 50)}\n{footer}",
        51: f"{generate_language_text('up', 50, 51)}\n{footer}",
        52: footer,
        53: "\n".join(lines),
        54: "\n".join([*lines[:9], f"{lines[9]} abc", *lines[10:]]),
        55: "\n".join(paragraphs),
        56: "\n".join([*paragraphs[:3], f"{paragraphs[3]} abc", *paragraphs[4:]]),
        60: texts[0][0],
        61: texts[0][0] + " abc",
        70: f"{generate_language_text('up', 50, 70)} {BENCHMARK_TEXT.upper()}",
    }
    corpus_dir = write_pipeline_corpus(
        tmp_path, texts | {n: (text, "up") for n, text in injected_texts.items()}
    )
    conflicting_columns = "score", "n_removed", "contaminated"
    documents_df = corpora.add_conflicting_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"), *conflicting_columns
    )

    remaining_ids = {*texts, *injected_texts}
    dropped_ids_by_stage = [{40, 41, 42, 43}, {52, 54, 56}, {60, 61}, {70}]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        result_df = materialize(stage(spark, documents_df, corpus_dir))
        rows = {row["doc_id"]: row for row in collect_dicts(result_df)}
        remaining_ids -= dropped_ids
        assert result_df.dtypes == documents_df.dtypes and set(rows) == remaining_ids
        documents_df = result_df
    corpora.assert_columns_preserved(rows.values(), *conflicting_columns)
    assert rows[50]["text"] == injected_texts[50] and rows[51][
        "text"
    ] == generate_language_text("up", 50, 51)
    assert all(row["n_chars"] == len(row["text"]) for row in rows.values())
    pieces = collect_dicts(corpus_pipeline.packing(spark, documents_df, corpus_dir))
    assert {piece["doc_id"] for piece in pieces} == remaining_ids


def make_edge_case_rows():
    shared_lines = "\n".join(
        generate_language_text("up", 20, 600 + n) for n in range(3)
    )
    unique_texts = [generate_language_text("up", 60, 610 + n) for n in range(5)]
    return {
        "first": (1, f"{unique_texts[0]}\n{shared_lines}"),
        "repeated": (1, f"{unique_texts[0]}\n{shared_lines}"),
        "tied": (1, unique_texts[1]),
        "unnamed": (None, f"{unique_texts[2]}\n{shared_lines}"),
        "unnamed copy": (None, f"{unique_texts[1]} abc"),
        "very long": (
            2,
            f"{generate_language_text('up', 150_000, 620)} {BENCHMARK_TEXT}",
        ),
        "null": (3, None),
        "empty": (4, ""),
    }


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.language_id, {"null", "empty"}),
        (corpus_pipeline.line_dedup, set()),
        (corpus_pipeline.near_dedup, {"repeated", "unnamed copy"}),
        (corpus_pipeline.decontamination, {"very long"}),
    ],
)
def test_stages_handle_duplicates_null_ids_and_long_text(
    spark, tmp_path, stage, dropped
):
    rows = make_edge_case_rows()
    documents_df = corpora.create_documents_df(spark, rows.values()).withColumn(
        "lang", F.lit("up")
    )
    if stage is corpus_pipeline.line_dedup:
        rows["unnamed"] = None, rows["unnamed"][1].partition("\n")[0]
    expected = [(*row, "up") for name, row in rows.items() if name not in dropped]
    assert_same_rows(
        stage(spark, documents_df, write_pipeline_corpus(tmp_path, {})), expected
    )


def test_packing_preserves_all_edge_case_rows(spark, tmp_path):
    rows = make_edge_case_rows().values()
    pieces_df = corpus_pipeline.packing(
        spark, corpora.create_documents_df(spark, rows), str(tmp_path)
    )
    assert_same_rows(
        pieces_df.filter("piece = 0").select("doc_id"), [row[:1] for row in rows]
    )
    assert pieces_df.filter("doc_id = 2").count() > 150_000 / 2048


@pytest.mark.parametrize(
    "texts",
    [{}, {1: ("one word", "up"), 2: ("one word", "up"), 3: (BENCHMARK_TEXT, "up")}],
)
def test_pipeline_end_to_end(spark, tmp_path, texts):
    pieces = collect_dicts(
        corpus_pipeline.run(spark, write_pipeline_corpus(tmp_path, texts))
    )
    assert [(piece["doc_id"], piece["length"]) for piece in pieces] == [(1, 3)] * bool(
        texts
    )
