"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve their input columns, regardless of name. Every stage processes texts
without truncation and returns an empty result for empty input.
``python corpus_pipeline.py DATA OUT`` runs all stages and writes the assembled sequences.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creektally.execution import (
    materialize_with_cleanup,
    release,
    releasing_working_tables,
)
from creektally.llm.decontamination import drop_contaminated
from creektally.llm.language_id import drop_unidentified, fit_language_model
from creektally.llm.line_dedup import drop_repeated_lines
from creektally.llm.minhash import MinHash
from creektally.llm.near_dedup import drop_near_duplicates
from creektally.llm.packing import assemble_sequences, pack_documents
from creektally.llm.queries import read_corpus_table
from creektally.session import build_session
from creektally.sources.datasets import require_empty_path, write_dataset


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the labeled languages.

    Drops other scripts, gibberish, evenly mixed languages, null texts and texts with no letters.
    Rows are classified by text only, so ids, duplicates and a row's own label (even if null) do not
    matter. If the corpus has no labels, only texts with no letters are dropped.
    """
    return drop_unidentified(
        docs, fit_language_model(docs), min_score=0.5, min_familiarity=0.5
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line spans without leaving fragments of near-duplicate documents.

    A document is dropped entirely if less than 20% of it remains, or if it is a near duplicate of
    a removed span's source document, since the next stage would not detect the leftover fragment.
    Each span is kept in the document with the smallest id (nulls last, ties broken by text hash).
    Duplicate rows are trimmed identically. Null and empty texts pass through unchanged.
    """
    deduped = drop_repeated_lines(
        docs, window_lines=3, min_share=0.2, copy_similarity=0.8
    )
    if "n_chars" not in docs.columns:
        return deduped
    return deduped.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of near duplicates.

    The document with the smallest id is kept (nulls last, ties broken by text hash). Duplicate rows
    are reduced to one. Null and empty texts never match another text and are always kept.
    """
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item.

    Rows are matched on text only, so ids and duplicates do not matter. Null and empty texts are kept.
    """
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window_words=10
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks and assign each to a sequence of at most 2,048 tokens.

    Every row is packed, including duplicate rows and rows with null or non-unique ids. A null or
    empty text produces only the end-of-document token.
    """
    # Limit the word cache because the earlier stages leave little free executor memory.
    return pack_documents(docs, capacity=2048, cached_words=40_000)


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = materialize_with_cleanup(stage, spark, docs, sf_dir)
        release(docs)
        docs = result
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Clean and pack a corpus for training."
    )
    parser.add_argument(
        "data", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="the new folder that receives the sequences")
    args, spark = parser.parse_args(), build_session()
    require_empty_path(spark, args.out)
    with releasing_working_tables():
        write_dataset(assemble_sequences(run(spark, args.data)), args.out)


if __name__ == "__main__":
    main()
