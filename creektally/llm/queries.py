"""Predefined reports over a data folder, one for each operator that needs no additional input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creektally.execution import new_scratch_path
from creektally.functions.numbers import fractions
from creektally.llm.columns import utf8
from creektally.llm.decontamination import find_benchmark_text
from creektally.llm.language_id import fit_language_model, identify_languages
from creektally.llm.line_dedup import remove_repeated_lines
from creektally.llm.minhash import MinHash
from creektally.llm.mixing import plan_mix, compute_document_usage
from creektally.llm.near_dedup import group_near_duplicates
from creektally.llm.packing import split_into_pieces, place_pieces
from creektally.llm.sharding import assign_shards
from creektally.llm.token_counts import LINES, count_tokens
from creektally.llm.warc import archive_pages, restore_pages
from creektally.operators.ordering import with_row_number

# Source weights at the start, middle and end of a training run, for an increasing, a decreasing
# and a constant schedule. They average 3, 1 and 2 over the whole run.
_CURRICULUM_WEIGHTS = ((2.25, 2.875, 4), (1.75, 1.125, 0), (2, 2, 2))


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from a data folder."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in packed 2,048-token sequences, with a checksum."""
    pieces = split_into_pieces(
        read_corpus_table(spark, folder, "documents"), capacity=2048, end_id=0
    )
    return place_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document with previously seen three-line windows removed."""
    deduplicated = remove_repeated_lines(
        read_corpus_table(spark, folder, "documents"), window_lines=3
    )
    return deduplicated.select("doc_id", "text", "n_lines", "n_removed")


def archived_pages(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Archive all pages as WARC files, then read them back and summarize each page's payload."""
    out = out or new_scratch_path(spark, "warc")
    archive_pages(read_corpus_table(spark, folder, "pages"), out, min_revisit_bytes=100)
    return restore_pages(spark, out).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-line token counts, which sum to the document total. Empty text is one line."""
    token_counts = count_tokens(
        read_corpus_table(spark, folder, "documents"), LINES, rule="most"
    )
    lines = token_counts.select(
        "doc_id", "n_tokens", F.posexplode("sections").alias("line", "section")
    )
    return lines.select(
        "doc_id",
        "line",
        "section.start",
        "section.end",
        "section.n_tokens",
        "section.n_crossing",
        F.col("n_tokens").alias("document_tokens"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a 0.8 similarity threshold."""
    documents = read_corpus_table(spark, folder, "documents")
    return group_near_duplicates(documents, MinHash(shingle_words=4, threshold=0.8))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's matched words and benchmark items, based on 10-gram overlap."""
    documents = read_corpus_table(spark, folder, "documents")
    benchmark = read_corpus_table(spark, folder, "benchmark")
    return find_benchmark_text(documents, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.array_size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's position in eight shards balanced by bytes, with a text checksum."""
    return assign_shards(
        read_corpus_table(spark, folder, "documents"), shards=8
    ).select(
        "doc_id",
        "size",
        F.crc32(utf8("text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using a model trained with one of five folds held out.

    Documents with a null id have no fold, so they are excluded from training and their
    ``held_out`` is null.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    documents = read_corpus_table(spark, folder, "documents").withColumn(
        "held_out", fold == 0
    )
    model = fit_language_model(documents.filter(~F.col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def curriculum_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document is used, and when, in a run of 1.5 times the corpus size.

    Increasing, decreasing and constant weight schedules are assigned to sources round-robin in name
    order. Each source is capped at two epochs.
    """
    documents = read_corpus_table(spark, folder, "documents")
    sources = with_row_number(documents.select("source").distinct(), ["source"])
    schedule_index = ((F.col("row_no") - 1) % len(_CURRICULUM_WEIGHTS)).cast("int")
    schedule = sources.withColumn(
        "weights", F.array(*map(fractions, _CURRICULUM_WEIGHTS))[schedule_index]
    )
    return compute_document_usage(
        plan_mix(documents, schedule, knots=(0, 0.5, 1), budget=1.5, max_epochs=2)
    )
