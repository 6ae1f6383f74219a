"""Removing runs of lines that occurred earlier in the corpus, with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creektally.execution import materialize, release
from creektally.llm.columns import (
    document_key,
    evaluate_once,
    transform_texts,
    unique_column_name,
    with_struct_fields,
)
from creektally.llm.key_filter import filter_possible_matches, sparse_left_join
from creektally.llm.remnants import find_near_copies_of_sources
from creektally.operators.joins import skew_safe_join

_TRIM_CHARS = " \t\r"
_SPANS_TYPE = "array<struct<start:int,end:int>>"


def remove_repeated_lines(
    documents: DataFrame, window_lines: int = 3, copy_similarity: float | None = None
) -> DataFrame:
    """Cut from ``text`` every line that is covered by a later occurrence of a window.

    A window is ``window_lines`` consecutive lines, compared without outer spaces, tabs and carriage
    returns. Blank lines do not count towards it, but go with a window that encloses them. The first
    occurrence is the one with the smallest ``doc_id`` (null last, ties by a hash of the text) and
    then the smallest line number, so repeats within one document go too.

    Adds ``n_lines`` (before the cut), ``n_removed`` and ``removed``, the merged ranges of line
    numbers, from 0 and without their end. Every row stays, even if no line does. A text with too
    few lines for a window is unchanged; null stays null and has no lines. Rows that repeat both id
    and text are one document and get the same result. Input columns that have one of the three
    names are replaced.

    With ``copy_similarity``, a document loses all its lines if its five-word shingles are at least
    that similar to those of an earlier one that a window of it came from. See ``remnants``.
    """
    if window_lines < 1:
        raise ValueError("A window needs at least one line")
    key = unique_column_name(documents, "_document")
    spans = unique_column_name(documents, "_spans")
    repeats = _find_repeated_spans(documents, window_lines, copy_similarity).toDF(
        key, spans
    )
    marked = sparse_left_join(documents.withColumn(key, document_key()), repeats, key)
    removed = F.coalesce(spans, F.array().cast(_SPANS_TYPE))
    return with_struct_fields(
        marked,
        evaluate_once(_split_lines(), lambda lines: _remove_spans(lines, removed)),
    ).drop(key, spans)


def drop_repeated_lines(
    documents: DataFrame,
    window_lines: int = 3,
    min_share: float = 0.0,
    copy_similarity: float | None = None,
) -> DataFrame:
    """The documents with their own columns and cut texts, less those that the cut leaves blank.

    A document that keeps less than ``min_share`` of its characters goes too.
    """

    def cut(rows: DataFrame) -> DataFrame:
        sized = rows.withColumn("before", F.length("text"))
        shortened = remove_repeated_lines(sized, window_lines, copy_similarity)
        enough = F.col("text").rlike(r"\S") & (
            F.length("text") >= min_share * F.col("before")
        )
        return shortened.filter((F.col("n_removed") == 0) | enough)

    return transform_texts(documents, cut)


def _find_repeated_spans(
    documents: DataFrame, window_lines: int, copy_similarity: float | None
) -> DataFrame:
    """Per document that repeats anything, the ranges of lines to remove. A null end is the last."""
    hashed = evaluate_once(
        _non_blank_lines(), lambda lines: _hash_windows(lines, window_lines)
    )
    windows = materialize(
        documents.select(document_key().alias("document"), F.inline(hashed))
    )
    place = F.struct("document", "start")
    repeated = materialize(
        windows.groupBy("window")
        .agg(F.min(place).alias("first"), F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    suspects = filter_possible_matches(windows, repeated, "window")
    matched = skew_safe_join(
        suspects, repeated, ["window"], spread_by=place, row_counts="occurrences"
    )
    # A document has fewer windows than lines, so this list is no larger than its text.
    covered = F.array_sort(F.collect_set(F.struct("start", "end")))
    gathered = [covered.alias("spans")]
    if copy_similarity is not None:
        gathered.append(F.collect_set("first.document").alias("lenders"))
    later = matched.filter(place != F.col("first")).groupBy("document").agg(*gathered)
    spans = materialize(
        later.withColumn("spans", evaluate_once(F.col("spans"), _merged))
    )
    release(windows, repeated)
    return (
        spans
        if copy_similarity is None
        else _expand_spans_for_near_copies(spans, documents, copy_similarity)
    )


def _expand_spans_for_near_copies(
    spans: DataFrame, documents: DataFrame, similarity: float
) -> DataFrame:
    """A lender of the same text is the document itself, or else has covered all of it already."""
    lent = spans.select("document", F.explode("lenders").alias("lender"))
    loans = lent.filter("lender.text_hash != document.text_hash")
    everything = F.array(F.struct(F.lit(0), F.lit(None))).cast(_SPANS_TYPE)
    copies = find_near_copies_of_sources(documents, loans, similarity).withColumn(
        "everything", everything
    )
    marked = spans.join(copies, "document", "left")
    return materialize(
        marked.select("document", F.coalesce("everything", "spans").alias("spans"))
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _non_blank_lines() -> Column:
    def numbered(line: Column, number: Column) -> Column:
        return F.struct(
            number.alias("number"), F.btrim(line, F.lit(_TRIM_CHARS)).alias("content")
        )

    return F.filter(
        F.transform(_split_lines(), numbered), lambda line: line["content"] != ""
    )


def _hash_windows(lines: Column, size: int) -> Column:
    """Each window's range of line numbers and its hash, which has 128 bits to rule out chance."""

    def window(first: Column, index: Column) -> Column:
        contents = [lines[index + step]["content"] for step in range(size)]
        halves = (
            F.xxhash64(F.lit(half), *contents).alias(half) for half in ("high", "low")
        )
        return F.struct(
            F.struct(*halves).alias("window"),
            first["number"].alias("start"),
            (lines[index + size - 1]["number"] + 1).alias("end"),
        )

    return F.transform(
        F.slice(lines, 1, F.greatest(F.size(lines) - size + 1, F.lit(0))), window
    )


def _merged(spans: Column) -> Column:
    """Join ranges that touch or overlap. Both their starts and their ends ascend."""

    def apart(before: Column, after: Column) -> Column:
        return F.coalesce(before["end"] < after["start"], F.lit(True))

    opening = F.filter(spans, lambda span, index: apart(F.get(spans, index - 1), span))
    closing = F.filter(spans, lambda span, index: apart(span, F.get(spans, index + 1)))
    return F.arrays_zip(opening["start"], closing["end"]).cast(_SPANS_TYPE)


def _remove_spans(lines: Column, spans: Column) -> Column:
    def closed(span: Column) -> Column:
        return span.withField("end", F.coalesce(span["end"], n_lines))

    n_lines = F.coalesce(F.array_size(lines), F.lit(0))
    removed = F.transform(spans, closed)
    between = F.zip_with(
        F.array_prepend(removed["end"], 0),
        F.array_append(removed["start"], n_lines),
        lambda start, end: F.slice(lines, start + 1, end - start),
    )
    n_removed = F.aggregate(
        removed, F.lit(0), lambda n, span: n + span["end"] - span["start"]
    )
    return F.struct(
        F.array_join(F.flatten(between), "\n").alias("text"),
        n_lines.alias("n_lines"),
        n_removed.alias("n_removed"),
        removed.alias("removed"),
    )
