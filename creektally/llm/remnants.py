"""Distinguish near-duplicates from documents that just share a passage, using only Spark built-ins.

Line deduplication reduces a near-duplicate to its edited lines and the lines next to them. This
remnant no longer resembles the original, so downstream steps cannot detect it. Line deduplication
already tracks each passage's source document (``lender``), so no candidate search is needed.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creektally.execution import materialize, release
from creektally.functions.text import ascii_lower
from creektally.llm.columns import document_key, evaluate_once
from creektally.llm.key_filter import filter_possible_matches
from creektally.operators.joins import skew_safe_join

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def find_near_copies_of_sources(
    documents: DataFrame,
    source_pairs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Return the distinct ``document`` keys that are near-duplicates of any of their sources.

    ``source_pairs`` links each ``document`` to its sources (``lender``). A pair matches if its word
    shingle sets have a Jaccard similarity of at least ``threshold``. Text is ASCII-lowercased and
    split on ASCII whitespace. Text shorter than a shingle forms a single shingle, and null or blank
    text never matches. Duplicate rows count once and other columns are ignored.

    Shingle sets are shuffled only for pairs whose sizes can meet the threshold, so a book is never
    replicated to a million short notes that share its license text. Skewed source keys are salted.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold lies between 0 and 1"
        )
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()

    def meets_threshold(overlap: Column) -> Column:
        return denominator * overlap >= numerator * (
            F.col("size") + F.col("lent_size") - overlap
        )

    texts = documents.select(document_key().alias("document"), "text")
    # The generator blocks predicate pushdown, which would otherwise make Spark rehash the text.
    shingle_hashes = F.explode(F.array(_hash_shingles(shingle_words))).alias("shingles")
    shingle_sets = materialize(
        _prefilter_paired_documents(texts, source_pairs)
        .select("document", shingle_hashes)
        .withColumn("size", F.array_size("shingles").cast("long"))
        .filter("size > 0")
    )
    pair_sizes = _join_both_sides(source_pairs, shingle_sets, "size")
    candidates = materialize(
        pair_sizes.filter(meets_threshold(F.least("size", "lent_size")))
    )
    pair_shingles = _join_both_sides(
        candidates, _prefilter_paired_documents(shingle_sets, candidates), "shingles"
    )
    overlap = F.array_size(F.array_intersect("shingles", "lent_shingles")).cast("long")
    near_duplicates = materialize(
        pair_shingles.filter(evaluate_once(overlap, meets_threshold))
        .select("document")
        .distinct()
    )
    release(shingle_sets, candidates)
    return near_duplicates


def _hash_shingles(shingle_words: int) -> Column:
    """Return the 64-bit hashes of the distinct shingles in ``text``."""

    def hash_windows(words: Column) -> Column:
        starts = F.slice(
            words, 1, F.greatest(F.array_size(words) - shingle_words + 1, F.lit(1))
        )
        return F.transform(
            starts,
            lambda _, index: F.xxhash64(F.slice(words, index + 1, shingle_words)),
        )

    words = F.regexp_extract_all(ascii_lower("text"), F.lit(_WORD_PATTERN), 0)
    return F.array_distinct(
        evaluate_once(F.transform(words, lambda word: F.xxhash64(word)), hash_windows)
    )


def _prefilter_paired_documents(df: DataFrame, pairs: DataFrame) -> DataFrame:
    document_keys = pairs.select(
        F.explode(F.array("document", "lender")).alias("document")
    )
    return filter_possible_matches(df, document_keys, "document")


def _join_both_sides(
    pairs: DataFrame, shingle_sets: DataFrame, column: str
) -> DataFrame:
    """Join the document's ``column`` onto each pair, and its source's as ``lent_<column>``."""
    lookup = shingle_sets.select("document", column).dropDuplicates(["document"])
    joined = skew_safe_join(pairs, lookup, ["document"], spread_by="lender")
    return skew_safe_join(
        joined,
        lookup.toDF("lender", f"lent_{column}"),
        ["lender"],
        spread_by="document",
    )
