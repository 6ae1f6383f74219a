"""Finding benchmark text in a corpus with one Aho-Corasick automaton and one pass per text."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creektally.execution import materialize
from creektally.functions.numbers import total
from creektally.llm.columns import (
    document_key,
    transform_texts,
    unique_column_name,
    utf8,
    with_struct_fields,
)
from creektally.llm.key_filter import sparse_left_join
from creektally.llm.tasks import make_arrow_udf, each
from creektally.llm.word_automaton import WordAutomaton, build_automaton
from creektally.operators.joins import union_by_name

# Lowercase ASCII letters, keep digits and non-ASCII bytes, and map all other bytes to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_WORD_PATTERN = r"[0-9A-Za-z[^\x00-\x7F]]+"

_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_SPANS_TYPE = f"array<struct<{', '.join(f'{name}:long' for name in _SPAN_FIELDS)}>>"
_MATCH_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}"
_ARROW_MATCH_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct({name: pa.int64() for name in _SPAN_FIELDS})),
    }
)


class _BenchmarkIndex(NamedTuple):
    """A benchmark's vocabulary, automaton, and per-window pattern and item, sorted by pattern."""

    vocabulary: dict[bytes, int]
    automaton: WordAutomaton
    patterns: np.ndarray
    owners: np.ndarray
    item_ids: list[str | None]

    def items_of(self, patterns: np.ndarray) -> set[str]:
        bounds = (
            self.patterns.searchsorted(np.unique(patterns), side)
            for side in ("left", "right")
        )
        item_indices = np.concatenate(
            [self.owners[start:end] for start, end in zip(*bounds)]
        )
        return {self.item_ids[i] for i in np.unique(item_indices)} - {None}


def find_benchmark_text(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = 10,
    max_states: int = 12_000_000,
) -> DataFrame:
    """Annotate each document with the word spans that match a window of a benchmark item.

    ``benchmark`` has an ``item_id`` and the text ``fields``, such as a question and an answer. A
    window is ``window_words`` consecutive words of one field, or the whole field if shorter. Words
    are split on non-alphanumeric ASCII characters, and ASCII letters match case-insensitively.

    Adds ``n_words``, ``n_hit``, ``item_ids`` (distinct, sorted as strings), ``contaminated`` and
    ``spans``. A span is a run of matched words, given as word indices and as code point offsets
    ``start`` and ``end`` into the original text, both zero-based and end-exclusive. Null text is
    treated as empty in both inputs. Items with a null id still match but are not listed. Rows are
    scanned independently, and existing columns with the same names are replaced.

    The automaton is broadcast and has at most one 16-byte state per word of each window. The
    default ``max_states`` fits about 8 MB of English. Larger benchmarks are hash-partitioned to
    fit, which costs one more pass per extra partition and gives the same result.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    spark = documents.sparkSession
    *prior_parts, last_part = _split_benchmark(
        benchmark, fields, window_words, max_states
    )
    key_col = unique_column_name(documents, "_document")
    prior_col = unique_column_name(documents, "_earlier")
    if prior_parts:
        matches = union_by_name(
            _find_matches(documents, part, window_words) for part in prior_parts
        )
        matches_by_doc = (
            matches.groupBy("document")
            .agg(F.collect_set("finding"))
            .toDF(key_col, prior_col)
        )
        with_prior = sparse_left_join(
            documents.withColumn(key_col, document_key()), matches_by_doc, key_col
        )
    else:
        with_prior = documents.withColumn(prior_col, _null_matches())
    index = spark.sparkContext.broadcast(_build_index(last_part, window_words))
    scanned = with_struct_fields(
        with_prior, _build_scan_column(spark, index, F.col(prior_col))
    )
    return scanned.withColumn("contaminated", F.col("n_hit") > 0).drop(
        key_col, prior_col
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the documents flagged by ``find_benchmark_text``, leaving the rest unchanged."""
    is_clean = ~F.col("contaminated")
    return transform_texts(
        documents,
        lambda df: find_benchmark_text(df, benchmark, **options).filter(is_clean),
    )


def _split_benchmark(
    benchmark: DataFrame, fields: Sequence[str], window_words: int, max_states: int
) -> list[DataFrame]:
    texts = F.explode(F.array(*map(utf8, fields))).alias("text")
    items = benchmark.select(F.col("item_id").cast("string"), texts).distinct()
    n_words = F.regexp_count(F.col("text").cast("string"), F.lit(_WORD_PATTERN)).cast(
        "long"
    )
    window_length = F.least(n_words, F.lit(window_words))
    n_states = items.agg(total((n_words - window_length + 1) * window_length)).first()[
        0
    ]
    n_parts = max(1, math.ceil(n_states / max_states))
    part_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts))
    return [items.filter(part_id == part) for part in range(n_parts)]


def _build_index(items: DataFrame, window_words: int) -> _BenchmarkIndex:
    vocabulary = defaultdict(count(1).__next__)
    table = items.toArrow()
    tokenized = (
        text.translate(_NORMALIZATION_TABLE).split() for text in each(table["text"])
    )
    word_ids, offsets = _concat_with_offsets(
        map(vocabulary.__getitem__, words) for words in tokenized
    )

    word_counts = np.diff(offsets)
    item_indices = np.repeat(np.arange(len(word_counts), dtype=np.int32), word_counts)
    lengths = np.minimum(word_counts, window_words)[item_indices]
    starts = np.flatnonzero(
        np.arange(len(word_ids)) + lengths <= offsets[item_indices + 1]
    )
    automaton, patterns = build_automaton(word_ids, starts, lengths[starts])
    order = patterns.argsort()
    windows = patterns[order].astype(np.int32), item_indices[starts[order]]
    return _BenchmarkIndex(
        dict(vocabulary), automaton, *windows, table["item_id"].to_pylist()
    )


def _concat_with_offsets(
    sequences: Iterable[Iterable[int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word ids, and the start offsets followed by the total length."""
    arrays = [
        np.zeros(0, np.int32),
        *(np.fromiter(word_ids, np.int32) for word_ids in sequences),
    ]
    return np.concatenate(arrays), np.cumsum(list(map(len, arrays)))


def _find_matches(
    documents: DataFrame, items: DataFrame, window_words: int
) -> DataFrame:
    """Find and materialize one benchmark partition's matches, so its broadcast can be destroyed."""
    spark = documents.sparkSession
    index = spark.sparkContext.broadcast(_build_index(items, window_words))
    match_result = _build_scan_column(spark, index, _null_matches()).alias("finding")
    scanned = documents.select(document_key().alias("document"), match_result)
    matches = materialize(scanned.filter("finding.n_hit > 0"))
    index.destroy()
    return matches


def _null_matches() -> Column:
    return F.lit(None).cast(f"array<struct<{_MATCH_SCHEMA}>>")


def _build_scan_column(
    spark: SparkSession, index: Broadcast, prior_col: Column
) -> Column:
    def scan(texts: pa.Array, prior_matches: pa.Array) -> pa.Array:
        normalized = [text.translate(_NORMALIZATION_TABLE) for text in each(texts)]
        rows = zip(
            normalized, _scan_texts(index.value, normalized), each(prior_matches)
        )
        results = [
            _build_match_result(text, *scanned, prior or [])
            for text, scanned, prior in rows
        ]
        return pa.array(results, _ARROW_MATCH_TYPE)

    return make_arrow_udf(spark, scan, _MATCH_SCHEMA)(utf8("text"), prior_col)


def _scan_texts(
    index: _BenchmarkIndex, texts: Sequence[bytes]
) -> Iterator[tuple[int, list, set[str]]]:
    """Yield the word count, matched word ranges and matched item ids for each text."""
    # Append an out-of-vocabulary sentinel to each text so matches cannot cross text boundaries.
    tokenized = ([*text.split(), b""] for text in texts)
    word_ids, offsets = _concat_with_offsets(
        map(index.vocabulary.get, words, repeat(0)) for words in tokenized
    )
    matches = np.hstack(
        [np.zeros((2, 0), np.int64), *index.automaton.occurrences(word_ids)]
    )
    positions, patterns = matches[:, matches[0].argsort()].astype(np.int32)
    bounds = positions.searchsorted(offsets).tolist()
    for offset, size, match_slice in zip(
        offsets, np.diff(offsets).tolist(), map(slice, bounds, bounds[1:])
    ):
        if match_slice.start == match_slice.stop:
            yield size - 1, [], set()
        else:
            ends = positions[match_slice] - offset + 1
            starts = ends - index.automaton.lengths(patterns[match_slice])
            yield size - 1, list(zip(starts.tolist(), ends.tolist())), index.items_of(
                patterns[match_slice]
            )


def _build_match_result(
    normalized: bytes,
    n_words: int,
    hits: list,
    item_ids: set,
    prior_matches: list[dict],
) -> tuple:
    for prior in prior_matches:
        item_ids.update(prior["item_ids"])
        hits += [(span["first_word"], span["end_word"]) for span in prior["spans"]]
    spans = _merged(hits)
    n_hit = sum(end - start for start, end in spans)
    return (
        n_words,
        n_hit,
        sorted(item_ids),
        _add_char_offsets(normalized, spans) if spans else [],
    )


def _merged(ranges: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _add_char_offsets(
    normalized: bytes, spans: list[list[int]]
) -> list[tuple[int, int, int, int]]:
    """Add code point offsets to word spans. Relies on normalization preserving byte positions."""
    data = np.frombuffer(normalized, np.uint8)
    in_word = data[data & 0xC0 != 0x80] != ord(" ")
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return [
        (start, end, boundaries[2 * start], boundaries[2 * end - 1])
        for start, end in spans
    ]
