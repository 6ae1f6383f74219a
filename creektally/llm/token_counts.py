"""Count tokens per field or section by tokenizing each document once.

Tokenizing sections separately produces different tokens at the boundaries, so the counts would not
sum to the model's input length. Here each token of the full text is assigned to at most one section.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creektally.llm.columns import utf8, with_struct_fields
from creektally.llm.tasks import make_arrow_udf, each
from creektally.llm.tokenizing import span_encoder, vocabulary_path

LINES = re.compile(r"\n")
PARAGRAPHS = re.compile(r"\n\s*\n")
ATTRIBUTION_RULES = ("most", "first", "last")

_SECTION_NUMERIC_FIELDS = ("start", "end", "n_tokens", "n_crossing")
_SECTION_TYPE = f"struct<name:string, {', '.join(f'{name}:long' for name in _SECTION_NUMERIC_FIELDS)}>"
_RESULT_SCHEMA = f"n_tokens long, n_outside long, sections array<{_SECTION_TYPE}>"
_ARROW_SECTION_TYPE = pa.struct(
    {"name": pa.string()} | dict.fromkeys(_SECTION_NUMERIC_FIELDS, pa.int64())
)
_ARROW_RESULT_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "n_outside": pa.int64(),
        "sections": pa.list_(_ARROW_SECTION_TYPE),
    }
)


def count_tokens(
    documents: DataFrame,
    sections: Column | re.Pattern = LINES,
    rule: str = "most",
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize each ``text`` once and attribute its tokens to sections.

    ``sections`` is either a regex whose matches each end a section, or an array of (name, start,
    end) structs with zero-based, end-exclusive code point offsets. ``rule`` selects the section for
    a token that overlaps several: ``most`` (largest character overlap, with ties going to the
    earlier section), ``first`` or ``last``.

    Adds ``n_tokens``, ``n_outside`` (tokens that overlap no section) and ``sections``, replacing any
    input columns with those names. Each section has ``name``, ``start``, ``end``, ``n_tokens`` and
    ``n_crossing`` (tokens assigned to it by ``rule``).

    Explicit sections are sorted and clipped to the text. Overlaps belong to the earlier section, and
    null bounds default to the start or end of the text. Null text is treated as empty, and a null
    array yields no sections. Rows are processed independently.

    ``tokenizer_file`` is a ``.tiktoken`` or tokenizers JSON file accessible to all executors. It
    defaults to ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``. Special tokens are encoded as
    ordinary text.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"The rule must be one of {ATTRIBUTION_RULES}")
    path = tokenizer_file or vocabulary_path("byte_bpe_50k.tiktoken")
    pattern = sections if isinstance(sections, re.Pattern) else None
    spans_col = (F.lit(None) if pattern else sections).cast(
        "array<struct<name:string,s:long,e:long>>"
    )

    def count_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        results = []
        for text, spans in zip(map(bytes.decode, each(texts)), each(span_lists)):
            parts = (
                _split_sections(text, pattern)
                if pattern
                else _make_disjoint_sections(spans or [], len(text))
            )
            results.append(_attribute_tokens(*span_encoder(path)(text), parts, rule))
        return pa.array(results, _ARROW_RESULT_TYPE)

    count_udf = make_arrow_udf(documents.sparkSession, count_batch, _RESULT_SCHEMA)
    return with_struct_fields(documents, count_udf(utf8("text"), spans_col))


def count_field_tokens(
    df: DataFrame,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "most",
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Concatenate the fields into ``text`` and count tokens per field, treating nulls as empty."""
    values = [F.coalesce(F.col(field).cast("string"), F.lit("")) for field in fields]
    spans, start = [], F.lit(0)
    for field, value in zip(fields, values):
        spans.append(F.struct(F.lit(field), start, start + F.length(value)))
        start += F.length(value) + len(separator)
    text = F.concat_ws(separator, *values)
    documents = df.withColumns({"text": text, "sections": F.array(*spans)})
    return count_tokens(documents, F.col("sections"), rule, tokenizer_file)


def _split_sections(text: str, pattern: re.Pattern) -> list[tuple]:
    boundaries = [
        match.end() for match in pattern.finditer(text) if 0 < match.end() < len(text)
    ]
    return [
        (None, start, end)
        for start, end in zip([0, *boundaries], [*boundaries, len(text)])
    ]


def _make_disjoint_sections(spans: list[dict | None], text_length: int) -> list[tuple]:
    bounded_spans = [
        (span["name"], span["s"] or 0, text_length if span["e"] is None else span["e"])
        for span in filter(None, spans)
    ]
    sections, last_end = [], 0
    for name, start, end in sorted(bounded_spans, key=lambda section: section[1:]):
        start = min(max(start, last_end), text_length)
        last_end = min(max(end, start), text_length)
        sections.append((name, start, last_end))
    return sections


def _attribute_tokens(
    starts: np.ndarray, ends: np.ndarray, sections: list[tuple], rule: str
) -> tuple:
    """Range-join token spans to sorted, disjoint sections and return the token counts."""
    bounds = np.array([section[1:] for section in sections], np.int64).reshape(-1, 2)
    nonempty_idx = np.flatnonzero(bounds[:, 0] < bounds[:, 1])
    lower, upper = bounds[nonempty_idx].T
    first = np.searchsorted(upper, starts, side="right")
    last = np.searchsorted(lower, ends, side="left") - 1
    in_section = first <= last
    crossing_idx = np.flatnonzero(first < last)

    assignments = last if rule == "last" else first
    for i in crossing_idx if rule == "most" else ():
        candidates = slice(first[i], last[i] + 1)
        overlaps = np.minimum(upper[candidates], ends[i]) - np.maximum(
            lower[candidates], starts[i]
        )
        assignments[i] += overlaps.argmax()

    n_tokens = np.bincount(
        nonempty_idx[assignments[in_section]], minlength=len(sections)
    ).tolist()
    n_crossing = np.bincount(
        nonempty_idx[assignments[crossing_idx]], minlength=len(sections)
    ).tolist()
    section_counts = [
        (*section, *counts) for section, *counts in zip(sections, n_tokens, n_crossing)
    ]
    return len(starts), len(starts) - sum(n_tokens), section_counts
