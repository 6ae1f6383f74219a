"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Hashes every n-gram of ``gram`` characters, then selects the minimum hash and its position from each
sliding window of ``window`` hashes. Two texts with a common substring of ``gram + window - 1``
characters therefore share a fingerprint within it, while matches shorter than ``gram`` are ignored.
Matching ignores case and whitespace.
"""

from functools import cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creektally.functions import ColumnOrName, as_column
from creektally.llm.columns import utf8, with_struct_fields
from creektally.llm.tasks import make_arrow_udf, each

# Number of windows hashed at a time, to limit memory use on very long texts.
WINDOWS_PER_SLICE = 2**16

_FINGERPRINT = "struct<hashes: array<long>, positions: array<int>>"
# The rolling hash base and the multiplier for the final bit mixing. Both are odd.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def with_fingerprint(
    df: DataFrame, *, gram: int = 20, window: int = 21, **text_cols: ColumnOrName
) -> DataFrame:
    """Add a struct of the selected ``hashes`` and their ``positions`` (0-based, in code points).

    ``text_cols`` maps output column names to source columns and defaults to ``fingerprint="text"``.
    A text shorter than one window yields its minimum hash, and one shorter than an n-gram is hashed
    whole. Null, empty and blank texts have no hashes. Rows are processed independently, and an
    existing column with an output name is replaced. Results are cached across all columns within a
    batch, so duplicate texts in that batch are winnowed once.
    """
    if gram < 1 or window < 1:
        raise ValueError("Grams and windows cannot be empty")

    text_cols = text_cols or {"fingerprint": "text"}
    output_names = list(text_cols)

    def compute_fingerprints(*columns: pa.Array) -> pa.Array:
        cached_winnow = cache(lambda text: winnow(text.decode(), gram, window))
        structs = [
            _to_fingerprint_structs(list(map(cached_winnow, each(column))))
            for column in columns
        ]
        return pa.StructArray.from_arrays(structs, output_names)

    result_type = ", ".join(f"`{name}` {_FINGERPRINT}" for name in output_names)
    fingerprint_udf = make_arrow_udf(df.sparkSession, compute_fingerprints, result_type)
    return with_struct_fields(df, fingerprint_udf(*map(utf8, text_cols.values())))


def jaccard_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    hashes = as_column(left)["hashes"], as_column(right)["hashes"]
    intersection_size = F.array_size(F.array_intersect(*hashes))
    union_size = F.array_size(F.array_union(*hashes))
    return F.when(F.greatest(*map(F.array_size, hashes)) == 0, 1.0).otherwise(
        intersection_size / union_size
    )


def winnow(text: str, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected hashes and the start offsets of their n-grams in the original text."""
    case_folded = _build_case_folding_table()[
        np.frombuffer(text.encode("utf-32-le"), np.uint32)
    ]
    source_offsets = np.flatnonzero(case_folded).astype(np.int32)
    if not len(source_offsets):
        return np.empty(0, np.int64), source_offsets
    characters = case_folded[source_offsets]
    gram = min(gram, len(characters))
    window = min(window, len(characters) - gram + 1)
    overlap = gram + window - 2

    selected_hashes = []
    selected_positions = []
    last_position = -1
    for start in range(0, len(characters) - overlap, WINDOWS_PER_SLICE):
        hashes = hash_ngrams(
            characters[start : start + WINDOWS_PER_SLICE + overlap], gram
        )
        positions = find_rightmost_minima(hashes, window)
        positions = positions[start + positions > last_position]
        selected_hashes.append(hashes[positions])
        selected_positions.append(start + positions)
        last_position = selected_positions[-1].max(initial=last_position)
    return (
        np.concatenate(selected_hashes),
        source_offsets[np.concatenate(selected_positions)],
    )


def hash_ngrams(characters: np.ndarray, gram: int) -> np.ndarray:
    """Compute a rolling polynomial hash, modulo 2**64, of each n-gram of ``gram`` characters."""
    powers, inverse_powers = _compute_base_powers(len(characters).bit_length())
    prefix_sums = np.zeros(len(characters) + 1, np.uint64)
    np.cumsum(characters * powers[: len(characters)], out=prefix_sums[1:])
    hashes = prefix_sums[gram:] - prefix_sums[:-gram]
    hashes *= inverse_powers[: len(hashes)]
    hashes ^= hashes >> 32
    hashes *= _HASH_MIX_MULTIPLIER
    return hashes.view(np.int64)


def find_rightmost_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of the sliding-window minima, taking the rightmost on ties."""
    minima, span = hashes, 1
    while span < window:
        step = min(span, window - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    # The selection changes only when the incoming hash is a minimum or the previous minimum has
    # left the window.
    selection_changed = hashes[window - 1 :] == minima
    selection_changed[1:] |= minima[1:] > minima[:-1]
    selection_changed[0] = True
    starts = np.flatnonzero(selection_changed)
    return (
        starts
        + window
        - 1
        - sliding_window_view(hashes, window)[starts, ::-1].argmin(axis=1)
    )


def _to_fingerprint_structs(chosen: list[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    hashes = pa.array([hashes for hashes, _ in chosen], pa.list_(pa.int64()))
    positions = pa.array([positions for _, positions in chosen], pa.list_(pa.int32()))
    return pa.StructArray.from_arrays([hashes, positions], ["hashes", "positions"])


@cache
def _compute_base_powers(bits: int) -> tuple[np.ndarray, ...]:
    bases = _HASH_BASE, pow(_HASH_BASE, -1, 2**64)
    return tuple(np.cumprod(np.full(2**bits, base, np.uint64)) for base in bases)


@cache
def _build_case_folding_table() -> np.ndarray:
    """Build a lookup table from code point to lowercase code point plus 1, or 0 for whitespace."""
    table = np.arange(1, 0x110001, dtype=np.uint32)
    # Only the first two Unicode planes contain whitespace or cased letters.
    characters = map(chr, range(0x20000))
    table[:0x20000] = [
        0 if char.isspace() else ord(char.lower()[0]) + 1 for char in characters
    ]
    return table
