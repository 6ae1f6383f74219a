"""Scoring how closely a text resembles the training data, by byte n-gram coverage.

A classifier must predict one of its training languages, and is often overconfident on text in any
other. Such out-of-distribution text can be detected by byte 4-grams that were unseen in training.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Lowercase ASCII letters and map all other ASCII bytes to spaces.
_LETTER_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
).lower()
_HASH_BITS = 23
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Pseudocount for additive smoothing, so that one rare word does not dominate a text's score.
_SMOOTHING_COUNT = 8


class FamiliarityModel(NamedTuple):
    """A bitset of n-grams seen in at least two texts, and the median coverage for each class."""

    bits: np.ndarray
    typical: list[float]

    def of(self, text: bytes, label: int) -> float:
        """Return the text's fraction of known n-grams relative to the class median, capped at 1."""
        ngrams = _hash_ngrams(text)
        median_coverage = self.typical[label]
        n_known = np.count_nonzero(self.bits.take(ngrams >> 3) >> (ngrams & 7) & 1)
        n_expected = median_coverage * len(ngrams)
        smoothing = _SMOOTHING_COUNT
        return min(1.0, (n_known + smoothing) / (n_expected + smoothing))


def fit_familiarity_model(examples: Sequence[Sequence[bytes]]) -> FamiliarityModel:
    """Fit on example texts for each class. N-grams found in only one text are ignored as noise."""
    ngrams_by_class = [list(map(_hash_ngrams, texts)) for texts in examples]
    doc_counts = np.zeros(2**_HASH_BITS, np.uint8)
    for ngrams in (ngrams for texts in ngrams_by_class for ngrams in texts):
        doc_counts[ngrams] = np.minimum(doc_counts[ngrams], 1) + 1
    is_known = doc_counts > 1
    coverage = (
        [is_known[ngrams].sum() / max(1, len(ngrams)) for ngrams in texts]
        for texts in ngrams_by_class
    )
    return FamiliarityModel(
        np.packbits(is_known, bitorder="little"), list(map(np.median, coverage))
    )


def _hash_ngrams(text: bytes) -> np.ndarray:
    """Hash the byte 4-grams whose two middle bytes are ASCII letters or non-ASCII."""
    padded = b"  " + text.translate(_LETTER_TABLE) + b"  "
    in_word = np.frombuffer(padded, np.uint8) != ord(" ")
    ngrams = np.ndarray(len(padded) - 3, "<u4", padded, strides=1)
    return ngrams[in_word[1:-2] & in_word[2:-1]] * _HASH_MULTIPLIER >> (32 - _HASH_BITS)
