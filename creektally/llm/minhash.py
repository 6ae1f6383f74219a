"""MinHash signatures and a sequential Bayesian test that avoids most exact comparisons.

The test follows Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast
similarity search" (2012): signatures are compared a batch at a time, and a pair is pruned as soon
as its posterior probability of reaching the threshold becomes negligible.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, count

import numpy as np
from xxhash import xxh32_intdigest

# A signature keeps 16 bits of each minimum hash. Collisions can only overestimate similarity.
VALUE_TYPE = np.dtype("<u2")

_SHINGLES_PER_SLICE = 256
_SHINGLES_PER_PRODUCT = 2048
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class MinHash:
    """Similarity criteria and LSH parameters for near-duplicate detection.

    A pair at the threshold is missed if no band matches (probability 3e-6 with the defaults) or if
    it is pruned (``miss_probability`` under a uniform prior). Both false negative rates fall
    steeply as similarity increases.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 42
    band_rows: int = 6
    batch_size: int = 36
    miss_probability: float = 1e-6

    def __post_init__(self):
        if min(self.shingle_words, self.bands, self.band_rows, self.batch_size) < 1:
            raise ValueError("Shingles, bands and batches cannot be empty")
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The threshold and the miss probability lie between 0 and 1"
            )

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the distinct word n-grams, lowercasing A-Z and splitting on ASCII whitespace.

        A text shorter than ``shingle_words`` yields one shingle; a text without words yields none.
        """
        words = text.lower().split()
        shifted = (
            words[offset:] for offset in range(min(self.shingle_words, len(words)))
        )
        return set(map(b" ".join, zip(*shifted)))

    def signature(self, shingles: set[bytes]) -> bytes:
        """Return the minimum shingle hash under each of ``bands * band_rows`` permutations."""
        multipliers, offsets = self._permutations
        hashes = np.fromiter(map(xxh32_intdigest, shingles), np.uint32, len(shingles))
        min_hashes = np.full_like(multipliers, 2**32 - 1)
        for start in range(0, len(hashes), _SHINGLES_PER_SLICE):
            permuted = hashes[start : start + _SHINGLES_PER_SLICE, None] * multipliers
            permuted += offsets
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return (min_hashes * _HASH_MULTIPLIER >> 16).astype(VALUE_TYPE).tobytes()

    def survivors(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the row index pairs that pass Bayesian pruning after every signature batch."""
        matches = np.zeros(len(pairs), np.int64)
        for batch, min_matches in self.pruning_schedule:
            values = signatures[:, batch]
            matches += np.count_nonzero(
                values[pairs[:, 0]] == values[pairs[:, 1]], axis=1
            )
            pairs = pairs[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return pairs

    def first_shared_band(
        self, signatures: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        """Return the index of each pair's first fully matching band, or -1 if there is none."""
        bands = signatures.view(f"S{self.band_rows * VALUE_TYPE.itemsize}")
        bands = (
            np.unique(bands, return_inverse=True)[1]
            .reshape(bands.shape)
            .astype(np.int32)
        )
        band_matches = bands[pairs[:, 0]] == bands[pairs[:, 1]]
        return np.where(band_matches.any(axis=1), band_matches.argmax(axis=1), -1)

    def alike(self, left: set[bytes], right: set[bytes]) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        return self._enough(len(left & right), len(left) + len(right))

    def alike_pairs(
        self, shingle_sets: Sequence[set[bytes]], pairs: np.ndarray
    ) -> np.ndarray:
        """Return the row index pairs that are ``alike``, intersecting sets by matrix product."""
        vocabulary = defaultdict(count().__next__)
        sizes = np.array(list(map(len, shingle_sets)))
        shingle_ids = np.concatenate(
            [np.fromiter(map(vocabulary.__getitem__, s), int) for s in shingle_sets]
        )
        is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
        rows = np.repeat(np.arange(len(shingle_sets)), sizes)[is_shared]
        dense_ids = np.unique(shingle_ids[is_shared], return_inverse=True)[1]
        chunks, columns = np.divmod(dense_ids, _SHINGLES_PER_PRODUCT)
        intersection_sizes = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
        for chunk in np.unique(chunks):
            incidence = np.zeros((len(shingle_sets), _SHINGLES_PER_PRODUCT), np.float32)
            incidence[rows[chunks == chunk], columns[chunks == chunk]] = 1
            intersection_sizes += (incidence @ incidence.T).astype(np.int64)
        return pairs[
            self._enough(intersection_sizes[*pairs.T], sizes[pairs].sum(axis=1))
        ]

    def _enough(self, intersection_size, total_size):
        numerator, denominator = self._threshold_ratio
        return denominator * intersection_size >= numerator * (
            total_size - intersection_size
        )

    @cached_property
    def pruning_schedule(self) -> list[tuple[slice, int]]:
        """Each signature batch, with the minimum cumulative matches a pair needs to pass it.

        After m matches among n values, the posterior similarity is Beta(m + 1, n - m + 1). The
        probability that it reaches the threshold t equals that of at most m successes in n + 1
        trials with success probability t.
        """
        signature_length = self.bands * self.band_rows
        t = Fraction(*self._threshold_ratio)
        batch_starts = range(0, signature_length, self.batch_size)
        schedule = []
        for start in batch_starts:
            trials = min(start + self.batch_size, signature_length) + 1
            pmf = (
                math.comb(trials, m) * t**m * (1 - t) ** (trials - m)
                for m in range(trials)
            )
            should_prune = [
                p < self.miss_probability / len(batch_starts) for p in accumulate(pmf)
            ]
            schedule.append(
                (slice(start, trials - 1), min(sum(should_prune), trials - 1))
            )
        return schedule

    @cached_property
    def _threshold_ratio(self) -> tuple[int, int]:
        return Fraction(str(self.threshold)).as_integer_ratio()

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        shape = 2, self.bands * self.band_rows
        multipliers, offsets = np.random.default_rng(0).integers(
            2**32, size=shape, dtype=np.uint32
        )
        return multipliers | 1, offsets
