"""Hashed word shingles, MinHash signatures and LSH band keys."""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ledgerspark.llm.words import (
    Words,
    counts_to_offsets,
    make_translation_table,
    to_list_array,
    concat_ranges,
)

SHINGLE_WORDS = 5

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Banding:
    """LSH parameters for signatures of ``bands * rows`` values. Sets are candidates if all rows of any band match."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, similarity: float, recall: float, max_signature_size: int
    ) -> "Banding":
        """Return the most selective banding within ``max_signature_size`` that reaches ``recall`` at ``similarity``."""
        for rows in range(max_signature_size, 0, -1):
            for bands in range(1, max_signature_size // rows + 1):
                if cls(bands, rows).recall(similarity) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_signature_size} values cannot give a recall of {recall} at a similarity of {similarity}"
        )

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands


class RunHasher:
    """Hashes any short word n-gram in constant time, using prefix sums of a polynomial hash over the word hashes."""

    def __init__(self, words: Words):
        hashes = words.hashes()
        terms = hashes * np.cumprod(np.full(len(hashes), _GOLDEN))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
        # Dividing by the power at its first word makes an n-gram's hash independent of its position.
        self._inverse_powers = np.cumprod(
            np.full(len(hashes), pow(int(_GOLDEN), -1, 2**64), np.uint64)
        )

    def __call__(self, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix_bits(
            (self._sums[stop] - self._sums[first]) * self._inverse_powers[first]
        )

    def shingles(self, first: np.ndarray, stop: np.ndarray) -> "Shingles":
        """Return the shingles of each word range. Ranges shorter than ``SHINGLE_WORDS`` yield one, or none if empty."""
        widths = np.minimum(stop - first, SHINGLE_WORDS)
        counts = np.where(widths > 0, stop - first - widths + 1, 0)
        starts = concat_ranges(first, counts)
        return Shingles(
            self(starts, starts + np.repeat(widths, counts)), counts_to_offsets(counts)
        )


@dataclass(frozen=True)
class Shingles:
    """Shingle hashes for a batch of texts, stored as flat ``values`` with per-text offsets in ``bounds``."""

    values: np.ndarray
    bounds: np.ndarray

    def distinct(self) -> "Shingles":
        values = self.values.copy()
        for start, end in itertools.pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_new = np.ones(len(values) + 1, bool)
        is_new[1:-1] = values[1:] != values[:-1]
        is_new[self.bounds] = True
        unique_indices = np.flatnonzero(is_new[:-1])
        return Shingles(
            values[unique_indices], np.searchsorted(unique_indices, self.bounds)
        )

    def as_lists(self) -> pa.Array:
        return to_list_array(self.values.view(np.int64), self.bounds)

    def fingerprints(self, salt: int = 0) -> np.ndarray:
        """Return an order-independent 64-bit hash of each text's shingles."""
        return self._per_text(
            np.add.reduceat(
                mix_bits(self.values + np.uint64(salt)), self._filled_starts()
            )
        )

    def band_keys(self, banding: Banding, reducers: Sequence[np.ufunc]) -> pa.Array:
        """Return one LSH key per band for each text, applying ``reducers`` (min and/or max) to every permutation.

        The minimum and maximum of one permutation go to different bands. This keeps the rows within a band
        independent, and the slight negative correlation between minimum and maximum only improves recall.
        """
        starts = self._filled_starts()
        values = (self.values >> 32).astype(np.uint32)
        n_groups = math.ceil(banding.bands / len(reducers))
        seeds = mix_bits(
            np.arange(1, n_groups * banding.rows + 1, dtype=np.uint64) * _GOLDEN
        )
        keys = np.zeros((n_groups * len(reducers), len(starts)), np.uint64)
        keys += np.arange(len(keys), dtype=np.uint64)[:, None] << 32
        for index, multiplier in enumerate(seeds.astype(np.uint32) | 1):
            permuted = values * multiplier
            for band, reducer in enumerate(
                reducers, index // banding.rows * len(reducers)
            ):
                keys[band] = mix_bits(keys[band] + reducer.reduceat(permuted, starts))
        return to_list_array(
            self._per_text(keys.T).ravel(), np.arange(len(self.bounds)) * len(keys)
        )

    def _filled_starts(self) -> np.ndarray:
        return self.bounds[:-1][np.diff(self.bounds) > 0]

    def _per_text(self, values: np.ndarray) -> np.ndarray:
        """Expand ``values`` to one entry per text as signed integers, zero-filling texts without shingles."""
        result = np.zeros((len(self.bounds) - 1, *values.shape[1:]), np.uint64)
        result[np.diff(self.bounds) > 0] = values
        return result.view(np.int64)


def shingle_sets(texts: Sequence[bytes]) -> Shingles:
    """Return the distinct shingles of each full text, after lowercasing ASCII letters."""
    words = Words(texts, make_translation_table(lower=True))
    return RunHasher(words).shingles(words.bounds[:-1], words.bounds[1:]).distinct()
