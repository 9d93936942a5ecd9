"""Word shingling, min-max hash signatures and exact Jaccard comparison of shingle sets."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, count
from math import comb

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

_SHINGLE_BATCH_SIZE = 1024
_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: ``width``-word shingles with a Jaccard threshold of ``percent``.

    The LSH signature has ``bands`` bands of ``rows`` values. With the defaults, the probability that
    a pair shares no band is 2e-6 at the threshold and 5e-9 at 80% similarity.
    """

    width: int = 5
    percent: int = 75
    bands: int = 48
    rows: int = 5
    seed: int = 0

    def __post_init__(self):
        if self.bands % 2:
            raise ValueError("bands must be even: half hold minima and half maxima")

    def linked(self, intersection_size, left_size, right_size):
        """Return whether the Jaccard similarity meets the threshold. Accepts scalars or arrays."""
        return 100 * intersection_size >= self.percent * (
            left_size + right_size - intersection_size
        )

    def max_differing_bits(self, false_negative_rate: float = 1e-9) -> int:
        """Return the sketch Hamming distance cutoff that keeps misses below ``false_negative_rate``."""
        n = self.bands * self.rows
        p = (1 - self.percent / 100) / 2
        tails = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n, -1, -1)
        )
        return n - sum(tail < false_negative_rate for tail in tails)


def _split_words(text: bytes | None) -> list[bytes]:
    """Lowercase and split the text. The bytes methods handle only ASCII letters and whitespace."""
    return (text or b"").lower().split()


def shingle_set(text: bytes | None, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ``width``-word shingles. Shorter text yields one; empty text yields none."""
    words = _split_words(text)
    return set(zip(*(words[n:] for n in range(min(width, len(words))))))


class MinMaxHasher:
    """Computes signatures from the minimum and maximum shingle hash under each permutation.

    For two sets, each value collides with probability equal to their Jaccard similarity, and the two
    are negatively correlated. Half the permutations thus give an unbiased signature with slightly
    lower variance (Ji et al., "Min-max hash for Jaccard similarity", 2013).
    """

    def __init__(self, similarity: SimilarityConfig):
        self._similarity = similarity
        rng = np.random.default_rng(similarity.seed)
        signature_size = similarity.bands * similarity.rows
        # Multiplying by an odd number permutes the 32-bit integers.
        self._factors = (
            rng.integers(1 << 32, size=(signature_size // 2, 1), dtype=np.uint32) | 1
        )
        self._word_keys = (
            rng.integers(1 << 64, size=similarity.width, dtype=np.uint64) | 1
        )
        self._value_keys = (
            rng.integers(1 << 64, size=signature_size, dtype=np.uint64) | 1
        )

    def hashes(self, text: bytes | None) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a text's shingles."""
        word_hashes = np.fromiter(map(xxh3_64_intdigest, _split_words(text)), np.uint64)
        if not len(word_hashes):
            return word_hashes
        shingle_hashes = np.sort(
            np.correlate(word_hashes, self._word_keys[: len(word_hashes)])
        )
        return shingle_hashes[
            np.append(True, shingle_hashes[1:] != shingle_hashes[:-1])
        ]

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return all minima followed by all maxima, so no band uses the same permutation twice."""
        hashes32 = (hashes >> 32).astype(np.uint32)
        minima = maxima = self._factors[:, 0] * hashes32[0]
        for start in range(0, len(hashes32), _SHINGLE_BATCH_SIZE):
            permuted = self._factors * hashes32[start : start + _SHINGLE_BATCH_SIZE]
            minima = np.minimum(minima, permuted.min(axis=1))
            maxima = np.maximum(maxima, permuted.max(axis=1))
        return np.concatenate([minima, maxima])

    def describe(self, text: bytes | None) -> tuple:
        """Return the shingle set's size, digest, LSH band keys and a sketch of one bit per value."""
        hashes = self.hashes(text)
        if not len(hashes):
            return 0, None, None, None
        keyed_signature = self.signature(hashes) * self._value_keys
        band_keys = (
            keyed_signature.reshape(self._similarity.bands, -1)
            .sum(axis=1)
            .view(np.int64)
        )
        bits = np.packbits(keyed_signature.view(np.int64) < 0).tobytes()
        sketch = np.frombuffer(bits + bytes(-len(bits) % 8), np.int64)
        return len(hashes), xxh3_128_digest(hashes), band_keys, sketch


def are_near_duplicates(
    left: bytes, right: bytes, similarity: SimilarityConfig
) -> bool:
    """Return whether two texts meet the similarity threshold. Both must contain at least one word."""
    if left == right:
        return True
    left_shingles, right_shingles = (
        shingle_set(text, similarity.width) for text in (left, right)
    )
    return similarity.linked(
        len(left_shingles & right_shingles), len(left_shingles), len(right_shingles)
    )


def near_duplicate_matrix(
    left: Sequence[set], right: Sequence[set], similarity: SimilarityConfig
) -> np.ndarray:
    """Return a boolean matrix marking the near-duplicate pairs of ``left`` and ``right`` sets."""
    shared_shingles = set().union(*left) & set().union(*right)
    column_index = defaultdict(count().__next__)

    def to_coo_indices(sets: Sequence[set]) -> tuple[np.ndarray, np.ndarray]:
        columns = [
            [column_index[shingle] for shingle in shingles & shared_shingles]
            for shingles in sets
        ]
        rows = np.repeat(np.arange(len(sets)), list(map(len, columns)))
        return rows, np.concatenate(columns).astype(np.int64)

    sparse_matrices = [(len(sets), *to_coo_indices(sets)) for sets in (left, right)]
    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared_shingles), _COLUMN_BATCH_SIZE):
        n_columns = min(_COLUMN_BATCH_SIZE, len(shared_shingles) - start)
        matrices = [
            np.zeros((n_rows, n_columns), np.float32)
            for n_rows, _, _ in sparse_matrices
        ]
        for matrix, (_, rows, columns) in zip(matrices, sparse_matrices):
            in_batch = (columns >= start) & (columns < start + n_columns)
            matrix[rows[in_batch], columns[in_batch] - start] = 1
        intersection_sizes += (matrices[0] @ matrices[1].T).astype(np.int64)
    sizes = [np.array(list(map(len, sets))) for sets in (left, right)]
    return similarity.linked(intersection_sizes, sizes[0][:, None], sizes[1])
