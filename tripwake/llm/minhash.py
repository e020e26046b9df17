"""Word n-gram hashing, MinHash LSH banding, and exact Jaccard similarity between blocks of sets."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tripwake.llm.texts import (
    HASH_MULTIPLIER,
    Texts,
    lengths_to_bounds,
    changes,
    mix,
    segment_ids,
    concat_ranges,
)

_COLUMN_BATCH_SIZE = 2048


def ngram_hashes(texts: Texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash for each word n-gram, and the bounds of each text's hashes.

    Words are split on whitespace, with ASCII letters lowercased. A text with at least one word
    but fewer than n yields a single n-gram.
    """
    words = texts.lowered().words()
    n_words = np.diff(words.bounds)
    padded_bounds = lengths_to_bounds(n_words + n - 1)
    size = padded_bounds[-1]
    starts = padded_bounds[:-1]
    padded = np.zeros(size + n, np.uint64)
    padded[concat_ranges(starts, n_words)] = words.hashes
    hashes = np.zeros(size, np.uint64)
    for offset in range(n):
        hashes *= HASH_MULTIPLIER
        hashes += padded[offset : offset + size]
    counts = np.maximum(n_words - n + 1, n_words > 0)
    return mix(hashes[concat_ranges(starts, counts)]), lengths_to_bounds(counts)


def distinct_ngrams(
    ngrams: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each set's hashes, and return them with the updated bounds."""
    ngrams = ngrams.copy()
    for start, end in pairwise(bounds):
        ngrams[start:end].sort()
    is_new = changes(ngrams) | changes(segment_ids(bounds))
    return ngrams[is_new], lengths_to_bounds(is_new)[bounds]


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters: two sets are candidates if all `rows` MinHashes match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> LshBanding:
        """Return the most selective banding that achieves `recall` for pairs at `threshold`."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall_at(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall_at(self, similarity: float) -> float:
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def band_hashes(self, ngrams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return one row of `bands` hashes per set, with zeros for empty sets."""
        is_nonempty = np.diff(bounds) > 0
        starts = bounds[:-1][is_nonempty]
        # The n-gram hashes are already random, so each odd multiplier gives a new permutation.
        seeds = mix(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64) * HASH_MULTIPLIER
        )
        multipliers = (seeds.astype(np.uint32) | 1).reshape(self.bands, self.rows)
        values = ngrams.astype(np.uint32) | 1
        permuted = np.empty_like(values)
        result = np.zeros((len(is_nonempty), self.bands), np.uint64)
        for band in range(self.bands):
            band_hash = np.full(len(starts), band, np.uint64)
            for multiplier in multipliers[band]:
                np.multiply(values, multiplier, out=permuted)
                band_hash = band_hash * HASH_MULTIPLIER + np.minimum.reduceat(
                    permuted, starts
                )
            result[is_nonempty, band] = band_hash
        return result.view(np.int64)


def _build_inverted_index(
    ngrams: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct hashes and the distinct (n-gram id, set id) postings, sorted by hash."""
    n_sets = len(bounds) - 1
    hashes, ngram_ids = np.unique(ngrams, return_inverse=True)
    postings = np.sort(ngram_ids * n_sets + segment_ids(bounds))
    return hashes, *np.divmod(postings[changes(postings)], n_sets)


def majority_ngrams(ngrams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the n-grams that occur in more than half of the sets."""
    hashes, ngram_ids, _ = _build_inverted_index(ngrams, bounds)
    return hashes[2 * np.bincount(ngram_ids) > len(bounds) - 1]


def jaccard_with(
    other: np.ndarray, ngrams: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return each non-empty set's Jaccard similarity to `other`, whose hashes must be distinct."""
    hashes, ngram_ids, set_ids = _build_inverted_index(ngrams, bounds)
    intersections = np.bincount(set_ids, np.isin(hashes, other)[ngram_ids])
    return intersections / (np.bincount(set_ids) + len(other) - intersections)


def jaccard_matrix(
    ngrams: np.ndarray, bounds: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the Jaccard similarity of each non-empty set in `left` to every other set in `right`.

    Intersection sizes are products of binary matrices over the n-grams shared by two or more sets.
    """
    n_sets = len(bounds) - 1
    _, ngram_ids, set_ids = _build_inverted_index(ngrams, bounds)
    sizes = np.bincount(set_ids, minlength=n_sets)
    is_shared = np.bincount(ngram_ids)[ngram_ids] > 1
    columns = np.cumsum(changes(ngram_ids[is_shared])) - 1
    set_ids = set_ids[is_shared]

    intersections = np.zeros((len(left), len(right)))
    n_columns = columns[-1] + 1 if len(columns) else 0
    for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
        width = min(_COLUMN_BATCH_SIZE, n_columns - start)
        batch_slice = slice(*np.searchsorted(columns, (start, start + width)))
        incidence = np.zeros((n_sets, width), np.float32)
        incidence[set_ids[batch_slice], columns[batch_slice] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / (sizes[left, None] + sizes[right] - intersections)
