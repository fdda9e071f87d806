"""Weighted MinHash signatures using DartMinHash (Christiani, 2020).

Each possible element has a weight-by-rank plane divided into unit regions. A hash determines the
number of darts (random points) in each region, their positions and their signature coordinates, so
all documents share the same darts. A dart is a hit if it lies below the document's weight for that
element, and the signature keeps the lowest-ranked hit per coordinate. Two documents match on a
coordinate with probability equal to their weighted Jaccard similarity. The running time is
O(total weight + `n_hashes * log(n_hashes)`).
"""

import math

import numpy as np

from crisper.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    expand_counts,
    window_hashes,
    word_hashes,
)

# CDF of the Poisson distribution with mean 1, scaled to 64-bit hash thresholds.
_POISSON_CDF = (
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(15)]) * 2.0**64
).astype(np.uint64)


def shingle_counts(text: str, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct word shingle hashes and their counts. Short texts are padded to one shingle."""
    hashes = word_hashes(text)
    if len(hashes) < shingle_size:
        hashes = np.pad(hashes, (0, shingle_size - len(hashes)))
    return np.unique(window_hashes(hashes, shingle_size), return_counts=True)


def unit_columns(
    elements: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash for each full or partial unit of weight, and the weight remaining at its start."""
    indices, offsets = expand_counts(np.ceil(weights).astype(np.int64))
    return (
        mix64(elements[indices] + offsets.astype(np.uint64) * GOLDEN_RATIO_64),
        weights[indices] - offsets,
    )


def shingle_occurrences(text: str, shingle_size: int) -> np.ndarray:
    """Hash each shingle occurrence, so set Jaccard similarity on the hashes equals weighted Jaccard."""
    return unit_columns(*shingle_counts(text, shingle_size))[0]


def dart_minhash(
    elements: np.ndarray, weights: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Compute a weighted set's signature as `n_hashes` 64-bit values. Weights must not all be 0."""
    column_hashes, remaining_weights = unit_columns(elements, weights)
    # Use enough ranks that a single pass usually fills every coordinate.
    n_ranks = math.ceil(n_hashes * (math.log(n_hashes) + 2) / weights.sum())
    min_ranks = np.full(n_hashes, np.inf)
    start_rank = 0
    while min_ranks.max() == np.inf:
        ranks = np.arange(start_rank, start_rank + n_ranks, dtype=np.uint64)
        region_hashes = mix64(
            (column_hashes[:, None] + ranks * GOLDEN_RATIO_64).ravel()
        )
        region_indices, dart_offsets = expand_counts(
            np.searchsorted(_POISSON_CDF, region_hashes)
        )
        darts = mix64(
            region_hashes[region_indices]
            + dart_offsets.astype(np.uint64) * GOLDEN_RATIO_64
        )
        if remaining_weights.min() < 1:
            is_hit = (
                mix64(darts) / 2.0**64 < remaining_weights[region_indices // n_ranks]
            )
            region_indices = region_indices[is_hit]
            darts = darts[is_hit]
        coordinates = (darts % np.uint64(n_hashes)).astype(np.intp)
        np.minimum.at(
            min_ranks,
            coordinates,
            start_rank + region_indices % n_ranks + darts / 2.0**64,
        )
        start_rank += n_ranks
    # A rank has enough precision to identify its dart.
    return min_ranks.view(np.uint64)


def band_keys(signature: np.ndarray, n_bands: int) -> np.ndarray:
    """Split a signature into equal-sized LSH bands and return a signed 64-bit key for each."""
    return mix64(signature).reshape(n_bands, -1).sum(axis=1).view(np.int64)
