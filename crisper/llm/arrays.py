"""Small NumPy helpers for the work inside tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import xxhash

# Odd constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MIX = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MIX
    values = (values ^ (values >> np.uint64(27))) * _SECOND_MIX
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word between ASCII white space, without regard to case."""
    words = text.lower().encode().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` consecutive unsigned 64-bit values."""

    def chained(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left = left * GOLDEN_RATIO_64
        return (left ^ (left >> np.uint64(29))) + right

    return mix64(_sliding_reduce(values, width, chained))


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` consecutive values."""
    return _sliding_reduce(values, width, np.minimum)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each index repeated by its count, and beside it 0, 1, 2, ... for its repeats."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - (np.cumsum(counts) - counts)[owners]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes, without that of their last item, add up to under `limit`."""
    starts = run_starts((np.cumsum(sizes) - sizes) // limit).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Combine windows two at a time, doubling their width; the last two may overlap."""
    if len(values) < width:
        return values[:0]
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values
