"""Find maximal repeats in short strings using an enhanced suffix array.

The suffix array and its longest common prefix (LCP) array define an LCP interval tree, which is
traversed bottom-up in a single stack-based pass (Abouelhoda, Kurtz and Ohlebusch, 2004). Each
interval is a right-maximal substring: it cannot be extended to the right in all its occurrences.
It is a maximal repeat if it is also left-diverse, meaning the preceding bytes differ too.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from crisper.llm.arrays import expand_counts

# Sentinel left byte: marks the start of a string, or occurrences whose left bytes differ.
LEFT_DIVERSE = -1


class Occurrences(NamedTuple):
    """Parallel arrays of repeat ID, repeat length, string index and offset, sorted by repeat ID."""

    repeat: np.ndarray
    length: np.ndarray
    string: np.ndarray
    offset: np.ndarray


def maximal_repeats(
    strings: np.ndarray, lengths: np.ndarray, counts: np.ndarray, min_length: int
) -> Occurrences:
    """Return all occurrences of all maximal repeats of at least `min_length` bytes.

    `strings` is a zero-padded byte matrix with one distinct string per row. `counts` gives the
    number of copies of each string, so an entire string can itself be a repeat.
    """
    string_ids, offsets, lcp = _enhanced_suffix_array(strings, lengths, min_length)
    left_bytes = np.where(
        offsets > 0, strings[string_ids, offsets - 1].astype(np.int16), LEFT_DIVERSE
    )

    # Prune subtrees whose suffixes all have the same left byte; they contain no maximal repeat.
    subtree_ids = np.cumsum(lcp[:-1] == 0)
    is_left_diverse = (lcp[:-1] > 0) & (
        (left_bytes == LEFT_DIVERSE) | (left_bytes != np.roll(left_bytes, 1))
    )
    candidate_ranks = np.flatnonzero(
        np.isin(subtree_ids, subtree_ids[is_left_diverse], kind="table")
    )
    intervals = _left_diverse_intervals(
        lcp[candidate_ranks + 1].tolist(), left_bytes[candidate_ranks].tolist()
    )
    starts, sizes, repeat_lengths = np.array(list(intervals), np.int64).reshape(-1, 3).T

    exceeds_lcp = lengths[string_ids] > np.maximum(lcp[:-1], lcp[1:])
    duplicate_ranks = np.flatnonzero(
        (offsets == 0) & (counts[string_ids] > 1) & exceeds_lcp
    )
    repeat_ids, rank_offsets = expand_counts(
        np.concatenate([sizes, np.ones_like(duplicate_ranks)])
    )
    ranks = (
        np.concatenate([candidate_ranks[starts], duplicate_ranks])[repeat_ids]
        + rank_offsets
    )
    repeat_lengths = np.concatenate(
        [repeat_lengths, lengths[string_ids[duplicate_ranks]]]
    )
    return Occurrences(
        repeat_ids, repeat_lengths[repeat_ids], string_ids[ranks], offsets[ranks]
    )


def _enhanced_suffix_array(
    strings: np.ndarray, lengths: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort suffixes of at least `min_length` bytes and compute each one's LCP with its predecessor.

    LCP values below `min_length` are set to 0, and the LCP array ends with an extra 0.
    """
    width = strings.shape[1]
    string_ids, offsets = expand_counts(lengths - min_length + 1)
    suffix_lengths = lengths[string_ids] - offsets
    padded = np.pad(strings, ((0, 0), (0, width + 2)))
    suffixes = sliding_window_view(padded, width + 2, axis=1)[string_ids, offsets]
    # Use the length as the final sort key to distinguish padding from zero bytes in the text.
    suffixes[:, -2], suffixes[:, -1] = np.divmod(suffix_lengths, 256)
    order = np.argsort(suffixes.view(f"S{width + 2}").ravel())
    suffixes = suffixes[order]
    suffix_lengths = suffix_lengths[order]

    mismatch = suffixes[1:] != suffixes[:-1]
    mismatch[:, -1] = True
    lcp = np.minimum(
        mismatch.argmax(axis=1), np.minimum(suffix_lengths[1:], suffix_lengths[:-1])
    )
    lcp[lcp < min_length] = 0
    return string_ids[order], offsets[order], np.pad(lcp, 1)


def _left_diverse_intervals(
    next_lcps: list[int], left_bytes: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield the start rank, size and prefix length of each left-diverse LCP interval."""
    # Open intervals, outermost first: [prefix length, start rank, left byte seen so far].
    stack = [[0, 0, LEFT_DIVERSE]]
    for rank, (lcp, left_byte) in enumerate(zip(next_lcps, left_bytes)):
        start = rank
        while lcp < stack[-1][0]:
            length, start, interval_left_byte = stack.pop()
            if interval_left_byte != left_byte:
                left_byte = LEFT_DIVERSE
            if left_byte == LEFT_DIVERSE:
                yield start, rank - start + 1, length
        if lcp > stack[-1][0]:
            stack.append([lcp, start, left_byte])
        elif stack[-1][2] != left_byte:
            stack[-1][2] = LEFT_DIVERSE
