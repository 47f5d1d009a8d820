"""Build an enhanced suffix array for a batch of text segments and find its maximal repeats.

The traversal of longest common prefix (LCP) intervals follows Abouelhoda, Kurtz and Ohlebusch,
"Replacing suffix trees with enhanced suffix arrays" (2004).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from starloom.llm.arrays import RaggedArray

# Pads both ends of a segment. Treated as unequal to every value, including itself.
_SENTINEL = 256


class SuffixArray(NamedTuple):
    """Sorted suffixes, with each one's LCP and left-byte mismatch relative to the previous one."""

    segment: np.ndarray
    start: np.ndarray
    common_prefix: np.ndarray
    left_differs: np.ndarray


class LcpInterval(NamedTuple):
    """A maximal range ``[first, stop)`` of suffixes that share a prefix of ``length`` bytes."""

    length: int
    first: int
    stop: int


def build_suffix_array(
    segments: RaggedArray,
    bucket_ids: np.ndarray,
    anchor_offsets: np.ndarray,
    min_length: int,
) -> SuffixArray:
    """Build the suffix array sections where a maximal repeat of at least ``min_length`` can start.

    Segments must be sorted by bucket, and each contains its bucket's anchor at the position given
    by ``anchor_offsets``. Two suffixes can share ``min_length`` bytes only if they start at the
    same distance from the same anchor. Segments are therefore aligned in a grid with their anchors
    in one column, and the array has one section per column and bucket.
    """
    left_pad = anchor_offsets.max() - anchor_offsets + 1
    columns = np.arange((left_pad + segments.lengths).max())
    grid = np.full((len(bucket_ids), len(columns)), _SENTINEL, np.int16)
    data_mask = (columns >= left_pad[:, None]) & (
        columns < (left_pad + segments.lengths)[:, None]
    )
    grid[data_mask] = segments.values
    grid = np.ascontiguousarray(grid.T)

    sections = []
    for column, order, lcp in _iter_sorted_columns(grid, bucket_ids):
        if column + min_length > len(grid):
            continue
        lcp = np.where(lcp >= min_length, lcp, 0)
        left_bytes = grid[column - 1][order]
        left_differs = (left_bytes != np.roll(left_bytes, 1)) | (
            left_bytes == _SENTINEL
        )
        # Skip runs whose suffixes all have the same left byte: they only continue an earlier repeat.
        run_ids = np.cumsum(lcp == 0)
        is_left_diverse = np.zeros(run_ids[-1] + 1, bool)
        is_left_diverse[run_ids[left_differs & (lcp > 0)]] = True
        indices = np.flatnonzero(is_left_diverse[run_ids])
        sections.append(
            (
                order[indices],
                column - left_pad[order[indices]],
                lcp[indices],
                left_differs[indices],
            )
        )
    return SuffixArray(*map(np.concatenate, zip(*sections)))


def _iter_sorted_columns(
    grid: np.ndarray, bucket_ids: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each column's index, suffix order and LCP array, from right to left.

    Each order is induced from the next column's by a stable sort on one byte. For newly adjacent
    suffixes that share that byte, the LCP is one plus the minimum LCP over the range between them
    in the previous order.
    """
    order = np.arange(len(bucket_ids))
    lcp = np.zeros(len(bucket_ids) + 1, np.int32)
    bucket_keys = (bucket_ids * (_SENTINEL + 1)).astype(np.int32)
    for column in range(len(grid) - 1, 0, -1):
        keys = bucket_keys + grid[column][order]
        previous_ranks = np.argsort(keys, kind="stable")
        order = order[previous_ranks]
        keys = keys[previous_ranks]
        is_match = (keys[1:] == keys[:-1]) & (keys[1:] - bucket_keys[1:] != _SENTINEL)
        tail_lcp = lcp[previous_ranks[1:]]
        new_pairs = np.flatnonzero(is_match & (np.diff(previous_ranks) > 1))
        if len(new_pairs):
            range_bounds = (
                np.column_stack(
                    [previous_ranks[new_pairs], previous_ranks[new_pairs + 1]]
                ).ravel()
                + 1
            )
            tail_lcp[new_pairs] = np.minimum.reduceat(lcp, range_bounds)[::2]
        lcp[1:-1] = (tail_lcp + 1) * is_match
        yield column, order, lcp[:-1]


def find_maximal_repeats(suffixes: SuffixArray) -> Iterator[LcpInterval]:
    """Yield maximal repeats using a stack-based post-order traversal of the LCP interval tree.

    Every interval is right-maximal: its prefix cannot be extended to the right in all occurrences.
    It is a maximal repeat if its occurrences also differ in the preceding byte.
    """
    depths = [*suffixes.common_prefix.tolist(), 0]
    left_differs = [*suffixes.left_differs.tolist(), False]
    stack, last_mismatch = [(0, 0)], 0
    for index in range(1, len(depths)):
        depth, first = depths[index], index - 1
        while depth < stack[-1][0]:
            length, first = stack.pop()
            if last_mismatch > first:
                yield LcpInterval(length, first, index)
        if depth > stack[-1][0]:
            stack.append((depth, first))
        if left_differs[index]:
            last_mismatch = index
