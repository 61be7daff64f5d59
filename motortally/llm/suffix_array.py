"""Find maximal repeats in short byte strings using an enhanced suffix array.

Follows Abouelhoda, Kurtz and Ohlebusch (2004). Sorted suffixes that share a prefix form a longest
common prefix (LCP) interval, and these intervals nest like the nodes of a suffix tree. A single
stack-based scan enumerates them. Each interval's prefix is right-maximal: extending it would lose
an occurrence. If it is also left-diverse (the preceding bytes differ), it is a maximal repeat.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from motortally.llm.batches import lengths_to_offsets, get_parent_indices, concat_ranges

# Right-pads each string to the row width. This byte never occurs in valid UTF-8.
PADDING_BYTE = 0xFF
_SENTINEL_BYTE = -1


class RepeatOccurrences(NamedTuple):
    """Locations of repeats. Group ``g`` spans the entries ``groups[g]:groups[g + 1]``."""

    string: np.ndarray
    start: np.ndarray
    length: np.ndarray
    groups: np.ndarray


def find_maximal_repeats(
    strings: np.ndarray, lengths: np.ndarray, min_length: int
) -> RepeatOccurrences:
    """Find all occurrences of maximal repeats of at least ``min_length`` bytes in padded strings."""
    string_ids, starts, lcp = _build_suffix_array(strings, lengths, min_length)
    prefix_lengths, start_ranks, end_ranks = find_lcp_intervals(lcp, min_length)

    prev_bytes = np.where(
        starts > 0, strings[string_ids, starts - 1].astype(np.int16), _SENTINEL_BYTE
    )
    cumulative_changes = lengths_to_offsets(
        (prev_bytes[1:] != prev_bytes[:-1]) | (prev_bytes[1:] == _SENTINEL_BYTE)
    )
    is_left_diverse = (
        cumulative_changes[end_ranks - 1] > cumulative_changes[start_ranks]
    )

    group_sizes = (end_ranks - start_ranks)[is_left_diverse]
    ranks = concat_ranges(start_ranks[is_left_diverse], group_sizes)
    lengths = np.repeat(prefix_lengths[is_left_diverse], group_sizes)
    return RepeatOccurrences(
        string_ids[ranks], starts[ranks], lengths, lengths_to_offsets(group_sizes)
    )


def find_lcp_intervals(lcp: np.ndarray, min_length: int) -> np.ndarray:
    """Return the LCP intervals as three rows: prefix length, start rank and exclusive end rank.

    ``lcp[r]`` is the length of the prefix shared by the suffixes at ranks ``r`` and ``r + 1``.
    """
    depths = np.concatenate([[0], np.where(lcp >= min_length, lcp, 0), [0]])
    change_points = np.flatnonzero(depths[1:] != depths[:-1]) + 1
    open_intervals, closed_intervals = [(0, 0)], []
    for rank, depth in zip(change_points.tolist(), depths[change_points].tolist()):
        start_rank = rank - 1
        while depth < open_intervals[-1][0]:
            prefix_length, start_rank = open_intervals.pop()
            closed_intervals.append((prefix_length, start_rank, rank))
        if depth > open_intervals[-1][0]:
            open_intervals.append((depth, start_rank))
    return np.array(closed_intervals, np.int64).reshape(-1, 3).T


def _build_suffix_array(
    strings: np.ndarray, lengths: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort suffixes of at least ``min_length`` bytes; return string ids, starts and the LCP array."""
    width = strings.shape[1]
    suffix_counts = np.maximum(lengths.astype(np.int64) - min_length + 1, 0)
    string_ids = get_parent_indices(lengths_to_offsets(suffix_counts))
    starts = concat_ranges(np.zeros_like(suffix_counts), suffix_counts)
    padded = np.hstack([strings, np.full_like(strings, PADDING_BYTE)])
    suffixes = sliding_window_view(padded, width, axis=1)[string_ids, starts]
    order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
    suffixes = suffixes[order]
    string_ids = string_ids[order]
    starts = starts[order]

    mismatches = np.ones((max(len(order) - 1, 0), width + 1), np.bool_)
    np.not_equal(suffixes[1:], suffixes[:-1], out=mismatches[:, :width])
    suffix_lengths = lengths[string_ids] - starts
    max_lcp = np.minimum(suffix_lengths[1:], suffix_lengths[:-1])
    return string_ids, starts, np.minimum(mismatches.argmax(axis=1), max_lcp)
