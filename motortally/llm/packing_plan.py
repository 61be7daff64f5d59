"""Plan sequence packing from a histogram of piece lengths alone.

This is histogram packing by non-negative least squares (Krell et al. 2021). Every pattern of up to
three lengths that fills a sequence exactly is enumerated, and repeat counts x >= 0 are fitted so
that the patterns match the histogram as closely as possible. The counts are rounded and capped by
the available pieces, and the residual pieces are packed with best-fit decreasing. The cost depends
on the sequence length, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np

# The piece lengths in one sequence, as (length, copies) pairs.
Pattern = tuple[tuple[int, int], ...]

# There are about capacity^2 / 12 patterns, which at this size take about 300 MB to fit.
MAX_CAPACITY = 8192
# Solver iteration limits. Pieces that the fit does not cover are packed with the residual pieces.
_MAX_PASSES = 40
_STEPS_PER_PASS = 150
# Offsets subtracted from the repeat counts before flooring. They range from rounding to nearest,
# through rounding down, to reserving some copies of each pattern. Long residual pieces pack well
# only if enough short ones remain.
_ROUNDING_OFFSETS = (-0.5, -0.25, 0, 1, 4)


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Pattern, int]]:
    """Return patterns and repeat counts that together use every piece exactly once."""
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ValueError(f"the capacity must be from 1 to {MAX_CAPACITY}")
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    patterns = enumerate_exact_patterns(capacity)
    length_counts = Counter(histogram)
    repeats = solve_repeat_counts(
        patterns, np.array([length_counts[n] for n in range(capacity + 1)], np.float64)
    )
    selected = sorted(np.flatnonzero(repeats >= 0.5), key=lambda index: -repeats[index])
    plans = (
        _build_integer_plan(
            histogram,
            patterns[selected],
            np.floor(repeats[selected] - offset),
            capacity,
        )
        for offset in _ROUNDING_OFFSETS
    )
    return min(plans, key=lambda plan: sum(count for _, count in plan))


def _build_integer_plan(
    histogram: Mapping[int, int],
    patterns: np.ndarray,
    repeats: np.ndarray,
    capacity: int,
) -> list[tuple[Pattern, int]]:
    """Cap each repeat count by the available pieces, then pack the rest with best-fit decreasing."""
    plan, remaining = [], Counter(histogram)
    for lengths, target_count in zip(patterns.tolist(), repeats.tolist()):
        required = Counter(filter(None, lengths))
        count = min(
            int(target_count),
            *(remaining[length] // copies for length, copies in required.items()),
        )
        if count > 0:
            plan.append((tuple(required.items()), count))
            remaining.subtract(
                {length: copies * count for length, copies in required.items()}
            )
    return plan + pack_best_fit_decreasing(+remaining, capacity)


def enumerate_exact_patterns(capacity: int) -> np.ndarray:
    """Return all (a, b, c) with a >= b >= c >= 0 that sum to ``capacity``; 0 means no piece."""
    c, b = np.mgrid[: capacity // 3 + 1, : capacity // 2 + 1]
    is_ordered = (c <= b) & (b <= capacity - b - c)
    return np.column_stack(
        [capacity - b[is_ordered] - c[is_ordered], b[is_ordered], c[is_ordered]]
    )


def solve_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the repeat counts x >= 0 that minimise the squared residual against ``histogram``.

    Uses an active-set method: each pass adds the patterns of steepest descent, solves for the
    active set, and drops the patterns at zero. This keeps the solution sparse, which limits the
    rounding error.
    """
    active, repeats, residual = np.empty(0, np.int64), np.empty(0), histogram.copy()
    for _ in range(_MAX_PASSES):
        slopes = sum(residual[lengths] for lengths in patterns.T)
        if slopes.max() < 0.05:
            break
        slopes[active] = 0
        entering = _select_steepest_patterns(patterns, slopes, len(histogram))
        active = np.append(active, entering)
        repeats = np.append(repeats, np.zeros(len(entering)))
        repeats = _run_projected_gradient(patterns[active], histogram, repeats)
        active = active[repeats > 0]
        repeats = repeats[repeats > 0]
        residual = _compute_residual(patterns[active], histogram, repeats)
    solution = np.zeros(len(patterns))
    solution[active] = repeats
    return solution


def pack_best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Pattern, int]]:
    """Pack with best-fit decreasing, updating all sequences that share a pattern at once."""
    bins_by_space: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_bins(space: int, pattern: Pattern, count: int) -> None:
        if count:
            if not bins_by_space[space]:
                insort(free_spaces, space)
            bins_by_space[space].append((pattern, count))

    add_bins(capacity, (), sum(histogram.values()))
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            space = free_spaces[bisect_left(free_spaces, length)]
            pattern, count = bins_by_space[space].pop()
            if not bins_by_space[space]:
                free_spaces.remove(space)
            copies = min(space // length, remaining)
            num_filled = min(count, remaining // copies)
            add_bins(space, pattern, count - num_filled)
            add_bins(space - copies * length, (*pattern, (length, copies)), num_filled)
            remaining -= copies * num_filled
    return [
        (pattern, count)
        for space in free_spaces
        for pattern, count in bins_by_space[space]
        if pattern
    ]


def _compute_residual(
    patterns: np.ndarray, histogram: np.ndarray, repeats: np.ndarray
) -> np.ndarray:
    residual = histogram - np.bincount(
        patterns.ravel(), np.repeat(repeats, 3), len(histogram)
    )
    residual[0] = 0
    return residual


def _select_steepest_patterns(
    patterns: np.ndarray, slopes: np.ndarray, num_lengths: int
) -> np.ndarray:
    """For each length, select the steepest pattern in which it is the longest piece."""
    max_slopes = np.zeros(num_lengths)
    np.maximum.at(max_slopes, patterns[:, 0], slopes)
    candidates = np.flatnonzero((slopes > 0) & (slopes == max_slopes[patterns[:, 0]]))
    return candidates[np.unique(patterns[candidates, 0], return_index=True)[1]]


def _run_projected_gradient(
    patterns: np.ndarray, histogram: np.ndarray, initial_repeats: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent, with smaller steps for patterns that share lengths."""
    usage_counts = np.bincount(patterns.ravel(), minlength=len(histogram))
    usage_counts[0] = 0
    step_size = 1 / usage_counts[patterns].sum(axis=1)
    repeats = lookahead = initial_repeats
    for step in range(_STEPS_PER_PASS):
        residual = _compute_residual(patterns, histogram, lookahead)
        updated = np.maximum(
            lookahead + step_size * sum(residual[lengths] for lengths in patterns.T), 0
        )
        repeats, lookahead = updated, updated + step / (step + 3) * (updated - repeats)
    return repeats
