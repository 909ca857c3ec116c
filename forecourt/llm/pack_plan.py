"""Plan sequence packing from a length histogram (based on Krell et al., 2021).

A pattern is a combination of up to three lengths that fills a sequence exactly. Non-negative least
squares fits a repeat count for each pattern so that their combined usage matches the histogram.
The counts are rounded, and the remaining pieces are packed with best-fit decreasing. Time and memory
depend on the sequence capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_SWEEPS = 30
_STEPS_PER_SWEEP = 60
_PATTERN_SCALE_FACTORS = (1, 0.99, 0.95, 0.8)


class Slot(NamedTuple):
    """Space for `side_by_side` adjacent pieces of one `length`, starting at `offset` in each sequence of a range."""

    length: int
    first_sequence: int
    sequences: int
    offset: int
    side_by_side: int


def plan_slots(histogram: np.ndarray) -> list[Slot]:
    """Allocate slots for exactly `histogram[n]` pieces of each length n. The last index is the sequence capacity.

    Exact patterns can exhaust the short pieces needed to fill gaps around the remaining pieces. Several
    roundings of the repeat counts are tried, some scaled down slightly, and the shortest plan is returned.
    """
    patterns, repeats = fit_patterns(histogram)
    fraction_order = np.argsort(-(repeats % 1), kind="stable")
    patterns, repeats = patterns[fraction_order].tolist(), repeats[fraction_order]
    roundings = [
        list(zip(patterns, (scale * repeats).astype(np.int64).tolist()))
        for scale in _PATTERN_SCALE_FACTORS
    ]
    rounded_up = [*roundings[0], *((pattern, 1) for pattern in patterns)]
    return min(
        (
            sorted(_allocate_slots(counts, histogram))
            for counts in (rounded_up, *roundings)
        ),
        key=count_sequences,
    )


def count_sequences(slots: list[Slot]) -> int:
    """Return the number of sequences a plan uses."""
    return max((slot.first_sequence + slot.sequences for slot in slots), default=0)


def fit_patterns(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns (three descending lengths, zero-padded) and their fitted positive repeat counts.

    There are about capacity^2 / 12 patterns, and a dense fit over all of them would round to zero.
    To keep the solution sparse, each sweep scans all patterns, adds those that reduce the squared
    error most steeply to the active set, and refits that set.
    """
    target = histogram.astype(np.float64)
    patterns = np.zeros((0, 3), np.int64)
    repeats = np.zeros(0)
    for _ in range(_SWEEPS):
        residual = target - _pattern_usage(patterns, repeats, len(target))
        candidates = _steepest_patterns(np.where(histogram > 0, residual, -np.inf))
        if not len(candidates):
            break
        patterns, indices = np.unique(
            np.vstack([patterns, candidates]), axis=0, return_index=True
        )
        repeats = _projected_gradient_descent(
            patterns, np.append(repeats, np.zeros(len(candidates)))[indices], target
        )
        patterns = patterns[repeats > 0]
        repeats = repeats[repeats > 0]
    return patterns, repeats


def _pattern_usage(patterns: np.ndarray, repeats: np.ndarray, size: int) -> np.ndarray:
    usage = np.bincount(patterns.ravel(), np.repeat(repeats, 3), size)
    usage[0] = 0
    return usage


def _steepest_patterns(residual: np.ndarray) -> np.ndarray:
    """For each under-allocated length, select its pattern with the largest total residual, if that exceeds 0.5."""
    capacity = len(residual) - 1
    residual = np.append(0.0, residual[1:])
    patterns = []
    for length in np.flatnonzero(residual > 0).tolist():
        free_space = capacity - length
        pair_residuals = residual[: free_space + 1] + residual[free_space::-1]
        second_length = int(pair_residuals.argmax())
        if residual[length] + pair_residuals[second_length] > 0.5:
            patterns.append(
                sorted(
                    (length, second_length, free_space - second_length), reverse=True
                )
            )
    return np.array(patterns, np.int64).reshape(-1, 3)


def _projected_gradient_descent(
    patterns: np.ndarray, repeats: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent. Hessian row sums bound the curvature, giving safe step sizes."""
    curvature = _pattern_usage(patterns, np.ones(len(patterns)), len(target))[
        patterns
    ].sum(axis=1)
    first, second, third = np.ascontiguousarray(patterns.T)
    lookahead = repeats
    for step in range(_STEPS_PER_SWEEP):
        residual = target - _pattern_usage(patterns, lookahead, len(target))
        updated = np.maximum(
            lookahead
            + (residual[first] + residual[second] + residual[third]) / curvature,
            0,
        )
        lookahead = updated + step / (step + 3) * (updated - repeats)
        repeats = updated
    return repeats


def _allocate_slots(
    pattern_counts: list[tuple[list[int], int]], histogram: np.ndarray
) -> Iterator[Slot]:
    """Allocate each pattern up to its requested count while pieces remain, then pack the rest by best fit."""
    remaining, next_sequence = histogram.tolist(), 0
    for pattern, requested in pattern_counts:
        lengths, offset = [length for length in pattern if length], 0
        if repeats := min(
            requested,
            *(remaining[length] // lengths.count(length) for length in lengths),
        ):
            for length in lengths:
                yield Slot(length, next_sequence, repeats, offset, 1)
                remaining[length] -= repeats
                offset += length
            next_sequence += repeats
    yield from _best_fit_decreasing(np.array(remaining), next_sequence)


def _best_fit_decreasing(histogram: np.ndarray, first_sequence: int) -> Iterator[Slot]:
    """Pack pieces with best-fit decreasing, processing ranges of sequences with equal free space together."""
    capacity = len(histogram) - 1
    ranges = [(capacity, first_sequence, int(histogram.sum()))]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        n_pieces = int(histogram[length])
        while n_pieces:
            free_space, start, n_available = ranges.pop(bisect_left(ranges, (length,)))
            per_sequence = min(free_space // length, n_pieces)
            n_sequences = min(n_available, n_pieces // per_sequence)
            yield Slot(length, start, n_sequences, capacity - free_space, per_sequence)
            n_pieces -= n_sequences * per_sequence
            insort(ranges, (free_space - per_sequence * length, start, n_sequences))
            if n_sequences < n_available:
                insort(
                    ranges, (free_space, start + n_sequences, n_available - n_sequences)
                )
