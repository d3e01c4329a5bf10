"""Plan sequence packing from the histogram of piece lengths alone.

Lengths are binned into a few classes, and all short patterns of classes that fill a sequence are enumerated.
Non-negative least squares fits a repeat count for each pattern to approximate the histogram. The counts
are rounded and the patterns populated with actual lengths that fill a sequence exactly. Remaining pieces
are packed with best-fit decreasing. No step depends on the size of the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

LENGTH_CLASSES = 128
PATTERN_PIECES = 3


class Layout(NamedTuple):
    """Piece lengths shared by `repeats` sequences, run-length encoded as (length, count) pairs."""

    runs: tuple[tuple[int, int], ...]
    repeats: int


def plan_packing(histogram: np.ndarray) -> list[Layout]:
    """Return layouts holding exactly `histogram[n]` pieces of each length n. Sequence capacity is the last index."""
    capacity = len(histogram) - 1
    remaining = histogram.astype(np.int64)
    full_layouts = [
        layout
        for fitted in fit_patterns(histogram)
        for layout in _fill_pattern(*fitted, remaining)
    ]
    return _best_fit_decreasing(full_layouts, remaining, capacity)


def fit_patterns(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Return length-class patterns, longest class first, with the rounded repeat counts that best fit the histogram."""
    classes = _length_classes(len(histogram) - 1)
    demand = np.bincount(classes, histogram)
    patterns = [
        p
        for p in _integer_partitions(classes[-1], PATTERN_PIECES, classes[-1])
        if demand[list(p)].all()
    ]
    packing_matrix = np.zeros((len(demand), len(patterns)))
    for column, pattern in enumerate(patterns):
        np.add.at(packing_matrix[:, column], list(pattern), 1)
    # Weight residuals by token count so that leftover pieces are short ones, which are easy to pack later.
    weights = np.arange(len(demand)) / len(demand)
    repeats = np.rint(
        non_negative_least_squares(packing_matrix * weights[:, None], demand * weights)
    )
    return [(pattern, int(count)) for pattern, count in zip(patterns, repeats) if count]


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 that minimises |matrix @ x - target|, using the Lawson-Hanson active-set method."""
    solution = np.zeros(matrix.shape[1])
    is_free = np.zeros(matrix.shape[1], bool)
    tolerance = 1e-9 * np.abs(target).max(initial=0)
    for _ in range(3 * matrix.shape[1]):
        gradient = np.where(is_free, 0, (target - matrix @ solution) @ matrix)
        if gradient.max() <= tolerance:
            break
        is_free[gradient.argmax()] = True
        while True:
            trial = np.zeros_like(solution)
            columns = matrix[:, is_free]
            trial[is_free] = np.linalg.solve(columns.T @ columns, target @ columns)
            infeasible = np.flatnonzero(trial < 0)
            if not len(infeasible):
                break
            step_sizes = solution[infeasible] / (
                solution[infeasible] - trial[infeasible]
            )
            solution += step_sizes.min() * (trial - solution)
            is_free[infeasible[step_sizes.argmin()]] = False
        solution = trial
    return solution


def _length_classes(capacity: int) -> np.ndarray:
    return np.rint(
        np.arange(capacity + 1) * min(LENGTH_CLASSES, capacity) / capacity
    ).astype(np.int64)


def _integer_partitions(
    total: int, max_parts: int, max_value: int
) -> Iterator[tuple[int, ...]]:
    """Yield each way to write `total` as a descending sum of at most `max_parts` integers up to `max_value`."""
    if total == 0:
        yield ()
    elif max_parts:
        for first in range(min(total, max_value), (total - 1) // max_parts, -1):
            yield from (
                (first, *rest)
                for rest in _integer_partitions(total - first, max_parts - 1, first)
            )


def _fill_pattern(
    pattern: tuple[int, ...], repeats: int, remaining: np.ndarray
) -> Iterator[Layout]:
    """Yield layouts for up to `repeats` full sequences of a pattern, deducting their pieces from `remaining`."""
    capacity = len(remaining) - 1
    classes = _length_classes(capacity)
    candidates = np.full((1, 0), 0)
    for length_class in pattern[:-1]:
        lengths = np.flatnonzero((classes == length_class) & (remaining > 0))
        candidates = np.column_stack(
            [
                np.repeat(candidates, len(lengths), axis=0),
                np.tile(lengths, len(candidates)),
            ]
        )
    candidates = np.column_stack([candidates, capacity - candidates.sum(axis=1)])
    candidates = candidates[candidates[:, -1] > 0]
    multiplicities = (candidates[:, :, None] == candidates[:, None, :]).sum(axis=2)
    while (
        repeats
        and (
            feasible_repeats := (remaining[candidates] // multiplicities).min(axis=1)
        ).any()
    ):
        count, lengths = (
            min(repeats, int(feasible_repeats.max())),
            candidates[feasible_repeats.argmax()],
        )
        np.subtract.at(remaining, lengths, count)
        repeats -= count
        yield Layout(tuple((length, 1) for length in lengths.tolist()), count)


def _best_fit_decreasing(
    full_layouts: list[Layout], remaining: np.ndarray, capacity: int
) -> list[Layout]:
    """Pack each remaining piece, longest first, into the fullest sequence it fits, batching equal lengths."""
    layouts_by_free_space: dict[int, list[Layout]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_layout(layout: Layout, free_space: int) -> None:
        if layout.repeats:
            layouts_by_free_space[free_space].append(layout)
            insort(free_spaces, free_space)

    for length in np.flatnonzero(remaining)[::-1].tolist():
        num_pieces = int(remaining[length])
        while num_pieces:
            best_fit_index = bisect_left(free_spaces, length)
            is_new_layout = best_fit_index == len(free_spaces)
            free_space = capacity if is_new_layout else free_spaces.pop(best_fit_index)
            per_sequence = min(free_space // length, num_pieces)
            runs, repeats = (
                Layout((), num_pieces // per_sequence)
                if is_new_layout
                else layouts_by_free_space[free_space].pop()
            )
            num_sequences = min(repeats, num_pieces // per_sequence)
            add_layout(
                Layout((*runs, (length, per_sequence)), num_sequences),
                free_space - length * per_sequence,
            )
            add_layout(Layout(runs, repeats - num_sequences), free_space)
            num_pieces -= num_sequences * per_sequence
    return full_layouts + [
        layout for layouts in layouts_by_free_space.values() for layout in layouts
    ]
