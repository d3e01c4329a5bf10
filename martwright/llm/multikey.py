"""Vectorised multikey quicksort of byte strings that processes all unsorted partitions in each pass."""

from __future__ import annotations

import numpy as np

from martwright.llm.arrays import (
    sliding_uint64_view,
    is_run_start,
    sizes_to_offsets,
    concat_ranges,
)

KEY_BYTES = 8
BELOW, EQUAL, ABOVE = SIDES = range(3)


def multikey_quicksort(
    data: bytes, starts: np.ndarray, lengths: np.ndarray | int, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort substrings of `data` by group and then by their bytes.

    All strings in a group must have the same length, at least `KEY_BYTES`. Each pass splits every
    partition three ways on one key, and only strings whose key equals the pivot advance to the next key.
    Returns the sort order and a mask of the sorted positions where a new distinct string starts.
    """
    key_view = sliding_uint64_view(data, ">")
    lengths = np.broadcast_to(lengths, starts.shape)
    rng = np.random.default_rng(0)

    order = np.argsort(groups, kind="stable")
    is_partition_start = np.append(is_run_start(groups[order]), True)
    positions = np.arange(len(order))
    depths = np.zeros(len(order), np.int64)
    while True:
        is_singleton = is_partition_start[positions] & is_partition_start[positions + 1]
        is_active = ~is_singleton & (depths < lengths[order[positions]])
        positions = positions[is_active]
        depths = depths[is_active]
        if not len(positions):
            return order, is_partition_start[:-1]

        string_ids = order[positions]
        keys = key_view[
            starts[string_ids] + np.minimum(depths, lengths[string_ids] - KEY_BYTES)
        ].astype(np.uint64)
        partition_starts = np.flatnonzero(is_partition_start[positions])
        sizes = np.diff(partition_starts, append=len(positions))
        pivots = np.repeat(
            keys[partition_starts + rng.integers(1 << 62) % sizes], sizes
        )
        sides = (keys >= pivots).view(np.int8) + (keys > pivots)

        subpartition_ids = (
            np.repeat(np.arange(len(partition_starts)) * len(SIDES), sizes) + sides
        )
        subpartition_sizes = np.bincount(
            subpartition_ids, minlength=len(partition_starts) * len(SIDES)
        )
        subpartition_starts = sizes_to_offsets(subpartition_sizes)[:-1]
        is_partition_start[positions[subpartition_starts[subpartition_sizes > 0]]] = (
            True
        )
        for side in SIDES:
            targets = concat_ranges(
                subpartition_starts[side :: len(SIDES)],
                subpartition_sizes[side :: len(SIDES)],
            )
            order[positions[targets]] = string_ids[sides == side]
            if side == EQUAL:
                depths[targets] += KEY_BYTES


def is_repeated_substring(
    data: bytes, starts: np.ndarray, lengths: np.ndarray | int, groups: np.ndarray
) -> np.ndarray:
    """Return a mask of the substrings that duplicate an earlier entry in the same group."""
    order, is_first_occurrence = multikey_quicksort(data, starts, lengths, groups)
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = ~is_first_occurrence
    return is_duplicate
