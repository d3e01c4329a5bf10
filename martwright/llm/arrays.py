"""NumPy utilities for ragged arrays and hashing."""

from __future__ import annotations

import numpy as np

# 2 ** 64 divided by the golden ratio, and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

LOW_32_BITS_MASK = 0xFFFFFFFF


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 where each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.cumulative_sum(np.asarray(sizes, np.int64), include_initial=True)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first element is always true."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def sliding_uint64_view(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Return a view whose element i is the eight bytes at offset i, read as a uint64."""
    return np.ndarray(max(len(data) - 7, 0), f"{byte_order}u8", data, strides=(1,))


def minimizers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the minimum hash in each sliding window, taking the leftmost on ties.

    Identical windows therefore select the same relative offset, wherever they occur.
    """
    window_mins = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        window_mins = np.minimum(window_mins[:-step], window_mins[step:])
        current_size += step
    return (window_mins & LOW_32_BITS_MASK).view(np.int64)
