"""Column expressions for SimHash fingerprints of word windows and blocking keys for exact Hamming-radius search."""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    lit,
    sequence,
    shiftleft,
    shiftright,
    struct,
    transform,
    when,
)

FINGERPRINT_BITS = 60
NUM_BLOCKS = 4
BLOCK_BITS = FINGERPRINT_BITS // NUM_BLOCKS


def window_fingerprints(hashes: Column, size: int, stride: int) -> Column:
    """Return an array of (`size`, `position`, `fingerprint`) for sliding windows of `size` hashes, `stride` apart.

    Each fingerprint bit is a majority vote over the window's hashes. `size` must be 2 ** n - 1, with n at most 6,
    so that each bit's count fits in n bits, one addition updates 60 / n packed counters, and the top bit of
    each counter gives the majority.
    """
    counter_bits = size.bit_length()
    if size != 2**counter_bits - 1 or FINGERPRINT_BITS % counter_bits:
        raise ValueError(f"windows of {size} words are not supported")
    counter_mask = lit(
        sum(1 << bit for bit in range(0, FINGERPRINT_BITS, counter_bits))
    )

    def compute_majority_bits(window: Column, bit_offset: int) -> Column:
        zero = lit(0).cast("long")
        counts = aggregate(
            window,
            zero,
            lambda acc, x: acc + shiftright(x, bit_offset).bitwiseAND(counter_mask),
        )
        return shiftleft(
            shiftright(counts, counter_bits - 1).bitwiseAND(counter_mask), bit_offset
        )

    def build_window_struct(window: Column, index: Column) -> Column:
        fingerprint = reduce(
            add,
            (
                compute_majority_bits(window, bit_offset)
                for bit_offset in range(counter_bits)
            ),
        )
        position = index * stride
        return struct(
            lit(size).alias("size"),
            position.alias("position"),
            fingerprint.alias("fingerprint"),
        )

    last_start = F.size(hashes) - size + 1
    starts = when(last_start >= 1, sequence(lit(1), last_start, lit(stride))).otherwise(
        array()
    )
    return transform(
        transform(starts, lambda start: F.slice(hashes, start, size)),
        build_window_struct,
    )


def block_keys(size: Column, fingerprint: Column) -> Column:
    """Return an array with one join key for each block of the fingerprint's bits."""
    blocks = (
        shiftright(fingerprint, block * BLOCK_BITS).bitwiseAND(2**BLOCK_BITS - 1)
        for block in range(NUM_BLOCKS)
    )
    return array(
        *(
            shiftleft(size * NUM_BLOCKS + block, BLOCK_BITS) + bits
            for block, bits in enumerate(blocks)
        )
    )


def multiprobe_masks(radius: int) -> list[int]:
    """Return XOR masks for the indexed keys so that all fingerprints within Hamming distance `radius` share a key.

    Two fingerprints that differ in at most `radius` bits differ in at most `radius // NUM_BLOCKS` in some block.
    """
    bit_combinations = (
        bits
        for count in range(radius // NUM_BLOCKS + 1)
        for bits in combinations(range(BLOCK_BITS), count)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_combinations]
