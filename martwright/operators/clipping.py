"""Sigma clipping: iterative outlier removal, since extreme values mask smaller outliers.

Clipping can only narrow a group's value range, so each pass over the data aggregates the remaining
range into a bounded-size histogram with exact moments. A task clips that histogram iteratively
until a cutoff falls inside a bin, and the next pass re-bins the narrowed range. Dozens of
iterations therefore need only two or three passes, and all comparisons use exact integer arithmetic.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from decimal import Decimal
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, struct

from martwright.functions.money import AMOUNT_TYPE
from martwright.operators.frames import deduplicate_with_counts, union_all
from martwright.sources.scratch import checkpointed

MAX_BINS = 250_000

_PASS_RESULT_SCHEMA = "low bigint, high bigint, rounds int, stable boolean, kept bigint, mean double, stdev double"


def clip_until_stable(
    df: DataFrame,
    value_col: str,
    group_by: Sequence[str],
    sigma_threshold: float = 3,
    scale: int = 2,
    max_bins: int = MAX_BINS,
) -> DataFrame:
    """Per group, drop values over `sigma_threshold` sample standard deviations from the mean until convergence.

    Values are rounded to `scale` decimal places, and nulls are ignored. Returns each group's input count (`values`),
    the number of iterations that removed outliers (`rounds`), and the count (`kept`) and statistics of retained values.
    """
    if sigma_threshold < 1:
        raise ValueError(
            f"a sigma_threshold below 1 could remove every value; got {sigma_threshold}"
        )
    units = F.round(col(value_col).cast(AMOUNT_TYPE) * 10**scale).cast("bigint")
    counts = checkpointed(
        deduplicate_with_counts(
            df.dropna(subset=[value_col]).select(*group_by, units.alias("units"))
        )
    )
    ranges = counts.groupBy(*group_by).agg(
        F.sum("copies").alias("values"),
        F.min("units").alias("low"),
        F.max("units").alias("high"),
        lit(0).alias("rounds"),
    )
    key_cols = [*group_by, "values"]
    schema = (
        f"{ranges.select(*key_cols).schema.toNullable().toDDL()}, {_PASS_RESULT_SCHEMA}"
    )
    clip = _make_histogram_clipper(key_cols, Fraction(str(sigma_threshold)))

    converged_dfs = []
    while True:
        histograms = _build_histograms(counts, ranges, group_by, max_bins)
        pass_result = checkpointed(
            histograms.groupBy(*key_cols).applyInPandas(clip, schema)
        )
        converged_dfs.append(pass_result.where("stable"))
        ranges = pass_result.where("NOT stable")
        if ranges.isEmpty():
            break

    def to_amount(units_col: str) -> Column:
        return (col(units_col) * lit(Decimal(1).scaleb(-scale))).cast(AMOUNT_TYPE)

    return union_all(converged_dfs).select(
        *key_cols,
        "rounds",
        "kept",
        (col("mean") / 10**scale).alias("mean_value"),
        (col("stdev") / 10**scale).alias("stdev_value"),
        to_amount("low").alias("min_value"),
        to_amount("high").alias("max_value"),
    )


def _build_histograms(
    counts: DataFrame, ranges: DataFrame, group_by: Sequence[str], max_bins: int
) -> DataFrame:
    """Build a histogram of at most `max_bins` bins for each group in `ranges`, covering `low` to `high`."""
    group_key = struct(*group_by).alias("_group")
    bin_width = expr(f"(high - low) div {max_bins} + 1")
    units = col("units").cast("decimal(38,0)")
    return (
        counts.select(group_key, "units", "copies")
        .join(ranges.select(group_key, "*"), "_group")
        .where(col("units").between(col("low"), col("high")))
        .groupBy(
            *group_by,
            "values",
            "rounds",
            floor((col("units") - col("low")) / bin_width).alias("bin"),
        )
        .agg(
            F.min("units").alias("least"),
            F.max("units").alias("greatest"),
            F.sum("copies").alias("size"),
            F.sum(units * col("copies")).alias("total"),
            F.sum(units * units * col("copies")).alias("squares"),
        )
    )


def _make_histogram_clipper(
    key_cols: Sequence[str], threshold: Fraction
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Return a function that clips one histogram. It is self-contained so executors need not import this package."""

    def clip(histogram: pd.DataFrame) -> pd.DataFrame:
        bins = histogram.sort_values("bin")
        bin_mins, bin_maxes, sizes, totals, squares = (
            [int(value) for value in bins[name]]
            for name in ("least", "greatest", "size", "total", "squares")
        )
        count = sum(sizes)
        total = sum(totals)
        sum_of_squares = sum(squares)
        first = 0
        last = len(bins) - 1
        iterations = int(bins["rounds"].iloc[0])
        while True:
            # Retain a value x if (count * x - total) ** 2 <= threshold ** 2 * count ** 2 * variance.
            variance = Fraction(
                count * sum_of_squares - total**2, count * max(count - 1, 1)
            )
            max_scaled_deviation = math.isqrt(
                math.floor(threshold**2 * count**2 * variance)
            )
            low = max(
                bin_mins[first],
                math.ceil(Fraction(total - max_scaled_deviation, count)),
            )
            high = min(bin_maxes[last], (total + max_scaled_deviation) // count)
            converged = (low, high) == (bin_mins[first], bin_maxes[last])
            if converged:
                break
            iterations += 1
            while bin_maxes[first] < low or bin_mins[last] > high:
                idx = first if bin_maxes[first] < low else last
                count = count - sizes[idx]
                total = total - totals[idx]
                sum_of_squares = sum_of_squares - squares[idx]
                first, last = (first + 1, last) if idx == first else (first, last - 1)
            if bin_mins[first] < low or bin_maxes[last] > high:
                break
        stdev = math.sqrt(variance) if count > 1 else None
        return (
            bins[list(key_cols)]
            .head(1)
            .assign(
                low=low,
                high=high,
                rounds=iterations,
                stable=converged,
                kept=count,
                mean=total / count,
                stdev=stdev,
            )
        )

    return clip
