"""Per-group quantiles: exact ones distributed across tasks, and sketch-based approximations."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, percentile_approx, when

from martwright.functions.columns import ColumnOrName
from martwright.operators.frames import deduplicate_with_counts
from martwright.operators.ordering import with_running_total


def compute_exact_quantiles(
    df: DataFrame,
    value: str,
    fractions: Sequence[float],
    group_by: Sequence[str] = (),
    interpolate: bool = True,
) -> DataFrame:
    """Return a `quantiles` array per group, with one element for each of `fractions`. Nulls are ignored.

    Results match SQL's `percentile_cont`, or `percentile_disc` when `interpolate` is false.
    Spark's built-ins keep all of a group's distinct values in one task's memory and compute in
    doubles; this function ranks value counts across the cluster and preserves decimal precision.
    Each fraction is converted to the nearest ratio with a denominator of up to a million, so 5/6 is exact too.
    """
    if not all(0 <= fraction <= 1 for fraction in fractions):
        raise ValueError(f"quantiles lie between 0 and 1; got {list(fractions)}")
    value_counts_df = deduplicate_with_counts(
        df.select(*group_by, value).dropna(subset=[value]), "_copies"
    )
    ranked_df = with_running_total(value_counts_df, "_copies", [value], group_by)
    quantile_fn = _continuous_quantile if interpolate else _discrete_quantile
    quantiles = [
        quantile_fn(col(value), Fraction(fraction).limit_denominator())
        for fraction in fractions
    ]
    return ranked_df.groupBy(*group_by).agg(array(*quantiles).alias("quantiles"))


def _min_where(value: Column, condition: Column) -> Column:
    return F.min(when(condition, value))


def _discrete_quantile(value: Column, fraction: Fraction) -> Column:
    reaches_quantile = (
        col("running_total") * fraction.denominator
        >= col("group_total") * fraction.numerator
    )
    return _min_where(value, reaches_quantile)


def _continuous_quantile(value: Column, fraction: Fraction) -> Column:
    # Positions are zero-based and scaled by the denominator so that they are integers.
    scale = fraction.denominator
    target = (col("group_total") - 1) * fraction.numerator
    last_position = (col("running_total") - 1) * scale
    lower = _min_where(value, last_position > target - scale)
    upper = _min_where(value, last_position >= target)
    return lower + (upper - lower) * F.max(target % scale).cast("decimal(7,0)") / scale


def approx_quantiles(
    value: ColumnOrName, fractions: Sequence[float], rank_error: float
) -> Column:
    """Aggregate to an array of approximate quantiles: observed values with relative rank error at most `rank_error`.

    The sketch uses twice the requested accuracy to allow for error from merging partial sketches.
    """
    return percentile_approx(value, list(fractions), math.ceil(2 / rank_error))
