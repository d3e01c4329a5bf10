"""Approximate profiling with mergeable sketches: one scan, fixed memory, and no shuffle of raw values."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    spark_partition_id,
    when,
    xxhash64,
)

from martwright.operators.frames import stack_variants
from martwright.operators.profiling import schema_report
from martwright.operators.quantiles import approx_quantiles

# Partial sketches are first merged into this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 256


def _merge_group() -> Column:
    return (spark_partition_id() % MERGE_GROUPS).alias("_merge_group")


def estimated_cardinalities(table: DataFrame, log2_registers: int = 15) -> DataFrame:
    """Return each column's exact non-null count (`filled_rows`) and HyperLogLog `distinct_estimate`, ignoring nulls.

    The standard error is about 1.04 / sqrt(2 ** `log2_registers`), or 0.6% by default.
    """
    sketches = {
        name: {
            "filled_rows": count(name),
            "sketch": hll_sketch_agg(
                when(isnotnull(name), xxhash64(name)), log2_registers
            ),
        }
        for name in table.columns
    }
    estimates_df = (
        table.groupBy(_merge_group())
        .agg(stack_variants("column_name", sketches))
        .groupBy("column_name")
        .agg(
            F.sum("filled_rows").alias("filled_rows"),
            least(
                hll_sketch_estimate(hll_union_agg("sketch")), F.sum("filled_rows")
            ).alias("distinct_estimate"),
        )
    )
    return (
        schema_report(table)
        .select("column_name")
        .join(estimates_df, "column_name", "left")
        .fillna(0)
    )


def estimate_group_quantiles(
    table: DataFrame,
    value: str,
    quantiles: Mapping[str, float],
    group_by: Sequence[str],
    rank_error: float,
) -> DataFrame:
    """Return each group's non-null count (`<value>_count`) and an observed value approximating each named quantile."""
    estimates_df = (
        table.dropna(subset=[value])
        .groupBy(*group_by)
        .agg(
            count("*").alias(f"{value}_count"),
            approx_quantiles(value, list(quantiles.values()), rank_error).alias(
                "_quantiles"
            ),
        )
    )
    quantile_cols = {
        name: col("_quantiles")[position] for position, name in enumerate(quantiles)
    }
    return estimates_df.withColumns(quantile_cols).drop("_quantiles")


def estimate_frequent_values(
    table: DataFrame, min_share: float, share_error: float
) -> DataFrame:
    """Return each column's frequent values: those estimated to occur in at least `min_share` of its non-null rows.

    The error in `count_estimate` is at most `share_error * filled_rows`, so every value above
    `min_share + share_error` is reported, and none below `min_share - share_error`.
    """
    if not 0 < share_error < min_share <= 1:
        raise ValueError("shares must satisfy 0 < share_error < min_share <= 1")
    # A frequent-items sketch has an error of at most 3.5 / size of the total count, and a load factor of 0.75.
    max_items_tracked = math.ceil(0.75 * 3.5 / share_error)
    top_k = math.ceil(1 / (min_share - share_error))
    unpivoted_df = table.select(
        stack_variants(
            "column_name",
            {name: {"value": col(name).cast("string")} for name in table.columns},
        )
    )
    partial_sketches_df = (
        unpivoted_df.dropna()
        .groupBy("column_name", _merge_group())
        .agg(
            count("*").alias("filled_rows"),
            expr(
                f"approx_top_k_accumulate(value, {max(max_items_tracked, top_k)})"
            ).alias("sketch"),
        )
    )
    merged_df = partial_sketches_df.groupBy("column_name").agg(
        F.sum("filled_rows").alias("filled_rows"),
        expr(f"approx_top_k_estimate(approx_top_k_combine(sketch), {top_k})").alias(
            "candidates"
        ),
    )
    return (
        merged_df.select(
            "*", inline("candidates").alias("common_value", "count_estimate")
        )
        .filter(col("count_estimate") >= min_share * col("filled_rows"))
        .select("column_name", "common_value", "filled_rows", "count_estimate")
    )
