"""Salted joins that spread hot keys across the cluster, for skewed joins that cannot pre-aggregate rows.

Adaptive query execution (AQE) detects skew by compressed size. Millions of duplicate rows compress to
almost nothing, so AQE leaves them in a single task. This module detects hot keys by row count instead.
"""

from __future__ import annotations

import math
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    grouping,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    xxhash64,
)

from martwright.session import run_concurrently, get_shuffle_partitions

# A key is hot if its row count is at least this fraction of the average rows per shuffle partition.
HOT_KEY_LOAD_THRESHOLD = 0.5
# Use many small salt buckets to even out the load, since they are assigned to tasks by hash.
SALT_BUCKETS_PER_PARTITION = 32
# Key counts come from a sample, so a hot key needs enough sampled rows to rule out sampling noise.
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 30


def salted_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join with salted hot keys. Equivalent to `left.join(right, key, how)` for `inner`, `left`, `semi` and `anti`.

    Hot-key rows are spread across salt buckets regardless of input partitioning, and matching rows are replicated
    to each bucket. Detecting hot keys requires a scan of the key columns, so both sides should be cheap to read.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a {how} join cannot be salted")
    # Salting a hot key on the right requires replicating left rows, which is only valid for inner joins.
    spark = left.sparkSession
    hot_keys = run_concurrently(
        spark,
        lambda df: find_hot_keys(df, key),
        [left, right] if how == "inner" else [left],
    )
    loads = hot_keys[-1] | hot_keys[0]
    if not loads:
        return left.join(right, key, how)

    plan = spark.createDataFrame(
        [
            (value, math.ceil(load * SALT_BUCKETS_PER_PARTITION), value in hot_keys[0])
            for value, load in loads.items()
        ],
        f"_hot_key {left.schema[key].dataType.simpleString()}, _pieces int, _divides_left boolean",
    )
    salted_left = _with_salt(left, key, plan, is_left=True)
    salted_right = _with_salt(right, key, plan, is_left=False)
    return salted_left.join(salted_right, [key, "_salt"], how).drop("_salt")


def find_hot_keys(df: DataFrame, key: str) -> dict[Any, float]:
    """Map each hot key to its estimated load in shuffle partitions. There are at most two hot keys per partition."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    counts = (
        df.select(key)
        .sample(SAMPLE_FRACTION, seed=0)
        .rollup(key)
        .agg(grouping(key), count("*"))
    )
    frequent_keys = counts.toDF("key", "is_total", "rows").filter(
        col("rows") >= MIN_SAMPLED_ROWS
    )
    top_counts = frequent_keys.orderBy(desc("rows")).take(
        math.ceil(num_partitions / HOT_KEY_LOAD_THRESHOLD) + 1
    )
    loads = {
        row.key: row.rows * num_partitions / top_counts[0].rows
        for row in top_counts
        if not row.is_total
    }
    return {
        value: load for value, load in loads.items() if load >= HOT_KEY_LOAD_THRESHOLD
    }


def repartition_unless_skewed(
    df: DataFrame, key: str, keys: DataFrame | None = None
) -> DataFrame:
    """Repartition by `key` so that a group-by including `key` and a join on `key` share one shuffle.

    If any key is hot, return `df` unchanged so that aggregation reduces its rows before they reach a single task.
    Hot keys are detected in `keys` (default: `df`), which should be cheap to read.
    """
    return (
        df if find_hot_keys(df if keys is None else keys, key) else df.repartition(key)
    )


def _with_salt(
    df: DataFrame, key: str, salt_plan: DataFrame, is_left: bool
) -> DataFrame:
    joined_df = df.join(
        broadcast(salt_plan), col(key).eqNullSafe(col("_hot_key")), "left"
    )
    is_skewed_side = col("_divides_left").eqNullSafe(is_left)
    # Salt by row position, since duplicates are otherwise identical. Sorting keeps it deterministic on task retries.
    salt = (monotonically_increasing_id() + spark_partition_id()) % col("_pieces")
    salted_df = (
        joined_df.filter(is_skewed_side)
        .sortWithinPartitions(xxhash64(*df.columns))
        .withColumn("_salt", salt)
    )
    all_salts = sequence(lit(0), coalesce("_pieces", lit(1)) - 1)
    replicated_df = joined_df.filter(~is_skewed_side).withColumn(
        "_salt", explode(all_salts)
    )
    return salted_df.unionByName(replicated_df).select(*df.columns, "_salt")
