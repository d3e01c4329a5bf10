"""Utilities for reshaping DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

from martwright.functions.columns import ColumnOrName, column

ROWS_PER_CHUNK = 100_000


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. A balanced union tree keeps plan analysis cheap for long lists."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there is nothing to combine")
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    left = union_all(dfs[:middle], fill_missing)
    right = union_all(dfs[middle:], fill_missing)
    return left.unionByName(right, allowMissingColumns=fill_missing)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending `label_col` with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def stack_variants(
    label_col: str, variants: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Return a generator column that emits one row per variant: its name in `label_col`, then its columns."""
    structs = [
        struct(
            lit(name).alias(label_col),
            *(value.alias(field) for field, value in fields.items()),
        )
        for name, fields in variants.items()
    ]
    return inline(array(*structs))


def create_single_row_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(0, 1, 1, 1).select()


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame from a plan literal; `createDataFrame` would start Python workers."""
    records = from_json(
        lit(json.dumps(list(rows))), ArrayType(StructType.fromDDL(schema))
    )
    return create_single_row_df(spark).select(inline(records))


def deduplicate_with_counts(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Deduplicate rows and store each row's occurrence count in `count_col`.

    Joining the deduplicated table and multiplying by the count gives the same totals as joining the
    original, while avoiding a many-to-many row explosion on hot keys.
    """
    return df.groupBy(*df.columns).agg(F.count("*").alias(count_col))


def with_summary(df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row, as a scalar subquery rather than a join."""
    summary_struct = summary_df.select(struct("*")).scalar()
    return (
        df.withColumn("_summary", summary_struct)
        .select("*", "_summary.*")
        .drop("_summary")
    )


def repeated(
    df: DataFrame,
    count: ColumnOrName,
    index_col: str,
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Repeat each row `count` times with a 0-based `index_col`. Rows whose count is null or below 1 are dropped.

    Large counts are split into chunks, which are rebalanced across the cluster before being exploded.
    """
    last, first = col("_last"), col("_first")
    chunk_starts = sequence(lit(0), greatest(last, lit(0)), lit(rows_per_chunk))
    chunks = (
        df.withColumn("_last", column(count).cast("bigint") - 1)
        .filter(last >= 0)
        .withColumn("_first", explode(chunk_starts))
        .hint("rebalance")
    )
    indices = sequence(first, least(first + (rows_per_chunk - 1), last))
    return chunks.withColumn(index_col, explode(indices)).drop("_first", "_last")
