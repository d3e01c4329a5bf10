"""Skew-resistant running totals, row numbers, ranks and lags for groups of any size.

A window function sends each group to one task, which fails when a group is a third of the table or
all of it. These operators range-partition the data into blocks using sampled boundary rows, so a large
group spans many blocks. One shuffle assigns each block to its own task, windows run within each block,
and a summary of at most two rows per block carries state across block boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    get,
    lag,
    lit,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from martwright.functions.columns import all_of
from martwright.operators.frames import (
    deduplicate_with_counts,
    repeated,
    stack_variants,
)
from martwright.session import get_shuffle_partitions
from martwright.sources.scratch import checkpointed

SAMPLED_ROWS_PER_BLOCK = 32

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Descending:
    """A descending sort key, with nulls last."""

    name: str


SortKey = str | Descending


class _RangeBlocks:
    """Checkpointed `rows` with a `_block` range partition ID. Every block but the last ends with a boundary row."""

    def __init__(self, df: DataFrame, sort_keys: Sequence[SortKey]) -> None:
        self._descends: dict[str, bool] = {}
        for key in sort_keys:
            self._descends.setdefault(
                *((key.name, True) if isinstance(key, Descending) else (key, False))
            )
        self.order = [
            desc(name) if is_descending else asc(name)
            for name, is_descending in self._descends.items()
        ]

        df = checkpointed(df)
        keys_df = df.select(*self._descends)
        boundaries = self._sample_boundaries(keys_df)
        self.count = len(boundaries) + 1
        self._boundaries = from_json(
            lit(f"[{','.join(boundaries)}]"),
            ArrayType(keys_df.schema),
            _LOSSLESS_JSON_OPTIONS,
        )
        self.rows = df.withColumn("_block", self._binary_search())

    def boundary(self, block_id: Column) -> Column:
        """Return the sort keys of a block's upper boundary as a struct, or null if it has none."""
        return get(self._boundaries, block_id)

    def _sample_boundaries(self, keys_df: DataFrame) -> list[str]:
        num_blocks = get_shuffle_partitions(keys_df.sparkSession)
        fraction = min(
            num_blocks * SAMPLED_ROWS_PER_BLOCK / max(keys_df.count(), 1), 1.0
        )
        sorted_df = (
            keys_df.sample(fraction, seed=0)
            .orderBy(*self.order)
            .select(to_json(F.struct("*"), _LOSSLESS_JSON_OPTIONS))
        )
        sample = [
            key_json
            for (key_json,) in sorted_df.take(2 * num_blocks * SAMPLED_ROWS_PER_BLOCK)
        ]
        return list(
            dict.fromkeys(
                sample[len(sample) * i // num_blocks]
                for i in range(1, num_blocks)
                if sample
            )
        )

    def _binary_search(self) -> Column:
        def is_before_row(boundary: Column) -> Column:
            pairs = {
                name: (
                    (col(name), boundary[name])
                    if is_descending
                    else (boundary[name], col(name))
                )
                for name, is_descending in self._descends.items()
            }
            left, right = (
                F.struct(*(pair[side].alias(name) for name, pair in pairs.items()))
                for side in (0, 1)
            )
            return left < right

        def advance(block_id: Column, step: Column) -> Column:
            next_id = block_id + step
            return when(
                (next_id < self.count) & is_before_row(self.boundary(next_id - 1)),
                next_id,
            ).otherwise(block_id)

        return aggregate(
            lit([2**power for power in reversed(range(self.count.bit_length()))]),
            lit(0),
            advance,
        )


def _null_safe_equals(column_names: Sequence[str], struct: Column) -> Column:
    return all_of(col(name).eqNullSafe(struct[name]) for name in column_names)


def with_running_total(
    df: DataFrame,
    value: Column | str,
    order_by: Sequence[SortKey],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum of `value` (`running_total`) and its sum per group (`group_total`).

    Rows that tie on `order_by` go to one task in nondeterministic order, so it should be unique within a group.
    """
    blocks = _RangeBlocks(df, [*partition_by, *order_by])
    block_id = col("_block")
    block_keys = [*partition_by, "_block"]

    group_window = Window.partitionBy(*partition_by)
    preceding_blocks_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Only the groups at a block's two boundaries can span multiple blocks, which bounds the broadcast size.
    may_span_blocks = _null_safe_equals(
        partition_by, blocks.boundary(block_id - 1)
    ) | _null_safe_equals(partition_by, blocks.boundary(block_id))
    offsets_df = (
        blocks.rows.filter(may_span_blocks)
        .groupBy(*block_keys)
        .agg(F.sum(value).alias("_piece_total"))
        .select(
            F.struct(*block_keys).alias("_piece"),
            F.sum("_piece_total").over(preceding_blocks_window).alias("_before"),
            F.sum("_piece_total").over(group_window).alias("_overall"),
        )
    )

    block_window = Window.partitionBy(*block_keys)
    running_window = block_window.orderBy(*blocks.order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        blocks.rows.repartitionById(blocks.count, block_id)
        .join(
            broadcast(offsets_df), _null_safe_equals(block_keys, col("_piece")), "left"
        )
        .select(
            *df.columns,
            (F.sum(value).over(running_window) + coalesce("_before", lit(0))).alias(
                "running_total"
            ),
            coalesce("_overall", F.sum(value).over(block_window)).alias("group_total"),
        )
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[SortKey],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a one-based row number within each group."""
    numbered_df = with_running_total(df, lit(1), order_by, partition_by)
    return numbered_df.select(*df.columns, col("running_total").alias(output_col))


def with_ranks(df: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """Add descending ranks, with gaps after ties. `measures` maps output names to non-null numeric columns."""
    df = checkpointed(df)
    values_df = df.select(
        stack_variants(
            "_rank",
            {name: {"_value": col(measure)} for name, measure in measures.items()},
        )
    )
    totals_df = with_running_total(
        deduplicate_with_counts(values_df, "_copies"),
        "_copies",
        [Descending("_value")],
        ["_rank"],
    )
    ranks_df = checkpointed(
        totals_df.withColumn(
            "_place", (col("running_total") - col("_copies") + 1).cast("int")
        )
    )
    result_df = df
    for name, measure in measures.items():
        lookup_df = ranks_df.filter(col("_rank") == name).select(
            col("_value").alias(measure), col("_place").alias(name)
        )
        result_df = result_df.join(lookup_df, measure)
    return result_df.select(*df.columns, *measures)


def with_previous(
    df: DataFrame, order_by: Sequence[SortKey], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add `previous`, a struct of the preceding row in each group, or null for the first row.

    The remaining columns break ties in `order_by`, so duplicate rows are adjacent.
    Rows are deduplicated before sorting, and each additional duplicate gets itself as `previous`.
    """
    row_struct = F.struct(*df.columns)
    block_id = col("_block")
    blocks = _RangeBlocks(
        deduplicate_with_counts(df, "_copies"), [*partition_by, *order_by, *df.columns]
    )

    boundary = blocks.boundary(block_id - 1)
    boundary_row = F.struct(*(boundary[name].alias(name) for name in df.columns))
    block_window = Window.partitionBy(*partition_by, block_id).orderBy(*blocks.order)
    previous = coalesce(
        lag(row_struct).over(block_window),
        when((block_id > 0) & _null_safe_equals(partition_by, boundary), boundary_row),
    )
    distinct_df = blocks.rows.repartitionById(blocks.count, block_id).select(
        *df.columns, previous.alias("previous")
    )
    duplicates_df = repeated(blocks.rows, col("_copies") - 1, "_copy")
    return distinct_df.unionByName(
        duplicates_df.select(*df.columns, row_struct.alias("previous"))
    )
