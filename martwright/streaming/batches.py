"""Helpers for writing streaming micro-batches to a warehouse exactly once across restarts.

On restart, Spark replays the uncommitted batch with the same rows. Each batch has a label, and
`Warehouse.append` and `RunningTotals.add` skip labels they have already processed, so replays are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from martwright.sources.warehouse import Warehouse

# Default bucket count for tables that a stream uses for key lookups.
# Aim for about one bucket per gigabyte for large tables. The count is fixed when the table is created.
DEFAULT_BUCKETS = 16
COMPACT_AFTER_BATCHES = 16


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job: str,
    handle_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handle_batch` with each micro-batch and its label, resuming from the job's checkpoint.

    The query stops after processing all available data, unless a trigger `interval` such as `5 minutes` is set.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids reset to 0 if the checkpoint is lost, but the query id also changes, so labels stay unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handle_batch(batch_df, f"{job}_{query_id.replace('-', '')}_{batch_id}")

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", warehouse.checkpoint_path(job))
        .trigger(**trigger)
        .start()
    )


def append_to_history(
    warehouse: Warehouse, table: str, batch_df: DataFrame, label: str
) -> None:
    """Append a batch to a history table, compacting first once `COMPACT_AFTER_BATCHES` batches have accumulated."""
    if (
        not warehouse.has_batch(table, label)
        and warehouse.appended_batches(table) >= COMPACT_AFTER_BATCHES
    ):
        warehouse.compact(table)
        warehouse.release_superseded(table)
    warehouse.append(table, batch_df, label)


@dataclass(frozen=True)
class RunningTotals:
    """A small table of running aggregates per key, updated exactly once per batch.

    `combine` maps each measure to an aggregate function, such as `sum`; the other `schema` columns are grouping keys.
    Each row stores the label of the last merged batch, so totals and progress are committed atomically.
    """

    table: str
    schema: str
    combine: Mapping[str, Callable[[str], Column]]

    def create(self, warehouse: Warehouse) -> None:
        """Create an empty table if it does not exist."""
        warehouse.create(self.table, f"{self.schema}, last_batch string")

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the current totals."""
        return warehouse.read(self.table).drop("last_batch")

    def add(self, warehouse: Warehouse, measures: DataFrame, label: str) -> bool:
        """Merge a batch's measures into the totals. For a replayed batch, skip the write and return False."""
        if not warehouse.read(self.table).filter(col("last_batch") == label).isEmpty():
            return False
        combined_df = self.read(warehouse).unionByName(measures)
        group_keys = [name for name in combined_df.columns if name not in self.combine]
        totals = combined_df.groupBy(*group_keys).agg(
            *(agg_func(name).alias(name) for name, agg_func in self.combine.items())
        )
        warehouse.replace(self.table, totals.withColumn("last_batch", lit(label)))
        warehouse.release_superseded(self.table)
        return True


def deduplicate_stream(stream_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of `columns` only in the batch where it first appears. Requires update mode.

    Unlike a streaming `dropDuplicates`, partial aggregation collapses duplicates before the shuffle, so a
    record that is redelivered millions of times does not create a straggler task.
    """
    timestamped_df = stream_df.select(
        *columns, current_timestamp().alias("_batch_time")
    )
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        timestamped_df.groupBy(*columns)
        .agg(is_new.alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
