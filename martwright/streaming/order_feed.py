"""Streaming jobs for the order change feed, which may contain late, out-of-order or duplicate records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, struct, to_date
from pyspark.sql.streaming import StreamingQuery

from martwright.functions import dates
from martwright.functions.text import (
    standardise_text,
    trim_whitespace,
    trim_whitespace_sql,
)
from martwright.operators.joins import salted_join
from martwright.sources.schemas import ORDERS
from martwright.sources.scratch import short_lived_staging
from martwright.sources.versions import PartitionLayout
from martwright.sources.warehouse import Warehouse
from martwright.streaming.batches import (
    DEFAULT_BUCKETS,
    RunningTotals,
    deduplicate_stream,
    start_stream,
)

ORDER_STATES_TABLE = "order_states"
DAILY_ACTIVITY = RunningTotals(
    "daily_order_activity",
    "day date, order_status string, records bigint, late_records bigint, last_received_at timestamp_ntz",
    combine={"records": F.sum, "late_records": F.sum, "last_received_at": F.max},
)

_VERSION_COLUMNS = ("extracted_ms", "record_id")


def upsert_orders(
    feed: DataFrame,
    initial_orders: DataFrame,
    warehouse: Warehouse,
    buckets: int = DEFAULT_BUCKETS,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts the feed into `order_states`, which is initialised from `initial_orders`.

    After every batch the table holds the latest state of each order. It is bucketed by order id, and each
    batch atomically overwrites only the affected buckets.
    """
    if not warehouse.exists(ORDER_STATES_TABLE):
        null_version_columns = (
            lit(None).cast("bigint").alias(name) for name in _VERSION_COLUMNS
        )
        layout = PartitionLayout.bucketed(trim_whitespace_sql("order_id"), buckets)
        warehouse.replace(
            ORDER_STATES_TABLE,
            initial_orders.select(*null_version_columns, *ORDERS.columns),
            layout,
        )

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        with short_lived_staging(warehouse.spark) as stage:
            changes_df = stage(_get_latest_order_states(batch_df))
            if affected_partitions := warehouse.partitions_of(
                ORDER_STATES_TABLE, changes_df
            ):
                target_df = warehouse.read(
                    ORDER_STATES_TABLE, partitions=affected_partitions
                )
                warehouse.replace_partitions(
                    ORDER_STATES_TABLE, _upsert_changes(target_df, changes_df)
                )
                warehouse.release_superseded(ORDER_STATES_TABLE)

    return start_stream(
        feed.dropna(subset=["order_id"]),
        warehouse,
        "upsert_orders",
        upsert_batch,
        interval,
    )


def read_current_orders(warehouse: Warehouse) -> DataFrame:
    """Read the current orders, each with the `record_id` of its latest change (null if never changed)."""
    return warehouse.read(ORDER_STATES_TABLE).select(*ORDERS.columns, "record_id")


def _get_latest_order_states(records: DataFrame) -> DataFrame:
    """Return the latest extracted record for each order. `max` is unaffected by record order or duplicates."""
    latest_record = F.max(struct(*_VERSION_COLUMNS, *ORDERS.columns)).alias("newest")
    return (
        records.groupBy(trim_whitespace("order_id"))
        .agg(latest_record)
        .select("newest.*")
    )


def _upsert_changes(target_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Upsert `changes_df` into `target_df`. For small change sets, the joins do not shuffle the target."""
    target_df = target_df.withColumn("key", trim_whitespace("order_id"))
    changed_keys = changes_df.select(trim_whitespace("order_id").alias("key"))
    # Any change overrides an initial row, but a previously merged row may be newer than a late-arriving record.
    matched_versioned_df = (
        target_df.filter(isnotnull("record_id"))
        .join(changed_keys, "key", "semi")
        .drop("key")
    )
    unchanged_df = salted_join(target_df, changed_keys, "key", "anti").drop("key")
    return unchanged_df.unionByName(
        _get_latest_order_states(changes_df.unionByName(matched_versioned_df))
    )


def maintain_daily_activity(
    feed: DataFrame,
    warehouse: Warehouse,
    late_after_minutes: int = 60,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains `daily_order_activity`: distinct record counts by extraction date and status.

    Records can arrive months late and must still be counted exactly once, so no watermark bounds the state.
    The state store holds one small row per record.
    """
    extracted_at = dates.from_unixtimestamp("extracted_ms", "milliseconds")
    is_late = col("received_at") > dates.add_periods(
        "minute", late_after_minutes, extracted_at
    )
    records = feed.select(
        "record_id",
        "received_at",
        to_date(extracted_at).alias("day"),
        standardise_text("order_status").alias("order_status"),
        is_late.alias("is_late"),
    )

    def count_new_records(new_records: DataFrame, label: str) -> None:
        activity = new_records.groupBy("day", "order_status").agg(
            count("*").alias("records"),
            count_if("is_late").alias("late_records"),
            F.max("received_at").alias("last_received_at"),
        )
        if not DAILY_ACTIVITY.add(warehouse, activity, label):
            # Spark commits streaming state while evaluating the batch, so force evaluation on a replay too.
            new_records.write.format("noop").mode("append").save()

    DAILY_ACTIVITY.create(warehouse)
    new_records = deduplicate_stream(records, records.columns)
    return start_stream(
        new_records,
        warehouse,
        DAILY_ACTIVITY.table,
        count_new_records,
        interval,
        "update",
    )
