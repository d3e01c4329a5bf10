"""Streaming jobs for order items: the live fact table, live monthly sales and data quality validation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from martwright import checks
from martwright.functions import dates, money
from martwright.operators.frames import deduplicate_with_counts, union_all
from martwright.operators.joins import salted_join
from martwright.plans.marts import fact_orders
from martwright.plans.staging import stg_order_items, stg_orders
from martwright.session import run_concurrently
from martwright.sources.scratch import Stager, short_lived_staging
from martwright.sources.versions import PartitionLayout
from martwright.sources.warehouse import Warehouse
from martwright.streaming.batches import (
    DEFAULT_BUCKETS,
    RunningTotals,
    append_to_history,
    start_stream,
)

LIVE_FACT_TABLE = "live_fact_orders"
ARRIVED_ITEMS_TABLE = "arrived_order_items"
ARRIVED_ORDERS_TABLE = "arrived_orders"
ORDER_MONTHS_TABLE = "order_months"
COUNTED_ORDERS_TABLE = "counted_orders"
ACCEPTED_TABLE = "accepted_order_items"
QUARANTINE_TABLE = "quarantined_order_items"
MONTHLY_SALES = RunningTotals(
    "live_monthly_sales",
    f"year int, month int, revenue {money.TOTAL_TYPE}, items_sold bigint, order_count bigint",
    combine={"revenue": F.sum, "items_sold": F.sum, "order_count": F.sum},
)


def maintain_fact_orders(
    raw_items: DataFrame,
    raw_orders: DataFrame,
    warehouse: Warehouse,
    buckets: int = DEFAULT_BUCKETS,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends a row to `live_fact_orders` once an item and a matching order have both arrived.

    Either side can be arbitrarily late, so join state can never be evicted. A stream-stream join would
    keep both full tables in its state store, where a skewed order key cannot be split. Instead, both inputs
    are persisted as Parquet, bucketed by order id, and each batch is joined incrementally: new items with
    all orders, and new orders with earlier items. Only the buckets for the batch's order ids are scanned.
    """
    streams = {
        ARRIVED_ITEMS_TABLE: stg_order_items(raw_items).drop("shipping_limit_date"),
        ARRIVED_ORDERS_TABLE: stg_orders(raw_orders).select(
            "order_id", "customer_id", "order_purchase_date"
        ),
    }

    def append_facts(batch_df: DataFrame, label: str) -> None:
        def persist_batch(name: str) -> DataFrame:
            append_to_history(
                warehouse,
                name,
                batch_df.dropna(subset=[name]).select(f"{name}.*"),
                label,
            )
            return warehouse.read_batch(name, label)

        def read_history(name: str, keys_df: DataFrame) -> DataFrame:
            return warehouse.read_other_batches(
                name, label, warehouse.partitions_of(name, keys_df)
            )

        new_items, new_orders = run_concurrently(
            warehouse.spark, persist_batch, streams
        )
        new_item_facts = fact_orders(
            new_items, new_orders.union(read_history(ARRIVED_ORDERS_TABLE, new_items))
        )
        earlier_item_facts = fact_orders(
            read_history(ARRIVED_ITEMS_TABLE, new_orders), new_orders
        )
        warehouse.append(
            LIVE_FACT_TABLE, new_item_facts.union(earlier_item_facts), label
        )

    for name, df in streams.items():
        warehouse.create(name, df.schema, PartitionLayout.bucketed("order_id", buckets))
    warehouse.create(
        LIVE_FACT_TABLE,
        fact_orders(*(warehouse.read(name, partitions=[]) for name in streams)).schema,
    )
    combined_df = union_all(
        (df.select(struct("*").alias(name)) for name, df in streams.items()),
        fill_missing=True,
    )
    return start_stream(combined_df, warehouse, LIVE_FACT_TABLE, append_facts, interval)


def maintain_monthly_sales(
    raw_items: DataFrame,
    raw_orders: DataFrame,
    dim_date: DataFrame,
    warehouse: Warehouse,
    buckets: int = DEFAULT_BUCKETS,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates `live_monthly_sales` as items arrive for the orders known at its first run.

    `order_months` maps each order to its month, and `counted_orders` tracks the orders already counted per month,
    so an order whose items span several batches is counted once. A batch scans only the matching buckets of both.
    """
    dated_orders = stg_orders(raw_orders).withColumn(
        "date_key", dates.date_key("order_purchase_date")
    )
    order_months = dated_orders.join(dim_date, "date_key").select(
        "order_id", "year", "month"
    )

    def update_monthly_sales(items: DataFrame, label: str) -> None:
        with short_lived_staging(warehouse.spark) as stage:
            # Staging gives Spark size statistics, so a small batch is broadcast in the joins with both lookup tables.
            order_totals = stage(
                items.groupBy("order_id").agg(
                    F.sum("total_item_value").alias("amount"), count("*").alias("items")
                )
            )
            orders, counted_orders = (
                warehouse.read(
                    name, partitions=warehouse.partitions_of(name, order_totals)
                )
                for name in (ORDER_MONTHS_TABLE, COUNTED_ORDERS_TABLE)
            )
            counted_orders = counted_orders.join(
                order_totals, "order_id", "semi"
            ).withColumn("counted", lit(True))
            sales = stage(
                order_totals.join(orders, "order_id").join(
                    counted_orders, order_months.columns, "left"
                )
            )
            monthly_totals = sales.groupBy("year", "month").agg(
                money.total(money.times("amount", "copies")).alias("revenue"),
                F.sum(col("items") * col("copies")).alias("items_sold"),
                count_if(isnull("counted")).alias("order_count"),
            )
            # Write the totals first: once the orders are marked as counted, a replay could not recompute them.
            MONTHLY_SALES.add(warehouse, monthly_totals, label)
            newly_counted = sales.filter(isnull("counted")).select(
                *order_months.columns
            )
            append_to_history(warehouse, COUNTED_ORDERS_TABLE, newly_counted, label)

    layout = PartitionLayout.bucketed("order_id", buckets)
    if not warehouse.exists(ORDER_MONTHS_TABLE):
        warehouse.replace(
            ORDER_MONTHS_TABLE, deduplicate_with_counts(order_months), layout
        )
    warehouse.create(COUNTED_ORDERS_TABLE, order_months.schema, layout)
    MONTHLY_SALES.create(warehouse)
    items = stg_order_items(raw_items).select("order_id", "total_item_value")
    return start_stream(
        items, warehouse, MONTHLY_SALES.table, update_monthly_sales, interval
    )


def gate_order_items(
    raw_items: DataFrame,
    raw_products: DataFrame,
    raw_sellers: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that routes each item to `accepted_order_items`, or to `quarantined_order_items` with `reasons`.

    Items are joined with the batch's unknown ids rather than with all known ids. That set is usually small
    enough to broadcast, which avoids shuffling the items; otherwise, skewed keys such as a hot seller are salted.
    """
    parent_tables = {"product_id": raw_products, "seller_id": raw_sellers}
    rules = {
        "null_id": checks.RowCheck(
            "order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL"
        ),
        "bad_price": checks.expect_column_values_to_be_between(
            "price", 0, strictly=True
        ),
        "bad_freight": checks.expect_column_values_to_be_between("freight_value", 0),
        "unknown_product": checks.expect_column_values_to_be_null("unknown_product_id"),
        "unknown_seller": checks.expect_column_values_to_be_null("unknown_seller_id"),
    }
    reasons = concat_ws(
        ",", *(when(rule.failed(), reason) for reason, rule in rules.items())
    )

    def find_unknown_ids(items: DataFrame, stage: Stager, key: str) -> DataFrame:
        referenced_ids = stage(items.select(key).dropna().distinct())
        known_ids = salted_join(
            parent_tables[key].select(key), referenced_ids, key, "semi"
        ).distinct()
        return stage(
            referenced_ids.join(known_ids, key, "anti").withColumn(
                f"unknown_{key}", col(key)
            )
        )

    def validate_and_route(items: DataFrame, label: str) -> None:
        with short_lived_staging(warehouse.spark) as stage:
            flagged_df, unknown_id_dfs = items, run_concurrently(
                warehouse.spark, partial(find_unknown_ids, items, stage), parent_tables
            )
            for key, unknown_ids in zip(parent_tables, unknown_id_dfs):
                flagged_df = salted_join(flagged_df, unknown_ids, key, "left")
            validated_df = flagged_df.select(*items.columns, reasons.alias("reasons"))
            is_valid = col("reasons") == ""
            outputs = {
                ACCEPTED_TABLE: validated_df.filter(is_valid).drop("reasons"),
                QUARANTINE_TABLE: validated_df.filter(~is_valid),
            }
            warehouse.append_all(outputs, label)

    warehouse.create(ACCEPTED_TABLE, raw_items.schema)
    warehouse.create(QUARANTINE_TABLE, raw_items.withColumn("reasons", lit("")).schema)
    return start_stream(
        raw_items, warehouse, "gate_order_items", validate_and_route, interval
    )
