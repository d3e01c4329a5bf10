"""The staging layer: light cleaning of each raw table, without deduplication.

The models are written as SQL expressions so that one definition serves both as a DataFrame
transformation and as a SQL view.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from martwright.functions.money import AMOUNT_TYPE
from martwright.functions.text import trim_whitespace_sql
from martwright.sources import schemas
from martwright.sources.schemas import Source


@dataclass(frozen=True)
class StagingModel:
    """A model that filters a raw table by the SQL predicate `keep` and selects the `columns` expressions."""

    source: Source
    keep: str
    columns: tuple[str, ...]

    @property
    def column_names(self) -> list[str]:
        """The model's output column names, in order."""
        return [column.split()[-1] for column in self.columns]

    def __call__(self, raw: DataFrame) -> DataFrame:
        """Apply the model to a batch or streaming DataFrame of raw rows."""
        return raw.filter(self.keep).selectExpr(*self.columns)

    def sql(self, raw_table: str) -> str:
        """Render the model as a SQL query against `raw_table`."""
        return f"SELECT {', '.join(self.columns)} FROM {raw_table} WHERE {self.keep}"


def _all_not_null(*columns: str) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def _trim(column: str) -> str:
    return f"{trim_whitespace_sql(column)} AS {column}"


def _trim_lower(column: str) -> str:
    return f"lower({trim_whitespace_sql(column)}) AS {column}"


def _trim_upper(column: str) -> str:
    return f"upper({trim_whitespace_sql(column)}) AS {column}"


def _cast(column: str, data_type: str) -> str:
    return f"CAST({column} AS {data_type}) AS {column}"


stg_customers = StagingModel(
    schemas.CUSTOMERS,
    keep=_all_not_null("customer_id", "customer_unique_id"),
    columns=(
        _trim("customer_id"),
        _trim("customer_unique_id"),
        _cast("customer_zip_code_prefix", "bigint"),
        _trim_lower("customer_city"),
        _trim_upper("customer_state"),
    ),
)

stg_orders = StagingModel(
    schemas.ORDERS,
    keep=_all_not_null("order_id", "customer_id"),
    columns=(
        _trim("order_id"),
        _trim("customer_id"),
        _trim_lower("order_status"),
        _cast("order_purchase_timestamp", "timestamp"),
        "to_date(CAST(order_purchase_timestamp AS timestamp)) AS order_purchase_date",
        _cast("order_approved_at", "timestamp"),
        _cast("order_delivered_carrier_date", "timestamp"),
        _cast("order_delivered_customer_date", "timestamp"),
        _cast("order_estimated_delivery_date", "timestamp"),
    ),
)

# IDs are not trimmed here, so an item with a whitespace-padded order ID matches no order in the fact table join.
stg_order_items = StagingModel(
    schemas.ORDER_ITEMS,
    keep=_all_not_null("order_id", "product_id", "seller_id"),
    columns=(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        _cast("shipping_limit_date", "timestamp"),
        _cast("price", AMOUNT_TYPE),
        _cast("freight_value", AMOUNT_TYPE),
        f"CAST(CAST(price AS {AMOUNT_TYPE}) + CAST(freight_value AS {AMOUNT_TYPE}) AS {AMOUNT_TYPE}) AS total_item_value",
    ),
)

stg_payments = StagingModel(
    schemas.ORDER_PAYMENTS,
    keep=f"{_all_not_null('order_id')} AND payment_value >= 0",
    columns=(
        _trim("order_id"),
        "payment_sequential",
        _trim_lower("payment_type"),
        "payment_installments",
        _cast("payment_value", AMOUNT_TYPE),
    ),
)

stg_products = StagingModel(
    schemas.PRODUCTS,
    keep=_all_not_null("product_id"),
    columns=tuple(schemas.PRODUCTS.columns),
)

stg_reviews = StagingModel(
    schemas.ORDER_REVIEWS,
    keep=_all_not_null("order_id"),
    columns=(
        "order_id",
        "review_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
    ),
)

stg_sellers = StagingModel(
    schemas.SELLERS,
    keep=_all_not_null("seller_id"),
    columns=tuple(schemas.SELLERS.columns),
)

STAGING_MODELS = {
    "stg_customers": stg_customers,
    "stg_orders": stg_orders,
    "stg_order_items": stg_order_items,
    "stg_payments": stg_payments,
    "stg_products": stg_products,
    "stg_reviews": stg_reviews,
    "stg_sellers": stg_sellers,
}
