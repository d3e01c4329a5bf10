"""Declared schemas for the marketplace's source data."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date

from martwright.functions.columns import quote_identifier


@dataclass(frozen=True)
class Source:
    """A CSV source and the raw table that it loads into.

    `columns` maps each name to `string`, `bigint` or `double`. `pattern` is a regular expression for
    the full file name; the default matches names like `orders_0042.csv`. Files modified at or before `start_date`
    are ignored. If `columns` is empty, the schema is inferred from the files at load time.
    """

    name: str
    columns: Mapping[str, str] = field(default_factory=dict)
    pattern: str | None = None
    start_date: date | None = None

    @property
    def table(self) -> str:
        """The name of the raw table."""
        return f"raw_{self.name}"

    @property
    def key(self) -> str:
        """The declared key, which is the first column. It may contain duplicates, and loading never relies on it."""
        return next(iter(self.columns))

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{quote_identifier(name)} {data_type}"
            for name, data_type in self.columns.items()
        )

    @property
    def loaded_schema(self) -> str:
        """The schema plus the `file_path` lineage column, which both full and incremental loads add."""
        return f"{self.schema}, file_path string"

    @property
    def file_pattern(self) -> str:
        """The regular expression that file names must match."""
        return self.pattern or rf"{self.name}_[0-9]+\.csv"


# The columns of the eight exports, in file order. The `lenght` misspelling comes from the product export.
ORDERS = Source(
    "orders",
    {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "string",
        "order_approved_at": "string",
        "order_delivered_carrier_date": "string",
        "order_delivered_customer_date": "string",
        "order_estimated_delivery_date": "string",
    },
)
CUSTOMERS = Source(
    "customers",
    {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "string",
        "customer_city": "string",
        "customer_state": "string",
    },
)
ORDER_ITEMS = Source(
    "order_items",
    {
        "order_id": "string",
        "order_item_id": "bigint",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "string",
        "price": "double",
        "freight_value": "double",
    },
)
ORDER_PAYMENTS = Source(
    "order_payments",
    {
        "order_id": "string",
        "payment_sequential": "bigint",
        "payment_type": "string",
        "payment_installments": "bigint",
        "payment_value": "double",
    },
)
ORDER_REVIEWS = Source(
    "order_reviews",
    {
        "review_id": "string",
        "order_id": "string",
        "review_score": "bigint",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": "string",
    },
)
PRODUCTS = Source(
    "products",
    {
        "product_id": "string",
        "product_category_name": "string",
        "product_name_lenght": "bigint",
        "product_description_lenght": "bigint",
        "product_photos_qty": "bigint",
        "product_weight_g": "double",
        "product_length_cm": "double",
        "product_height_cm": "double",
        "product_width_cm": "double",
    },
)
SELLERS = Source(
    "sellers",
    {
        "seller_id": "string",
        "seller_zip_code_prefix": "string",
        "seller_city": "string",
        "seller_state": "string",
    },
)
CATEGORY_TRANSLATION = Source(
    "category_translation",
    {"product_category_name": "string", "category_english": "string"},
)

SOURCES = (
    ORDERS,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    PRODUCTS,
    SELLERS,
    CATEGORY_TRANSLATION,
)

TABLE_SCHEMAS = {
    **{source.table: source.schema for source in SOURCES},
    "landing_files": "file_path string, modified_at timestamp_ntz, content string",
    "order_feed": f"record_id bigint, extracted_ms bigint, received_at timestamp_ntz, {ORDERS.schema}",
}

# Accepted values for order status and payment type.
ORDER_STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "invoiced",
    "processing",
    "created",
    "approved",
)
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")


def get_sources_by_name(names: Collection[str] | None) -> tuple[Source, ...]:
    """Return the named sources, or all sources if no names are given."""
    unknown = set(names or ()) - {source.name for source in SOURCES}
    if unknown:
        raise ValueError(f"unknown sources: {', '.join(sorted(unknown))}")
    return tuple(source for source in SOURCES if not names or source.name in names)
