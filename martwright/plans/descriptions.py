"""Model and column descriptions, published as warehouse metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

MODEL_DESCRIPTIONS = {
    "stg_customers": "Customer records that have both ids, with padding removed and city and state in standard case.",
    "stg_orders": "Orders that have an id and a customer, with a standard status and typed times.",
    "stg_order_items": "Units sold that name an order, a product and a seller, with exact amounts.",
    "stg_payments": "Payments of zero or more that name an order, with a standard payment type.",
    "stg_products": "Products that have an id, as delivered.",
    "stg_reviews": "Reviews that name an order, with their score and comments as delivered.",
    "stg_sellers": "Sellers that have an id, with their address as delivered.",
    "dim_customers": "Links the customer record of each order to a person and a place.",
    "dim_products": "Each product's untranslated category and its weight.",
    "dim_sellers": "Where each seller is based.",
    "dim_date": "One row for each day that the warehouse covers.",
    "fact_orders": "One sale for each unit sold and each row of its order, whatever the order's status.",
}

# Keyed by column name, since a column has the same meaning in every model.
COLUMN_DESCRIPTIONS = {
    "customer_id": "The customer record of one order. A person gets a new one with each order.",
    "customer_key": "The customer record of one order, as listed in dim_customers.",
    "customer_unique_id": "The person, who stays the same from order to order.",
    "order_purchase_date": "The UTC day of the purchase.",
    "order_estimated_delivery_date": "Midnight of the day for which delivery was promised.",
    "order_item_id": "The unit's position in its order, from 1.",
    "shipping_limit_date": "The seller's deadline for handing the unit to the carrier.",
    "total_item_value": "Price plus freight; null if either is missing.",
    "date_key": "The UTC day, written as yyyyMMdd.",
    "day_of_week": "From 1 for Sunday to 7 for Saturday.",
    "order_item_sk": "The order's id and the unit's position, joined by a hyphen.",
    "total_sale_amount": "What the unit brought in: price plus freight, or null if either is missing.",
    "freight_percentage": "Freight as a fraction of the sale amount, normally from 0 to 1; null if that amount is 0.",
}


def with_descriptions(df: DataFrame) -> DataFrame:
    """Attach each documented column's description as its `comment` metadata."""
    comments = {
        name: {"comment": description}
        for name, description in COLUMN_DESCRIPTIONS.items()
    }
    return df.select(
        [col(name).alias(name, metadata=comments.get(name)) for name in df.columns]
    )
