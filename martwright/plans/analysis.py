"""Retention analysis job: reads the marts and writes three CSV exports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from martwright.plans import retention, sales
from martwright.sources.schemas import CATEGORY_TRANSLATION
from martwright.sources.warehouse import Warehouse


def export_analysis(
    warehouse: Warehouse,
    segment_rules: Mapping[str, str] = retention.SEGMENT_RULES,
    top_n: int = 15,
) -> dict[str, DataFrame]:
    """Export `monthly_sales`, `top_categories` and `rfm_segments`, and return the exported DataFrames by name.

    Only the marts and the category translation are read, so `segment_rules` can be tuned without a rebuild.
    """
    fact_orders = warehouse.read("fact_orders")
    dim_date = warehouse.read("dim_date")
    categories_df = sales.category_performance(
        fact_orders,
        warehouse.read("dim_products"),
        warehouse.read(CATEGORY_TRANSLATION.table),
    )
    metrics_df = retention.rfm_metrics(
        retention.purchases(fact_orders, warehouse.read("dim_customers"), dim_date)
    )
    return warehouse.export_all(
        {
            "monthly_sales": sales.monthly_sales(fact_orders, dim_date).orderBy(
                "year", "month"
            ),
            "top_categories": sales.top_categories(categories_df, top_n),
            "rfm_segments": retention.rfm_segments(
                retention.rfm_scores(metrics_df), segment_rules
            ),
        }
    )
