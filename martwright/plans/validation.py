"""The 62 data quality checks for the warehouse's twelve models."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from martwright import checks
from martwright.checks import Declaration, declare
from martwright.plans.build import make_published_model_reader, select_models
from martwright.plans.marts import FIRST_DAY, LAST_DAY
from martwright.sources.schemas import ORDER_STATUSES, PAYMENT_TYPES
from martwright.sources.warehouse import Warehouse

REPORT_TABLE = "check_report"
FAILURES_TABLE = "check_failures"

EIGHT_DIGIT_PATTERN = r"\A[0-9]{8}\z"

# Short labels for the check kinds used here, for compact reports and for filtering checks by kind.
KIND_LABELS = {
    "expect_column_values_to_be_of_type": "of_type",
    "expect_column_values_to_be_in_set": "in_set",
    "expect_column_values_to_be_between": "between",
    "expect_column_value_lengths_to_equal": "length",
    "expect_column_values_to_match_regex": "regex",
    "expect_column_mean_to_be_between": "mean_between",
    "expect_table_row_count_to_be_between": "row_count",
    "expect_table_row_count_to_equal": "row_count",
}


@dataclass(frozen=True)
class Thresholds:
    """Inclusive validation bounds that depend on business size and vary between deployments."""

    customer_rows: tuple[int, int] = (90_000, 110_000)
    seller_rows: tuple[int, int] = (3_000, 4_000)
    fact_rows: tuple[int, int] = (100_000, 130_000)
    mean_price: tuple[float, float] = (50, 200)
    payment_value: tuple[float, float] = (0, 100_000)
    installments: tuple[int, int] = (0, 24)
    days: int = (LAST_DAY - FIRST_DAY).days + 1


def _not_null_checks(model: str, *columns: str) -> list[Declaration]:
    return [declare(model, checks.not_null, column) for column in columns]


def _key(model: str, column: str) -> list[Declaration]:
    return [*_not_null_checks(model, column), declare(model, checks.unique, column)]


def _foreign_key_checks(
    model: str, column: str, parent_model: str
) -> list[Declaration]:
    return [
        *_not_null_checks(model, column),
        declare(model, checks.relationships, column, to=parent_model),
    ]


def _range_check(
    model: str, column: str, min_value: float, max_value: float | None = None
) -> Declaration:
    return declare(
        model,
        checks.expect_column_values_to_be_between,
        column,
        min_value=min_value,
        max_value=max_value,
    )


def _positive_value_check(
    model: str, column: str, severity: str = "error"
) -> Declaration:
    kind = checks.expect_column_values_to_be_between
    return declare(model, kind, column, min_value=0, strictly=True, severity=severity)


def _row_count_check(model: str, min_rows: int, max_rows: int) -> Declaration:
    return declare(
        model,
        checks.expect_table_row_count_to_be_between,
        min_value=min_rows,
        max_value=max_rows,
    )


def staging_checks(limits: Thresholds = Thresholds()) -> list[Declaration]:
    """Return the 26 staging view checks. Zero-weight products are a known data issue and only trigger a warning."""
    of_type = checks.expect_column_values_to_be_of_type
    in_set = checks.expect_column_values_to_be_in_set
    return [
        *_not_null_checks("stg_customers", "customer_id", "customer_unique_id"),
        *_key("stg_orders", "order_id"),
        *_not_null_checks("stg_orders", "customer_id"),
        declare("stg_orders", of_type, "order_id", column_type="string"),
        declare(
            "stg_orders", of_type, "order_purchase_timestamp", column_type="timestamp"
        ),
        declare("stg_orders", in_set, "order_status", value_set=ORDER_STATUSES),
        *_not_null_checks("stg_order_items", "order_id", "product_id", "seller_id"),
        _positive_value_check("stg_order_items", "price"),
        _range_check("stg_order_items", "freight_value", 0),
        *_not_null_checks("stg_payments", "order_id", "payment_value"),
        _range_check("stg_payments", "payment_value", *limits.payment_value),
        _range_check("stg_payments", "payment_installments", *limits.installments),
        declare("stg_payments", in_set, "payment_type", value_set=PAYMENT_TYPES),
        *_key("stg_products", "product_id"),
        _positive_value_check("stg_products", "product_weight_g", severity="warn"),
        *_key("stg_sellers", "seller_id"),
        *_not_null_checks("stg_reviews", "review_id", "order_id"),
        _range_check("stg_reviews", "review_score", 1, 5),
    ]


def dimension_checks(limits: Thresholds = Thresholds()) -> list[Declaration]:
    """Return the 18 checks for the four dimension tables."""
    length_equals = checks.expect_column_value_lengths_to_equal
    return [
        _row_count_check("dim_customers", *limits.customer_rows),
        *_key("dim_customers", "customer_key"),
        declare("dim_customers", length_equals, "customer_state", value=2),
        *_key("dim_products", "product_key"),
        _row_count_check("dim_sellers", *limits.seller_rows),
        *_key("dim_sellers", "seller_key"),
        declare("dim_sellers", length_equals, "seller_state", value=2),
        declare("dim_date", checks.expect_table_row_count_to_equal, value=limits.days),
        *_key("dim_date", "date_key"),
        declare("dim_date", length_equals, "date_key", value=8),
        declare(
            "dim_date",
            checks.expect_column_values_to_match_regex,
            "date_key",
            regex=EIGHT_DIGIT_PATTERN,
        ),
        _range_check("dim_date", "month", 1, 12),
        _range_check("dim_date", "quarter", 1, 4),
        _range_check("dim_date", "day_of_week", 1, 7),
    ]


def fact_checks(limits: Thresholds = Thresholds()) -> list[Declaration]:
    """Return the 18 fact table checks."""
    model = "fact_orders"
    min_mean_price, max_mean_price = limits.mean_price
    return [
        _row_count_check(model, *limits.fact_rows),
        *_key(model, "order_item_sk"),
        *_not_null_checks(model, "order_key"),
        *_foreign_key_checks(model, "customer_key", "dim_customers"),
        *_foreign_key_checks(model, "product_key", "dim_products"),
        *_foreign_key_checks(model, "seller_key", "dim_sellers"),
        *_foreign_key_checks(model, "date_key", "dim_date"),
        declare(
            model,
            checks.expect_column_values_to_match_regex,
            "date_key",
            regex=EIGHT_DIGIT_PATTERN,
        ),
        _positive_value_check(model, "price"),
        declare(
            model,
            checks.expect_column_mean_to_be_between,
            "price",
            min_value=min_mean_price,
            max_value=max_mean_price,
        ),
        _range_check(model, "freight_value", 0),
        _positive_value_check(model, "total_sale_amount"),
        _range_check(model, "freight_percentage", 0, 1),
    ]


def warehouse_checks(limits: Thresholds = Thresholds()) -> list[Declaration]:
    """Return all 62 warehouse checks."""
    return [*staging_checks(limits), *dimension_checks(limits), *fact_checks(limits)]


def select_checks(
    models: Collection[str] | None = None,
    kinds: Collection[str] = (),
    limits: Thresholds = Thresholds(),
) -> list[Declaration]:
    """Filter checks by model or layer and by kind (full name or label). An omitted filter matches all checks."""
    kinds = {*kinds, *(kind for kind, label in KIND_LABELS.items() if label in kinds)}
    return checks.select_declarations(
        warehouse_checks(limits), select_models(models), kinds
    )


def validate_warehouse(
    warehouse: Warehouse,
    models: Collection[str] | None = None,
    kinds: Collection[str] = (),
    limits: Thresholds = Thresholds(),
) -> DataFrame:
    """Run the checks from `select_checks` on the published models, write the report to `check_report` and return it."""
    report = checks.validate(
        warehouse.spark,
        make_published_model_reader(warehouse),
        select_checks(models, kinds, limits),
    )
    return warehouse.replace(REPORT_TABLE, report)


def store_failures(
    warehouse: Warehouse,
    declarations: Sequence[Declaration],
    table: str = FAILURES_TABLE,
) -> DataFrame:
    """Overwrite `table` with all failures of the given checks, clearing stale failures of checks that now pass."""
    return warehouse.replace(
        table,
        checks.failure_rows(
            warehouse.spark, make_published_model_reader(warehouse), declarations
        ),
    )
