"""End-to-end CLI tests, from CSV ingestion to exports."""

import csv
from pathlib import Path

import pytest

from martwright import Warehouse
from martwright.cli import STREAMS, main
from tests.support import collect_sorted_rows, get_shared_tables_dir

# Synthetic shop data with one customer and one order.
FILES = {
    "shop_orders.csv": (
        "order_id,customer_id,order_status,order_purchase_timestamp\no1,c1,Delivered,2024-05-06 07:08:09\n"
    ),
    "order_items_1.csv": "order_id,order_item_id,product_id,seller_id,price,freight_value\no1,1,p1,s1,90.10,9.90\n",
    "customers_1.csv": "customer_id,customer_unique_id,customer_state\nc1,ana,sp\n",
    "products_1.csv": "product_id,product_category_name,product_weight_g\np1,chás,0\n",
    "sellers_1.csv": "seller_id,seller_state\ns1,SP\n",
}
SETTINGS = r"""
first_day = 2024-01-01
last_day = 2024-12-31
file_patterns = { orders = 'shop_orders\.csv' }
declared_sources = { coupons = { pattern = 'coupons\.csv', start_date = 2020-01-01 } }
thresholds = { customer_rows = [1, 9], seller_rows = [1, 9], fact_rows = [1, 9] }
segment_rules = { Newcomers = "frequency = 1" }
"""


def test_end_to_end_elt_export_and_refresh(spark, tmp_path):
    landing_dir = tmp_path / "drop"
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    landing_dir.mkdir()
    for name, text in FILES.items():
        (landing_dir / name).write_text(text, encoding="utf-8")
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(SETTINGS)

    def run_cli(*arguments):
        return main(
            [
                *map(str, arguments),
                "--warehouse",
                warehouse.root.path,
                "--settings",
                str(settings_path),
            ]
        )

    assert run_cli("elt", landing_dir) == 0
    assert collect_sorted_rows(
        warehouse.read("check_report").groupBy("status").count()
    ) == [("pass", 61), ("warn", 1)]
    lines_per_file = [
        path.read_text().splitlines()
        for path in Path(warehouse.export_path("rfm_segments")).glob("*.csv")
    ]
    (customer,) = [row for lines in lines_per_file for row in csv.DictReader(lines)]
    assert (
        customer["customer_unique_id"],
        float(customer["monetary"]),
        customer["segment"],
    ) == ("ana", 100, "Newcomers")

    (landing_dir / "order_items_2.csv").write_text(FILES["order_items_1.csv"])
    assert run_cli("refresh", landing_dir) == 0
    assert warehouse.read("fact_orders").count() == 2
    assert (
        run_cli(
            "validate",
            "--select",
            "fact_orders",
            "--kind",
            "unique",
            "--store-failures",
        )
        == 1
    )
    assert collect_sorted_rows(
        warehouse.read("check_failures").select("row_key", "number_value")
    ) == [("o1-1", 2)]

    (landing_dir / "coupons.csv").write_text("Code,percent\nspring,10\n")
    assert run_cli("infer", landing_dir) == run_cli("document") == 0
    assert warehouse.read("raw_coupons").first().asDict() == {
        "code": "spring",
        "percent": 10,
    }

    (tmp_path / "own.toml").write_text(
        '[[stg_order_items]]\nkind = "expect_table_row_count_to_equal"\nvalue = 2\n'
    )
    assert run_cli("check", tmp_path / "own.toml") == 0


@pytest.mark.parametrize(
    "arguments, table",
    [
        (
            ["calendars", "--start", "2020-01-01", "--end", "2023-01-01"],
            "fiscal_calendar",
        ),
        (["query", "monthly_sales"], "report_monthly_sales"),
        (["build", "--select", "dim_sellers"], "dim_sellers"),
        *zip(
            (["stream", job] for job in STREAMS),
            [
                "order_states",
                "daily_order_activity",
                "live_fact_orders",
                "live_monthly_sales",
                "accepted_order_items",
            ],
        ),
    ],
)
def test_commands_write_output_table_from_parquet_inputs(warehouse, arguments, table):
    assert (
        main(
            [
                *arguments,
                "--warehouse",
                warehouse.root.path,
                "--raw",
                get_shared_tables_dir("sf0.001"),
            ]
        )
        == 0
    )
    assert not warehouse.read(table).isEmpty()


def test_predict_writes_scores_and_evaluation_metrics(warehouse):
    path_args = [
        "--warehouse",
        warehouse.root.path,
        "--raw",
        get_shared_tables_dir("sf0.001"),
    ]
    main(["build", *path_args])
    main(["predict", "churn", "--cutoff", "2018-05-01", *path_args])
    assert (
        warehouse.read("churn_scores").count()
        == warehouse.read("churn_quality").first().persons
        > 0
    )
