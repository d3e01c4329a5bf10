"""Tests for publishing tables, views and exports, and for the batch jobs that publish them."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from martwright import Warehouse, checks
from martwright.plans import elt, sales
from martwright.plans.analysis import export_analysis
from martwright.plans.build import (
    build_models,
    make_published_model_reader,
    select_models,
)
from martwright.plans.calendar_tables import build_retail_calendar
from martwright.plans.descriptions import COLUMN_DESCRIPTIONS, MODEL_DESCRIPTIONS
from martwright.plans.exploration import profile_raw_layer
from martwright.plans.marts import fact_orders, aggregate_order_sales
from martwright.plans.staging import stg_customers, stg_order_items, stg_orders
from martwright.plans.validation import (
    Thresholds,
    store_failures,
    validate_warehouse,
    warehouse_checks,
)
from martwright.queries.analytics.customers import export_retention_analysis
from martwright.queries.ingest.files import refresh_warehouse, rejected_file_records
from martwright.queries.plain_sql import build_plain_sql
from martwright.queries.warehouse.validation import (
    document_warehouse,
    store_check_failures,
)
from martwright.sources.landing import FileTable
from martwright.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, SELLERS, SOURCES
from martwright.sources.versions import PartitionLayout
from tests.support import (
    assert_expected_schema,
    assert_same_rows,
    connect_duckdb,
    create_dataframe,
    collect_sorted_rows,
    get_shared_tables_dir,
    run_reference_sql,
    write_tables,
)


def test_failed_rebuild_keeps_previous_version_readable(spark, warehouse):
    failing_df = spark.range(0, 100, 1, 4).select(expr("1 div (id - 99) AS id"))
    with pytest.raises(PySparkException):
        warehouse.replace("numbers", failing_df)
    assert not warehouse.exists("numbers")
    previous_df = warehouse.replace("numbers", spark.range(2))
    with pytest.raises(PySparkException):
        warehouse.replace("numbers", failing_df)
    with pytest.raises(PySparkException):
        warehouse.append("numbers", failing_df, "torn")
    assert collect_sorted_rows(warehouse.read("numbers")) == [(0,), (1,)]

    warehouse.replace("numbers", spark.range(5, 6))
    assert collect_sorted_rows(
        Warehouse(spark, warehouse.root.path).read("numbers")
    ) == [(5,)]
    assert collect_sorted_rows(previous_df) == [(0,), (1,)]
    assert [path[-7:] for path in warehouse.superseded("numbers")] == [
        "v000001",
        "v000002",
        "v000003",
    ]


def test_batch_append_is_idempotent(spark, warehouse):
    assert warehouse.append("numbers", spark.range(2), "first")
    assert not warehouse.append("numbers", spark.range(2), "first")
    assert warehouse.append("numbers", spark.range(7, 8), "second")
    assert collect_sorted_rows(warehouse.read("numbers")) == [(0,), (1,), (7,)]
    assert (
        collect_sorted_rows(warehouse.read_batch("numbers", "second")),
        warehouse.appended_batches("numbers"),
    ) == ([(7,)], 2)


def test_overwrites_individual_partitions_and_releases_only_own_versions(
    spark, tmp_path
):
    Warehouse(spark, str(tmp_path)).create(
        "numbers", "id long", PartitionLayout("id % 3", "id")
    )
    warehouse = Warehouse(spark, str(tmp_path), database="parts")
    assert spark.table(warehouse.expose("numbers")).isEmpty()
    warehouse.replace("numbers", spark.range(6), PartitionLayout("id % 3", "id"))
    for number in (10, 20, 23, 26, 29, 32, 35):
        warehouse.replace_partitions("numbers", spark.range(number, number + 1))
        warehouse.release_superseded("numbers")
    assert (
        collect_sorted_rows(warehouse.read("numbers"))
        == collect_sorted_rows(spark.table("parts.numbers"))
        == [(0,), (3,), (10,), (35,)]
    )
    assert collect_sorted_rows(warehouse.read("numbers", partitions=[1, 7])) == [(10,)]
    assert [int(name[1:]) for name in (warehouse.root / "numbers").children()] == [
        1,
        2,
        3,
        6,
        7,
        8,
        9,
    ]


def test_reading_one_month_prunes_fact_table_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), get_shared_tables_dir("sf0.001"))
    build_models(warehouse, ["fact_orders"])
    full_df = warehouse.read("fact_orders")
    november_df = warehouse.read("fact_orders", partitions=["201711"])
    assert (
        collect_sorted_rows(november_df)
        == collect_sorted_rows(full_df.filter("date_key LIKE '201711%'"))
        != []
    )
    assert len(november_df.inputFiles()) == 1 < len(full_df.inputFiles())


def test_check_failures_are_stored_with_details_and_cleared_once_fixed(
    spark, warehouse
):
    declarations = [
        checks.declare("sales", "not_null", "shop"),
        checks.declare(
            "sales", "expect_column_values_to_be_between", "price", min_value=0
        ),
        checks.declare("sales", "unique", "id"),
        checks.declare("sales", "relationships", "shop", to="shops"),
        checks.declare(
            "sales", "expect_column_mean_to_be_between", "price", min_value=1
        ),
        checks.declare(
            "sales", "expect_column_values_to_be_of_type", "price", column_type="int"
        ),
    ]
    warehouse.replace("shops", create_dataframe(spark, [("known",)], "shop string"))
    sales_rows = [("a", "lost", -1.5), ("a", "lost", -1.5), ("b", None, 4.5)]
    warehouse.replace(
        "sales",
        create_dataframe(spark, sales_rows, "id string, shop string, price double"),
    )
    failures_df = store_failures(warehouse, declarations)
    orphan_row_json = '{"id":"a","shop":"lost","price":-1.5}'
    assert collect_sorted_rows(
        failures_df.select(
            "check_number", "row_key", "text_value", "number_value", "details"
        )
    ) == [
        (1, "b", None, None, '{"id":"b","shop":null,"price":4.5}'),
        *[(2, "a", None, -1.5, orphan_row_json)] * 2,
        (3, "a", None, 2, '{"id":"a","occurrences":2}'),
        *[(4, "a", "lost", None, orphan_row_json)] * 2,
        (5, None, None, 0.5, '{"observed":0.5}'),
        (6, None, "double", None, '{"problem":"price is double, not int"}'),
    ]
    warehouse.replace(
        "sales",
        create_dataframe(
            spark, [("a", "known", 2)], "id string, shop string, price int"
        ),
    )
    assert store_failures(warehouse, declarations).isEmpty()


def test_stored_failures_match_reported_counts_per_check(spark, damaged_tables):
    failures_df = store_check_failures(spark, damaged_tables)
    assert_expected_schema("store_check_failures", failures_df)
    check_results = [
        row
        for layer in ("staging", "dimension", "fact")
        for row in run_reference_sql(f"{layer}_checks", damaged_tables)
    ]
    failure_counts_df = failures_df.groupBy(
        "model", "column_name", "check_kind"
    ).count()
    assert_same_rows(failure_counts_df, [row[:4] for row in check_results if row[3]])


def test_data_dictionary_describes_published_models(spark, damaged_tables):
    dictionary_df = document_warehouse(spark, damaged_tables)
    assert_expected_schema("document_warehouse", dictionary_df)
    entries = {(row.model, row.column_name): row for row in dictionary_df.collect()}
    assert len(entries) == 73
    assert {
        row.model: row.model_description for row in entries.values()
    } == MODEL_DESCRIPTIONS
    assert all(
        row.column_description == COLUMN_DESCRIPTIONS.get(row.column_name)
        for row in entries.values()
    )
    date_keys = [row[5] for row in run_reference_sql("fact_orders", damaged_tables)]
    non_null_count = len(date_keys) - date_keys.count(None)
    expected = (
        6,
        "string",
        "stg_order_items,stg_orders",
        "not_null,regex,relationships",
        len(date_keys),
        non_null_count,
    )
    assert entries["fact_orders", "date_key"][2:8] == expected


def test_rejects_path_traversal_and_unknown_table_names(spark, warehouse):
    with pytest.raises(ValueError):
        warehouse.replace("../elsewhere", spark.range(1))
    with pytest.raises(LookupError):
        warehouse.read("unknown")


def test_csv_export_round_trips(spark, warehouse):
    texts = ["chás", " padded\t", 'a,"b"\nc\\', "", None, "#hash", "😀"]
    rows = [(text, Decimal("-0.01") * n, n / 7) for n, text in enumerate(texts)]
    exported_df = warehouse.export_csv(
        "odd",
        create_dataframe(
            spark, rows, "text string, amount decimal(38,9), share double"
        ),
    )
    assert_same_rows(exported_df, rows)


def test_views_reflect_raw_changes_and_marts_require_rebuild(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), database="shop")

    def create_sellers(*ids):
        return create_dataframe(
            spark, [(seller_id,) for seller_id in ids], SELLERS.schema
        )

    def get_row_counts():
        return [
            spark.table(f"shop.{name}").count()
            for name in ("stg_sellers", "dim_sellers")
        ]

    warehouse.replace("raw_sellers", create_sellers("a", None))
    build_models(warehouse, ["stg_sellers", "dim_sellers"])
    assert get_row_counts() == [1, 1]
    warehouse.append("raw_sellers", create_sellers("b", "b"), "later")
    assert get_row_counts() == [3, 1]
    warehouse.replace("raw_sellers", create_sellers("c", "d"))
    assert get_row_counts() == [2, 1]
    build_models(warehouse, ["dim_sellers"])
    assert get_row_counts() == [2, 2]
    for name in ("stg_sellers", "dim_sellers"):
        catalog_description = spark.catalog.getTable(f"shop.{name}").description
        assert (
            catalog_description
            == warehouse.description(name)
            == MODEL_DESCRIPTIONS[name]
        )


def test_selects_models_by_name_or_layer():
    assert select_models(["fact_orders", "stg_orders"]) == ["stg_orders", "fact_orders"]
    assert [
        len(select_models(selectors)) for selectors in (["staging"], ["marts"], [])
    ] == [7, 5, 12]
    with pytest.raises(ValueError):
        select_models(["gold"])


def test_staging_trims_unicode_whitespace_and_raises_on_invalid_casts(spark):
    raw_df = create_dataframe(
        spark,
        [("\u00a0A\t", "\u3000\n", "01310", " SÃO  Paulo ", "ç\n"), ("b", None)],
        CUSTOMERS.schema,
    )
    assert collect_sorted_rows(stg_customers(raw_df)) == [
        ("A", "", 1310, "são  paulo", "Ç")
    ]
    with pytest.raises(PySparkException):
        stg_customers(
            create_dataframe(spark, [("a", "b", "n/a")], CUSTOMERS.schema)
        ).collect()
    with pytest.raises(PySparkException):
        stg_orders(
            create_dataframe(spark, [("a", "b", "created", "soon")], ORDERS.schema)
        ).collect()


def test_fact_orders_keeps_canceled_orders_and_drops_items_with_padded_order_ids(spark):
    orders = [
        (" o1 ", "c1\t", "canceled", "2017-03-04 23:59:59"),
        ("o2", "c2"),
        ("o2", "c2"),
        ("o3", None),
    ]
    items = [
        ("o1", 1, "p", "s", None, 19.9, 0.1),
        (" o1 ", 2, "p", "s", None, 1.0, 1.0),
        ("o1", None, "p", "s", None, -4.5, 4.5),
        ("o2", 1, "p", "s", None, None, 2.0),
        ("o3", 1, "p", "s", None, 1.0, 1.0),
    ]
    fact_df = fact_orders(
        stg_order_items(create_dataframe(spark, items, ORDER_ITEMS.schema)),
        stg_orders(create_dataframe(spark, orders, ORDERS.schema)),
    )
    assert_same_rows(
        fact_df.select(
            "order_item_sk",
            "customer_key",
            "date_key",
            "total_sale_amount",
            "freight_percentage",
        ),
        [
            ("o1-1", "c1", "20170304", 20, Decimal("0.005")),
            (None, "c1", "20170304", 0, None),
        ]
        + [("o2-1", "c2", None, None, None)] * 2,
    )


def test_profiling_reports_missing_table(spark, warehouse):
    warehouse.replace(
        "raw_sellers",
        create_dataframe(spark, [("a",), ("a",), (None,)] * 3, SELLERS.schema),
    )
    reports = profile_raw_layer(warehouse, [SELLERS, ORDERS])
    assert set(reports) == {
        "table_summary",
        "table_schemas",
        "table_previews",
        "raw_column_report",
    }
    assert collect_sorted_rows(reports["table_summary"]) == [
        ("raw_orders", False, None, "order_id", None, None),
        ("raw_sellers", True, 9, "seller_id", 1, 8),
        ("total", False, 9, None, None, None),
    ]
    assert reports["table_previews"].count() == 5
    assert ("raw_sellers", "seller_id", 1, "string", True) in collect_sorted_rows(
        reports["table_schemas"]
    )


def test_refresh_appends_to_raw_table_copies_then_rebuilds(spark, tmp_path):
    # Synthetic landing files with a new order, plus one item each for the new and existing orders.
    files = [
        ("drop/1/orders_1.csv", datetime(2020, 1, 1), "order_id,customer_id\no2,c2\n"),
        (
            "drop/1/order_items_1.csv",
            datetime(2020, 1, 1),
            "order_id,product_id,seller_id\no1,p,s\no2,p,s\nbroken\n",
        ),
    ]
    data_dir = write_tables(
        tmp_path,
        raw_orders=[("o1", "c1")],
        raw_order_items=[("o1", 1, "p", "s")],
        landing_files=files,
    )
    counts_by_model = {
        model: counts
        for model, *counts in collect_sorted_rows(refresh_warehouse(spark, data_dir))
        if any(counts)
    }
    assert counts_by_model == {
        "stg_orders": [1, 2, 2],
        "stg_order_items": [1, 3, 3],
        "fact_orders": [1, 1, 3],
        "dim_date": [1096, 1096, 1096],
    }


def test_refresh_matches_full_build_on_existing_and_new_rows(spark, damaged_tables):
    connection = connect_duckdb(damaged_tables)
    column_types = {"string": "VARCHAR", "bigint": "BIGINT", "double": "DOUBLE"}
    counts_before = {
        model: row_count
        for model, _, row_count, *_ in connection.sql(
            build_plain_sql("build_warehouse")
        ).fetchall()
    }
    connection.execute(
        f"CREATE TABLE delivered AS {build_plain_sql('accepted_records')}"
    )
    for source in SOURCES:
        fields = ", ".join(
            f"record['{name}']::{column_types[data_type]}"
            for name, data_type in source.columns.items()
        )
        connection.execute(
            f"CREATE OR REPLACE VIEW {source.table} AS FROM '{damaged_tables}/{source.table}.parquet'"
            f" UNION ALL SELECT {fields} FROM delivered WHERE source = '{source.name}'"
        )
    expected = [
        (
            model,
            counts_before[model],
            row_count if materialization == "view" else counts_before[model],
            row_count,
        )
        for model, materialization, row_count, *_ in connection.sql(
            build_plain_sql("build_warehouse")
        ).fetchall()
    ]
    assert_same_rows(refresh_warehouse(spark, damaged_tables), expected)


def test_export_totals_match_reference_queries(spark, damaged_tables):
    months, categories, customers = (
        run_reference_sql(name, damaged_tables)
        for name in ("monthly_sales", "category_performance", "rfm_segments")
    )
    assert collect_sorted_rows(export_retention_analysis(spark, damaged_tables)) == [
        ("monthly_sales", len(months), sum(row[2] for row in months)),
        ("rfm_segments", len(customers), sum(row[3] for row in customers)),
        ("top_categories", 15, sum(sorted(row[2] for row in categories)[-15:])),
    ]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Return a warehouse with only the load and build stages completed."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    assert (
        elt.run_elt(
            FileTable(spark, get_shared_tables_dir("sf0.01")),
            warehouse,
            ["load", "build"],
        )
        == {}
    )
    return warehouse


def test_new_session_resumes_partial_run(spark, built):
    session = spark.newSession()
    data_dir = get_shared_tables_dir("sf0.01")
    outputs = elt.run_elt(
        FileTable(session, data_dir),
        Warehouse(session, built.root.path),
        ["validate", "export"],
    )
    assert outputs["check_report"].count() == len(warehouse_checks()) == 62
    assert not checks.has_passed(outputs["check_report"])
    segments_df = outputs["rfm_segments"].drop("r_score", "f_score", "m_score")
    assert_same_rows(segments_df, run_reference_sql("elt_end_to_end", data_dir))


def test_refresh_skips_files_ingested_by_full_load(spark, built):
    counts = collect_sorted_rows(
        elt.refresh_warehouse(FileTable(spark, get_shared_tables_dir("sf0.01")), built)
    )
    assert len(counts) == 12
    assert all(
        before_load == after_load == after_rebuild > 0
        for _, before_load, after_load, after_rebuild in counts
    )


def test_rejected_records_query_matches_records_rejected_during_load(spark, built):
    data_dir = get_shared_tables_dir("sf0.01")
    rejected_rows = collect_sorted_rows(built.read("rejected_records"))
    assert (
        len(rejected_rows)
        == sum(row[3] for row in run_reference_sql("load_raw_tables", data_dir))
        > 0
    )
    assert_same_rows(rejected_file_records(spark, data_dir), rejected_rows)


def test_period_reports_match_between_fact_table_and_order_totals(spark, built):
    read_model = make_published_model_reader(built)
    calendar_df = build_retail_calendar(spark)
    fact_df = read_model("fact_orders")
    order_totals_df = aggregate_order_sales(
        read_model("stg_order_items"), read_model("stg_orders")
    )
    for build_report in (sales.monthly_sales, sales.weekly_sales_against_prior_year):
        assert_same_rows(
            build_report(fact_df, read_model("dim_date")),
            build_report(order_totals_df, read_model("dim_date")).collect(),
        )
    assert_same_rows(
        sales.fiscal_period_sales(fact_df, calendar_df),
        sales.fiscal_period_sales(
            order_totals_df, calendar_df, items="items_sold"
        ).collect(),
    )


def test_validation_supports_check_filters_and_custom_thresholds(built):
    seller_count = make_published_model_reader(built)("dim_sellers").count()
    report_df = validate_warehouse(
        built,
        ["marts"],
        ["row_count"],
        Thresholds(seller_rows=(seller_count, seller_count)),
    )
    assert collect_sorted_rows(report_df.select("model", "status")) == [
        ("dim_customers", "error"),
        ("dim_date", "pass"),
        ("dim_sellers", "pass"),
        ("fact_orders", "error"),
    ]


def test_custom_segment_rules_apply_without_rebuild(built):
    versions = built.superseded("fact_orders")
    segments_df = export_analysis(built, {"Big": "monetary > 500"})["rfm_segments"]
    labels_df = segments_df.select(col("monetary") > 500, "segment").distinct()
    assert collect_sorted_rows(labels_df) == [(False, "Need Attention"), (True, "Big")]
    assert built.superseded("fact_orders") == versions


def test_date_dimension_covers_requested_range(warehouse):
    build_models(warehouse, ["dim_date"], date(2020, 2, 28), date(2020, 3, 1))
    assert collect_sorted_rows(warehouse.read("dim_date").drop("full_date")) == [
        ("20200228", 2020, 2, 1, 6, False),
        ("20200229", 2020, 2, 1, 7, True),
        ("20200301", 2020, 3, 1, 1, True),
    ]
