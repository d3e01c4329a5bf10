"""Tests for data quality check semantics, edge cases and suite execution."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from importlib.resources import files

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from martwright import checks
from martwright.checks import declare
from martwright.functions.clock import Clock
from martwright.operators.calendars import base_dates
from martwright.queries.quality import tables as table_queries
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    create_dataframe,
    collect_sorted_rows,
    get_shared_tables_dir,
)


def test_find_violations_returns_full_rows_per_rule_including_duplicates(spark):
    df = create_dataframe(
        spark, [(1, 0.0), (1, 0.0), (None, 4.0), (2, 8.0)], "id int, price double"
    )
    rules = {
        "has_id": checks.not_null("id"),
        "priced": checks.expect_column_values_to_be_between("price", 0, strictly=True),
        "guarded": checks.expect_column_values_to_be_between(
            "8 / price", max_value=1, row_condition="price > 0"
        ),
    }
    expected = [
        ("has_id", None, 4.0),
        ("guarded", None, 4.0),
        ("priced", 1, 0.0),
        ("priced", 1, 0.0),
    ]
    assert_same_rows(checks.find_violations(df, rules), expected)


def test_checks_on_proportions_that_sum_to_one(spark):
    df = create_dataframe(
        spark,
        [
            ("2020-10-21", 0.0, 1.0),
            ("2020-10-22", 1.0, 0.0),
            ("2020-10-23", 0.5, 0.5),
            ("2020-10-23", 0.5, 0.5),
        ],
        "day string, first double, second double, nothing string",
    )
    passing_checks = [
        checks.expect_compound_columns_to_be_unique(
            ["day", "nothing"], "any_value_is_missing"
        ),
        checks.expect_multicolumn_sum_to_equal(["first", "second"], 4),
        checks.expression_is_true("first + second = 1"),
        checks.expect_column_distinct_count_to_equal("first", 3),
        checks.expect_column_most_common_value_to_be_in_set("first", [0.5]),
        checks.expect_column_median_to_be_between("first", 0.5, 0.5, rank_error=0.01),
        checks.expect_row_values_to_have_data_for_every_n_datepart("day"),
    ]
    assert [collect_sorted_rows(check.violations(df)) for check in passing_checks] == [
        []
    ] * len(passing_checks)
    duplicates_df = checks.expect_compound_columns_to_be_unique(
        ["day", "nothing"]
    ).violations(df)
    assert collect_sorted_rows(duplicates_df) == [("2020-10-23", None, 2)]


def test_monotonicity_is_checked_per_group(spark):
    df = create_dataframe(
        spark,
        [
            (1, 21, 0.0, 0.0),
            (2, 22, 1.0, 4.0),
            (2, 23, 3.0, 3.0),
            (2, 24, 4.0, 1.0),
            (3, 23, 0.5, 0.5),
        ],
        "id int, day int, rising double, falling double",
    )
    for make_check, column in [
        (checks.expect_column_values_to_be_increasing, "rising"),
        (checks.expect_column_values_to_be_decreasing, "falling"),
    ]:
        assert make_check(column, "day", group_by=["id"]).violations(df).isEmpty()
        assert not make_check(column, "day").violations(df).isEmpty()


def test_group_by_accepts_expressions(spark):
    df = create_dataframe(spark, [(1,), (2,), (3,)], "id int")
    violations = checks.expect_table_row_count_to_equal(
        1, group_by=["id % 2", lit("all")]
    ).violations(df)
    assert [row.asDict() for row in violations.collect()] == [
        {"group_1": 1, "group_2": "all", "observed": 2}
    ]


def test_stdev_bounds_are_inclusive(spark):
    df = create_dataframe(
        spark,
        [(Decimal(price),) for price in ("0.10", "150.10", "300.10")],
        "price decimal(9,2)",
    )
    assert (
        checks.expect_column_stdev_to_be_between("price", 150, 150)
        .violations(df)
        .isEmpty()
    )


def test_reconciliation_handles_unmatched_groups_null_keys_and_tolerances(spark):
    def create_amounts_df(*pairs):
        return create_dataframe(
            spark,
            [(key, Decimal(amount)) for key, amount in pairs],
            "key string, amount decimal(9,2)",
        )

    due_df = create_amounts_df(
        ("on_bound", "0.60"),
        ("over", "100"),
        ("negative", "-5"),
        ("unpaid", "7"),
        (None, "1"),
    )
    paid_df = create_amounts_df(
        ("on_bound", "0.63"),
        ("over", "105.01"),
        ("negative", "50"),
        ("unbilled", "9"),
        (None, "1"),
    )

    def get_mismatched_keys(**tolerance):
        check = checks.equal_expression(
            "sum(amount)", paid_df, group_by=["key"], **tolerance
        )
        return [key for key, *_ in collect_sorted_rows(check.violations(due_df))]

    assert get_mismatched_keys(tolerance=0.03) == [
        None,
        None,
        "negative",
        "over",
        "unbilled",
        "unpaid",
    ]
    assert get_mismatched_keys(tolerance_percent=0.05) == [None, "over", "unpaid"]
    assert get_mismatched_keys(tolerance=1000, tolerance_percent=0) == [
        None,
        "on_bound",
        "over",
        "unpaid",
    ]


def test_casing_check_reports_inconsistent_values(spark):
    cities = create_dataframe(
        spark, [("São",), ("SÃO",), ("São",), (" são",), (None,)], "city string"
    )
    check = checks.expect_column_values_to_have_consistent_casing(
        "city", display_inconsistent_columns=True
    )
    assert_same_rows(check.violations(cities), [("são", 2, 1)])


def test_sort_key_ties_do_not_violate_monotonicity(spark):
    df = create_dataframe(
        spark, [(1, 5), (1, 9), (1, 7), (2, 4)], "step int, value int"
    )
    assert (
        checks.expect_column_values_to_be_decreasing("value", "step")
        .violations(df)
        .isEmpty()
    )
    assert_same_rows(
        checks.expect_column_values_to_be_increasing("value", "step").violations(df),
        [(2, 4, 1, 9)],
    )


def test_gaps_are_aligned_to_periods_and_can_be_excluded(spark):
    df = create_dataframe(
        spark,
        [(date(2021, 1, 20),), (date(2021, 3, 2),), (date(2021, 5, 9),), (None,)],
        "day date",
    )
    make_gap_check = checks.expect_row_values_to_have_data_for_every_n_datepart
    assert collect_sorted_rows(make_gap_check("day", "month").violations(df)) == [
        (datetime(2021, 2, 1),),
        (datetime(2021, 4, 1),),
    ]
    check_with_exclusion = make_gap_check(
        "day", "month", exclusion_condition="month(date_month) <> 2"
    )
    assert collect_sorted_rows(check_with_exclusion.violations(df)) == [
        (datetime(2021, 4, 1),)
    ]
    weekly_check = make_gap_check(
        "day", "week", test_start_date="2021-01-13", test_end_date="2021-02-01"
    )
    assert collect_sorted_rows(weekly_check.violations(df)) == [
        (datetime(2021, 1, 10),),
        (datetime(2021, 1, 24),),
    ]


def test_hourly_gap_check_starts_at_midnight_of_first_day(spark):
    hourly_df = base_dates(spark, "2021-01-01 12:00:00", "2021-01-03", period="hour")
    gaps = checks.expect_row_values_to_have_data_for_every_n_datepart(
        "date_hour", "hour"
    ).violations(hourly_df)
    assert collect_sorted_rows(gaps) == [
        (datetime(2021, 1, 1, hour),) for hour in range(12)
    ]


def test_freshness_check_respects_time_zone(spark):
    df = create_dataframe(spark, [(datetime(2021, 6, 1, 4, 30),)], "seen timestamp_ntz")
    make_check = checks.expect_row_values_to_have_recent_data
    assert (
        make_check(
            "seen", "hour", 1, as_of="2021-06-01 12:00:00", tz="America/Los_Angeles"
        )
        .violations(df)
        .isEmpty()
    )
    assert (
        not make_check("seen", "hour", 1, as_of="2021-06-01 12:00:00")
        .violations(df)
        .isEmpty()
    )
    assert not make_check("seen", "year", 1).violations(df).isEmpty()


@pytest.mark.parametrize(
    "data_type, period",
    [
        ("date", "day"),
        ("string", "day"),
        ("timestamp", "hour"),
        ("timestamp_ntz", "hour"),
    ],
)
def test_fresh_stable_series_passes_time_series_checks(spark, data_type, period):
    clock_options = {"as_of": "2021-10-20 15:00:00", "tz": "America/Los_Angeles"}
    series = base_dates(
        spark, periods_back=72, period=period, clock=Clock(**clock_options)
    ).select(
        col(f"date_{period}").cast(data_type).alias("time"),
        (100 + col("position") % 5).alias("amount"),
    )
    freshness_options = {"datepart": period, "interval": 1, **clock_options}
    make_gap_check = checks.expect_row_values_to_have_data_for_every_n_datepart
    make_anomaly_check = checks.expect_column_values_to_be_within_n_moving_stdevs
    declarations = [
        declare(
            "series",
            checks.expect_row_values_to_have_recent_data,
            "time",
            **freshness_options,
        ),
        declare(
            "series",
            checks.expect_grouped_row_values_to_have_recent_data,
            timestamp_column="time",
            **freshness_options,
        ),
        declare(
            "empty",
            checks.expect_grouped_row_values_to_have_recent_data,
            timestamp_column="time",
            **freshness_options,
        ),
        declare("series", make_gap_check, date_col="time", date_part=period),
        declare(
            "series",
            make_gap_check,
            date_col="time",
            date_part=period,
            interval=7,
            row_condition="amount > 100",
        ),
        declare(
            "series",
            make_anomaly_check,
            "amount",
            date_column_name="time",
            period=period,
            **clock_options,
        ),
        declare("series", checks.expect_column_values_to_be_increasing, "time"),
        declare(
            "series", checks.expect_column_distinct_count_to_equal_other_table, "time"
        ),
    ]
    report = checks.validate(
        spark, {"series": series, "empty": series.limit(0)}.get, declarations
    )
    assert collect_sorted_rows(report.filter("status <> 'pass'")) == []


def test_moving_stdev_check_flags_spike_only_in_affected_group(spark):
    start_date = date(2021, 3, 1)
    points = [
        (
            shop,
            start_date + timedelta(day),
            900.0 if (shop, day) == ("spiky", 25) else 100.0 + amplitude * (day % 3),
        )
        for shop, amplitude in [("spiky", 1), ("calm", 1), ("constant", 0)]
        for day in range(30)
    ]
    df = create_dataframe(spark, points, "shop string, day date, amount double")

    def find_anomalies(**options):
        check = checks.expect_column_values_to_be_within_n_moving_stdevs(
            "amount", "day", ["shop"], as_of="2021-03-31", **options
        )
        return collect_sorted_rows(
            check.violations(df).select("shop", F.day("period_start"))
        )

    assert find_anomalies() == find_anomalies(take_diffs=False) == [("spiky", 26)]
    assert find_anomalies(test_periods=4) == []
    assert find_anomalies(sigma_threshold_upper=1000, sigma_threshold_lower=-2.5) == [
        ("spiky", 27)
    ]


@pytest.mark.parametrize(
    "make",
    [
        lambda: checks.expect_column_values_to_be_between("a"),
        lambda: checks.expect_table_column_count_to_be_between(),
        lambda: checks.expect_compound_columns_to_be_unique(["a"], "never"),
        lambda: checks.expect_compound_columns_to_be_unique([]),
        lambda: checks.expect_column_pair_values_to_be_in_set("a", "b", [(1, 2, 3)]),
        lambda: checks.expect_column_values_to_match_regex_list("a", ["x"], "most"),
        lambda: checks.expect_column_values_to_match_regex_list("a", "x"),
        lambda: checks.equal_expression(
            "sum(a)", group_by=["b"], compare_group_by=["b", "c"]
        ),
        lambda: checks.expect_row_values_to_have_recent_data("a", "fortnight", 1),
        lambda: declare("table", "no_such_kind"),
        lambda: declare("table", "unique", "a", severity="fatal"),
        lambda: declare("table", "unique", "a", colour="red").bind({}),
    ],
)
def test_invalid_arguments_raise_value_error(spark, make):
    with pytest.raises(ValueError):
        make()


@pytest.fixture
def read(spark):
    return {
        "things": create_dataframe(
            spark, [(1, "7"), (1, "x"), (1, None)], "id int, text string"
        )
    }.get


def test_validate_applies_severity_and_custom_fail_calc(spark, read):
    declarations = [
        declare("things", "not_null", "id"),
        declare("things", "not_null", "text", severity="warn"),
        declare(
            "things",
            "unique",
            "id",
            fail_calc="CAST(count(*) = 0 AS int)",
            name="must repeat",
        ),
        declare("things", "unique", "id", fail_calc="sum(occurrences - 1)"),
    ]
    report = checks.validate(spark, read, declarations)
    assert collect_sorted_rows(
        report.select("check_number", "check_name", "failures", "status")
    ) == [
        (1, "not_null(things.id)", 0, "pass"),
        (2, "not_null(things.text)", 1, "warn"),
        (3, "must repeat", 0, "pass"),
        (4, "unique(things.id)", 2, "error"),
    ]
    assert collect_sorted_rows(checks.summarise(report)) == [(4, 2, 1, 1, 3, "error")]
    assert not checks.has_passed(report)
    assert checks.has_passed(report.filter("check_number < 4"))


def test_check_exception_does_not_abort_suite(spark, read):
    declarations = [
        declare("things", "not_null", "no_such_column"),
        declare(
            "things",
            "expect_column_values_to_be_between",
            "CAST(text AS int)",
            min_value=0,
        ),
        declare("things", "not_null", "text"),
    ]
    missing_column, invalid_cast, completed = (
        checks.validate(spark, read, declarations).orderBy("check_number").collect()
    )
    assert (missing_column.status, missing_column.failures) == (
        "error",
        None,
    ) and "no_such_column" in missing_column.problem
    assert (invalid_cast.status, invalid_cast.failures) == (
        "error",
        None,
    ) and "CAST_INVALID_INPUT" in invalid_cast.problem
    assert (completed.failures, completed.problem) == (1, None)


def test_missing_table_fails_only_dependent_checks_and_nulls_failure_total(
    spark, read, tmp_path
):
    def read_table(name):
        return (
            read(name) if name == "things" else spark.read.parquet(str(tmp_path / name))
        )

    declarations = [
        declare("absent", "not_null", "id"),
        declare("things", "relationships", "id", to="absent"),
        declare("things", "not_null", "text"),
    ]
    report = checks.validate(spark, read_table, declarations)
    failures = checks.failure_rows(spark, read_table, declarations)
    for df in (report, failures):
        problems = df.selectExpr("check_number", "problem LIKE '%PATH_NOT_FOUND%'")
        assert collect_sorted_rows(problems) == [(1, True), (2, True), (3, None)]
    assert collect_sorted_rows(report.select("failures")) == [(None,), (None,), (1,)]
    assert collect_sorted_rows(checks.summarise(report)) == [
        (3, 0, 0, 3, None, "error")
    ]


def test_declarations_load_from_json_and_can_be_filtered(tmp_path):
    entries = [
        {"kind": "unique", "column_name": "id"},
        {"kind": "not_null", "column_name": "id"},
    ]
    (tmp_path / "checks.json").write_text(
        json.dumps({"first": entries, "second": entries})
    )
    declarations = checks.load_declarations(tmp_path / "checks.json")
    assert len(checks.select_declarations(declarations, models=["first"])) == 2
    (selected,) = checks.select_declarations(declarations, ["second"], ["unique"])
    assert (selected.model, selected.kind, selected.arguments) == (
        "second",
        "unique",
        {"column_name": "id"},
    )


def test_raw_layer_suite_runs_every_check_kind(spark, damaged_tables):
    report = {
        row.check_kind: row
        for row in table_queries.run_declared_checks(spark, damaged_tables).collect()
    }
    assert len(
        checks.load_declarations(
            files(table_queries.__package__) / "raw_layer_checks.toml"
        )
    ) == len(report)
    assert set(report) == set(checks.CHECK_KINDS)
    assert [row.problem for row in report.values() if row.problem] == []
    assert {row.status for row in report.values()} == {"pass", "warn", "error"}
    reference_queries = {
        "unique": "SELECT count(order_id) - count(DISTINCT order_id) FROM raw_orders",
        "expect_column_values_to_be_between": (
            "SELECT count(*) FROM raw_order_items WHERE price > 0 AND freight_value NOT BETWEEN 0 AND price"
        ),
        "expect_column_values_to_be_increasing": (
            "SELECT sum(n - 1) FROM (SELECT count(*) AS n FROM raw_order_payments"
            " WHERE payment_sequential IS NOT NULL GROUP BY order_id, payment_sequential)"
        ),
    }
    for kind, sql in reference_queries.items():
        assert [(report[kind].failures,)] == connect_duckdb(damaged_tables).sql(
            sql
        ).fetchall()


def test_schema_checks_on_shared_tables(spark):
    expected_failures = {
        "status_position": 0,
        "date_exists": 1,
        "count_range": 0,
        "count_equal": 1,
        "count_other": 1,
        "time_type": 1,
        "price_type": 0,
        "absent_type": 0,
        "contain_set": 1,
        "exclude_set": 3,
        "match_set": 2,
        "match_order": 6,
    }
    result = table_queries.check_table_schemas(spark, get_shared_tables_dir("sf0.001"))
    assert_same_rows(
        result, [(rule, count, count == 0) for rule, count in expected_failures.items()]
    )
