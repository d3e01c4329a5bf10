"""Test every check kind with passing and failing arguments, null values and an empty table."""

from datetime import date

import pytest

from martwright import checks
from tests.support import create_dataframe

SCHEMA = "id int, day date, shop string, amount double, fee double, code string, nothing string"
ROWS = [
    (1, date(2020, 1, 1), "north", 10.0, 1.0, "ab-1"),
    (2, date(2020, 1, 2), "north", 20.0, 20.0, "AB-1"),
    (3, date(2020, 1, 3), "north", 20.0, 2.0, "cd-22"),
    (4, date(2020, 1, 6), "south", 150.0, None, "x"),
    (5, None, None, None, None, None),
]
SHOPS = ["north", "south"]
AS_OF_ARGS = {"as_of": "2020-01-07 12:00:00"}


def make_case(
    kind,
    common_args,
    passing_args,
    failing_args,
    expected_failures,
    expected_empty_failures=0,
):
    """Build a case from passing and failing arguments, with the latter's failure counts on populated and empty tables."""
    common_args = (
        {"column_name": common_args} if isinstance(common_args, str) else common_args
    )
    return kind.__name__, (
        common_args | passing_args,
        common_args | failing_args,
        expected_failures,
        expected_empty_failures,
    )


def by(arg_name, passing_value, failing_value):
    return {arg_name: passing_value}, {arg_name: failing_value}


CASES = dict(
    [
        make_case(checks.not_null, {}, *by("column_name", "id", "fee"), 2),
        make_case(checks.unique, {}, *by("column_name", "fee", "shop"), 1),
        make_case(
            checks.relationships,
            {"to": "shops", "field": "name"},
            *by("column_name", "shop", "left(shop, 1)"),
            4,
        ),
        make_case(
            checks.expression_is_true,
            {},
            *by("expression", "sum(amount) = 200", "amount > fee"),
            1,
        ),
        make_case(
            checks.expression_between,
            {"expression": "amount - fee", "min_value": 0},
            {},
            {"strictly": True},
            1,
        ),
        make_case(
            checks.equal_expression,
            {
                "expression": "sum(amount)",
                "compare_expression": "sum(fee)",
                "group_by": ["id"],
            },
            *by("tolerance", 150, 9),
            2,
        ),
        make_case(
            checks.expect_column_values_to_be_null,
            {},
            *by("column_name", "nothing", "fee"),
            3,
        ),
        make_case(
            checks.expect_column_values_to_not_be_null,
            "fee",
            *by("row_condition", "id < 4", "id = 1 OR id = 4"),
            1,
        ),
        make_case(
            checks.expect_column_values_to_be_unique,
            "amount",
            {"row_condition": "id <> 2"},
            {},
            1,
        ),
        make_case(
            checks.expect_column_values_to_be_between,
            "amount",
            *by("max_value", 150, {"sql": "fee"}),
            2,
        ),
        make_case(
            checks.expect_column_values_to_be_in_set,
            {"column_name": "shop", "value_set": SHOPS},
            *by("row_condition", "id < 5", None),
            1,
        ),
        make_case(
            checks.expect_column_values_to_not_be_in_set,
            "shop",
            *by("value_set", ["east"], ["north", "north"]),
            3,
        ),
        make_case(
            checks.expect_column_values_to_be_increasing,
            {"column_name": "amount", "sort_column": "id"},
            *by("strictly", False, True),
            1,
        ),
        make_case(
            checks.expect_column_values_to_be_decreasing,
            "id",
            *by("sort_column", "-id", "id"),
            4,
        ),
        make_case(
            checks.expect_column_values_to_have_consistent_casing,
            "shop",
            {"row_condition": "id < 5"},
            {},
            1,
        ),
        make_case(
            checks.expect_column_values_to_be_in_type_list,
            "amount",
            *by("column_type_list", ["numeric", "FLOAT64"], ["numeric"]),
            1,
            1,
        ),
        make_case(
            checks.expect_column_values_to_be_of_type,
            {"column_type": "date"},
            *by("column_name", "gone", "id"),
            1,
            1,
        ),
        make_case(
            checks.expect_column_value_lengths_to_be_between,
            "code",
            *by("min_value", 1, 5),
            3,
        ),
        make_case(
            checks.expect_column_value_lengths_to_equal,
            {"value": 5},
            *by("column_name", "shop", "code"),
            3,
        ),
        make_case(
            checks.expect_column_values_to_match_like_pattern,
            "code",
            *by("like_pattern", "_%", "__-_"),
            2,
        ),
        make_case(
            checks.expect_column_values_to_not_match_like_pattern,
            "code",
            *by("like_pattern", "b-", "%-%"),
            3,
        ),
        make_case(
            checks.expect_column_values_to_match_like_pattern_list,
            {"column_name": "shop", "like_pattern_list": ["n%", "%th"]},
            *by("match_on", "any", "all"),
            1,
        ),
        make_case(
            checks.expect_column_values_to_not_match_like_pattern_list,
            {"column_name": "code", "like_pattern_list": ["a%", "%2"]},
            *by("match_on", "any", "all"),
            2,
        ),
        make_case(
            checks.expect_column_values_to_match_regex,
            "code",
            *by("regex", "[a-z0-9]", "-[0-9]"),
            1,
        ),
        make_case(
            checks.expect_column_values_to_not_match_regex,
            "code",
            *by("regex", r"\s", "[A-Z]"),
            1,
        ),
        make_case(
            checks.expect_column_values_to_match_regex_list,
            {"column_name": "code", "regex_list": ["[a-z]", "[0-9]"]},
            *by("match_on", "any", "all"),
            2,
        ),
        make_case(
            checks.expect_column_values_to_not_match_regex_list,
            "code",
            *by("regex_list", ["x", "[0-9]"], ["[a-z]", "[0-9]"]),
            2,
        ),
        make_case(
            checks.expect_column_min_to_be_between,
            "amount",
            *by("min_value", 10, 11),
            1,
        ),
        make_case(
            checks.expect_column_max_to_be_between,
            "day",
            *by("max_value", date(2020, 1, 6), date(2020, 1, 5)),
            1,
        ),
        make_case(
            checks.expect_column_sum_to_be_between,
            {"column_name": "amount", "min_value": 200},
            *by("group_by", None, ["shop"]),
            2,
        ),
        make_case(
            checks.expect_column_mean_to_be_between,
            "amount",
            *by("max_value", 50, 49),
            1,
        ),
        make_case(
            checks.expect_column_median_to_be_between,
            "fee",
            *by("max_value", 2, 1.9),
            1,
        ),
        make_case(
            checks.expect_column_quantile_values_to_be_between,
            {"column_name": "amount", "min_value": 52.5, "max_value": 52.5},
            *by("quantile", 0.75, 0.8),
            1,
        ),
        make_case(
            checks.expect_column_stdev_to_be_between,
            "id",
            *by("max_value", 1.6, 1.5),
            1,
        ),
        make_case(
            checks.expect_column_unique_value_count_to_be_between,
            "amount",
            *by("min_value", 3, 4),
            1,
            1,
        ),
        make_case(
            checks.expect_column_proportion_of_unique_values_to_be_between,
            {"min_value": 0.8},
            *by("column_name", "nothing", "amount"),
            1,
        ),
        make_case(
            checks.expect_column_distinct_count_to_equal,
            "shop",
            *by("value", 2, 3),
            1,
            1,
        ),
        make_case(
            checks.expect_column_distinct_count_to_be_greater_than,
            "shop",
            *by("value", 1, 2),
            1,
            1,
        ),
        make_case(
            checks.expect_column_distinct_count_to_be_less_than,
            "shop",
            *by("value", 3, 2),
            1,
        ),
        make_case(
            checks.expect_column_distinct_count_to_equal_other_table,
            {"compare_model": "shops", "compare_column_name": "name"},
            *by("column_name", "shop", "code"),
            1,
            1,
        ),
        make_case(
            checks.expect_column_distinct_values_to_be_in_set,
            "id",
            *by("value_set", range(9), [1, 2, 3]),
            2,
        ),
        make_case(
            checks.expect_column_distinct_values_to_contain_set,
            "shop",
            *by("value_set", SHOPS, ["north", "z"]),
            1,
            2,
        ),
        make_case(
            checks.expect_column_distinct_values_to_equal_set,
            "shop",
            {"value_set": SHOPS, "row_condition": "id < 5"},
            {"value_set": ["north", "east"]},
            3,
            2,
        ),
        make_case(
            checks.expect_column_most_common_value_to_be_in_set,
            {"column_name": "amount", "top_n": 2},
            *by("value_set", [10], [20, 150]),
            1,
        ),
        make_case(
            checks.expect_column_pair_values_A_to_be_greater_than_B,
            {"column_A": "amount", "column_B": "fee"},
            *by("or_equal", True, False),
            1,
        ),
        make_case(
            checks.expect_column_pair_values_to_be_equal,
            {"column_A": "fee"},
            *by("column_B", "fee", "amount"),
            2,
        ),
        make_case(
            checks.expect_column_pair_values_to_be_in_set,
            {"column_A": "shop", "column_B": "amount > 99"},
            *by(
                "value_pairs_set",
                [("north", False), ("south", True)],
                [("south", True)],
            ),
            3,
        ),
        make_case(
            checks.expect_compound_columns_to_be_unique,
            {"column_list": ["shop", "nothing"]},
            *by("ignore_row_if", "any_value_is_missing", "all_values_are_missing"),
            1,
        ),
        make_case(
            checks.expect_multicolumn_sum_to_equal,
            {"column_list": ["amount", "fee"]},
            *by("sum_total", 223, 73),
            1,
        ),
        make_case(
            checks.expect_select_column_values_to_be_unique_within_record,
            {"column_list": ["amount", "fee"]},
            {
                "ignore_row_if": "any_value_is_missing",
                "row_condition": "id = 1 OR id > 2",
            },
            {},
            2,
        ),
        make_case(
            checks.expect_table_row_count_to_be_between,
            {"min_value": 2},
            *by("group_by", None, ["shop"]),
            2,
        ),
        make_case(checks.expect_table_row_count_to_equal, {}, *by("value", 5, 4), 1, 1),
        make_case(
            checks.expect_table_row_count_to_equal_other_table,
            {},
            {"compare_model": "sales", "row_condition": "id > 2"},
            {"compare_model": "shops"},
            1,
            1,
        ),
        make_case(
            checks.expect_table_row_count_to_equal_other_table_times_factor,
            {"compare_model": "shops"},
            *by("factor", 1.25, 2),
            1,
            1,
        ),
        make_case(
            checks.expect_row_values_to_have_recent_data,
            {"column_name": "day", "datepart": "day", "interval": 1},
            *by("as_of", "2020-01-07", "2020-01-05"),
            1,
            1,
        ),
        make_case(
            checks.expect_grouped_row_values_to_have_recent_data,
            {
                "group_by": ["shop"],
                "timestamp_column": "day",
                "datepart": "day",
                **AS_OF_ARGS,
            },
            *by("interval", 5, 2),
            1,
        ),
        make_case(
            checks.expect_column_to_exist, "DAY", *by("column_index", 2, 1), 1, 1
        ),
        make_case(
            checks.expect_table_column_count_to_be_between,
            {},
            *by("max_value", 7, 0),
            1,
            1,
        ),
        make_case(
            checks.expect_table_column_count_to_equal, {}, *by("value", 7, 8), 1, 1
        ),
        make_case(
            checks.expect_table_column_count_to_equal_other_table,
            {},
            *by("compare_model", "empty", "shops"),
            1,
            1,
        ),
        make_case(
            checks.expect_table_columns_to_contain_set,
            {},
            *by("column_list", ["ID"], ["id", "a", "b"]),
            2,
            2,
        ),
        make_case(
            checks.expect_table_columns_to_not_contain_set,
            {},
            *by("column_list", ["a"], ["a", "Fee"]),
            1,
            1,
        ),
        make_case(
            checks.expect_table_columns_to_match_set,
            {},
            *by(
                "column_list",
                ["nothing", "code", "fee", "amount", "shop", "day", "id"],
                ["id", "a"],
            ),
            7,
            7,
        ),
        make_case(
            checks.expect_table_columns_to_match_ordered_list,
            {},
            {"column_list": ["id", "day", "shop", "amount", "fee", "code", "nothing"]},
            {"column_list": ["day", "id", "shop", "amount", "fee", "code", "nothing"]},
            4,
            4,
        ),
        make_case(
            checks.expect_column_values_to_be_within_n_stdevs,
            {"column_name": "amount", "sigma_threshold": 1},
            *by("group_by", None, ["id"]),
            1,
        ),
        make_case(
            checks.expect_column_values_to_be_within_n_moving_stdevs,
            {"column_name": "amount", "date_column_name": "day", "take_logs": False},
            {"as_of": "2020-01-06 12:00:00"},
            AS_OF_ARGS,
            1,
        ),
        make_case(
            checks.expect_row_values_to_have_data_for_every_n_datepart,
            {"date_col": "day"},
            *by("interval", 2, 1),
            2,
        ),
    ]
)


@pytest.fixture(scope="module")
def tables(spark):
    shops_df = create_dataframe(
        spark, [("north",), ("south",), ("south",), (None,)], "name string"
    )
    return {
        "sales": create_dataframe(spark, ROWS, SCHEMA),
        "empty": create_dataframe(spark, [], SCHEMA),
        "shops": shops_df,
    }


@pytest.fixture(scope="module")
def counted_together(spark, tables):
    """Run all cases as one suite, which fuses them into shared scans, and return each check's error or failure count."""
    declarations = [
        checks.declare(model, kind, name=f"{kind} {variant}", **check_args)
        for kind, (passing_args, failing_args, _, _) in CASES.items()
        for variant, model, check_args in [
            ("pass", "sales", passing_args),
            ("fail", "sales", failing_args),
            ("empty", "empty", failing_args),
        ]
    ]
    report = checks.validate(spark, tables.get, declarations).collect()
    return {row.check_name: row.problem or row.failures for row in report}


def test_cases_cover_all_check_kinds():
    assert set(CASES) == set(checks.CHECK_KINDS)
    assert len(CASES) == 67


@pytest.mark.parametrize("kind", CASES)
def test_suite_reports_expected_failure_counts(counted_together, kind):
    _, _, expected_failures, expected_empty_failures = CASES[kind]
    assert [
        counted_together[f"{kind} {variant}"] for variant in ("pass", "fail", "empty")
    ] == [0, expected_failures, expected_empty_failures]


@pytest.mark.parametrize("kind", CASES)
def test_standalone_violations_match_suite_failure_counts(tables, kind):
    _, failing_args, expected_failures, _ = CASES[kind]
    violations = (
        checks.declare("sales", kind, **failing_args)
        .bind(tables)
        .violations(tables["sales"])
        .collect()
    )
    assert (
        sum(row.asDict().get("orphan_rows", 1) for row in violations)
        == expected_failures
    )
