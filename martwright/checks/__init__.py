"""Data-quality checks. Each function here returns a `Check` that can be applied to any DataFrame.

    checks.unique("order_id").violations(orders)
    checks.find_violations(items, {"price_positive": checks.expect_column_values_to_be_between("price", 0)})
    checks.validate(spark, warehouse.read, checks.load_declarations("checks.toml"))

Columns, grouping keys and row conditions accept SQL strings or Column objects.
"""

from martwright.checks.aggregates import (
    expect_column_distinct_count_to_be_greater_than,
    expect_column_distinct_count_to_be_less_than,
    expect_column_distinct_count_to_equal,
    expect_column_max_to_be_between,
    expect_column_mean_to_be_between,
    expect_column_median_to_be_between,
    expect_column_min_to_be_between,
    expect_column_proportion_of_unique_values_to_be_between,
    expect_column_quantile_values_to_be_between,
    expect_column_stdev_to_be_between,
    expect_column_sum_to_be_between,
    expect_column_unique_value_count_to_be_between,
    expect_multicolumn_sum_to_equal,
    expect_table_row_count_to_be_between,
    expect_table_row_count_to_equal,
)
from martwright.checks.anomalies import (
    expect_column_values_to_be_within_n_moving_stdevs,
    expect_column_values_to_be_within_n_stdevs,
)
from martwright.checks.base import (
    CHECK_KINDS,
    AggregateCheck,
    Check,
    QueryCheck,
    RowCheck,
    find_violations,
    kind,
)
from martwright.checks.comparisons import (
    equal_expression,
    expect_column_distinct_count_to_equal_other_table,
    expect_table_row_count_to_equal_other_table,
    expect_table_row_count_to_equal_other_table_times_factor,
)
from martwright.checks.distinct_values import (
    expect_column_distinct_values_to_be_in_set,
    expect_column_distinct_values_to_contain_set,
    expect_column_distinct_values_to_equal_set,
    expect_column_most_common_value_to_be_in_set,
    expect_column_values_to_have_consistent_casing,
)
from martwright.checks.expressions import expression_between, expression_is_true
from martwright.checks.failures import failure_rows
from martwright.checks.keys import (
    expect_column_values_to_be_unique,
    expect_compound_columns_to_be_unique,
    relationships,
    unique,
)
from martwright.checks.sequences import (
    expect_column_values_to_be_decreasing,
    expect_column_values_to_be_increasing,
)
from martwright.checks.shape import (
    expect_column_to_exist,
    expect_column_values_to_be_in_type_list,
    expect_column_values_to_be_of_type,
    expect_table_column_count_to_be_between,
    expect_table_column_count_to_equal,
    expect_table_column_count_to_equal_other_table,
    expect_table_columns_to_contain_set,
    expect_table_columns_to_match_ordered_list,
    expect_table_columns_to_match_set,
    expect_table_columns_to_not_contain_set,
)
from martwright.checks.strings import (
    expect_column_value_lengths_to_be_between,
    expect_column_value_lengths_to_equal,
    expect_column_values_to_match_like_pattern,
    expect_column_values_to_match_like_pattern_list,
    expect_column_values_to_match_regex,
    expect_column_values_to_match_regex_list,
    expect_column_values_to_not_match_like_pattern,
    expect_column_values_to_not_match_like_pattern_list,
    expect_column_values_to_not_match_regex,
    expect_column_values_to_not_match_regex_list,
)
from martwright.checks.suite import (
    Declaration,
    declare,
    has_passed,
    load_declarations,
    select_declarations,
    summarise,
    validate,
)
from martwright.checks.timeliness import (
    expect_grouped_row_values_to_have_recent_data,
    expect_row_values_to_have_data_for_every_n_datepart,
    expect_row_values_to_have_recent_data,
)
from martwright.checks.values import (
    expect_column_pair_values_A_to_be_greater_than_B,
    expect_column_pair_values_to_be_equal,
    expect_column_pair_values_to_be_in_set,
    expect_column_values_to_be_between,
    expect_column_values_to_be_in_set,
    expect_column_values_to_be_null,
    expect_column_values_to_not_be_in_set,
    expect_column_values_to_not_be_null,
    expect_select_column_values_to_be_unique_within_record,
    not_null,
)

__all__ = [
    "CHECK_KINDS",
    "AggregateCheck",
    "Check",
    "QueryCheck",
    "RowCheck",
    "failure_rows",
    "find_violations",
    "kind",
    "Declaration",
    "declare",
    "has_passed",
    "load_declarations",
    "select_declarations",
    "summarise",
    "validate",
    *CHECK_KINDS,
]
