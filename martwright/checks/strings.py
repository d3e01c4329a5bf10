"""String checks: length in code points, LIKE patterns and regular expressions.

LIKE patterns must match the whole value. Regular expressions use Java syntax and are unanchored;
`$` also matches before a trailing newline, so use `\\z` to anchor to the end of the string.

For pattern lists, `match_on` sets whether the value must satisfy `any` or `all` of the patterns.
For the negated checks, satisfying a pattern means not matching it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.checks.base import Expression, RowCheck, between, kind, parse_expression
from martwright.functions.columns import all_of, any_of


@kind
def expect_column_value_lengths_to_be_between(
    column_name: Expression,
    min_value: int | None = None,
    max_value: int | None = None,
    *,
    strictly: bool = False,
    row_condition: Expression | None = None,
) -> RowCheck:
    """Expect `value_length` to be within the bounds."""
    length = F.length(parse_expression(column_name))
    return RowCheck(
        between(min_value, max_value, strictly)(length),
        row_condition,
        {"value_length": length},
    )


@kind
def expect_column_value_lengths_to_equal(
    column_name: Expression, value: int, row_condition: Expression | None = None
) -> RowCheck:
    """Expect `value_length` to equal `value`."""
    return expect_column_value_lengths_to_be_between(
        column_name, value, value, row_condition=row_condition
    )


def _pattern_check(
    predicate: Callable[[Column, str], Column],
    column_name: Expression,
    patterns: Sequence[str],
    match_on: str,
    row_condition: Expression | None,
) -> RowCheck:
    combiners = {"any": any_of, "all": all_of}
    if match_on not in combiners:
        raise ValueError(f"match_on must be any or all; got {match_on!r}")
    if isinstance(patterns, str) or not patterns:
        raise ValueError("give a list of at least one pattern")
    text = parse_expression(column_name).cast("string")
    is_valid = combiners[match_on](predicate(text, pattern) for pattern in patterns)
    return RowCheck(is_valid, row_condition, {"checked_value": text})


def _matches_like(text: Column, pattern: str) -> Column:
    return text.like(pattern)


def _does_not_match_like(text: Column, pattern: str) -> Column:
    return ~text.like(pattern)


def _matches_regex(text: Column, regex: str) -> Column:
    return text.rlike(regex)


def _does_not_match_regex(text: Column, regex: str) -> Column:
    return ~text.rlike(regex)


@kind
def expect_column_values_to_match_like_pattern(
    column_name: Expression, like_pattern: str, row_condition: Expression | None = None
) -> RowCheck:
    """Expect values to match the LIKE pattern."""
    return _pattern_check(
        _matches_like, column_name, [like_pattern], "all", row_condition
    )


@kind
def expect_column_values_to_not_match_like_pattern(
    column_name: Expression, like_pattern: str, row_condition: Expression | None = None
) -> RowCheck:
    """Expect values not to match the LIKE pattern."""
    return _pattern_check(
        _does_not_match_like, column_name, [like_pattern], "all", row_condition
    )


@kind
def expect_column_values_to_match_like_pattern_list(
    column_name: Expression,
    like_pattern_list: Sequence[str],
    match_on: str = "any",
    row_condition: Expression | None = None,
) -> RowCheck:
    """Expect values to match any or all of the LIKE patterns, depending on `match_on`."""
    return _pattern_check(
        _matches_like, column_name, like_pattern_list, match_on, row_condition
    )


@kind
def expect_column_values_to_not_match_like_pattern_list(
    column_name: Expression,
    like_pattern_list: Sequence[str],
    match_on: str = "any",
    row_condition: Expression | None = None,
) -> RowCheck:
    """Expect values to match none of the LIKE patterns (`all`), or to leave at least one unmatched (`any`)."""
    return _pattern_check(
        _does_not_match_like, column_name, like_pattern_list, match_on, row_condition
    )


@kind
def expect_column_values_to_match_regex(
    column_name: Expression, regex: str, row_condition: Expression | None = None
) -> RowCheck:
    """Expect values to match the regular expression."""
    return _pattern_check(_matches_regex, column_name, [regex], "all", row_condition)


@kind
def expect_column_values_to_not_match_regex(
    column_name: Expression, regex: str, row_condition: Expression | None = None
) -> RowCheck:
    """Expect values not to match the regular expression."""
    return _pattern_check(
        _does_not_match_regex, column_name, [regex], "all", row_condition
    )


@kind
def expect_column_values_to_match_regex_list(
    column_name: Expression,
    regex_list: Sequence[str],
    match_on: str = "any",
    row_condition: Expression | None = None,
) -> RowCheck:
    """Expect values to match any or all of the regular expressions, depending on `match_on`."""
    return _pattern_check(
        _matches_regex, column_name, regex_list, match_on, row_condition
    )


@kind
def expect_column_values_to_not_match_regex_list(
    column_name: Expression,
    regex_list: Sequence[str],
    match_on: str = "any",
    row_condition: Expression | None = None,
) -> RowCheck:
    """Expect values to match none of the regular expressions (`all`), or to leave at least one unmatched (`any`)."""
    return _pattern_check(
        _does_not_match_regex, column_name, regex_list, match_on, row_condition
    )
