"""The `Check` base class, shared helpers, and the row, aggregate and query check types.

A check evaluates units, such as rows, groups or periods, and produces an outcome for each. As in a SQL
constraint, a condition that evaluates to null passes. Checks with the same `pass_key` evaluate the
same units, so they share a single pass over the table.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, Self, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull

from martwright.functions.columns import all_of, any_of, literal
from martwright.operators.frames import stack_variants, union_all
from martwright.session import run_concurrently

Expression = Column | str
Condition = Callable[[Column], Column]
Factory = TypeVar("Factory", bound=Callable[..., "Check"])

CHECK_KINDS: dict[str, Callable[..., Check]] = {}

# Round statistics to this many decimal places so floating-point error cannot push a value across its bound.
STATISTIC_PLACES = 9


def kind(factory: Factory) -> Factory:
    """Register a check factory under its function name for use in declarative suites."""
    CHECK_KINDS[factory.__name__] = factory
    return factory


def parse_expression(expression: Expression) -> Column:
    """Parse a SQL string, such as a column name, into a Column. Columns are returned unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def between(min_value: Any, max_value: Any, strictly: bool = False) -> Condition:
    """Build a range predicate. Bounds are inclusive unless `strictly` is set."""
    if min_value is None and max_value is None:
        raise ValueError("give min_value, max_value or both")

    def in_range(value: Column) -> Column:
        ordered_pairs = [(min_value, value), (value, max_value)]
        return all_of(
            literal(low) < literal(high) if strictly else literal(low) <= literal(high)
            for low, high in ordered_pairs
            if low is not None and high is not None
        )

    return in_range


def is_in(value: Column, value_set: Sequence[Any]) -> Column:
    """Test membership in `value_set`. A null value yields false rather than null."""
    return value.isNotNull() & value.isin(
        [literal(member) for member in value_set if member is not None]
    )


def group_keys(group_by: Sequence[Expression] | None) -> dict[str, Column]:
    """Map output names to grouping expressions. Plain column names are kept; others become `group_1` and so on."""
    names = (
        key if isinstance(key, str) and key.isidentifier() else f"group_{position}"
        for position, key in enumerate(group_by or (), 1)
    )
    return {
        name: parse_expression(key).alias(name)
        for name, key in zip(names, group_by or ())
    }


def fingerprint(*expressions: Any) -> tuple[Hashable, ...]:
    """Build a hashable key that compares SQL strings by value, and Columns and DataFrames by identity."""
    return tuple(
        id(expr) if isinstance(expr, Column | DataFrame) else expr
        for expr in expressions
    )


def apply_row_condition(
    table: DataFrame, row_condition: Expression | None
) -> DataFrame:
    """Filter the table by `row_condition`, if given."""
    return table if row_condition is None else table.filter(row_condition)


@dataclass(frozen=True, eq=False)
class Verdict:
    """A check's failure predicate (`failed`), diagnostic columns (`evidence`) and failures per unit (`weight`)."""

    failed: Column
    evidence: Mapping[str, Column] = field(default_factory=dict)
    weight: Column | int = 1

    def failures(self) -> Column:
        """Return an aggregate expression for the weighted failure count."""
        return zeroifnull(F.sum(when(self.failed, self.weight)))


@dataclass(frozen=True, eq=False)
class Findings:
    """The evaluated `units`, their identifying columns, and one outcome per check in the pass."""

    units: DataFrame
    identity: Sequence[str]
    verdicts: Sequence[Verdict]


class Check(ABC):
    """Base class for data-quality checks on a table."""

    def pass_key(self) -> Hashable:
        """Return a key shared by checks that can run in one pass. By default each check runs separately."""
        return id(self)

    def tally(self, table: DataFrame) -> Column | None:
        """Return the failure count as a single aggregate expression over the table, or None if unsupported."""
        return None

    @classmethod
    @abstractmethod
    def examine(cls, table: DataFrame, checks: Sequence[Self]) -> Findings:
        """Plan one pass over the table for checks that share a `pass_key`."""

    def violations(self, table: DataFrame) -> DataFrame:
        """Return the failing units with their diagnostic columns. An empty result means the check passes."""
        return self.measure(table).filter(~col("passed")).drop("passed")

    def measure(self, table: DataFrame) -> DataFrame:
        """Return every unit with its diagnostic columns and a `passed` flag."""
        results = self.examine(table, [self])
        (outcome,) = results.verdicts
        return results.units.select(
            *results.identity,
            *(value.alias(name) for name, value in outcome.evidence.items()),
            (~outcome.failed.eqNullSafe(True)).alias("passed"),
        )


@dataclass(frozen=True, eq=False)
class RowCheck(Check):
    """Every row matching `row_condition` must satisfy `holds`. Violations are reported as full rows."""

    holds: Expression
    row_condition: Expression | None = None
    evidence: Mapping[str, Column] = field(default_factory=dict)

    def failed(self) -> Column:
        """Return the failure predicate. The row condition is evaluated first, so it can prevent division by zero."""
        is_violation = ~parse_expression(self.holds)
        return (
            is_violation
            if self.row_condition is None
            else when(parse_expression(self.row_condition), is_violation)
        )

    def pass_key(self) -> Hashable:
        return RowCheck

    def tally(self, table: DataFrame) -> Column:
        return count_if(self.failed())

    @classmethod
    def examine(cls, table: DataFrame, checks: Sequence[Self]) -> Findings:
        return Findings(
            table, ["*"], [Verdict(check.failed(), check.evidence) for check in checks]
        )


@dataclass(frozen=True, eq=False)
class AggregateCheck(Check):
    """The aggregate `observed` must satisfy `holds` in every group, or over the whole table without `group_by`."""

    observed: Column
    holds: Condition
    group_by: Sequence[Expression] | None = None
    row_condition: Expression | None = None

    def pass_key(self) -> Hashable:
        return AggregateCheck, fingerprint(self.row_condition, *(self.group_by or ()))

    def tally(self, table: DataFrame) -> Column | None:
        if self.group_by or self.row_condition is not None:
            return None
        return when(~self.holds(self.observed), 1).otherwise(0)

    @classmethod
    def examine(cls, table: DataFrame, checks: Sequence[Self]) -> Findings:
        keys = group_keys(checks[0].group_by)
        checks_by_alias = {
            f"_observed_{index}": check for index, check in enumerate(checks)
        }
        aggregated = (
            apply_row_condition(table, checks[0].row_condition)
            .groupBy(*keys.values())
            .agg(
                *(check.observed.alias(name) for name, check in checks_by_alias.items())
            )
        )
        outcomes = [
            Verdict(~check.holds(col(name)), {"observed": col(name)})
            for name, check in checks_by_alias.items()
        ]
        return Findings(aggregated, list(keys), outcomes)


@dataclass(frozen=True, eq=False)
class QueryCheck(Check):
    """Apply the `units` transform to the rows matching `row_condition`; each output row must satisfy `holds`.

    When an output row represents `weight` failing source rows, `offending_rows` selects those source rows.
    """

    units: Callable[[DataFrame], DataFrame]
    holds: Column
    row_condition: Expression | None = None
    weight: Column | int = 1
    offending_rows: Callable[[DataFrame], DataFrame] | None = None

    @classmethod
    def examine(cls, table: DataFrame, checks: Sequence[Self]) -> Findings:
        units = checks[0].units(apply_row_condition(table, checks[0].row_condition))
        return Findings(
            units,
            ["*"],
            [Verdict(~check.holds, weight=check.weight) for check in checks],
        )


def find_violations(table: DataFrame, rules: Mapping[str, Check]) -> DataFrame:
    """Run named checks in as few passes as possible and union their violations, with `rule` as the first column.

    Columns that only some of the checks report are null for the others.
    """
    rules_by_pass: dict[Hashable, dict[str, Check]] = defaultdict(dict)
    for name, check in rules.items():
        rules_by_pass[check.pass_key()][name] = check
    violation_dfs = run_concurrently(
        table.sparkSession,
        lambda batch: _violations_in_one_pass(table, batch),
        rules_by_pass.values(),
    )
    return union_all(violation_dfs, fill_missing=True)


def _violations_in_one_pass(table: DataFrame, rules: Mapping[str, Check]) -> DataFrame:
    checks = list(rules.values())
    results = checks[0].examine(table, checks)
    null_diagnostics = {
        name: lit(None) for outcome in results.verdicts for name in outcome.evidence
    }
    columns_by_rule = {
        rule: {"_failed": outcome.failed, **null_diagnostics, **outcome.evidence}
        for rule, outcome in zip(rules, results.verdicts)
    }
    return (
        results.units.filter(any_of(outcome.failed for outcome in results.verdicts))
        .select(*results.identity, stack_variants("_rule", columns_by_rule))
        .filter("_failed")
        .select(col("_rule").alias("rule"), "*")
        .drop("_rule", "_failed")
    )
