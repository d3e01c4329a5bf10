"""Report a check suite's failures in one table, with a row per failure for debugging and remediation."""

from __future__ import annotations

from collections.abc import Hashable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import NumericType

from martwright.checks.base import (
    Findings,
    QueryCheck,
    Verdict,
    parse_expression,
    apply_row_condition,
)
from martwright.checks.shape import SchemaCheck
from martwright.checks.suite import BoundCheck, Declaration, run_in_passes
from martwright.functions.columns import any_of, quote_identifier
from martwright.sources.scratch import staged
from martwright.sources.tables import TableReader

FAILURE_COLUMNS = (
    "row_key string, text_value string, number_value double, details string"
)


def failure_rows(
    spark: SparkSession, read_table: TableReader, declarations: Sequence[Declaration]
) -> DataFrame:
    """Run the checks eagerly and return one row per failing row, duplicate key, failed aggregate and so on.

    `details` holds the failing record's columns as JSON, and `row_key` its first column (null for table-level
    failures). `number_value` or `text_value` holds the observed column value, key count, aggregate or data type.
    A check that cannot be evaluated yields one row with the error in `problem` and does not block other checks.
    """

    def pass_key(bound_check: BoundCheck) -> Hashable:
        return id(bound_check.table), bound_check.check.pass_key()

    return run_in_passes(
        spark,
        read_table,
        declarations,
        pass_key,
        _failures_in_one_pass,
        FAILURE_COLUMNS,
    )


def _failures_in_one_pass(checks: Sequence[BoundCheck]) -> DataFrame:
    table = checks[0].table
    first_check = checks[0].check
    if isinstance(first_check, QueryCheck) and first_check.offending_rows:
        failed_rows = first_check.offending_rows(
            apply_row_condition(table, first_check.row_condition)
        )
        results = Findings(failed_rows, ["*"], [Verdict(lit(True))])
    else:
        results = first_check.examine(
            table, [bound_check.check for bound_check in checks]
        )
    failure_structs = (
        _failure_struct(bound_check, results, outcome)
        for bound_check, outcome in zip(checks, results.verdicts)
    )
    violations = results.units.filter(
        any_of(outcome.failed for outcome in results.verdicts)
    )
    return staged(violations.select(inline(array_compact(array(*failure_structs)))))


def _failure_struct(
    bound_check: BoundCheck, results: Findings, outcome: Verdict
) -> Column:
    """Build a struct column describing one check's failure, or null where the check passes."""
    id_cols = [
        col(quote_identifier(name))
        for name in results.units.select(*results.identity).columns
    ]
    diagnostic_cols = [value.alias(name) for name, value in outcome.evidence.items()]
    column_name = bound_check.declaration.arguments.get("column_name")
    null_string = lit(None).cast("string")
    key = id_cols[0] if id_cols else null_string
    if isinstance(bound_check.check, SchemaCheck):
        column_types = {
            name.lower(): data_type for name, data_type in bound_check.table.dtypes
        }
        key = null_string
        observed = lit(column_types.get(str(column_name).lower()))
    elif results.units.columns == bound_check.table.columns:
        observed = null_string if column_name is None else parse_expression(column_name)
    else:
        observed = [*id_cols, *diagnostic_cols][-1]
    is_numeric = isinstance(
        results.units.select(observed).schema[0].dataType, NumericType
    )
    failure = struct(
        lit(bound_check.number).alias("check_number"),
        key.cast("string").alias("row_key"),
        (null_string if is_numeric else observed).cast("string").alias("text_value"),
        (observed if is_numeric else null_string).cast("double").alias("number_value"),
        to_json(
            struct(*id_cols, *diagnostic_cols), {"ignoreNullFields": "false"}
        ).alias("details"),
    )
    return when(outcome.failed, failure)
