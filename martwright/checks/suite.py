"""Define checks declaratively and run them as a suite that produces one validation report."""

from __future__ import annotations

import json
import logging
import tomllib
from collections import defaultdict
from collections.abc import Callable, Collection, Hashable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path
from typing import Any

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    every,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from martwright.checks.base import CHECK_KINDS, Check
from martwright.checks.shape import SchemaCheck
from martwright.operators.frames import create_literal_df, union_all
from martwright.session import run_concurrently
from martwright.sources.scratch import checkpointed
from martwright.sources.tables import TableReader

logger = logging.getLogger(__name__)

SEVERITIES = ("error", "warn")

# Check arguments that reference another table by name.
TABLE_ARGUMENTS = ("to", "compare_model")


@dataclass(frozen=True, eq=False)
class Declaration:
    """Configuration for a check of the given `kind` on the table `model`.

    A failing check reports `severity` as its status. The failure count is the number of violations, unless
    `fail_calc` specifies a custom SQL aggregate over them, such as `sum(occurrences - 1)`. In that case, any
    result other than 0 or null fails and is reported as its absolute value, rounded up.
    """

    model: str
    kind: str
    arguments: Mapping[str, Any] = field(default_factory=dict)
    severity: str = "error"
    fail_calc: str | None = None
    name: str | None = None

    def __post_init__(self) -> None:
        if self.kind not in CHECK_KINDS:
            raise ValueError(f"unknown kind of check on {self.model}: {self.kind!r}")
        if self.severity not in SEVERITIES:
            raise ValueError(
                f"severity must be one of {', '.join(SEVERITIES)}; got {self.severity!r}"
            )

    @property
    def tables(self) -> list[str]:
        """The names of the tables that the check reads."""
        return [
            self.model,
            *(
                self.arguments[name]
                for name in TABLE_ARGUMENTS
                if name in self.arguments
            ),
        ]

    def bind(self, tables: Mapping[str, DataFrame]) -> Check:
        """Build the check, resolving table names to DataFrames and `{"sql": text}` to SQL expressions."""

        def resolve(argument: str, value: Any) -> Any:
            if argument in TABLE_ARGUMENTS:
                return tables[value]
            return F.expr(value["sql"]) if isinstance(value, Mapping) else value

        try:
            return CHECK_KINDS[self.kind](
                **{name: resolve(name, value) for name, value in self.arguments.items()}
            )
        except (TypeError, ValueError) as error:
            raise ValueError(
                f"{self.kind} on {self.model} is declared wrongly: {error}"
            ) from error

    def labels(self) -> dict[str, str]:
        """Return the fields that identify the check in the report. `column_name` defaults to `*`."""
        column_name = str(self.arguments.get("column_name", "*"))
        return {
            "check_name": self.name or f"{self.kind}({self.model}.{column_name})",
            "model": self.model,
            "column_name": column_name,
            "check_kind": self.kind,
            "severity": self.severity,
        }


def declare(
    model: str,
    kind: str | Callable[..., Check],
    column_name: str | None = None,
    *,
    severity: str = "error",
    fail_calc: str | None = None,
    name: str | None = None,
    **arguments: Any,
) -> Declaration:
    """Build a `Declaration` from keyword arguments; `kind` is a check function or its name."""
    if column_name is not None:
        arguments["column_name"] = column_name
    return Declaration(
        model,
        kind if isinstance(kind, str) else kind.__name__,
        arguments,
        severity,
        fail_calc,
        name,
    )


def load_declarations(path: str | Path) -> list[Declaration]:
    """Read a TOML or JSON file that maps each table name to a list of keyword argument dicts for `declare`."""
    text = Path(path).read_text(encoding="utf-8")
    models = json.loads(text) if Path(path).suffix == ".json" else tomllib.loads(text)
    return [
        declare(model, **entry)
        for model, entries in models.items()
        for entry in entries
    ]


def select_declarations(
    declarations: Sequence[Declaration],
    models: Collection[str] | None = None,
    kinds: Collection[str] | None = None,
) -> list[Declaration]:
    """Filter declarations by `models` and `kinds`. An omitted or empty filter matches everything."""
    return [
        decl
        for decl in declarations
        if (not models or decl.model in models) and (not kinds or decl.kind in kinds)
    ]


@dataclass(frozen=True, eq=False)
class BoundCheck:
    """A declared check bound to its DataFrame. `number` identifies it in the report."""

    number: int
    declaration: Declaration
    table: DataFrame
    check: Check

    @cached_property
    def tally(self) -> Column | None:
        return self.check.tally(self.table)


def validate(
    spark: SparkSession, read_table: TableReader, declarations: Sequence[Declaration]
) -> DataFrame:
    """Run the checks eagerly and return one row per check with its `failures` and `status`: pass, warn or error.

    All row-level, schema and table-level checks on a table share one scan, and checks with the same grouping
    share one aggregation. A check that cannot be evaluated (e.g. a missing table or column) does not block
    the others; it is reported with status error, null failures and the error message in `problem`.
    """

    def get_batch_key(bound_check: BoundCheck) -> Hashable:
        if bound_check.declaration.fail_calc:
            return bound_check.number
        return id(bound_check.table), (
            bound_check.check.pass_key() if bound_check.tally is None else "tallies"
        )

    def count_failures(checks: Sequence[BoundCheck]) -> DataFrame:
        return checkpointed(_failure_counts(checks))

    counts_df = run_in_passes(
        spark,
        read_table,
        declarations,
        get_batch_key,
        count_failures,
        "failures bigint",
    )
    status = (
        when(isnull("failures"), "error")
        .when(col("failures") == 0, "pass")
        .otherwise(col("severity"))
    )
    return counts_df.select(*counts_df.columns[:-1], status.alias("status"), "problem")


def run_in_passes(
    spark: SparkSession,
    read_table: TableReader,
    declarations: Sequence[Declaration],
    get_batch_key: Callable[[BoundCheck], Hashable],
    run_batch: Callable[[Sequence[BoundCheck]], DataFrame],
    result_schema: str,
) -> DataFrame:
    """Run checks in batches grouped by `get_batch_key`, then union the results and join each check's labels.

    `run_batch` computes `check_number` plus the `result_schema` columns. If it raises a Spark error, its checks are
    retried individually. A check that cannot run yields one row, with the error in the last column, `problem`.
    """
    if not declarations:
        raise ValueError("there are no checks to run")
    check_errors: dict[int, Exception] = {}

    def read_or_error(name: str) -> DataFrame | Exception:
        try:
            return read_table(name)
        except (PySparkException, LookupError) as error:
            return error

    def run_with_fallback(checks: Sequence[BoundCheck]) -> list[DataFrame]:
        try:
            return [run_batch(checks)]
        except PySparkException as error:
            if len(checks) > 1:
                return [df for check in checks for df in run_with_fallback([check])]
            check_errors[checks[0].number] = error
            return []

    table_names = sorted(
        {name for declaration in declarations for name in declaration.tables}
    )
    tables = dict(zip(table_names, run_concurrently(spark, read_or_error, table_names)))
    batches: dict[Hashable, list[BoundCheck]] = defaultdict(list)
    for number, declaration in enumerate(declarations, 1):
        if read_errors := [
            tables[name]
            for name in declaration.tables
            if isinstance(tables[name], Exception)
        ]:
            check_errors[number] = read_errors[0]
        else:
            bound_check = BoundCheck(
                number, declaration, tables[declaration.model], declaration.bind(tables)
            )
            batches[get_batch_key(bound_check)].append(bound_check)
    result_dfs = [
        df
        for batch_dfs in run_concurrently(spark, run_with_fallback, batches.values())
        for df in batch_dfs
    ]

    error_rows = [
        {"check_number": number, "problem": str(exc).splitlines()[0]}
        for number, exc in check_errors.items()
    ]
    for row in error_rows:
        logger.warning(
            "check %(check_number)d could not be evaluated: %(problem)s", row
        )
    result_dfs.insert(
        0,
        create_literal_df(
            spark, error_rows, f"check_number int, {result_schema}, problem string"
        ),
    )
    labels_df = create_literal_df(
        spark,
        [
            {"check_number": number, **declaration.labels()}
            for number, declaration in enumerate(declarations, 1)
        ],
        "check_number int, check_name string, model string, column_name string, check_kind string, severity string",
    )
    return broadcast(labels_df).join(
        union_all(result_dfs, fill_missing=True), "check_number"
    )


def _failure_counts(checks: Sequence[BoundCheck]) -> DataFrame:
    first = checks[0]
    if fail_calc := first.declaration.fail_calc:
        input_df = first.check.violations(first.table)
        count_exprs = [ceil(F.abs(zeroifnull(F.expr(fail_calc))))]
    elif first.tally is not None:
        schema_only = all(
            isinstance(bound_check.check, SchemaCheck) for bound_check in checks
        )
        input_df = first.table.limit(0) if schema_only else first.table
        count_exprs = [bound_check.tally for bound_check in checks]
    else:
        results = first.check.examine(
            first.table, [bound_check.check for bound_check in checks]
        )
        input_df = results.units
        count_exprs = [outcome.failures() for outcome in results.verdicts]
    totals_df = input_df.agg(
        array(*(expr.cast("bigint") for expr in count_exprs)).alias("failures")
    )
    check_numbers = lit([bound_check.number for bound_check in checks]).alias(
        "check_number"
    )
    return totals_df.select(inline(arrays_zip(check_numbers, "failures")))


def summarise(report_df: DataFrame, *group_by: str) -> DataFrame:
    """Count a report's checks by status, overall or per group. Errors take precedence over warnings in `status`.

    The sum of `failures` is null if any check could not be evaluated, since the total is then unknown.
    """
    passed, warned, errored = (
        count_if(col("status") == s).cast("int") for s in ("pass", "warn", "error")
    )
    return report_df.groupBy(*group_by).agg(
        count("*").cast("int").alias("checks"),
        passed.alias("passed"),
        warned.alias("warned"),
        errored.alias("errored"),
        when(every(isnotnull("failures")), F.sum("failures")).alias("failures"),
        when(errored > 0, "error")
        .when(warned > 0, "warn")
        .otherwise("pass")
        .alias("status"),
    )


def has_passed(report_df: DataFrame) -> bool:
    """Return True if no check has status error. Warnings do not fail a run."""
    return report_df.filter(col("status") == "error").isEmpty()
