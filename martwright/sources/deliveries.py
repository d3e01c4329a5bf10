"""Parse raw CSV records into typed and rejected rows, infer schemas and detect header drift."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    format_string,
    get,
    isnotnull,
    lit,
    nullif,
    posexplode,
    size,
    sort_array,
    transform,
    upper,
    when,
)

from martwright.functions.csv_text import csv_fields
from martwright.sources.schemas import Source

# Patterns that a field must match to be treated as numeric.
INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
DECIMAL_PATTERN = r"\A-?[0-9]+\.[0-9]+\z"
NUMERIC_PATTERNS = {
    "bigint": INTEGER_PATTERN,
    "double": r"\A-?[0-9]{1,18}(\.[0-9]+)?\z",
}


def _with_fields(records: DataFrame) -> DataFrame:
    """Add the parsed `fields` column, using a generator so that downstream filters do not recompute it."""
    return records.withColumn("fields", explode(array(csv_fields("record"))))


def _get_field(name: Column) -> Column:
    """Look up a field by header name, returning null if it is empty or missing."""
    return nullif(
        get("fields", array_position("header", name).cast("int") - 1), lit("")
    )


def _declared_column_names(
    sources: Sequence[Source], to_case: Callable[[str], str]
) -> Column:
    """Return the declared column names for the row's `source`, with `to_case` applied to each."""
    names = [
        when(col("source") == src.name, lit([to_case(name) for name in src.columns]))
        for src in sources
    ]
    return coalesce(*names)


def parse_records(records: DataFrame, sources: Sequence[Source]) -> DataFrame:
    """Parse and validate the records of all sources in one pass, setting `reason` on malformed records.

    `value_0`, `value_1` and so on hold a record's fields in its source's declared column order, with null
    for empty or missing fields. The raw text is retained only for malformed records.
    """
    declared_names = _declared_column_names(sources, str.lower)
    fields = col("fields")
    max_columns = max(len(source.columns) for source in sources)
    value_columns = {
        f"value_{index}": _get_field(get(declared_names, index))
        for index in range(max_columns)
    }
    field_count_error = when(
        size(fields) != size("header"),
        format_string("%d fields under %d column names", size(fields), size("header")),
    )
    numeric_errors = [
        when(
            (col("source") == source.name)
            & ~col(value_column).rlike(NUMERIC_PATTERNS[data_type]),
            f"{name} is not a {data_type}",
        )
        for source in sources
        for value_column, (name, data_type) in zip(
            value_columns, source.columns.items()
        )
        if data_type in NUMERIC_PATTERNS
    ]
    is_malformed = isnotnull("reason")
    return (
        _with_fields(records)
        .withColumns(value_columns)
        .withColumn("reason", coalesce(field_count_error, *numeric_errors))
        .select(
            "source",
            "file_path",
            (isnotnull("record") & ~is_malformed).alias("accepted"),
            "reason",
            when(is_malformed, col("record")).alias("record"),
            *value_columns,
        )
    )


def select_accepted_rows(parsed: DataFrame, source: Source) -> DataFrame:
    """Return one source's valid records, cast to its raw table schema and followed by `file_path`."""
    typed_columns = [
        col(f"value_{index}").cast(data_type).alias(name)
        for index, (name, data_type) in enumerate(source.columns.items())
    ]
    return parsed.filter((col("source") == source.name) & col("accepted")).select(
        *typed_columns, "file_path"
    )


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the raw text of each malformed record with its source, file path and rejection reason."""
    return parsed.filter(col("reason").isNotNull()).select(
        "source", "file_path", "reason", "record"
    )


def count_records_per_file(parsed: DataFrame) -> DataFrame:
    """Count the accepted and rejected records in each file."""
    return parsed.groupBy("source", "file_path").agg(
        count_if("accepted").alias("rows_loaded"),
        count("reason").alias("rows_rejected"),
    )


def infer_schemas(records: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column across a source's files, and include the supporting counts.

    Records with the wrong field count are skipped because their values cannot be reliably mapped to columns.
    """
    value = when(size("fields") == size("header"), get("fields", "position"))
    file_stats = (
        _with_fields(records)
        .select("*", posexplode("header").alias("position", "column_name"))
        .groupBy("source", "column_name", "file_path")
        .agg(
            count_if(value != "").alias("filled_values"),
            count_if(value.rlike(INTEGER_PATTERN)).alias("whole_values"),
            count_if(value.rlike(DECIMAL_PATTERN)).alias("decimal_values"),
        )
    )
    non_empty_count = F.sum("filled_values")
    int_count = F.sum("whole_values")
    decimal_count = F.sum("decimal_values")
    return file_stats.groupBy("source", "column_name").agg(
        count("*").alias("files"),
        non_empty_count.alias("filled_values"),
        int_count.alias("whole_values"),
        decimal_count.alias("decimal_values"),
        when(non_empty_count == 0, "string")
        .when(non_empty_count == int_count, "bigint")
        .when(non_empty_count == int_count + decimal_count, "double")
        .otherwise("string")
        .alias("inferred_type"),
    )


def apply_inferred_schema(records: DataFrame, source: Source) -> DataFrame:
    """Cast a source's records to its inferred schema, dropping those whose field count differs from the header's."""
    valid = _with_fields(records.filter(col("source") == source.name)).filter(
        size("fields") == size("header")
    )
    typed_columns = [
        _get_field(lit(name)).cast(data_type).alias(name)
        for name, data_type in source.columns.items()
    ]
    return valid.select(typed_columns)


def detect_header_drift(headers: DataFrame, sources: Sequence[Source]) -> DataFrame:
    """Return the files whose header differs from the declared column names or order, ignoring case.

    `position_mismatches` counts (position, name) pairs found on only one side, so swapping two columns counts as four.
    """
    actual = col("found")
    expected = col("expected")
    match_count = size(
        F.filter(actual, lambda name, position: name == get(expected, position))
    )
    return (
        headers.withColumns(
            {
                "found": transform("header", upper),
                "expected": _declared_column_names(sources, str.upper),
            }
        )
        .filter(actual != expected)
        .select(
            "file_path",
            "source",
            size(actual).alias("column_count"),
            size(expected).alias("expected_count"),
            array_join(sort_array(array_except(expected, actual)), ",").alias(
                "missing_columns"
            ),
            array_join(sort_array(array_except(actual, expected)), ",").alias(
                "extra_columns"
            ),
            (size(actual) + size(expected) - 2 * match_count).alias(
                "position_mismatches"
            ),
        )
    )
