"""Full load of landing zone CSV files into the raw tables, without transformation or deduplication."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    length,
    lit,
    zeroifnull,
)

from martwright.functions.columns import quote_identifier
from martwright.operators.frames import create_literal_df, stack_variants, union_all
from martwright.session import run_concurrently
from martwright.sources import deliveries
from martwright.sources.landing import Landing
from martwright.sources.schemas import SOURCES, Source
from martwright.sources.scratch import staged
from martwright.sources.warehouse import Warehouse

REJECTS_TABLE = "rejected_records"
LEDGER_TABLE = "loaded_files"


def load_raw_tables(landing: Landing, warehouse: Warehouse) -> None:
    """Overwrite the raw table of each landing zone source with the records from all of its files.

    Each row includes its `file_path`. Malformed records are written to `rejected_records`, and `loaded_files`
    lists every file that was read.
    """
    parsed = staged(
        deliveries.parse_records(landing.records(landing.contents()), landing.sources),
        "source",
    )
    tables = {
        source.table: deliveries.select_accepted_rows(parsed, source)
        for source in landing.sources
    }
    tables[REJECTS_TABLE] = _union_with_other_sources(
        warehouse, REJECTS_TABLE, deliveries.rejected_records(parsed), landing.sources
    )
    run_concurrently(
        warehouse.spark, lambda name: warehouse.replace(name, tables[name]), tables
    )
    # Incremental loads rely on the ledger, so update it only after the table writes succeed.
    ledger = _union_with_other_sources(
        warehouse,
        LEDGER_TABLE,
        deliveries.count_records_per_file(parsed),
        landing.sources,
    )
    warehouse.replace(LEDGER_TABLE, ledger)


def load_inferred_tables(landing: Landing, warehouse: Warehouse) -> list[Source]:
    """Overwrite each source's table using a schema inferred from all of its files instead of the declared schema.

    Only records with the wrong field count are rejected. Returns the sources that have files, with inferred columns.
    """
    records = staged(landing.records(landing.contents()), "source")
    columns = sorted(
        deliveries.infer_schemas(records)
        .select("source", "column_name", "inferred_type")
        .collect()
    )
    inferred_sources = (
        replace(
            source,
            columns={
                name: dtype
                for source_name, name, dtype in columns
                if source_name == source.name
            },
        )
        for source in landing.sources
    )
    sources = [source for source in inferred_sources if source.columns]
    tables = {
        source.table: deliveries.apply_inferred_schema(records, source)
        for source in sources
    }
    untyped_sources = [Source(source.name) for source in landing.sources]
    rejects = deliveries.rejected_records(
        deliveries.parse_records(records, untyped_sources)
    )
    tables[REJECTS_TABLE] = _union_with_other_sources(
        warehouse, REJECTS_TABLE, rejects, landing.sources
    )
    run_concurrently(
        warehouse.spark, lambda name: warehouse.replace(name, tables[name]), tables
    )
    return sources


def _union_with_other_sources(
    warehouse: Warehouse, table: str, df: DataFrame, sources: Sequence[Source]
) -> DataFrame:
    """Union the new rows in `df` with a shared table's existing rows for the sources not being reloaded."""
    if not warehouse.exists(table):
        return df
    is_reloaded = col("source").isin([source.name for source in sources])
    return df.unionByName(warehouse.read(table).filter(~is_reloaded))


def build_load_report(
    warehouse: Warehouse, sources: Sequence[Source] = SOURCES
) -> DataFrame:
    """Report each source's file and rejected row counts, and its table's current row, null and character counts."""

    def profile_table(source: Source) -> DataFrame:
        string_cols = [
            name for name, dtype in source.columns.items() if dtype == "string"
        ]
        return warehouse.read(source.table, source.schema).agg(
            lit(source.name).alias("source"),
            count("*").alias("rows_loaded"),
            sum(count_if(isnull(name)) for name in source.columns).alias("null_values"),
            sum(
                (zeroifnull(F.sum(length(name))) for name in string_cols), lit(0)
            ).alias("text_chars"),
        )

    file_stats = (
        warehouse.read(LEDGER_TABLE)
        .groupBy("source")
        .agg(count("*").alias("files"), F.sum("rows_rejected").alias("rows_rejected"))
    )
    return (
        union_all(map(profile_table, sources))
        .join(file_stats, "source", "left")
        .fillna(0)
        .select(
            "source",
            "files",
            "rows_loaded",
            "rows_rejected",
            "null_values",
            "text_chars",
        )
    )


def build_column_report(warehouse: Warehouse, sources: Sequence[Source]) -> DataFrame:
    """Profile each source column: data type, row, null and distinct counts, and numeric sum or character count."""

    def build_profile_fields(name: str, dtype: str) -> dict[str, Column]:
        value = col(quote_identifier(name))
        is_string = dtype == "string"
        return {
            "data_type": lit(dtype),
            # Add zero to normalise -0.0 to 0.0 before casting to string.
            "value": value if is_string else (value + 0).cast("string"),
            "number": (lit(None) if is_string else value).cast("double"),
            "chars": length(value) if is_string else lit(0),
        }

    def unpivot_table(source: Source) -> DataFrame:
        df = warehouse.read(source.table)
        fields_by_column = {
            name: build_profile_fields(name, dtype) for name, dtype in df.dtypes
        }
        return df.select(
            lit(source.name).alias("source"),
            stack_variants("column_name", fields_by_column),
        )

    unpivoted_schema = "source string, column_name string, data_type string, value string, number double, chars int"
    return (
        union_all(
            [
                create_literal_df(warehouse.spark, [], unpivoted_schema),
                *map(unpivot_table, sources),
            ]
        )
        .groupBy("source", "column_name", "data_type")
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("value")).alias("null_count"),
            count_distinct("value").alias("distinct_values"),
            F.sum("number").alias("number_total"),
            zeroifnull(F.sum("chars")).alias("text_chars"),
        )
    )
