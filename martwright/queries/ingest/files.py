"""Load and inspect the CSV files in the `landing_files` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from martwright.operators.frames import union_with_label
from martwright.plans import elt, loading
from martwright.plans.build import build_models
from martwright.plans.retention import RFM_MEASURES
from martwright.plans.staging import STAGING_MODELS
from martwright.session import run_concurrently
from martwright.sources import deliveries
from martwright.sources.landing import FileTable
from martwright.sources.schemas import ORDER_REVIEWS, SOURCES, Source
from martwright.sources.warehouse import Warehouse
from martwright.streaming.file_loads import load_new_files


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all eight sources into raw tables and return a per-table load report."""
    warehouse = Warehouse.scratch(spark)
    loading.load_raw_tables(FileTable(spark, data_dir), warehouse)
    return loading.build_load_report(warehouse)


def load_declared_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the eight sources and the draft orders using schema inference, and profile each inferred column."""
    warehouse = Warehouse.scratch(spark)
    sources = [
        Source(name) for name in ("draft_orders", *(source.name for source in SOURCES))
    ]
    loaded_tables = loading.load_inferred_tables(
        FileTable(spark, data_dir, sources), warehouse
    )
    return loading.build_column_report(warehouse, loaded_tables)


def load_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the files into the raw tables and count the loaded rows and distinct keys per file."""
    warehouse = Warehouse.scratch(spark)
    load_new_files(FileTable(spark, data_dir), warehouse).awaitTermination()
    keys_by_source = {
        source.name: warehouse.read(source.table, source.loaded_schema).select(
            "file_path", col(source.key).alias("key")
        )
        for source in SOURCES
    }
    return (
        union_with_label("source", keys_by_source)
        .groupBy("file_path", "source")
        .agg(
            count("*").alias("rows_loaded"),
            count_distinct("key").alias("distinct_keys"),
        )
    )


def read_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the well-formed records in the review files into typed rows, preserving free-text fields."""
    landing = FileTable(spark, data_dir, [ORDER_REVIEWS])
    parsed = deliveries.parse_records(
        landing.records(landing.contents()), landing.sources
    )
    return deliveries.select_accepted_rows(parsed, ORDER_REVIEWS).select(
        "file_path", *ORDER_REVIEWS.columns
    )


def rejected_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records a load would reject, with their raw text and rejection reason, for reporting upstream."""
    landing = FileTable(spark, data_dir)
    return deliveries.rejected_records(
        deliveries.parse_records(landing.records(landing.contents()), landing.sources)
    )


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each source's schema from all of its files."""
    landing = FileTable(spark, data_dir)
    return deliveries.infer_schemas(landing.records(landing.contents()))


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files with missing, extra or reordered columns."""
    landing = FileTable(spark, data_dir)
    return deliveries.detect_header_drift(landing.headers(), landing.sources)


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from copies of the raw tables, ingest the files, and report each model's growth."""
    warehouse = Warehouse.scratch(spark, data_dir)
    sources = [model.source for model in STAGING_MODELS.values()]
    run_concurrently(
        spark,
        lambda source: warehouse.create(source.table, source.loaded_schema),
        sources,
    )
    build_models(warehouse)
    return elt.refresh_warehouse(FileTable(spark, data_dir, sources), warehouse)


def elt_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, build, validate and export using only the landing files, and return the exported customer segments."""
    outputs = elt.run_elt(FileTable(spark, data_dir), Warehouse.scratch(spark))
    return outputs["rfm_segments"].select(
        "customer_unique_id", *RFM_MEASURES, "segment"
    )
