"""Run the warehouse's declared checks, by layer or all together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martwright import checks
from martwright.plans import marts, validation
from martwright.plans.build import build_models, make_derived_model_reader
from martwright.plans.dictionary import data_dictionary
from martwright.sources.scratch import staged
from martwright.sources.tables import TableFolder, TableReader
from martwright.sources.warehouse import Warehouse


def _run_check_report(
    spark: SparkSession, read: TableReader, declarations: Sequence[checks.Declaration]
) -> DataFrame:
    report = checks.validate(spark, read, declarations).replace(
        validation.KIND_LABELS, subset=["check_kind"]
    )
    return report.select("model", "column_name", "check_kind", "failures", "status")


def staging_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count and status of each staging layer check."""
    return _run_check_report(
        spark, make_derived_model_reader(spark, data_dir), validation.staging_checks()
    )


def dimension_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count and status of each dimension table check."""
    return _run_check_report(
        spark, make_derived_model_reader(spark, data_dir), validation.dimension_checks()
    )


def fact_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count and status of each fact table check, materialising the join once for all checks."""
    read_model = make_derived_model_reader(spark, data_dir)
    fact_orders = staged(read_model("fact_orders"))
    return _run_check_report(
        spark,
        lambda name: fact_orders if name == "fact_orders" else read_model(name),
        validation.fact_checks(),
    )


def fact_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the items and revenue that the fact table counts once, duplicates or drops, by reason."""
    read = TableFolder(spark, data_dir).read
    return marts.fact_coverage(read("raw_order_items"), read("raw_orders"))


def warehouse_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and return the stored report of its 62 checks."""
    warehouse = Warehouse.scratch(spark, data_dir)
    build_models(warehouse)
    return validation.validate_warehouse(warehouse)


def validate_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the warehouse, then count passes, warnings and errors per model."""
    return checks.summarise(warehouse_check_report(spark, data_dir), "model")


def store_check_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, store all check failures, and return the key and observed value of each."""
    warehouse = Warehouse.scratch(spark, data_dir)
    build_models(warehouse)
    failures = validation.store_failures(
        warehouse, validation.warehouse_checks()
    ).filter("problem IS NULL")
    return failures.replace(validation.KIND_LABELS, subset=["check_kind"]).select(
        "model",
        "column_name",
        "check_kind",
        "severity",
        "row_key",
        "text_value",
        "number_value",
    )


def document_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and return its data dictionary."""
    warehouse = Warehouse.scratch(spark, data_dir)
    build_models(warehouse)
    return data_dictionary(warehouse)
