"""End-to-end pipelines: a full ELT run from CSV files to customer segments, and a refresh from new files."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from martwright.operators.frames import union_with_label
from martwright.plans.analysis import export_analysis
from martwright.plans.build import MODELS, build_models, make_published_model_reader
from martwright.plans.loading import load_raw_tables
from martwright.plans.validation import REPORT_TABLE, validate_warehouse
from martwright.session import run_concurrently
from martwright.settings import Settings
from martwright.sources.landing import Landing
from martwright.sources.scratch import checkpointed
from martwright.sources.warehouse import Warehouse
from martwright.streaming.file_loads import load_new_files

STAGES = ("load", "build", "validate", "export")


def run_elt(
    landing: Landing,
    warehouse: Warehouse,
    stages: Collection[str] = STAGES,
    settings: Settings = Settings(),
) -> dict[str, DataFrame]:
    """Run the selected stages in order, and return the validation report and exports they produce.

    Stages are idempotent: each reads only published upstream output and overwrites its own, so an interrupted
    run can be rerun in full or from any stage. Failed checks are reported but do not block the export.
    """
    unknown = set(stages).difference(STAGES)
    if unknown:
        raise ValueError(f"unknown stages: {', '.join(sorted(unknown))}")
    outputs = {}
    if "load" in stages:
        load_raw_tables(landing, warehouse)
    if "build" in stages:
        build_models(
            warehouse, first_day=settings.first_day, last_day=settings.last_day
        )
    if "validate" in stages:
        outputs[REPORT_TABLE] = validate_warehouse(
            warehouse, limits=settings.thresholds
        )
    if "export" in stages:
        outputs |= export_analysis(warehouse, settings.segment_rules)
    return outputs


def refresh_warehouse(
    landing: Landing, warehouse: Warehouse, settings: Settings = Settings()
) -> DataFrame:
    """Incrementally load new files into the raw layer and rebuild the marts.

    Return each model's row count before the load, after it (views update) and after the rebuild (tables update).
    """
    counts = {"rows_before": _count_model_rows(warehouse)}
    load_new_files(landing, warehouse).awaitTermination()
    counts["rows_after_load"] = _count_model_rows(warehouse)
    build_models(warehouse, ["marts"], settings.first_day, settings.last_day)
    counts["rows_after_rebuild"] = _count_model_rows(warehouse)
    return (
        union_with_label("moment", counts)
        .groupBy("model")
        .pivot("moment", list(counts))
        .sum("rows")
    )


def _count_model_rows(warehouse: Warehouse) -> DataFrame:
    read_model = make_published_model_reader(warehouse)
    counts = run_concurrently(
        warehouse.spark,
        lambda name: read_model(name).agg(count("*").alias("rows")),
        MODELS,
    )
    return checkpointed(union_with_label("model", dict(zip(MODELS, counts))))
