"""Data dictionary: every published column with its type, lineage, checks, non-null count and description."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, element_at, lit

from martwright.operators.frames import create_literal_df, union_all
from martwright.plans.build import MODELS, make_published_model_reader
from martwright.plans.marts import MART_INPUTS
from martwright.plans.staging import STAGING_MODELS
from martwright.plans.validation import KIND_LABELS, warehouse_checks
from martwright.session import run_concurrently
from martwright.sources.warehouse import Warehouse

MODEL_INPUTS = {
    name: (model.source.table,) for name, model in STAGING_MODELS.items()
} | MART_INPUTS
ENTRY_SCHEMA = (
    "model string, column_name string, position int, data_type string, inputs string, check_kinds string, "
    "model_description string, column_description string"
)


def data_dictionary(warehouse: Warehouse) -> DataFrame:
    """Return one row per column of each model as currently published. Each model is scanned once."""
    check_kinds = defaultdict(set)
    for check in warehouse_checks():
        check_kinds[check.model, check.arguments.get("column_name")].add(
            KIND_LABELS.get(check.kind, check.kind)
        )
    models = dict(
        zip(
            MODELS,
            run_concurrently(
                warehouse.spark, make_published_model_reader(warehouse), MODELS
            ),
        )
    )
    descriptions = dict(
        zip(MODELS, run_concurrently(warehouse.spark, warehouse.description, MODELS))
    )

    entries = [
        {
            "model": model,
            "column_name": field.name,
            "position": position,
            "data_type": field.dataType.simpleString(),
            "inputs": ",".join(sorted(MODEL_INPUTS[model])),
            "check_kinds": ",".join(sorted(check_kinds[model, field.name])),
            "model_description": descriptions[model],
            "column_description": field.metadata.get("comment"),
        }
        for model, df in models.items()
        for position, field in enumerate(df.schema, 1)
    ]
    metadata_df = create_literal_df(warehouse.spark, entries, ENTRY_SCHEMA)
    counts_df = union_all(
        df.agg(
            lit(model).alias("model"),
            count("*").alias("row_count"),
            array(*map(count, df.columns)).alias("filled"),
        )
        for model, df in models.items()
    )
    non_null_count = element_at("filled", col("position")).alias("filled_rows")
    return metadata_df.join(counts_df, "model").select(
        *metadata_df.columns[:-2],
        "row_count",
        non_null_count,
        "model_description",
        "column_description",
    )
