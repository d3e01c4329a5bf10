"""Build the warehouse: seven staging views over the raw layer, and five mart tables."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from martwright.operators.frames import union_all
from martwright.plans.descriptions import (
    COLUMN_DESCRIPTIONS,
    MODEL_DESCRIPTIONS,
    with_descriptions,
)
from martwright.plans.marts import FIRST_DAY, LAST_DAY, MART_MODELS, build_mart
from martwright.plans.staging import STAGING_MODELS
from martwright.session import run_concurrently
from martwright.sources.tables import TableFolder, TableReader
from martwright.sources.versions import PartitionLayout
from martwright.sources.warehouse import Warehouse

LAYERS = {"staging": tuple(STAGING_MODELS), "marts": MART_MODELS}
MODELS = (*STAGING_MODELS, *MART_MODELS)

# Partition by month (e.g. 201711) so that queries filtering on month benefit from partition pruning.
LAYOUTS = {
    "fact_orders": PartitionLayout(partition="left(date_key, 6)", order="date_key")
}


def select_models(selection: Collection[str] | None) -> list[str]:
    """Resolve model and layer names to a list of models. An empty selection returns all models."""
    selected = {
        model for name in selection or MODELS for model in LAYERS.get(name, (name,))
    }
    unknown = selected.difference(MODELS)
    if unknown:
        raise ValueError(f"unknown models or layers: {', '.join(sorted(unknown))}")
    return [model for model in MODELS if model in selected]


def build_models(
    warehouse: Warehouse,
    selection: Collection[str] | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> list[str]:
    """Publish the selected staging views, fully rebuild the selected marts, and return their names."""

    def build_staging_df(name: str) -> DataFrame:
        model = STAGING_MODELS[name]
        return model(warehouse.read(model.source.table, model.source.schema))

    def build_model(name: str) -> None:
        if name in STAGING_MODELS:
            _publish_staging_view(warehouse, name)
        else:
            mart_df = with_descriptions(
                build_mart(warehouse.spark, name, build_staging_df, first_day, last_day)
            )
            warehouse.replace(
                name, mart_df, LAYOUTS.get(name), MODEL_DESCRIPTIONS[name]
            )

    # Marts apply the staging definitions directly, so all models can build concurrently. Start with the largest.
    models = select_models(selection)
    run_concurrently(warehouse.spark, build_model, reversed(models))
    return models


def _publish_staging_view(warehouse: Warehouse, name: str) -> None:
    model = STAGING_MODELS[name]
    comments = {
        column: COLUMN_DESCRIPTIONS.get(column) for column in model.column_names
    }
    warehouse.publish_view(
        name,
        model.sql(warehouse.expose(model.source.table)),
        MODEL_DESCRIPTIONS[name],
        comments,
    )


def make_published_model_reader(warehouse: Warehouse) -> TableReader:
    """Return a warehouse reader that recreates staging views lost when a previous session ended."""

    def read(name: str) -> DataFrame:
        if name in STAGING_MODELS and warehouse.materialization(name) is None:
            _publish_staging_view(warehouse, name)
        return warehouse.read(name)

    return read


def make_derived_model_reader(spark: SparkSession, raw_dir: str) -> TableReader:
    """Return a reader that derives any model from the raw tables on demand, for ad hoc analysis."""
    tables = TableFolder(spark, raw_dir)

    @cache
    def read(name: str) -> DataFrame:
        if name in STAGING_MODELS:
            model = STAGING_MODELS[name]
            return model(read(model.source.table))
        return (
            build_mart(spark, name, read) if name in MART_MODELS else tables.read(name)
        )

    return read


def describe_models(warehouse: Warehouse, models: Sequence[str] = MODELS) -> DataFrame:
    """Return each published model's materialization, row and column counts, and first column's distinct count."""

    def describe_model(name: str) -> DataFrame:
        df = warehouse.read(name)
        return df.agg(
            lit(name).alias("model"),
            lit(warehouse.materialization(name)).alias("materialization"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
            count_distinct(df.columns[0]).alias("distinct_keys"),
        )

    return union_all(run_concurrently(warehouse.spark, describe_model, models))
