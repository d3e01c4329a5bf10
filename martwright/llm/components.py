"""Distributed connected components using the alternating large-star/small-star algorithm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from martwright.llm.corpus import materialized


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges (`id`, `parent`), return each non-root `id` with its component's minimum id as `component_id`.

    Edges are undirected and may include duplicates and self-loops. Each step links nodes to their minimum neighbour
    using an aggregation, so adjacency lists are never collected. A path of n nodes takes about log n iterations.
    """
    endpoints = greatest("id", "parent").alias("id"), least("id", "parent").alias(
        "parent"
    )
    edges_df = materialized(
        edges_df.select(*endpoints).filter("id > parent").distinct()
    )
    while not _is_forest_of_stars(edges_df):
        edges_df = materialized(_large_star(materialized(_small_star(edges_df))))
    return edges_df.withColumnRenamed("parent", "component_id")


def _min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("id").agg(F.min("parent").alias("smallest"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link each node and its other parents to its minimum parent."""
    child_id = when(col("parent") == col("smallest"), col("id")).otherwise(
        col("parent")
    )
    return (
        edges_df.join(_min_parents(edges_df), "id")
        .select(child_id, "smallest")
        .toDF("id", "parent")
        .distinct()
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Link each node's children to its minimum parent."""
    grandparents_df = _min_parents(edges_df).withColumnRenamed("id", "parent")
    return (
        edges_df.join(grandparents_df, "parent", "left")
        .select("id", coalesce("smallest", "parent").alias("parent"))
        .distinct()
    )


def _is_forest_of_stars(edges_df: DataFrame) -> bool:
    """Check whether every node with a parent has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("parent", "id")).alias("is_child", "node")
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("degree")
    )
    return nodes_df.filter("is_child = 1 AND degree > 1").count() == 0
