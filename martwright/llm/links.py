"""Similarity join helpers: split large buckets into tiles and group linked rows into connected components.

Pairs are only materialised within a tile. Each tile outputs one row per linked member, with its link count
and an edge to the smallest id in its tile-local component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from martwright.llm.batches import iter_sorted_groups
from martwright.llm.components import connected_components
from martwright.llm.corpus import materialized
from martwright.operators.joins import salted_join

# Takes a tile and the row indices of its two sides; returns a left x right boolean mask of linked pairs.
LinkPredicate = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]

SUMMARIES_PER_BATCH = 1000


def summarise_links(
    members: DataFrame,
    bucket: Sequence[str],
    share_of_block: Column,
    link_predicate: LinkPredicate,
) -> DataFrame:
    """Compare the members of each bucket, and return rows of `id`, `links` and `parent`.

    `members` has these integer columns: the `bucket` keys, `id`, `copies` (the number of rows it represents)
    and `clique`. Members of the same clique are known to be linked and are not compared; null means no clique.

    A bucket whose `share_of_block` sums to more than 1 is split into blocks, and each pair of blocks forms
    a tile that can be processed independently. The bucket's largest clique gets dedicated blocks, which are
    never paired with each other, so the work is linear in the size of the clique.
    """
    tile_keys = [*bucket, "left_block", "right_block"]

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = []
        for tile in iter_sorted_groups(batches, tile_keys):
            if (
                tile.num_rows > 1
                and (summary := _summarise_tile(tile, link_predicate)) is not None
            ):
                summaries.append(summary)
            if len(summaries) == SUMMARIES_PER_BATCH:
                yield pa.concat_batches(summaries)
                summaries = []
        if summaries:
            yield pa.concat_batches(summaries)

    tiled = (
        _with_tiles(members, bucket, share_of_block)
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys, "id")
    )
    return materialized(
        tiled.mapInArrow(summarise_partition, "id long, links long, parent long")
    )


def candidate_pair_mask(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a left x right mask of pairs to compare, excluding self-pairs and pairs in the same clique."""
    is_candidate = left[:, None] != right
    if tile["clique"].null_count < tile.num_rows:
        cliques = tile["clique"].dictionary_encode().indices.fill_null(-1).to_numpy()
        is_candidate &= (cliques[left, None] != cliques[right]) | (cliques[right] < 0)
    return is_candidate


def summarise_cliques(members: DataFrame) -> DataFrame:
    """Summarise links within the cliques of `members` (`id`, `copies`, `clique`), in the `summarise_links` schema."""
    members = members.select("id", "copies", "clique").filter(col("clique").isNotNull())
    totals = materialized(
        members.groupBy("clique").agg(
            F.sum("copies").alias("size"), F.min("id").alias("parent")
        )
    )
    link_count = col("size") - col("copies")
    return salted_join(members, totals, "clique", "left").select(
        "id", link_count.alias("links"), "parent"
    )


def assign_components(df: DataFrame, key: str, summaries: DataFrame) -> DataFrame:
    """Return `key`, `n_links`, `component_id` and `kept` for each row, given its representative's `id` and `copies`.

    A representative has the smallest id among its copies, which are all linked. A row without one is a singleton.
    """
    components = connected_components(summaries.select("id", "parent"))
    linked_members = materialized(
        summaries.select("id", "links")
        .unionByName(components, allowMissingColumns=True)
        .groupBy("id")
        .agg(F.sum("links").alias("links"), F.min("component_id").alias("component_id"))
    )
    component_id = coalesce("component_id", "id")
    return (
        df.withColumn("id", coalesce("id", key))
        .join(linked_members, "id", "left")
        .select(
            key,
            (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias(
                "n_links"
            ),
            component_id.alias("component_id"),
            (component_id == col(key)).alias("kept"),
        )
    )


def _with_tiles(
    members: DataFrame, bucket: Sequence[str], share_of_block: Column
) -> DataFrame:
    """Assign each member a `block` and replicate it to every tile that includes that block."""
    clique_shares = members.groupBy(*bucket, "clique").agg(
        F.sum(share_of_block).alias("share")
    )
    largest_clique = F.max(when(col("clique").isNotNull(), struct("share", "clique")))
    largest_clique_share = coalesce(largest_clique["share"], lit(0))
    large_buckets = materialized(
        clique_shares.groupBy(*bucket)
        .agg(
            largest_clique["clique"].alias("largest_clique"),
            ceil(F.sum("share") - largest_clique_share).alias("open_blocks"),
            ceil(largest_clique_share).alias("clique_blocks"),
            F.sum("share").alias("share"),
        )
        .filter("share > 1")
    )
    regular_blocks = coalesce("open_blocks", lit(1))
    clique_blocks = coalesce("clique_blocks", lit(0))
    in_clique = col("clique") == col("largest_clique")
    id_hash = xxhash64("id")
    block = when(in_clique, regular_blocks + pmod(id_hash, clique_blocks)).otherwise(
        pmod(id_hash, regular_blocks)
    )
    num_tiles = when(in_clique, regular_blocks).otherwise(
        regular_blocks + clique_blocks
    )
    return (
        members.join(large_buckets, list(bucket), "left")
        .filter(regular_blocks > 0)
        .select(
            *members.columns,
            block.alias("block"),
            explode(sequence(lit(0), num_tiles - 1)).alias("partner"),
        )
        .withColumns(
            {
                "left_block": least("block", "partner"),
                "right_block": greatest("block", "partner"),
            }
        )
        .drop("partner")
    )


def _summarise_tile(
    tile: pa.RecordBatch, link_predicate: LinkPredicate
) -> pa.RecordBatch | None:
    blocks = tile["block"].to_numpy()
    left_block = tile["left_block"][0].as_py()
    right_block = tile["right_block"][0].as_py()
    left = np.flatnonzero(blocks == left_block)
    right = np.flatnonzero(blocks == right_block)
    if not len(left) or not len(right):
        return None
    left_matches, right_matches = np.nonzero(link_predicate(tile, left, right))
    src = left[left_matches]
    dst = right[right_matches]
    if left_block == right_block:
        src, dst = src[src < dst], dst[src < dst]
    if not len(src):
        return None

    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(src, copies[dst], len(ids)) + np.bincount(
        dst, copies[src], len(ids)
    )
    parents = ids[_local_component_labels(len(ids), src, dst)]
    return pa.record_batch(
        {"id": ids, "links": link_counts.astype(np.int64), "parent": parents}
    ).filter(link_counts > 0)


def _local_component_labels(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its connected component."""
    roots = np.arange(size)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots
