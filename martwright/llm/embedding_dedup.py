"""Embedding near-duplicate detection using Euclidean p-stable locality-sensitive hashing (LSH).

For unit vectors, high cosine similarity means small Euclidean distance. Each hash table quantises a few random
Gaussian projections into intervals. Vectors that match on every projection share a bucket, where their exact
cosine similarity is checked. A pair is counted only in the first table where it collides. Each task can
determine this locally, so deduplicating pairs needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    forall,
    lit,
    pmod,
    posexplode,
    size,
    xxhash64,
)

from martwright.llm.arrays import mix64
from martwright.llm.batches import matrix_to_list_column, list_column_to_matrix
from martwright.llm.corpus import materialized, deduplicate_by_key
from martwright.llm.links import (
    summarise_cliques,
    assign_components,
    summarise_links,
    candidate_pair_mask,
)
from martwright.operators.frames import union_all

BUCKET_WIDTH_IN_RADII = 4
RANDOM_PAIR_DISTANCE = math.sqrt(2)
RANDOM_COLLISION_BUDGET = 128
TABLES_PER_PASS = 12
HASH_BATCH_SIZE = 1024
# Projections are quantised to multiples of this step, so that buckets are bit-identical across machines.
QUANTISATION_STEP = 2.0**-20

CLIQUE_SAMPLE = 1024
CLIQUE_SAMPLE_MEMBERS = 16


def find_embedding_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    block_vectors: int = 1024,
) -> DataFrame:
    """Link rows (`vec_id`, `embedding`) whose double-precision cosine similarity is at least `threshold`.

    Returns `vec_id`, `n_links` (the number of directly linked vectors), `component_id` (the smallest id in the
    connected component) and `kept` (whether that is the row's own id). A pair exactly at the threshold is found
    with probability `recall`, and closer pairs with higher probability. Pairs below it are never linked.

    Vectors that are null, empty, all zero, or contain a null or non-finite value are never linked, nor are
    vectors of different dimensions. Rows with a null id are dropped, duplicate ids keep their greatest vector,
    and other columns are ignored. Each task compares two blocks of about `block_vectors` vectors at a time.
    """
    deduplicated_df = deduplicate_by_key(
        embeddings.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    deduplicated_df = deduplicated_df.withColumn("vec_id", col("vec_id").cast("long"))
    is_valid = _is_valid_vector(col("embedding"))
    valid_df = deduplicated_df.filter(is_valid)
    vectors_df = materialized(
        valid_df.groupBy("embedding").agg(
            F.min("vec_id").alias("id"), F.count("*").alias("copies")
        )
    )
    vector_count = vectors_df.count()
    lsh = PStableLSH.tuned(vector_count, threshold, recall)
    centres = _find_clique_centres(
        vectors_df.filter(pmod(xxhash64("id"), 1 + vector_count // CLIQUE_SAMPLE) == 0),
        threshold,
    )

    def add_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_by_dimension(batches):
            unit_vectors = _unit_vectors(batch["embedding"])
            yield batch.append_column(
                "clique", _assign_cliques(unit_vectors, centres, threshold)
            ).append_column("buckets", matrix_to_list_column(lsh.buckets(unit_vectors)))

    def compute_link_mask(
        tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        unit_vectors = _unit_vectors(tile["embedding"])
        is_linked = (
            unit_vectors[left] @ unit_vectors[right].T >= threshold
        ) & candidate_pair_mask(tile, left, right)
        if is_linked.any():
            for earlier_buckets in lsh.buckets(unit_vectors).T[
                : tile["table"][0].as_py()
            ]:
                is_linked &= earlier_buckets[left, None] != earlier_buckets[right]
        return is_linked

    placeholder_cols = {
        "clique": lit(None).cast("long"),
        "buckets": lit(None).cast("array<long>"),
    }
    hashed_df = materialized(
        vectors_df.mapInArrow(
            add_hashes, vectors_df.withColumns(placeholder_cols).schema
        )
    )
    entries_df = hashed_df.select(
        "*",
        size("embedding").alias("dimensions"),
        posexplode("buckets").alias("table", "bucket"),
    ).drop("buckets")
    # Process a few tables per pass to bound shuffle disk usage, however many tables the target recall requires.
    summaries = [
        summarise_links(
            entries_df.filter(
                col("table").between(first_table, first_table + TABLES_PER_PASS - 1)
            ),
            ["table", "dimensions", "bucket"],
            lit(1 / block_vectors),
            compute_link_mask,
        )
        for first_table in range(0, lsh.tables, TABLES_PER_PASS)
    ]
    with_representatives_df = valid_df.join(vectors_df, "embedding").unionByName(
        deduplicated_df.filter(~is_valid), allowMissingColumns=True
    )
    return assign_components(
        with_representatives_df,
        "vec_id",
        union_all([*summaries, summarise_cliques(hashed_df)]),
    )


@dataclass(frozen=True)
class PStableLSH:
    """LSH with `tables` hash functions, each quantising `projections` Gaussian projections into intervals of `width`."""

    tables: int
    projections: int
    width: float
    _lines: dict[int, tuple[np.ndarray, np.ndarray]] = field(
        default_factory=dict, compare=False, repr=False
    )

    @classmethod
    def tuned(cls, vector_count: int, threshold: float, recall: float) -> PStableLSH:
        """Choose enough projections to limit collisions of unrelated vectors, and enough tables to reach `recall`."""
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")
        radius = math.sqrt(2 - 2 * threshold)
        width = BUCKET_WIDTH_IN_RADII * radius
        reduction_factor = max(vector_count / RANDOM_COLLISION_BUDGET, 2)
        projections = math.ceil(
            math.log(reduction_factor)
            / -math.log(collision_probability(RANDOM_PAIR_DISTANCE, width))
        )
        recall_per_table = collision_probability(radius, width) ** projections
        return cls(
            math.ceil(math.log1p(-recall) / math.log1p(-recall_per_table)),
            projections,
            width,
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket in every hash table."""
        directions, offsets = self._random_lines(unit_vectors.shape[1])
        intervals = np.floor(
            (np.rint(unit_vectors / QUANTISATION_STEP) @ directions)
            * (QUANTISATION_STEP**2 / self.width)
            + offsets
        )
        codes = (
            intervals.astype(np.int64)
            .view(np.uint64)
            .reshape(len(unit_vectors), self.tables, self.projections)
        )
        return (
            codes @ mix64(np.arange(1, self.projections + 1, dtype=np.uint64))
        ).view(np.int64)

    def _random_lines(self, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
        if dimensions not in self._lines:
            rng = np.random.RandomState(dimensions)
            count = self.tables * self.projections
            self._lines[dimensions] = np.rint(
                rng.standard_normal((dimensions, count)) / QUANTISATION_STEP
            ), rng.rand(count)
        return self._lines[dimensions]


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points `distance` apart share an interval of a random Gaussian projection."""
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) + math.sqrt(2 / math.pi) / ratio * math.expm1(
        -(ratio**2) / 2
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return coalesce(is_finite & exists(vector, lambda value: value != 0), lit(False))


def _split_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, HASH_BATCH_SIZE):
            chunk = batch.slice(start, HASH_BATCH_SIZE)
            lengths = chunk["embedding"].value_lengths().to_numpy()
            yield from (
                chunk.filter(lengths == length) for length in np.unique(lengths)
            )


def _unit_vectors(column: pa.Array) -> np.ndarray:
    vectors = list_column_to_matrix(column).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _clique_cosine(threshold: float) -> float:
    """Return the minimum cosine similarity between a clique's centre and its members.

    Vectors within half the threshold angle of a centre are all pairwise linked. The epsilon covers rounding error.
    """
    return math.cos(math.acos(threshold) / 2) + 1e-9


def _find_clique_centres(sample_df: DataFrame, threshold: float) -> list[np.ndarray]:
    """Return the centres of dense clusters containing more than about 1% of a bounded sample, largest first.

    This is only an optimisation to skip comparisons: clusters the sample misses are still compared tile by tile.
    """
    centres = []
    for batch in _split_by_dimension(
        sample_df.select("embedding").toArrow().combine_chunks().to_batches()
    ):
        unit_vectors = _unit_vectors(batch["embedding"])
        is_neighbour = unit_vectors @ unit_vectors.T >= _clique_cosine(threshold)
        while (
            neighbour_counts := is_neighbour.sum(axis=1)
        ).max() >= CLIQUE_SAMPLE_MEMBERS:
            members = np.flatnonzero(is_neighbour[neighbour_counts.argmax()])
            vector_sum = unit_vectors[members].sum(axis=0)
            centres.append(vector_sum / np.linalg.norm(vector_sum))
            is_neighbour[:, members] = False
    return centres


def _assign_cliques(
    unit_vectors: np.ndarray, centres: list[np.ndarray], threshold: float
) -> pa.Array:
    """Return the index of the first sufficiently similar centre for each vector, or null if there is none."""
    clique_ids = np.full(len(unit_vectors), -1)
    for clique_id, centre in enumerate(centres):
        if len(centre) == unit_vectors.shape[1]:
            clique_ids[
                (clique_ids < 0) & (unit_vectors @ centre >= _clique_cosine(threshold))
            ] = clique_id
    return pa.array(clique_ids, mask=clique_ids < 0)
