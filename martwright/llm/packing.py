"""Pack tokenised documents into as few training sequences as possible."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    flatten,
    sort_array,
    struct,
    when,
)

from martwright.llm.arrays import sizes_to_offsets, concat_ranges
from martwright.llm.batches import MEGABYTE, text_chunks
from martwright.llm.corpus import materialized, plain_texts
from martwright.llm.packing_plan import Layout, plan_packing
from martwright.llm.tokenization import TextEncoder
from martwright.operators.ordering import with_row_number

PIECE_COLUMNS = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
)
RUN_DTYPE = np.dtype(
    [
        (name, np.int64)
        for name in ("length", "per_sequence", "sequences", "first_sequence", "offset")
    ]
)


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, max_tokens: int = 4096, end_id: int = 1
) -> DataFrame:
    """Tokenise each document, append `end_id` and split into pieces of `max_tokens`; the last may be shorter.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, `ids` and `ids_crc32`,
    the checksum of the ids as little-endian 32-bit integers. A null or empty text yields one piece with only `end_id`.
    Rows with a null id are dropped, and document ids are deduplicated. Only the driver needs `tokenizer_file`.
    Other columns are ignored, and empty input gives an empty result.
    """
    tokenizer_definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_definition}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = TextEncoder(
                tokenizer_broadcast.value["definition"]
            )
        for chunk in text_chunks(batches, 16 * MEGABYTE):
            token_ids, offsets = tokenizer_broadcast.value["encoder"].encode(
                chunk["text"]
            )
            terminated_ids = np.insert(token_ids, offsets[1:], end_id)
            yield _pieces(
                chunk["doc_id"].to_numpy(),
                terminated_ids,
                np.diff(offsets) + 1,
                max_tokens,
            )

    return plain_texts(documents).mapInArrow(tokenize_partition, PIECE_COLUMNS)


def pack_pieces(pieces: DataFrame, max_tokens: int = 4096) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces (`doc_id`, `piece`, `length`), replacing columns of those names.

    Sequences are numbered from 0, hold at most `max_tokens`, and are filled without gaps. Only the length histogram
    is collected to the driver; each piece is assigned a slot in the plan by its length rank, with ties broken by
    `doc_id` and `piece`. Other columns are passed through, so drop `ids` first if only the assignments are needed.
    """
    pieces = materialized(
        pieces.select("doc_id", "piece", "length", struct("*").alias("row"))
    )
    histogram = np.zeros(max_tokens + 1, np.int64)
    is_valid = col("length").between(1, max_tokens)
    for length, count in (
        pieces.groupBy(when(is_valid, col("length"))).count().collect()
    ):
        if length is None:
            raise ValueError(f"every piece must have a length from 1 to {max_tokens}")
        histogram[length] = count
    runs = _runs_by_length(plan_packing(histogram))

    @arrow_udf("sequence_id long, offset long")
    def assign_slot(rank: pa.Array) -> pa.Array:
        first_ranks = sizes_to_offsets(runs["per_sequence"] * runs["sequences"]) + 1
        run_indices = np.searchsorted(first_ranks, rank.to_numpy(), side="right") - 1
        piece_runs = runs[run_indices]
        sequence, slot = np.divmod(
            rank.to_numpy() - first_ranks[run_indices], piece_runs["per_sequence"]
        )
        columns = (
            piece_runs["first_sequence"] + sequence,
            piece_runs["offset"] + slot * piece_runs["length"],
        )
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    ranked = with_row_number(pieces, "rank", ["length", "doc_id", "piece"]).withColumn(
        "place", assign_slot("rank")
    )
    assigned_row = col("row").withField("sequence_id", col("place.sequence_id"))
    return ranked.select(
        assigned_row.withField("offset", col("place.offset")).alias("row")
    ).select("row.*")


def packed_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Assemble one row per training sequence: `sequence_id`, `ids`, and the `doc_ids` and `lengths` of its pieces."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            flatten("pieces.ids").alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _runs_by_length(layouts: list[Layout]) -> np.ndarray:
    """Return every run of equal-length pieces in the plan, shortest first to match the piece ranking."""
    runs, first_sequence = [], 0
    for layout in layouts:
        offset = 0
        for length, count in layout.runs:
            runs.append((length, count, layout.repeats, first_sequence, offset))
            offset += length * count
        first_sequence += layout.repeats
    return np.array(sorted(runs), RUN_DTYPE)


def _pieces(
    doc_ids: np.ndarray, token_ids: np.ndarray, doc_lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_tokens)
    piece_indices = concat_ranges(0, piece_counts)
    lengths = np.minimum(
        np.repeat(doc_lengths, piece_counts) - piece_indices * max_tokens, max_tokens
    )
    offsets, token_ids = sizes_to_offsets(lengths), token_ids.astype("<i4")
    return pa.record_batch(
        {
            "doc_id": np.repeat(doc_ids, piece_counts),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": lengths,
            "ids_crc32": [
                zlib.crc32(piece) for piece in np.split(token_ids, offsets[1:-1])
            ],
            "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), token_ids),
        }
    )
