"""Utilities for processing a task's Arrow batches in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.arrays import is_run_start, sizes_to_offsets

MEGABYTE = 1 << 20
# Assumed per-row overhead, which bounds the number of rows in a chunk of very short texts.
ROW_BYTES = 128


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each chunk's `text` exceeds `chunk_bytes` by at most one row."""
    for batch in batches:
        byte_offsets = sizes_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        )[:-1]
        chunk_starts = np.flatnonzero(
            is_run_start(byte_offsets // chunk_bytes)
        ).tolist()
        for start, end in pairwise([*chunk_starts, batch.num_rows]):
            yield batch.slice(start, end - start)
    # Workers are reused across tasks, so release unused memory to keep it out of the next task's footprint.
    pa.default_memory_pool().release_unused()


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key_columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield each group of consecutive rows with equal integer `key_columns`, even if it spans batches.

    For many small groups this is far cheaper than `applyInArrow`, which opens a stream per group.
    """
    group_slices: list[pa.RecordBatch] = []
    current_key = None
    for batch in batches:
        key_values = np.stack([batch[name].to_numpy() for name in key_columns])
        group_starts = np.flatnonzero(
            np.any([is_run_start(column) for column in key_values], axis=0)
        ).tolist()
        for start, end in pairwise([*group_starts, batch.num_rows]):
            key = key_values[:, start].tolist()
            if group_slices and key != current_key:
                yield pa.concat_batches(group_slices)
                group_slices = []
            group_slices.append(batch.slice(start, end - start))
            current_key = key
    if group_slices:
        yield pa.concat_batches(group_slices)


def matrix_to_list_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list column with one list per row."""
    num_rows, num_columns = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_columns, matrix.ravel()
    )


def list_column_to_matrix(column: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)
