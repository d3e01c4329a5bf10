"""Looking up a key for every word or byte of a corpus, without a shuffled row for each.

Documents are dealt into blocks. A block sends its different keys to the buckets that they hash to, and a bucket
sends its answers back, each as one parcel of packed records. However common a key is, it travels once per sender,
so both blocks and buckets stay small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, shiftright, xxhash64

from martwright.llm.arrays import is_run_start, sizes_to_offsets, concat_ranges
from martwright.llm.batches import MEGABYTE, ROW_BYTES, text_chunks

BLOCK_BYTES = 4 * MEGABYTE

# `layout` has a bit for each byte of a record, which is clear if the byte is always zero and was left out.
PAYLOAD_SCHEMA = "receiver long, sender long, layout long, records binary"


def assign_text_blocks(texts: DataFrame) -> tuple[DataFrame, int]:
    """The texts with their `block`, which depends on the id alone, and the number of blocks."""
    size = (
        texts.agg(F.sum(octet_length("text").cast("long") + ROW_BYTES)).first()[0] or 0
    )
    blocks = max(
        math.ceil(size / BLOCK_BYTES),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    return texts.withColumn("block", pmod(xxhash64("doc_id"), lit(blocks))), blocks


def block_chunks(block: pa.Table, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    """A block's documents by id, in chunks that do not depend on the order in which they arrived."""
    return text_chunks(
        block.sort_by("doc_id").combine_chunks().to_batches(), chunk_bytes
    )


def hashes_to_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each signed 64-bit hash. Sorted hashes have sorted buckets."""
    return ((hashes >> 32) + 2**31) * buckets >> 32


def bucket_column(hashes: str, buckets: int) -> Column:
    """`buckets_of` for a column."""
    return shiftright((shiftright(hashes, 32) + 2**31) * buckets, 32)


def packed(
    sender: int, receivers: np.ndarray, columns: Sequence[np.ndarray]
) -> pa.Table:
    """A parcel for each run of records with one receiver. A record is a row of up to seven columns of longs."""
    used = np.flatnonzero(
        np.array([np.bitwise_or.reduce(column) for column in columns], "<i8").view(
            np.uint8
        )
    )
    used = used if len(used) else np.array([0])
    data = np.stack(columns, axis=1, dtype="<i8").view(np.uint8).take(used, axis=1)
    firsts = np.flatnonzero(is_run_start(receivers))
    bounds = np.append(firsts, len(receivers)) * len(used)
    records = pa.Array.from_buffers(
        pa.large_binary(),
        len(firsts),
        [None, *map(pa.py_buffer, (bounds, data.ravel()))],
    )
    return pa.table(
        {
            "receiver": receivers[firsts],
            "sender": np.full(len(firsts), sender),
            "layout": np.full(len(firsts), (1 << used).sum()),
            "records": records.cast(pa.binary()),
        }
    )


def unpacked(parcels: pa.Table, columns: int) -> tuple[np.ndarray, np.ndarray]:
    """The columns of all the parcels' records, in the order given, and the number of records in each parcel."""
    layouts = parcels["layout"].to_numpy()
    sizes = pc.binary_length(parcels["records"]).to_numpy().astype(
        np.int64
    ) // np.bitwise_count(layouts)
    offsets = sizes_to_offsets(sizes)
    records = np.empty((offsets[-1], columns), np.int64)
    for layout in np.unique(layouts):
        is_used = layout >> np.arange(8 * columns) & 1
        chosen = layouts == layout
        data = np.frombuffer(
            b"".join(parcels["records"].filter(chosen).to_pylist()), np.uint8
        )
        spread = (
            data.reshape(-1, is_used.sum())
            .take(np.cumsum(is_used) - 1, axis=1)
            .view("<i8")
        )
        spread &= (is_used * 255).astype(np.uint8).view("<i8")
        records[concat_ranges(offsets[:-1][chosen], sizes[chosen])] = spread
    return records.T, sizes
