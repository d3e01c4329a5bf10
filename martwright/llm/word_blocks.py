"""Blocks of documents, tokenized once and reused across passes.

Each block is one row holding its distinct word hashes, plus a dictionary code and byte offset per word. This is
smaller than the source text and can be read without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from martwright.llm.arrays import is_run_start, sizes_to_offsets
from martwright.llm.batches import MEGABYTE, to_utf8_bytes
from martwright.llm.blocks import block_chunks
from martwright.llm.corpus import SHUFFLE_CLEANUP_CONF
from martwright.llm.words import HashedWords
from martwright.session import overridden
from martwright.sources.scratch import short_lived_staging

# `steps` holds delta-encoded byte offsets, relative to the start of the previous word (or of the text, for the first).
BLOCK_SCHEMA = "block long, doc_ids binary, word_counts binary, vocabulary binary, codes binary, steps binary"
WORDS_PER_CHUNK = 2**15
# Limit rows per file: Parquet reads and writes rows in batches, and each row here is an entire block.
SMALL_FILE_SETTINGS = {"spark.sql.files.maxRecordsPerFile": "8"}


@contextmanager
def word_blocks(texts: DataFrame) -> Iterator[DataFrame]:
    """Stage one encoded row per `block` of ASCII-lowercased texts. The data is kept until the context exits."""
    with short_lived_staging(texts.sparkSession) as stage:
        with overridden(texts.sparkSession, SHUFFLE_CLEANUP_CONF | SMALL_FILE_SETTINGS):
            blocks = stage(
                texts.groupBy("block").applyInArrow(coded_block, BLOCK_SCHEMA)
            )
        yield blocks


def coded_block(key: tuple, texts: pa.Table) -> pa.Table:
    """Tokenize a block's texts and encode them as a single row."""
    tokenized_chunks = []
    for chunk in block_chunks(texts, MEGABYTE // 8):
        words = HashedWords.of(to_utf8_bytes(pc.ascii_lower(chunk["text"])))
        word_counts = np.diff(words.bounds)
        deltas = np.diff(words.byte_offsets, prepend=0)
        first_word_indices = words.bounds[:-1][word_counts > 0]
        deltas[first_word_indices] = words.byte_offsets[first_word_indices]
        tokenized_chunks.append(
            (chunk["doc_id"].to_numpy(), word_counts, words.hashes, deltas)
        )
    doc_ids, word_counts, hashes, deltas = map(np.concatenate, zip(*tokenized_chunks))
    encoded = pa.array(hashes).dictionary_encode()
    columns = {
        "doc_ids": doc_ids,
        "word_counts": word_counts,
        "vocabulary": encoded.dictionary.to_numpy(),
        "codes": encoded.indices.to_numpy(),
        "steps": deltas,
    }
    return pa.table(
        {"block": [key[0].as_py()]}
        | {name: [_compress_integers(values)] for name, values in columns.items()}
    )


def decode_block_doc_ids(block: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return a block's document ids in order."""
    return _numbers(_decompress_byte_planes(block["doc_ids"]))


def decode_block_words(block: pa.Table | pa.RecordBatch) -> Iterator[HashedWords]:
    """Yield a block's hashed words in chunks of whole documents, ordered by document id."""
    bounds = sizes_to_offsets(_numbers(_decompress_byte_planes(block["word_counts"])))
    vocabulary = _numbers(_decompress_byte_planes(block["vocabulary"])).view(np.uint64)
    codes = _decompress_byte_planes(block["codes"])
    deltas = _decompress_byte_planes(block["steps"])
    for start, end in pairwise(
        [*np.flatnonzero(is_run_start(bounds[:-1] // WORDS_PER_CHUNK)), len(bounds) - 1]
    ):
        word_slice = slice(bounds[start], bounds[end])
        chunk_bounds = bounds[start : end + 1] - bounds[start]
        prefix_sums = sizes_to_offsets(_numbers(deltas[:, word_slice]))
        byte_offsets = prefix_sums[1:] - np.repeat(
            prefix_sums[chunk_bounds[:-1]], np.diff(chunk_bounds)
        )
        yield HashedWords(
            vocabulary.take(_numbers(codes[:, word_slice])), byte_offsets, chunk_bounds
        )


def _compress_integers(values: np.ndarray) -> bytes:
    """Encode integers as a byte-width header followed by zstd-compressed byte planes, least significant first."""
    unsigned = values.view(f"u{values.itemsize}")
    width = (int(unsigned.max(initial=1)).bit_length() + 7) // 8
    planes = b"".join((unsigned >> 8 * byte).astype(np.uint8) for byte in range(width))
    return bytes([width]) + zstandard.compress(planes, level=1)


def _decompress_byte_planes(column: pa.Array) -> np.ndarray:
    data = column[0].as_py()
    return np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(data[0], -1)


def _numbers(planes: np.ndarray) -> np.ndarray:
    values = planes[-1].astype(np.int64)
    for plane in planes[-2::-1]:
        values <<= 8
        values |= plane
    return values
