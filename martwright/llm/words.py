"""Vectorized tokenization and hashing for batches of texts. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct,
    sliding_uint64_view,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)
from martwright.llm.batches import to_utf8_bytes

# Number of bits in an 8-byte segment that fall past the end of a word, indexed by the word's remaining bytes.
PADDING_BITS = np.arange(64, -1, -8).astype(np.uint64)


@dataclass(frozen=True)
class DictionaryEncodedWords:
    """Words encoded as indices into `vocabulary`, so each distinct word is processed only once."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    row_count: int

    @classmethod
    def of(cls, texts: pa.Array) -> DictionaryEncodedWords:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        rows = np.repeat(np.arange(len(texts)), word_lists.value_lengths().to_numpy())
        is_word = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(is_word).dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), rows[is_word], len(texts)
        )

    def sizes(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.bincount(self.rows, minlength=self.row_count)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over the words of each text. `values` has one entry per vocabulary word."""
        return np.bincount(self.rows, values[self.codes], self.row_count).astype(
            np.float64
        )


@dataclass(frozen=True)
class HashedWords:
    """64-bit word hashes and their byte offsets. The words of text i span `bounds[i]` to `bounds[i + 1]`."""

    hashes: np.ndarray
    byte_offsets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> HashedWords:
        return cls.with_sizes(texts)[0]

    @classmethod
    def with_sizes(cls, texts: Sequence[bytes]) -> tuple[HashedWords, np.ndarray]:
        """Return the hashed words and the byte length of each word."""
        data = b" ".join([b"", *texts, b" " * 8])
        byte_values = np.frombuffer(data, np.uint8)
        in_word = (byte_values != ord(" ")) & (
            (byte_values < ord("\t")) | (byte_values > ord("\r"))
        )
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = edges[::2] + 1
        lengths = edges[1::2] - edges[::2]
        text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        bounds = np.searchsorted(starts, text_starts)
        byte_offsets = starts - np.repeat(text_starts[:-1], np.diff(bounds))
        return cls(_hash_spans(data, starts, lengths), byte_offsets, bounds), lengths


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans in 8-byte segments, salting each segment with the number of bytes remaining from its start."""

    def hash_segments(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        segments = sliding_uint64_view(data)[positions] << PADDING_BITS.take(
            remaining, mode="clip"
        )
        return mix64(segments + remaining.view(np.uint64) * GOLDEN_RATIO_64)

    # Most words fit in one segment, so only longer words need splitting.
    hashes = hash_segments(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_segment_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, extra_segment_counts)
    offsets = 8 * concat_ranges(1, extra_segment_counts)
    np.add.at(
        hashes,
        span_indices,
        hash_segments(starts[span_indices] + offsets, lengths[span_indices] - offsets),
    )
    return hashes


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a hash for each n-gram of `ngram_size` words, indexed by its start position.

    Uses a polynomial hash built by doubling: each bit of `ngram_size` doubles the window, and a set bit adds one word.
    """
    hashes, window_size = word_hashes, 1
    for bit in f"{ngram_size:b}"[1:]:
        hashes = (
            hashes[:-window_size] * pow(GOLDEN_RATIO_64, window_size, 2**64)
            + hashes[window_size:]
        )
        window_size *= 2
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN_RATIO_64 + word_hashes[window_size:]
            window_size += 1
    return mix64(hashes)


def build_ngram_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct n-grams."""
    words = HashedWords.of(to_utf8_bytes(pc.utf8_lower(texts)))
    ngrams = hash_ngrams(words.hashes, ngram_size)
    return [
        (
            distinct(ngrams[start : end - ngram_size + 1])
            if end - start >= ngram_size
            else hash_ngrams(words.hashes[start:end], end - start)
        )
        for start, end in pairwise(words.bounds.tolist())
    ]
