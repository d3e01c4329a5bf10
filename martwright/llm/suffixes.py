"""Minimizer-based suffix sampling that still detects every duplicate substring of a given length.

A window is a substring of that length. Its anchor (minimizer) is the position within it where the next few
bytes, the prefix, have the smallest hash. Equal windows therefore have equal prefixes at equal offsets, and
adjacent windows usually share an anchor. Only suffixes that start at anchors are kept, each with the bytes
of all windows anchored there. For 100-byte windows, this keeps about one suffix in forty.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from martwright.llm.arrays import (
    GOLDEN_RATIO_64,
    MIX_MULTIPLIERS,
    sliding_uint64_view,
    is_run_start,
    minimizers,
    sizes_to_offsets,
    concat_ranges,
)
from martwright.llm.multikey import KEY_BYTES, multikey_quicksort, is_repeated_substring

COMPRESSION_LEVEL = 3
HASH_BATCH_SIZE = 1 << 15
STORED_COLUMNS = ("doc_ids", "positions", "windows", "anchors")


def get_prefix_length(window_bytes: int) -> int:
    """Return the sort prefix length: long enough to distinguish most suffixes, short enough to share anchors."""
    return min(max(window_bytes // 4, KEY_BYTES), 3 * KEY_BYTES)


@dataclass(frozen=True)
class AnchoredSuffixes:
    """A columnar batch of anchored suffixes, one per array element.

    `windows` counts the consecutive windows each suffix represents. The first window is at offset `starts` in
    `data` and offset `positions` in its document. `anchors` is the suffix's byte offset within that window.
    """

    window_bytes: int
    data: bytes
    starts: np.ndarray
    doc_ids: np.ndarray
    positions: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(
        cls, excerpts: Sequence[tuple[int, int, bytes]], window_bytes: int
    ) -> AnchoredSuffixes:
        """Build suffixes from (doc_id, position, bytes) excerpts, each of which must be at least one window long."""
        doc_ids, positions, texts = zip(*excerpts)
        data = b"".join(texts)
        offsets = sizes_to_offsets([len(text) for text in texts])
        anchors = _find_window_anchors(data, window_bytes)
        anchors[offsets[1:-1, None] - np.arange(1, window_bytes)] = -1
        starts = np.flatnonzero(is_run_start(anchors))
        window_counts = np.diff(starts, append=len(anchors))
        is_valid = anchors[starts] >= 0
        starts = starts[is_valid]
        window_counts = window_counts[is_valid]
        excerpt_ids = np.searchsorted(offsets, starts, side="right") - 1
        doc_positions = np.array(positions)[excerpt_ids] + starts - offsets[excerpt_ids]
        return cls(
            window_bytes,
            data,
            starts,
            np.array(doc_ids)[excerpt_ids],
            doc_positions,
            window_counts,
            anchors[starts] - starts,
        )

    @classmethod
    def unpacked(
        cls, payloads: Sequence[tuple[bytes, bytes]], window_bytes: int
    ) -> AnchoredSuffixes:
        """Deserialise payloads produced by `packed` and return their suffixes in corpus order."""
        decompress = zstandard.ZstdDecompressor().decompress
        tables = [
            np.frombuffer(decompress(table), np.int64).reshape(len(STORED_COLUMNS), -1)
            for table, _ in payloads
        ]
        columns = dict(zip(STORED_COLUMNS, np.concatenate(tables, axis=1)))
        starts = sizes_to_offsets(columns["windows"] + window_bytes - 1)[:-1]
        suffixes = cls(
            window_bytes,
            b"".join(decompress(data) for _, data in payloads),
            starts,
            **columns,
        )
        return suffixes[np.lexsort((suffixes.positions, suffixes.doc_ids))]

    def packed(self, compressor: zstandard.ZstdCompressor) -> tuple[bytes, bytes]:
        """Serialise the columns and the text bytes into separately compressed buffers."""
        table = np.stack([getattr(self, name) for name in STORED_COLUMNS])
        bounds = zip(self.starts.tolist(), (self.starts + self.lengths).tolist())
        return compressor.compress(table), compressor.compress(
            b"".join([self.data[start:end] for start, end in bounds])
        )

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, index: np.ndarray | slice) -> AnchoredSuffixes:
        return replace(
            self,
            **{
                name: getattr(self, name)[index] for name in ("starts", *STORED_COLUMNS)
            },
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes covered by each suffix's windows."""
        return self.windows + self.window_bytes - 1

    def spans(self) -> np.ndarray:
        """Return the (doc_id, start, end) span covered by each suffix's windows."""
        return np.stack(
            [self.doc_ids, self.positions, self.positions + self.lengths], axis=1
        )

    def leads(self) -> np.ndarray:
        """Return each suffix's prefix as a row of a byte matrix."""
        return self._bytes_at(
            self.starts + self.anchors, get_prefix_length(self.window_bytes)
        )

    def first_windows(self) -> np.ndarray:
        """Return each suffix's first window as a row of a byte matrix."""
        return self._bytes_at(self.starts, self.window_bytes)

    def one_per_window(self) -> AnchoredSuffixes:
        """Explode each suffix into one entry per window."""
        exploded = self[np.repeat(np.arange(len(self)), self.windows)]
        offsets = concat_ranges(0, self.windows)
        return exploded._narrowed(offsets, offsets)

    def without_copies(self) -> tuple[AnchoredSuffixes, AnchoredSuffixes]:
        """Split suffixes into first occurrences and their exact duplicates. The suffixes must be in corpus order."""
        keys = sliding_uint64_view(self.data)
        hashes = (
            keys[self.starts] * GOLDEN_RATIO_64 + keys[self.starts + self.anchors]
        ) * GOLDEN_RATIO_64
        group_keys = (hashes >> 32 << 32) | self.windows.view(np.uint64)
        is_duplicate = is_repeated_substring(
            self.data, self.starts, self.lengths, group_keys
        )
        return self[~is_duplicate], self[is_duplicate]

    def repeated_spans(self) -> np.ndarray:
        """Return spans covering exactly the windows that duplicate an earlier one. The suffixes must be in corpus order."""
        unique, duplicates = self.without_copies()
        prefix_starts = unique.starts + unique.anchors
        single_group = np.zeros(len(unique), np.int8)
        order, is_new_prefix = multikey_quicksort(
            self.data, prefix_starts, get_prefix_length(self.window_bytes), single_group
        )
        prefix_ranks = np.cumsum(is_new_prefix)
        has_shared_prefix = np.bincount(prefix_ranks)[prefix_ranks] > 1
        partial_duplicates = unique[order[has_shared_prefix]]._repeated_windows(
            prefix_ranks[has_shared_prefix]
        )
        return np.concatenate([duplicates.spans(), partial_duplicates.spans()])

    def _repeated_windows(self, prefix_ranks: np.ndarray) -> AnchoredSuffixes:
        """Trim each suffix to the range from its first to its last duplicate window, dropping suffixes with none.

        All windows of a suffix overlap, so every byte in that range belongs to a duplicate window.
        """
        first = self.windows.copy()
        last = np.full(len(self), -1)
        for prefix_offset in range(self.anchors.max(initial=-1) + 1):
            offsets = self.anchors - prefix_offset
            candidates = np.flatnonzero((offsets >= 0) & (offsets < self.windows))
            starts = self.starts[candidates] + offsets[candidates]
            duplicates = candidates[
                is_repeated_substring(
                    self.data, starts, self.window_bytes, prefix_ranks[candidates]
                )
            ]
            first[duplicates] = np.minimum(first[duplicates], offsets[duplicates])
            last[duplicates] = np.maximum(last[duplicates], offsets[duplicates])
        return self._narrowed(first, last)[last >= 0]

    def _narrowed(self, first: np.ndarray, last: np.ndarray) -> AnchoredSuffixes:
        shifted_fields = {
            "starts": self.starts + first,
            "positions": self.positions + first,
            "anchors": self.anchors - first,
        }
        return replace(self, windows=last - first + 1, **shifted_fields)

    def _bytes_at(self, starts: np.ndarray, width: int) -> np.ndarray:
        return sliding_window_view(np.frombuffer(self.data, np.uint8), width)[starts]


def _find_window_anchors(data: bytes, window_bytes: int) -> np.ndarray:
    """Return the anchor position of every window, processing the data in chunks that fit in the CPU cache."""
    prefix_length = get_prefix_length(window_bytes)
    key_offsets = (0, (prefix_length - KEY_BYTES) // 2, prefix_length - KEY_BYTES)
    anchors = []
    for start in range(0, len(data) - window_bytes + 1, HASH_BATCH_SIZE):
        chunk = data[start : start + HASH_BATCH_SIZE + window_bytes - 1]
        keys, count = sliding_uint64_view(chunk).copy(), len(chunk) - prefix_length + 1
        hashes = sum(
            keys[i : i + count] * factor
            for i, factor in zip(key_offsets, (GOLDEN_RATIO_64, *MIX_MULTIPLIERS))
        )
        anchors.append(start + minimizers(hashes, window_bytes - prefix_length + 1))
    return np.concatenate(anchors)
