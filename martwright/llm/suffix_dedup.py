"""Exact substring deduplication with a distributed, sparse suffix array.

Suffixes are range-partitioned by prefix using sampled splitters. Each bucket is sorted with multikey
quicksort, which makes equal strings adjacent. A prefix frequent enough to be a splitter has its windows
spread over several buckets, whose boundary windows are then compared. Matching always compares bytes;
hashes only select which suffixes represent their neighbours (see `suffixes`).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    row_number,
    sequence,
    sort_array,
    substring,
    transform,
    try_validate_utf8,
    xxhash64,
    zip_with,
)

from martwright.llm.arrays import is_run_start, mix64
from martwright.llm.batches import MEGABYTE, text_chunks, to_utf8_bytes
from martwright.llm.corpus import document_texts, materialized, plain_texts
from martwright.llm.multikey import KEY_BYTES
from martwright.llm.parcels import (
    PAYLOAD_SCHEMA,
    PAYLOAD_ARROW_SCHEMA,
    delivered,
    group_sizes,
    iter_payload_groups,
)
from martwright.llm.suffixes import COMPRESSION_LEVEL, AnchoredSuffixes
from martwright.session import get_shuffle_partitions

CHUNK_BYTES = 2 * MEGABYTE
REPACKED_BYTES = 8 * MEGABYTE
SAMPLES_PER_RANGE = 32
SPLIT_BATCH_SIZE = 4096

SPAN_COLUMNS = "doc_id long, start long, end long, edge binary"


def remove_repeated_substrings(
    documents: DataFrame, min_bytes: int = 100, **partition_options: int
) -> DataFrame:
    """Remove duplicate substrings of at least `min_bytes` bytes, keeping the first occurrence.

    Returns one row per document: `doc_id`, the input row as `document`, `n_bytes`, the `spans` from
    `repeated_spans`, and the remaining content as `kept_bytes` and `kept_text`. Removal may split a UTF-8
    character; its partial bytes appear only in `kept_bytes`. Null text is treated as empty, and among identical
    texts the smallest id is kept. Rows with a null id are dropped, and duplicate ids count once. Other columns
    are preserved in `document` regardless of their names, and empty input produces an empty result.
    """
    duplicate_spans = repeated_spans(documents, min_bytes, **partition_options)
    with_spans = (
        document_texts(documents)
        .drop("text")
        .join(duplicate_spans, "doc_id", "left")
        .withColumn("spans", coalesce("spans", array()))
        .withColumn("bytes", coalesce("document.text", lit("")).cast("binary"))
        .withColumn("n_bytes", length("bytes").cast("long"))
    )
    segment_starts = array_prepend(col("spans.end"), lit(0).cast("long"))
    segment_ends = array_append(col("spans.start"), col("n_bytes"))
    segments = zip_with(
        segment_starts,
        segment_ends,
        lambda a, b: substring("bytes", a + 1, b - a).cast("string"),
    )
    return with_spans.select(
        "doc_id",
        "document",
        "n_bytes",
        "spans",
        array_join(segments, "").cast("binary").alias("kept_bytes"),
        array_join(transform(segments, _trim_partial_utf8), "").alias("kept_text"),
    )


def repeated_spans(
    documents: DataFrame,
    min_bytes: int = 100,
    bucket_bytes: int = 8 * MEGABYTE,
    max_ranges: int = 8192,
    fan_out: int = 8192,
) -> DataFrame:
    """Find the UTF-8 byte spans covered by substrings of `min_bytes` bytes that also start earlier in the corpus.

    Occurrences are ordered by document id, then offset. They may overlap but never cross document
    boundaries. Returns `doc_id` and `spans`, the sorted maximal (`start`, `end`) intervals,
    for each document that contains duplicates.

    Each bucket holds the suffixes of about `bucket_bytes` of text. `max_ranges` bounds the sample and the
    broadcast splitters; if more buckets are needed, each range is further hash-partitioned by prefix.
    One shuffle reaches `fan_out` buckets, two reach its square, and so on. None of these affects the result.
    """
    if min_bytes < KEY_BYTES:
        raise ValueError(f"min_bytes must be at least {KEY_BYTES}")
    texts = plain_texts(documents).filter(octet_length("text") >= min_bytes)
    splitters = _sample_splitters(texts, min_bytes, bucket_bytes, max_ranges)
    splitters_broadcast = documents.sparkSession.sparkContext.broadcast(vars(splitters))

    def apply_step(
        step: Callable[..., Iterator[pa.RecordBatch]], df: DataFrame, schema: str
    ) -> DataFrame:
        return df.mapInArrow(
            lambda batches: step(batches, _Splitters(**splitters_broadcast.value)),
            schema,
        )

    # A task's output depends on which documents share a chunk, so a retry must see them in the same order.
    df, partition_fn = texts.sortWithinPartitions("doc_id"), _partition_suffixes
    for group_size in group_sizes(splitters.buckets, fan_out):
        payloads = apply_step(
            partial(partition_fn, group_size=group_size), df, PAYLOAD_SCHEMA
        )
        df, partition_fn = (
            delivered(payloads, splitters.buckets, group_size),
            _repartition_payloads,
        )
    candidates = materialized(apply_step(_sort_buckets, df, SPAN_COLUMNS))
    # Each bucket emits at most two boundary rows, which bounds the size of the window partitions.
    window_spec = Window.partitionBy("edge").orderBy("doc_id", "start")
    boundary_spans = candidates.filter(col("edge").isNotNull()).withColumn(
        "occurrence", row_number().over(window_spec)
    )
    repeats = candidates.filter(col("edge").isNull()).unionByName(
        boundary_spans.filter("occurrence > 1").drop("occurrence")
    )
    return _merge_document_spans(repeats)


@dataclass(frozen=True)
class _Splitters:
    """Range partition boundaries, stored as each boundary window's prefix, bytes and full sort key."""

    window_bytes: int
    buckets_per_range: int
    leads: np.ndarray
    windows: np.ndarray
    keys: np.ndarray

    @property
    def buckets(self) -> int:
        return (len(self.keys) + 1) * self.buckets_per_range

    def bucket_of(
        self, suffixes: AnchoredSuffixes, range_ids: np.ndarray
    ) -> np.ndarray:
        prefix_tails = (
            np.ascontiguousarray(suffixes.leads()[:, -KEY_BYTES:])
            .view(np.uint64)
            .ravel()
        )
        return range_ids * self.buckets_per_range + (
            mix64(prefix_tails) % self.buckets_per_range
        ).view(np.int64)

    def edges_of(self, bucket: int) -> np.ndarray:
        """Return the boundary windows of a bucket's range, the only ones that can also occur in other buckets."""
        range_id = bucket // self.buckets_per_range
        return np.unique(self.windows[max(range_id - 1, 0) : range_id + 1])


def _sample_splitters(
    texts: DataFrame, window_bytes: int, bucket_bytes: int, max_ranges: int
) -> _Splitters:
    """Choose splitters by sorting a uniform sample of all windows and dividing it into equal-sized ranges."""
    last_start = octet_length("text") - window_bytes
    num_windows = texts.agg(F.sum(last_start + 1)).first()[0] or 0
    num_buckets = max(
        math.ceil(num_windows / bucket_bytes),
        get_shuffle_partitions(texts.sparkSession),
    )
    num_ranges = min(num_buckets, max_ranges)

    stride = max(math.ceil(num_windows / (num_ranges * SAMPLES_PER_RANGE)), 1)
    first_start = pmod(xxhash64("doc_id"), lit(stride))
    sample = (
        texts.filter(first_start <= last_start)
        .withColumn("start", explode(sequence(first_start, last_start, lit(stride))))
        .select(
            "doc_id",
            "start",
            substring(col("text").cast("binary"), col("start") + 1, window_bytes),
        )
        .collect()
    )
    if not sample:
        return _Splitters(window_bytes, 1, *[np.empty(0, "S1")] * 3)
    suffixes = AnchoredSuffixes.of(sample, window_bytes)
    bounds = suffixes[
        np.argsort(_sort_keys(suffixes))[
            np.arange(1, num_ranges) * len(sample) // num_ranges
        ]
    ]
    boundary_fields = (
        _rows_to_byte_strings(bounds.leads()),
        _rows_to_byte_strings(bounds.first_windows()),
        _sort_keys(bounds),
    )
    return _Splitters(
        window_bytes, math.ceil(num_buckets / num_ranges), *boundary_fields
    )


def _rows_to_byte_strings(matrix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()


def _sort_keys(suffixes: AnchoredSuffixes) -> np.ndarray:
    """Build (prefix, window, location) sort keys. The location lets splitters fall between identical windows."""
    locations = (
        np.stack([suffixes.doc_ids, suffixes.positions], axis=1)
        .astype(">i8")
        .view(np.uint8)
    )
    return _rows_to_byte_strings(
        np.hstack([suffixes.leads(), suffixes.first_windows(), locations])
    )


def _excerpt_chunks(
    batches: Iterable[pa.RecordBatch], window_bytes: int
) -> Iterator[list[tuple[int, int, bytes]]]:
    """Yield size-bounded chunks of excerpts in corpus order. Long texts are split so each window is in one excerpt."""
    for chunk in text_chunks(batches, CHUNK_BYTES):
        excerpts, size = [], 0
        for doc_id, text in sorted(
            zip(chunk["doc_id"].to_pylist(), to_utf8_bytes(chunk["text"]))
        ):
            for start in range(0, len(text) - window_bytes + 1, CHUNK_BYTES):
                if size >= 1.5 * CHUNK_BYTES:
                    yield excerpts
                    excerpts, size = [], 0
                excerpts.append(
                    (
                        doc_id,
                        start,
                        text[start : start + CHUNK_BYTES + window_bytes - 1],
                    )
                )
                size += len(excerpts[-1][-1])
        yield excerpts


def _partition_suffixes(
    batches: Iterable[pa.RecordBatch], splitters: _Splitters, group_size: int = 1
) -> Iterator[pa.RecordBatch]:
    """Partition each chunk's suffixes into buckets. Duplicates within a chunk are found map-side and emitted as spans."""
    for excerpts in _excerpt_chunks(batches, splitters.window_bytes):
        suffixes, duplicates = AnchoredSuffixes.of(
            excerpts, splitters.window_bytes
        ).without_copies()
        spans = [duplicates.spans()]
        prefixes = _rows_to_byte_strings(suffixes.leads())
        range_ids = np.searchsorted(splitters.leads, prefixes)
        is_boundary = range_ids != np.searchsorted(
            splitters.leads, prefixes, side="right"
        )
        yield _build_payloads(
            suffixes[~is_boundary], range_ids[~is_boundary], splitters, group_size
        )

        boundary_suffixes = suffixes[is_boundary]
        for start in range(0, len(boundary_suffixes), SPLIT_BATCH_SIZE):
            exploded, duplicates = (
                boundary_suffixes[start : start + SPLIT_BATCH_SIZE]
                .one_per_window()
                .without_copies()
            )
            spans.append(duplicates.spans())
            yield _build_payloads(
                exploded,
                np.searchsorted(splitters.keys, _sort_keys(exploded)),
                splitters,
                group_size,
            )

        span_bucket = hash(excerpts[0][:2]) % splitters.buckets
        yield pa.RecordBatch.from_pylist(
            [{"bucket": span_bucket, "spans": _coalesce_spans(spans).tobytes()}],
            PAYLOAD_ARROW_SCHEMA,
        )


def _repartition_payloads(
    batches: Iterable[pa.RecordBatch], splitters: _Splitters, group_size: int
) -> Iterator[pa.RecordBatch]:
    """Repartition payloads into smaller bucket groups, in size-bounded batches."""
    for payloads in iter_payload_groups(batches, REPACKED_BYTES):
        yield pa.RecordBatch.from_pylist(
            [payload for payload in payloads if payload["spans"]], PAYLOAD_ARROW_SCHEMA
        )
        if compressed := [
            (payload["columns"], payload["bytes"])
            for payload in payloads
            if payload["bytes"]
        ]:
            suffixes = AnchoredSuffixes.unpacked(compressed, splitters.window_bytes)
            yield _build_payloads(
                suffixes,
                np.searchsorted(splitters.keys, _sort_keys(suffixes)),
                splitters,
                group_size,
            )


def _build_payloads(
    suffixes: AnchoredSuffixes,
    range_ids: np.ndarray,
    splitters: _Splitters,
    group_size: int,
) -> pa.RecordBatch:
    buckets = splitters.bucket_of(suffixes, range_ids) // group_size * group_size
    order = np.argsort(buckets, kind="stable")
    compressor = zstandard.ZstdCompressor(COMPRESSION_LEVEL)
    rows = [
        dict(
            zip(
                PAYLOAD_ARROW_SCHEMA.names,
                (buckets[indices[0]], *suffixes[indices].packed(compressor)),
            )
        )
        for indices in np.split(order, np.flatnonzero(is_run_start(buckets[order])))[1:]
    ]
    return pa.RecordBatch.from_pylist(rows, PAYLOAD_ARROW_SCHEMA)


def _sort_buckets(
    batches: Iterable[pa.RecordBatch], splitters: _Splitters
) -> Iterator[pa.RecordBatch]:
    """Yield the spans for a task's buckets, holding only one bucket in memory at a time."""
    for payloads in iter_payload_groups(batches):
        yield _span_rows(
            np.frombuffer(
                b"".join(payload["spans"] or b"" for payload in payloads), np.int64
            ).reshape(-1, 3)
        )
        if compressed := [
            (payload["columns"], payload["bytes"])
            for payload in payloads
            if payload["bytes"]
        ]:
            yield from _sort_bucket(
                payloads[0]["bucket"],
                AnchoredSuffixes.unpacked(compressed, splitters.window_bytes),
                splitters,
            )


def _sort_bucket(
    bucket: int, suffixes: AnchoredSuffixes, splitters: _Splitters
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans within one bucket and the first occurrence of each boundary window."""
    yield _span_rows(_coalesce_spans([suffixes.repeated_spans()]))

    single_window_suffixes = suffixes[suffixes.windows == 1]
    windows = _rows_to_byte_strings(single_window_suffixes.first_windows())
    for edge in splitters.edges_of(bucket):
        yield _span_rows(
            single_window_suffixes[windows == edge][:1].spans(), bytes(edge)
        )


def _span_rows(spans: np.ndarray, edge: bytes | None = None) -> pa.RecordBatch:
    doc_ids, starts, ends = spans.T
    edges = pa.repeat(pa.scalar(edge, pa.binary()), len(spans))
    return pa.record_batch(
        {"doc_id": doc_ids, "start": starts, "end": ends, "edge": edges}
    )


def _coalesce_spans(spans: list[np.ndarray]) -> np.ndarray:
    """Merge overlapping and adjacent spans so that a long duplicate is shuffled as one row."""
    doc_ids, starts, ends = np.concatenate(spans).T
    starts = starts[np.lexsort((starts, doc_ids))]
    ends = ends[np.lexsort((ends, doc_ids))]
    doc_ids = np.sort(doc_ids)
    is_span_start = is_run_start(doc_ids) | (starts > np.roll(ends, 1))
    return np.stack(
        [
            doc_ids[is_span_start],
            starts[is_span_start],
            ends[np.roll(is_span_start, -1)],
        ],
        axis=1,
    )


def _merge_document_spans(repeats: DataFrame) -> DataFrame:
    """Merge spans per document. With starts and ends sorted, a start greater than the previous end marks a gap."""
    bounds = repeats.groupBy("doc_id").agg(
        sort_array(collect_list("start")).alias("starts"),
        sort_array(collect_list("end")).alias("ends"),
    )
    merged_starts = F.filter(
        "starts", lambda start, i: coalesce(start > get("ends", i - 1), lit(True))
    )
    merged_ends = F.filter(
        "ends", lambda end, i: coalesce(get("starts", i + 1) > end, lit(True))
    )
    return bounds.select(
        "doc_id",
        arrays_zip(merged_starts.alias("start"), merged_ends.alias("end")).alias(
            "spans"
        ),
    )


def _trim_partial_utf8(piece: Column) -> Column:
    return coalesce(
        try_validate_utf8(piece),
        btrim(make_valid_utf8(piece), lit("\N{REPLACEMENT CHARACTER}")),
    )
