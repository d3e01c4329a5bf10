"""Find exact and near-duplicate passages from earlier documents using collinear chaining.

There are two kinds of seeds: all word k-mers short enough that some must survive the allowed edits, and longer
winnowed k-mers, which still identify the source when the short ones are common phrases. Each seed is joined only
with its first occurrence in the corpus, so a passage in a million documents produces a million matches rather than
all pairs. Seeds are deduplicated within each block of documents before the shuffle. A document's matches with each
source are chained, and only the two excerpts covering a chain are fetched and aligned word by word.
The first document containing a seed may hold only part of a passage, so a second pass looks up passage-sized
windows wherever the first pass leaves a span of shared seeds uncovered.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    greatest,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    substring,
    zeroifnull,
)

from martwright.llm.arrays import (
    LOW_32_BITS_MASK,
    is_run_start,
    minimizers,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)
from martwright.llm.batches import MEGABYTE, text_chunks, to_utf8_bytes
from martwright.llm.blocks import (
    PAYLOAD_SCHEMA,
    hashes_to_buckets,
    packed,
    assign_text_blocks,
    unpacked,
)
from martwright.llm.chaining import (
    MAX_GAP_WORDS,
    Match,
    align_passages,
    best_chains,
    max_allowed_edits,
    seed_runs,
)
from martwright.llm.corpus import materialized, plain_texts
from martwright.llm.word_blocks import (
    decode_block_doc_ids,
    decode_block_words,
    word_blocks,
)
from martwright.llm.words import HashedWords, hash_ngrams
from martwright.operators.frames import union_all

MARGIN_BYTES_PER_WORD = 12
# Seeds are split into slices and joined sequentially, so only one slice's shuffle data is on disk at a time.
# The leading hash bits determine the slice. Winnowed seeds are few but expensive to compute, so all go in the first.
SLICE_BITS = 2
SEED_SLICES = 2**SLICE_BITS
# For the same reason, blocks are shuffled with their seed lookup results in multiple rounds.
CHAINING_ROUNDS = 2

CHAIN_COLUMNS = (
    "doc_id",
    "source_id",
    "first_byte",
    "last_byte",
    "source_first_byte",
    "source_last_byte",
)
CHAIN_SCHEMA = (
    ", ".join(f"{name} long" for name in CHAIN_COLUMNS) + ", matches array<long>"
)
CHAIN_TYPE = pa.struct(
    [*((name, pa.int64()) for name in CHAIN_COLUMNS), ("matches", pa.list_(pa.int64()))]
)
CANDIDATE_SCHEMA = f"doc_id long, chains array<struct<{CHAIN_SCHEMA}>>, stretches array<long>, repeats array<long>"
WINDOW_NAMES = ("hash", "doc_id", "word", "first_byte", "last_byte", "is_open")
WINDOW_COLUMNS = "hash long, doc_id long, word long, first_byte long, last_byte long, is_open boolean"
PASSAGE_COLUMNS = (
    "doc_id",
    "start",
    "end",
    "source_doc_id",
    "source_start",
    "source_end",
    "n_words",
    "n_edits",
)


def fuzzy_passages(
    documents: DataFrame,
    min_words: int = 50,
    min_identity: float = 0.8,
    seed_words: int = 6,
    window: int = 12,
) -> DataFrame:
    """Find passages of at least `min_words` words that align with a passage in a document with a smaller id.

    Returns one row per passage: `doc_id`, its UTF-8 byte range `start` to `end`, the same for its source
    (`source_doc_id`, `source_start`, `source_end`), `n_words`, `n_edits` (words inserted, deleted or replaced)
    and `identity`, which is at least `min_identity`. Words are compared after ASCII lowercasing.

    Every qualifying passage has a run of unedited words (four by default), and every k-mer of that size is a seed.
    So is one in every `window` k-mers of `seed_words` words. Each seed maps to the first document containing it,
    so an edited passage can be missed if nearly all its seeds also occur in documents earlier than its source.
    Any `min_words` words that exactly repeat an earlier document are always contained in a returned passage.

    Null, empty and short texts have no passages, and repeats within one document are not reported.
    Rows with a null id are dropped and duplicate ids count once. For identical texts, the smallest id is the source.
    Other columns are ignored, and empty input returns an empty result.
    """
    if min_words < seed_words + window - 1:
        raise ValueError("min_words is too small to be sure of holding a seed")
    search = _PassageSearch(min_words, min_identity, seed_words, window)
    texts = plain_texts(documents)
    blocked_texts, block_count = assign_text_blocks(texts)

    with word_blocks(blocked_texts) as blocks:
        candidates = _find_candidates(blocks, block_count, search)
    seed_passages = materialized(
        _align_chains(candidates.select(inline("chains")), texts, search)
    )
    shared_spans = candidates.filter(F.size("stretches") > 0).drop("chains")
    windows = materialized(
        _find_duplicate_windows(
            shared_spans, seed_passages, blocked_texts, block_count, search
        )
    )
    exact_chains = materialized(_build_exact_match_chains(windows, search))
    return _drop_nested_passages(
        seed_passages.unionByName(_align_chains(exact_chains, texts, search))
    )


def _find_candidates(
    blocks: DataFrame, block_count: int, search: _PassageSearch
) -> DataFrame:
    """Look up the first occurrence of each seed shared across blocks, then chain the matches within each block."""
    buckets = math.ceil(block_count / SEED_SLICES) * SEED_SLICES

    def find_seed_sources(slice_id: int) -> DataFrame:
        def emit_seed_payloads(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, block in enumerate(batch["block"].to_pylist()):
                    yield from search.seeds(batch.slice(row, 1), slice_id).parcels(
                        block, buckets
                    ).to_batches()

        payloads = blocks.mapInArrow(emit_seed_payloads, PAYLOAD_SCHEMA)
        return materialized(
            payloads.groupBy("receiver").applyInArrow(
                _find_first_occurrences, PAYLOAD_SCHEMA
            )
        )

    def chain_block(block: pa.Table, seed_sources: pa.Table) -> pa.Table:
        candidates = search.leads(block, seed_sources, buckets)
        return candidates.append_column(
            "block", pa.repeat(block["block"][0], len(candidates))
        )

    def run_round(seed_sources: DataFrame, round_id: int) -> DataFrame:
        block_groups, source_groups = (
            df.filter(col(key) % CHAINING_ROUNDS == round_id).groupBy(key)
            for df, key in ((blocks, "block"), (seed_sources, "receiver"))
        )
        return materialized(
            block_groups.cogroup(source_groups).applyInArrow(
                chain_block, f"{CANDIDATE_SCHEMA}, block long"
            )
        )

    return union_all(
        map(
            partial(run_round, union_all(map(find_seed_sources, range(SEED_SLICES)))),
            range(CHAINING_ROUNDS),
        )
    )


def _find_first_occurrences(key: tuple, offers: pa.Table) -> pa.Table:
    """For each seed shared across blocks, return its index in each payload and its first document and location."""
    offers = offers.sort_by("sender")
    (seeds, doc_ids, locations), sizes = unpacked(offers, 3)
    # Seeds in a bucket share their leading bits, so sort by the remaining bits.
    order, seeds = _stable_sort(seeds.byteswap())
    duplicate_indices = np.flatnonzero(_is_duplicate(seeds))
    shared = order[duplicate_indices]
    is_first = is_run_start(seeds[duplicate_indices])
    group_ids = np.cumsum(is_first) - 1
    shared_doc_ids = doc_ids[shared]
    min_doc_ids = np.minimum.reduceat(shared_doc_ids, np.flatnonzero(is_first))
    shared, sources = _sort_pairs_by_key(
        shared, shared.compress(shared_doc_ids == min_doc_ids[group_ids])[group_ids]
    )
    offsets = sizes_to_offsets(sizes)
    counts = np.diff(np.searchsorted(shared, offsets))
    seed_indices = shared - np.repeat(offsets[:-1], counts)
    blocks = np.repeat(offers["sender"].to_numpy(), counts)
    return packed(
        key[0].as_py(), blocks, [seed_indices, doc_ids[sources], locations[sources]]
    )


def _align_chains(
    chains: DataFrame, texts: DataFrame, search: _PassageSearch
) -> DataFrame:
    schema = ", ".join(f"{name} long" for name in PASSAGE_COLUMNS) + ", identity double"
    return _with_excerpts(chains, texts, search.margin).mapInArrow(
        search.passages, schema
    )


def _find_duplicate_windows(
    stretches: DataFrame,
    passages: DataFrame,
    texts: DataFrame,
    buckets: int,
    search: _PassageSearch,
) -> DataFrame:
    """Return the duplicate windows in `stretches`. Most windows are unique and are never expanded into rows."""

    def emit_payloads(key: tuple, block: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("doc_id")
        candidates = candidates.append_column(
            "text",
            block["text"].take(pc.index_in(candidates["doc_id"], block["doc_id"])),
        )
        arrays = [
            np.stack(batch.columns) for batch in search.windows(candidates.to_batches())
        ]
        return _build_window_payloads(
            key[0].as_py(),
            np.hstack([np.empty((len(WINDOW_NAMES), 0), np.int64), *arrays]),
            buckets,
        )

    covered_spans = passages.groupBy("doc_id").agg(
        collect_list(struct("start", "end", "n_edits")).alias("spans")
    )
    blocks = texts.groupBy("block").cogroup(
        stretches.join(covered_spans, "doc_id", "left").groupBy("block")
    )
    return (
        blocks.applyInArrow(emit_payloads, PAYLOAD_SCHEMA)
        .groupBy("receiver")
        .applyInArrow(_find_bucket_duplicates, WINDOW_COLUMNS)
    )


def _build_window_payloads(block: int, windows: np.ndarray, buckets: int) -> pa.Table:
    """Pack a block's windows into shuffle payloads, flagging duplicates within the block.

    Only the first window with each hash goes to that hash's bucket. The rest are distributed evenly to avoid skew.
    """
    order, hashes = _stable_sort(windows[0])
    receivers = np.where(
        is_run_start(hashes),
        hashes_to_buckets(hashes, buckets),
        (block + order) % buckets,
    )
    receivers, ranks = _sort_pairs_by_key(receivers, np.arange(len(order)))
    return packed(
        block,
        receivers,
        [
            *windows.take(order[ranks], axis=1),
            _is_duplicate(hashes)[ranks].astype(np.int64),
        ],
    )


def _find_bucket_duplicates(parcels: pa.Table) -> pa.Table:
    """Return the windows in a bucket that are duplicated within or across blocks."""
    (*columns, is_open, block_duplicate_flags), _ = unpacked(
        parcels, len(WINDOW_NAMES) + 1
    )
    order, hashes = _stable_sort(columns[0].byteswap())
    has_duplicate = block_duplicate_flags > 0
    has_duplicate[order.compress(_is_duplicate(hashes))] = True
    return pa.table(
        [column[has_duplicate] for column in (*columns, is_open > 0)],
        names=WINDOW_NAMES,
    )


def _build_exact_match_chains(windows: DataFrame, search: _PassageSearch) -> DataFrame:
    """Build a chain for each run of `min_words`-word windows found in an earlier document but not in any passage."""
    uncovered = windows.filter("is_open")
    sources = materialized(
        windows.join(materialized(uncovered.select("hash").distinct()), "hash")
        .groupBy("hash")
        .agg(F.min(struct("doc_id", "word", "first_byte", "last_byte")).alias("source"))
    )
    word_index = col("word")
    word_count = count("*") + search.min_words - 1
    diagonal_window = Window.partitionBy("doc_id", "source_id", "shift").orderBy("word")
    return (
        uncovered.join(sources, "hash")
        .withColumns(
            {
                "source_id": col("source.doc_id"),
                "shift": col("source.word") - word_index,
            }
        )
        .filter("doc_id > source_id")
        .withColumn("run", word_index - row_number().over(diagonal_window))
        .groupBy("doc_id", "source_id", "shift", "run")
        .agg(
            F.min("first_byte").alias("first_byte"),
            F.max("last_byte").alias("last_byte"),
            F.min("source.first_byte").alias("source_first_byte"),
            F.max("source.last_byte").alias("source_last_byte"),
            array(lit(0), word_count, lit(0), word_count).alias("matches"),
        )
        .drop("shift", "run")
    )


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another passage of the same document, breaking ties by earliest source."""
    doc_window = Window.partitionBy("doc_id").orderBy(
        "start", desc("end"), *PASSAGE_COLUMNS[3:]
    )
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        passages.withColumn("reached", zeroifnull(prev_max_end))
        .filter(col("end") > col("reached"))
        .drop("reached")
    )


def _with_excerpts(chains: DataFrame, texts: DataFrame, margin: int) -> DataFrame:
    """Add the document and source bytes around each chain, using a single join with the texts."""
    byte_ranges = array(
        struct(
            col("doc_id").alias("id"),
            col("first_byte").alias("first"),
            col("last_byte").alias("last"),
        ),
        struct(
            col("source_id").alias("id"),
            col("source_first_byte").alias("first"),
            col("source_last_byte").alias("last"),
        ),
    )
    start = greatest(col("first") - margin, lit(0))
    excerpt = substring(
        col("text").cast("binary"), start + 1, col("last") + margin - start
    )
    return (
        chains.select("*", inline(byte_ranges))
        .join(texts.withColumnRenamed("doc_id", "id"), "id")
        .select(*chains.columns, struct("id", excerpt.alias("bytes")).alias("excerpt"))
        .groupBy(*chains.columns)
        .agg(sort_array(collect_list("excerpt"), asc=False)["bytes"].alias("excerpts"))
    )


@dataclass(frozen=True)
class _SeedIndex:
    """Inverted index of a block's seeds: sorted distinct `hashes` and the `occurrences` of each, earliest first.

    Occurrences of hash i run from `bounds[i]` to `bounds[i + 1]` and index into `rows` and `places`. Each row indexes
    `doc_ids`. `places` holds packed locations: the word index in the high 32 bits and the byte offset in the low 32.
    """

    doc_ids: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    occurrences: np.ndarray
    rows: np.ndarray
    places: np.ndarray

    @classmethod
    def of(
        cls,
        doc_ids: np.ndarray,
        kmers: np.ndarray,
        rows: np.ndarray,
        locations: np.ndarray,
    ) -> _SeedIndex:
        """Build the index. A k-mer's n-th occurrence in a text gets two seeds, to match the source's first and n-th."""
        order, hashes = _stable_sort(kmers)
        repeats = np.flatnonzero(~is_run_start(hashes))
        doc_repeats = repeats.compress(rows[order[repeats]] == rows[order[repeats - 1]])
        indices = np.arange(len(doc_repeats))
        ordinals = (
            indices
            + 1
            - np.maximum.accumulate(indices * is_run_start(doc_repeats - indices))
        )
        # Salt with hashed ordinals, preserving the slice, so repeats of a frequent k-mer don't all land in one bucket.
        ranks, salted = _stable_sort(
            hashes[doc_repeats]
            ^ (mix64(ordinals.view(np.uint64)) >> SLICE_BITS).view(np.int64)
        )
        insert_at = np.searchsorted(hashes, salted)
        hashes = np.insert(hashes, insert_at, salted)
        order = np.insert(order, insert_at, order[doc_repeats[ranks]])
        run_starts = np.flatnonzero(is_run_start(hashes))
        return cls(
            doc_ids,
            hashes[run_starts],
            np.append(run_starts, len(order)),
            order,
            rows,
            locations,
        )

    def sources(self, numbers: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the first document id and location within the block for the hashes indexed by `numbers`."""
        first_occurrences = self.occurrences[self.bounds[:-1][numbers]]
        return (
            self.doc_ids[self.rows[first_occurrences]],
            self.places[first_occurrences],
        )

    def parcels(self, block: int, buckets: int) -> pa.Table:
        return packed(
            block,
            hashes_to_buckets(self.hashes, buckets),
            [self.hashes, *self.sources(slice(None))],
        )

    def hits(self, seed_sources: pa.Table, buckets: int) -> np.ndarray:
        """Return the row and location of each seed shared across documents, plus its first document and location."""
        (seed_indices, *global_sources), sizes = unpacked(seed_sources, 3)
        payload_starts = np.searchsorted(
            hashes_to_buckets(self.hashes, buckets), seed_sources["sender"].to_numpy()
        )
        seed_indices = seed_indices + np.repeat(payload_starts, sizes)
        counts = np.diff(self.bounds)
        is_local = counts > 1
        is_local[seed_indices] = False
        local = np.flatnonzero(is_local)
        first_rows, last_rows = self.rows[
            self.occurrences[np.stack([self.bounds[local], self.bounds[local + 1] - 1])]
        ]
        local = local.compress(first_rows != last_rows)
        source_ids, source_locations = map(
            np.append, global_sources, self.sources(local)
        )
        shared = np.append(seed_indices, local)
        counts = counts[shared]
        selected, group_ids = _sort_pairs_by_key(
            self.occurrences[concat_ranges(self.bounds[shared], counts)],
            np.repeat(np.arange(len(shared)), counts),
        )
        return np.stack(
            [
                self.rows[selected],
                self.places[selected],
                source_ids[group_ids],
                source_locations[group_ids],
            ]
        )


@dataclass(frozen=True)
class _PassageSearch:
    min_words: int
    min_identity: float
    seed_words: int
    window: int

    @property
    def margin(self) -> int:
        """Number of bytes fetched on each side of a chain so its alignment can be extended."""
        return MARGIN_BYTES_PER_WORD * self.min_words

    @cached_property
    def intact_words(self) -> int:
        """Short seed length. Every passage has at least this many consecutive unedited words."""
        return max(
            1,
            min(
                self.seed_words,
                *(size // (edits + 1) for size, edits in self._hardest_passages()),
            ),
        )

    @cached_property
    def least_span(self) -> int:
        """Minimum word span of a passage's short seeds, given that each edit invalidates `intact_words` seeds."""
        return min(
            size - edits * self.intact_words for size, edits in self._hardest_passages()
        )

    def _hardest_passages(self) -> list[tuple[int, int]]:
        """Return worst-case (length, max edits) pairs. Any longer passage has a half that also qualifies."""
        return [
            (size, max_allowed_edits(size, self.min_identity))
            for size in range(self.min_words, 2 * self.min_words)
        ]

    def seeds(
        self, block: pa.Table | pa.RecordBatch, slice_id: int | None = None
    ) -> _SeedIndex:
        """Index all of a block's seeds, or only those in the given slice."""
        long_seed_windows = (
            {} if slice_id and self.window > 1 else {self.seed_words: self.window}
        )
        windows_by_size = long_seed_windows | {self.intact_words: 1}
        seed_batches, row_offset = [], 0
        for words in decode_block_words(block):
            for size, window in windows_by_size.items():
                hashes, rows, locations = _winnowed_seeds(words, size, window, slice_id)
                seed_batches.append((hashes, rows + row_offset, locations))
            row_offset += len(words.bounds) - 1
        return _SeedIndex.of(
            decode_block_doc_ids(block), *map(np.concatenate, zip(*seed_batches))
        )

    def leads(self, block: pa.Table, seed_sources: pa.Table, buckets: int) -> pa.Table:
        """Return each document's chains with earlier documents and its candidate exact-match spans.

        Spans in `stretches` may match any other document; spans in `repeats` may match an earlier one.
        """
        doc_ids = decode_block_doc_ids(block)
        hits = self.seeds(block).hits(seed_sources, buckets)
        # Pack the row into the high 32 bits to keep word positions from different documents far apart.
        positions = hits[0] << 32 | hits[1] >> 32
        is_repeat = hits[2] < doc_ids[hits[0]]
        chains = [[] for _ in doc_ids]
        for row, *chain in self._chains(
            positions[is_repeat], *hits[1:].compress(is_repeat, axis=1)
        ):
            chains[row].append((doc_ids[row], *chain))
        return pa.table(
            {
                "doc_id": doc_ids,
                "chains": pa.array(chains, pa.list_(CHAIN_TYPE)),
                "stretches": self._unbroken_stretches(positions, len(doc_ids)),
                "repeats": self._unbroken_stretches(positions[is_repeat], len(doc_ids)),
            }
        )

    def _unbroken_stretches(self, positions: np.ndarray, row_count: int) -> pa.Array:
        """Return each row's flattened (start, end) pairs for contiguous seed runs of at least `min_words` words."""
        # The positions come in long ascending runs, which a stable sort only has to merge.
        positions = np.sort(positions, kind="stable")
        positions = positions.compress(is_run_start(positions))
        is_first = is_run_start(positions - np.arange(len(positions)))
        starts = positions[is_first]
        ends = positions[np.roll(is_first, -1)] + self.intact_words
        endpoints = np.stack([starts, ends], axis=1)[
            ends - starts >= self.min_words
        ].ravel()
        offsets = np.searchsorted(endpoints >> 32, np.arange(row_count + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, endpoints & LOW_32_BITS_MASK)

    def windows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each `min_words`-word window in a text's `stretches`, skipping those inside zero-edit `spans`.

        Skipped windows already have a source and cannot be one. `is_open` flags windows in `repeats` not in any span.
        """
        for chunk in text_chunks(batches, MEGABYTE // 2):
            words, sizes = HashedWords.with_sizes(
                to_utf8_bytes(pc.ascii_lower(chunk["text"]))
            )
            starts, ends = (
                _pack_row_positions(chunk["stretches"], chunk["stretches"].flatten())
                .reshape(-1, 2)
                .T
            )
            ends = np.minimum(
                ends, ends & ~LOW_32_BITS_MASK | np.diff(words.bounds)[ends >> 32]
            )
            positions = concat_ranges(
                starts, np.maximum(ends - starts - self.min_words + 1, 0)
            )
            first_words = words.bounds[positions >> 32] + (positions & LOW_32_BITS_MASK)
            last_words = first_words + self.min_words - 1
            first_bytes = (
                positions & ~LOW_32_BITS_MASK | words.byte_offsets[first_words]
            )
            last_bytes = (
                positions & ~LOW_32_BITS_MASK
                | words.byte_offsets[last_words] + sizes[last_words]
            )

            *endpoints, edits = chunk["spans"].flatten().flatten()
            spans = np.stack(
                [
                    _pack_row_positions(chunk["spans"], endpoint)
                    for endpoint in endpoints
                ]
            )
            selected = np.flatnonzero(
                _max_span_end(*spans[:, edits.to_numpy() == 0], first_bytes)
                < last_bytes
            )
            if not len(selected):
                continue
            positions = positions[selected]
            first_bytes = first_bytes[selected]
            last_bytes = last_bytes[selected]
            repeats = (
                _pack_row_positions(chunk["repeats"], chunk["repeats"].flatten())
                .reshape(-1, 2)
                .T
            )
            is_repeat = _max_span_end(*repeats, positions) >= positions + self.min_words
            yield pa.record_batch(
                {
                    "hash": hash_ngrams(words.hashes, self.min_words).view(np.int64)[
                        first_words[selected]
                    ],
                    "doc_id": chunk["doc_id"].to_numpy()[positions >> 32],
                    "word": positions & LOW_32_BITS_MASK,
                    "first_byte": first_bytes & LOW_32_BITS_MASK,
                    "last_byte": last_bytes & LOW_32_BITS_MASK,
                    "is_open": is_repeat
                    & (_max_span_end(*spans, first_bytes) < last_bytes),
                }
            )

    def _chains(
        self,
        positions: np.ndarray,
        locations: np.ndarray,
        source_ids: np.ndarray,
        source_locations: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield (row, *chain) for each alignment candidate, with matches as word offsets from the first seed."""
        selected = np.flatnonzero(
            self._may_be_chained(positions, source_ids, source_locations >> 32)
        )
        if not len(selected):
            return
        rows = positions >> 32
        starts = locations >> 32
        source_starts = source_locations >> 32
        diagonals = (source_starts - starts, source_ids, rows)
        selected = selected[
            np.lexsort([column[selected] for column in (starts, *diagonals)])
        ]
        is_new_diagonal = np.any(
            [is_run_start(column[selected]) for column in diagonals], axis=0
        )
        first_hits, last_hits = selected[
            seed_runs(starts[selected], is_new_diagonal, self.intact_words, self.window)
        ]
        size = self.intact_words
        coords = np.stack(
            [
                starts[first_hits],
                starts[last_hits] + size,
                source_starts[first_hits],
                source_starts[last_hits] + size,
            ]
        )

        # Most sources have a single match, which forms its own chain. Multi-match chains are keyed by their first match.
        bounds = np.append(
            np.flatnonzero(
                is_run_start(rows[first_hits]) | is_run_start(source_ids[first_hits])
            ),
            len(first_hits),
        )
        is_head = np.repeat(np.diff(bounds) == 1, np.diff(bounds))
        chains_by_head = {}
        for start, end in compress(
            pairwise(bounds.tolist()), (np.diff(bounds) > 1).tolist()
        ):
            index_by_match = dict(
                zip(map(Match, *coords[:, start:end].tolist()), range(start, end))
            )
            for chain in best_chains(sorted(index_by_match)):
                head = index_by_match[chain[0]]
                is_head[head], chains_by_head[head], last_hits[head] = (
                    True,
                    chain,
                    last_hits[index_by_match[chain[-1]]],
                )
        heads = np.flatnonzero(is_head)
        chain_starts = positions[first_hits[heads]]
        chain_ends = positions[last_hits[heads]] + size
        is_long = chain_ends - chain_starts >= self.least_span
        for head in heads[
            is_long
            | _extends_past_long_chain(
                chain_starts, chain_ends, chain_starts[is_long], chain_ends[is_long]
            )
        ].tolist():
            first, last, chain = (
                first_hits[head],
                last_hits[head],
                chains_by_head.get(head) or [Match(*coords[:, head].tolist())],
            )
            origin = (
                chain[0].start,
                chain[0].start,
                chain[0].source_start,
                chain[0].source_start,
            )
            yield (
                rows[first],
                source_ids[first],
                *(
                    side[hit] & LOW_32_BITS_MASK
                    for side in (locations, source_locations)
                    for hit in (first, last)
                ),
                [
                    position - start
                    for match in chain
                    for position, start in zip(match, origin)
                ],
            )

    def _may_be_chained(
        self, starts: np.ndarray, source_ids: np.ndarray, source_starts: np.ndarray
    ) -> np.ndarray:
        """Flag hits close enough in both texts to form a chain of `least_span` words, and hits overlapping those."""
        selected = np.arange(len(starts))
        groups = source_ids
        for positions in (starts, source_starts):
            order = np.lexsort((positions[selected], groups))
            selected = selected[order]
            is_first = is_run_start(groups[order])
            is_first[1:] |= (
                np.diff(positions[selected]) > MAX_GAP_WORDS + self.intact_words
            )
            group_starts = np.minimum.reduceat(
                starts[selected], np.flatnonzero(is_first)
            )
            group_ends = (
                np.maximum.reduceat(starts[selected], np.flatnonzero(is_first))
                + self.intact_words
            )
            is_long = group_ends - group_starts >= self.least_span
            groups = np.cumsum(is_first) - 1
            # Prune short groups, since splitting them further cannot produce a long one.
            selected, groups = np.compress(is_long[groups], [selected, groups], axis=1)
        return (
            _max_span_end(
                group_starts[is_long],
                group_ends[is_long],
                starts + self.intact_words - 1,
            )
            > starts
        )

    def passages(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                passage
                for chain in _chain_rows(batch)
                for passage in self._chain_passages(chain)
            ]
            if rows:
                yield pa.record_batch(
                    list(map(list, zip(*rows))), names=[*PASSAGE_COLUMNS, "identity"]
                )

    def _chain_passages(self, chain: dict) -> Iterator[tuple]:
        query = _Excerpt(
            chain["excerpts"][0], chain["first_byte"], chain["last_byte"], self.margin
        )
        source = _Excerpt(
            chain["excerpts"][1],
            chain["source_first_byte"],
            chain["source_last_byte"],
            self.margin,
        )
        offsets = iter(chain["matches"])
        matches = [
            Match(
                query.index(start),
                query.index(end),
                source.index(source_start),
                source.index(source_end),
            )
            for start, end, source_start, source_end in zip(
                offsets, offsets, offsets, offsets
            )
        ]
        for passage in align_passages(
            query.words, source.words, matches, self.min_identity, self.min_words
        ):
            yield (
                chain["doc_id"],
                *query.byte_range(passage.start, passage.end),
                chain["source_id"],
                *source.byte_range(passage.source_start, passage.source_end),
                passage.end - passage.start,
                passage.edits,
                passage.identity,
            )


class _Excerpt:
    """Tokenized text around a chain, excluding words truncated at either end."""

    def __init__(
        self, data: bytes, first_byte: int, last_byte: int, margin: int
    ) -> None:
        self._offset = offset = max(first_byte - margin, 0)
        starts_mid_word = offset > 0 and not data[:1].isspace()
        ends_mid_word = (
            offset + len(data) == last_byte + margin and not data[-1:].isspace()
        )
        self._before = data[: first_byte - offset].lower()
        self._rest = data[first_byte - offset :].lower()
        self.words = self._before.split()[starts_mid_word:]
        self._first_seed = len(self.words)
        self._first_byte = first_byte
        self.words += self._rest.split()
        if ends_mid_word:
            self.words.pop()

    def index(self, words_from_first_seed: int) -> int:
        return min(self._first_seed + words_from_first_seed, len(self.words))

    def byte_range(self, start: int, end: int) -> tuple[int, int]:
        """Convert a word range in the excerpt to a byte range in the document."""
        return self._byte_of(start), self._byte_of(end - 1) + len(self.words[end - 1])

    def _byte_of(self, index: int) -> int:
        """Return a word's byte offset in the document, scanning from the first seed as most passages start near it."""
        if index >= self._first_seed:
            return (
                self._first_byte
                + len(self._rest)
                - len(self._rest.split(None, index - self._first_seed)[-1])
            )
        return (
            len(self._before.rsplit(None, self._first_seed - index - 1)[0])
            - len(self.words[index])
            + self._offset
        )


def _chain_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Convert a null-free batch to row dicts. Converting whole columns is much faster than `to_pylist`."""

    def column_to_list(column: pa.Array) -> list:
        if not pa.types.is_nested(column.type):
            return column.to_numpy(zero_copy_only=False).tolist()
        elements = column_to_list(column.flatten())
        offsets = sizes_to_offsets(column.value_lengths().to_numpy()).tolist()
        return [elements[start:end] for start, end in pairwise(offsets)]

    names = batch.schema.names
    return (dict(zip(names, row)) for row in zip(*map(column_to_list, batch.columns)))


def _winnowed_seeds(
    words: HashedWords, size: int, window: int, slice_id: int | None
) -> tuple[np.ndarray, ...]:
    """Return the hash, row and location of the minimizer of each window contained in a single text."""
    kmers = hash_ngrams(words.hashes, size)
    is_eligible = np.ones(len(words.hashes), bool)
    tail_lengths = np.minimum(np.diff(words.bounds), size + window - 2)
    is_eligible[concat_ranges(words.bounds[1:] - tail_lengths, tail_lengths)] = False
    if window > 1:
        selected = minimizers(kmers, window)
        selected = selected[is_eligible[: len(selected)]]
        selected = selected.compress(is_run_start(selected))
        # Minimizers skew toward small values, so rehash them to spread them across their slice's buckets.
        seeds = mix64(kmers[selected]) >> SLICE_BITS | _slice_start(0)
    else:
        if slice_id is not None:
            is_eligible[: len(kmers)] &= (
                kmers - _slice_start(slice_id) < 2**64 // SEED_SLICES
            )
        selected = np.flatnonzero(is_eligible)
        seeds = kmers[selected]

    counts = np.diff(np.searchsorted(selected, words.bounds))
    locations = (
        selected - np.repeat(words.bounds[:-1], counts)
    ) << 32 | words.byte_offsets[selected]
    return seeds.view(np.int64), np.repeat(np.arange(len(counts)), counts), locations


def _slice_start(slice_id: int) -> int:
    """Return a slice's first hash as an unsigned integer. Like buckets, slices are ordered by signed hash."""
    return slice_id << (64 - SLICE_BITS) ^ 2**63


def _stable_sort(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return stable `argsort` indices and the sorted hashes.

    Sorting the leading bits packed with the indices is faster and leaves few elements to reorder.
    """
    index_mask = (1 << len(hashes).bit_length()) - 1
    order = hashes & ~index_mask | np.arange(len(hashes))
    order.sort()
    order &= index_mask
    sorted_hashes = hashes[order]
    if (sorted_hashes[:-1] <= sorted_hashes[1:]).all():
        return order, sorted_hashes
    fixup_order = np.argsort(sorted_hashes, kind="stable")
    return order[fixup_order], sorted_hashes[fixup_order]


def _is_duplicate(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once in a sorted array."""
    is_first = is_run_start(sorted_values)
    return ~(is_first & np.roll(is_first, -1))


def _sort_pairs_by_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort two parallel index arrays by key."""
    pairs = np.sort(keys << 32 | values)
    return pairs >> 32, pairs & LOW_32_BITS_MASK


def _pack_row_positions(lists: pa.Array, values: pa.Array) -> np.ndarray:
    """Pack each list element's row index into the high 32 bits of its value, so all rows can be searched at once."""
    return pc.list_parent_indices(lists).to_numpy() << 32 | values.to_numpy()


def _extends_past_long_chain(
    starts: np.ndarray, ends: np.ndarray, long_starts: np.ndarray, long_ends: np.ndarray
) -> np.ndarray:
    """Flag chains that overlap and extend past a long chain, whose source may have matched their remaining seeds."""
    return (_max_span_end(long_starts, long_ends, ends - 1) > starts) & (
        _max_span_end(long_starts, long_ends, starts) < ends
    )


def _max_span_end(
    starts: np.ndarray, ends: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the maximum end of the spans starting at or before each position, or 0 if there are none."""
    order = np.argsort(starts)
    return np.maximum.accumulate(np.append(0, ends[order]))[
        np.searchsorted(starts[order], positions, "right")
    ]
