"""Language-model scoring by online logistic context mixing.

Text is predicted bit by bit. Each predictor looks up the logit of the next bit in a table, using a
different context: the last few bytes or the current word prefix. The logits are combined using gated
weights, and an adaptive probability map refines the result. The tables are built from counts over the whole
training corpus. The weights and the map are updated online for each document, always after predicting,
so a score is a true probability and is independent of the other documents being scored.

Every context has its own entries, so the table grows with the corpus. Entries for frequent contexts are
broadcast. The rest stay in a DataFrame, where each chunk of documents looks up its distinct keys once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, log10, shiftright

from martwright.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct,
    sliding_uint64_view,
    is_run_start,
    sizes_to_offsets,
)
from martwright.llm.batches import (
    MEGABYTE,
    iter_sorted_groups,
    text_chunks,
    to_utf8_bytes,
)
from martwright.llm.blocks import (
    PAYLOAD_SCHEMA,
    block_chunks,
    bucket_column,
    hashes_to_buckets,
    packed,
    assign_text_blocks,
    unpacked,
)
from martwright.llm.corpus import materialized, plain_texts
from martwright.llm.unigrams import find_frequency_cutoff

ORDERS = (2, 4)
PREDICTORS = len(ORDERS) + 1
INITIAL_HISTORY = b" " * 8
END_BYTE = b"\n"
BYTE_NORMALISATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5).lower()

# A key is a 56-bit hash of the predictor and its context, followed by the next byte.
CONTEXT_MASK = -256
PREDICTOR_SALTS = (0x2001 << 48, 0x2002 << 48, 0)
# Key + packed logits + priority.
ENTRY_BYTES = 8 + 8 + 1
# Masks selecting the packed logits that two keys share, indexed by the XOR of the keys.
SHARED_LOGIT_MASKS = np.array(
    [256 ** min(9 - xor.bit_length(), 8) - 1 for xor in range(257)], np.uint64
).view(np.int64)
PRIOR_COUNT = 0.4
LOGIT_UNIT = 1 / 12
CHUNK_BYTES = MEGABYTE
MAX_BUFFERED_COUNTS = 1 << 21
BUCKET_ENTRIES = 1 << 20
# Aggregate counts in one bucket per megabyte of text, which bounds bucket size even if every key is unique.
COUNT_BUCKETS_PER_BLOCK = 4
MIN_SLOT_BITS = 9
# Batch sizes for key generation and mixing, small enough to fit in the CPU cache.
KEY_BATCH_BYTES = 1 << 14
MIX_BATCH_BYTES = 1 << 12

# Weights are gated by the bit's position in its byte and the byte's position in its word, capped at NUM_GATES - 1.
NUM_GATES = 4
GATE_INDICATORS = np.eye(NUM_GATES, dtype=np.float32)
INITIAL_WEIGHTS = (0.4, 0.45, 0.35)
MIXER_RATE = 0.007
MAX_WEIGHT_STEP = 0.1
MAX_LOGIT = 11.9
MIN_PROBABILITY = 1e-7
# The adaptive map stores one correction per bucket, selected by the floor of the mixed logit.
MAP_BUCKETS = 24
MAP_RATE = 0.000625
# Steps start small and double in size, so the model also adapts to short texts.
FIRST_STEP_BYTES = 32
STEP_BYTES = 256


@dataclass(frozen=True)
class ContextModel:
    """A sorted lookup table from each key to the logits of its byte's eight bits, packed as signed bytes.

    Keys with higher `priorities` are faster to look up; priorities do not affect scores.
    `overflow` holds the `key` and `logits` of any contexts that are not kept in memory.
    """

    keys: np.ndarray
    logits: np.ndarray
    overflow: DataFrame | None = None
    priorities: np.ndarray | None = None

    @classmethod
    def of(
        cls,
        keys: pa.Array,
        logits: pa.Array,
        overflow: DataFrame | None = None,
        priorities: pa.Array | None = None,
    ) -> ContextModel:
        """Build a model from the given entries, sorting and deduplicating them by key."""
        keys, logits = keys.to_numpy(), logits.to_numpy()
        order = np.argsort(keys)
        order = order[is_run_start(keys[order])]
        return cls(
            keys[order],
            logits[order],
            overflow,
            None if priorities is None else priorities.to_numpy()[order],
        )

    def bits(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the code length of each text in bits. The texts must already be normalised."""
        if self.overflow is None:
            return _compute_code_lengths(texts, self)
        missing = self.missing_keys(texts)
        contexts_df = self.overflow.sparkSession.createDataFrame(
            pa.table({"context": distinct(missing & CONTEXT_MASK)})
        )
        overflow_entries = self.overflow.join(
            contexts_df, _context_key() == col("context"), "semi"
        ).toArrow()
        return _compute_code_lengths(
            texts, self, ContextModel.of(*overflow_entries.columns).look_up(missing)
        )

    def missing_keys(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the sorted, distinct keys needed to score `texts` whose contexts are not in memory."""
        symbols, _ = _Symbols.of(texts, spare_bytes=STEP_BYTES)
        keys = distinct(
            np.concatenate(
                [keys[self._probe(keys)[1]] for _, _, keys in symbols.keys()]
            )
        )
        return keys[self._nearest(keys)[1] > 255]

    def look_up(
        self, keys: np.ndarray, overflow_logits: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each key's packed logits, with 0 for unseen contexts and for bits that follow an unseen prefix.

        `overflow_logits` supplies the logits for keys whose contexts are not in memory.
        """
        logits, xor_distances = self._nearest(keys)
        logits &= SHARED_LOGIT_MASKS.take(np.minimum(xor_distances, 256).view(np.int64))
        if overflow_logits is not None:
            logits[xor_distances > 255] = overflow_logits
        return logits

    def logits_of(
        self, symbols: _Symbols, overflow_logits: np.ndarray | None = None
    ) -> np.ndarray:
        """Return packed logits indexed by (predictor, byte). Only hash table misses need a sort and binary search."""
        logits = np.empty((PREDICTORS, len(symbols.values)), np.int64)
        miss_indices = []
        miss_keys = []
        for predictor, batch_slice, keys in symbols.keys():
            logits[predictor, batch_slice], misses = self._probe(keys)
            miss_indices.append(
                misses + (predictor * len(symbols.values) + batch_slice.start)
            )
            miss_keys.append(keys[misses])
        unique_keys, inverse = np.unique(np.concatenate(miss_keys), return_inverse=True)
        logits.put(
            np.concatenate(miss_indices),
            self.look_up(unique_keys, overflow_logits).take(inverse),
        )
        return logits

    @cached_property
    def _slot_table(self) -> np.ndarray:
        """A hash table with one (key, logits) pair per slot. On collision, the highest-priority key is kept."""
        table = np.zeros(
            (1 << max(len(self.keys).bit_length(), MIN_SLOT_BITS), 2), np.int64
        )
        # An empty slot must hold a key that hashes to another slot, so that it never matches.
        table[0, 0] = 1
        order = (
            np.arange(len(self.keys))
            if self.priorities is None
            else np.argsort(self.priorities, kind="stable")
        )
        for batch_indices in np.split(
            order, range(KEY_BATCH_BYTES, len(order), KEY_BATCH_BYTES)
        ):
            keys = self.keys[batch_indices]
            table[_hash_to_slots(keys, len(table))] = np.stack(
                [keys, self.logits[batch_indices]], axis=1
            )
        return table

    def _probe(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits in each key's hash slot and the indices of the keys that missed."""
        slot_entries = self._slot_table.take(
            _hash_to_slots(keys, len(self._slot_table)), axis=0, mode="clip"
        )
        return slot_entries[:, 1], np.flatnonzero(slot_entries[:, 0] != keys)

    def _nearest(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits of each key's longest-prefix match and the XOR distance to that match."""
        if not len(self.keys):
            return np.zeros_like(keys), np.full(len(keys), 256, np.uint64)
        indices = np.searchsorted(self.keys, keys)
        left_xor, right_xor = (
            (self.keys.take(idx, mode="clip") ^ keys).view(np.uint64)
            for idx in (indices - 1, indices)
        )
        return self.logits.take(
            indices - (left_xor < right_xor), mode="clip"
        ), np.minimum(left_xor, right_xor)


def train_context_model(training: DataFrame, table_bits: int = 17) -> ContextModel:
    """Train a model by counting every byte of the training documents under each context.

    At most 192 * 2 ** table_bits bytes of the model are held in memory and broadcast. The rest stays in a DataFrame,
    so `table_bits` does not affect scores. With no training documents, every bit starts at probability 0.5.
    """
    texts_df, block_count = assign_text_blocks(plain_texts(training))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _build_count_payloads(batches, block_count * COUNT_BUCKETS_PER_BLOCK)

    entries_df = materialized(
        texts_df.select("text")
        .mapInArrow(count_partition, PAYLOAD_SCHEMA)
        .drop("sender")
        .repartition("receiver")
        .sortWithinPartitions("receiver")
        .mapInArrow(
            _build_model_entries,
            "key long, logits long, priority byte, occurrences long",
        )
    )
    cutoff = find_frequency_cutoff(entries_df, 192 * 2**table_bits // ENTRY_BYTES)
    is_frequent = col("occurrences") > cutoff
    keys, logits, priorities = (
        entries_df.filter(is_frequent).drop("occurrences").toArrow().columns
    )
    overflow_df = entries_df.filter(~is_frequent).select("key", "logits")
    return ContextModel.of(keys, logits, overflow_df if cutoff else None, priorities)


def context_mixing_scores(documents: DataFrame, model: ContextModel) -> DataFrame:
    """Score each document, returning `doc_id`, `n_bytes`, `bits`, `bits_per_byte` and `score` (log10 probability).

    The full text is scored after `normalise_text`, so an empty or null text is scored as a single end byte
    and identical texts get identical scores. Rows with a null id are dropped, and duplicate ids are scored once.
    Other columns are ignored, and empty input produces an empty result.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        replace(model, overflow=None)
    )
    texts_df = plain_texts(documents)
    output_schema = "doc_id long, n_bytes long, bits double"

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _score_chunk(chunk, broadcast_model.value)
            for chunk in text_chunks(batches, 2 * CHUNK_BYTES)
        )

    def build_lookup_requests(key: tuple, block: pa.Table) -> pa.Table:
        """Request each chunk's missing keys. The sender id packs the block (high 32 bits) and chunk (low 32 bits)."""
        payloads = []
        for sender, chunk in enumerate(
            block_chunks(block, 2 * CHUNK_BYTES), key[0].as_py() << 32
        ):
            keys = broadcast_model.value.missing_keys(
                [normalise_text(text) for text in to_utf8_bytes(chunk["text"])]
            )
            payloads.append(
                packed(sender, hashes_to_buckets(keys, bucket_count), [keys])
            )
        return pa.concat_tables(payloads)

    def score_block(key: tuple, block: pa.Table, responses: pa.Table) -> pa.Table:
        scores = []
        for receiver, chunk in enumerate(
            block_chunks(block, 2 * CHUNK_BYTES), key[0].as_py() << 32
        ):
            (logits,), _ = unpacked(
                responses.filter(pc.equal(responses["receiver"], receiver)).sort_by(
                    "sender"
                ),
                1,
            )
            scores.append(_score_chunk(chunk, broadcast_model.value, logits))
        return pa.Table.from_batches(scores)

    if model.overflow is None:
        scored_df = texts_df.mapInArrow(score_partition, output_schema)
    else:
        texts_df, block_count = assign_text_blocks(texts_df)
        texts_by_block = texts_df.groupBy("block")
        bucket_count = max(block_count, model.overflow.count() // BUCKET_ENTRIES)
        entries_by_bucket = model.overflow.withColumn(
            "bucket", bucket_column("key", bucket_count)
        ).groupBy("bucket")
        requests_by_bucket = texts_by_block.applyInArrow(
            build_lookup_requests, PAYLOAD_SCHEMA
        ).groupBy("receiver")
        responses_df = materialized(
            requests_by_bucket.cogroup(entries_by_bucket).applyInArrow(
                _lookup_bucket_logits, PAYLOAD_SCHEMA
            )
        )
        responses_by_block = responses_df.withColumn(
            "block", shiftright("receiver", 32)
        ).groupBy("block")
        scored_df = materialized(
            texts_by_block.cogroup(responses_by_block).applyInArrow(
                score_block, output_schema
            )
        )
    bits = col("bits")
    return scored_df.withColumns(
        {"bits_per_byte": bits / col("n_bytes"), "score": -bits * log10(lit(2.0))}
    )


def normalise_text(text: bytes) -> bytes:
    """Lowercase ASCII letters, trim and collapse whitespace, and append the end byte."""
    text = text.translate(BYTE_NORMALISATION_TABLE).strip()
    while len(collapsed := text.replace(b"  ", b" ")) < len(text):
        text = collapsed
    return text + END_BYTE


@dataclass(frozen=True)
class _Symbols:
    """Bytes to predict, each with its eight-byte history and the length of the word prefix in that history."""

    values: np.ndarray
    histories: np.ndarray
    word_lengths: np.ndarray

    @classmethod
    def of(
        cls, texts: Sequence[bytes], spare_bytes: int = 0
    ) -> tuple[_Symbols, np.ndarray]:
        """Concatenate the texts, each preceded by `INITIAL_HISTORY`, and return the symbols and text offsets."""
        data = INITIAL_HISTORY.join([b"", *texts, b" " * spare_bytes])
        values = np.frombuffer(data, np.uint8)
        history_size = len(INITIAL_HISTORY)
        is_word_byte = values != ord(" ")
        in_word = np.ones(len(data) - history_size, bool)
        word_lengths = np.zeros(len(data) - history_size, np.uint8)
        for lag in range(1, history_size):
            in_word &= is_word_byte[history_size - lag : -lag]
            word_lengths += in_word.view(np.uint8)
        text_offsets = sizes_to_offsets([len(text) + history_size for text in texts])
        return (
            cls(values[history_size:], sliding_uint64_view(data)[:-1], word_lengths),
            text_offsets,
        )

    @classmethod
    def without_blanks(cls, texts: Sequence[bytes]) -> _Symbols:
        """Build symbols for the texts, excluding the padding between them."""
        symbols, text_offsets = cls.of(texts)
        is_text = np.ones(text_offsets[-1], bool)
        is_text[text_offsets[1:, None] - 1 - np.arange(len(INITIAL_HISTORY))] = False
        return cls(*(column[is_text] for column in vars(symbols).values()))

    def keys(self) -> Iterator[tuple[int, slice, np.ndarray]]:
        """Yield (predictor, batch slice, keys) for each batch and predictor, with one key per byte."""
        for start in range(0, len(self.values), KEY_BATCH_BYTES):
            batch_slice = slice(start, start + KEY_BATCH_BYTES)
            histories = np.ascontiguousarray(self.histories[batch_slice])
            values = self.values[batch_slice].astype(np.int64)
            shifts = (
                *(64 - 8 * order for order in ORDERS),
                56 - 8 * self.word_lengths[batch_slice],
            )
            for predictor, (shift, salt) in enumerate(zip(shifts, PREDICTOR_SALTS)):
                keys = histories >> shift
                keys |= salt
                keys *= GOLDEN_RATIO_64
                keys = keys.view(np.int64)
                keys &= CONTEXT_MASK
                keys |= values
                yield predictor, batch_slice, keys


class _Mixers:
    """Online learning state for a batch of documents, each with its own gated weights and adaptive map."""

    def __init__(self, doc_count: int) -> None:
        self.weights = np.empty((PREDICTORS, doc_count, NUM_GATES, 8), np.float32)
        self.weights[:] = np.reshape(INITIAL_WEIGHTS, (-1, 1, 1, 1))
        self.corrections = np.zeros((doc_count, MAP_BUCKETS), np.float32)
        self.first_gates = np.arange(doc_count)[:, None] * NUM_GATES
        self.first_buckets = (
            np.arange(doc_count, dtype=np.int32)[:, None, None] * MAP_BUCKETS
        )
        self.workspace = _allocate_aligned_floats(
            (PREDICTORS + 3) * MIX_BATCH_BYTES * 8
        )

    def predict_then_learn(
        self,
        inputs: np.ndarray,
        values: np.ndarray,
        word_lengths: np.ndarray,
        tail_sizes: Sequence[int] = (),
    ) -> np.ndarray:
        """Predict one step for the leading documents, update their state, and return their log2 probabilities.

        `inputs` is indexed by (predictor, document, byte, bit). `tail_sizes` gives the bytes remaining in the
        documents that end during this step, which must come last.
        """
        doc_count, step_size = values.shape
        gates = np.minimum(word_lengths, NUM_GATES - 1, dtype=np.intp)
        weight_rows = (self.weights[:, :doc_count] * LOGIT_UNIT).reshape(
            PREDICTORS, -1, 8
        )
        row_indices = self.first_gates[:doc_count] + gates
        bits = np.unpackbits(values).reshape(doc_count, step_size, 8)
        gradients = np.empty((PREDICTORS, doc_count, 8, NUM_GATES), np.float32)
        log_probs = np.empty(doc_count, np.float32)
        map_errors = []
        first_ending_doc = doc_count - len(tail_sizes)
        docs_per_batch = MIX_BATCH_BYTES // step_size
        for start in range(0, doc_count, docs_per_batch):
            end = min(start + docs_per_batch, doc_count)
            buffers = self.workspace[
                : (PREDICTORS + 3) * (end - start) * step_size * 8
            ].reshape(-1, end - start, step_size, 8)
            batch_inputs = buffers[:PREDICTORS]
            errors = buffers[-3]
            scratch = buffers[-2]
            int_scratch = buffers[-1].view(np.int32)
            batch_inputs[:] = inputs[:, start:end]
            corrections = self.corrections[start:end]

            logits = _mix_logits(
                batch_inputs, weight_rows, row_indices[start:end], errors, scratch
            )
            int_scratch[:] = np.add(logits, MAP_BUCKETS // 2, out=scratch)
            buckets = np.add(
                int_scratch, self.first_buckets[: end - start], out=int_scratch
            ).astype(np.intp)
            logits += corrections.take(buckets, mode="wrap", out=scratch)
            scratch[:] = bits[start:end]
            np.subtract(scratch, _sigmoid_in_place(logits), out=errors)

            batch_inputs *= errors
            np.matmul(
                batch_inputs.mT,
                GATE_INDICATORS.take(gates[start:end], 0, mode="clip"),
                out=gradients[:, start:end],
            )
            errors_f64 = buffers[-2:].ravel().view(np.float64)
            errors_f64[:] = errors.ravel()
            map_errors.append(
                np.bincount(buckets.ravel(), errors_f64, corrections.size)
            )

            probs = np.subtract(
                1 + MIN_PROBABILITY, np.abs(errors, out=errors), out=errors
            )
            for doc_index in range(max(start, first_ending_doc), end):
                probs[doc_index - start, tail_sizes[doc_index - first_ending_doc] :] = 1
            np.add.reduce(
                np.log2(probs, out=probs), axis=(1, 2), out=log_probs[start:end]
            )
        weight_updates = gradients.mT * MIXER_RATE * LOGIT_UNIT
        self.weights[:, :doc_count] += weight_updates.clip(
            -MAX_WEIGHT_STEP, MAX_WEIGHT_STEP
        )
        self.corrections[:doc_count] += MAP_RATE * np.concatenate(map_errors).reshape(
            doc_count, -1
        )
        return log_probs


def _allocate_aligned_floats(size: int) -> np.ndarray:
    """Allocate an uninitialised, cache-aligned float32 array, so that SIMD loads never span two cache lines."""
    buffer = np.empty(size + 16, np.float32)
    return buffer[-buffer.ctypes.data % 64 // 4 :][:size]


def _mix_logits(
    inputs: np.ndarray,
    weights: np.ndarray,
    row_indices: np.ndarray,
    out: np.ndarray,
    scratch: np.ndarray,
) -> np.ndarray:
    """Compute the clipped weighted sum of the predictors' inputs, using the weights at `row_indices`."""
    np.multiply(weights[0].take(row_indices, 0, out, "clip"), inputs[0], out=out)
    for predictor in range(1, PREDICTORS):
        out += np.multiply(
            weights[predictor].take(row_indices, 0, scratch, "clip"),
            inputs[predictor],
            out=scratch,
        )
    return out.clip(-MAX_LOGIT, MAX_LOGIT, out=out)


def _sigmoid_in_place(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities in place."""
    odds_against = np.exp(np.negative(logits, out=logits), out=logits)
    return np.divide(1, np.add(1, odds_against, out=logits), out=logits)


def _context_key() -> Column:
    return col("key").bitwiseAND(CONTEXT_MASK)


def _hash_to_slots(keys: np.ndarray, slot_count: int) -> np.ndarray:
    """Hash keys into `slot_count` slots (a power of two). Keys sharing a context get nearby slots but never collide."""
    slots = (keys.view(np.uint64) >> (65 - slot_count.bit_length())).view(np.int64)
    slots ^= keys & ~CONTEXT_MASK
    return slots


def _lookup_bucket_logits(
    key: tuple, questions: pa.Table, entries: pa.Table
) -> pa.Table:
    """Look up the logits for the keys sent to one bucket, preserving each sender's request order."""
    questions = questions.sort_by("sender")
    (keys,), sizes = unpacked(questions, 1)
    logits = ContextModel.of(entries["key"], entries["logits"]).look_up(keys)
    return packed(
        key[0].as_py(), np.repeat(questions["sender"].to_numpy(), sizes), [logits]
    )


def _score_chunk(
    chunk: pa.RecordBatch,
    model: ContextModel,
    overflow_logits: np.ndarray | None = None,
) -> pa.RecordBatch:
    texts = [normalise_text(text) for text in to_utf8_bytes(chunk["text"])]
    sizes = [len(text) for text in texts]
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_bytes": sizes,
            "bits": _compute_code_lengths(texts, model, overflow_logits),
        }
    )


def _compute_code_lengths(
    texts: Sequence[bytes],
    model: ContextModel,
    overflow_logits: np.ndarray | None = None,
) -> np.ndarray:
    """Return each text's code length in bits. `overflow_logits` holds the logits for `model.missing_keys(texts)`."""
    symbols, text_offsets = _Symbols.of(texts, spare_bytes=STEP_BYTES)
    sizes = np.diff(text_offsets) - len(INITIAL_HISTORY)
    longest_first = np.argsort(-sizes, kind="stable")
    logits = model.logits_of(symbols, overflow_logits)
    code_lengths = np.zeros(len(texts))
    code_lengths[longest_first] = _compute_code_lengths_batched(
        symbols, logits, text_offsets[longest_first], sizes[longest_first]
    )
    return code_lengths


def _compute_code_lengths_batched(
    symbols: _Symbols, logits: np.ndarray, text_offsets: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute code lengths for all texts in lockstep. The texts must be sorted by descending length."""
    value_windows, word_length_windows, logit_windows = (
        sliding_window_view(column, STEP_BYTES)
        for column in (symbols.values, symbols.word_lengths, logits.ravel())
    )
    predictor_offsets = np.arange(PREDICTORS)[:, None] * len(symbols.values)
    mixers = _Mixers(len(sizes))
    code_lengths = np.zeros(len(sizes))
    position = 0
    active_count = np.count_nonzero(sizes)
    while active_count:
        step_size = min(max(position, FIRST_STEP_BYTES), STEP_BYTES)
        starts = text_offsets[:active_count] + position
        next_active_count = np.count_nonzero(
            sizes[:active_count] > position + step_size
        )
        inputs = logit_windows[predictor_offsets + starts, :step_size][..., None].view(
            np.int8
        )
        values = value_windows[starts, :step_size]
        word_lengths = word_length_windows[starts, :step_size]
        tail_sizes = (sizes[next_active_count:active_count] - position).tolist()
        code_lengths[:active_count] -= mixers.predict_then_learn(
            inputs, values, word_lengths, tail_sizes
        )
        position = position + step_size
        active_count = next_active_count
    return code_lengths


def _build_count_payloads(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack a partition's keys and counts into per-bucket payloads. Keys sharing a context go to the same bucket."""
    for keys, counts in _count_keys(batches):
        yield from packed(
            0, hashes_to_buckets(keys, buckets), [keys, counts]
        ).to_batches()


def _count_keys(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a partition's sorted keys and partial counts, flushing whenever the buffer grows too large."""
    buffer: list[tuple[np.ndarray, np.ndarray]] = []
    for chunk in text_chunks(batches, CHUNK_BYTES):
        symbols = _Symbols.without_blanks(
            [normalise_text(text) for text in to_utf8_bytes(chunk["text"])]
        )
        keys_by_predictor = np.empty((PREDICTORS, len(symbols.values)), np.int64)
        for predictor, batch_slice, keys in symbols.keys():
            keys_by_predictor[predictor, batch_slice] = keys
        for keys in keys_by_predictor:
            keys.sort()
            run_starts = np.flatnonzero(is_run_start(keys))
            buffer.append((keys[run_starts], np.diff(run_starts, append=len(keys))))
        if sum(len(keys) for keys, _ in buffer) > MAX_BUFFERED_COUNTS:
            buffer = [_merge_counts(buffer)]
            if len(buffer[0][0]) > MAX_BUFFERED_COUNTS // 2:
                yield buffer.pop()
    if buffer:
        yield _merge_counts(buffer)


def _merge_counts(
    partial_counts: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted (keys, counts) pairs, summing the counts by key."""
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    run_starts = np.flatnonzero(is_run_start(keys[order]))
    return keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)


def _build_model_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate a stream of count payloads, sorted by bucket, into model entries."""
    for payloads in iter_sorted_groups(batches, ["receiver"]):
        (keys, counts), _ = unpacked(pa.Table.from_batches([payloads]), 2)
        yield _build_context_entries(*_merge_counts([(keys, counts)]))


def _build_context_entries(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Build one entry per key, with the logit that each bit of its byte is 1 given the context and preceding bits."""

    def sum_by_prefix(values: np.ndarray, suffix_bits: int) -> np.ndarray:
        run_starts = np.flatnonzero(is_run_start(keys >> suffix_bits))
        return np.repeat(
            np.add.reduceat(values, run_starts), np.diff(run_starts, append=len(keys))
        )

    logits = np.empty((len(keys), 8), np.int8)
    for bit in range(8):
        one_counts = sum_by_prefix(counts * (keys >> bit & 1), bit + 1)
        log_odds = np.log(
            (one_counts + PRIOR_COUNT)
            / (sum_by_prefix(counts, bit + 1) - one_counts + PRIOR_COUNT)
        )
        logits[:, 7 - bit] = np.rint(log_odds / LOGIT_UNIT).clip(-127, 127)
    return pa.record_batch(
        {
            "key": keys,
            "logits": logits.view(np.int64).ravel(),
            "priority": np.log2(counts).astype(np.int8),
            "occurrences": sum_by_prefix(counts, 8),
        }
    )
