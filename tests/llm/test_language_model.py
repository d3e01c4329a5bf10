"""Test the unigram baseline against a brute-force reference, and context mixing against probability model invariants."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm import context_mixing, queries
from martwright.llm.context_mixing import (
    context_mixing_scores,
    normalise_text,
    train_context_model,
)
from martwright.llm.unigrams import compute_unigram_scores
from tests.llm.support import (
    collect_by_id,
    documents,
    make_messy_documents,
    generate_text,
    read_shared_column,
)
from tests.support import assert_same_rows, get_shared_tables_dir

TRAINING_TEXTS = {seed: generate_text(seed, 300) for seed in range(40)}
EDGE_CASE_TEXTS = {
    -1: None,
    100: "",
    101: " \t\n",
    102: "KA Ka\x0bka\x0cÖR ör\xa0ka \x1c\0",
}
EDGE_CASE_TEXTS |= {103: generate_text(7, 60_000), 104: "x" * 9000}


def expected_unigram_rows(texts, training_texts):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(
        token for text in training_texts.values() for token in tokenize(text)
    )
    total = counts.total()
    return [
        (
            doc_id,
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokenize(text)
            ),
        )
        for doc_id, text in texts.items()
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_context_model(documents(spark, TRAINING_TEXTS), table_bits=14)


@pytest.mark.parametrize(
    "broadcast_words, training",
    [(20, TRAINING_TEXTS), (10**6, TRAINING_TEXTS), (20, {})],
)
def test_unigram_scores(spark, broadcast_words, training):
    scores_df = compute_unigram_scores(
        make_messy_documents(spark, TRAINING_TEXTS | EDGE_CASE_TEXTS),
        documents(spark, training),
        broadcast_words,
    )
    assert_same_rows(
        scores_df, expected_unigram_rows(TRAINING_TEXTS | EDGE_CASE_TEXTS, training)
    )


@pytest.mark.parametrize("prefix", [b"", b"kalo m", generate_text(1, 200).encode()])
def test_next_byte_probabilities_sum_to_one(model, prefix):
    prefix_bits = model.bits([prefix])[0] if prefix else 0
    extended_bits = model.bits([prefix + bytes([byte]) for byte in range(256)])
    assert np.exp2(prefix_bits - extended_bits).sum() == pytest.approx(1, abs=1e-3)


def test_unseen_in_domain_text_costs_fewer_bits_than_scrambled_text(model):
    text = generate_text(999, 400).encode()
    scrambled = bytes(random.Random(0).sample(text, len(text)))
    bits_per_byte, scrambled_bits_per_byte = model.bits([text, scrambled]) / len(text)
    assert bits_per_byte < 2.4 and scrambled_bits_per_byte > 2 * bits_per_byte


def test_online_learning_reduces_bits_for_out_of_domain_text(model, monkeypatch):
    texts = [b"qzj xwq " * 800]
    adaptive_bits = model.bits(texts)
    monkeypatch.setattr(context_mixing, "MIXER_RATE", 0)
    map_only_bits = model.bits(texts)
    monkeypatch.setattr(context_mixing, "MAP_RATE", 0)
    assert adaptive_bits < map_only_bits < model.bits(texts)


def test_training_ignores_partitioning_and_duplicate_rows(spark, model):
    retrained_model = train_context_model(
        make_messy_documents(spark, TRAINING_TEXTS).repartition(5), table_bits=14
    )
    assert np.array_equal(retrained_model.logits, model.logits)


def test_score_depends_only_on_document_text(spark, model):
    texts = TRAINING_TEXTS | EDGE_CASE_TEXTS
    scores = collect_by_id(
        context_mixing_scores(make_messy_documents(spark, texts), model)
    )
    assert set(scores) == set(texts)
    for doc_id, text in texts.items():
        normalised = normalise_text((text or "").encode())
        (bits,) = model.bits([normalised])
        assert scores[doc_id][1:] == pytest.approx(
            (len(normalised), bits, bits / len(normalised), -bits * math.log10(2))
        )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    empty_df = documents(spark, {})
    untrained_model = train_context_model(empty_df, table_bits=10)
    assert context_mixing_scores(
        documents(spark, {1: "abc"}), untrained_model
    ).first().bits == pytest.approx(32)
    assert (
        context_mixing_scores(empty_df, untrained_model).isEmpty()
        and compute_unigram_scores(empty_df, empty_df).isEmpty()
    )


def test_baseline_and_held_out_scores_on_shared_corpus(spark):
    texts = read_shared_column("sf0.001", "documents", "text")
    training_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    }
    scores_df = queries.context_mixing_scores(spark, get_shared_tables_dir("sf0.001"))
    baseline_df = scores_df.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    assert_same_rows(baseline_df, expected_unigram_rows(texts, training_texts))
    held_out = collect_by_id(scores_df.filter("held_out"))
    assert set(held_out) == set(texts) - set(training_texts)
    assert np.median([row.bits_per_byte for row in held_out.values()]) < 2.5


def test_scores_are_independent_of_broadcast_size(spark, model):
    small_model = train_context_model(documents(spark, TRAINING_TEXTS), table_bits=6)
    texts = {1: generate_text(999, 400), 2: TRAINING_TEXTS[3], 3: "qzj xwq", 4: ""}
    normalised = [normalise_text(text.encode()) for text in texts.values()]
    scores = collect_by_id(context_mixing_scores(documents(spark, texts), small_model))
    assert [scores[doc_id].bits for doc_id in texts] == pytest.approx(
        model.bits(normalised)
    )
    assert small_model.bits(normalised) == pytest.approx(model.bits(normalised))
    assert 0 < small_model.keys.nbytes + small_model.logits.nbytes <= 192 * 2**6


def test_model_has_one_entry_per_context_and_next_byte(model):
    seen = set()
    for text in TRAINING_TEXTS.values():
        padded = b" " * 8 + normalise_text(text.encode())
        for position in range(8, len(padded)):
            word_start = max(padded.rindex(b" ", 0, position), position - 8)
            seen.update(
                enumerate(
                    padded[start : position + 1]
                    for start in (position - 2, position - 4, word_start)
                )
            )
    assert len(model.logits) == len(seen)


def test_adaptive_map_learns_from_every_byte_in_a_step():
    values = np.eye(
        context_mixing.STEP_BYTES + 1, context_mixing.STEP_BYTES, dtype=np.uint8
    )
    mixers = context_mixing._Mixers(len(values))
    inputs = np.zeros((context_mixing.PREDICTORS, *values.shape, 8), np.float32)
    mixers.predict_then_learn(inputs, values, np.zeros_like(values))
    *one_hot_sums, all_zeros_sum = mixers.corrections.reshape(len(values), -1).sum(
        axis=1
    )
    assert min(one_hot_sums) > all_zeros_sum


def test_online_learning_reduces_bits_for_short_text(model, monkeypatch):
    texts = [b"qzj xwq " * 30]
    adaptive_bits = model.bits(texts)
    monkeypatch.setattr(context_mixing, "MIXER_RATE", 0)
    monkeypatch.setattr(context_mixing, "MAP_RATE", 0)
    assert adaptive_bits < model.bits(texts)


def test_keys_missing_from_broadcast_are_deduplicated(spark):
    small_model = train_context_model(documents(spark, TRAINING_TEXTS), table_bits=6)
    text = normalise_text(generate_text(999, 400).encode())
    missing_keys = small_model.missing_keys([text] * 50)
    assert (
        0
        < len(set(missing_keys))
        == len(missing_keys)
        == len(small_model.missing_keys([text] * 2))
    )


def test_each_chunk_of_a_block_receives_its_own_lookup_results(
    spark, model, monkeypatch
):
    monkeypatch.setattr(context_mixing, "CHUNK_BYTES", 2000)
    texts = TRAINING_TEXTS | EDGE_CASE_TEXTS
    small_model = train_context_model(documents(spark, TRAINING_TEXTS), table_bits=6)
    scores = collect_by_id(
        context_mixing_scores(make_messy_documents(spark, texts), small_model)
    )
    expected = model.bits(
        [normalise_text((text or "").encode()) for text in texts.values()]
    )
    assert [scores[doc_id].bits for doc_id in texts] == pytest.approx(expected)
    assert context_mixing_scores(documents(spark, {}), small_model).isEmpty()


def test_most_in_memory_keys_are_found_without_a_search(model, monkeypatch):
    search_sizes = []
    original_nearest = context_mixing.ContextModel._nearest

    def spy_nearest(self, keys):
        search_sizes.append(len(keys))
        return original_nearest(self, keys)

    monkeypatch.setattr(context_mixing.ContextModel, "_nearest", spy_nearest)
    texts = [normalise_text(text.encode()) for text in TRAINING_TEXTS.values()]
    for lookup_fn in (model.bits, model.missing_keys):
        search_sizes.clear()
        lookup_fn(texts)
        assert sum(search_sizes) < len(model.keys) / 2


@pytest.mark.parametrize("entries", [0, 1, 500, None])
def test_hash_table_lookup_matches_search(model, entries):
    partial_model = context_mixing.ContextModel(
        model.keys[:entries], model.logits[:entries]
    )
    # The random bytes are synthetic noise.
    symbols, _ = context_mixing._Symbols.of(
        [generate_text(7, 9000).encode(), random.Random(0).randbytes(3000)]
    )
    logits = partial_model.logits_of(symbols)
    for predictor, span, keys in symbols.keys():
        assert np.array_equal(logits[predictor, span], partial_model.look_up(keys))


def test_empty_hash_slot_does_not_match_a_key():
    untrained_model = context_mixing.ContextModel(
        np.empty(0, np.int64), np.empty(0, np.int64)
    )
    assert {0, 1} <= set(untrained_model.missing_keys([b"\0" * 9 + b"\1"]))


def test_counts_are_shuffled_as_one_row_per_task_and_bucket(model):
    texts = pa.record_batch({"text": list(TRAINING_TEXTS.values())})
    batches = [
        batch
        for partition in (texts[:15], texts[15:])
        for batch in context_mixing._build_count_payloads([partition], 5)
    ]
    payloads = pa.Table.from_batches(batches).sort_by("receiver")
    assert payloads.num_rows == 2 * 5
    entries = pa.Table.from_batches(
        context_mixing._build_model_entries(payloads.to_batches(max_chunksize=3))
    )
    assert np.array_equal(entries["key"], model.keys) and np.array_equal(
        entries["logits"], model.logits
    )


def test_batched_scoring_shares_steps_and_matches_individual_scores(model, monkeypatch):
    texts = [generate_text(seed, 200).encode()[:seed] for seed in range(400)]
    individual_bits = [model.bits([text])[0] for text in texts]
    widths = []
    original_step = context_mixing._Mixers.predict_then_learn

    def spy_step(self, inputs, *args):
        widths.append(inputs.shape[2])
        return original_step(self, inputs, *args)

    monkeypatch.setattr(context_mixing._Mixers, "predict_then_learn", spy_step)
    assert model.bits(texts) == pytest.approx(individual_bits)
    assert widths == [32, 32, 64, 128, 256]


def test_normalisation_changes_only_case_and_whitespace():
    rng = random.Random(0)
    alphabet = bytes(range(256)) + b" \t\n\v\f\r" * 40
    for text in [
        b" " * 99,
        b"a" + b" " * 99 + b"b",
        *(bytes(rng.choices(alphabet, k=size)) for size in range(200)),
    ]:
        assert normalise_text(text) == b" ".join(text.lower().split()) + b"\n"
