"""Test chaining and alignment against quadratic reference implementations, and fuzzy search on inserted passages."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import udf

from martwright.llm import chaining, queries
from martwright.llm import fuzzy_passages as search
from martwright.llm.chaining import (
    GAP_COST,
    Match,
    best_chains,
    chain_scores,
    edit_distance,
)
from martwright.llm.fuzzy_passages import fuzzy_passages
from tests.llm.support import (
    documents,
    replace_every_nth_word,
    make_messy_documents,
    generate_text,
    read_shared_column,
    track_stored_row_counts,
)
from tests.support import get_shared_tables_dir

thorough_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_token in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_token in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_token != right_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def excerpt(text, start, end):
    return text.encode()[start:end].decode()


@thorough_settings
@given(st.text("abc", max_size=12), st.text("abc", max_size=12), st.integers(0, 12))
def test_edit_distance_is_exact_within_bound_and_never_underestimates(
    left, right, max_edits
):
    actual = edit_distance(left, right, max_edits)
    expected = levenshtein(left, right)
    assert actual == expected if expected <= max_edits else actual >= expected


@thorough_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 300), st.integers(0, 300), st.integers(1, 30)),
        unique=True,
    )
)
def test_fenwick_tree_finds_best_predecessors(match_specs):
    matches = sorted(
        Match(start, start + size, source_start, source_start + size)
        for start, source_start, size in match_specs
    )
    expected = []
    for match in matches:
        predecessor_scores = [
            score
            - GAP_COST
            * (
                match.start
                - predecessor.end
                + match.source_start
                - predecessor.source_end
            )
            for predecessor, score in zip(matches, expected)
            if predecessor.end <= match.start
            and predecessor.source_end <= match.source_start
        ]
        expected.append(match.end - match.start + max([0, *predecessor_scores]))
    assert chain_scores(matches)[0] == pytest.approx(expected)
    assert sorted(match for chain in best_chains(matches) for match in chain) == matches


def test_finds_inserted_passages_with_correct_offsets(spark):
    passage = generate_text(0, 120)
    words = passage.split()
    variants = {
        10: passage,
        11: replace_every_nth_word(passage, 13, start=9),
        12: " ".join(
            [*words[:50], "five more words put in", *words[50:80], *words[84:]]
        ),
        13: passage.replace("k", "K").replace(" ", " \n"),
        14: " ".join(words[30:80]),
    }
    texts = {
        doc_id: f"{generate_text(doc_id, 200)} {text} {generate_text(doc_id + 50, 200)}"
        for doc_id, text in variants.items()
    }
    texts |= {
        -7: f"{generate_text(1, 33)} {passage}",
        2: None,
        3: "",
        4: "short",
        5: f"{generate_text(5, 80)} {generate_text(5, 80)}",
    }
    texts |= {
        20: f"{generate_text(20, 99)} {' '.join(words[:49])}",
        21: " ".join(reversed(words)),
    }
    texts |= {
        30: f"{passage} {generate_text(30, 400)} {passage}",
        40: generate_text(40, 30_000),
        41: replace_every_nth_word(generate_text(40, 30_000), 97),
    }
    texts |= {50: "again " * 300, 51: "again " * 300}

    rows = sorted(fuzzy_passages(make_messy_documents(spark, texts)).collect())
    expected = [
        *((doc_id, -7, text) for doc_id, text in variants.items()),
        (30, -7, passage),
        (30, -7, passage),
    ]
    expected += [(41, 40, texts[41]), (51, 50, texts[51].strip())]
    passages = [
        (row.doc_id, row.source_doc_id, excerpt(texts[row.doc_id], row.start, row.end))
        for row in rows
    ]
    assert passages == expected
    assert [row.n_edits for row in rows] == [0, 9, 9, 0, 0, 0, 0, 309, 0]
    assert excerpt(texts[-7], rows[2].source_start, rows[2].source_end) == passage


def test_passage_in_all_documents_yields_one_row_per_later_document(spark):
    texts = {
        n: f"{generate_text(n, n % 40)} own{n} {generate_text(-1000, 70)}"
        for n in range(300)
    }
    rows = (
        fuzzy_passages(documents(spark, texts))
        .select("doc_id", "source_doc_id")
        .collect()
    )
    assert sorted(rows) == [(n, 0) for n in range(1, 300)]
    assert fuzzy_passages(documents(spark, {})).isEmpty()


def test_finds_all_documents_with_exact_repeats_in_shared_corpus(spark):
    texts = read_shared_column("sf0.01", "documents", "text")
    seen = set()
    expected_ids = set()
    for doc_id, text in sorted(texts.items()):
        words = text.split()
        window_hashes = {
            hash(tuple(words[start : start + 50])) for start in range(len(words) - 49)
        }
        if not window_hashes.isdisjoint(seen):
            expected_ids.add(doc_id)
        seen |= window_hashes
    rows = queries.repeated_passages(spark, get_shared_tables_dir("sf0.01")).collect()
    assert expected_ids <= {row.doc_id for row in rows}
    for row in (row for row in rows if row.n_words < 200):
        passage_words = excerpt(texts[row.doc_id], row.start, row.end).lower().split()
        source_words = (
            excerpt(texts[row.source_doc_id], row.source_start, row.source_end)
            .lower()
            .split()
        )
        assert (
            len(passage_words) == row.n_words
            and levenshtein(passage_words, source_words) <= row.n_edits
        )


def test_line_repeated_more_often_than_in_source_is_fully_covered(spark):
    line = generate_text(1, 11) + "\n"
    uncovered = bytearray((line * 30).encode())
    for passage in fuzzy_passages(
        documents(spark, {1: line * 8, 2: line * 30})
    ).collect():
        uncovered[passage.start : passage.end] = b" " * (passage.end - passage.start)
    assert uncovered.split() == []


def test_finds_repeat_whose_seeds_all_first_occur_in_short_fragments(spark):
    passage = generate_text(0, 80)
    texts = {
        start: " ".join(passage.split()[start : start + 30])
        for start in range(0, 60, 10)
    }
    texts |= {
        n: f"{generate_text(n, 40)} {passage} {generate_text(n + 50, 40)}"
        for n in (100, 101, 102)
    }
    rows = sorted(fuzzy_passages(documents(spark, texts)).collect())
    passages = [
        (row.doc_id, row.source_doc_id, excerpt(texts[row.doc_id], row.start, row.end))
        for row in rows
    ]
    assert passages == [(101, 100, passage), (102, 100, passage)]


def test_passages_cover_all_duplicate_windows_in_larger_corpus(spark):
    texts = read_shared_column("sf0.1", "documents", "text")
    spans = {}
    seen = set()
    missed_ids = set()
    for row in queries.repeated_passages(
        spark, get_shared_tables_dir("sf0.1")
    ).collect():
        start_word = len(texts[row.doc_id].encode()[: row.start].split())
        spans.setdefault(row.doc_id, []).append(
            range(start_word, start_word + row.n_words - 49)
        )
    for doc_id, text in sorted(texts.items()):
        words, covered = text.encode().lower().split(), set().union(
            *spans.get(doc_id, [])
        )
        window_hashes = [
            hash(tuple(words[start : start + 50])) for start in range(len(words) - 49)
        ]
        if any(
            window_hash in seen and start not in covered
            for start, window_hash in enumerate(window_hashes)
        ):
            missed_ids.add(doc_id)
        seen.update(window_hashes)
    assert len(missed_ids) == 0


def test_finds_short_passages_with_up_to_one_edit_per_five_words(spark):
    # The passages and the edits to their copies are synthetic.
    rng, texts = random.Random(0), {}
    cases = [
        (size, edit_interval, variant)
        for size in (50, 60, 100)
        for edit_interval in (20, 10, 5)
        for variant in range(8)
    ]
    for case_id, (size, edit_interval, variant) in enumerate(cases):
        words = generate_text(case_id, size).split()
        edit_positions = (
            rng.sample(range(1, size - 1), size // edit_interval)
            if variant
            else range(2, size, edit_interval)
        )
        source_words = list(words)
        for position in edit_positions:
            source_words[position] = (
                rng.choice(["other", "", f"{words[position]} other"])
                if variant > 3
                else "other"
            )
        texts[case_id] = " ".join(
            [
                generate_text(1000 + case_id, 40),
                *source_words,
                generate_text(2000 + case_id, 40),
            ]
        )
        texts[500 + case_id] = " ".join(
            [
                generate_text(3000 + case_id, 40),
                *words,
                generate_text(4000 + case_id, 40),
            ]
        )
    rows = fuzzy_passages(documents(spark, texts)).collect()
    assert {(row.doc_id, row.source_doc_id) for row in rows} == {
        (500 + n, n) for n in range(len(cases))
    }
    for row in rows:
        passage_words = excerpt(texts[row.doc_id], row.start, row.end).split()
        source_words = excerpt(
            texts[row.source_doc_id], row.source_start, row.source_end
        ).split()
        assert (
            len(passage_words) >= 50
            and levenshtein(passage_words, source_words)
            <= row.n_edits
            <= max(len(passage_words), len(source_words)) / 5
        )


def test_duplicate_documents_do_not_materialize_one_row_per_word(spark, monkeypatch):
    row_counts = track_stored_row_counts(search, monkeypatch)
    passages_df = fuzzy_passages(
        documents(spark, dict.fromkeys(range(200), generate_text(0, 2000)))
    )
    assert sorted(
        passages_df.select("doc_id", "source_doc_id", "n_words").collect()
    ) == [(n, 0, 2000) for n in range(1, 200)]
    assert sum(row_counts) < 200 * 2000 / 10


def test_single_word_runs_are_not_aligned_at_every_position(monkeypatch):
    calls, original_fn = [], chaining._stretched
    monkeypatch.setattr(
        chaining, "_stretched", lambda *args: calls.append(1) or original_fn(*args)
    )
    words = ["ka"] * 35 + ["lo"] * 35
    source_words = ["lo"] * 100 + ["ka"] * 100
    assert (
        chaining.align_passages(words, source_words, [Match(0, 35, 100, 135)], 0.8, 50)
        == []
    )
    assert len(calls) <= 2


@thorough_settings
@given(
    *[st.lists(st.tuples(st.sampled_from("abc"), st.integers(1, 14)), max_size=6)] * 4
)
def test_pruning_candidate_positions_preserves_passages(
    prefix, suffix, source_prefix, source_suffix
):
    contexts = [
        "".join(word * count for word, count in runs)
        for runs in (prefix, suffix, source_prefix, source_suffix)
    ]
    words = list("aaaa".join(contexts[:2]))
    source_words = list("aaaa".join(contexts[2:]))
    chain = [
        Match(
            len(contexts[0]),
            len(contexts[0]) + 4,
            len(contexts[2]),
            len(contexts[2]) + 4,
        )
    ]
    passages = chaining.align_passages(words, source_words, chain, 0.8, 20)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(chaining, "MANY_PLACES", 10**6)
        patch.setattr(
            chaining,
            "_may_be_in_passage",
            lambda words, *_: np.ones(len(words) + 1, bool),
        )
        assert passages == chaining.align_passages(words, source_words, chain, 0.8, 20)


@pytest.mark.parametrize(
    "positions, reach, expected",
    [
        ([0, 1, 13, 26], 12, [(0, 13), (26, 26)]),
        (range(300), 12, [(0, 252), (256, 299)]),
        ([0, 1, 3, 5, 6], 1, [(0, 1), (5, 6)]),
    ],
)
def test_nearby_seeds_merge_into_bounded_matches(positions, reach, expected):
    positions = np.array(positions)
    assert (
        list(zip(*positions[chaining.seed_runs(positions, positions == 0, 4, reach)]))
        == expected
    )


def test_all_seed_slices_share_one_text_scan(spark):
    read_count = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(lambda text: read_count.add(1) or text)
    docs_df = documents(
        spark, dict.fromkeys(range(10), generate_text(0, 80))
    ).withColumn("text", count_reads_udf("text"))
    assert sorted(row.doc_id for row in fuzzy_passages(docs_df).collect()) == list(
        range(1, 10)
    )
    # One scan each for the input size, seeds and windows, plus two for excerpts.
    assert 10 <= read_count.value <= 5 * 10


def test_unique_windows_are_not_materialized(spark, monkeypatch):
    row_counts = track_stored_row_counts(search, monkeypatch)
    words = generate_text(0, 2000).split()
    # Synthetic case: the earlier text contains every seed of the later one, but as short fragments in reverse order.
    fragments = [
        " ".join(words[start : start + 8]) for start in reversed(range(0, 2000, 4))
    ]
    assert fuzzy_passages(
        documents(spark, {1: " ".join(fragments), 2: " ".join(words)})
    ).isEmpty()
    assert sum(row_counts) < 2000 / 2


def test_skewed_window_is_spread_across_buckets_without_losing_duplicates():
    def build_payloads(block, hashes):
        positions = np.arange(len(hashes))
        return search._build_window_payloads(
            block,
            np.stack([hashes, positions * 0 + block, *[positions] * 3, positions % 2]),
            4,
        )

    payloads = pa.concat_tables(
        [build_payloads(0, [7] * 100 + [-3, 5]), build_payloads(1, [6, -3, 7])]
    )
    bucket_duplicates = [
        search._find_bucket_duplicates(
            payloads.filter(payloads["receiver"].to_numpy() == bucket)
        )
        for bucket in range(4)
    ]
    actual = sorted(
        (row["doc_id"], row["word"], row["is_open"])
        for row in pa.concat_tables(bucket_duplicates).to_pylist()
    )
    assert actual == [
        *((0, word, word % 2 == 1) for word in range(101)),
        (1, 1, True),
        (1, 2, False),
    ]
    assert max(map(len, bucket_duplicates)) < 30


def test_longer_seeds_work_without_winnowing(spark):
    texts = {
        n: f"{generate_text(n + 1, 30)} own{n} {generate_text(0, 70)}" for n in range(6)
    }
    passages_df = fuzzy_passages(documents(spark, texts), window=1).select(
        "doc_id", "source_doc_id", "n_words"
    )
    assert sorted(passages_df.collect()) == [(n, 0, 70) for n in range(1, 6)]


@thorough_settings
@given(
    st.text("abcd", max_size=30),
    st.text("cdef", max_size=8),
    st.integers(0, 8),
    st.sampled_from([4, 5, 20]),
)
def test_early_termination_preserves_best_extension(
    common, inserted, n_deleted, penalty
):
    left, right, best, best_score = (
        common * 3,
        common[:2] + inserted + (common * 3)[2 + n_deleted :],
        (0, 0, 0),
        0,
    )

    def is_promising(edits, i, j):
        return (
            min(i, j) - penalty * (edits + 1 - chaining.MAX_EXTENSION_EDITS)
            >= best_score
        )

    for edits, i, j in chaining._wavefronts(left, right, is_promising):
        if min(i, j) - penalty * edits > best_score:
            best, best_score = (edits, i, j), min(i, j) - penalty * edits
    assert chaining._best_prefixes(left, right, penalty) == best
