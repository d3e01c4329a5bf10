"""Test the n-gram join, embedding join and connected components against brute-force pairwise comparison."""

import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from martwright.llm import links, queries
from martwright.llm.components import connected_components
from martwright.llm.embedding_dedup import PStableLSH, find_embedding_near_duplicates
from martwright.llm.jaccard_join import choose_banding, ngram_jaccard_join
from martwright.llm.ngram_cliques import is_in_clique, majority_ngrams
from tests.llm.support import (
    expected_components,
    documents,
    replace_every_nth_word,
    make_messy_documents,
    generate_text,
    read_shared_column,
)
from tests.support import create_dataframe, collect_sorted_rows, get_shared_tables_dir


def expected_jaccard_components(texts):
    words = {doc_id: (text or "").lower().split() for doc_id, text in texts.items()}
    ngrams = {
        doc_id: {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))}
        for doc_id, w in words.items()
        if w
    }
    pairs = [
        (a, b)
        for a, b in combinations(ngrams, 2)
        if 5 * len(ngrams[a] & ngrams[b]) >= 4 * len(ngrams[a] | ngrams[b])
    ]
    return expected_components(texts, pairs)


def expected_cosine_components(vectors):
    unit_vectors = {
        vec_id: np.array(vector) / math.hypot(*vector)
        for vec_id, vector in vectors.items()
        if vector
        and all(value is not None and math.isfinite(value) for value in vector)
        and any(vector)
    }
    pairs = combinations(unit_vectors.items(), 2)
    return expected_components(
        vectors,
        [(a, b) for (a, u), (b, v) in pairs if len(u) == len(v) and u @ v >= 0.95],
    )


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        (300, 301),
        (301, 300),
    ]
    nodes = {node for edge in edges for node in edge}
    expected = [
        (node, component)
        for node, _, component, is_first in expected_components(nodes, edges)
        if not is_first
    ]
    assert (
        collect_sorted_rows(
            connected_components(create_dataframe(spark, edges, "id long, parent long"))
        )
        == expected
    )


def test_tile_size_is_bounded_and_clique_tile_count_is_linear(spark):
    bucket = col("id") % 2
    clique = when((col("id") % 2 == 1) & (col("id") > 20), 0)
    members_df = spark.range(2000).withColumns({"bucket": bucket, "clique": clique})
    tiles_df = links._with_tiles(members_df, ["bucket"], lit(1 / 128))
    tiles_df = tiles_df.groupBy("bucket", "left_block", "right_block").count()
    (_, regular_tile_count, regular_max_size), (
        _,
        clique_tile_count,
        clique_max_size,
    ) = collect_sorted_rows(tiles_df.groupBy("bucket").agg(count("*"), F.max("count")))
    assert (regular_tile_count, clique_tile_count) == (8 * 9 / 2, 8 + 1) and max(
        regular_max_size, clique_max_size
    ) < 3 * 128


@pytest.mark.parametrize(
    "threshold, recall",
    [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.9), (0.01, 0.9), (1, 0.99)],
)
def test_banding_meets_target_recall_with_fewest_bands(threshold, recall):
    bands, rows = choose_banding(threshold, recall)
    assert (
        (1 - threshold**rows) ** bands
        <= 1 - recall
        < (1 - threshold**rows) ** (bands - 1)
    )


def test_ngram_join_handles_edge_cases_and_groups_exceeding_block_size(
    spark, no_broadcasts
):
    base_text = generate_text(0, 100)
    texts = {
        n: replace_every_nth_word(base_text, 40 + n, start=n) for n in range(70)
    } | {n: base_text.upper() for n in range(70, 90)}
    texts |= {n: generate_text(n, 50) for n in range(90, 120)}
    texts |= {
        -1: None,
        -2: None,
        -3: "",
        -4: " \n",
        200: "two words",
        201: "Two\twords",
        202: "two",
    }
    texts |= {
        210: generate_text(500, 14),
        211: generate_text(500, 12),
        212: generate_text(500, 11),
    }
    texts |= {
        220: generate_text(501, 30_000),
        2**50: replace_every_nth_word(generate_text(501, 30_000), 100),
    }
    assert collect_sorted_rows(
        ngram_jaccard_join(make_messy_documents(spark, texts), block_documents=8)
    ) == expected_jaccard_components(texts)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9])
def test_all_clique_pairs_meet_jaccard_threshold(threshold):
    rng = random.Random(0)
    ngram_sets = [
        {
            *rng.sample(range(100), 100 - rng.randrange(30)),
            *rng.sample(range(100, 999), rng.randrange(12)),
        }
        for _ in range(400)
    ]
    arrays = [np.array(sorted(ngrams), np.uint64) for ngrams in ngram_sets]
    centre = majority_ngrams(arrays)
    clique_members = [
        ngrams
        for ngrams, array in zip(ngram_sets, arrays)
        if is_in_clique(array, centre, threshold)
    ]
    assert centre.tolist() == list(range(100)) and 10 < len(clique_members) < len(
        ngram_sets
    )
    assert (
        threshold
        <= min(len(a & b) / len(a | b) for a, b in combinations(clique_members, 2))
        < threshold + 0.03
    )


def test_large_near_duplicate_clusters_are_exact_with_few_comparisons(
    spark, no_broadcasts, monkeypatch
):
    text_a = generate_text(0, 300)
    text_b = generate_text(1, 300)
    texts = {n: replace_every_nth_word(text_a, 1000, start=n) for n in range(200)} | {
        -n: replace_every_nth_word(text_a, 1000, start=7) for n in range(1, 6)
    }
    texts |= {
        300 + n: replace_every_nth_word(text_a, 35 + 5 * n, start=n) for n in range(6)
    }
    texts |= {
        2**60 + n: replace_every_nth_word(text_b, 150, start=n) for n in range(100)
    }
    tiled_dfs = []
    original_with_tiles = links._with_tiles
    monkeypatch.setattr(
        links,
        "_with_tiles",
        lambda *args: tiled_dfs.append(original_with_tiles(*args)) or tiled_dfs[-1],
    )

    assert collect_sorted_rows(
        ngram_jaccard_join(documents(spark, texts), block_documents=8)
    ) == expected_jaccard_components(texts)
    high_fan_out_df = tiled_dfs[0].groupBy("owner", "id").count().filter("count > 2")
    assert {row.id for row in high_fan_out_df.collect()} <= set(range(300, 306))


def test_ngram_join_matches_reference_on_shared_documents(spark):
    expected = expected_jaccard_components(
        read_shared_column("sf0.001", "documents", "text")
    )
    assert (
        collect_sorted_rows(
            queries.ngram_jaccard_join(spark, get_shared_tables_dir("sf0.001"))
        )
        == expected
    )


@pytest.mark.parametrize("corpus_size", [10**3, 10**9])
def test_lsh_has_high_recall_at_threshold_and_few_false_positives(corpus_size):
    axes = np.linalg.qr(np.random.default_rng(0).normal(size=(2000, 32, 2)))[0]
    base_vectors = axes[..., 0]
    orthogonal_vectors = axes[..., 1]
    similar_vectors = 0.95 * base_vectors + math.sqrt(1 - 0.95**2) * orthogonal_vectors
    lsh = PStableLSH.tuned(corpus_size, 0.95, recall=0.999)
    assert (lsh.buckets(base_vectors) == lsh.buckets(similar_vectors)).any(
        axis=1
    ).mean() >= 0.99
    assert (lsh.buckets(base_vectors) == lsh.buckets(orthogonal_vectors)).mean() <= max(
        200 / corpus_size, 1e-5
    )


def test_embedding_dedup_handles_edge_cases_cliques_and_loose_clusters(spark):
    rng = np.random.default_rng(1)
    tight_centre, loose_centre = rng.normal(size=(2, 16))
    arc = [[math.cos(step / 4), math.sin(step / 4)] for step in range(12)]
    embeddings = [
        *rng.normal(size=(100, 16)).tolist(),
        *(tight_centre + rng.normal(0, 0.03, (80, 16))).tolist(),
        *(tight_centre + rng.normal(0, 0.2, (15, 16))).tolist(),
        *(loose_centre + rng.normal(0, 0.2, (40, 16))).tolist(),
        *[loose_centre.tolist()] * 5,
        *((loose_centre * scale).tolist() for scale in (1e-300, 1e300, -1)),
        *arc,
        *[None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 0.0]] * 2,
    ]
    vectors = dict(
        zip(random.Random(0).sample(range(-50, 400), len(embeddings)), embeddings)
    )
    messy_rows = [
        *vectors.items(),
        *list(vectors.items())[100:103],
        (None, embeddings[100]),
    ]
    embeddings_df = create_dataframe(
        spark,
        messy_rows,
        "vec_id long, embedding array<double>, id string, n_links int",
    )
    assert collect_sorted_rows(
        find_embedding_near_duplicates(embeddings_df, recall=0.999999, block_vectors=16)
    ) == expected_cosine_components(vectors)


def test_embedding_dedup_matches_reference_on_shared_embeddings(spark):
    expected = expected_cosine_components(
        read_shared_column("sf0.001", "embeddings", "embedding")
    )
    assert (
        collect_sorted_rows(
            queries.embedding_near_duplicates(spark, get_shared_tables_dir("sf0.001"))
        )
        == expected
    )


def test_empty_inputs_return_no_rows(spark):
    assert ngram_jaccard_join(documents(spark, {})).isEmpty()
    assert find_embedding_near_duplicates(
        create_dataframe(spark, [], "vec_id long, embedding array<float>")
    ).isEmpty()
