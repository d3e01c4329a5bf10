"""Test that each corpus pipeline stage changes only the documents it targets and passes the rest through."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from martwright.llm.corpus import materialized
from tests.llm.support import (
    collect_by_id,
    documents,
    replace_every_nth_word,
    make_messy_documents,
    generate_text,
    read_shared_column,
)
from tests.support import create_dataframe, get_shared_tables_dir

ITEM = generate_text(-1001, 30)
PASSAGE = generate_text(-1002, 40)
CLEAN_TEXTS = {n: generate_text(n, 120) for n in range(100)} | {
    -1: None,
    -2: "",
    100: f"{generate_text(100, 90)} {PASSAGE}",
}
# Synthetic toxic examples.
TOXIC_TEXTS = {n: f"{generate_text(n, 50)} you stupid idiot" for n in range(200, 230)}
DUPLICATE_TEXTS = {
    300: CLEAN_TEXTS[1],
    301: replace_every_nth_word(CLEAN_TEXTS[2], 100),
}
REPEATED_PASSAGE_TEXTS = {400: f"{generate_text(400, 90)}|{PASSAGE}", 401: PASSAGE}
CONTAMINATED_TEXTS = {500: f"{generate_text(500, 60)} {ITEM} {generate_text(501, 60)}"}


@pytest.fixture(scope="module")
def side_tables(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, int(n in TOXIC_TEXTS)) for n in [*range(80), *range(200, 225)]] + [
        (None, 1),
        (81, None),
    ]
    documents(spark, CLEAN_TEXTS | TOXIC_TEXTS).write.parquet(
        f"{tables_dir}/documents.parquet"
    )
    create_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{tables_dir}/labels.parquet"
    )
    create_dataframe(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        f"{tables_dir}/benchmark.parquet"
    )
    return str(tables_dir)


def test_each_stage_drops_only_expected_documents_from_messy_input(spark, side_tables):
    docs_df = make_messy_documents(
        spark,
        CLEAN_TEXTS
        | TOXIC_TEXTS
        | DUPLICATE_TEXTS
        | REPEATED_PASSAGE_TEXTS
        | CONTAMINATED_TEXTS,
    ).withColumn("n_chars", length("text"))
    expected_dtypes = docs_df.dtypes
    remaining_ids = {
        *CLEAN_TEXTS,
        *TOXIC_TEXTS,
        *DUPLICATE_TEXTS,
        *REPEATED_PASSAGE_TEXTS,
        *CONTAMINATED_TEXTS,
    }
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES,
        [TOXIC_TEXTS, DUPLICATE_TEXTS, [401], CONTAMINATED_TEXTS],
    ):
        docs_df = materialized(stage(spark, docs_df, side_tables))
        remaining_ids -= set(dropped_ids)
        assert (
            set(collect_by_id(docs_df)) == remaining_ids
            and docs_df.dtypes == expected_dtypes
        )

    expected = CLEAN_TEXTS | {400: f"{generate_text(400, 90)}|"}
    actual = {
        doc_id: (row.text, row.n_chars)
        for doc_id, row in collect_by_id(docs_df).items()
    }
    assert actual == {
        doc_id: (text, None if text is None else len(text))
        for doc_id, text in expected.items()
    }
    assert (
        set(collect_by_id(corpus_pipeline.pack_sequences(spark, docs_df, side_tables)))
        == remaining_ids
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, side_tables, name, stage):
    assert stage(spark, documents(spark, {}), side_tables).isEmpty()


def test_end_to_end_on_shared_corpus(spark):
    packed_ids = {
        row.doc_id
        for row in corpus_pipeline.run(
            spark, get_shared_tables_dir("sf0.001")
        ).collect()
    }
    texts = read_shared_column("sf0.001", "documents", "text")
    toxic_labels = read_shared_column("sf0.001", "labels", "toxic")
    assert (
        len({texts[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        > 0.75 * len(texts)
    )
    assert (
        sum(toxic_labels.get(doc_id, 0) for doc_id in packed_ids)
        < sum(toxic_labels.values()) / 2
    )
