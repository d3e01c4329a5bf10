"""Helpers for building small test corpora. All text is generated from random syllables."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tests.support import create_dataframe, get_shared_tables_dir

SYLLABLES = "ka lo mi nu pe ra si to vu we zé ör ña ba do".split()

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = "id row rank count score label features words spans bytes length document component_id".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic random text. Texts from different seeds share no long passage."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_every_nth_word(text: str, n: int, start: int | None = None) -> str:
    """Return the text with every nth word replaced."""
    words = text.split()
    for position in range(n - 1 if start is None else start, len(words), n):
        words[position] = f"edit{position}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    return create_dataframe(spark, texts.items(), "doc_id long, text string")


def make_messy_documents(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Build a documents DataFrame with duplicate rows, a duplicate id, a null id and conflicting column names."""
    rows = list(texts.items())
    non_empty_doc_id = next(doc_id for doc_id, text in rows if text)
    rows += [*rows[:3], (non_empty_doc_id, None), (None, texts[non_empty_doc_id])]
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMNS} | {
        "tags": expr("map('a', int(NULL))")
    }
    return create_dataframe(spark, rows, "doc_id long, text string").withColumns(
        extra_columns
    )


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_dataframe(spark, rows, "doc_id long, label int")


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def read_shared_column(scale: str, table: str, column: str) -> dict:
    """Read one column of a shared table into a dict keyed by the table's first column."""
    arrow_table = pq.read_table(f"{get_shared_tables_dir(scale)}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def expected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> list[tuple]:
    """Return each id with its degree, the minimum id in its connected component, and whether it is that minimum."""
    neighbours = {node_id: set() for node_id in ids}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_ids = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return [
        (
            node_id,
            len(neighbours[node_id]),
            component_ids[node_id],
            component_ids[node_id] == node_id,
        )
        for node_id in sorted(neighbours)
    ]


def track_stored_row_counts(module, monkeypatch) -> list[int]:
    """Patch `module.materialized` and return a list that records the row count of each subsequent call."""
    counts = []
    original_materialized = module.materialized

    def materialize_and_count(df: DataFrame) -> DataFrame:
        materialized_df = original_materialized(df)
        counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(module, "materialized", materialize_and_count)
    return counts


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
