"""Test that operators return the same rows regardless of partitioning and after executors lose their shuffle files."""

import pytest

from martwright.llm import queries
from martwright.llm.fuzzy_passages import fuzzy_passages
from martwright.llm.jaccard_join import ngram_jaccard_join
from martwright.llm.suffix_dedup import repeated_spans
from tests.llm.support import documents, replace_every_nth_word, generate_text

TEXTS = {
    n: f"{replace_every_nth_word(generate_text(n % 12, 150), 60 + n)} {generate_text(100 + n, n)}"
    for n in range(60)
}


@pytest.mark.parametrize(
    "operator",
    [repeated_spans, ngram_jaccard_join, fuzzy_passages, queries.pack_documents],
)
def test_results_are_unchanged_by_repartitioning_and_shuffle_file_loss(
    spark, no_broadcasts, operator
):
    expected = sorted(operator(documents(spark, TEXTS).coalesce(1)).collect())
    result_df = operator(documents(spark, TEXTS).repartition(5))
    assert sorted(result_df.collect()) == expected != []
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(result_df.collect()) == expected
