"""Test that identical results can be recomputed from shared storage alone after executor loss."""

from collections import Counter

import pytest

from orderlens.llm import queries
from tests.support import get_sample_data_dir


def simulate_executor_loss(spark):
    """Unregister the executor's shuffle output and remove its cached blocks."""
    spark_env = getattr(spark._jvm, "org.apache.spark.SparkEnv").get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        spark_env.blockManager().master().removeRdd(cached_rdd.id(), True)


@pytest.mark.parametrize(
    "query",
    [
        queries.warc_round_trip,
        queries.bpe_round_trip,
        queries.exact_top_k,
        queries.simhash_groups,
        queries.source_mix,
        queries.language_predictions,
        queries.secret_findings,
        queries.url_verdicts,
        queries.repeated_passages,
        queries.nearest_neighbours,
    ],
)
def test_query_result_is_unchanged_after_executor_loss(spark, query):
    result_df = query(spark, get_sample_data_dir("sf0.001"))
    expected = Counter(result_df.collect())
    simulate_executor_loss(spark)
    assert expected and Counter(result_df.collect()) == expected
