"""Tests that results can be recomputed from shared storage alone after all executor state is lost."""

import pytest

from shelfline.llm import queries
from tests.support.compare import assert_same_rows


def simulate_executor_loss(spark):
    """Unregister all shuffle outputs and unpersist all cached blocks to simulate executor failure."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_embeddings,
        queries.secret_findings,
        queries.near_duplicates,
        queries.license_findings,
        queries.token_round_trip,
        queries.language_model_scores,
        queries.deduplicated_lines,
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, data_root, query):
    result_df = query(spark, str(data_root / "sf0.001"))
    rows_before = result_df.collect()
    simulate_executor_loss(spark)
    assert rows_before
    assert_same_rows(map(tuple, result_df.collect()), map(tuple, rows_before))
