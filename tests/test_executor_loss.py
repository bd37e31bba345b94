"""Test that iterative jobs return the same results when executors are lost between iterations."""

import pytest
from pyspark.sql import Observation

from pagemill.operators.chains import follow_chains
from pagemill.operators.graphs.components import connected_components
from pagemill.operators.graphs.labels import summarize_groups
from pagemill.operators.graphs.ranking import page_rank
from tests.support.dataset import assert_rows, collect_rows


def simulate_executor_loss(spark):
    """Drop all shuffle outputs and cached blocks, as Spark does when an executor is lost."""
    jvm_context = spark.sparkContext._jsc.sc()
    spark_env = jvm_context.env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def chains(edges):
    pages = edges.selectExpr(
        "src AS seq", "'k' AS kind", "string(src) AS url", "string(dst) AS next_url"
    )
    return follow_chains(pages.selectExpr("kind", "url AS start_url"), pages)


@pytest.mark.parametrize(
    "run",
    [
        chains,
        lambda edges: page_rank(edges, 0.85, 3),
        lambda edges: summarize_groups(connected_components(edges)),
    ],
    ids=["chains", "page_rank", "components"],
)
def test_iterative_jobs_recover_from_executor_loss(spark, monkeypatch, run):
    edges = (
        spark.range(60)
        .selectExpr("id AS src", "(id * id + 1) % 53 AS dst")
        .repartition(4)
    )
    expected = collect_rows(run(edges))
    original_get = Observation.get.fget
    losses = []

    def get_with_executor_loss(observation):
        losses.append(simulate_executor_loss(spark))
        return original_get(observation)

    monkeypatch.setattr(Observation, "get", property(get_with_executor_loss))
    assert_rows(run(edges), expected)
    assert len(losses) > 1
