"""Helpers for inspecting the scans and shuffles of executed query plans."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def scanned_folders(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the first path of each Parquet scan in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    folders = []

    def iter_queries_newest_first() -> Iterator:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        queries = status_store.executionsList()
        return (queries.apply(index) for index in reversed(range(queries.size())))

    last_execution_id = next(
        (query.executionId() for query in iter_queries_newest_first()), -1
    )
    yield folders
    for query in iter_queries_newest_first():
        if query.executionId() <= last_execution_id:
            break
        scan_pattern = r"\) Scan parquet *\n(?:.+\n)*?Location: \w+ \[file:([^,\]]*)"
        folders += re.findall(scan_pattern, query.physicalPlanDescription())


def collect_shuffle_stats(df: DataFrame) -> list[tuple[list[str], int]]:
    """Execute a query and return the column names and row count of each shuffle."""
    df.collect()
    return [
        (
            list(node.schema().fieldNames()),
            node.metrics().apply("shuffleRecordsWritten").value(),
        )
        for node in _walk_plan(df._jdf.queryExecution().executedPlan())
        if node.nodeName() == "Exchange"
    ]


def _walk_plan(plan) -> Iterator:
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _walk_plan(plan.plan())
    for index in range(plan.children().size()):
        yield from _walk_plan(plan.children().apply(index))
