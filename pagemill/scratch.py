"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Writing a table truncates lineage, survives executor loss, enables column pruning in later steps,
and gives Spark accurate size statistics for choosing a join strategy.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from pagemill.sources.folders import TemporaryFolder

_application_folders: dict[str, TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar("scratch", default=None)


def scratch_path(spark: SparkSession) -> str:
    """A new, unique path under ``spark.checkpoint.dir``, removed when the application ends."""
    folder = _scoped_folder.get() or _application_folder(spark)
    return f"{folder.path}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove scratch tables created in the block on exit. Useful for long-running applications."""
    folder = TemporaryFolder(spark, _application_folder(spark).path)
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it."""
    return _store(rows, scratch_path(rows.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute``, then remove its intermediate scratch tables."""
    path = scratch_path(spark)
    with scratch_scope(spark):
        return _store(compute(), path)


def materialize_and_measure(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, also returning an aggregate computed during the same pass."""
    return _store_and_measure(materialize, rows, metric)


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, also returning the number of rows."""
    return materialize_and_measure(rows, count("*"))


def read_scratch_tables(tables: Sequence[DataFrame]) -> DataFrame:
    """Read scratch tables with the same schema in a single scan, keeping the plan size constant."""
    folders = {
        file.rpartition("/")[0] for table in tables for file in table.inputFiles()
    }
    return (
        tables[0]
        .sparkSession.read.schema(tables[0].schema)
        .parquet(*map(unquote, folders))
    )


def checkpoint_and_measure(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Create a reliable checkpoint of ``rows`` and return it with the value of ``metric``.

    This is cheaper than writing a scratch table, but provides no table statistics.
    """
    _checkpoint_root(rows.sparkSession)
    return _store_and_measure(
        lambda observed_df: observed_df.checkpoint(), rows, metric
    )


def _store(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _store_and_measure(
    store_fn: Callable[[DataFrame], DataFrame], rows: DataFrame, metric: Column
) -> tuple[DataFrame, Any]:
    # Observe the metric in the final stage, where Spark does not double-count retried tasks.
    observation = Observation()
    stored_df = store_fn(rows.observe(observation, metric.alias("value")))
    return stored_df, observation.get["value"]


def _application_folder(spark: SparkSession) -> TemporaryFolder:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders[app_id] = TemporaryFolder(spark, _checkpoint_root(spark))
    return _application_folders[app_id]


def _checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    Only local sessions may fall back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        local_temp_uri = f"file://{tempfile.gettempdir()}"
        sc.setCheckpointDir(
            configured_dir or TemporaryFolder(spark, local_temp_uri).path
        )
    return configured_dir or sc.getCheckpointDir()
