"""Helpers for reading input streams and writing each micro-batch exactly once."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pagemill.scratch import scratch_scope
from pagemill.sources.folders import Folder
from pagemill.sources.inputs import is_in_warehouse
from pagemill.sources.schemas import INPUT_SCHEMAS, KINDS
from pagemill.sources.warehouse import Warehouse
from pagemill.streaming.table_source import read_table_stream

FILES_PER_BATCH = 1000


def read_input_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int,
    kinds: Sequence[str] = KINDS,
) -> DataFrame:
    """Read the files that arrive in the directory of input table ``name`` as a stream.

    If ``data_dir`` is a warehouse, responses of the given ``kinds`` are read with
    :func:`read_response_stream` instead.
    """
    if name == "responses" and is_in_warehouse(spark, data_dir, name):
        return read_response_stream(Warehouse(spark, data_dir), kinds)
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    path = f"{data_dir}/{name}.parquet"
    if Folder(spark, path).is_file():
        # Spark can stream a single file only if the path is a glob pattern.
        path = f"{data_dir}/{{{name}.parquet}}"
    return reader.parquet(path)


def read_response_stream(warehouse: Warehouse, kinds: Sequence[str]) -> DataFrame:
    """Stream the valid responses of the given kinds, picking up each import once it commits."""
    return read_table_stream(
        warehouse["responses"], INPUT_SCHEMAS["responses"], kind=list(kinds)
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate rows over the lifetime of the stream, using Spark's state store.

    Spark shuffles all duplicates of a row to one task, and a home page can account for a third of
    all links. Deduplicating within each Arrow batch first avoids that skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            distinct = table.group_by(table.column_names, use_threads=False).aggregate(
                []
            )
            yield from distinct.to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    write: Callable[[DataFrame, str], None],
    interval: timedelta | None,
) -> None:
    """Run the streaming query ``name``, calling ``write(batch_df, label)`` for each micro-batch.

    Writes are idempotent: a batch replayed after a restart has the same label, and tables skip
    labels they have already committed. Without an ``interval``, this returns once all available
    files are processed; otherwise it keeps polling for more.
    """
    # With a table source, a run that replays an interrupted batch stops after that batch,
    # so run twice when resuming from a checkpoint.
    for _ in range(
        2 if Folder(warehouse.spark, _checkpoint_path(warehouse, name)).exists() else 1
    ):
        with running_stream(stream, warehouse, name, write, interval) as query:
            query.awaitTermination()


@contextmanager
def running_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    write: Callable[[DataFrame, str], None],
    interval: timedelta | None,
) -> Iterator[StreamingQuery]:
    """Like :func:`run_stream`, but run the query in the background and stop it on context exit."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            try:
                # A replayed batch must rebuild Spark's state even if all its writes are skipped.
                batch_df.persist().count()
                write(batch_df, f"{name}.{batch_id}")
            finally:
                batch_df.unpersist()

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    if interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{interval.total_seconds()} seconds")
    query = writer.start(checkpointLocation=_checkpoint_path(warehouse, name))
    try:
        yield query
    finally:
        query.stop()


def _checkpoint_path(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.root}/checkpoints/{name}"
