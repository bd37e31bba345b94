"""Helpers for processing a table of documents without shuffling the text.

Operators process each text in the task that scans it and shuffle only derived values.
Results are joined back to the documents on :func:`row_key`.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, broadcast, col, inline, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagemill.llm.arrays import offsets
from pagemill.operators.skew import estimate_source_bytes
from pagemill.scratch import materialize_and_count

BROADCAST_ROWS_CONF = "spark.pagemill.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BROADCAST_BYTES = 16 << 20
_SUB_BATCH_SIZE = 1 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session sets its own limit.

    Each batch is buffered several times in off-heap memory, which executors do not release.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(4 * _SUB_BATCH_SIZE))


def text_column() -> Column:
    """Return ``text`` cast to string, so that an all-null column also has the right type."""
    return col("text").cast("string").alias("text")


def row_key() -> Column:
    """Return a join key of ``doc_id`` and text hash, which handles duplicate and null ids.

    Only duplicate rows share a key.
    """
    return F.struct("doc_id", xxhash64(text_column()).alias("text_hash")).alias(
        "row_key"
    )


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup table, with a broadcast hint if it is within the row and byte limits.

    A larger table falls back to a shuffle join, with the same result.
    """
    lookup, count = materialize_and_count(df)
    max_rows = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS))
    )
    is_small = (
        count <= max_rows and estimate_source_bytes(lookup) <= _MAX_BROADCAST_BYTES
    )
    return broadcast(lookup) if is_small else lookup


def exclude_rows(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on ``row_key``."""
    keys = materialize_lookup(excluded.select("row_key").distinct())
    return docs.join(keys, row_key() == keys["row_key"], "anti")


def other_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the quoted names of the columns that are not in ``names``, ignoring case."""
    excluded = {name.lower() for name in names}
    return [
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name.lower() not in excluded
    ]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once and replacing same-named columns."""
    field_names = df.select(struct).schema[0].dataType.names
    return df.select(*other_columns(df, field_names), inline(array(struct)))


def apply_text_udf(
    func: Callable[..., Sequence[Any]], fields: str, *extra_cols: Column
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF and return a struct column of ``fields``.

    ``func`` takes an Arrow array of texts, followed by one array for each of ``extra_cols``, and
    returns one array per field. Each call receives about a megabyte of text.
    """
    struct = StructType.fromDDL(fields)
    schema = to_arrow_schema(struct)

    @arrow_udf(struct)
    def compute_from_texts(inputs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pieces(map(pa.RecordBatch.from_struct_array, inputs)):
            yield pa.record_batch(
                list(func(*batch.columns)), schema=schema
            ).to_struct_array()

    return compute_from_texts(F.struct(text_column(), *extra_cols))


def pieces(
    batches: Iterable[pa.RecordBatch],
    max_size: int = _SUB_BATCH_SIZE,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches into sub-batches of at most ``max_size`` bytes or list elements of ``column``.

    A row that exceeds the limit is yielded as its own sub-batch.
    """
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        row_offsets = offsets(length_fn(batch[column]).fill_null(0).to_numpy())
        start = 0
        while start < len(batch):
            end = max(
                start + 1,
                np.searchsorted(row_offsets, row_offsets[start] + max_size, "right")
                - 1,
            )
            yield batch[start:end]
            start = end
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()
