"""Apply a user-defined extractor function to each response, for cases a spec cannot express.

Rows are streamed out of the task as they are produced, so a response's output need not fit in
memory. If the extractor fails after emitting some rows, an anti-join removes that partial output.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, isnotnull, posexplode
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from pagemill.operators.bloom import split_by_bloom_filter
from pagemill.operators.skew import skew_join
from pagemill.scratch import materialize_and_measure

Extractor = Callable[[dict], Iterable[dict | tuple] | None]

CHUNK_ROWS, BATCH_BYTES = 128, 8 << 20


class ExtractionResult(NamedTuple):
    """Extracted rows (``pos``, ``row``) and failures (``error``), each with ``keep`` columns."""

    rows: DataFrame
    failures: DataFrame


def apply_extractor(
    responses: DataFrame,
    extractor: Extractor,
    schema: StructType | str,
    keep: Sequence[str],
) -> ExtractionResult:
    """Apply a function that maps each response, passed as a dict, to zero or more ``schema`` rows.

    If the function raises or yields a row that does not match the schema, that response is recorded
    as a failure and produces no rows; others are unaffected. The function runs once per response.
    """
    rows_type = ArrayType(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    responses_with_id = responses.withColumn("_response", expr("uuid()"))
    passthrough_schema = responses_with_id.select(*keep, "_response").schema
    chunks = responses_with_id.mapInArrow(
        partial(
            run_extractor, extractor, to_arrow_type(rows_type), passthrough_schema.names
        ),
        StructType([*passthrough_schema])
        .add("_first", "integer")
        .add("_rows", rows_type)
        .add("error", "string"),
    )
    is_partial_failure = isnotnull("error") & (col("_first") > 0)
    chunks, partial_failure_count = materialize_and_measure(
        chunks, count_if(is_partial_failure)
    )
    valid_chunks = chunks.where("error IS NULL")
    if partial_failure_count:
        failed_ids = chunks.where(is_partial_failure).select("_response")
        maybe_failed, valid_chunks = split_by_bloom_filter(
            valid_chunks, ["_response"], failed_ids
        )
        false_positives = skew_join(
            maybe_failed, failed_ids, ["_response"], "anti", spread_by="_first"
        )
        valid_chunks = valid_chunks.unionByName(false_positives)
    rows = valid_chunks.select(
        *keep, "_first", posexplode("_rows").alias("_place", "row")
    )
    return ExtractionResult(
        rows.select(*keep, expr("_first + _place AS pos"), "row"),
        chunks.where("error IS NOT NULL").select(*keep, "error"),
    )


def run_extractor(
    extractor: Extractor,
    rows_type: pa.DataType,
    keep: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Process one partition, yielding chunks of rows in batches of about ``BATCH_BYTES``."""
    for batch in batches:
        buffer, buffer_bytes = [], 0
        for index, response in enumerate(batch.drop_columns("_response").to_pylist()):
            for offset, rows, error in _extract_chunks(extractor, response, rows_type):
                buffer.append((index, offset, rows, error))
                if (
                    buffer_bytes := buffer_bytes + rows.get_total_buffer_size()
                ) >= BATCH_BYTES:
                    yield _to_record_batch(batch.select(keep), buffer)
                    buffer, buffer_bytes = [], 0
        if buffer:
            yield _to_record_batch(batch.select(keep), buffer)


def _extract_chunks(
    extractor: Extractor, response: dict, rows_type: pa.DataType
) -> Iterator[tuple]:
    offset = 0
    try:
        rows = iter(extractor(response) or ())
        while chunk := list(islice(rows, CHUNK_ROWS)):
            yield offset, pa.array([chunk], rows_type), None
            offset += len(chunk)
    except Exception as error:
        yield offset, pa.nulls(1, rows_type), f"{type(error).__name__}: {error}"


def _to_record_batch(
    passthrough_batch: pa.RecordBatch, chunks: list[tuple]
) -> pa.RecordBatch:
    indices, offsets, rows, errors = zip(*chunks)
    return (
        passthrough_batch.take(pa.array(indices))
        .append_column("_first", pa.array(offsets, pa.int32()))
        .append_column("_rows", pa.concat_arrays(rows))
        .append_column("error", pa.array(errors, pa.string()))
    )
