"""Test user-defined extractors that yield many rows or fail after partial output."""

from itertools import count

import pyarrow as pa

from pagemill.operators.extractors import BATCH_BYTES, apply_extractor, run_extractor
from tests.support.dataset import assert_rows


def test_streams_extractor_output_in_bounded_batches():
    def generate_infinite_rows(_):
        return ((f"{n:01000}",) for n in count())

    responses = pa.record_batch({"seq": [1], "_response": ["first"]})
    rows_type = pa.list_(pa.struct({"text": pa.string()}))
    batches = run_extractor(
        generate_infinite_rows, rows_type, ["seq"], iter([responses])
    )
    assert all(
        BATCH_BYTES / 2 < next(batches).nbytes < 1.1 * BATCH_BYTES for _ in range(3)
    )


def test_failure_after_partial_output_discards_only_failed_response_rows(
    spark, either_path
):
    def generate_numbers(response):
        yield from ({"number": n} for n in range(response["size"]))
        if response["fails"]:
            raise LookupError(response["size"])

    sizes = [0, 1, 128, 129, 30_000]
    input_rows = [
        ("same url", size, fails) for size in sizes for fails in (False, True)
    ]
    responses = spark.createDataFrame(input_rows, "url STRING, size INT, fails BOOLEAN")

    extracted_df, failures_df = apply_extractor(
        responses, generate_numbers, "number INT", keep=["url", "size"]
    )

    counts_df = extracted_df.where("pos = row.number").groupBy("size").count()
    assert_rows(counts_df, [(size, size) for size in sizes if size])
    assert extracted_df.count() == sum(sizes)
    assert_rows(
        failures_df, [("same url", size, f"LookupError: {size}") for size in sizes]
    )
