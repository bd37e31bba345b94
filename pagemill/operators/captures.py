"""Filter and deduplicate the fetch log, which has one row per attempt.

A response is *successful* if it has a success status and a payload. The *current* page for a URL
is its successful response with the highest ``seq``. A page's *address* is its final URL after
redirects.
"""

from collections import Counter
from collections.abc import Mapping
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, when

from pagemill.operators.extract import extract_by_kind
from pagemill.operators.fields import Spec
from pagemill.operators.latest import latest_per_key, top_n_per_key
from pagemill.sources.schemas import HTML_KINDS, IMAGE_KIND


def has_good_status() -> Column:
    """Check for a success status: 200-399 for HTML, exactly 200 for API responses and images."""
    status = col("status")
    return (status == 200) | (col("kind").isin(*HTML_KINDS) & status.between(200, 399))


def payload() -> Column:
    """Return the response bytes: ``content`` for an image, otherwise ``body`` as UTF-8."""
    is_image = col("kind") == IMAGE_KIND
    return when(is_image, col("content")).otherwise(col("body").cast("binary"))


def is_good() -> Column:
    """Check that a response of any kind has a success status and a payload."""
    return has_good_status() & payload().isNotNull()


def address() -> Column:
    """Return the response's final URL after redirects."""
    return coalesce("final_url", "url").alias("address")


def filter_successful_pages(responses: DataFrame, *kinds: str) -> DataFrame:
    """Return successful HTML or JSON responses of ``kinds``. All predicates are pushed down."""
    condition = col("kind").isin(*kinds) & has_good_status() & isnotnull("body")
    return responses.where(condition).select(
        "seq", "kind", "url", address(), "fetched_at", "body"
    )


def filter_successful_images(responses: DataFrame) -> DataFrame:
    """Return the ``seq``, ``url`` and ``content`` of every successfully fetched image."""
    condition = (
        (col("kind") == IMAGE_KIND) & (col("status") == 200) & isnotnull("content")
    )
    return responses.where(condition).select("seq", "url", "content")


def read_pages(responses: DataFrame, specs: Mapping[str, Spec]) -> DataFrame:
    """Extract fields from every successful response of the kinds in ``specs``."""
    return extract_by_kind(filter_successful_pages(responses, *specs), specs)


def current(pages: DataFrame) -> DataFrame:
    """Return the latest page per kind and URL. Extract first to avoid shuffling page bodies."""
    return latest_per_key(pages, ["kind", "url"], ["seq"])


def read_current_pages(responses: DataFrame, specs: Mapping[str, Spec]) -> DataFrame:
    """Extract fields from the current pages of the kinds in ``specs``."""
    return current(
        extract_by_kind(
            filter_successful_pages(responses, *specs), specs, _keep_latest_in_batch
        )
    )


def _keep_latest_in_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the batch's latest capture per kind and URL; this drops most captures of a hot URL."""
    keys = zip(batch["kind"].to_pylist(), batch["url"].to_pylist())
    oldest_first = sorted(zip(batch["seq"].to_pylist(), range(len(batch)), keys))
    return batch.take(
        pa.array({key: index for _, index, key in oldest_first}.values(), pa.int32())
    )


def get_last_snapshots(pages: DataFrame, limit: int) -> DataFrame:
    """Return the latest of each URL's first ``limit`` captures. Drop page bodies before calling."""
    return latest_per_key(
        top_n_per_key(pages, ["url"], ["seq"], limit).drop("place"), ["url"], ["seq"]
    )


def read_last_snapshots(
    pages: DataFrame, specs: Mapping[str, Spec], limit: int
) -> DataFrame:
    """Extract fields from the successful pages selected by :func:`get_last_snapshots`."""
    return get_last_snapshots(
        extract_by_kind(pages, specs, partial(_keep_earliest_in_batch, limit)), limit
    )


def _keep_earliest_in_batch(limit: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the first ``limit`` captures of each URL within this batch."""
    urls = batch["url"].to_pylist()
    url_counts = Counter()
    selected_indices = []
    for index in pc.sort_indices(batch["seq"]).to_pylist():
        url_counts[urls[index]] += 1
        if url_counts[urls[index]] <= limit:
            selected_indices.append(index)
    return batch.take(pa.array(selected_indices, pa.int32()))
