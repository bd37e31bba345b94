"""Join listing items with the detail pages they link to."""

from pyspark.sql import DataFrame

from pagemill.operators.latest import latest_per_key


def join_detail_pages(items: DataFrame, details: DataFrame) -> DataFrame:
    """Join items to their detail pages, returning one row per detail page ``address``.

    ``items`` has ``link``, ``seq`` and ``pos``, which are preserved; ``details`` has one row per
    ``url``. Links that redirect to the same address are deduplicated, keeping the latest item.
    Items whose page never loaded are dropped. Items are deduplicated by link first, so the join is
    one-to-one even for a promoted link that appears on every page.
    """
    latest_items = latest_per_key(items, ["link"], ["seq", "pos"])
    joined = latest_items.join(details.withColumnRenamed("url", "link"), "link")
    return latest_per_key(joined, ["address"], ["seq", "pos"])
