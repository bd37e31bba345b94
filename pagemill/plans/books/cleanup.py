"""Garbage-collect stored images that are no longer referenced by any book."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, size

from pagemill.operators.captures import filter_successful_images
from pagemill.plans.books.images import (
    get_current_images,
    distinct_image_urls,
    deduplicate_image_files,
    match_loaded_images,
)
from pagemill.plans.books.items import filter_items_with_url
from pagemill.scratch import materialize
from pagemill.sources.inputs import read_input
from pagemill.sources.warehouse import Warehouse


def image_store_cleanup(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Retain only the item images referenced by each book's latest item that has images.

    Images stored under a book's previous title are deleted, while a path shared by several
    editions is retained as long as one of them references it. Returns every path that was already
    stored or that the items would add, with its reference count in ``books``. Removed paths are
    recorded before the store is modified, so an interrupted run is safe to retry.
    """
    store = Warehouse(spark, warehouse)
    responses = read_input(spark, data_dir, "responses")
    items = filter_items_with_url(read_input(spark, data_dir, "book_items"))
    loaded_images = match_loaded_images(
        items, "item_seq", get_current_images(responses)
    )
    items_by_book = items.where(size(distinct_image_urls()) > 0).groupBy("url")
    ref_counts = (
        loaded_images.join(
            items_by_book.agg(F.max("item_seq").alias("item_seq")), "item_seq"
        )
        .groupBy("path")
        .agg(count_distinct("url").alias("books"))
    )

    files = materialize(deduplicate_image_files(loaded_images))
    image_store = store["item_images"]
    report = materialize(
        files.unionByName(image_store.files().join(files, "path", "anti"))
        .select("path", "image_url", "size_bytes")
        .join(ref_counts, "path", "left")
        .fillna({"books": 0})
        .withColumn("removed", col("books") == 0)
    )

    store["removed_images"].upsert(report.where("removed"), keys_are_unique=True)
    referenced = report.where("NOT removed")
    store_existed = image_store.exists()
    image_store.put(
        files.join(referenced, "path", "semi"), filter_successful_images(responses)
    )
    if store_existed:
        image_store.retain(referenced)
    return report
