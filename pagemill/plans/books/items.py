"""Ingest book items, which may be incomplete, duplicated or out of order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, timestamp_micros, unix_micros

from pagemill.functions.text import as_lines, format_map_as_lines
from pagemill.operators.latest import last_non_null
from pagemill.operators.stages import Stage, run_stages
from pagemill.plans.books.images import (
    attach_images,
    get_current_images,
    match_loaded_images,
)
from pagemill.scratch import materialize
from pagemill.sources.inputs import read_input
from pagemill.sources.warehouse import Warehouse

IMAGES_PRIORITY, STORAGE_PRIORITY = 299, 300


def filter_items_with_url(items: DataFrame) -> DataFrame:
    """Return the items that have a non-empty book URL."""
    return items.where("url != ''")


def get_latest_field_values(items: DataFrame, *fields: str) -> DataFrame:
    """Return the latest non-null value of each of ``fields`` per book ``url``."""
    return (
        filter_items_with_url(items)
        .groupBy("url")
        .agg(*last_non_null(fields, ["item_seq"]))
    )


def upsert_items(
    items: DataFrame, warehouse: Warehouse, label: str | None = None
) -> None:
    """Upsert items into the book table field by field, and quarantine those without a URL.

    Conflicts are resolved by ``item_seq``, so batches can be replayed or arrive out of order.
    """
    warehouse["rejected_book_items"].upsert(
        items.where("url IS NULL OR url = ''"), label=label
    )
    valid_items = filter_items_with_url(items).withColumn(
        "last_item_seq", col("item_seq")
    )
    warehouse["books"].upsert(valid_items, order=["item_seq"], label=label)


def upsert_book_items(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 2,
    warehouse: str | None = None,
) -> DataFrame:
    """Upsert all book items into the book table, and return it with arrays and maps as text.

    Items are written in ``batches`` windows of ``scraped_at``, each visible once it is committed.
    """
    if batches < 1:
        raise ValueError("There must be at least one batch.")
    items = read_input(spark, data_dir, "book_items")
    store = Warehouse(spark, warehouse)
    scraped_at = col("scraped_at")
    min_micros, max_micros = items.agg(
        unix_micros(F.min(scraped_at)), unix_micros(F.max(scraped_at))
    ).first()
    if min_micros is not None:
        batch_micros = (max_micros - min_micros) // batches + 1
        for start in range(min_micros, max_micros + 1, batch_micros):
            since, until = (
                timestamp_micros(lit(ts)) for ts in (start, start + batch_micros)
            )
            upsert_items(
                items.where((scraped_at >= since) & (scraped_at < until)), store
            )
    return (
        store["books"]
        .read()
        .select(
            "url",
            "title",
            "price",
            as_lines(col("img_urls")).alias("img_urls"),
            format_map_as_lines(col("features_books")).alias("features"),
            "last_item_seq",
        )
    )


def image_stage(responses: DataFrame, priority: int = IMAGES_PRIORITY) -> Stage:
    """Build a stage that replaces an item's image URLs with the paths of its loaded images."""

    def attach_image_paths(items: DataFrame) -> DataFrame:
        loaded_images = match_loaded_images(
            items, "item_seq", get_current_images(responses, digests=False)
        )
        return attach_images(items, "item_seq", loaded_images)

    return Stage(priority, attach_image_paths)


def storage_stage(warehouse: Warehouse, priority: int = STORAGE_PRIORITY) -> Stage:
    """Build a stage that upserts items by URL and passes them through unchanged."""

    def store_items(items: DataFrame) -> DataFrame:
        items = materialize(items)
        upsert_items(items, warehouse)
        return items

    return Stage(priority, store_items)


def book_item_stages(
    spark: SparkSession,
    data_dir: str,
    *,
    stages: Sequence[Stage] = (),
    warehouse: str | None = None,
) -> DataFrame:
    """Run deduplicated items through the image stage, the storage stage and any extra ``stages``.

    The image stage has priority 299 and the storage stage 300, so a stage needs a lower number to
    affect the stored data. Returns the image counts and paths for each item.
    """
    default_stages = [
        storage_stage(Warehouse(spark, warehouse)),
        image_stage(read_input(spark, data_dir, "responses")),
    ]
    items = read_input(spark, data_dir, "book_items").dropDuplicates(["item_seq"])
    return filter_items_with_url(
        run_stages(materialize(items), [*default_stages, *stages])
    ).select(
        "item_seq",
        "url",
        "requested",
        "loaded",
        as_lines(col("img_info")).alias("img_info"),
        isnotnull("img_urls").alias("has_img_urls"),
    )
