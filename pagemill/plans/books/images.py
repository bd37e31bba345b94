"""Book image storage paths, download status and placeholder detection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    octet_length,
    sha2,
    sort_array,
    when,
)

from pagemill.functions.urls import image_path
from pagemill.operators.captures import filter_successful_images
from pagemill.operators.latest import earliest_per_key, latest_per_key
from pagemill.operators.skew import skew_join
from pagemill.scratch import materialize
from pagemill.sources.inputs import read_input
from pagemill.sources.schemas import IMAGE_KIND
from pagemill.sources.warehouse import Warehouse


def distinct_image_urls() -> Column:
    """Return ``img_urls`` with nulls and duplicates removed."""
    return array_distinct(array_compact("img_urls"))


def content_summary_columns() -> list[Column]:
    """Return the ``size_bytes`` and ``sha256`` columns computed from ``content``."""
    return [
        octet_length("content").cast("bigint").alias("size_bytes"),
        sha2("content", 256).alias("sha256"),
    ]


def get_current_images(responses: DataFrame, *, digests: bool = True) -> DataFrame:
    """Return the latest successful ``seq`` per ``image_url``; ``digests`` adds size and hash."""
    summary_cols = content_summary_columns() if digests else []
    images = filter_successful_images(responses).select(
        col("url").alias("image_url"), "seq", *summary_cols
    )
    return latest_per_key(images, ["image_url"], ["seq"])


def match_loaded_images(books: DataFrame, key: str, captures: DataFrame) -> DataFrame:
    """Join book images to :func:`get_current_images` and materialize with ``key`` and ``path``."""
    image_refs = books.select(
        key, "title", explode(distinct_image_urls()).alias("image_url")
    )
    matched = skew_join(image_refs, captures, ["image_url"], spread_by=key)
    path = image_path(col("title"), col("image_url"))
    return materialize(matched.select(key, path.alias("path"), *captures.columns))


def attach_images(books: DataFrame, key: str, loaded_images: DataFrame) -> DataFrame:
    """Replace ``img_urls`` with ``img_info``, the sorted paths of successfully loaded images.

    Books without image URLs pass through unchanged. Adds the ``requested`` and ``loaded``
    counts.
    """
    images_per_book = loaded_images.groupBy(key).agg(
        count("*").cast("int").alias("loaded"),
        sort_array(collect_set("path")).alias("paths"),
    )
    has_image_urls = col("requested") > 0
    return (
        books.join(images_per_book, key, "left")
        .withColumn("requested", array_size(distinct_image_urls()))
        .fillna(0, ["requested", "loaded"])
        .withColumn("img_info", when(has_image_urls, coalesce("paths", array())))
        .withColumn("img_urls", when(~has_image_urls, col("img_urls")))
        .drop("paths")
    )


def deduplicate_image_files(loaded_images: DataFrame) -> DataFrame:
    """Deduplicate by ``path``, keeping the capture whose URL sorts first."""
    files = loaded_images.select("path", "image_url", "seq", "size_bytes", "sha256")
    return earliest_per_key(files, ["path"], ["image_url"])


def image_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the storage path of each pair of book title and image URL."""
    pairs = read_input(spark, data_dir, "book_items").select(
        coalesce("title", lit("")).alias("title"),
        explode(distinct_image_urls()).alias("image_url"),
    )
    return pairs.distinct().withColumn(
        "path", image_path(col("title"), col("image_url"))
    )


def pending_image_requests(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Write the fetch queue of images that book items reference but that have never loaded.

    ``books`` counts the books referencing an image and ``attempts`` counts its failed fetches.
    """
    items = read_input(spark, data_dir, "book_items").where("url != ''")
    ref_counts = (
        items.select(
            col("url").alias("book"), explode(distinct_image_urls()).alias("url")
        )
        .groupBy("url")
        .agg(count_distinct("book").alias("books"))
    )
    responses = read_input(spark, data_dir, "responses").where(
        col("kind") == IMAGE_KIND
    )
    fetch_stats = responses.groupBy("url").agg(
        count("*").alias("attempts"),
        expr("count_if(status = 200 AND content IS NOT NULL) AS successes"),
    )
    pending = (
        ref_counts.join(fetch_stats, "url", "left").fillna(0).where("successes = 0")
    )
    return Warehouse(spark, warehouse)["image_requests"].replace(pending)


def duplicate_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical images served under multiple URLs, and report the wasted storage."""
    images = filter_successful_images(read_input(spark, data_dir, "responses"))
    return (
        latest_per_key(
            images.select("url", "seq", *content_summary_columns()), ["url"], ["seq"]
        )
        .groupBy("sha256", "size_bytes")
        .agg(count("*").alias("urls"), F.min("url").alias("first_url"))
        .where("urls > 1")
        .withColumn("wasted_bytes", expr("size_bytes * (urls - 1)"))
    )
