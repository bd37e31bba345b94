"""Reports on book prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, try_divide

from pagemill.operators import running
from pagemill.operators.running import with_running_columns
from pagemill.plans.books.items import get_latest_field_values, filter_items_with_url
from pagemill.scratch import materialize
from pagemill.sources.inputs import read_input


def book_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every change in a book's price, and flag new all-time lows."""
    priced_items = filter_items_with_url(
        read_input(spark, data_dir, "book_items")
    ).where("price IS NOT NULL")
    price_history = with_running_columns(
        materialize(
            priced_items.select("item_seq", "url", "scraped_at", "price").distinct()
        ),
        ["url"],
        ["scraped_at", "item_seq"],
        old_price=running.lag_value("price"),
        lowest=running.min_before("price"),
    )
    return price_history.where("price != old_price").selectExpr(
        "item_seq",
        "url",
        "scraped_at",
        "old_price",
        "price AS new_price",
        "price < lowest AS new_low",
    )


def book_feature_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute book counts and price statistics per property value, such as each publisher."""
    books = get_latest_field_values(
        read_input(spark, data_dir, "book_items"), "price", "features_books"
    )
    exact_total = F.sum(col("price").cast("decimal(38,0)"))
    return (
        books.select("price", explode("features_books").alias("feature", "value"))
        .where("value IS NOT NULL")
        .groupBy("feature", "value")
        .agg(
            count("*").alias("books"),
            count("price").alias("priced"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            try_divide(exact_total.cast("double"), count("price")).alias("mean_price"),
        )
    )
