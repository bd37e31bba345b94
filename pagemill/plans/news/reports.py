"""Reports on front-page dwell time and on stories covered by multiple sites."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from pagemill.functions.text import words
from pagemill.operators.captures import read_pages
from pagemill.operators.extract import explode_items
from pagemill.operators.required import filter_valid_items
from pagemill.operators.similarity import find_similar_pairs
from pagemill.plans.news.ingest import NEWS_SITES, news_pages, stories
from pagemill.sources.inputs import read_input


def news_front_page_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each story's time on a front page, best position and number of distinct headlines."""
    specs = {
        site.front_kind: {"items": site.items.only("title", "link")}
        for site in NEWS_SITES
    }
    items = filter_valid_items(
        explode_items(
            read_pages(read_input(spark, data_dir, "responses"), specs), "items"
        )
    )
    return items.groupBy("kind", col("link").alias("link_news")).agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        count_distinct("seq").alias("captures"),
        F.min("pos").alias("best_pos"),
        count_distinct("title").alias("headlines"),
    )


def similar_headlines(
    spark: SparkSession, data_dir: str, *, threshold: Fraction = Fraction(3, 5)
) -> DataFrame:
    """Match stories across news sites by the word overlap of their headlines."""
    news = stories(news_pages(read_input(spark, data_dir, "responses")))
    headlines = news.select(
        col("link_news").alias("id"),
        col("site").alias("origin"),
        words(col("title_news")).alias("words"),
    )
    site_names = [site.name for site in NEWS_SITES]
    return find_similar_pairs(headlines, site_names, threshold).toDF(
        "link_a", "link_b", "similarity"
    )
