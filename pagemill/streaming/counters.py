"""Streaming aggregations of follower counts and fetch failures."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    timestamp_micros,
    when,
)

from pagemill.functions.dates import truncate_to_utc_hour
from pagemill.plans.followers.crawl import FOLLOWERS_KIND, follower_pages
from pagemill.sites.addresses import parse_followers_url
from pagemill.sources.warehouse import Warehouse
from pagemill.streaming.runner import (
    FILES_PER_BATCH,
    read_input_stream,
    deduplicate_stream,
    run_stream,
)


def stream_follower_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: timedelta | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Maintain exact subscriber and subscription counts per account as pages arrive.

    State is keyed by list and peer rather than holding one set per list, so very popular accounts
    do not cause skew. Each micro-batch increments the counts by its previously unseen rows. Fetch
    timestamps bypass the state store, because the table keeps their maximum.
    """
    store = Warehouse(spark, warehouse)
    table = store["follower_counts"]
    fact_type, value = col("sort"), col("value")

    def write_batch(new_facts: DataFrame, label: str) -> None:
        counts = new_facts.groupBy("user_id", "subs_type").agg(
            count_if(fact_type == "peer").alias("peers"),
            count_if(fact_type == "page").alias("pages"),
            F.max(when(fact_type == "visit", value.try_cast("bigint"))).alias(
                "visited"
            ),
        )
        counts = counts.withColumn("last_fetched_at", timestamp_micros("visited"))
        table.upsert(counts, order=["visited"], keys_are_unique=True, label=label)

    responses = read_input_stream(
        spark, data_dir, "responses", files_per_batch, [FOLLOWERS_KIND]
    )
    pages = follower_pages(responses)

    def explode_facts(map_expr: str) -> DataFrame:
        return (
            pages.where("refusal IS NULL")
            .select(
                *parse_followers_url(col("url")),
                explode(expr(map_expr)).alias("sort", "all"),
            )
            .select("user_id", "subs_type", "sort", explode("all").alias("value"))
            .dropna()
        )

    peers_and_pages = explode_facts(
        "map('peer', CAST(peers.peer_id AS ARRAY<STRING>), 'page', array(url))"
    )
    visits = explode_facts(
        "map('visit', array(CAST(unix_micros(fetched_at) AS STRING)))"
    )
    run_stream(
        deduplicate_stream(peers_and_pages).union(visits),
        store,
        "follower_counts",
        write_batch,
        interval,
    )
    return table.read()


def stream_failure_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    min_failures: int = 3,
    min_failure_rate: float = 0.25,
    files_per_batch: int = FILES_PER_BATCH,
    interval: timedelta | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Count attempts and failures per request kind and UTC hour, and flag outages.

    A failure is a timeout or a status of 400 or above. Late-arriving rows update the counts and
    the alert flag of their hourly window.
    """
    store = Warehouse(spark, warehouse)

    def write_batch(updated_windows: DataFrame, label: str) -> None:
        store["failure_hours"].upsert(
            updated_windows, keys_are_unique=True, label=label
        )

    failures = col("failures")
    alert = (failures >= min_failures) & (
        failures >= min_failure_rate * col("attempts")
    )
    hourly_counts = (
        read_input_stream(spark, data_dir, "responses", files_per_batch)
        .groupBy("kind", truncate_to_utc_hour(col("fetched_at")).alias("hour_start"))
        .agg(
            count("*").alias("attempts"),
            expr("count_if(status IS NULL OR status >= 400) AS failures"),
        )
    )
    run_stream(
        hourly_counts.withColumn("alert", alert),
        store,
        "failure_hours",
        write_batch,
        interval,
    )
    return store["failure_hours"].read()
