"""Incremental updates of the vacancy, book, news and edge collections from imported responses.

A single stream reads the deduplicated table of imported responses. Because ``seen`` is a
cumulative count, every table uses the batch label to apply each micro-batch exactly once.
"""

import time
from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pagemill.operators.captures import read_pages
from pagemill.operators.extract import explode_items
from pagemill.operators.required import rejected
from pagemill.operators.unions import union_by_name
from pagemill.plans.crawling.captures import FILES_PER_IMPORT, import_new_files
from pagemill.plans.followers.crawl import (
    FOLLOWERS_KIND,
    follower_pages,
    extract_page_edges,
)
from pagemill.plans.news.ingest import FACT_VERSION, assemble, facts, news_specs
from pagemill.sites.layouts import VACANCY_CARDS
from pagemill.sources.capture_files import CaptureFiles
from pagemill.sources.warehouse import Warehouse
from pagemill.streaming.catalogues import (
    BOOK_SPECS,
    upsert_book_pages,
    upsert_vacancy_cards,
)
from pagemill.streaming.runner import run_stream, running_stream, read_response_stream

_STREAM_NAME = "collections"
_VACANCY_SPECS = {kind: {"cards": cards} for kind, cards in VACANCY_CARDS.items()}
_EXTRACTION_SPECS = _VACANCY_SPECS | BOOK_SPECS | news_specs()
_IMPORT_POLL_INTERVAL = timedelta(seconds=0.25)


def stream_capture_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    files: Sequence[str] | None = None,
    files_per_batch: int = FILES_PER_IMPORT,
    interval: timedelta | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Import the fetcher's response log and incrementally update the four collections.

    Imports ``files`` (by default, the log in ``data_dir``) in batches of ``files_per_batch``, while
    a concurrent stream processes the stored responses. If ``interval`` is set, keeps polling for
    new files. Returns one row per vacancy, book, news story and edge, with its occurrence count.
    """
    store = Warehouse(spark, warehouse)
    paths = files or [f"{data_dir}/responses.parquet"]
    write_batch = partial(_upsert_records, store)
    with running_stream(
        _parse_responses(store), store, _STREAM_NAME, write_batch, _IMPORT_POLL_INTERVAL
    ) as query:
        while True:
            for _ in import_new_files(
                CaptureFiles(spark, paths), store, files_per_batch
            ):
                if error := query.exception():
                    raise error
            query.processAllAvailable()
            if interval is None:
                return _summarize_collections(store)
            time.sleep(interval.total_seconds())


def follow_captures(
    spark: SparkSession, data_dir: str, *, interval: timedelta | None = None
) -> DataFrame:
    """Update a warehouse's four collections from the responses that other jobs import into it."""
    store = Warehouse(spark, data_dir)
    run_stream(
        _parse_responses(store),
        store,
        _STREAM_NAME,
        partial(_upsert_records, store),
        interval,
    )
    return _summarize_collections(store)


def _parse_responses(store: Warehouse) -> DataFrame:
    """Parse the stream of stored responses. Each branch reads only its own ``kind`` partitions."""
    followers = follower_pages(read_response_stream(store, [FOLLOWERS_KIND]))
    return union_by_name(
        [
            read_pages(
                read_response_stream(store, list(_EXTRACTION_SPECS)), _EXTRACTION_SPECS
            ),
            followers,
        ]
    )


def _upsert_records(store: Warehouse, pages: DataFrame, label: str) -> None:
    # The first micro-batch is empty if the stream starts before the first import.
    if pages.isEmpty():
        return
    cards, items = (
        explode_items(pages, name, ["seq", "kind"]) for name in ("cards", "items")
    )
    rejects = rejected(cards).union(rejected(items))
    store["rejected_items/collections"].upsert(
        rejects, keys_are_unique=True, label=label
    )
    vacancy_cards = cards.where(col("kind").isin(*VACANCY_CARDS))
    upsert_vacancy_cards(vacancy_cards, store["captured_vacancies"], label)
    upsert_book_pages(pages, store["captured_books"], label)
    _upsert_news(pages, store, label)
    edges = extract_page_edges(pages).withColumn("seen", lit(1))
    store["captured_edges"].upsert(
        edges, order=["seq", "pos"], nulls_overwrite=True, label=label
    )


def _upsert_news(pages: DataFrame, store: Warehouse, label: str) -> None:
    """Stage headlines and articles as facts, in any arrival order, and rebuild affected stories."""
    table = store["captured_news_facts"]
    has_history = table.exists()
    upserted_facts = table.upsert(facts(pages), order=FACT_VERSION, label=label)
    story_facts = (
        table.lookup(upserted_facts.select("link_news"))
        if has_history
        else upserted_facts
    )
    stories = assemble(story_facts, F.sum("seen").alias("seen"))
    store["captured_news"].upsert(
        stories, nulls_overwrite=True, keys_are_unique=True, label=label
    )


def _summarize_collections(store: Warehouse) -> DataFrame:
    projections = {
        "vacancies": (
            "vacancy_link",
            "vacancy_name",
            "salary_min AS amount",
            "sightings AS seen",
        ),
        "books": ("link", "card.title", "detail.price AS amount", "seen"),
        "news": ("link_news", "title_news", "published_on", "seen"),
        "edges": (
            "concat_ws('/', user_id, subs_type, string(peer_id))",
            "peer_name",
            "seen",
        ),
    }
    records = union_by_name(
        store[f"captured_{collection}"]
        .read()
        .selectExpr(f"{key} AS record_key", f"{name} AS name", *extra_columns)
        .withColumn("collection", lit(collection))
        for collection, (key, name, *extra_columns) in projections.items()
    )
    # Product pages with no matching card yet are stored, but do not count as books.
    return records.where("seen > 0").select(
        "collection", "record_key", "name", "amount", "published_on", "seen"
    )
