"""Streaming upserts into the vacancy and book tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pagemill.operators.captures import read_pages
from pagemill.operators.extract import explode_items
from pagemill.operators.required import rejected, filter_valid_items
from pagemill.plans.books.items import upsert_items
from pagemill.plans.vacancies.cards import extract_vacancy_cards, vacancy_columns
from pagemill.sites.layouts import BOOK_CARDS, BOOK_PRICE, VACANCY_CARDS
from pagemill.sources.tables import KeyedTable
from pagemill.sources.warehouse import Warehouse
from pagemill.streaming.runner import FILES_PER_BATCH, read_input_stream, run_stream

BOOK_SPECS = {"book_list": {"cards": BOOK_CARDS}, "book_detail": {"price": BOOK_PRICE}}


def upsert_vacancy_cards(cards: DataFrame, table: KeyedTable, label: str) -> None:
    """Upsert valid vacancy cards by link and count the occurrences of each link."""
    valid_cards = filter_valid_items(cards).select(
        *vacancy_columns(),
        col("seq").alias("last_seq"),
        "pos",
        lit(1).alias("sightings"),
    )
    table.upsert(valid_cards, order=["last_seq", "pos"], label=label)


def upsert_book_pages(pages: DataFrame, table: KeyedTable, label: str) -> None:
    """Upsert book cards and product pages into separate struct columns, keyed by link."""
    cards = filter_valid_items(
        explode_items(pages.where("kind = 'book_list'"), "cards", ["seq"])
    ).selectExpr(
        "link", "seq", "pos", "struct(title, seq AS listing_seq) AS card", "1 AS seen"
    )
    details = pages.where("kind = 'book_detail'").selectExpr(
        "url AS link",
        "seq",
        "0 AS pos",
        "struct(seq AS detail_seq, address AS url, price) AS detail",
    )
    updates = cards.unionByName(details, allowMissingColumns=True)
    table.upsert(updates, order=["seq", "pos"], label=label)


def stream_vacancy_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: timedelta | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Stream vacancy cards from listing pages into a table with one row per link.

    Values come from the latest card, but a null company does not overwrite an existing one.
    """
    store = Warehouse(spark, warehouse)
    table = store["live_vacancies"]
    rejects_table = store["rejected_items/live_vacancies"]

    def write_batch(cards: DataFrame, label: str) -> None:
        rejects_table.upsert(rejected(cards), keys_are_unique=True, label=label)
        upsert_vacancy_cards(cards, table, label)

    cards = extract_vacancy_cards(
        read_input_stream(spark, data_dir, "responses", files_per_batch, VACANCY_CARDS)
    )
    run_stream(cards, store, "vacancies", write_batch, interval)
    return table.read()


def stream_listing_detail_join(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: timedelta | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Enrich book cards with their product pages, regardless of arrival order.

    Cards and pages are upserted into different columns of the same row, so either can be
    arbitrarily late without a stateful stream-stream join. Pages with no matching card are
    excluded from the result.
    """
    store = Warehouse(spark, warehouse)

    def write_batch(pages: DataFrame, label: str) -> None:
        upsert_book_pages(pages, store["live_books"], label)

    responses = read_input_stream(
        spark, data_dir, "responses", files_per_batch, BOOK_SPECS
    )
    run_stream(
        read_pages(responses, BOOK_SPECS), store, "book_pages", write_batch, interval
    )
    return (
        store["live_books"]
        .read()
        .where("card IS NOT NULL")
        .select("link", "card.*", "detail.*")
    )


def stream_book_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: timedelta | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Upsert streamed items into the book table and return it with image and feature counts."""
    store = Warehouse(spark, warehouse)
    run_stream(
        read_input_stream(spark, data_dir, "book_items", files_per_batch),
        store,
        "book_items",
        lambda items, label: upsert_items(items, store, label),
        interval,
    )
    return (
        store["books"]
        .read()
        .selectExpr(
            "url",
            "title",
            "price",
            "array_size(img_urls) AS images",
            "array_size(map_keys(features_books)) AS features",
            "last_item_seq",
        )
    )
