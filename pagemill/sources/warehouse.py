"""Output table definitions and the warehouse that stores them."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pagemill.scratch import scratch_path
from pagemill.sources.image_store import ImageStore
from pagemill.sources.schemas import INPUT_SCHEMAS, VACANCY_SCHEMA
from pagemill.sources.tables import KeyedTable, Table


def _table_factory(schema: str, **options) -> partial:
    return partial(Table, schema=schema, **options)


def _keyed_table_factory(keys: str, schema: str, **options) -> partial:
    return partial(KeyedTable, schema=schema, keys=keys.split(", "), **options)


def _counted_table_factory(keys: str, schema: str) -> partial:
    return _keyed_table_factory(keys, f"{schema}, seen BIGINT", totals=("seen",))


def _capture_log_factory(view: Callable[[DataFrame], DataFrame]) -> partial:
    """Define the table of imported responses. Only valid rows have ``kind``/``day`` partition values."""
    metadata_schema = "day DATE, payload_bytes BIGINT, verdict STRING, logged STRUCT<kind STRING, day DATE>"
    return _table_factory(
        f"{INPUT_SCHEMAS['responses']}, {metadata_schema}",
        partition_by=("kind", "day"),
        view=view,
    )


def _restore_logged_columns(captures: DataFrame) -> DataFrame:
    return captures.withColumns(
        {name: captures["logged"][name] for name in ("kind", "day")}
    ).drop("logged")


# Tables that are views over another table's folder.
_TABLE_FOLDERS = {"captures": "responses", "rejected_responses": "responses"}

_PAGE_SCHEMA = "kind STRING, url STRING, seq BIGINT, next_url STRING"
_PEER_SCHEMA = "peer_id BIGINT, peer_name STRING, peer_url STRING, image_url STRING"
_STORY_SCHEMA = (
    "link_news STRING, title_news STRING, name_source STRING, date STRING, published_on DATE, "
    "site STRING"
)
_NEWS_FACT_SCHEMA = (
    "link_news STRING, site STRING, rank INT, title_news STRING, source STRUCT<name: STRING>, "
    "dated STRUCT<date: STRING, published_on: DATE>"
)
_OBSERVED_VACANCY_SCHEMA = (
    "vacancy_link STRING, vacancy_name STRING, company_name STRING, salary_min BIGINT, "
    "salary_max BIGINT, salary_currency STRING, by_agreement BOOLEAN, last_seq BIGINT, "
    "sightings BIGINT"
)
_BOOK_LISTING_DETAIL_SCHEMA = (
    "link STRING, card STRUCT<title: STRING, listing_seq: BIGINT>, "
    "detail STRUCT<detail_seq: BIGINT, url: STRING, price: BIGINT>"
)
_BOOK_SCHEMA = (
    "url STRING, title STRING, price BIGINT, img_urls ARRAY<STRING>, img_info ARRAY<STRING>, "
    "features_books MAP<STRING, STRING>"
)

TABLES = {
    # Captures and request queues for the fetcher.
    "captures": _capture_log_factory(_restore_logged_columns),
    "responses": _capture_log_factory(
        lambda df: df.where("kind IS NOT NULL").drop("logged")
    ),
    "imported_files": _table_factory(
        "file_id STRING, file_path STRING, seqs ARRAY<BIGINT>", compacts=True
    ),
    "first_requests": _table_factory("target STRING, url STRING, requests BIGINT"),
    "pending_requests": _table_factory(
        "url STRING, forced BOOLEAN, mentions BIGINT, first_found_at TIMESTAMP"
    ),
    "resume_requests": _table_factory(
        "search_id BIGINT, url STRING, pages_done INT, attempts BIGINT, last_status INT"
    ),
    "image_requests": _table_factory("url STRING, books BIGINT, attempts BIGINT"),
    "blank_page_requests": _table_factory(
        "kind STRING, url STRING, seq BIGINT, last_content_seq BIGINT"
    ),
    "seen_urls": _table_factory("block BIGINT, blocks BIGINT, words ARRAY<BIGINT>"),
    # Latest parsed content of each page, for incremental crawls.
    "vacancy_pages": _keyed_table_factory(
        "kind, url",
        f"{_PAGE_SCHEMA}, address STRING, anchors ARRAY<STRUCT<title STRING, link STRING>>, "
        "cards ARRAY<STRUCT<title STRING, link STRING, pay STRING>>, detail_pay STRING",
    ),
    "book_pages": _keyed_table_factory(
        "kind, url",
        f"{_PAGE_SCHEMA}, address STRING, cards ARRAY<STRUCT<title STRING, link STRING>>, price BIGINT, "
        "img_urls ARRAY<STRING>, features_books MAP<STRING, STRING>",
    ),
    "follower_pages": _keyed_table_factory(
        "kind, url",
        f"{_PAGE_SCHEMA}, fetched_at TIMESTAMP, refusal STRING, peers ARRAY<STRUCT<{_PEER_SCHEMA}>>",
    ),
    # Vacancies.
    "stored_vacancies": _table_factory(
        f"{INPUT_SCHEMAS['stored_vacancies']}, search_id BIGINT, page INT, pos INT"
    ),
    "vacancies": _keyed_table_factory("vacancy_link", VACANCY_SCHEMA),
    "compacted_vacancies": _table_factory(
        f"{VACANCY_SCHEMA}, copies BIGINT, first_stored_at TIMESTAMP, last_stored_at TIMESTAMP"
    ),
    "vacancy_archive": _table_factory(
        f"batch_no INT, pos BIGINT, record_id BIGINT, {VACANCY_SCHEMA}",
        file_format="json",
    ),
    # News, posts, books, followers and API lookups.
    "news": _keyed_table_factory("link_news", _STORY_SCHEMA),
    "news_facts": _keyed_table_factory("link_news, site", _NEWS_FACT_SCHEMA),
    "posts": _keyed_table_factory(
        "link_to_post",
        "link_to_post STRING, seq BIGINT, text STRING, date STRING, likes BIGINT, share BIGINT, "
        "like_views BIGINT",
    ),
    "book_catalog": _keyed_table_factory("url", _BOOK_SCHEMA),
    "books": _keyed_table_factory("url", f"{_BOOK_SCHEMA}, last_item_seq BIGINT"),
    "book_images": ImageStore,
    "item_images": ImageStore,
    "removed_images": _keyed_table_factory(
        "path", "path STRING, image_url STRING, size_bytes BIGINT"
    ),
    "downloaded_images": _table_factory("url STRING, path STRING, content BINARY"),
    "stored_edges": _keyed_table_factory(
        "user_id, subs_type, peer_id",
        f"{INPUT_SCHEMAS['stored_edges']}, peer_id BIGINT",
    ),
    "repo_lists": _keyed_table_factory(
        "username", "username STRING, names ARRAY<STRING>", file_format="json"
    ),
    "model_reports": _table_factory(
        "path STRING, metric STRING, train_rows BIGINT, test_rows BIGINT, model DOUBLE, "
        "baseline DOUBLE"
    ),
    # Tables maintained by streaming jobs.
    "live_vacancies": _keyed_table_factory(
        "vacancy_link", _OBSERVED_VACANCY_SCHEMA, totals=("sightings",)
    ),
    "live_books": _keyed_table_factory("link", _BOOK_LISTING_DETAIL_SCHEMA),
    "captured_vacancies": _keyed_table_factory(
        "vacancy_link", _OBSERVED_VACANCY_SCHEMA, totals=("sightings",)
    ),
    "captured_books": _counted_table_factory("link", _BOOK_LISTING_DETAIL_SCHEMA),
    "captured_news": _keyed_table_factory("link_news", f"{_STORY_SCHEMA}, seen BIGINT"),
    "captured_news_facts": _counted_table_factory("link_news, site", _NEWS_FACT_SCHEMA),
    "captured_edges": _counted_table_factory(
        "user_id, subs_type, peer_id",
        f"user_id STRING, subs_type STRING, {_PEER_SCHEMA}",
    ),
    "request_queue": _table_factory("url STRING, forced BOOLEAN", compacts=True),
    "follower_counts": _keyed_table_factory(
        "user_id, subs_type",
        "user_id STRING, subs_type STRING, peers BIGINT, pages BIGINT, last_fetched_at TIMESTAMP",
        totals=("peers", "pages"),
    ),
    "failure_hours": _keyed_table_factory(
        "kind, hour_start",
        "kind STRING, hour_start TIMESTAMP, attempts BIGINT, failures BIGINT, alert BOOLEAN",
    ),
    "request_events": _table_factory(
        "url STRING, at BIGINT, link_id BIGINT, tried BIGINT, good BIGINT",
        compacts=True,
    ),
    "request_outcomes": _keyed_table_factory(
        "link_id",
        "link_id BIGINT, url STRING, found_at TIMESTAMP, attempts BIGINT, answered BOOLEAN",
    ),
    # Quarantine.
    "rejected_responses": _capture_log_factory(
        lambda df: _restore_logged_columns(df.where("kind IS NULL"))
    ),
    "rejected_items": _keyed_table_factory(
        "seq, pos", "seq BIGINT, pos INT, kind STRING, reason STRING"
    ),
    "rejected_pages": _keyed_table_factory(
        "seq", "seq BIGINT, url STRING, reason STRING"
    ),
    "rejected_files": _keyed_table_factory(
        "file_name", "file_name STRING, reason STRING"
    ),
    "rejected_exports": _keyed_table_factory(
        "path", "path STRING, image_url STRING, reason STRING"
    ),
    "rejected_vacancies": _table_factory(INPUT_SCHEMAS["stored_vacancies"]),
    "rejected_book_items": _keyed_table_factory(
        "item_seq", INPUT_SCHEMAS["book_items"]
    ),
}


class Warehouse:
    """A folder of output tables, accessed by name: ``Warehouse(spark, root)["news"].read()``.

    A name such as ``rejected_items/news`` opens a job-specific instance of a table. Without a
    ``root``, tables are written to scratch space and last only as long as the application, which
    is useful for trial runs.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else scratch_path(spark)

    def __getitem__(self, name: str) -> Table | KeyedTable | ImageStore:
        factory = TABLES.get(name.partition("/")[0])
        if factory is None:
            raise KeyError(
                f"{name!r} is none of the tables {', '.join(sorted(TABLES))}."
            )
        return factory(self.spark, f"{self.root}/{_TABLE_FOLDERS.get(name, name)}")
