"""Schemas of the input tables."""

# Valid values of a response's ``kind``, which identifies its layout.
HTML_KINDS = (
    "jobs_a_list",
    "jobs_a_detail",
    "jobs_b_list",
    "book_list",
    "book_detail",
    "news_a_front",
    "news_a_article",
    "news_b_front",
    "news_b_article",
    "news_c_front",
    "wall",
)
JSON_KINDS = ("followers", "repos", "geocode", "weather")
IMAGE_KIND = "image"
KINDS = (*HTML_KINDS, *JSON_KINDS, IMAGE_KIND)

VACANCY_SCHEMA = (
    "vacancy_name STRING, company_name STRING, vacancy_link STRING, salary_min BIGINT, "
    "salary_max BIGINT, salary_currency STRING, by_agreement BOOLEAN, site STRING"
)
VACANCY_COLUMNS = tuple(column.split()[0] for column in VACANCY_SCHEMA.split(","))

INPUT_SCHEMAS = {
    # The fetcher's log: one row per attempt, numbered by seq.
    "responses": (
        "seq BIGINT, url STRING, final_url STRING, kind STRING, status INT, "
        "fetched_at TIMESTAMP, body STRING, content BINARY"
    ),
    # A later log of job searches, fetched while the job boards were changing their markup.
    "redesign_responses": (
        "seq BIGINT, url STRING, final_url STRING, kind STRING, status INT, "
        "fetched_at TIMESTAMP, body STRING"
    ),
    # Links discovered during crawls, with their raw hrefs.
    "found_links": (
        "link_id BIGINT, page_url STRING, href STRING, dont_filter BOOLEAN, found_at TIMESTAMP"
    ),
    # Pages from any site, for extraction with a user-supplied spec.
    "pages": "page_id BIGINT, url STRING, html STRING",
    # Seeds for crawls and API lookups.
    "searches": "search_id BIGINT, site STRING, keyword STRING, page_count INT, only_new BOOLEAN",
    "cities": "city STRING",
    "code_accounts": "username STRING",
    "tracked_users": "user_id STRING, user_name STRING",
    # Historical data from earlier crawls.
    "stored_vacancies": f"record_id BIGINT, {VACANCY_SCHEMA}, stored_at TIMESTAMP",
    "vacancy_archives": "file_name STRING, body STRING",
    "stored_edges": (
        "record_id BIGINT, user_id STRING, user_name STRING, subs_type STRING, "
        "peer STRUCT<id: BIGINT, name: STRING, url: STRING, image_url: STRING>, "
        "stored_at TIMESTAMP"
    ),
    # Book items waiting to be stored; null means the field was not supplied.
    "book_items": (
        "item_seq BIGINT, url STRING, title STRING, price BIGINT, img_urls ARRAY<STRING>, "
        "features_books MAP<STRING, STRING>, scraped_at TIMESTAMP"
    ),
    # Selector results before cleaning.
    "scraped_fields": (
        "field_id BIGINT, item_id BIGINT, entity STRING, field_name STRING, "
        "fragments ARRAY<STRING>"
    ),
}
