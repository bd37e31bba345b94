"""Domains and URL templates. URLs never contain API keys; the fetcher adds them."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    url_encode,
    when,
)

from pagemill.functions.text import empty_to_null

BOARD_A_DOMAIN = "jobs-a.example"
BOARD_B_DOMAIN = "jobs-b.example"
BOOKS_DOMAIN = "books.example"
BLOGS_DOMAIN = "blogs.example"
CRAWLED_DOMAINS = (BOARD_A_DOMAIN, BOARD_B_DOMAIN, BOOKS_DOMAIN, BLOGS_DOMAIN)

# Values that listing loads write to the ``site`` column of the vacancy collection.
BOARD_A_SITE = f"https://{BOARD_A_DOMAIN}"
BOARD_B_SITE = f"www.{BOARD_B_DOMAIN}"


class SearchSite(NamedTuple):
    """Search configuration for a site: its result page kind and start URL components."""

    kind: str
    before_keyword: str
    if_only_new: str = ""
    without_keyword: str | None = None

    def start_url(self, keyword: Column, only_new: Column) -> Column:
        """Build the URL of the first result page for a keyword, which may be empty."""
        suffix = when(only_new, self.if_only_new).otherwise("")
        url = concat(lit(self.before_keyword), url_encode(keyword), suffix)
        return coalesce(when(keyword == "", self.without_keyword), url)


SEARCH_SITES = {
    "jobs_a": SearchSite(
        "jobs_a_list",
        f"https://{BOARD_A_DOMAIN}/search/vacancy?text=",
        if_only_new="&area=3&search_period=1&items_on_page=20",
    ),
    "jobs_b": SearchSite(
        "jobs_b_list",
        f"https://www.{BOARD_B_DOMAIN}/vacancy/search/?keywords=",
        if_only_new="&period=1",
    ),
    "books": SearchSite(
        "book_list",
        f"https://www.{BOOKS_DOMAIN}/search/result/?q=",
        without_keyword=f"https://www.{BOOKS_DOMAIN}/",
    ),
}

RELATIONS = ("subscriber", "subscription")


def with_start_url(searches_df: DataFrame) -> DataFrame:
    """Filter searches to known sites and add the ``start_url`` and page ``kind`` columns."""

    def lookup_by_site(get_value: Callable[[SearchSite], Column | str]) -> Column:
        cases = (
            when(col("site") == name, get_value(site))
            for name, site in SEARCH_SITES.items()
        )
        return coalesce(*cases)

    keyword = coalesce("keyword", lit(""))
    return (
        searches_df.where(col("site").isin(*SEARCH_SITES))
        .withColumn("kind", lookup_by_site(lambda site: site.kind))
        .withColumn(
            "start_url",
            lookup_by_site(lambda site: site.start_url(keyword, col("only_new"))),
        )
    )


def geocode_url(city: Column) -> Column:
    """Build the geocoding API URL for a city."""
    prefix = "http://api.weather.example/geo/1.0/direct?q="
    return concat(lit(prefix), url_encode(city), lit("&lang=ru"))


def repos_url(username: Column) -> Column:
    """Build the API URL that lists an account's repositories."""
    return concat(lit("https://api.code.example/users/"), username, lit("/repos"))


def followers_url(user_id: Column, relation: Column) -> Column:
    """Build the URL of the first page of a user's subscribers or subscriptions."""
    return concat(lit(f"https://{BLOGS_DOMAIN}/subsite/"), relation, lit("s/"), user_id)


def followers_page_url(page_url: Column, last_id: Column, sort_value: Column) -> Column:
    """Build the URL of the page after a cursor, given any page URL of the same follower list."""
    base_url = regexp_replace(page_url, r"(?s)\?lastId=.*&mode=raw\z", "")
    template = "%s?lastId=%s&lastSortingValue=%s&mode=raw"
    return format_string(template, base_url, last_id, sort_value)


def parse_followers_url(url: Column) -> list[Column]:
    """Extract ``user_id`` and ``subs_type`` from a follower page URL; null if it does not match."""
    pattern = (
        rf"^(?:[^/?#]*//[^/?#]*)?/subsite/({'|'.join(RELATIONS)})s/([^/?#]+)(?:[?#]|\z)"
    )
    return [
        empty_to_null(regexp_extract(url, pattern, 2)).alias("user_id"),
        empty_to_null(regexp_extract(url, pattern, 1)).alias("subs_type"),
    ]
