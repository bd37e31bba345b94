"""Load the first result pages of each search into the append-only vacancy collection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, regexp_extract

from pagemill.operators import running
from pagemill.operators.chains import follow_chains
from pagemill.operators.extract import explode_items
from pagemill.operators.required import rejected, filter_valid_items
from pagemill.operators.running import with_running_columns
from pagemill.plans.crawling.paging import (
    materialize_current_pages,
    join_to_searches,
    load_crawl_inputs,
)
from pagemill.plans.vacancies.cards import vacancy_columns
from pagemill.scratch import materialize
from pagemill.sites import layouts
from pagemill.sites.addresses import BOARD_A_SITE, BOARD_B_SITE
from pagemill.sources.schemas import VACANCY_COLUMNS
from pagemill.sources.warehouse import Warehouse

_PAGE_URL_PATTERN = r"(?s)^(.*)&page=(0|[1-9][0-9]*)\z"


def board_a_listing_load(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str | None = None,
    page_count: int = 1,
    only_new: bool = False,
    warehouse: str | None = None,
) -> DataFrame:
    """Paginate through board A's search results and append every card to the collection.

    Runs one search if given a keyword, otherwise all saved searches. If pagination hits a missing
    page or a cycle, the rows found so far are kept. Returns the appended rows.
    """
    searches, responses = load_crawl_inputs(
        spark, data_dir, ["jobs_a"], keyword, page_count, only_new
    )
    searches = searches.where("page_count > 0")
    spec = {
        "cards": layouts.BOARD_A_CARDS,
        "next_url": layouts.NEXT_LINKS["jobs_a_list"],
    }
    pages = materialize_current_pages(responses, {"jobs_a_list": spec})
    chains = follow_chains(searches.withColumnRenamed("page_count", "max_pages"), pages)
    visited_pages = chains.withColumnRenamed("depth", "page")
    requested_pages = join_to_searches(searches, visited_pages).where(
        "page < page_count"
    )
    return _append_cards(requested_pages, BOARD_A_SITE, Warehouse(spark, warehouse))


def board_b_listing_load(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str | None = None,
    page_count: int = 1,
    only_new: bool = False,
    warehouse: str | None = None,
) -> DataFrame:
    """Read board B's numbered result pages and append every card to the collection.

    Runs one search if given a keyword, otherwise all saved searches. Missing pages are skipped and
    later pages are still loaded. Returns the appended rows.
    """
    searches, responses = load_crawl_inputs(
        spark, data_dir, ["jobs_b"], keyword, page_count, only_new
    )
    spec = {"cards": layouts.BOARD_B_CARDS, "has_pager": layouts.BOARD_B_HAS_PAGER}
    pages = materialize_current_pages(responses, {"jobs_b_list": spec})
    return _append_cards(
        join_pages_by_number(searches, pages), BOARD_B_SITE, Warehouse(spark, warehouse)
    )


def numbered_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the captured result pages that each saved board B search requests by page number."""
    searches, responses = load_crawl_inputs(spark, data_dir, ["jobs_b"])
    pages = materialize_current_pages(
        responses, {"jobs_b_list": {"has_pager": layouts.BOARD_B_HAS_PAGER}}
    )
    return join_pages_by_number(searches, pages).select(
        "search_id", "page", "url", "seq"
    )


def join_pages_by_number(searches: DataFrame, pages: DataFrame) -> DataFrame:
    """Join each search to pages 0 to ``page_count - 1``, or page 0 if its start page has no pager.

    Page numbers are parsed from the captured URLs, so a large ``page_count`` adds no overhead.
    """
    url = col("url")
    parsed_pages = pages.drop("has_pager").withColumns(
        {
            "start_url": regexp_extract(url, _PAGE_URL_PATTERN, 1),
            "page": regexp_extract(url, _PAGE_URL_PATTERN, 2).try_cast("int"),
        }
    )
    start_pages = pages.select(url.alias("start_url"), "has_pager")
    result_pages = parsed_pages.where("page IS NOT NULL").join(start_pages, "start_url")
    return join_to_searches(searches, result_pages).where(
        "page < IF(has_pager, page_count, 1)"
    )


def _append_cards(pages: DataFrame, site: str, warehouse: Warehouse) -> DataFrame:
    """Append cards with IDs in capture order, so each link's latest card is its current record.

    The append is the last write, so a load that fails before it can safely be retried.
    """
    cards = materialize(
        explode_items(pages, "cards", ["search_id", "page", "seq", "kind"])
    )
    warehouse["rejected_items/listing_loads"].upsert(rejected(cards))
    sort_columns = ["seq", "pos", "search_id"]
    numbered_cards = with_running_columns(
        filter_valid_items(cards), ["kind"], sort_columns, number=running.row_index()
    )

    def build_new_records(existing: DataFrame) -> DataFrame:
        max_record_id = existing.agg(F.max("record_id")).first()[0] or 0
        return numbered_cards.select(
            "search_id",
            "page",
            "pos",
            *vacancy_columns(),
            lit(site).alias("site"),
            (col("number") + max_record_id + 1).alias("record_id"),
            current_timestamp().alias("stored_at"),
        )

    appended = warehouse["stored_vacancies"].extend(build_new_records)
    return appended.select("search_id", "page", "pos", *VACANCY_COLUMNS)
