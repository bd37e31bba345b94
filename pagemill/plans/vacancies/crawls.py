"""Crawl all pages of the job boards' listings into a table with one row per vacancy."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from pagemill.functions.amounts import SALARY_COLUMNS, parse_salary_columns
from pagemill.functions.urls import is_hosted_under
from pagemill.operators.captures import read_current_pages
from pagemill.operators.chains import find_reachable_pages
from pagemill.operators.details import join_detail_pages
from pagemill.operators.extract import explode_items
from pagemill.operators.fields import Spec
from pagemill.operators.latest import latest_per_key
from pagemill.operators.required import rejected, filter_valid_items
from pagemill.operators.unions import union_by_name
from pagemill.plans.crawling.paging import (
    select_searches,
    materialize_current_pages,
    load_crawl_inputs,
)
from pagemill.plans.crawling.periods import (
    DEFAULT_PERIOD_BOUNDARIES,
    run_by_period,
    merge_with_stored_pages,
)
from pagemill.plans.vacancies.cards import get_latest_sightings
from pagemill.plans.vacancies.collection import get_current_vacancies
from pagemill.scratch import materialize
from pagemill.sites import layouts
from pagemill.sites.addresses import BOARD_A_DOMAIN, BOARD_B_DOMAIN
from pagemill.sources.inputs import read_input, read_period
from pagemill.sources.schemas import VACANCY_COLUMNS
from pagemill.sources.warehouse import Warehouse

_CRAWLED_COLUMNS = ("vacancy_link", "vacancy_name", *SALARY_COLUMNS, "site")

# Conflicts are resolved by highest rank, then latest capture, regardless of write order.
_VERSION_COLUMNS = ("rank", "seq", "pos", "pay_seq")
_COLLECTION_RANK = 0


@dataclass(frozen=True)
class JobBoard:
    """A job board's extraction specs and the transform from its listing items to vacancies.

    ``vacancies`` takes the exploded rows of the array column named by ``items`` and all current
    pages. It returns one row per link with ``link``, ``title``, ``pay``, the item's ``seq`` and
    ``pos``, and the ``pay_seq`` of the page the salary came from. If several boards list the same
    link, the highest ``rank`` takes precedence.
    """

    site: str
    rank: int
    domain: str
    specs: Mapping[str, Spec]
    items: str
    vacancies: Callable[[DataFrame, DataFrame], DataFrame]


def _vacancies_from_detail_pages(anchors: DataFrame, pages: DataFrame) -> DataFrame:
    internal_links = filter_valid_items(anchors).where(
        is_hosted_under(col("link"), BOARD_A_DOMAIN)
    )
    detail_pages = pages.where("kind = 'jobs_a_detail'").selectExpr(
        "url", "address", "detail_pay AS pay", "seq AS pay_seq"
    )
    joined = join_detail_pages(internal_links, detail_pages)
    return joined.selectExpr("address AS link", "title", "pay", "seq", "pos", "pay_seq")


def _vacancies_from_cards(cards: DataFrame, _pages: DataFrame) -> DataFrame:
    latest_cards = get_latest_sightings(cards)
    return latest_cards.selectExpr(
        "link", "title", "pay", "seq", "pos", "seq AS pay_seq"
    )


BOARD_A = JobBoard(
    site="jobs_a",
    rank=1,
    domain=BOARD_A_DOMAIN,
    specs={
        "jobs_a_list": {
            "anchors": layouts.BOARD_A_TITLE_ANCHORS,
            "next_url": layouts.NEXT_LINKS["jobs_a_list"],
        },
        "jobs_a_detail": layouts.BOARD_A_DETAIL,
    },
    items="anchors",
    vacancies=_vacancies_from_detail_pages,
)
BOARD_B = JobBoard(
    site="jobs_b",
    rank=2,
    domain=BOARD_B_DOMAIN,
    specs={
        "jobs_b_list": {
            "cards": layouts.BOARD_B_CARDS_WITH_PROMOTED,
            "next_url": layouts.NEXT_LINKS["jobs_b_list"],
        },
    },
    items="cards",
    vacancies=_vacancies_from_cards,
)
BOARDS = (BOARD_A, BOARD_B)
_SITES = [board.site for board in BOARDS]
_EXTRACTION_SPECS = {
    kind: spec for board in BOARDS for kind, spec in board.specs.items()
}


def crawl_boards(
    searches: DataFrame,
    pages: DataFrame,
    boards: Sequence[JobBoard],
    warehouse: Warehouse,
) -> DataFrame:
    """Return one vacancy per link with its version columns, and quarantine invalid items.

    All boards share the current ``pages`` and a single traversal of the pagination links.
    """
    listings = materialize(find_reachable_pages(searches, pages))
    rejected_dfs, vacancy_dfs = [], []
    for board in boards:
        items = explode_items(listings, board.items, ["seq", "kind"])
        rejected_dfs.append(rejected(items))
        source_columns = {"site": lit(board.domain), "rank": lit(board.rank)}
        vacancy_dfs.append(board.vacancies(items, pages).withColumns(source_columns))
    warehouse["rejected_items/vacancy_crawls"].upsert(
        union_by_name(rejected_dfs), keys_are_unique=True
    )
    return latest_per_key(union_by_name(vacancy_dfs), ["link"], ["rank"]).select(
        col("link").alias("vacancy_link"),
        col("title").alias("vacancy_name"),
        *parse_salary_columns(col("pay")),
        "site",
        *_VERSION_COLUMNS,
    )


def board_a_detail_crawl(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Crawl board A's listings, extract salaries from the detail pages, and upsert by address.

    Runs one search if given a keyword, otherwise all saved searches. Vacancies whose detail page
    was never fetched successfully are skipped.
    """
    return _crawl(spark, data_dir, BOARD_A, keyword, Warehouse(spark, warehouse))


def board_b_card_crawl(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Crawl board B's listings and upsert all cards by link, including promoted cards.

    Runs one search if given a keyword, otherwise all saved searches.
    """
    return _crawl(spark, data_dir, BOARD_B, keyword, Warehouse(spark, warehouse))


def vacancy_crawl_both_boards(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Crawl both boards in one run and merge the results into the vacancy table.

    The collection's current vacancies are upserted first, and crawled values take precedence over
    them. Crawls do not extract the company, so its stored value is preserved. Returns the full
    table with each row's merge ``outcome`` for this crawl: kept, inserted or updated.
    """
    store = Warehouse(spark, warehouse)
    _upsert_collection(read_input(spark, data_dir, "stored_vacancies"), store)
    searches, responses = load_crawl_inputs(spark, data_dir, _SITES, keyword)
    crawled = crawl_boards(
        searches, materialize_current_pages(responses, _EXTRACTION_SPECS), BOARDS, store
    )
    merged = store["vacancies"].merge(
        crawled, order=_VERSION_COLUMNS, keys_are_unique=True
    )
    return merged.select(*VACANCY_COLUMNS, "outcome")


def update_vacancies(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Incrementally update the vacancy table from both boards' pages in a period (default: all).

    Pagination chains continue across periods, and listings are joined to their detail pages
    regardless of arrival order. Returns the ``inserted`` and ``updated`` vacancies. Vacancies that
    are no longer reachable are left unchanged. A run for a single ``keyword`` sees only some of
    the listings, so it does not overwrite values from newer captures.
    """
    store = Warehouse(spark, warehouse)
    _upsert_collection(read_input(spark, data_dir, "stored_vacancies"), store)
    new_pages = read_current_pages(
        read_period(spark, data_dir, since, until), _EXTRACTION_SPECS
    )
    pages = merge_with_stored_pages(new_pages, store["vacancy_pages"])
    crawled = crawl_boards(
        select_searches(spark, data_dir, _SITES, keyword), pages, BOARDS, store
    )
    changes = store["vacancies"].revise(
        crawled,
        compared=_CRAWLED_COLUMNS[1:],
        order=_VERSION_COLUMNS,
        overrule=keyword is None,
    )
    fields = (name for name in VACANCY_COLUMNS if name != "vacancy_link")
    return changes.select("vacancy_link", "change", *fields)


def vacancy_incremental_crawl(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str | None = None,
    since: datetime | None = None,
    cuts: Sequence[datetime] = DEFAULT_PERIOD_BOUNDARIES,
    until: datetime | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Backfill from both boards' pages in incremental runs, and return each run's changes.

    A new run starts at each period boundary in ``cuts`` between ``since`` and ``until``.
    """
    return run_by_period(
        update_vacancies,
        spark,
        data_dir,
        since,
        cuts,
        until,
        warehouse,
        keyword=keyword,
    )


def _upsert_collection(collection: DataFrame, warehouse: Warehouse) -> None:
    """Upsert the collection's current vacancies, unless it has no new rows since the last upsert."""
    row_count, max_record_id = collection.agg(count("*"), F.max("record_id")).first()
    fields = [
        name for name in (*VACANCY_COLUMNS, "record_id") if name != "vacancy_link"
    ]
    warehouse["vacancies"].upsert(
        get_current_vacancies(collection, fields),
        order=[lit(_COLLECTION_RANK), "record_id"],
        nulls_overwrite=True,
        keys_are_unique=True,
        label=f"collection.{row_count}.{max_record_id}",
    )


def _crawl(
    spark: SparkSession,
    data_dir: str,
    board: JobBoard,
    keyword: str | None,
    warehouse: Warehouse,
) -> DataFrame:
    searches, responses = load_crawl_inputs(spark, data_dir, [board.site], keyword)
    crawled = crawl_boards(
        searches, materialize_current_pages(responses, board.specs), [board], warehouse
    )
    upserted = warehouse["vacancies"].upsert(
        crawled, order=_VERSION_COLUMNS, keys_are_unique=True
    )
    return upserted.select(*_CRAWLED_COLUMNS)
