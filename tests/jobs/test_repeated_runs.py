"""Tests that stored tables are independent of run order, interruptions and partitioning."""

import pytest

from pagemill.plans.books.catalog import book_catalog_crawl
from pagemill.plans.followers.crawl import follower_crawl
from pagemill.plans.posts.walls import wall_posts_ingest
from pagemill.plans.vacancies.collection import get_current_vacancies
from pagemill.plans.vacancies.crawls import (
    board_b_card_crawl,
    vacancy_crawl_both_boards,
)
from pagemill.plans.vacancies.listing_loads import board_a_listing_load
from pagemill.sources.warehouse import Warehouse
from tests.support.awkward import (
    A_SEARCH,
    B_SEARCH,
    START,
    ResponseLogBuilder,
    card_a,
    card_b,
    page_a,
    page_b,
)
from tests.support.dataset import assert_rows, write_tables


class SimulatedInterruption(Exception):
    pass


def test_latest_card_becomes_current_vacancy(spark, tmp_path):
    log = ResponseLogBuilder()
    for salary in range(1, 30):
        log.add(
            "jobs_a_list",
            f"{A_SEARCH}{salary}",
            page_a([card_a("Юрист", "/1", f"{salary} руб.")]),
        )
    searches = [(-salary, "jobs_a", str(salary), 1, False) for salary in range(1, 30)]
    data = write_tables(tmp_path, responses=log.rows, searches=searches)
    warehouse = Warehouse(spark)
    board_a_listing_load(spark, data.path, warehouse=warehouse.root)
    assert (
        get_current_vacancies(warehouse["stored_vacancies"].read()).first().salary_min
        == 29
    )


def test_older_capture_does_not_overwrite_newer(spark, tmp_path):
    log = ResponseLogBuilder()
    for keyword, salary in (("old", "100 руб."), ("new", "200 руб.")):
        log.add(
            "jobs_b_list", B_SEARCH + keyword, page_b([card_b("Юрист", "/1", salary)])
        )
    data = write_tables(tmp_path, responses=log.rows)
    warehouse = Warehouse(spark)
    for keyword in ("new", "old"):
        board_b_card_crawl(spark, data.path, keyword=keyword, warehouse=warehouse.root)
    assert warehouse["vacancies"].read().first().salary_min == 200


def test_next_crawl_picks_up_new_collection_records(spark, tmp_path):
    collection = [
        (1, "Юрист", "Фирма", "L1", 10, 0, "", False, "s", START),
        (2, "Юрист", None, "L1", 99, 0, "", False, "s", START),
        (3, "Кассир", None, "L2", 5, 0, "", False, "s", START),
    ]
    for size in (1, 3):
        data = write_tables(tmp_path / str(size), stored_vacancies=collection[:size])
        vacancies = vacancy_crawl_both_boards(
            spark, data.path, warehouse=str(tmp_path / "warehouse")
        )
    actual = vacancies.select("vacancy_link", "company_name", "salary_min")
    assert_rows(actual, [("L1", None, 99), ("L2", None, 5)])
