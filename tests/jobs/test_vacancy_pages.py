"""Tests for vacancy jobs that parse captured pages, against a page-by-page reference."""

from copy import copy
from types import SimpleNamespace

import pytest

from pagemill.plans.crawling.paging import load_crawl_inputs
from pagemill.plans.vacancies import cards, crawls, drift, listing_loads
from pagemill.plans.vacancies.collection import search_vacancies
from pagemill.sources.warehouse import Warehouse
from tests.support import listings
from tests.support.dataset import assert_rows, group_by_key, collect_rows
from tests.support.dom import with_class, attr_equals, attr_contains, joined_text, tag
from tests.support.records import latest_vacancies
from tests.support.values import is_in_domain, pay


def detail_pay(page):
    return pay(
        joined_text(
            page.dom.every(
                tag("span"), child_of=attr_equals("div", "data-qa", "vacancy-salary")
            )
        )
    )


def expected_listing_rows(numbered_pages, site):
    return [
        (
            search_id,
            page_no,
            card.pos,
            card.title,
            card.company,
            card.link,
            *pay(card.pay),
            site,
        )
        for search_id, page_no, page in numbered_pages
        for card in listings.valid_items([page])
    ]


def board_b_pages(data):
    pages_by_url = data.current("jobs_b_list")
    for search in data.searches:
        start_page = pages_by_url.get(listings.start_url(search))
        if search.site == "jobs_b" and start_page:
            page_count = (
                (search.page_count or 0)
                if start_page.dom.first(with_class("a", "f-test-button-1"))
                else 1
            )
            for page_no in range(min(page_count, 1000)):
                if page := pages_by_url.get(f"{start_page.url}&page={page_no}"):
                    yield search.search_id, page_no, page


def board_a_crawl(data):
    details = data.current("jobs_a_detail")
    vacancies = {}
    for anchor in listings.valid_items(
        listings.crawled_pages(data, "jobs_a"), listings.title_anchors
    ):
        if is_in_domain(anchor.link, "jobs-a.example") and (
            page := details.get(anchor.link)
        ):
            vacancies[page.address] = (
                anchor.title,
                *detail_pay(page),
                "jobs-a.example",
            )
    return vacancies


def board_b_crawl(data):
    vacancies = {}
    for page in listings.crawled_pages(data, "jobs_b"):
        for card in page.dom.every(
            attr_contains("div", "class", "f-test-vacancy-item")
        ):
            anchors = card.every(attr_contains("a", "target", "_blank"))
            pay_text = joined_text(
                card.every(
                    tag("span"), child_of=attr_contains("span", "class", "item-salary")
                )
            )
            if joined_text(anchors) and page.link(anchors[0]):
                vacancies[page.link(anchors[0])] = (
                    joined_text(anchors),
                    *pay(pay_text),
                    "jobs-b.example",
                )
    return vacancies


def test_board_a_load_follows_pagination_up_to_page_count(spark, data):
    pages = [
        (search.search_id, depth, page)
        for search in data.searches
        if search.site == "jobs_a"
        for depth, page in enumerate(listings.follow_pagination(data, search)[0])
        if depth < (search.page_count or 0)
    ]
    expected = expected_listing_rows(pages, "https://jobs-a.example")
    assert_rows(listing_loads.board_a_listing_load(spark, data.path), expected)


def test_board_b_load_reads_numbered_pages(spark, data):
    pages = list(board_b_pages(data))
    expected = expected_listing_rows(pages, "www.jobs-b.example")
    assert_rows(listing_loads.board_b_listing_load(spark, data.path), expected)
    expected_pages = [
        (search_id, page_no, page.url, page.seq) for search_id, page_no, page in pages
    ]
    assert_rows(listing_loads.numbered_pages(spark, data.path), expected_pages)


def test_loads_append_to_searchable_collection(spark, awkward, tmp_path):
    root = str(tmp_path)
    loads = [
        listing_loads.board_a_listing_load(
            spark, awkward.path, keyword="R&D C++", warehouse=root
        ),
        listing_loads.board_a_listing_load(
            spark, awkward.path, keyword="R&D C++", warehouse=root
        ),
        listing_loads.board_b_listing_load(
            spark, awkward.path, keyword="x", only_new=True, warehouse=root
        ),
    ]
    assert [load.count() for load in loads] == [5, 5, 3]
    rows = search_vacancies(spark, root).orderBy("record_id").collect()
    assert len({row.record_id for row in rows}) == 13
    assert [row.site for row in rows[-3:]] == ["www.jobs-b.example"] * 3
    rejects = Warehouse(spark, root)["rejected_items/listing_loads"].read()
    reason_counts = rejects.groupBy("reason").count()
    assert_rows(reason_counts, [("neither", 2), ("no_link", 1), ("no_title", 2)])


@pytest.mark.parametrize(
    "job, expected",
    [
        (crawls.board_a_detail_crawl, board_a_crawl),
        (crawls.board_b_card_crawl, board_b_crawl),
    ],
)
def test_crawl_keeps_latest_record_per_vacancy(spark, data, job, expected):
    assert_rows(
        job(spark, data.path), [(link, *row) for link, row in expected(data).items()]
    )


@pytest.mark.parametrize(
    "keyword, stays_in_its_results", [("long", True), ("R&D C++", False)]
)
def test_single_search_parses_only_reachable_pages(
    spark, awkward, keyword, stays_in_its_results
):
    single_search_data = copy(awkward)
    single_search_data.searches = [
        SimpleNamespace(site="jobs_a", keyword=keyword, only_new=False)
    ]
    crawled = crawls.board_a_detail_crawl(spark, awkward.path, keyword=keyword)
    assert_rows(
        crawled,
        [(link, *row) for link, row in board_a_crawl(single_search_data).items()],
    )
    _, responses = load_crawl_inputs(spark, awkward.path, ["jobs_a"], keyword)
    assert (responses.count() < len(awkward.responses) / 2) == stays_in_its_results


def test_crawl_of_both_boards_upserts_into_current_vacancies(spark, data):
    stored = latest_vacancies(data)
    crawled = board_a_crawl(data) | board_b_crawl(data)
    expected = [
        (*list(vars(row).values())[1:9], "kept")
        for link, row in stored.items()
        if link not in crawled
    ]
    for link, (name, *values) in crawled.items():
        existing = stored.get(link)
        expected.append(
            (
                name,
                existing and existing.company_name,
                link,
                *values,
                "updated" if existing else "inserted",
            )
        )
    assert_rows(crawls.vacancy_crawl_both_boards(spark, data.path), expected)


def test_crawl_is_idempotent(spark, awkward, tmp_path):
    def crawl():
        return crawls.vacancy_crawl_both_boards(
            spark, awkward.path, keyword="x", warehouse=str(tmp_path)
        )

    first, second = crawl(), crawl()
    assert first.where("outcome = 'inserted'").count() == 3
    assert second.where("outcome = 'inserted'").count() == 0
    assert_rows(second.drop("outcome"), collect_rows(first.drop("outcome")))


def test_sightings_are_valid_cards_from_all_successful_pages(spark, data):
    expected = [
        (
            c.page.seq,
            c.pos,
            c.page.kind,
            c.page.fetched_at,
            c.title,
            c.company,
            c.link,
            *pay(c.pay),
        )
        for c in listings.sightings(data)
    ]
    assert_rows(cards.vacancy_sightings(spark, data.path), expected)


def test_well_paid_filter_uses_latest_offer_only(spark, data):
    expected = [
        (
            link,
            card.title,
            card.company,
            *pay(card.pay)[:3],
            card.page.kind,
            card.page.seq,
        )
        for link, card in {card.link: card for card in listings.sightings(data)}.items()
        if pay(card.pay)[0] >= 200_000
    ]
    assert_rows(cards.well_paid_vacancies_from_pages(spark, data.path), expected)


def test_delta_compares_pages_with_collection(spark, data):
    old = {
        k: (r.salary_min, r.salary_max, r.salary_currency)
        for k, r in latest_vacancies(data).items()
    }
    new = {card.link: pay(card.pay)[:3] for card in listings.sightings(data)}
    null_pay = (None, None, None)

    def classify_change(link):
        if link in old and link in new:
            return "same" if old[link] == new[link] else "repriced"
        return "new" if link in new else "gone"

    expected = [
        (k, classify_change(k), *old.get(k, null_pay), *new.get(k, null_pay))
        for k in old | new
    ]
    assert_rows(cards.vacancy_crawl_delta(spark, data.path), expected)


def test_detects_pay_conflicts_between_card_and_detail_page(spark, data):
    details = data.current("jobs_a_detail")
    card_offers = {
        c.link: pay(c.pay)[:3] for c in listings.valid_items(data.good("jobs_a_list"))
    }
    detail_offers = {
        link: detail_pay(details[link])[:3] for link in card_offers if link in details
    }
    expected = [
        (k, *card_offers[k], *offer)
        for k, offer in detail_offers.items()
        if offer != card_offers[k]
    ]
    assert_rows(cards.listing_detail_pay_conflicts(spark, data.path), expected)


def test_fill_rates_per_day(spark, data):
    def count_non_null(sightings, field):
        return sum(getattr(card, field) is not None for card in sightings)

    expected = []
    for kind, kind_cards in group_by_key(
        listings.sightings(data), lambda card: card.page.kind
    ).items():
        for day, day_cards in group_by_key(
            kind_cards, lambda card: card.page.fetched_at.date()
        ).items():
            for field in ("company", "pay"):
                rate = count_non_null(day_cards, field) / len(day_cards)
                baseline = count_non_null(kind_cards, field) / len(kind_cards)
                expected.append(
                    (
                        kind,
                        day,
                        field,
                        len(day_cards),
                        count_non_null(day_cards, field),
                        rate,
                        baseline,
                        rate < baseline / 2,
                    )
                )
    assert_rows(drift.selector_drift_daily(spark, data.path), expected)
