"""Tests for extraction with declarative specs and custom extractor functions."""

from pagemill.operators.fields import (
    attribute,
    remove_pattern,
    exists,
    items,
    link,
    text,
)
from pagemill.plans.crawling import extraction
from pagemill.sources.warehouse import Warehouse
from tests.support import listings
from tests.support.awkward import ResponseLogBuilder, book_page, card_b
from tests.support.dataset import HTML_KINDS, assert_rows, write_tables
from tests.support.dom import with_class, parse_html, tag
from tests.support.values import clean, resolve


def test_extracts_menu_entries(spark, data):
    expected = []
    for page in data.pages:
        for pos, item in enumerate(
            parse_html(page.html).every(tag("li"), inside=tag("nav"))
        ):
            anchor = item.first(tag("a"))
            href = anchor.attrs.get("href")
            expected.append(
                (page.page_id, pos, anchor.first_text(), href, resolve(href, page.url))
            )
    assert_rows(extraction.extract_records(spark, data.path), expected)


def test_extracts_page_summaries(spark, data):
    def extract_summary(dom):
        footer = next(iter(dom.first(tag("footer")).texts()), "")
        return (
            dom.first(tag("title")).first_text(),
            clean(dom.first(tag("html")).attrs.get("lang")),
            dom.first(tag("h1"), child_of=tag("article")).first_text(),
            clean(footer.partition("·")[0].replace("©", "")),
        )

    expected = [
        (page.page_id, *extract_summary(parse_html(page.html))) for page in data.pages
    ]
    assert_rows(extraction.extract_page_fields(spark, data.path), expected)


def test_accepts_custom_spec(spark, tmp_path):
    html = "<table><tr id=r1><td>No. 7<td><a href=x>go</a><tr><td>No. 8</table>"
    data = write_tables(tmp_path, pages=[(1, "http://h/", html)])
    record_spec = items("tbody > tr", id=attribute("", "id"), url=link("td:last > a"))
    field_spec = {
        "number": text("td", then=remove_pattern("No[.]")),
        "has_form": exists("form"),
    }
    assert_rows(
        extraction.extract_records(spark, data.path, spec=record_spec),
        [(1, 0, "r1", "http://h/x"), (1, 1, None, None)],
    )
    assert_rows(
        extraction.extract_page_fields(spark, data.path, spec=field_spec),
        [(1, "7", False)],
    )


def test_extracts_detail_and_next_links(spark, data):
    expected = []
    for page in data.good(*listings.LISTING_KINDS.values()):
        parse_items = (
            listings.title_anchors if page.kind == "jobs_a_list" else listings.listed
        )
        page_links = [("detail", item.pos, item.link) for item in parse_items(page)]
        page_links.append(("next", 0, listings.next_link(page)))
        expected += [
            (page.seq, role, pos, page.kind, url)
            for role, pos, url in page_links
            if url
        ]
    assert_rows(extraction.extract_links(spark, data.path), expected)


def test_listing_rejects_include_reason(spark, data):
    reasons = {
        (False, False): "neither",
        (True, False): "no_link",
        (False, True): "no_title",
    }
    kinds = [
        *listings.LISTING_KINDS.values(),
        "news_a_front",
        "news_b_front",
        "news_c_front",
        "wall",
    ]
    expected = [
        (page.seq, item.pos, page.kind, reasons[bool(item.title), bool(item.link)])
        for page in data.good(*kinds)
        for item in listings.listed(page)
        if not (item.title and item.link)
    ]
    assert_rows(extraction.listing_rejects(spark, data.path), expected)


def test_blank_pages_are_listed_for_refetch(spark, tmp_path):
    log = ResponseLogBuilder()
    captcha = "<form class=captcha>made up for the test</form>"
    for url, body in [
        ("spoilt", book_page(cover=["c"])),
        ("spoilt", captcha),
        ("empty", ""),
    ]:
        log.add("book_detail", url, body)
    for body, status in [
        (captcha, 200),
        (card_b("x", "/x"), 200),
        (captcha, 403),
        (None, 200),
    ]:
        log.add("jobs_b_list", "recovered", body, status)
    log.add("repos", "not a page", "[]")
    seqs = [row["seq"] for row in log.rows]
    assert_rows(
        extraction.blank_page_requests(
            spark, write_tables(tmp_path, responses=log.rows).path
        ),
        [
            ("book_detail", "spoilt", seqs[1], seqs[0]),
            ("book_detail", "empty", seqs[2], None),
        ],
    )


def test_blank_pages_include_captchas_and_empty_bodies_but_not_empty_search_results(
    spark, tmp_path
):
    # Synthetic responses, logged with seq 10, 13, 16 and so on.
    captcha = "<html><body><form class=captcha>Вы не робот?</form></body></html>"
    log = ResponseLogBuilder()
    log.add(
        "jobs_a_list",
        "no results",
        '<div id="a11y-main-content"></div><footer>©</footer>',
    )
    log.add("jobs_b_list", "blocked", card_b("Юрист", "/1"))
    log.add("jobs_b_list", "blocked", captcha)
    log.add("book_detail", "empty", "")
    log.add("book_detail", "recovered", captcha)
    log.add("book_detail", "recovered", book_page(cover=["a.png"]))
    log.add("wall", "failed", captcha, 503)
    blank_df = extraction.blank_page_requests(
        spark, write_tables(tmp_path, responses=log.rows).path
    )
    assert_rows(
        blank_df,
        [("jobs_b_list", "blocked", 16, 13), ("book_detail", "empty", 19, None)],
    )


def test_blank_pages_include_all_current_captchas_and_no_intact_pages(
    spark, large_sample
):
    blank_seqs = {
        row.seq
        for row in extraction.blank_page_requests(spark, large_sample.path).collect()
    }
    pages = [
        page for kind in HTML_KINDS for page in large_sample.current(kind).values()
    ]
    failed_seqs = {
        page.seq for page in pages if "captcha" in page.body or not page.body
    }
    truncated_seqs = {page.seq for page in pages if not page.body.endswith("</html>")}
    assert set() < failed_seqs <= blank_seqs <= failed_seqs | truncated_seqs


def test_extracts_vacancy_requirements(spark, data):
    expected = []
    for page in data.good("jobs_a_detail"):
        heading = page.dom.first(tag("h1")).text()
        requirements = page.dom.every(
            tag("li"), inside=with_class("div", "description")
        )
        rows = [
            (page.seq, pos, heading, item.text(), False)
            for pos, item in enumerate(requirements)
        ]
        expected += rows if heading else [(page.seq, -1, None, None, True)]
    assert_rows(extraction.custom_extractor(spark, data.path), expected)


def test_extractor_errors_are_isolated_per_response(spark, awkward, tmp_path):
    def extract_numbers(response):
        last_char = response["url"][-1]
        yield {"number": 1}
        yield {"number": {"1": 2, "4": "not a number"}[last_char]}

    extracted_df = extraction.custom_extractor(
        spark,
        awkward.path,
        extractor=extract_numbers,
        schema="number INT",
        kind="news_a_article",
        warehouse=str(tmp_path),
    )

    assert_rows(
        extracted_df.drop("seq"),
        [(0, 1, False), (1, 2, False), (-1, None, True), (-1, None, True)],
    )
    rejected_df = Warehouse(spark, str(tmp_path))[
        "rejected_pages/news_a_article"
    ].read()
    assert_rows(
        rejected_df.selectExpr("right(url, 1)", "split_part(reason, ':', 1)"),
        [("4", "ArrowInvalid"), ("5", "KeyError")],
    )
