"""Reference implementations of listing extraction and pagination, one page at a time."""

from types import SimpleNamespace

from tests.support.dom import Node, with_class, attr_equals, attr_contains, tag
from tests.support.values import encode, onsite_domain, resolve

LISTING_KINDS = {"jobs_a": "jobs_a_list", "jobs_b": "jobs_b_list", "books": "book_list"}


def start_url(search):
    keyword = encode(search.keyword or "")
    if search.site == "jobs_a":
        recency_params = (
            "&area=3&search_period=1&items_on_page=20" if search.only_new else ""
        )
        return f"https://jobs-a.example/search/vacancy?text={keyword}{recency_params}"
    if search.site == "jobs_b":
        recency_params = "&period=1" if search.only_new else ""
        return f"https://www.jobs-b.example/vacancy/search/?keywords={keyword}{recency_params}"
    if search.site == "books":
        return "https://www.books.example/" + (
            keyword and f"search/result/?q={keyword}"
        )
    return None


def next_link(page):
    if page.kind == "jobs_a_list":
        return page.link(page.dom.first(attr_contains("a", "data-qa", "pager-next")))
    if page.kind == "jobs_b_list":
        return page.link(
            page.dom.first(attr_contains("a", "class", "f-test-button-dalshe"))
        )
    pager = page.dom.every(
        attr_contains("a", "href"), child_of=attr_contains("div", "class", "pagination")
    )
    return page.link(pager[-1]) if pager else None


def follow_pagination(dataset, search):
    """Return the result pages of a search and the URL at which pagination stopped."""
    latest_by_url = dataset.current(LISTING_KINDS[search.site])
    url = start_url(search)
    pages = {}
    while url in latest_by_url and url not in pages:
        pages[url] = latest_by_url[url]
        url = next_link(latest_by_url[url])
    return list(pages.values()), url


def crawled_pages(dataset, site):
    """Return the distinct pages reached by paginating the site's searches, oldest first."""
    pages = {
        p.seq: p
        for s in dataset.searches
        if s.site == site
        for p in follow_pagination(dataset, s)[0]
    }
    return [pages[seq] for seq in sorted(pages)]


def title_anchors(page):
    anchors = page.dom.every(attr_contains("a", "data-qa", "__vacancy-title"))
    return _with_positions(
        page, [dict(title=a.first_text(), link=page.link(a)) for a in anchors]
    )


def listed(page):
    """Extract the cards, news items or posts from a page."""
    return _with_positions(page, _PARSERS[page.kind](page))


def valid_items(pages, extract_items=listed):
    return [
        item
        for page in pages
        for item in extract_items(page)
        if item.title and item.link
    ]


def sightings(dataset):
    return valid_items(dataset.good("jobs_a_list", "jobs_b_list"))


def onsite_rows(dataset):
    """Return (row, resolved URL) for each discovered link that points to a crawled domain."""
    resolved = ((row, resolve(row.href, row.page_url)) for row in dataset.found_links)
    return [(row, url) for row, url in resolved if onsite_domain(url)]


def _with_positions(page, items):
    return [
        SimpleNamespace(page=page, pos=pos, **fields)
        for pos, fields in enumerate(items)
    ]


def _parse_board_a(page):
    for card in page.dom.first(
        attr_equals("div", "id", "a11y-main-content")
    ).children():
        title = card.first(with_class("span", "g-user-content")).child()
        yield dict(
            title=title.text(),
            link=page.link(title),
            company=card.first(
                attr_equals("a", "data-qa", "vacancy-serp__vacancy-employer")
            ).text(),
            pay=card.first(
                attr_equals("span", "data-qa", "vacancy-serp__vacancy-compensation")
            ).text(),
        )


def _parse_board_b(page):
    for card in page.dom.every(with_class("div", "f-test-vacancy-item")):
        title, company, *_ = *card.every(tag("a")), Node(), Node()
        salary = card.first(
            with_class("span", "f-test-text-company-item-salary")
        ).child()
        yield dict(
            title=title.text(),
            link=page.link(title),
            company=company.text(),
            pay=salary.text(),
        )


def _parse_books(page):
    for card in page.dom.every(attr_contains("div", "class", "js_product")):
        title = card.first(attr_contains("div", "class", "__title")).first_text()
        yield dict(
            title=title,
            link=page.link(card.first(attr_contains("a", "class", "__link"))),
        )


def _parse_news_a(page):
    for item in page.dom.every(tag("a"), inside=attr_equals("div", "class", "last24")):
        title = item.first(attr_contains("span", "class", "__title")).first_text()
        yield dict(title=title, link=page.link(item))


def _parse_news_b(page):
    for item in page.dom.every(
        tag("li"), inside=attr_contains("ul", "class", "list_half")
    ):
        anchor = item.child(tag("a"))
        yield dict(title=anchor.first_text(), link=page.link(anchor))


def _parse_news_c(page):
    is_stories_container = attr_contains("div", "class", "news-top-flexible-stories")
    for item in page.dom.every(tag("div"), child_of=is_stories_container):
        anchor = item.first(attr_contains("a", "class", "mg-card__link"))
        yield dict(
            title=anchor.first_text(),
            link=page.link(anchor),
            source=item.first(
                attr_contains("a", "class", "mg-card__source-link")
            ).first_text(),
            date=item.first(
                attr_contains("span", "class", "mg-card-source__time")
            ).first_text(),
        )


def _parse_wall(page):
    is_wall_container = attr_contains("div", "id", "page_wall_posts")
    for post in page.dom.every(
        attr_contains("div", "id", "post"), child_of=is_wall_container
    ):
        anchor = post.first(attr_contains("a", "class", "post_link"))
        yield dict(title="not needed", link=page.link(anchor), anchor=anchor, node=post)


_PARSERS = {
    "jobs_a_list": _parse_board_a,
    "jobs_b_list": _parse_board_b,
    "book_list": _parse_books,
    "news_a_front": _parse_news_a,
    "news_b_front": _parse_news_b,
    "news_c_front": _parse_news_c,
    "wall": _parse_wall,
}
