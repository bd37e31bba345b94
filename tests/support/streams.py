"""Expected output of each streaming job after all input has been processed."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from operator import attrgetter

from tests.support import listings
from tests.support.dataset import group_by_key
from tests.support.records import accepted_pages, book_price, peers
from tests.support.values import pay


def _last_non_null(values):
    return next((value for value in reversed(list(values)) if value is not None), None)


def vacancies(data):
    for link, cards in group_by_key(
        listings.sightings(data), lambda card: card.link
    ).items():
        company = _last_non_null(card.company for card in cards)
        latest = cards[-1]
        yield link, latest.title, company, *pay(latest.pay), latest.page.seq, len(cards)


def cards_with_details(data):
    for link, card in {
        c.link: c for c in listings.valid_items(data.good("book_list"))
    }.items():
        page = data.current("book_detail").get(link)
        detail = (
            (page.seq, page.address, book_price(page)) if page else (None, None, None)
        )
        yield link, card.title, card.page.seq, *detail


def books(data):
    items = sorted(
        (item for item in data.book_items if item.url), key=lambda item: item.item_seq
    )
    for url, versions in group_by_key(items, lambda item: item.url).items():
        title, price, *collections = (
            _last_non_null(getattr(item, name) for item in versions)
            for name in ("title", "price", "img_urls", "features_books")
        )
        sizes = (None if values is None else len(values) for values in collections)
        yield url, title, price, *sizes, versions[-1].item_seq


def follower_counts(data):
    for key, pairs in group_by_key(accepted_pages(data), lambda pair: pair[0]).items():
        pages = [page for _, page in pairs]
        peer_ids = {peer[1] for page in pages for peer in peers(page)}
        yield *key, len(peer_ids), len({page.url for page in pages}), max(
            p.fetched_at for p in pages
        )


def failure_hours(data):
    def kind_and_hour(response):
        return response.kind, response.fetched_at.replace(
            minute=0, second=0, microsecond=0
        )

    for key, attempts in group_by_key(data.responses, kind_and_hour).items():
        failures = sum(r.status is None or r.status >= 400 for r in attempts)
        yield *key, len(attempts), failures, failures >= 3 and 4 * failures >= len(
            attempts
        )


def queued_requests(data):
    links = listings.onsite_rows(data)
    unfiltered_counts = Counter(
        {row.link_id: url for row, url in links if row.dont_filter}.values()
    )
    yield from {(url, False, 1) for row, url in links if not row.dont_filter}
    yield from ((url, True, count) for url, count in unfiltered_counts.items())


def unanswered(data):
    sorted_responses = sorted(data.responses, key=attrgetter("fetched_at"))
    attempts_by_url = group_by_key(sorted_responses, attrgetter("url"))
    successes_by_url = group_by_key(
        (r for r in sorted_responses if r.is_good), attrgetter("url")
    )

    def count_within_hour(responses, start):
        end = start + timedelta(hours=1)
        time_key = attrgetter("fetched_at")
        return bisect_right(responses, end, key=time_key) - bisect_left(
            responses, start, key=time_key
        )

    for link_id, url, found_at in {
        (r.link_id, url, r.found_at) for r, url in listings.onsite_rows(data)
    }:
        if not count_within_hour(successes_by_url[url], found_at):
            yield link_id, url, found_at, count_within_hour(
                attempts_by_url[url], found_at
            )
