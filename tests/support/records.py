"""Row-by-row reference implementations for reading vacancies, prices and follower pages."""

import re

from tests.support.dom import attr_equals
from tests.support.values import decode, get_json_path, price


def latest_vacancies(dataset):
    sorted_rows = sorted(dataset.stored_vacancies, key=lambda row: row.record_id)
    return {
        row.vacancy_link: row for row in sorted_rows if row.vacancy_link is not None
    }


def book_price(page):
    return price(page.dom.first(attr_equals("div", "class", "price")).first_text())


def accepted(response):
    return get_json_path(decode(response.body), "rc") == 200


def peers(response):
    items = get_json_path(decode(response.body), "data", "items", of=list) or []
    return [
        (pos, item["id"], item.get("label"), item.get("url"), item.get("image"))
        for pos, item in enumerate(items)
        if get_json_path(item, "id") is not None
    ]


def accepted_pages(dataset):
    """Yield ((user ID, subscription type), response) for each follower page with ``rc`` 200."""
    for response in filter(accepted, dataset.good("followers")):
        match = re.search(
            r"example/subsite/(subscriber|subscription)s/([^/?]+)(\?|$)", response.url
        )
        if match:
            yield (match[2], match[1]), response
