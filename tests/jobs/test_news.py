"""Tests for collecting, comparing and grouping news headlines."""

import random
import re
from itertools import combinations

import pytest

from pagemill.plans.news import reports
from tests.support import listings
from tests.support.dataset import assert_rows, group_by_key, only
from tests.support.dom import Node, attr_contains, tag
from tests.support.values import parse_iso_date, stated_day, words


def article(data, kind, link):
    page = data.current(kind).get(link)
    return page.dom if page else Node()


def merge_non_null(old_row, new_row):
    return tuple(
        old if new is None else new for old, new in zip(old_row or new_row, new_row)
    )


def news_a(data):
    rows_by_link = {}
    for item in listings.valid_items(data.good("news_a_front")):
        page = article(data, "news_a_article", item.link)
        date = page.first(
            attr_contains("time", "class", "topic-header__item")
        ).first_text()
        rows_by_link[item.link] = (item.title, "News A", date, stated_day(date))
    return rows_by_link


def news_b(data):
    rows_by_link = {}
    for item in listings.valid_items(data.good("news_b_front")):
        page = article(data, "news_b_article", item.link)
        source = page.first(
            tag("span"), child_of=attr_contains("a", "class", "breadcrumbs__link")
        )
        timestamps = (
            node.attrs.get("datetime")
            for node in page.every(attr_contains("span", "class", "breadcrumbs__text"))
        )
        date = next(
            (timestamp.partition("T")[0] for timestamp in timestamps if timestamp), None
        )
        rows_by_link[item.link] = (
            item.title,
            source.first_text(),
            date,
            parse_iso_date(date),
        )
    return rows_by_link


def news_c(data):
    rows_by_link = {}
    for item in listings.valid_items(data.good("news_c_front")):
        rows_by_link[item.link] = merge_non_null(
            rows_by_link.get(item.link), (item.title, item.source, item.date)
        )
    return {link: (*row, stated_day(row[2])) for link, row in rows_by_link.items()}


def all_news(data):
    rows_by_link = {}
    for collect_site in (news_a, news_b, news_c):
        for link, row in collect_site(data).items():
            rows_by_link[link] = merge_non_null(
                rows_by_link.get(link), (*row, collect_site.__name__)
            )
    return [(link, *row) for link, row in rows_by_link.items()]


def test_front_page_dwell_time(spark, data):
    items = listings.valid_items(
        data.good("news_a_front", "news_b_front", "news_c_front")
    )
    expected = [
        (
            *story_key,
            min(item.page.fetched_at for item in appearances),
            max(item.page.fetched_at for item in appearances),
            len({item.page.seq for item in appearances}),
            min(item.pos for item in appearances),
            len({item.title for item in appearances}),
        )
        for story_key, appearances in group_by_key(
            items, lambda item: (item.page.kind, item.link)
        ).items()
    ]
    assert_rows(reports.news_front_page_dwell(spark, data.path), expected)


def test_similar_headlines_match_brute_force_jaccard(spark, data):
    headlines = sorted((row[0], row[-1], words(row[1])) for row in all_news(data))
    expected = [
        (link_a, link_b, len(a & b) / len(a | b))
        for (link_a, site_a, a), (link_b, site_b, b) in combinations(headlines, 2)
        if site_a != site_b and a & b and 5 * len(a & b) >= 3 * len(a | b)
    ]
    assert_rows(reports.similar_headlines(spark, data.path), expected)
