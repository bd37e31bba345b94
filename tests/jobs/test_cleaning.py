"""Tests for cleaning and normalizing raw selector results."""

import pytest
from pyspark.sql.functions import array_min

from pagemill.functions import amounts
from pagemill.operators.stages import FieldRule, reduce_all, take_first
from pagemill.plans.cleaning import scraped_fields as jobs
from tests.support.dataset import (
    assert_matches_sql,
    assert_rows,
    group_by_key,
    write_tables,
)
from tests.support.values import (
    WHITESPACE_CHARS,
    clean,
    strip_time_suffix,
    price,
    stated_day,
)


def non_null_fragments(row):
    return [fragment for fragment in row.fragments or [] if fragment is not None]


@pytest.mark.parametrize(
    "job",
    [
        jobs.normalize_salaries,
        jobs.normalize_prices,
        jobs.normalize_counters,
        jobs.first_available,
    ],
)
def test_matches_sql(spark, data, job):
    assert_matches_sql(job, spark, data)


def test_normalize_dates(spark, data):
    date_texts = {
        row.field_id: strip_time_suffix(
            next(filter(None, map(clean, non_null_fragments(row))), None)
        )
        for row in data.scraped_fields
        if row.field_name == "date"
    }
    assert_rows(
        jobs.normalize_dates(spark, data.path),
        [(field_id, text, stated_day(text)) for field_id, text in date_texts.items()],
    )


def test_clean_text(spark, data):
    expected = []
    for row in data.scraped_fields:
        if separator := {"title": " ", "text": "\n"}.get(row.field_name):
            value = (
                separator.join(filter(None, map(clean, non_null_fragments(row))))
                or None
            )
            expected.append((row.field_id, row.field_name, value))
        elif row.field_name in ("company", "salary"):
            expected.append(
                (row.field_id, row.field_name, clean("".join(non_null_fragments(row))))
            )
    assert_rows(jobs.clean_text(spark, data.path), expected)


def test_field_processors_build_book_items(spark, data):
    book_fields = sorted(
        (r for r in data.scraped_fields if r.entity == "book"), key=lambda r: r.field_id
    )
    expected = []
    for item_id, rows in group_by_key(book_fields, lambda row: row.item_id).items():
        titles, urls, prices = (
            [
                value
                for row in rows
                if row.field_name == name
                for value in non_null_fragments(row)
            ]
            for name in ("title", "url", "price")
        )
        title = (
            " ".join(value.strip(WHITESPACE_CHARS) for value in titles)
            if titles
            else None
        )
        url, amount = (next(filter(None, values), None) for values in (urls, prices))
        expected.append((item_id, title, url, price(amount)))
    assert_rows(jobs.field_processors(spark, data.path), expected)


def test_accepts_custom_field_rules_and_currencies(spark, tmp_path):
    fields = [
        (2, 1, "vacancy", "salary", ["5 zł."]),
        (1, 1, "vacancy", "salary", ["нет", "7 USD"]),
    ]
    data = write_tables(tmp_path, scraped_fields=fields)

    def build_items(output_processor):
        rules = {"salary": FieldRule(each=amounts.price, output=output_processor)}
        return jobs.field_processors(spark, data.path, entity="vacancy", rules=rules)

    assert_rows(build_items(take_first()), [(1, 7)])
    assert_rows(build_items(reduce_all(array_min)), [(1, 5)])
    salaries_df = jobs.normalize_salaries(
        spark, data.path, currencies=["z", "zł."], iso_codes=False
    )
    assert_rows(salaries_df.select("field_id", "salary_currency"), [(1, ""), (2, "zł")])
