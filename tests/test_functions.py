"""Test column functions with hand-written examples and randomly generated input."""

import random
from datetime import date

import pytest
from pyspark.sql.functions import col, struct, unix_seconds

from pagemill.functions import amounts, dates, payloads, text, urls
from tests.support import values


def evaluate(spark, function, inputs):
    rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
    column_names = [f"c{n}" for n in range(len(rows[0]))]
    df = spark.createDataFrame(
        rows, ", ".join(f"{name} STRING" for name in column_names)
    )
    return [row[0] for row in df.select(function(*map(col, column_names))).collect()]


def random_concatenations(tokens, count=3000, max_tokens=7):
    rng = random.Random(3)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


def pay(column):
    return struct(*amounts.parse_salary_columns(column))


EXAMPLES = {
    pay: {
        "100\u202f000 – 150\u202f000 руб.": (100_000, 150_000, "руб", False),
        "от 3 000 USD на руки": (3000, 0, "USD", False),
        "до\xa0120\xa0000\xa0руб./месяц": (0, 120_000, "руб", False),
        "50 000 руб. до вычета налогов": (50_000, 0, "руб", False),
        "от 2 000 бел. руб.": (2000, 0, "белруб", False),
        "з/п не указана": (0, 0, "", True),
        None: (0, 0, "", True),
    },
    amounts.price: {"1 299 ₽": 1299, "499,50 ₽": 499, "нет": None},
    amounts.counter: {
        "1.2K": 1200,
        "4.1M": 4_100_000,
        "12 345 просмотров": 12345,
        None: 0,
    },
    dates.stated_day: {
        "14:05, 12 апреля 2022": date(2022, 4, 12),
        "2022-04-12T01:30:00+03:00": date(2022, 4, 12),
        "30 февраля 2024": None,
        "14:05": None,
    },
    text.slug: {
        "Мир книг": "mir-knig",
        "«Объём, ещё!» 2": "obiom-eshchio-2",
        "***": "",
    },
    text.title_case: {"my_js2x-SHOP": "My_Js2X-Shop", "": "", None: None},
    urls.host: {
        "HTTP://a@b@X.example:80/@c": "x.example",
        "mailto:a@b": None,
        "file:///x": None,
    },
}


@pytest.mark.parametrize("function", EXAMPLES)
def test_examples(spark, function):
    assert evaluate(spark, function, EXAMPLES[function]) == list(
        EXAMPLES[function].values()
    )


@pytest.mark.parametrize(
    "function, plain, pieces",
    [
        (
            pay,
            values.pay,
            [
                "от",
                "До",
                " ",
                "\xa0",
                "1",
                "000",
                "9" * 10,
                "–",
                "-",
                "руб.",
                "бел.",
                "USD",
            ],
        ),
        (
            amounts.counter,
            values.counter,
            ["1", "05", "9" * 9, ".", ",", "K", "M", " ", "x"],
        ),
        (
            text.clean,
            values.clean,
            [*values.WHITESPACE_CHARS, "a", "я", "\x1f", "\u200b", "🌸"],
        ),
        (
            dates.stated_day,
            values.stated_day,
            ["1 ", "31 ", "Мая ", "фев ", "час ", "2024", " ", "0"],
        ),
    ],
)
def test_matches_python_reference(spark, function, plain, pieces):
    inputs = random_concatenations(pieces)
    assert evaluate(spark, function, inputs) == list(map(plain, inputs))


def test_url_resolution_matches_rfc_3986(spark):
    hrefs = random_concatenations(
        ["/", "/", ".", "..", "../", "a", "я ", "?", "#", "x:", "\n"]
    )
    base_urls = [
        "http://h",
        "http://h?q/r",
        "https://h/a/b/",
        "http://h/a/../b?q#f",
        "urn:a/b",
        "/a",
        None,
    ]
    pairs = [(href, base_url) for href in hrefs for base_url in base_urls]
    assert evaluate(spark, urls.resolve, pairs) == [
        values.resolve(*pair) for pair in pairs
    ]


def test_json_validation_matches_strict_parser(spark):
    tokens = [
        "{",
        "}",
        "[",
        "]",
        "[]",
        "{}",
        '"a":',
        '"a"',
        "'a'",
        ",",
        "1",
        "01",
        "NaN",
        "tru",
        " ",
    ]
    inputs = [
        *random_concatenations(tokens, 20_000, 6),
        None,
        '{"a":1,"a":2}',
        '["\n"]',
        '{},"end":11}',
    ]
    results = evaluate(spark, payloads.is_json, inputs)
    assert [
        body
        for body, is_valid in zip(inputs, results)
        if bool(is_valid) == (values.decode(body) is None)
    ] == []


def test_utc_hour_truncation_handles_pre_epoch_timestamps(spark):
    def hour_start_seconds(column):
        return unix_seconds(dates.truncate_to_utc_hour(column.cast("timestamp")))

    assert evaluate(
        spark, hour_start_seconds, ["1969-12-31T23:59:59.9Z", "1970-01-01T00:59:59Z"]
    ) == [-3600, 0]
