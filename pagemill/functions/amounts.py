"""Parse salaries, prices and counters from scraped display text."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    replace,
    rpad,
    when,
)

from pagemill.functions.binding import let
from pagemill.functions.text import remove_whitespace

# Currency names and symbols as they appear on job boards.
CURRENCIES = ("бел.руб", "белруб", "руб", "тенге", "грн", "сум", "₽", "$", "€")

SALARY_COLUMNS = ("salary_min", "salary_max", "salary_currency", "by_agreement")


def parse_salary_columns(
    text: Column, currencies: Sequence[str] = CURRENCIES, match_iso_codes: bool = True
) -> list[Column]:
    """Parse a salary string into the four ``SALARY_COLUMNS``.

    Supports ``A – B``, ``от A`` (from), ``до B`` (up to), ``от A до B`` and a bare amount,
    which is treated as the minimum. Missing bounds default to 0 and an unknown currency to the
    empty string, so that a search from 0 matches every vacancy. The currency is the first match
    directly after a digit: one of ``currencies`` or, with ``match_iso_codes``, any three uppercase
    letters. Text without digits is flagged as ``by_agreement``.
    """
    compact = remove_whitespace(coalesce(text, lit("")))

    def extract_amount(pattern: str) -> Column:
        amount = regexp_extract(compact, pattern, 1).try_cast("bigint")
        return coalesce(amount, lit(0))

    names = sorted(
        ("".join(name.split()) for name in currencies), key=len, reverse=True
    )
    patterns = [re.escape(name) for name in names] + (
        ["[A-Z]{3}"] if match_iso_codes else []
    )
    currency = regexp_extract(compact, f"[0-9]({'|'.join(patterns)})", 1)
    return [
        extract_amount("^(?:от|От)?([0-9]+)").alias("salary_min"),
        extract_amount("(?:до|До|[0-9][–—-])([0-9]+)").alias("salary_max"),
        replace(currency, lit(".")).alias("salary_currency"),
        (~compact.rlike("[0-9]")).alias("by_agreement"),
    ]


def price(text: Column) -> Column:
    """Parse a price, truncated to whole currency units; null if there are no digits.

    For example, ``1 299 ₽`` gives 1299 and ``499,50 ₽`` gives 499.
    """
    return regexp_extract(remove_whitespace(text), "[0-9]+", 0).try_cast("bigint")


def counter(text: Column) -> Column:
    """Parse a count such as ``37``, ``2,4K`` or ``18 250 просмотров``; 0 if missing or invalid."""

    def parse_count(compact: Column) -> Column:
        integer_part, fraction, suffix = (
            regexp_extract(compact, "^([0-9]+)(?:[.,]([0-9]+))?([KM]?)", group)
            for group in (1, 2, 3)
        )
        # Shift the decimal point in the string to avoid floating-point error in values like 4.1M.
        exponent = when(suffix == "K", 3).when(suffix == "M", 6).otherwise(0)
        return concat(integer_part, rpad(fraction, exponent, lit("0"))).try_cast(
            "bigint"
        )

    return coalesce(let(remove_whitespace(text), parse_count), lit(0))
