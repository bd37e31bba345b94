"""Required-field validation that separates valid items from adverts and malformed cards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, isnull, lit, when


def filter_valid_items(
    items: DataFrame, needs_title: Column | bool = True
) -> DataFrame:
    """Return the items that have a ``link`` and, where required, a ``title``."""
    return items.where(isnotnull("link") & ~_is_missing_title(needs_title))


def rejected(items: DataFrame, needs_title: Column | bool = True) -> DataFrame:
    """Return each invalid item's response ``seq`` and ``kind``, its ``pos`` and a ``reason``."""
    no_link = isnull("link")
    no_title = _is_missing_title(needs_title)
    reason = (
        when(no_link & no_title, "neither")
        .when(no_link, "no_link")
        .otherwise("no_title")
    )
    return items.where(no_link | no_title).select(
        "seq", "pos", "kind", reason.alias("reason")
    )


def _is_missing_title(needs_title: Column | bool) -> Column:
    return lit(False) if needs_title is False else isnull("title") & needs_title
