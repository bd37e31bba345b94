"""Clean and normalize scraped strings and arrays of text fragments."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    get,
    left,
    lit,
    lower,
    map_entries,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    substr,
    transform,
    translate,
    upper,
    when,
)

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
NO_BREAK_SPACES = "\xa0\u202f"

# Transliteration of the Russian alphabet, used for directory names.
CYRILLIC_TO_LATIN = {
    "а": "a",
    "б": "b",
    "в": "v",
    "г": "g",
    "д": "d",
    "е": "e",
    "ё": "io",
    "ж": "zh",
    "з": "z",
    "и": "i",
    "й": "i",
    "к": "k",
    "л": "l",
    "м": "m",
    "н": "n",
    "о": "o",
    "п": "p",
    "р": "r",
    "с": "s",
    "т": "t",
    "у": "u",
    "ф": "f",
    "х": "kh",
    "ц": "ts",
    "ч": "ch",
    "ш": "sh",
    "щ": "shch",
    "ъ": "",
    "ы": "y",
    "ь": "",
    "э": "e",
    "ю": "iu",
    "я": "ia",
}


def strip_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def remove_whitespace(text: Column) -> Column:
    """Remove all whitespace, such as spaces used as thousands separators."""
    return regexp_replace(text, r"\p{IsWhite_Space}+", "")


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def clean(text: Column) -> Column:
    """Trim whitespace and replace no-break spaces with spaces; blank strings become null."""
    stripped = normalized = strip_space(text)
    for character in NO_BREAK_SPACES:
        normalized = replace(normalized, lit(character), lit(" "))
    return when(stripped != "", normalized)


def concatenated(fragments: Column) -> Column:
    """Concatenate fragments without a separator, then clean the result."""
    return clean(array_join(fragments, ""))


def join_fragments(fragments: Column, separator: str) -> Column:
    """Clean each fragment and join the non-blank ones with ``separator``."""
    return empty_to_null(array_join(transform(fragments, clean), separator))


def filter_non_empty(values: Column) -> Column:
    """Remove nulls and empty strings from an array."""
    return F.filter(values, lambda value: value.cast("string") != "")


def first_non_blank(fragments: Column) -> Column:
    """Return the first non-blank fragment, untrimmed."""
    return get(F.filter(fragments, lambda fragment: strip_space(fragment) != ""), 0)


def first_non_empty_list(*arrays: Column) -> Column:
    """Return the first non-empty array, or null if there is none."""
    return coalesce(*(when(size(values) > 0, values) for values in arrays))


def contains_keyword(text: Column, keyword: Column) -> Column:
    """Check for a case-insensitive substring match; an empty keyword matches any text."""
    return lower(text).contains(lower(keyword))


def words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens; null gives an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"[\p{L}0-9]+"), 0)


def normalize_match_key(text: Column) -> Column:
    """Lowercase and keep only letters and digits, so that matching ignores spacing and quotes."""
    return regexp_replace(lower(text), r"[^\p{L}0-9]+", "")


def slug(text: Column) -> Column:
    """Build a lowercase ASCII slug for a directory name: ``Мир книг`` gives ``mir-knig``."""
    replacements = {old: new for old, new in CYRILLIC_TO_LATIN.items() if len(new) != 1}
    char_map = {old: new for old, new in CYRILLIC_TO_LATIN.items() if len(new) == 1}
    transliterated = reduce(
        lambda acc, old: replace(acc, lit(old), lit(replacements[old])),
        replacements,
        translate(lower(text), "".join(char_map), "".join(char_map.values())),
    )
    return btrim(regexp_replace(transliterated, "[^a-z0-9]+", "-"), lit("-"))


def title_case(text: Column) -> Column:
    """Capitalise every run of letters: ``my_js2x-SHOP`` gives ``My_Js2X-Shop``."""

    def capitalize(token: Column) -> Column:
        head = left(token, lit(1))
        tail = substr(token, lit(2))
        return when(head.rlike(r"\p{L}"), concat(upper(head), lower(tail))).otherwise(
            token
        )

    tokens = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(tokens, capitalize), "")


def as_lines(values: Column) -> Column:
    """Join the non-null elements of an array with newlines."""
    return array_join(values, "\n")


def format_map_as_lines(map_col: Column) -> Column:
    """Format a map as ``key=value`` lines sorted by key, skipping null values."""
    entries = sort_array(map_entries(map_col))
    return as_lines(
        transform(entries, lambda e: concat(e["key"], lit("="), e["value"]))
    )
