"""Strict parsing of JSON responses.

By default, ``from_json`` accepts single quotes, ignores text after the first value, and returns
partial results for truncated input. A captured response must either parse completely or be
rejected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, crc32, from_json, lit, when

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_ARRAY_SCHEMA = "ARRAY<STRING>"
_LEADING_WHITESPACE = r"^[ \t\r\n]*"


def is_json(body: Column) -> Column:
    """Check whether ``body`` is exactly one well-formed JSON object or array."""
    # The checksum is a sentinel: "[body, checksum]" parses as a two-element array ending in it
    # only if the body is a single value.
    checksum = crc32(body).cast("string")
    elements = parse_json_element(
        concat(lit("["), body, lit(","), checksum, lit("]")), _JSON_ARRAY_SCHEMA
    )
    is_single_value = F.slice(elements, 2, 2).eqNullSafe(array(checksum))
    return body.rlike(_LEADING_WHITESPACE + r"[\[{]") & is_single_value


def parse_json_object(body: Column, schema: str) -> Column:
    """Parse ``body`` into a struct with ``schema``; null if it is not a valid JSON object.

    Fields that are missing or have a mismatched type are null.
    """
    return when(
        body.rlike(_LEADING_WHITESPACE + r"\{") & is_json(body),
        parse_json_element(body, schema),
    )


def parse_json_array(body: Column) -> Column:
    """Parse ``body`` into an array of JSON strings; null if it is not a valid JSON array."""
    is_valid = body.rlike(_LEADING_WHITESPACE + r"\[") & is_json(body)
    return when(is_valid, parse_json_element(body, _JSON_ARRAY_SCHEMA))


def parse_json_element(element: Column, schema: str) -> Column:
    """Parse one element of an already validated response.

    Arrays are declared as ``ARRAY<STRING>`` and parsed element by element, because a single
    element that does not match the schema would otherwise make the whole array null.
    """
    return from_json(element, schema, _STRICT_JSON_OPTIONS)
