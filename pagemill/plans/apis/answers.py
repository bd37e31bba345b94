"""Select which API response to use for each request key."""

from pyspark.sql import Column, DataFrame

from pagemill.operators.captures import filter_successful_pages
from pagemill.operators.latest import earliest_per_key


def get_first_successful_responses(
    responses: DataFrame, kind: str, key: Column, payload: Column
) -> DataFrame:
    """Return the parsed ``payload`` of the first successful response of ``kind`` per ``key``.

    The payload is returned in the ``answer`` column. Clients stop retrying at the first HTTP 200,
    so later responses are ignored even if that one is unusable. Bodies are parsed before the
    shuffle.
    """
    parsed = filter_successful_pages(responses, kind).select(
        key.alias("key"), "seq", payload.alias("answer")
    )
    return earliest_per_key(parsed, ["key"], ["seq"]).drop("seq")
