"""Resolve and classify URLs.

Scraped links can contain spaces and non-ASCII characters, which ``parse_url`` rejects, so these
functions parse URLs with regular expressions and never fail on malformed links.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    when,
)

from pagemill.functions.binding import let
from pagemill.functions.text import empty_to_null, slug, strip_space

_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*:"
_ORIGIN = f"{_SCHEME}(?://[^/?#]*+)?+"
_USERINFO = "(?:[^/?#]*@)?+"


def resolve(href: Column, page_url: Column) -> Column:
    """Resolve ``href`` to an absolute URL with ``page_url`` as the base (RFC 3986, section 5.2).

    Surrounding whitespace and the fragment are dropped; case, ports and percent-encoding are
    preserved. Returns null for a blank href, a null page URL, or when neither is absolute.
    """

    def extract_base(pattern: str) -> Column:
        return regexp_extract(page_url, f"^{pattern}", 0)

    def resolve_reference(reference: Column) -> Column:
        base_dir = when(
            page_url.rlike(f"^{_SCHEME}//[^/?#]*+(?!/)"),
            concat(extract_base(_ORIGIN), lit("/")),
        ).otherwise(extract_base(f"{_SCHEME}(?:[^?#]*/)?"))
        prefix = (
            when(reference.rlike(f"^{_SCHEME}"), "")
            .when(~page_url.rlike(f"^{_SCHEME}"), None)
            .when(reference.startswith("//"), extract_base(_SCHEME))
            .when(reference.startswith("/"), extract_base(_ORIGIN))
            .otherwise(base_dir)
        )
        return (
            when(reference == "", empty_to_null(extract_base(f"{_SCHEME}[^#]*")))
            .when(
                reference.startswith("?"),
                concat(empty_to_null(extract_base(f"{_SCHEME}[^?#]*")), reference),
            )
            .otherwise(let(concat(prefix, reference), _remove_dot_segments))
        )

    stripped = strip_space(href)
    return when(
        (stripped != "") & page_url.isNotNull(),
        let(substring_index(stripped, "#", 1), resolve_reference),
    )


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "/.", acc)
            .when(segment == "/..", regexp_extract(acc, "(?s)^(.*)/", 1))
            .otherwise(concat(acc, segment))
        )

    pattern = rf"(?s)^({_ORIGIN})(?:\.\.?(?:/|(?=\?)|\z))*+([^?]*)(.*)"
    origin, path, query = (regexp_extract(url, pattern, group) for group in (1, 2, 3))
    segments = split(regexp_replace(path, r"/\.\.?\z", "$0/"), "(?=/)")
    normalized = concat(origin, aggregate(segments, lit(""), apply_segment), query)
    return when(url.contains("/.") | url.contains(":."), normalized).otherwise(url)


def host(url: Column) -> Column:
    """Extract the lowercase host, without userinfo or port; null if the URL has none."""
    pattern = rf"^(?:{_SCHEME})?//{_USERINFO}(\[[^\]/?#]*\]|[^:/?#]*)"
    return empty_to_null(lower(regexp_extract(url, pattern, 1)))


def is_hosted_under(url: Column, domain: str) -> Column:
    """Check whether the host of ``url`` is ``domain`` or one of its subdomains."""
    return concat(lit("."), host(url)).endswith(f".{domain}")


def is_onsite(url: Column, domains: Sequence[str]) -> Column:
    """Check whether ``url`` is an HTTP(S) link to any of ``domains`` or their subdomains."""
    return url.rlike(_onsite_pattern(domains))


def onsite_domain(url: Column, domains: Sequence[str]) -> Column:
    """Return the most specific of ``domains`` that matches ``url``; null for an off-site link."""
    return empty_to_null(lower(regexp_extract(url, _onsite_pattern(domains), 1)))


def _onsite_pattern(domains: Sequence[str]) -> str:
    if isinstance(domains, str) or not domains or not all(domains):
        raise ValueError("Give the allowed domains as a list of at least one name.")
    domain_pattern = "|".join(re.escape(domain) for domain in domains)
    return (
        rf"(?iu)^https?://{_USERINFO}(?:[^:/?#]*?\.)??({domain_pattern})(?:[:/?#]|\z)"
    )


def query_parameter(url: Column, name: str) -> Column:
    """Extract the first value of a query parameter without decoding it; empty if absent."""
    return regexp_extract(url, rf"^[^?#]*\?(?:[^#]*?&)??{re.escape(name)}=([^&#]*)", 1)


def image_path(title: Column, url: Column) -> Column:
    """Build an image's storage path: ``full/<title slug>/<file name from the URL>``."""
    file_name = substring_index(regexp_extract(url, "^[^?#]*", 0), "/", -1)
    return concat(lit("full/"), slug(coalesce(title, lit(""))), lit("/"), file_name)
