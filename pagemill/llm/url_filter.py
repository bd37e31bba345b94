"""Classify URLs using site rules and an arbitrarily large block list.

Listed URLs are canonicalized and inserted into a blocked Bloom filter (Putze, Sanders and Singler,
2007), where all bits for a URL fall in one 512-bit block. The filter has a bounded size and is
broadcast. Only rows that may be listed are shuffled into an exact hash join with the list, which
removes the false positives.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bit_or,
    broadcast,
    call_function,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    shiftright,
    sort_array,
    split,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from pagemill.functions.binding import let, prevent_inlining
from pagemill.operators.skew import skew_join
from pagemill.scratch import materialize, materialize_and_count

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Tracking parameters, which only identify the traffic source.
_TRACKING_PARAM_PATTERN = r"(?i)^(?:utm_[a-z]+|fbclid|gclid|yclid|msclkid)(?:=|$)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BLOCK_WORDS = 8
_BLOCK_BYTES = 8 * _BLOCK_WORDS


@dataclass(frozen=True)
class Rule:
    """A ``verdict`` for URLs with the prefix ``path`` on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW!r} or {BLOCK!r}.")

    @classmethod
    def parse(cls, verdict: str, site: str) -> "Rule":
        """Parse a rule from a host with an optional path, such as ``example.org/ads/``."""
        host, _, path = site.partition("/")
        return cls(verdict, host.lower(), f"/{path}")

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches ``host`` and ``path``."""
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)


@dataclass(frozen=True)
class BlockList:
    """A block list's distinct ``canonical_url`` values and its non-empty Bloom filter blocks."""

    urls: DataFrame
    filter: DataFrame
    blocks: int

    def screen(self, df: DataFrame) -> DataFrame:
        """Add ``maybe_listed``: true for each listed ``canonical_url`` and rare false positives."""
        bits_set = (
            col("words")[n].bitwiseAND(_bit_mask(n)) != 0 for n in range(_BLOCK_WORDS)
        )
        maybe_listed = coalesce(reduce(and_, bits_set), lit(False))
        probed = df.withColumn("block", _block_index(self.blocks))
        probed = probed.join(broadcast(self.filter), "block", "left")
        return probed.select(*df.columns, maybe_listed.alias("maybe_listed"))


def read_block_list_urls(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``url`` per line from the text files at ``path``. The scheme is optional.

    Blank lines and comments, which start with ``#``, are skipped.
    """
    entry = regexp_extract("value", r"^[\s\uFEFF]*+([^\s#]*)", 1)
    has_scheme = entry.rlike("^[A-Za-z][A-Za-z0-9+.-]*://")
    url = when(has_scheme, entry).otherwise(concat(lit("http://"), entry))
    return spark.read.text(path).where(entry != "").select(url.alias("url"))


def build_block_list(
    urls_df: DataFrame, *, bits_per_url: int = 16, max_filter_bytes: int = 32 << 20
) -> BlockList:
    """Build a block list from the ``url`` column, ignoring nulls, duplicates and hostless URLs.

    The Bloom filter's false positive rate is about 0.1% by default. The rate rises if the list is
    too large for ``max_filter_bytes``, which slows classification but does not affect verdicts.
    """
    canonical_df = urls_df.select(
        prevent_inlining(canonical_url(col("url"))).alias("canonical_url")
    )
    urls, num_urls = materialize_and_count(canonical_df.dropna().distinct())
    num_blocks = max(
        1, math.ceil(min(num_urls * bits_per_url / 8, max_filter_bytes) / _BLOCK_BYTES)
    )
    words = array(*(bit_or(_bit_mask(n)) for n in range(_BLOCK_WORDS)))
    bloom_filter = urls.groupBy(_block_index(num_blocks).alias("block")).agg(
        words.alias("words")
    )
    return BlockList(urls, materialize(bloom_filter), num_blocks)


def classify_urls(
    pages: DataFrame, block_list: BlockList, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Assign each ``page_id`` and ``url`` a ``verdict`` from the rules, or else the block list.

    Also returns ``host``, ``path``, the matched ``rule``, ``canonical_url`` and ``listed``. The
    longest matching rule takes precedence, with ties broken by rule order. Rules are compiled into
    the query plan, so keep them few and put large lists in the block list.

    A null URL or one without ``://`` has an empty host and path and is allowed. Duplicate rows are
    preserved, other columns are ignored, and empty input gives empty output.
    """
    url = col("url").cast("string")
    df = block_list.screen(
        pages.select(
            "page_id",
            extract_host(url).alias("host"),
            _extract_url_part(url, 2).alias("path"),
            prevent_inlining(canonical_url(url)).alias("canonical_url"),
        )
    )
    lookup_df = block_list.urls.withColumn("listed", lit(True)).hint("shuffle_hash")
    candidates_df = df.where("maybe_listed")
    joined_df = skew_join(
        candidates_df, lookup_df, ["canonical_url"], "left", spread_by="page_id"
    )
    df = joined_df.unionByName(df.where("NOT maybe_listed"), allowMissingColumns=True)

    sorted_rules = sorted(rules, key=lambda rule: -len(str(rule)))
    conditions = [rule.fits(col("host"), col("path")) for rule in sorted_rules]
    is_listed = col("listed").isNotNull()
    rule_names = (
        when(condition, str(rule)) for condition, rule in zip(conditions, sorted_rules)
    )
    verdicts = (
        when(condition, rule.verdict)
        for condition, rule in zip(conditions, sorted_rules)
    )
    return df.select(
        "page_id",
        "host",
        "path",
        coalesce(*rule_names, lit(None).cast("string")).alias("rule"),
        coalesce(*verdicts, when(is_listed, BLOCK).otherwise(ALLOW)).alias("verdict"),
        "canonical_url",
        is_listed.alias("listed"),
    )


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lower-casing A to Z."""
    return translate(
        _extract_url_part(url, 1), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )


def canonical_url(url: Column) -> Column:
    """Normalize a URL to ``host/path?query``, or return null if it has no host.

    Removes the scheme, user info, default port, ``www.``, fragment, tracking parameters, and
    repeated or trailing slashes. Dot segments are resolved, unnecessary percent escapes are
    decoded, and the remaining query parameters are sorted.
    """
    host = regexp_replace(
        extract_host(url), r"(?s)^(?:.*@)?(?:www\.)?|\.?(?::(?:80|443)?)?\z", ""
    )
    path, query = (
        let(_extract_url_part(url, group), _normalize_percent_encoding)
        for group in (2, 3)
    )
    parameters = F.filter(
        split(query, "&"), lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = regexp_replace(array_join(sort_array(parameters), "&"), r"(?s)^(?=.)", "?")
    return when(host != "", concat(host, _normalize_path(path), query))


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode the escapes of unreserved characters and upper-case the others (RFC 3986, 6.2.2)."""

    def normalize_escape(token: Column) -> Column:
        escape = upper(substring(token, 1, 3))
        decoded = char(conv(substring(token, 2, 2), 16, 10).cast("int"))
        normalized = when(decoded.rlike("[A-Za-z0-9._~-]"), decoded).otherwise(escape)
        suffix = substr(token, lit(4))
        return when(
            token.rlike("^%[0-9A-Fa-f]{2}"), concat(normalized, suffix)
        ).otherwise(token)

    tokens = transform(split(text, "(?=%)"), normalize_escape)
    return when(text.contains("%"), array_join(tokens, "")).otherwise(text)


def _normalize_path(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment.isin("", "."), acc)
            .when(segment == "..", regexp_extract(acc, "(?s)^(.*)/", 1))
            .otherwise(concat_ws("/", acc, segment))
        )

    return aggregate(split(path, "/"), lit(""), resolve_segment)


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group), lit(""))


def _block_index(num_blocks: int) -> Column:
    return pmod(xxhash64("canonical_url"), lit(num_blocks))


def _bit_mask(word_index: int) -> Column:
    """Return a URL's single-bit mask for a word of its block, using six bits of a second hash."""
    bit_index = shiftright(
        xxhash64("canonical_url", lit("bits")), 6 * word_index
    ).bitwiseAND(63)
    return call_function("shiftleft", lit(1).cast("long"), bit_index.cast("int"))
