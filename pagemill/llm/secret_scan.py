"""Detect credentials in text using only native Spark expressions.

Regex patterns match well-known secret formats. Other secrets are detected as runs of characters
from one class, such as hex digits, whose entropy is too high for natural language. The Shannon
entropy of each candidate is computed over a sliding window and updated incrementally from the
counts of the incoming and outgoing characters. The scan is a single projection without a shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    call_function,
    coalesce,
    concat,
    element_at,
    flatten,
    greatest,
    instr,
    least,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from pagemill.functions.binding import let
from pagemill.llm.documents import text_column, with_struct_fields


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format. A match's ``group`` must have at least ``min_length`` characters."""

    kind: str
    regex: str
    min_length: int = 0
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An ASCII alphabet and the entropy threshold, in bits per character, for flagging a window."""

    kind: str
    alphabet: str
    min_entropy: float
    window: int = 20

    @property
    def regex(self) -> str:
        """Regex matching runs of at least ``window`` characters from this alphabet."""
        escaped = "".join(c if c.isalnum() else f"\\{c}" for c in self.alphabet)
        return f"[{escaped}]{{{self.window},}}"


_DIGITS = "0123456789"
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_ASSIGNMENT_REGEX = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT_REGEX, min_length=8, group=2),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)
# About 95% of random windows over each alphabet reach its entropy threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", f"{_DIGITS}abcdefABCDEF", 3.0),
    CharacterClass("entropy_upper", _DIGITS + _LETTERS.upper(), 3.5),
    CharacterClass("entropy_lower", _DIGITS + _LETTERS, 3.5),
    CharacterClass(
        "entropy_base64", f"{_DIGITS}{_LETTERS}{_LETTERS.upper()}+/_-", 3.75
    ),
)
# High-entropy strings that are known false positives.
ALLOWLIST = (
    # Words of up to 31 letters in one case or in camel case, alone or in a path or identifier.
    r"^(?:(?:[A-Z]{1,31}+|[a-z]{0,31}+(?:[A-Z][a-z]{1,30}+)*+)[0-9]*+(?:[/_+-]++|$))++$",
    # Placeholders and sequential letters or digits.
    r"(?i)example|placeholder|changeme|xxxxxx|abcdefgh|01234567|12345678",
    # Checksums of published files.
    r"^sha(?:1|256|384|512)-.*",
)

_MATCHES_SCHEMA = "array<struct<start:int,value:string>>"
_PREFIX_SUM_BLOCK_SIZE = 128
_CHUNK_LENGTH = 1024
# Entropy terms use fixed-point integers so rounding error does not accumulate as the window slides.
_FIXED_POINT_SCALE = 1 << 40


def scan_secrets(
    docs: DataFrame,
    *,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST,
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start``, ``end`` and ``entropy`` of findings in ``text``.

    Offsets are zero-based, end-exclusive and counted in code points. Findings are sorted by start,
    then by rule order, and findings of different kinds may overlap. A pattern finding spans the
    whole match, has null entropy and is never suppressed by the allowlist. An entropy candidate is
    skipped if a regex in ``allowed`` matches it in full. A partial match suppresses only the
    slash-delimited segment that contains it.

    Null and empty texts have no findings, and run time is linear in text length. Rows are processed
    independently, so duplicates are preserved and empty input gives empty output. An existing
    ``secrets`` column is replaced.
    """
    return with_struct_fields(
        docs, struct(secrets_in_text(patterns, classes, allowed).alias("secrets"))
    )


def secrets_in_text(
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST,
) -> Column:
    """Build the ``secrets`` expression of :func:`scan_secrets` over the ``text`` column."""
    text = coalesce(text_column(), lit(""))
    spans_by_kind = [_pattern_spans(text, pattern) for pattern in patterns]
    spans_by_kind += [
        _entropy_spans(text, char_class, allowed) for char_class in classes
    ]
    kinds = array(*(lit(rule.kind) for rule in (*patterns, *classes)))

    def add_sort_keys(spans: Column, rank: Column) -> Column:
        return transform(
            spans, lambda s: struct(s.start, rank.alias("rank"), s.alias("span"))
        )

    def format_finding(finding: Column) -> Column:
        fields = (
            finding.span[name].alias(name) for name in ("start", "end", "entropy")
        )
        return struct(kinds[finding.rank].alias("kind"), *fields)

    findings = sort_array(flatten(transform(array(*spans_by_kind), add_sort_keys)))
    return transform(findings, format_finding)


def find_high_entropy_span(candidate: Column, char_class: CharacterClass) -> Column:
    """Return where the ``first`` and ``last`` high-entropy windows end, and the ``peak`` entropy.

    Let ``mass`` be the sum of ``n * log2(n)`` over a window's character counts. The window's
    entropy is ``log2(window) - mass / window``, so each step updates only two terms. The counts are
    bit-packed into a few longs.

    Long candidates are scanned in overlapping chunks, from both ends inwards. Once a window reaches
    the maximum entropy possible for the candidate's characters, chunks between the first and last
    high-entropy windows cannot change the result and are skipped. An inline image therefore costs
    little more than scanning its two ends.
    """
    # Pad the initial window with spaces so that every step has an outgoing character.
    window = char_class.window
    alphabet = f" {char_class.alphabet}"
    counters_per_word = 63 // (counter_bits := window.bit_length())
    mass_by_count = [
        round(n * math.log2(n or 1) * _FIXED_POINT_SCALE) for n in range(window + 1)
    ]
    mass_deltas = lit([curr - prev for prev, curr in pairwise(mass_by_count)])
    max_mass = math.floor(
        (math.log2(window) - char_class.min_entropy + 1e-10)
        * window
        * _FIXED_POINT_SCALE
    )

    def get_counter_slot(char: Column) -> Column:
        char_index = instr(lit(alphabet), char) - 1
        word_index = call_function("div", char_index, lit(counters_per_word)).cast(
            "int"
        )
        return struct(
            word_index.alias("long"),
            (char_index % counters_per_word * counter_bits).alias("shift"),
        )

    def get_count(state: Column, slot: Column) -> Column:
        shifted = call_function("shiftright", state.counts[slot.long], slot.shift)
        return shifted.bitwiseAND((1 << counter_bits) - 1).cast("int")

    def get_increment(slot: Column, word_index: Column) -> Column:
        return call_function(
            "shiftleft", (slot.long == word_index).cast("long"), slot.shift
        )

    def advance_window(state: Column, outgoing: Column, incoming: Column) -> Column:
        counts = transform(
            state.counts,
            lambda word, i: word
            - get_increment(outgoing, i)
            + get_increment(incoming, i),
        )
        incoming_count = get_count(state, incoming) - (incoming == outgoing).cast("int")
        end = state.end + 1

        def build_next_state(mass: Column) -> Column:
            full_window_mass = when(end >= window, mass)
            match_end = when(full_window_mass <= max_mass, end)
            first = coalesce(state["first"], match_end)
            last = coalesce(match_end, state["last"])
            return _state_struct(
                counts, mass, end, first, last, least(state.least, full_window_mass)
            )

        return let(
            state.mass
            - mass_deltas[get_count(state, outgoing) - 1]
            + mass_deltas[incoming_count],
            build_next_state,
        )

    initial_counts = lit([window] + [0] * (len(alphabet) // counters_per_word)).cast(
        "array<long>"
    )
    initial_mass = lit(mass_by_count[window]).cast("long")
    null_offset = lit(None).cast("int")
    initial_state = _state_struct(
        initial_counts, initial_mass, lit(0), null_offset, null_offset, initial_mass
    )

    def scan_chunk(chunk: Column) -> Column:
        def scan_slots(slots: Column) -> Column:
            indices = sequence(lit(window), size(slots) - 1)
            return aggregate(
                indices,
                initial_state,
                lambda acc, i: advance_window(acc, slots[i - window], slots[i]),
            )

        return let(
            transform(split(concat(lit(" " * window), chunk), ""), get_counter_slot),
            scan_slots,
        )

    def finalize(state: Column) -> Column:
        peak = F.round(
            math.log2(window) - state.least / (window * _FIXED_POINT_SCALE), 9
        ).alias("peak")
        return struct(state["first"].alias("first"), state["last"].alias("last"), peak)

    def aggregate_chunks(chunks: Column, min_mass: Column) -> Column:
        def merge_chunk(acc: Column, chunk_index: Column) -> Column:
            offset = chunk_index * _CHUNK_LENGTH
            is_enclosed = (acc["first"] <= offset) & (
                acc["last"] >= offset + _CHUNK_LENGTH + window
            )
            can_skip = (acc.least == min_mass) & (is_enclosed | (min_mass > max_mass))
            merged = let(
                scan_chunk(chunks[chunk_index]),
                lambda result: _merge_chunk_result(acc, result, offset),
            )
            return when(can_skip, acc).otherwise(merged)

        return aggregate(
            _indices_from_both_ends(chunks), initial_state, merge_chunk, finalize
        )

    def scan_chunks(chunks: Column) -> Column:
        distinct_chars = F.filter(
            split(lit(char_class.alphabet), ""), lambda c: candidate.contains(c)
        )
        mass_lower_bounds = [
            sum(mass_by_count[(window + n) // k] for n in range(k))
            for k in range(window + 1)
        ]
        min_mass = lit(mass_lower_bounds)[least(size(distinct_chars), lit(window))]
        return let(
            when(size(chunks) > 1, min_mass),
            lambda bound: aggregate_chunks(chunks, bound),
        )

    chunk_regex = lit(
        f"(?=(.{{{window},{window - 1 + _CHUNK_LENGTH}}})).{{1,{_CHUNK_LENGTH}}}"
    )
    return let(regexp_extract_all(candidate, chunk_regex, 1), scan_chunks)


def _indices_from_both_ends(values: Column) -> Column:
    """Return an array's indices, alternating between its ends: first, last, second and so on."""

    def to_index(_: Column, position: Column) -> Column:
        offset = shiftright(position, 1)
        return when(position % 2 == 0, offset).otherwise(size(values) - 1 - offset)

    return transform(values, to_index)


def _merge_chunk_result(acc: Column, result: Column, offset: Column) -> Column:
    """Merge the ``result`` of the chunk starting at ``offset`` into the accumulated state."""
    first = least(acc["first"], offset + result["first"])
    last = greatest(acc["last"], offset + result["last"])
    return _state_struct(
        result.counts,
        result.mass,
        result.end,
        first,
        last,
        least(acc.least, result.least),
    )


def _state_struct(*fields: Column) -> Column:
    names = ("counts", "mass", "end", "first", "last", "least")
    return struct(*(field.alias(name) for field, name in zip(fields, names)))


def _pattern_spans(text: Column, pattern: SecretPattern) -> Column:
    def is_long_enough(match: Column) -> Column:
        value = regexp_extract(match.value, pattern.regex, pattern.group)
        return F.length(value) >= pattern.min_length

    return transform(
        F.filter(_find_matches(text, pattern.regex), is_long_enough),
        lambda match: _span_struct(
            match.start, match.start + F.length(match.value), lit(None)
        ),
    )


def _entropy_spans(
    text: Column, char_class: CharacterClass, allowed: Sequence[str]
) -> Column:
    window = char_class.window
    allowlist_regex = "|".join(f"(?:{regex})" for regex in allowed) or "(?!)"

    def build_span(match: Column, scan_result: Column) -> Column:
        # A prefix or suffix shorter than one window cannot be scored alone, so include it.
        start = scan_result["first"] - window
        length = F.length(match.value)
        start = when(start < window, 0).otherwise(start)
        end = when(length - scan_result["last"] < window, length).otherwise(
            scan_result["last"]
        )
        span = _span_struct(match.start + start, match.start + end, scan_result.peak)
        return when(scan_result["first"].isNotNull(), span)

    def scan_candidate(match: Column) -> Column:
        return let(
            find_high_entropy_span(match.value, char_class),
            lambda result: build_span(match, result),
        )

    def filter_candidates(matches: Column) -> Column:
        full_match_regex = rf"\A(?:{allowlist_regex})\z"
        return F.filter(
            matches,
            lambda m: (F.length(m.value) >= window) & ~m.value.rlike(full_match_regex),
        )

    def drop_allowed_segments(match: Column) -> Column:
        remaining = _find_matches(
            match.value, f"(?:(?<![^/])(?![^/]*?(?:{allowlist_regex}))(?:[^/]++/?|/))++"
        )
        return transform(
            remaining, lambda part: part.withField("start", match.start + part.start)
        )

    segments = flatten(
        transform(
            filter_candidates(_find_matches(text, char_class.regex)),
            drop_allowed_segments,
        )
    )
    return array_compact(transform(filter_candidates(segments), scan_candidate))


def _span_struct(start: Column, end: Column, entropy: Column) -> Column:
    return struct(
        start.alias("start"), end.alias("end"), entropy.cast("double").alias("entropy")
    )


def _find_matches(text: Column, regex: str) -> Column:
    """Return the ``start`` and ``value`` of each leftmost non-overlapping match.

    Spark does not report match offsets, so they are derived from cumulative match and gap lengths.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, regex), 1, size(values))
        ends = _prefix_sums(
            zip_with(gaps, values, lambda g, v: F.length(g) + F.length(v))
        )
        matches = zip_with(
            ends, values, lambda end, value: struct(end - F.length(value), value)
        )
        return when(size(values) > 0, matches.cast(_MATCHES_SCHEMA)).otherwise(
            array().cast(_MATCHES_SCHEMA)
        )

    return let(regexp_extract_all(text, lit(regex), 0), add_offsets)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums of a non-empty array in blocks, because each append copies the array."""

    def cumulative_sum(start: Column, values: Column) -> Column:
        initial = array(start).cast("array<int>")
        return aggregate(
            values, initial, lambda acc, x: array_append(acc, element_at(acc, -1) + x)
        )

    def split_into_blocks(values: Column) -> Column:
        block_starts = sequence(lit(1), size(values), lit(_PREFIX_SUM_BLOCK_SIZE))
        return transform(
            block_starts, lambda start: F.slice(values, start, _PREFIX_SUM_BLOCK_SIZE)
        )

    def accumulate_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(cumulative_sum(lit(0), totals), 1, size(blocks))
        return zip_with(
            offsets,
            blocks,
            lambda offset, block: F.slice(
                cumulative_sum(offset, block), 2, _PREFIX_SUM_BLOCK_SIZE
            ),
        )

    return flatten(let(let(numbers, split_into_blocks), accumulate_blocks))
