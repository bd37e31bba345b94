"""Train toxic and ordinary zstandard dictionaries, and compress text windows with both.

Toxic text consists mostly of ordinary words, so dictionaries built from each class's frequent terms
are nearly identical and their difference is noise. Each is therefore trained on discriminative
terms. The toxic dictionary holds the markers: words and stems that are far more frequent in toxic
texts. The ordinary dictionary holds the substrings of ordinary words that partially match a marker,
which cancels any compression gain a harmless word would get from that marker. The same substrings
are appended to the toxic dictionary, so a window without a marker compresses to the same length
with both.

In unsegmented runs (scripts without spaces, or runs of letters too long for a window), the
character n-grams at every position can also be markers. Markers shorter than the minimum match
length are padded, both in the dictionary and in the windows.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrow_udf,
    col,
    concat,
    count_distinct,
    count_if,
    desc,
    explode,
    flatten,
    format_string,
    get,
    inline,
    least,
    left,
    length,
    lit,
    log,
    lower,
    octet_length,
    regexp_extract_all,
    sqrt,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from pagemill.functions.binding import prevent_inlining
from pagemill.llm.arrays import Lists, offsets, concat_ranges
from pagemill.llm.words import ALPHANUMERIC, SEPARATOR_BYTE, normalize_texts, word_bytes
from pagemill.scratch import materialize

# Below 64 bytes zstandard stores literals uncompressed, so a match saves its full length.
WINDOW_BYTES = 62
_STRIDE = 50
# Trailing zeros make zstandard emit a compressed block even for a window without matches.
_TAIL_BYTES = 18
_MIN_MATCH_BYTES = 6
_STEM_LENGTHS = (5, 7)
_MAX_WORD_BYTES = WINDOW_BYTES - 2
_GRAM_LENGTHS = range(1, max(_STEM_LENGTHS) + 1)
# Number of context characters on each side of an n-gram.
_GRAM_MARGIN = 3
# Thai, Lao, Tibetan, Myanmar, Khmer, the Tai scripts, Balinese, Javanese; kana, Bopomofo, Han, Yi.
_UNSPACED_SCRIPT_PATTERN = re.compile(
    "[\u0e00-\u109f\u1780-\u17ff\u1950-\u1aaf\u1b00-\u1b7f\ua980-\ua9ff\uaa60-\uaadf"
    "\u3005-\u312f\u31a0-\ua4cf\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]"
)
_MIN_RATE_RATIO = 20
_EXPECTED_FALSE_MARKERS = 50
_EDGE, _SEPARATOR = bytes([SEPARATOR_BYTE]), b"\n"
# Punctuation is replaced with word separators, so this byte never comes from the input text.
_PADDING = b"_"
_CLASSES = {"toxic": True, "ordinary": False}


@dataclass(frozen=True)
class Dictionaries:
    """The raw content of both dictionaries, and the markers that need padding to be matched."""

    toxic: bytes
    ordinary: bytes
    short_markers: list[bytes]


def train_dictionaries(examples: DataFrame, folds: int) -> list[Dictionaries]:
    """Train dictionaries on all rows of ``fold``, ``toxic`` and ``text``, with no size limit.

    Returns one pair of dictionaries per held-out fold, followed by a pair trained on all folds.
    """
    counts = materialize(_count_terms(examples, folds))
    trained = []
    for held_out in range(folds + 1):
        train_folds = [fold for fold in range(folds) if fold != held_out]
        class_counts = [
            sum(col(f"{name}_{n}") for n in train_folds).alias(name)
            for name in _CLASSES
        ]
        terms = counts.select("term", "contexts", *class_counts)
        markers = list(map(_encode_term, _select_markers(terms)))
        short_markers = [marker for marker in markers if len(marker) < _MIN_MATCH_BYTES]
        ordinary = _content(_find_false_positive_substrings(terms, markers))
        trained.append(
            Dictionaries(
                _content(_pad_short_markers(markers, short_markers)) + ordinary,
                ordinary,
                short_markers,
            )
        )
    return trained


def _count_terms(examples: DataFrame, folds: int) -> DataFrame:
    """Count each term's uses by class and fold, and its distinct ``contexts`` in toxic texts.

    A word or n-gram that is repeated within a text counts once.
    """
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}\p{M}]+"), 0)
    texts = examples.select("fold", "toxic", prevent_inlining(words).alias("words"))
    count_exprs = [
        count_if((col("toxic") == toxic) & (col("fold") == fold)).alias(
            f"{name}_{fold}"
        )
        for name, toxic in _CLASSES.items()
        for fold in range(folds)
    ]
    terms = flatten(transform(array_distinct("words"), _extract_terms))
    runs = _extract_unsegmented_runs(texts)
    term_counts = (
        texts.select("fold", "toxic", explode(terms).alias("term"))
        .where(octet_length("term") <= WINDOW_BYTES)
        .union(runs.select("fold", "toxic", _explode_ngrams(margin=0)))
        .groupBy("term")
        .agg(*count_exprs)
    )

    def with_context(word: Column, position: Column) -> Column:
        context_hash = xxhash64(get("words", position - 1), get("words", position + 1))
        return struct(word.alias("word"), context_hash.alias("neighbours"))

    ngram = substring("context", _GRAM_MARGIN + 1, col("length"))
    ngram_contexts = (
        runs.where("toxic")
        .select("length", _explode_ngrams(_GRAM_MARGIN).alias("context"))
        .select(xxhash64("context"), ngram)
    )
    context_counts = (
        texts.where("toxic")
        .select(inline(transform("words", with_context)))
        .select("neighbours", explode(_extract_terms(col("word"))).alias("term"))
        .union(ngram_contexts)
        .groupBy("term")
        .agg(count_distinct("neighbours").alias("contexts"))
    )
    return term_counts.join(context_counts, "term", "left")


def _extract_terms(word: Column) -> Column:
    """Return the word with a trailing space, plus its stems, which generalize to unseen forms.

    All of these terms start with a space, which distinguishes them from n-grams.
    """
    stems = (
        when(length(word) >= size, left(word, lit(size))) for size in _STEM_LENGTHS
    )
    space = lit(" ")
    return array_compact(
        array(concat(space, word, space), *(concat(space, s) for s in stems))
    )


def _extract_unsegmented_runs(texts: DataFrame) -> DataFrame:
    """Return each text's space-joined unsegmented ``runs``, with one row per n-gram ``length``."""

    def is_unsegmented(word: Column) -> Column:
        size = octet_length(word)
        is_unspaced = (size > length(word)) & word.rlike(
            _UNSPACED_SCRIPT_PATTERN.pattern
        )
        return (size > _MAX_WORD_BYTES) | is_unspaced

    runs = array_join(F.filter("words", is_unsegmented), " ")
    return (
        texts.select("fold", "toxic", prevent_inlining(runs).alias("runs"))
        .where("runs != ''")
        .withColumn("length", explode(lit(list(_GRAM_LENGTHS))))
    )


def _explode_ngrams(margin: int) -> Column:
    """Explode ``runs`` into distinct n-grams, with ``margin`` context characters on each side."""
    padding = lit(" " * margin)
    regex = format_string(f"(?=(.{{{margin}}}[^ ]{{%d}}.{{{margin}}})).", "length")
    return explode(
        array_distinct(regexp_extract_all(concat(padding, "runs", padding), regex, 1))
    )


def _is_unsegmented(run: bytes) -> bool:
    return len(run) > _MAX_WORD_BYTES or bool(
        _UNSPACED_SCRIPT_PATTERN.search(run.decode())
    )


def _is_ngram(term: bytes) -> bool:
    return not term.startswith(_EDGE)


def _encode_term(term: str) -> bytes:
    return term.encode().replace(b" ", _EDGE)


def _pad_short_markers(
    texts: Iterable[bytes], short_markers: Sequence[bytes]
) -> list[bytes]:
    """Pad every occurrence of a short marker in the texts to the minimum match length.

    N-gram markers are padded only in unsegmented runs, since that is where they were counted.
    """
    word_pattern = _build_alternation(
        marker[:-1] for marker in short_markers if not _is_ngram(marker)
    )
    word_pattern = re.compile(b"(?:%b)(?=%b)" % (word_pattern, _EDGE))
    ngram_pattern = re.compile(_build_alternation(filter(_is_ngram, short_markers)))

    def pad_match(match: re.Match) -> bytes:
        return match[0].ljust(_MIN_MATCH_BYTES, _PADDING)

    def pad_ngrams(text: bytes) -> bytes:
        if _is_ngram(text):
            return ngram_pattern.sub(pad_match, text)
        runs = text.split(_EDGE)
        return _EDGE.join(
            ngram_pattern.sub(pad_match, run) if _is_unsegmented(run) else run
            for run in runs
        )

    if any(map(_is_ngram, short_markers)):
        texts = (
            pad_ngrams(text) if ngram_pattern.search(text) else text for text in texts
        )
    return [word_pattern.sub(pad_match, text) for text in texts]


def _build_alternation(choices: Iterable[bytes]) -> bytes:
    return b"|".join(map(re.escape, sorted(choices, key=len, reverse=True))) or b"(?!)"


def _select_markers(terms: DataFrame) -> list[str]:
    """Return the terms significantly associated with toxic text, by descending likelihood ratio.

    Terms with few distinct contexts are excluded, as their frequency comes from duplicated texts.
    """
    toxic = col("toxic")
    ordinary = col("ordinary")
    toxic_total, ordinary_total, n_tested = terms.agg(
        F.sum(toxic), F.sum(ordinary), count_if(toxic + ordinary > 1)
    ).first()
    if not (toxic_total and ordinary_total):
        return []
    toxic_share = toxic_total / (toxic_total + ordinary_total)
    capped_toxic = least(toxic, "contexts")
    log_likelihood_ratio = sum(
        when(
            count > 0, count * log(count / (capped_toxic + ordinary) / expected)
        ).otherwise(0.0)
        for count, expected in (
            (capped_toxic, toxic_share),
            (ordinary, 1 - toxic_share),
        )
    )
    markers = (
        terms.where(
            toxic / toxic_share >= _MIN_RATE_RATIO * ordinary / (1 - toxic_share)
        )
        .where((capped_toxic > 1) & (col("contexts") >= sqrt(toxic)))
        .where(log_likelihood_ratio >= math.log(1 + n_tested / _EXPECTED_FALSE_MARKERS))
        .orderBy(desc(log_likelihood_ratio), "term")
    )
    return [row.term for row in markers.select("term").collect()]


def _find_false_positive_substrings(
    terms: DataFrame, markers: Sequence[bytes]
) -> list[bytes]:
    """Return the substrings of ordinary words that markers would compress, most frequent first."""
    marker_substrings = {
        part for marker in markers for part in _min_match_substrings(marker)
    }
    marker_set = set(markers)
    ngram_markers = set(filter(_is_ngram, markers))

    def contains_marker(word: bytes) -> bool:
        if any(word[:end] in marker_set for end in range(len(word) + 1)):
            return True
        substrings = (
            word[start:end] for start, end in combinations(range(len(word) + 1), 2)
        )
        has_ngrams = _is_ngram(word) or _is_unsegmented(word.strip(_EDGE))
        return has_ngrams and not ngram_markers.isdisjoint(substrings)

    def find_partial_match(word: bytes) -> bytes | None:
        parts = _min_match_substrings(word)
        if marker_substrings.isdisjoint(parts) or contains_marker(word):
            return None
        positions = [i for i, part in enumerate(parts) if part in marker_substrings]
        return word[positions[0] : positions[-1] + _MIN_MATCH_BYTES]

    @arrow_udf("binary")
    def find_partial_matches(words: pa.Array) -> pa.Array:
        return pa.array(
            [find_partial_match(_encode_term(w)) for w in words.to_pylist()],
            pa.binary(),
        )

    parts = (
        terms.where(
            "ordinary > 0 AND (endswith(term, ' ') OR NOT startswith(term, ' '))"
        )
        .select(
            "ordinary", prevent_inlining(find_partial_matches("term")).alias("part")
        )
        .dropna()
        .groupBy("part")
        .agg(F.sum("ordinary").alias("documents"))
        .orderBy(desc("documents"), "part")
    )
    return [bytes(row.part) for row in parts.collect()]


def _min_match_substrings(word: bytes) -> list[bytes]:
    return [
        word[i : i + _MIN_MATCH_BYTES] for i in range(len(word) - _MIN_MATCH_BYTES + 1)
    ]


def _content(entries: list[bytes]) -> bytes:
    """Build dictionary content with the most useful entries last, where offsets are cheapest."""
    return _SEPARATOR * 8 + _SEPARATOR.join(reversed(entries)) + _SEPARATOR * 8


def compute_window_gains(texts: pa.Array, dictionaries: Dictionaries) -> Lists:
    """Return the bytes the toxic dictionary saves over the ordinary one for each text window.

    Windows overlap and cover the whole text, after lowercasing it and replacing punctuation with
    word separators.
    """
    data = word_bytes(normalize_texts(texts), ALPHANUMERIC)
    if dictionaries.short_markers:
        padded = _pad_short_markers(map(bytes, data), dictionaries.short_markers)
        sizes = np.fromiter(map(len, padded), np.int64)
        data = Lists(np.frombuffer(b"".join(padded), np.uint8), offsets(sizes))
    counts = -(-(data.sizes - WINDOW_BYTES).clip(min=0) // _STRIDE) + 1
    starts = concat_ranges(data.bounds[:-1], counts, _STRIDE)
    width = WINDOW_BYTES + _TAIL_BYTES
    windows = sliding_window_view(np.pad(data.values, (0, width)), width)[starts]
    lengths = (np.repeat(data.bounds[1:], counts) - starts).clip(max=WINDOW_BYTES)
    windows[np.arange(width) >= lengths[:, None]] = 0
    contents = dictionaries.toxic, dictionaries.ordinary
    toxic, ordinary = (
        np.fromiter(_lengths(windows, content), np.int64) for content in contents
    )
    return Lists(ordinary - toxic, offsets(counts))


def _lengths(windows: np.ndarray, content: bytes) -> Iterator[int]:
    bits = max(17, len(content).bit_length() + 1)
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=_MIN_MATCH_BYTES,
        search_log=5,
        hash_log=bits,
        chain_log=bits,
        window_log=max(20, bits),
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    )
    return map(len, map(compressor.compress, windows))
