"""License detection with a positional inverted index of rare words, in native Spark expressions.

Each template is indexed by its words with the highest inverse document frequency (IDF) in the
corpus. When a text contains an indexed word, each posting for that word votes for the offset at
which its template would start. Votes for nearby offsets form the positional intersection of the
postings, and their total weight is the score. Key phrases are verified only after scoring.

A template's *pivot* is the rarest word in its key phrases. Every match must contain it, so pivot
votes are the complete candidate set and texts without a pivot are skipped. The index size depends
on the templates rather than the corpus, and the index is embedded in the query plan as a literal,
so a scan is a single projection with no shuffle.
"""

import json
import math
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    arrays_overlap,
    coalesce,
    concat_ws,
    crc32,
    explode_outer,
    flatten,
    forall,
    from_json,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from pagemill.functions.binding import let
from pagemill.llm.documents import text_column, with_struct_fields
from pagemill.llm.license_templates import TEMPLATES, WORD_PATTERN, Template

_POSTING_SCHEMA = (
    "STRUCT<word STRING, template INT, offset INT, weight DOUBLE, is_pivot BOOLEAN>"
)
_TEMPLATE_SCHEMA = (
    "STRUCT<label STRING, kind STRING, size INT, postings INT, "
    "phrases ARRAY<STRUCT<offset INT, size INT, text STRING, has_pivot BOOLEAN>>>"
)


class Posting(NamedTuple):
    """A ``word`` at an ``offset`` in a template, weighted by its share of the indexed IDF."""

    word: str
    template: int
    offset: int
    weight: float
    is_pivot: bool


@dataclass(frozen=True)
class LicenseIndex:
    """An index of license ``templates`` and their ``postings``, with each pivot listed first."""

    templates: Sequence[Template]
    postings: Sequence[Sequence[Posting]]

    def scan(
        self, docs: DataFrame, *, min_score: float = 0.7, drift: int = 12
    ) -> DataFrame:
        """Add ``n_words`` and ``licenses``, an array of ``start, end, label, kind, score`` matches.

        A template matches if all its key phrases are present and the matched words account for at
        least ``min_score`` of its indexed IDF. Positions may shift by up to ``drift`` words to allow
        for names, years and numbering. Offsets are zero-based, end-exclusive word positions and are
        not adjusted for such shifts. Matches are sorted by start and may overlap.

        Words are runs of ASCII letters, digits and non-ASCII characters, with only A-Z lowercased.
        Null and empty texts have no words or matches, and run time is linear in text length. Rows
        are processed independently, so duplicates are preserved and both empty and streaming
        DataFrames are supported. Existing columns with the output names are overwritten.
        """
        buckets = self._buckets()
        templates = self._template_table()
        indexed_words = sorted(
            {posting.word for postings in self.postings for posting in postings}
        )
        pivots = lit(sorted({postings[0].word for postings in self.postings}))

        def scan_words(words: Column) -> Column:
            def verify_matches(votes: Column) -> Column:
                return _match_templates(words, votes, templates, min_score, drift)

            candidate_words = when(arrays_overlap(words, pivots), words).otherwise(
                array()
            )
            licenses = let(
                _collect_votes(candidate_words, indexed_words, buckets), verify_matches
            )
            return struct(
                size(words).cast("long").alias("n_words"), licenses.alias("licenses")
            )

        return with_struct_fields(docs, let(_tokenize_text(self.templates), scan_words))

    def _buckets(self) -> Column:
        """Build a hash table of the postings, because Spark map lookups are linear scans."""
        buckets = [[] for postings in self.postings for _ in postings]
        for postings in self.postings:
            for posting in postings:
                buckets[zlib.crc32(posting.word.encode()) % len(buckets)].append(
                    posting._asdict()
                )
        return _nested_literal(buckets, f"ARRAY<ARRAY<{_POSTING_SCHEMA}>>")

    def _template_table(self) -> Column:
        def phrase_to_dict(offset: int, words: list[str], pivot: Posting) -> dict:
            has_pivot = pivot.offset - offset in range(len(words))
            text = f" {' '.join(words)} "
            return {
                "offset": offset,
                "size": len(words),
                "text": text,
                "has_pivot": has_pivot,
            }

        rows = [
            {
                "label": template.label,
                "kind": template.kind,
                "size": len(template.words),
                "postings": len(postings),
                "phrases": [
                    phrase_to_dict(*phrase, postings[0])
                    for phrase in template.key_phrases
                ],
            }
            for template, postings in zip(self.templates, self.postings)
        ]
        return _nested_literal(rows, f"ARRAY<{_TEMPLATE_SCHEMA}>")


def build_license_index(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, *, rare_words: int = 24
) -> LicenseIndex:
    """Index each template by its pivot and the ``rare_words`` words with the highest IDF in ``docs``.

    Document frequencies cover the full ``text`` of every row, and one count per template word is
    collected to the driver. If ``docs`` is empty, all words have the same IDF. Ties are broken by
    earliest position in the template.
    """
    if not templates:
        raise ValueError("An index needs at least one template.")
    vocabulary = sorted({word for template in templates for word in template.words})
    doc_terms = array_distinct(
        F.filter(_tokenize_text(templates), lambda word: word.isin(vocabulary))
    )
    # Append an empty-string sentinel to every document so that its count is the document total.
    terms_df = docs.select(explode_outer(array_append(doc_terms, "")).alias("word"))
    doc_freq = dict(terms_df.groupBy("word").count().collect())
    idf = {
        w: 1 + math.log((1 + doc_freq.get("", 0)) / (1 + doc_freq.get(w, 0)))
        for w in vocabulary
    }
    postings = [
        _postings(*id_and_template, idf, rare_words)
        for id_and_template in enumerate(templates)
    ]
    return LicenseIndex(templates, postings)


def _postings(
    template_id: int, template: Template, idf: Mapping[str, float], rare_words: int
) -> list[Posting]:
    words = template.words
    rarest_first = sorted(range(len(words)), key=lambda offset: -idf[words[offset]])
    key_offsets = {
        start + n for start, phrase in template.key_phrases for n in range(len(phrase))
    }
    pivot = next(offset for offset in rarest_first if offset in key_offsets)
    indexed_offsets = dict.fromkeys([pivot, *rarest_first[:rare_words]])
    total_idf = sum(idf[words[offset]] for offset in indexed_offsets)
    return [
        Posting(words[i], template_id, i, idf[words[i]] / total_idf, i == pivot)
        for i in indexed_offsets
    ]


def _tokenize_text(templates: Sequence[Template]) -> Column:
    """Tokenize the text so that words match template words case-insensitively for A-Z only."""
    text = coalesce(text_column(), lit(""))
    if all(word.isascii() for template in templates for word in template.words):
        # lower() is faster but affects every script. Mask the Kelvin sign, the only non-ASCII
        # character that would become ASCII.
        lowered = lower(replace(text, lit("\N{KELVIN SIGN}"), lit("\N{DEGREE SIGN}")))
    else:
        lowered = translate(text, ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowered, lit(WORD_PATTERN), 0)


def _nested_literal(value: list, schema: str) -> Column:
    """Build a nested literal from JSON. Spark parses it once, during constant folding."""
    return from_json(lit(json.dumps(value)), schema)


def _collect_votes(
    words: Column, indexed_words: Sequence[str], buckets: Column
) -> Column:
    """Return one vote per posting of each indexed word, sorted by ``template`` and ``start``."""

    def get_word_votes(word: Column, position: Column) -> Column:
        def build_vote(posting: Column) -> Column:
            start = (position - posting.offset).alias("start")
            return struct(
                posting.template.alias("template"), start, posting.alias("posting")
            )

        bucket = buckets[(crc32(word) % size(buckets)).cast("int")]
        postings = F.filter(bucket, lambda posting: posting.word == word)
        return when(word.isin(indexed_words), transform(postings, build_vote))

    return sort_array(flatten(array_compact(transform(words, get_word_votes))))


def _match_templates(
    words: Column, votes: Column, templates: Column, min_score: float, drift: int
) -> Column:
    def evaluate_candidate(vote: Column, vote_index: Column) -> Column:
        template = templates[vote.template]

        def build_match(score: Column) -> Column:
            has_phrases = forall(
                template.phrases,
                lambda phrase: _has_phrase_near_offset(
                    phrase, words, vote.start, drift
                ),
            )
            fields = {
                "start": greatest(vote.start, lit(0)),
                "end": least(vote.start + template["size"], size(words)),
                "label": template.label,
                "kind": template.kind,
                "score": score,
            }
            match = struct(*(field.alias(name) for name, field in fields.items()))
            return when((score >= min_score) & has_phrases, match)

        return when(
            vote.posting.is_pivot,
            let(_support_weight(votes, vote_index, template, drift), build_match),
        )

    return sort_array(array_compact(transform(votes, evaluate_candidate)))


def _support_weight(
    votes: Column, vote_index: Column, template: Column, drift: int
) -> Column:
    """Sum the weights of distinct postings that support ``votes[vote_index]`` within ``drift`` words."""

    def supports_candidate(other: Column) -> Column:
        is_near = F.abs(other.start - votes[vote_index].start) <= drift
        return (other.template == votes[vote_index].template) & is_near

    # Each posting votes at most once per start, so all supporting votes lie within this radius.
    radius = (drift + 1) * template.postings
    nearby_votes = F.slice(
        votes, greatest(vote_index - radius, lit(0)) + 1, 2 * radius + 1
    )
    weights = array_distinct(F.filter(nearby_votes, supports_candidate)["posting"])[
        "weight"
    ]
    return F.round(aggregate(weights, lit(0.0), lambda acc, weight: acc + weight), 9)


def _has_phrase_near_offset(
    phrase: Column, words: Column, start: Column, drift: int
) -> Column:
    """Check that a key phrase occurs within ``drift`` words of its expected offset.

    The phrase containing the pivot anchors the match, so it must be at its exact offset.
    """
    tolerance = when(phrase.has_pivot, 0).otherwise(drift)
    window_start = greatest(start + phrase.offset - tolerance, lit(0))
    window_size = greatest(
        start + phrase.offset + phrase["size"] + tolerance - window_start, lit(0)
    )
    window_text = concat_ws(
        " ", lit(""), F.slice(words, window_start + 1, window_size), lit("")
    )
    return window_text.contains(phrase.text)
