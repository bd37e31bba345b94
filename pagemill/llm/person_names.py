"""Rule-based detection of person names among capitalized words.

A title or a known given name indicates a person. Other names are detected from corpus statistics
and context: two to four capitalized words in running text count as a name, unless the first is
common in lowercase in the corpus, an article precedes them, or one of them is a non-person noun.

Each name part is a separate entity, so relatives keep a shared surname, and a later "Ms Weber" or
a bare "Weber" in the same text is linked to "Anna Weber".
"""

import re
from collections.abc import Collection, Iterator
from itertools import dropwhile

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pagemill.llm.documents import pieces, text_column
from pagemill.llm.name_forms import (
    GIVEN_NAME_BY_FORM,
    SYLLABLE_LETTERS,
    lemmatize_name,
    decline_name,
    family_name_ending,
    detect_script,
    get_name_shape,
)
from pagemill.scratch import materialize_and_measure, scratch_scope

NAME_KIND = "name"

# A word is common if its frequency is at least 1 in N, which also caps the common words at N.
_COMMON_WORD_ONE_IN = 1_000_000
_GENDER_BY_TITLE = {
    **dict.fromkeys("Mr Herr Sr г-н".split(), "male"),
    **dict.fromkeys("Mrs Ms Miss Frau Mme Mlle Sra Srta г-жа".split(), "female"),
    **dict.fromkeys("Dr Prof".split()),
}
_PARTICLES = "da de del den der di du la le van von"
_ARTICLES = (
    "a an the der die das dem den des ein eine einem einen einer le la les un une el los las"
).split()
# Nouns that indicate a place, organization or work rather than a person.
_NON_PERSON_NOUNS = frozenset(
    "act airport association avenue bank church city college commons company corporation council "
    "county foundation group hospital hotel inc institute island lake licence license ltd museum "
    "policy river road saint san santa school square station street university".split()
)

_TITLE = "|".join(_GENDER_BY_TITLE)
_CAPITALS = "".join(
    c
    for c in map(chr, range(0x500))
    if c.isupper() and detect_script(c) in SYLLABLE_LETTERS
)
_CAPITALIZED_WORD = re.compile(
    rf"(?=[{_CAPITALS}])\b(?!(?:{_TITLE})\b).(?:['’-]?[^\W\d_])+(?<!['’]s)\b"
)
_SPACE = "[ \xa0\u202f]"
_GAP = rf"(?:{_SPACE}|[ \t]?\r?\n[ \t]*)"
_PARTICLE = "|".join(_PARTICLES.split())
_INITIALS_AND_PARTICLES = (
    rf"(?:[{_CAPITALS}]\.{_SPACE}){{0,3}}(?:(?:{_PARTICLE}){_SPACE}){{0,2}}"
)
_NAME_PART_SEPARATOR = re.compile(_GAP + _INITIALS_AND_PARTICLES)
_AFTER_TITLE = re.compile(rf"\b({_TITLE})\.?{_GAP}{_INITIALS_AND_PARTICLES}\Z")
_AFTER_ARTICLE = re.compile(rf"\b(?:{'|'.join(_ARTICLES)})\s\Z", re.IGNORECASE)
_MID_SENTENCE = re.compile(rf"[\w,;:]{_SPACE}\Z")
_SENTENCE_CONTINUATION = re.compile(rf"['’]s\b|,?{_SPACE}[^\W\d_]")
_PATRONYMIC = re.compile("(?:ич|чна)$")
# RE2 prefilter that matches every text containing a name.
NAME_PREFILTER = (
    rf"(?:\b(?:{_TITLE})|г-н|г-жа)\.?{_GAP}"
    rf"|\p{{Lu}}[\pL'’-]+{_GAP}{_INITIALS_AND_PARTICLES}\p{{Lu}}"
)


def find_common_words(docs: DataFrame) -> frozenset[str]:
    """Return the words that account for at least one in a million lowercase tokens in the corpus."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches):
            tokens = pc.ascii_split_whitespace(chunk["text"]).flatten()
            unique_tokens, counts = tokens.value_counts().flatten()
            words = pc.utf8_trim(unique_tokens, '.,;:!?()"«»“”')
            is_lower = pc.and_(pc.utf8_is_alpha(words), pc.utf8_is_lower(words))
            yield pa.record_batch({"word": words, "uses": counts}).filter(is_lower)

    partial_counts_df = docs.select(text_column()).mapInArrow(
        count_words, "word STRING, uses LONG"
    )
    with scratch_scope(docs.sparkSession):
        word_counts_df = partial_counts_df.groupBy("word").agg(
            F.sum("uses").alias("uses")
        )
        word_counts_df, total_words = materialize_and_measure(
            word_counts_df, F.sum("uses")
        )
        common_df = word_counts_df.where(
            col("uses") * _COMMON_WORD_ONE_IN >= total_words
        ).select("word")
        return frozenset(common_df.toArrow()["word"].to_pylist())


def find_names(text: str, common_words: Collection[str] = ()) -> Iterator[tuple]:
    """Yield ``(start, end, kind, lemma, shape, shape confidence)`` for each name part.

    Standalone mentions of a detected part are included, unless the word is in ``common_words`` and
    starts a sentence.
    """
    words = list(_CAPITALIZED_WORD.finditer(text))
    shapes = {}
    name_parts = set()
    for run in _find_capitalized_runs(text, words, common_words):
        for parts, gender in _split_into_people(text, run, common_words):
            for part in parts:
                is_given_name = part is parts[0] and len(parts) > 1
                lemma = lemmatize_name(part[0])
                inferred_gender = (
                    (gender or _infer_gender_from_ending(part[0]))
                    if is_given_name
                    else None
                )
                scored_shape = is_given_name + bool(
                    is_given_name and gender
                ), get_name_shape(lemma, inferred_gender)
                shapes[lemma] = max(scored_shape, shapes.get(lemma, scored_shape))
                name_parts.add(part)
    lemma_by_form = {
        form: name
        for name in shapes
        if not family_name_ending(name)
        for form in decline_name(name)
    }
    for word in words if shapes else ():
        lemma = lemmatize_name(word[0])
        lemma = lemma if lemma in shapes else lemma_by_form.get(word[0].lower())
        is_proper_noun = word[
            0
        ].lower() not in common_words or _match_preceding_context(
            _MID_SENTENCE, text, word
        )
        if lemma and (is_proper_noun or word in name_parts):
            yield *word.span(), NAME_KIND, lemma, *reversed(shapes[lemma])


def _find_capitalized_runs(
    text: str, words: list[re.Match], common_words: Collection[str]
) -> Iterator[list[re.Match]]:
    """Yield runs of adjacent capitalized words. Line breaks may only follow a known given name."""
    run = []
    for word in words:
        continuation = run and _NAME_PART_SEPARATOR.fullmatch(
            text, run[-1].end(), word.start()
        )
        if continuation and "\n" in continuation[0]:
            continuation = (
                run[-1][0].lower() in GIVEN_NAME_BY_FORM
                and word[0].lower() not in common_words
            )
        if run and not continuation:
            yield run
            run = []
        run.append(word)
    if run:
        yield run


def _split_into_people(
    text: str, run: list[re.Match], common_words: Collection[str]
) -> Iterator[tuple]:
    """Yield the name parts of each person in a run, with the gender implied by any title."""
    lowered = [word[0].lower() for word in run]
    cursor = 0

    def find_surname_index(start: int) -> int:
        indices = range(start + 1, len(run))
        lemmas = (lemmatize_name(lowered[n]) for n in indices)
        middle_name_flags = (
            lemma in GIVEN_NAME_BY_FORM or _PATRONYMIC.search(lemma) for lemma in lemmas
        )
        return next(
            (n for n, is_middle in zip(indices, middle_name_flags) if not is_middle),
            len(run) - 1,
        )

    if title := _match_preceding_context(_AFTER_TITLE, text, run[0]):
        cursor = find_surname_index(0) + 1
        yield run[:cursor], _GENDER_BY_TITLE[title[1]]
    for start in range(len(run) - 1):
        # Russian often puts the surname first. A common word in all caps is not evidence of a name.
        has_given_name = (
            lowered[start + bool(family_name_ending(lowered[start]))]
            in GIVEN_NAME_BY_FORM
        )
        has_all_caps_common_word = any(
            run[n][0].isupper() and lowered[n] in common_words
            for n in (start, start + 1)
        )
        if start >= cursor and has_given_name and not has_all_caps_common_word:
            cursor = find_surname_index(start) + 1
            yield run[start:cursor], None
    if (
        not cursor
        and len(run) > 1
        and (parts := _match_unlisted_name(text, run, common_words))
    ):
        yield parts, None


def _match_unlisted_name(
    text: str, run: list[re.Match], common_words: Collection[str]
) -> list[re.Match]:
    def is_non_name_word(word: re.Match) -> bool:
        return (
            word[0].lower() in common_words
            or word[0].isupper()
            or word[0].lower() in _ARTICLES
        )

    parts = list(dropwhile(is_non_name_word, run))
    lowered = [part[0].lower() for part in parts]
    if not 2 <= len(set(lowered)) == len(
        parts
    ) <= 4 or not _NON_PERSON_NOUNS.isdisjoint(lowered):
        return []
    sentence_continues = _SENTENCE_CONTINUATION.match(text, run[-1].end())
    in_prose = sentence_continues or _match_preceding_context(
        _MID_SENTENCE, text, parts[0]
    )
    num_common_words = sum(word in common_words for word in lowered)
    is_name = num_common_words <= bool(in_prose) and not _match_preceding_context(
        _AFTER_ARTICLE, text, parts[0]
    )
    return parts if is_name else []


def _match_preceding_context(
    pattern: re.Pattern, text: str, word: re.Match
) -> re.Match | None:
    return pattern.search(text, max(word.start() - 32, 0), word.start())


def _infer_gender_from_ending(name: str) -> str | None:
    if name.lower().endswith(("a", "а", "я", "α", "η")):
        return "female"
    return None if detect_script(name) == "latin" else "male"
