"""Detect periodic runs (consecutively repeated word sequences) and collapse each to one period.

Runs are found by :mod:`pagemill.llm.suffix_automaton` within the task that scans the text. A run
equals itself shifted by its period, so each of its words belongs to a long n-gram that occurs at
least twice. The automaton therefore only processes the spans covered by such n-grams, each in
full; no run can extend outside them.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, coalesce, col, get, when

from pagemill.llm.arrays import Lists
from pagemill.llm.documents import apply_text_udf, text_column, with_struct_fields
from pagemill.llm.suffix_automaton import find_runs
from pagemill.llm.words import NOT_SPACE, ngram_hashes, word_hashes

_RESULT_SCHEMA = "n_words LONG, runs ARRAY<STRUCT<start LONG, length LONG, period LONG>>, collapsed BINARY"
_WORD_PATTERN = re.compile(rb"(\S+)")


def collapse_periodic_runs(
    docs: DataFrame, *, min_length: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Add ``n_words``, the periodic ``runs`` in ``text``, and the ``collapsed`` text.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. A run is a maximal
    periodic span of at least ``min_length`` words and at least ``min_repeats`` times its smallest
    period. Runs have a ``start``, ``length`` and ``period``, are sorted by start and then period,
    and may overlap. Words that fall in any run after its first period are removed along with their
    leading whitespace. All other text is preserved.

    Null and empty texts have no runs and are returned unchanged. Long texts are processed in full,
    using about 0.5 KB of memory per word of the longest repeated span. Rows are processed
    independently, so duplicates are preserved and empty input gives empty output. Existing columns
    with the output names are overwritten.
    """
    if min_length < 2 or min_repeats < 2:
        raise ValueError("A run needs at least two words and two periods.")
    collapse_fn = partial(
        _collapse_batch, min_length=min_length, min_repeats=min_repeats
    )
    runs_df = with_struct_fields(docs, apply_text_udf(collapse_fn, _RESULT_SCHEMA))
    # The UDF returns null for texts without runs to avoid serializing them back to the JVM.
    collapsed = coalesce(col("collapsed").cast("string"), text_column())
    return runs_df.withColumn("collapsed", collapsed)


def most_repeated_run(runs: Column) -> Column:
    """Return the first run with the highest exact length-to-period ratio, or null if there is none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return when(run.length * best.period > best.length * run.period, run).otherwise(
            best
        )

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def _collapse_batch(texts: pa.Array, min_length: int, min_repeats: int) -> list:
    hashes = word_hashes(texts, NOT_SPACE)
    text_bytes = texts.cast("binary")
    runs = [[] for _ in range(len(texts))]
    collapsed = [None] * len(texts)
    for row, spans in _find_repeated_spans(
        hashes, min_length - min_length // min_repeats
    ):
        separators_and_words = _WORD_PATTERN.split(text_bytes[row].as_py())
        runs[row] = [
            (span_start + start, length, period)
            for span_start, span_end in spans
            if span_end - span_start >= min_length
            for start, length, period in find_runs(
                separators_and_words[2 * span_start + 1 : 2 * span_end : 2]
            )
            if length >= max(min_length, min_repeats * period)
        ]
        if runs[row]:
            collapsed[row] = _remove_repeats(separators_and_words, runs[row])
    return [hashes.sizes, runs, collapsed]


def _find_repeated_spans(
    words: Lists, ngram_size: int
) -> Iterator[tuple[int, list[list[int]]]]:
    """Yield the index of each row with repeated n-grams, and the word spans those n-grams cover.

    Hash collisions can only widen the spans, so no run is missed.
    """
    starts = np.flatnonzero(words.remaining() >= ngram_size)
    row_ids = words.owners()
    ngram_keys = (ngram_hashes(words.values, ngram_size) + row_ids.view(np.uint64))[
        starts
    ]
    _, group_ids, counts = np.unique(
        ngram_keys, return_inverse=True, return_counts=True
    )
    repeated_starts = starts[counts[group_ids] > 1]
    is_covered = np.zeros(len(row_ids), bool)
    for offset in range(ngram_size):
        is_covered[repeated_starts + offset] = True
    for row in np.unique(row_ids[repeated_starts]).tolist():
        row_mask = is_covered[words.bounds[row] : words.bounds[row + 1]]
        yield row, np.flatnonzero(
            np.diff(row_mask, prepend=False, append=False)
        ).reshape(-1, 2).tolist()


def _remove_repeats(
    separators_and_words: list[bytes], runs: Sequence[tuple[int, int, int]]
) -> bytes:
    keep_mask = np.ones(len(separators_and_words), bool)
    for start, length, period in runs:
        keep_mask[2 * (start + period) : 2 * (start + length)] = False
    return b"".join(compress(separators_and_words, keep_mask.tolist()))
