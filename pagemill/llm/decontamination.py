"""Detect benchmark contamination in training documents using winnowing.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting"
(SIGMOD 2003). In each sliding window, the word k-gram with the lowest hash is selected as a
fingerprint. Two texts that share a full window select the same fingerprint from it, so joining on
fingerprints has no false negatives. Each fingerprint carries its surrounding words, which are used
to expand a candidate match into windows and verify them against the benchmark.

Benchmark fingerprints and windows are deduplicated before joining, and item ids are resolved last.
The number of hits therefore scales with the documents' word count, however repetitive either side
is.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    inline,
    lit,
    reverse,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from pagemill.llm.arrays import Lists, offsets, concat_ranges
from pagemill.llm.documents import (
    apply_text_udf,
    materialize_lookup,
    pieces,
    row_key,
    text_column,
    with_struct_fields,
)
from pagemill.llm.words import ALPHANUMERIC, ngram_hashes, word_hashes
from pagemill.operators.skew import many_to_many_join, skew_join
from pagemill.scratch import materialize

# ``before`` holds the words preceding the k-gram in reverse order; ``onward`` starts at the k-gram.
_FINGERPRINT_SCHEMA = (
    "window INT, hash LONG, place INT, before ARRAY<LONG>, onward ARRAY<LONG>"
)
_WINDOW_KEY = ["window", "hash", "words"]
# Caps the Bloom filter at 32 MB. A saturated filter only passes more false positives to the join.
_MAX_BLOOM_FILTER_WORDS = 1 << 22
_BLOOM_FILTER_SHIFTS = (24, 30, 36, 42)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, gram: int = 7
) -> DataFrame:
    """Report each document's overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    document word is a hit if it is part of a match of ``window`` consecutive words of an item, or
    of an entire shorter item. ``gram``, the number of words per fingerprint, only affects speed.

    Returns ``row_key``, ``doc_id``, ``n_words``, ``n_hit``, the matched ``spans`` (zero-based word
    offsets, end exclusive), and the sorted, distinct ids of the matched ``items``.

    A null text has no words, and an item without words matches nothing. An item with a null id
    produces hits but is not listed. Every input row gets a result, including duplicate rows and
    rows with null or duplicate ids. Other columns are ignored, and an empty benchmark produces no
    hits. Long texts are processed in full, in time proportional to their length.
    """
    if not 1 <= gram <= window:
        raise ValueError("A fingerprint needs between 1 and `window` words.")
    item_fingerprints = materialize(
        benchmark.select("item_id", text_column()).mapInArrow(
            partial(_item_fingerprints, window=window, gram=gram),
            f"{_FINGERPRINT_SCHEMA}, item_id {benchmark.schema['item_id'].dataType.simpleString()}",
        )
    )
    scanned = with_struct_fields(
        docs.select(row_key(), "text"), _document_fingerprints(item_fingerprints, gram)
    )
    scanned = materialize(scanned.drop("text"))
    windows, items = _build_benchmark_windows(item_fingerprints)
    hits = materialize(
        _match_windows(scanned.select("row_key", inline("fingerprints")), windows)
    )
    matches = _merge_spans(hits).join(
        _collect_matched_items(hits, items), "row_key", "left"
    )
    return scanned.join(matches, "row_key", "left").select(
        "row_key",
        "row_key.doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("items", array()).alias("items"),
    )


def winnow(words: Lists, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of each window's minimum-hash k-grams, including ties."""
    hashes = ngram_hashes(words.values, gram)
    padded = np.pad(hashes, (0, window - gram))
    candidates = [
        padded[shift : shift + len(hashes)] for shift in range(window - gram + 1)
    ]
    min_hashes = reduce(np.minimum, candidates)
    is_full_window = words.remaining() >= window
    is_selected = np.zeros(len(padded), bool)
    for shift, candidate in enumerate(candidates):
        is_selected[shift : shift + len(hashes)] |= (
            candidate == min_hashes
        ) & is_full_window
    positions = np.flatnonzero(is_selected)
    return positions, hashes[positions]


def _compute_fingerprints(
    words: Lists, window: int, gram: int, bloom_filter: np.ndarray | None = None
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return the text indices and fingerprints that pass the optional Bloom filter."""
    gram = min(gram, window)
    positions, hashes = winnow(words, window, gram)
    if bloom_filter is not None:
        bits = reduce(
            np.bitwise_or,
            (np.uint64(1) << (hashes >> n & 63) for n in _BLOOM_FILTER_SHIFTS),
        )
        might_match = bloom_filter[hashes & (len(bloom_filter) - 1)] & bits == bits
        positions, hashes = positions[might_match], hashes[might_match]
    text_indices = np.searchsorted(words.bounds, positions, "right") - 1
    offset = positions - words.bounds[text_indices]

    def get_context(starts: np.ndarray, sizes: np.ndarray, step: int) -> pa.ListArray:
        return Lists(
            words.values[concat_ranges(starts, sizes, step)], offsets(sizes)
        ).to_arrow()

    columns = {
        "window": np.full(len(positions), window, np.int32),
        "hash": hashes.view(np.int64),
        "place": offset.astype(np.int32),
        "before": get_context(positions - 1, offset.clip(max=window - gram), -1),
        "onward": get_context(
            positions, (words.bounds[text_indices + 1] - positions).clip(max=window), 1
        ),
    }
    return text_indices, pa.record_batch(columns)


def _item_fingerprints(
    batches: Iterator[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for items in pieces(batches):
        words = word_hashes(items["text"], ALPHANUMERIC)
        window_sizes = np.repeat(words.sizes.clip(max=window), words.sizes)
        for size in np.unique(window_sizes).tolist():
            text_indices, fingerprints = _compute_fingerprints(
                words.where(window_sizes == size), size, gram
            )
            yield fingerprints.append_column(
                "item_id", items["item_id"].take(text_indices)
            )


def _document_fingerprints(item_fingerprints: DataFrame, gram: int) -> Column:
    """Return a struct of a text's ``n_words`` and ``fingerprints`` that may match the benchmark."""
    count, window_sizes = item_fingerprints.agg(
        F.count("*"), collect_set("window")
    ).first()
    bloom_filter = item_fingerprints.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_fingerprints, count)
    )

    def fingerprint_texts(texts: pa.Array) -> list:
        words = word_hashes(texts, ALPHANUMERIC)
        text_indices, batches = zip(
            *(
                _compute_fingerprints(words, n, gram, bloom_filter.value)
                for n in window_sizes or [1]
            )
        )
        text_indices = np.concatenate(text_indices)
        by_text = (
            pa.concat_batches(batches).take(np.argsort(text_indices)).to_struct_array()
        )
        bounds = offsets(np.bincount(text_indices, minlength=len(texts)))
        return [words.sizes, pa.ListArray.from_arrays(bounds, by_text)]

    return apply_text_udf(
        fingerprint_texts,
        f"n_words LONG, fingerprints ARRAY<STRUCT<{_FINGERPRINT_SCHEMA}>>",
    )


def _build_bloom_filter(item_fingerprints: DataFrame, count: int) -> np.ndarray:
    """Build a Bloom filter of benchmark hashes to keep uncontaminated text out of the shuffle."""
    bloom_filter = np.zeros(
        min(2 << count.bit_length(), _MAX_BLOOM_FILTER_WORDS), np.int64
    )
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {n}) & 63))" for n in _BLOOM_FILTER_SHIFTS
    )
    word_index = col("hash").bitwiseAND(len(bloom_filter) - 1).alias("word")
    bitmasks = (
        item_fingerprints.groupBy(word_index)
        .agg(bit_or(expr(bits)).alias("bits"))
        .toArrow()
    )
    bloom_filter[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def _expand_to_windows(fingerprints: DataFrame, *keep_cols: str) -> DataFrame:
    """Return the ``start`` and ``words`` hash of every full window that contains a fingerprint."""
    passage = concat(reverse("before"), "onward")
    window = col("window")
    window_offsets = explode(sequence(lit(0), F.size(passage) - window)).alias("first")
    return fingerprints.select("*", window_offsets).select(
        *keep_cols,
        "window",
        "hash",
        (col("place") - F.size("before") + col("first")).alias("start"),
        xxhash64(F.slice(passage, col("first") + 1, window)).alias("words"),
    )


def _build_benchmark_windows(
    item_fingerprints: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct benchmark windows and a mapping from item sets to item ids.

    In both tables, ``holders`` is a hash that identifies the set of items containing a window.
    """
    item_windows = materialize(
        _expand_to_windows(item_fingerprints, "item_id").drop("start").distinct()
    )
    item_set_id = xxhash64(F.sum(xxhash64("item_id").cast("decimal(20)"))).alias(
        "holders"
    )
    windows = materialize(item_windows.groupBy(*_WINDOW_KEY).agg(item_set_id))
    representatives = windows.groupBy("holders").agg(
        F.min(struct(*_WINDOW_KEY)).alias("key")
    )
    items = skew_join(
        item_windows,
        representatives.select("holders", "key.*"),
        _WINDOW_KEY,
        spread_by="item_id",
    )
    return windows, items.select("holders", "item_id")


def _match_windows(fingerprints: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the ``start`` and ``end`` of each document window that matches a benchmark window."""
    benchmark_keys = materialize_lookup(windows.select("window", "hash").distinct())
    hits = skew_join(
        fingerprints, benchmark_keys, ["window", "hash"], "semi", spread_by="row_key"
    )
    candidates = _expand_to_windows(materialize(hits), "row_key")
    matches = skew_join(candidates, windows, _WINDOW_KEY, spread_by="row_key")
    return matches.selectExpr(
        "row_key", "start", "start + window AS end", "holders"
    ).distinct()


def _merge_spans(hits: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into spans."""
    window_spec = Window.partitionBy("row_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        hits.withColumn("opens", col("start") > prev_max_end)
        .withColumn("span", count_if("opens").over(window_spec))
        .groupBy("row_key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    return spans.groupBy("row_key").agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
    )


def _collect_matched_items(hits: DataFrame, items: DataFrame) -> DataFrame:
    item_sets = hits.select("row_key", "holders").distinct()
    doc_items = many_to_many_join(
        item_sets, items, ["holders"], spread_by=("row_key", "item_id")
    )
    return doc_items.groupBy("row_key").agg(
        sort_array(collect_set("item_id")).alias("items")
    )
