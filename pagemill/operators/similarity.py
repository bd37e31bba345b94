"""Exact Jaccard similarity join on sets of words."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_remove,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from pagemill.operators.skew import many_to_many_join, skew_join
from pagemill.scratch import materialize

# Sets up to this size are indexed by word pairs, which are far more selective than single words
# but grow quadratically in number.
_SMALL_SET_SIZE = 32


def find_similar_pairs(
    df: DataFrame, origins: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Find row pairs from different ``origins`` with Jaccard similarity of at least ``threshold``.

    ``df`` has ``id``, ``origin`` and ``words``; the result has ``id_a < id_b`` and
    ``similarity``. Duplicate sets are compared only once. Two similar sets must share some of
    their rarest words (Wang, Li and Feng, "Can we beat the prefix filtering?", SIGMOD 2012), so
    only those candidates are compared and there are no false negatives.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The similarity threshold must be above 0 and at most 1.")
    records = materialize(
        df.where(col("origin").isin(*origins) & (F.size("words") > 0))
        .withColumn("words", sort_array(array_distinct("words")))
        .withColumn("set", unhex(sha2(to_json(struct("origin", "words")), 256)))
    )
    word_sets = materialize(
        _sort_words_by_frequency(records.select("set", "origin", "words").distinct())
    )
    pairs = materialize(_candidates(word_sets, origins, threshold))
    for side, other_side in (("a", "b"), ("b", "a")):
        words = _suffix_columns(word_sets.select("set", "words"), side)
        pairs = skew_join(pairs, words, [f"set_{side}"], spread_by=f"set_{other_side}")
    intersection_size = F.size(array_intersect("words_a", "words_b"))
    union_size = F.size("words_a") + F.size("words_b") - intersection_size
    verified = pairs.where(_meets_threshold(intersection_size, union_size, threshold))
    matches = materialize(
        verified.select(
            "set_a", "set_b", (intersection_size / union_size).alias("similarity")
        )
    )
    for side, other_side in (("a", "b"), ("b", "a")):
        record_ids = _suffix_columns(records.select("set", "id"), side)
        matches = many_to_many_join(
            record_ids,
            matches,
            [f"set_{side}"],
            spread_by=(f"id_{side}", f"set_{other_side}"),
        )
    return matches.selectExpr(
        "least(id_a, id_b) AS id_a", "greatest(id_a, id_b) AS id_b", "similarity"
    )


def _sort_words_by_frequency(word_sets: DataFrame) -> DataFrame:
    exploded = word_sets.select("set", "origin", explode("words").alias("word"))
    with_counts = skew_join(
        exploded, exploded.groupBy("word").count(), ["word"], spread_by="set"
    )
    sorted_words = sort_array(collect_list(struct("count", "word")))
    return with_counts.groupBy("set", "origin").agg(sorted_words["word"].alias("words"))


def _candidates(
    word_sets: DataFrame, origins: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Return pairs of sets that share a signature, where ``b`` is at least as large as ``a``.

    The origin is part of the join key, so near-duplicates from the same origin are never paired.
    """

    def build_index(min_overlap_ratio: Fraction, side: str) -> DataFrame:
        signature = explode(_prefix_signatures(min_overlap_ratio, threshold))
        return word_sets.select("set", F.size("words"), "origin", signature).toDF(
            f"set_{side}", f"size_{side}", "origin", "key"
        )

    other_origins = array_remove(lit(list(origins)), col("origin"))
    smaller_sets = build_index(2 * threshold / (1 + threshold), "a")
    signature_matches = many_to_many_join(
        build_index(threshold, "b"),
        smaller_sets.withColumn("origin", explode(other_origins)),
        ["origin", "key"],
        spread_by=("set_b", "set_a"),
    )
    size_filter = _meets_threshold(col("size_a"), col("size_b"), threshold)
    ordered_pairs = signature_matches.where(
        "struct(size_a AS n, set_a AS set) < struct(size_b AS n, set_b AS set)"
    )
    return ordered_pairs.where(size_filter).select("set_a", "set_b").distinct()


def _prefix_signatures(min_overlap_ratio: Fraction, threshold: Fraction) -> Column:
    """Build the prefix-filter signatures of a set.

    The set shares a signature with any match that has at least ``min_overlap_ratio`` of its words.
    Up to ``max_missing`` of its words can be absent from a match, so its first ``max_missing + k``
    words include the ``k`` rarest shared words. Two small sets join on a word pair; if either is
    large, or they need to share only one word, they join on a single word.
    """
    size = F.size("words").cast("long")
    missing_ratio = 1 - min_overlap_ratio
    max_missing = call_function(
        "div", size * missing_ratio.numerator, lit(missing_ratio.denominator)
    ).cast("int")
    word_hashes = transform(
        F.slice("words", 1, max_missing + 1), lambda word: xxhash64(word)
    )
    pair_hashes = flatten(
        transform(
            F.slice("words", 1, max_missing + 2),
            lambda word, i: transform(
                F.slice("words", 1, i), lambda rarer_word: xxhash64(rarer_word, word)
            ),
        )
    )
    needs_word_hashes = (size - max_missing == 1) | _meets_threshold(
        size, lit(_SMALL_SET_SIZE + 1), threshold
    )
    return (
        when(size > _SMALL_SET_SIZE, word_hashes)
        .when(needs_word_hashes, concat(word_hashes, pair_hashes))
        .otherwise(pair_hashes)
    )


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{name}_{suffix}" for name in df.columns))


def _meets_threshold(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    return (
        numerator.cast("long") * threshold.denominator
        >= denominator.cast("long") * threshold.numerator
    )
