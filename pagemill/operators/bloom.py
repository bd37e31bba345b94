"""A distributed Bloom filter stored as a table, so it need not fit on a single machine.

Each value sets a few bits of a single 64-bit word. Building the filter is therefore an aggregation
by word index, and a lookup is an equi-join on that index. Consecutive words are stored in blocks.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    posexplode,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from pagemill.operators.skew import fits_broadcast

_BITS_PER_VALUE = 20
_NUM_HASHES = 7
_BLOCK_WORDS = 512
# Caps a broadcast filter at 16 MB of words. The false positive rate is 2% at 15 million keys and
# rises beyond that, which affects performance but never correctness.
_MAX_BROADCAST_BLOCKS = 4096


def build_bloom_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a filter table (``block, blocks, words``) using about 2.5 bytes per distinct value."""
    distinct_count = df.agg(approx_count_distinct(column)).first()[0]
    num_blocks = max(
        1, math.ceil(distinct_count * _BITS_PER_VALUE / (64 * _BLOCK_WORDS))
    )
    masks = df.select(
        _word(column, num_blocks).alias("word"), _bit_mask(column).alias("bits")
    )
    zero_words = df.sparkSession.range(num_blocks * _BLOCK_WORDS).selectExpr(
        "id AS word", "0L AS bits"
    )
    words = (
        masks.unionByName(zero_words).groupBy("word").agg(bit_or("bits").alias("bits"))
    )
    return words.groupBy(expr(f"word DIV {_BLOCK_WORDS}").alias("block")).agg(
        lit(num_blocks).cast("bigint").alias("blocks"),
        sort_array(collect_list(struct("word", "bits")))["bits"].alias("words"),
    )


def screen(df: DataFrame, column: str, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_seen``, a membership test with few false positives and no false negatives."""
    num_blocks = bloom_filter.select("blocks").first()[0]
    words = bloom_filter.select(
        "block", posexplode("words").alias("place", "_bits")
    ).selectExpr(f"block * {_BLOCK_WORDS} + place AS _word", "_bits")
    mask = _bit_mask(column)
    return (
        df.withColumn("_word", _word(column, num_blocks))
        .join(words, "_word")
        .select(
            *df.columns, (col("_bits").bitwiseAND(mask) == mask).alias("maybe_seen")
        )
    )


def split_by_bloom_filter(
    df: DataFrame, keys: Sequence[str], keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible key matches in ``keys_df`` and the rest."""
    key = struct(*keys)
    word_index = _word(key, _MAX_BROADCAST_BLOCKS).alias("_word")
    mask = _bit_mask(key)
    cast_keys = keys_df.select(*keys).to(df.select(*keys).schema.toNullable())
    words = cast_keys.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    joined = df.select("*", word_index).join(broadcast(words), "_word", "left")
    may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return tuple(
        joined.where(condition).drop("_word", "_bits")
        for condition in (may_match, ~may_match)
    )


def bloom_semi_join(
    df: DataFrame, keys: Sequence[str], keys_df: DataFrame
) -> DataFrame:
    """Semi-join ``df`` with the table ``keys_df``, shuffling only rows that may match."""
    if fits_broadcast(keys_df):
        return df.join(broadcast(keys_df), list(keys), "semi")
    return split_by_bloom_filter(df, keys, keys_df)[0].join(keys_df, list(keys), "semi")


def _word(column: Column | str, num_blocks: int) -> Column:
    return pmod(xxhash64(column), lit(num_blocks * _BLOCK_WORDS))


def _bit_mask(column: Column | str) -> Column:
    """Set one bit per 6-bit slice of a second hash; a shift uses only the low six bits."""
    second_hash = xxhash64(column, lit("bits"))
    offsets = (
        shiftright(second_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_NUM_HASHES)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), offset) for offset in offsets
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
