"""Character 4-gram language models with interpolated Kneser-Ney smoothing.

Based on Chen and Goodman, "An empirical study of smoothing techniques for language modeling"
(1998). Each n-gram is packed into one integer, 16 bits per symbol, with the predicted symbol in the
lowest bits. Counting and smoothing run in Spark. The model is stored so that a log probability is a
sum of weights: one for each known suffix of the 4-gram, and one for each suffix's context. A model
that is too large for a single broadcast can therefore be applied in slices, without pruning.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    log2,
    pmod,
    xxhash64,
)

from pagemill.llm.arrays import Lists, find, splitmix64, offsets
from pagemill.llm.documents import (
    apply_text_udf,
    pieces,
    text_column,
    with_struct_fields,
)
from pagemill.scratch import materialize

ORDER = 4
DEFAULT_SLICE_ENTRIES = 4_000_000

_BITS_PER_SYMBOL = 16
_MAX_SYMBOL = (1 << _BITS_PER_SYMBOL) - 1
_SPACE, _START = 0x20, 0x02
# Letters that do not fit in 16 bits are mapped into the surrogate range, which no character uses.
_SURROGATES = range(0xD800, 0xE000)
_SUB_BATCH_BYTES = 2 << 20


def extract_char_ngrams(texts: pa.Array) -> Lists:
    """Return the packed 4-gram ending at each symbol of each text.

    Symbols are lowercased letters, plus one space after each run of letters. A text without
    letters yields no n-grams.
    """
    lowercased = [
        f"{'.' * (ORDER - 1)}{text or ''} " for text in pc.utf8_lower(texts).to_pylist()
    ]
    bounds = offsets(np.fromiter(map(len, lowercased), np.int64))
    code_points = np.frombuffer("".join(lowercased).encode("utf-32-le"), "<u4")
    alphabet = np.arange(code_points.max(initial=0) + 1, dtype="<u4")
    symbol_codes = np.where(
        alphabet > _MAX_SYMBOL,
        _SURROGATES.start + alphabet % len(_SURROGATES),
        alphabet,
    )
    symbol_table = np.where(
        np.strings.isalpha(alphabet.view("<U1")), symbol_codes, _SPACE
    ).astype(">u2")
    symbols = symbol_table[code_points]
    symbols[bounds[:-1, None] + np.arange(ORDER - 1)] = _START
    keep_mask = (symbols != _SPACE) | (np.roll(symbols, 1) > _SPACE)
    symbols = Lists(symbols, bounds).where(keep_mask)
    padded = np.pad(symbols.values, (ORDER - 1, 1))
    ngrams = np.ndarray(len(symbols.values), ">u8", padded, strides=(2,)).astype(
        np.uint64
    )
    return Lists(ngrams[symbols.values != _START], offsets(symbols.sizes - (ORDER - 1)))


def count_ngrams(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each 4-gram (``gram``) in the texts, grouped by ``keys``."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            groups = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "list")]
            )
            for row_indices in Lists.from_arrow(groups["row_list"]):
                ngrams, counts = _count_batch_ngrams(batch.take(row_indices))
                group_keys = batch.select(keys).take(
                    np.full(len(ngrams), row_indices[0])
                )
                yield group_keys.append_column("gram", ngrams).append_column(
                    "count", counts
                )

    schema = texts.select(*keys).schema.add("gram", "long").add("count", "long")
    partial_counts = texts.select(*keys, text_column()).mapInArrow(
        count_batches, schema
    )
    return partial_counts.groupBy(*keys, "gram").agg(F.sum("count").alias("count"))


def _count_batch_ngrams(texts: pa.RecordBatch) -> tuple[pa.Array, pa.Array]:
    ngram_chunks = (
        extract_char_ngrams(chunk["text"]).values
        for chunk in pieces([texts], _SUB_BATCH_BYTES)
    )
    ngrams, counts = map(
        np.concatenate, zip(*(np.unique_counts(chunk) for chunk in ngram_chunks))
    )
    ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return pa.array(ngrams.view(np.int64)), pa.array(
        np.bincount(inverse, counts).astype(np.int64)
    )


def estimate(counts: DataFrame) -> DataFrame:
    """Convert each ``model``'s 4-gram counts into ``key`` and ``weight`` rows, in bits.

    ``P(g) = own(g) + spare(context) * P(suffix)``, where ``own`` is the discounted probability and
    ``spare`` is the backoff weight. A context's weight is ``log2(spare)``, and an n-gram's weight is
    the log gain from adding ``own``. Lower orders use continuation counts (distinct left extensions).
    """
    levels = [counts.select("model", "gram", "count", lit(ORDER).alias("order"))]
    for order in reversed(range(1, ORDER)):
        continuation_counts = (
            levels[-1].groupBy("model", _ngram_suffix(order).alias("gram")).count()
        )
        levels.append(continuation_counts.withColumn("order", lit(order)))
    ngrams = materialize(reduce(DataFrame.unionByName, levels))

    n1 = count_if(col("count") == 1) + 1
    n2 = count_if(col("count") == 2) + 1
    discounts = ngrams.groupBy("model", "order").agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )
    context = col("gram").bitwiseAND(~_MAX_SYMBOL)
    context_window = Window.partitionBy("model", context)
    context_total = F.sum("count").over(context_window)
    discounted = materialize(
        # Small enough to broadcast: one row per model and order.
        ngrams.join(broadcast(discounts), ["model", "order"])
        .withColumn("own", (col("count") - col("discount")) / context_total)
        .withColumn(
            "spare", col("discount") * count("*").over(context_window) / context_total
        )
    )

    levels = [
        discounted.where("order = 1").withColumn("lower", lit(2.0**-_BITS_PER_SYMBOL))
    ]
    for order in range(2, ORDER + 1):
        lower_order = levels[-1].selectExpr(
            "model", "gram AS suffix", "own + spare * lower AS lower"
        )
        level = discounted.where(col("order") == order).withColumn(
            "suffix", _ngram_suffix(order - 1)
        )
        levels.append(level.join(lower_order, ["model", "suffix"]).drop("suffix"))
    ngram_weights = reduce(DataFrame.unionByName, levels).selectExpr(
        "model", "gram AS key", "log2(1 + own / (spare * lower)) AS weight"
    )
    backoff_weights = discounted.groupBy("model", context.alias("key")).agg(
        log2(F.max("spare"))
    )
    return ngram_weights.union(backoff_weights)


def with_code_lengths(
    docs: DataFrame,
    weights: DataFrame,
    num_models: int,
    slice_entries: int = DEFAULT_SLICE_ENTRIES,
) -> DataFrame:
    """Add ``n_symbols`` and ``bits``, each text's code length under models 0 to ``num_models - 1``.

    Each broadcast is limited to roughly ``slice_entries`` weights. Every additional slice requires
    another pass over ``docs``.
    """
    num_slices = max(1, math.ceil(weights.count() / slice_entries))
    bits = lit(None).cast("array<double>")
    for slice_index in range(num_slices):
        slice_weights = weights.where(
            pmod(xxhash64("key"), lit(num_slices)) == slice_index
        )
        tables = docs.sparkSession.sparkContext.broadcast(
            _build_weight_tables(slice_weights.toArrow(), num_models)
        )
        accumulate = partial(_accumulate_weights, tables=tables)
        docs = with_struct_fields(
            docs, apply_text_udf(accumulate, "n_symbols LONG, bits ARRAY<DOUBLE>", bits)
        )
        if slice_index < num_slices - 1:
            docs, bits = materialize(docs), col("bits")
            tables.destroy()
    return docs


def _ngram_suffix(order: int) -> Column:
    return col("gram").bitwiseAND((1 << _BITS_PER_SYMBOL * order) - 1)


def _build_weight_tables(
    weights: pa.Table, num_models: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each model's sorted key hashes and weights, with a trailing 0 for lookup misses."""
    model_ids, keys, values = (
        weights[name].to_numpy() for name in ("model", "key", "weight")
    )
    hashes = splitmix64(keys.view(np.uint64))
    order = np.lexsort((hashes, model_ids))
    rows_by_model = Lists(
        order, np.searchsorted(model_ids[order], np.arange(num_models + 1))
    )
    return [(hashes[rows], np.append(values[rows], 0.0)) for rows in rows_by_model]


def _accumulate_weights(texts: pa.Array, so_far: pa.Array, tables: Broadcast) -> list:
    ngrams = extract_char_ngrams(texts)
    shape = len(ngrams), len(tables.value)
    if so_far.null_count:
        bits = np.full(shape, float(_BITS_PER_SYMBOL)) * ngrams.sizes[:, None]
    else:
        bits = Lists.from_arrow(so_far).values.reshape(shape).copy()
    # Deduplicate first: a batch has few distinct 4-grams, and even fewer suffixes and contexts.
    encoded = pa.array(ngrams.values).dictionary_encode()
    masks = [(1 << _BITS_PER_SYMBOL * order) - 1 for order in range(1, ORDER + 1)]
    masks = np.array([*masks, *(mask & ~_MAX_SYMBOL for mask in masks)], np.uint64)
    keys, inverse = np.unique(
        splitmix64(encoded.dictionary.to_numpy() & masks[:, None]), False, True
    )
    ngram_ids = encoded.indices.to_numpy().astype(np.intp)
    is_nonempty = ngrams.sizes > 0
    for model_id, (hashes, weights) in enumerate(tables.value):
        ngram_weights = weights[find(hashes, keys)][inverse].sum(axis=0)
        bits[is_nonempty, model_id] -= np.add.reduceat(
            ngram_weights[ngram_ids], ngrams.bounds[:-1][is_nonempty]
        )
    return [
        ngrams.sizes,
        Lists(bits.ravel(), np.arange(len(ngrams) + 1) * shape[1]).to_arrow(),
    ]
