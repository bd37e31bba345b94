"""Exact top-k BM25 search over a sharded inverted index.

A shard is a batch of consecutive documents, indexed in the task that scans them, so no text or
posting is shuffled. Document counts, lengths and frequencies are aggregated over all shards, so a
document's score does not depend on its shard and the merged ranking is exact.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    desc,
    explode,
    inline,
    lit,
    log1p,
    pmod,
    row_number,
    size,
    xxhash64,
)

from pagemill.llm.arrays import Lists, offsets
from pagemill.llm.block_max import (
    SHARD_SCHEMA,
    TopKHits,
    ScoringParams,
    Shard,
    index_shard,
    to_single_row_list,
    hash_terms,
)
from pagemill.llm.documents import apply_text_udf, pieces, text_column
from pagemill.llm.words import distinct
from pagemill.operators.skew import skew_join
from pagemill.scratch import materialize, materialize_and_count, materialize_and_measure

_SHARD_BYTES = 16 << 20
_NUM_RANDOM_BUCKETS = 1 << 30
_WAVE_GROWTH = 8
# The terms of query ``i`` are ``asked[bounds[i]:bounds[i + 1]]``, as indices into ``vocabulary``.
_QUERY_BLOCK_SCHEMA = (
    "block LONG, query_ids ARRAY<LONG>, floors ARRAY<DOUBLE>, bounds ARRAY<LONG>, "
    "asked ARRAY<INT>, vocabulary ARRAY<LONG>, idf ARRAY<DOUBLE>"
)
_HIT_SCHEMA = "query_id LONG, doc_id LONG, score DOUBLE"


@dataclass(frozen=True)
class SearchIndex:
    """A table of ``shards``, each with a random bucket (``lot``), and corpus-wide statistics."""

    shards: DataFrame
    n_shards: int
    n_docs: int
    n_words: int

    def document_frequencies(self) -> DataFrame:
        """Return each ``term`` with the number of ``docs`` that contain it."""
        term_counts = self.shards.select(inline(arrays_zip("terms", "counts")))
        return term_counts.groupBy(col("terms").alias("term")).agg(
            F.sum("counts").alias("docs")
        )


def build_index(docs: DataFrame, *, shard_docs: int = 4096) -> SearchIndex:
    """Index the full ``text`` of each document. Terms are lowercased runs of letters and digits.

    Rows with a null ``doc_id`` cannot be returned as results and are dropped. A null text is an
    empty document, and duplicate rows are separate documents. Other columns are ignored. Searching
    the index of an empty table returns no results.
    """
    if not 1 <= shard_docs <= 1 << 16:
        raise ValueError("A shard holds between 1 and 65,536 documents.")

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            b[i : i + shard_docs] for b in batches for i in range(0, len(b), shard_docs)
        )
        return map(index_shard, pieces(slices, _SHARD_BYTES))

    valid_docs = docs.select(col("doc_id").cast("long"), text_column()).dropna(
        subset="doc_id"
    )
    totals = array(F.count("*"), F.sum(size("doc_ids")), F.sum("n_words"))
    # Storing the bucket as a column lets the small first waves of a search skip most row groups.
    bucket = pmod(xxhash64("doc_ids"), lit(_NUM_RANDOM_BUCKETS))
    indexed = valid_docs.mapInArrow(index_batches, SHARD_SCHEMA).withColumn(
        "lot", bucket
    )
    shards, counts = materialize_and_measure(indexed, totals)
    return SearchIndex(shards, *(count or 0 for count in counts))


def search(
    index: SearchIndex,
    queries: DataFrame,
    *,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_terms: int = 1_000_000,
) -> DataFrame:
    """Return the top ``k`` documents for each query, with ``rank``, ``doc_id`` and ``score``.

    ``queries`` has the columns ``query_id`` and ``text``. Each distinct query term counts once,
    with ``idf = ln(1 + (N - df + 0.5) / (df + 0.5))``. Scores are rounded to six decimals, and ties
    are broken by ascending id. Only documents that share a term with the query are returned, so a
    null or empty query yields no rows. Queries with a null id are dropped, and rows with the same
    id form one query.

    Queries are stored in blocks of about ``block_terms`` terms; a long query is never split. Each
    task reads a subset of the blocks and shards, so all blocks are searched in parallel, the index
    is never shuffled, and neither queries nor hits pass through the driver. Shards are searched in
    a few waves of increasing size, each using the current k-th scores as thresholds. Later waves
    can therefore prune from their first document and return few rows to merge.
    """
    if k < 1 or k1 < 0 or not 0 <= b <= 1:
        raise ValueError("BM25 needs k >= 1, k1 >= 0 and 0 <= b <= 1.")
    terms = apply_text_udf(
        lambda texts: [distinct(hash_terms(texts)).to_arrow()], "terms ARRAY<LONG>"
    )
    query_terms = materialize(
        queries.dropna(subset="query_id")
        .select(col("query_id").cast("long"), explode(terms["terms"]).alias("term"))
        .distinct()
    )
    idf = log1p((index.n_docs - col("docs") + 0.5) / (col("docs") + 0.5))
    matched = skew_join(
        query_terms, index.document_frequencies(), ["term"], spread_by="query_id"
    )
    weighted, count = materialize_and_count(
        matched.select("query_id", "term", idf.alias("idf"))
    )
    scoring = ScoringParams(k, k1, b, max(index.n_words, 1) / max(index.n_docs, 1))
    block = pmod(xxhash64("query_id"), lit(max(1, math.ceil(count / block_terms))))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "doc_id")
    )
    top_k = queries.sparkSession.createDataFrame([], f"{_HIT_SCHEMA}, rank INT").limit(
        0
    )
    for start, end in pairwise(_wave_bounds(index.n_shards)):
        kth = top_k.where(col("rank") == k).withColumn("block", block).groupBy("block")
        by_block = weighted.withColumn("block", block).groupBy("block").cogroup(kth)
        blocks = materialize(
            by_block.applyInArrow(_pack_query_block, _QUERY_BLOCK_SCHEMA)
        )
        shards = index.shards.where(col("lot").between(start, end - 1))
        tiles = shards.join(blocks.hint("shuffle_replicate_nl"))
        hits = tiles.mapInArrow(partial(_search_tiles, scoring=scoring), _HIT_SCHEMA)
        ranked = hits.union(top_k.drop("rank")).withColumn("rank", rank)
        top_k = materialize(ranked.where(col("rank") <= k))
    return top_k.select("query_id", "rank", "doc_id", "score")


def _wave_bounds(n_shards: int) -> list[int]:
    n_waves = max(1, int(math.log(max(n_shards, 1), _WAVE_GROWTH)))
    return [
        0,
        *(
            _NUM_RANDOM_BUCKETS // _WAVE_GROWTH**power
            for power in reversed(range(n_waves))
        ),
    ]


def _pack_query_block(terms: pa.Table, kth: pa.Table) -> pa.Table:
    """Pack a block of queries into one ``_QUERY_BLOCK_SCHEMA`` row.

    A query's score threshold (``floors``) is its current k-th score, or 0 if it has none yet.
    """
    terms = terms.sort_by("query_id")
    query_ids, sizes = np.unique(terms["query_id"].to_numpy(), return_counts=True)
    vocabulary, first_indices, term_indices = np.unique(
        terms["term"].to_numpy(), True, True
    )
    thresholds = np.zeros(len(query_ids))
    thresholds[np.searchsorted(query_ids, kth["query_id"].to_numpy())] = kth[
        "score"
    ].to_numpy()
    lists = {
        "query_ids": query_ids,
        "floors": thresholds,
        "bounds": offsets(sizes),
        "asked": term_indices.astype(np.int32),
        "vocabulary": vocabulary,
        "idf": terms["idf"].to_numpy()[first_indices],
    }
    return pa.table(
        {"block": terms["block"][:1]}
        | {name: to_single_row_list(lists[name]) for name in lists}
    )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], scoring: ScoringParams
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top hits within a partition of tiles, i.e. (shard, query block) rows."""
    hits_by_block: dict[int, tuple[np.ndarray, list[TopKHits]]] = {}
    for tile in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        query_ids, thresholds, bounds, term_indices, vocabulary, idf = (
            Lists.from_arrow(tile[name]).values
            for name in ("query_ids", "floors", "bounds", "asked", "vocabulary", "idf")
        )
        if (block := tile["block"][0].as_py()) not in hits_by_block:
            # Copy the ids, since a view would keep the whole batch in memory.
            hits_by_block[block] = query_ids.copy(), [
                TopKHits(scoring.k, threshold) for threshold in thresholds
            ]
        Shard(tile, vocabulary, idf, scoring).search_all(
            Lists(term_indices, bounds), hits_by_block[block][1]
        )
    for query_ids, top_k in hits_by_block.values():
        columns = {
            "query_id": np.repeat(query_ids, [len(hits.scores) for hits in top_k]),
            "doc_id": np.concatenate([hits.doc_ids for hits in top_k]),
            "score": np.concatenate([hits.scores for hits in top_k]),
        }
        yield pa.record_batch(columns)
