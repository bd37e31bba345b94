"""Build one shard of the inverted index and search it with block-max WAND.

Based on Ding and Suel, "Faster top-k document retrieval using block-max indexes" (SIGIR 2011). A
document is a pivot if the summed upper bounds of the posting lists that may contain it reach the
current k-th best score. Each pivot is checked against its block maxima, and its postings are read
only if those also reach the threshold. Every scored document can raise the threshold.

A query may have thousands of terms, so these checks are vectorized over documents instead of
advancing a cursor. To allow this, long posting lists share the same block boundaries, and each
posting in a short list is its own block. Documents are ordered by length, which groups similar
weights into a block and keeps the maxima tight. Long documents match most terms of any query, so
their blocks are smaller, down to a single document.

Each posting list's upper bound is stored with its term. A shard can therefore be pruned for a query
without reading any postings, and a list of any length is skipped if the threshold leaves enough
headroom.

Every query is evaluated against every shard, so the cost per query-shard pair dominates a large
search. Block maxima are therefore summed for a batch of queries in one matrix multiplication, and
short lists are copied in whole segments.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import compress

import numpy as np
import pyarrow as pa

from pagemill.llm.arrays import Lists, find, offsets, concat_ranges
from pagemill.llm.documents import pieces
from pagemill.llm.words import ALPHANUMERIC, normalize_texts, word_hashes

# ``counts`` is the length of each term's posting list. A posting is a 16-bit index into ``doc_ids``
# (``places``) and a 32-bit term frequency. ``extremes`` has two float32 values per term: its
# maximum frequency and its minimum ratio of document length to frequency. Together they bound the
# term's weight for any BM25 parameters.
SHARD_SCHEMA = (
    "doc_ids ARRAY<LONG>, lengths ARRAY<LONG>, n_words LONG, terms ARRAY<LONG>, "
    "counts ARRAY<LONG>, extremes BINARY, places BINARY, frequencies BINARY"
)
SCORE_DECIMALS = 6

_BLOCK_DOCS = 4
# Fraction of a block occupied by a document of average length.
_AVERAGE_FILL = 1 / 2
_LONG_LIST_SHARE = 1 / 16
_QUERIES_PER_BATCH = 256
_SEGMENT_POSTINGS = 8
# Fractions of the headroom below the threshold to allocate to skipped lists, tried in order.
_UNREAD_SHARES = np.array([3 / 4, 1 / 2, 1 / 4, 0])
# With headroom below this fraction of the short lists' upper bound, skipping would only add pivots.
_MIN_HEADROOM = 1 / 5
# Cost of one binary search lookup, relative to accumulating one posting.
_LOOKUP_COST = 8
_INITIAL_PIVOTS = 32
# Weights are quantized to this step so sums are exact and scores do not depend on list skipping.
_WEIGHT_STEP = 2.0**-36
# Upper bounds are summed in float32; this margin keeps them above the rounded exact scores.
_PRUNING_MARGIN = 1e-3


@dataclass(frozen=True)
class ScoringParams:
    """The number of hits to return, the BM25 parameters, and the corpus's mean document length."""

    k: int
    k1: float
    b: float
    mean_length: float

    def saturation(
        self, frequencies: np.ndarray, length_ratios: np.ndarray
    ) -> np.ndarray:
        """Compute the BM25 weight before IDF. ``length_ratios`` is document length / frequency."""
        damping = (1 - self.b) / frequencies + self.b / self.mean_length * length_ratios
        return (self.k1 + 1) / (1 + self.k1 * damping)


class TopKHits:
    """A query's current top ``k`` documents and the score ``threshold`` needed to enter them."""

    def __init__(self, k: int, threshold: float = 0.0):
        self.k, self.threshold = k, float(threshold)
        self.doc_ids = np.empty(0, np.int64)
        self.scores = np.empty(0)

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge scored documents into the top k. Ties, even at the threshold, favor smaller ids."""
        rounded = scores.round(SCORE_DECIMALS)
        is_eligible = (rounded >= self.threshold) & (scores > 0)
        if not is_eligible.any():
            return
        doc_ids = np.concatenate([self.doc_ids, doc_ids[is_eligible]])
        scores = np.concatenate([self.scores, rounded[is_eligible]])
        top_indices = np.lexsort((doc_ids, -scores))[: self.k]
        self.doc_ids, self.scores = doc_ids[top_indices], scores[top_indices]
        if len(top_indices) == self.k:
            self.threshold = float(self.scores[-1])

    def within_reach(self, upper_bounds: np.ndarray) -> np.ndarray:
        """Return a mask of the upper bounds that exceed the pruning threshold."""
        return upper_bounds > _pruning_threshold(self.threshold)


def _pruning_threshold(threshold: float) -> float:
    return max(0.0, threshold * (1 - _PRUNING_MARGIN) - 10.0**-SCORE_DECIMALS)


def hash_terms(texts: pa.Array) -> Lists:
    """Tokenize each text and return its term hashes in order."""
    return word_hashes(normalize_texts(texts), ALPHANUMERIC)


def to_single_row_list(values: np.ndarray) -> pa.ListArray:
    """Wrap the values in a single-row Arrow list array."""
    return Lists(values, np.array([0, len(values)])).to_arrow()


def index_shard(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Build an inverted index over ``doc_id`` and ``text`` as a single ``SHARD_SCHEMA`` row."""
    chunks = [hash_terms(chunk["text"]) for chunk in pieces([docs])]
    lengths = np.concatenate([chunk.sizes for chunk in chunks])
    doc_order = np.argsort(lengths, kind="stable")
    words = pa.array(np.concatenate([chunk.values for chunk in chunks]).view(np.int64))
    encoded = words.dictionary_encode()
    terms, term_ids = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    keys = term_ids[encoded.indices.to_numpy()] << 16
    keys |= np.repeat(np.argsort(doc_order), lengths)
    postings, frequencies = np.unique(keys, return_counts=True)
    doc_indices = postings.astype("<u2")
    counts = np.bincount(postings >> 16)
    starts = offsets(counts)[:-1]
    length_ratios = lengths[doc_order][doc_indices] / frequencies
    extremes = [
        np.maximum.reduceat(frequencies, starts),
        np.minimum.reduceat(length_ratios, starts),
    ]
    columns = {
        "doc_ids": to_single_row_list(docs["doc_id"].to_numpy()[doc_order]),
        "lengths": to_single_row_list(lengths[doc_order]),
        "n_words": [len(words)],
        "terms": to_single_row_list(terms),
        "counts": to_single_row_list(counts),
        "extremes": [np.array(extremes, "<f4").tobytes()],
        "places": [doc_indices.tobytes()],
        "frequencies": [frequencies.astype("<u4").tobytes()],
    }
    return pa.record_batch(columns)


class Shard:
    """A ``SHARD_SCHEMA`` row, weighted for the sorted ``vocabulary`` of a block of queries.

    ``postings_read`` counts the postings in lists that were fully scanned during searches.
    """

    def __init__(
        self,
        row: pa.RecordBatch,
        vocabulary: np.ndarray,
        idf: np.ndarray,
        scoring: ScoringParams,
    ):
        self._row = row
        self._idf = idf
        self._scoring = scoring
        self.postings_read = 0
        self._doc_ids, self._lengths, terms, counts = (
            Lists.from_arrow(row[name]).values
            for name in ("doc_ids", "lengths", "terms", "counts")
        )
        vocab_idx = find(vocabulary, terms)
        term_idx = np.flatnonzero(vocab_idx >= 0)
        vocab_idx = vocab_idx[vocab_idx >= 0]
        self._starts, self._counts = np.zeros((2, len(vocabulary)), np.int64)
        self._starts[vocab_idx], self._counts[vocab_idx] = (
            offsets(counts)[term_idx],
            counts[term_idx],
        )
        extremes = self._stored("extremes", "<f4").reshape(2, -1)[:, term_idx]
        self._list_max = np.zeros(len(vocabulary))
        self._list_max[vocab_idx] = idf[vocab_idx] * scoring.saturation(*extremes)

    def search_all(self, queries: Lists, query_hits: Sequence[TopKHits]) -> int:
        """Update each query's top-k hits, skipping queries whose upper bound is too low here.

        Returns the number of documents scored.
        """
        n_scored = 0
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            bounds = queries.bounds[start : start + _QUERIES_PER_BATCH + 1]
            batch = Lists(
                queries.values[bounds[0] : bounds[-1]].astype(int), bounds - bounds[0]
            )
            batch_hits = query_hits[start : start + _QUERIES_PER_BATCH]
            is_active = self._ceilings(batch) > [
                _pruning_threshold(h.threshold) for h in batch_hits
            ]
            if is_active.any():
                terms = batch.values[is_active.repeat(batch.sizes)]
                batch = Lists(terms, offsets(batch.sizes[is_active]))
                n_scored += self._search_batch(
                    batch, list(compress(batch_hits, is_active))
                )
        return n_scored

    def search(self, terms: np.ndarray, hits: TopKHits) -> int:
        """Update ``hits`` for one query, whose ``terms`` are vocabulary indices.

        Returns the number of documents scored.
        """
        return self.search_all(Lists(terms, np.array([0, len(terms)])), [hits])

    def _search_batch(self, queries: Lists, query_hits: Sequence[TopKHits]) -> int:
        postings, n_scored = self._postings, 0
        term_cols = postings.columns[queries.values]
        long_cols = Lists(term_cols, queries.bounds).where(term_cols >= 0)
        short_terms = queries.where(term_cols < 0)
        block_bounds = postings.block_bounds(long_cols)
        max_bounds = block_bounds.max(axis=1)
        min_headrooms = _MIN_HEADROOM * self._ceilings(short_terms)
        self.postings_read += self._counts[short_terms.values].sum()
        lists = zip(long_cols, short_terms, postings.segments(short_terms))
        limits = zip(block_bounds, max_bounds.tolist(), min_headrooms.tolist())
        for (
            hits,
            (columns, terms, segments),
            (long_bounds, max_bound, min_headroom),
        ) in zip(query_hits, lists, limits):
            if (headroom := hits.threshold - max_bound) > min_headroom:
                partial_scores, skipped = self._read_some(
                    terms, long_bounds, headroom, hits
                )
                skipped_bound = self._list_max[skipped].sum()
            else:
                partial_scores = postings.add_up(segments)
                skipped = terms[:0]
                skipped_bound = 0.0
            (pivots,) = (
                partial_scores
                > _pruning_threshold(hits.threshold) - max_bound - skipped_bound
            ).nonzero()
            if not len(pivots):
                continue
            bounds = (
                partial_scores[pivots]
                + long_bounds[postings.blocks[pivots]]
                + skipped_bound
            )
            step = _INITIAL_PIVOTS
            while len(active := hits.within_reach(bounds).nonzero()[0]):
                if len(active) > step:
                    # Score the pivots with the highest bounds first to raise the threshold early.
                    active = active[np.argpartition(-bounds[active], step)]
                places = pivots[active[:step]]
                pivots = pivots[active[step:]]
                bounds = bounds[active[step:]]
                scores = partial_scores[places] + postings.in_long_lists(
                    places, columns
                )
                n_scored, step = n_scored + len(places), 2 * step
                if len(
                    candidates := hits.within_reach(scores + skipped_bound).nonzero()[0]
                ):
                    skipped_scores = postings.in_short_lists(
                        places[candidates], skipped
                    )
                    hits.offer(
                        self._doc_ids[places[candidates]],
                        scores[candidates] + skipped_scores,
                    )
        return n_scored

    def _ceilings(self, queries: Lists) -> np.ndarray:
        return np.bincount(
            queries.owners(), self._list_max[queries.values], len(queries)
        )

    def _read_some(
        self,
        terms: np.ndarray,
        long_bounds: np.ndarray,
        headroom: float,
        hits: TopKHits,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scan a subset of the short lists; return partial document scores and the skipped terms.

        Lists with the most postings relative to their upper bound are skipped first. Skipping
        loosens every document's bound, so more lists are scanned as long as that is cheaper than
        looking up the extra pivots in them.
        """
        postings = self._postings
        terms = terms[self._counts[terms] > 0]
        skipped = terms[np.argsort(self._list_max[terms] / self._counts[terms])]
        scores = 0.0
        cutoffs = np.searchsorted(
            self._list_max[skipped].cumsum(), headroom * _UNREAD_SHARES
        ).tolist()
        for cutoff in dict.fromkeys(cutoffs):
            skipped, to_scan = skipped[:cutoff], skipped[cutoff:]
            scores = scores + postings.add_up(postings.segments_of(to_scan))
            bounds = (
                scores + long_bounds[postings.blocks] + self._list_max[skipped].sum()
            )
            n_extra_pivots = np.count_nonzero(hits.within_reach(bounds)) - hits.k
            if n_extra_pivots * cutoff * _LOOKUP_COST <= self._counts[skipped].sum():
                break
        self.postings_read -= self._counts[skipped].sum()
        return scores, skipped

    @cached_property
    def _postings(self) -> "_Postings":
        posting_idx = concat_ranges(self._starts, self._counts)
        places = self._stored("places", "<u2")[posting_idx].astype(np.int64)
        frequencies = self._stored("frequencies", "<u4")[posting_idx]
        scaled = self._scoring.saturation(
            frequencies, self._lengths[places] / frequencies
        )
        scaled *= np.repeat(self._idf / _WEIGHT_STEP, self._counts)
        weights = np.rint(scaled, out=scaled).clip(min=1) * _WEIGHT_STEP
        return _Postings(self._counts, places, weights, self._lengths)

    def _stored(self, name: str, dtype: str) -> np.ndarray:
        return np.frombuffer(self._row[name][0].as_buffer(), dtype)


class _Postings:
    """Decoded posting lists, stored as dense matrix ``columns`` if long and in segments if short.

    A list is long if it covers a minimum fraction of the documents, so the size of the
    document-term matrix is linear in the number of postings. ``blocks`` maps each document to its
    block. Segment padding has zero weight. Throughout, ``places`` are shard-local document indices.
    """

    def __init__(
        self,
        counts: np.ndarray,
        places: np.ndarray,
        weights: np.ndarray,
        lengths: np.ndarray,
    ):
        self._counts = counts
        self._places = places
        self._weights = weights
        is_long = counts >= _LONG_LIST_SHARE * len(lengths)
        long_mask = is_long.repeat(counts)
        n_long = np.count_nonzero(is_long)
        self.columns = np.where(is_long, is_long.cumsum() - 1, -1)
        rows = places[long_mask]
        columns = np.arange(n_long).repeat(counts[is_long])
        self._table = np.zeros((len(lengths), n_long))
        self._table[rows, columns] = weights[long_mask]

        fill_ratios = (_AVERAGE_FILL * lengths / max(lengths.mean(), 1)).clip(
            1 / _BLOCK_DOCS, 1
        )
        self.blocks = (fill_ratios.cumsum() - fill_ratios).astype(int)
        self._block_max = np.zeros((n_long, self.blocks[-1] + 1), np.float32)
        flat_idx = columns * self._block_max.shape[1] + self.blocks[rows]
        np.maximum.at(
            self._block_max.ravel(), flat_idx, weights[long_mask].astype(np.float32)
        )

        short_counts = np.where(is_long, 0, counts)
        self._segments = -(-short_counts // _SEGMENT_POSTINGS)
        self._first_segments = offsets(self._segments)
        slots = concat_ranges(
            self._first_segments[:-1] * _SEGMENT_POSTINGS, short_counts
        )
        shape = self._first_segments[-1], _SEGMENT_POSTINGS
        self._segment_places = np.zeros(shape, np.uint16)
        self._segment_weights = np.zeros(shape)
        self._segment_places.ravel()[slots] = places[~long_mask]
        self._segment_weights.ravel()[slots] = weights[~long_mask]

    def block_bounds(self, columns: Lists) -> np.ndarray:
        """Compute per-block score upper bounds from each query's long-list columns."""
        query_matrix = np.zeros((len(columns), len(self._block_max)), np.float32)
        query_matrix[columns.owners(), columns.values] = 1
        return query_matrix @ self._block_max

    def segments_of(self, terms: np.ndarray) -> np.ndarray:
        """Return the indices of the segments that store these terms' short lists."""
        return concat_ranges(self._first_segments[terms], self._segments[terms])

    def segments(self, queries: Lists) -> Lists:
        """Return the segment indices for each query's terms."""
        bounds = offsets(self._segments[queries.values])[queries.bounds]
        return Lists(self.segments_of(queries.values), bounds)

    def add_up(self, segments: np.ndarray) -> np.ndarray:
        """Sum the weights in the given segments by document."""
        places = self._segment_places.take(segments, axis=0).ravel()
        weights = self._segment_weights.take(segments, axis=0).ravel()
        return np.bincount(places, weights, len(self.blocks))

    def in_long_lists(self, places: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Sum the long-list weights in ``columns`` for each document in ``places``."""
        return self._table.take(places[:, None] * self._table.shape[1] + columns).sum(
            axis=1
        )

    def in_short_lists(self, places: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Sum the weights of ``terms`` for each document in ``places``, using binary search."""
        if not len(terms):
            return np.zeros(len(places))
        posting_idx = find(self._keys, terms[:, None] << 16 | places)
        return self._weights[posting_idx].sum(axis=0, where=posting_idx >= 0)

    @cached_property
    def _keys(self) -> np.ndarray:
        return (
            np.repeat(np.arange(len(self._counts)) << 16, self._counts) | self._places
        )
