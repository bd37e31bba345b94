"""Tests for sharded BM25 search with block-max pruning, against exhaustive scoring."""

from cProfile import Profile
from pstats import Stats
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from pagemill.llm.arrays import Lists, offsets
from pagemill.llm.block_max import (
    TopKHits,
    ScoringParams,
    Shard,
    index_shard,
    hash_terms,
)
from pagemill.llm.bm25 import build_index, search
from pagemill.llm.jobs import similar_documents
from tests.llm import brute_force
from tests.llm.corpora import documents, read_rows, table, with_conflicting_columns

QUERY_SCHEMA = "query_id LONG, text STRING"


def zipf_texts(count: int) -> list[str]:
    rng = Random(1)
    sizes = (rng.choice([3, 20, 80, 300]) for _ in range(count))
    return [
        " ".join(f"w{int(3000 ** rng.random())}" for _ in range(size)) for size in sizes
    ]


def assert_same_ranking(actual, expected):
    actual, expected = sorted(actual.collect()), sorted(expected)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=2e-6
    )


@pytest.mark.parametrize("shard_docs, block_terms", [(4096, 10**6), (4, 600)])
def test_ranking_matches_brute_force_regardless_of_sharding(
    spark, shard_docs, block_terms
):
    texts = zipf_texts(300)
    rows = list(enumerate([*texts, None, "", "?!", "Привет, МИР", "w7 " * 70_000]))
    rows += [(-n, texts[0]) for n in range(1, 12)] + [
        (None, texts[10]),
        (20, texts[20]),
    ]
    queries = rows[:300:10] + [
        (1000, None),
        (1001, "unknown"),
        (1002, "«мир»"),
        (1003, "W7 w7"),
    ]
    docs = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    index = build_index(
        with_conflicting_columns(docs, "terms", "score"), shard_docs=shard_docs
    )
    queries_df = table(spark, [*queries, queries[1], (None, "w1")], QUERY_SCHEMA)
    actual = search(
        index,
        with_conflicting_columns(queries_df, "doc_id", "term"),
        k=5,
        block_terms=block_terms,
    )
    assert_same_ranking(actual, brute_force.best_matches(rows, queries, 5))


def test_block_max_prunes_most_documents():
    texts = pa.array(zipf_texts(2000))
    row = index_shard(pa.record_batch({"doc_id": np.arange(2000), "text": texts}))
    terms, counts = (np.array(row[name][0].as_py()) for name in ("terms", "counts"))
    idf = np.log(2001 / counts[np.argsort(terms)])
    shard = Shard(row, np.sort(terms), idf, ScoringParams(5, 1.2, 0.75, 100.0))
    num_scored = 0
    for query in hash_terms(texts[:20]):
        term_indices = np.searchsorted(np.sort(terms), np.unique(query.view(np.int64)))
        top_hits, all_hits = TopKHits(5), TopKHits(2000)
        num_scored += shard.search(term_indices, top_hits)
        shard.search(term_indices, all_hits)
        assert top_hits.doc_ids.tolist() == all_hits.doc_ids[:5].tolist()
    assert num_scored < 0.2 * 20 * 2000


def open_shard(texts: list[str], scoring: ScoringParams, *dropped_columns: str):
    """Return a shard built without ``dropped_columns`` and a function that encodes its queries."""
    row = index_shard(pa.record_batch({"doc_id": np.arange(len(texts)), "text": texts}))
    terms, counts = (np.array(row[name][0].as_py()) for name in ("terms", "counts"))
    vocabulary = np.sort(terms)
    idf = np.log((len(texts) + 1) / counts[np.argsort(terms)])

    def encode_query(text: str) -> Lists:
        term_hashes = np.unique(hash_terms(pa.array([text])).values.view(np.int64))
        return Lists(
            np.searchsorted(vocabulary, term_hashes), np.array([0, len(term_hashes)])
        )

    return (
        Shard(row.drop_columns(dropped_columns), vocabulary, idf, scoring),
        encode_query,
    )


def test_shard_below_threshold_reads_no_postings():
    shard, encode_query = open_shard(
        zipf_texts(500), ScoringParams(5, 1.2, 0.75, 100), "places", "frequencies"
    )
    shard.search_all(encode_query("w1 w2 w30"), [hits := TopKHits(5, threshold=15.0)])
    assert not len(hits.doc_ids)
    with pytest.raises(KeyError):
        shard.search_all(encode_query("w1 w2 w30"), [TopKHits(5, threshold=1.0)])


@pytest.mark.parametrize("k1, b", [(1.2, 0.75), (0.0, 0.5), (3.0, 0.0), (2.0, 1.0)])
def test_tightest_threshold_skips_short_posting_lists_without_changing_hits(k1, b):
    texts = zipf_texts(1000)
    texts += texts[:40] * 2
    (baseline_shard, encode_query), (pruned_shard, _) = (
        open_shard(texts, ScoringParams(3, k1, b, 100)) for _ in range(2)
    )
    for text in texts[:40]:
        baseline_shard.search_all(
            encode_query(text), [all_hits := TopKHits(len(texts))]
        )
        pruned_shard.search_all(
            encode_query(text), [top_hits := TopKHits(3, all_hits.scores[2])]
        )
        assert top_hits.doc_ids.tolist() == all_hits.doc_ids[:3].tolist()
        assert top_hits.scores.tolist() == all_hits.scores[:3].tolist()
    assert pruned_shard.postings_read < 0.5 * baseline_shard.postings_read


def test_query_with_unreachable_threshold_makes_few_function_calls():
    texts = zipf_texts(1000)
    shard, encode_query = open_shard(texts, ScoringParams(3, 1.2, 0.75, 100))
    words = sorted(set(" ".join(texts).split()))
    rng = Random(2)
    query_terms = [
        encode_query(" ".join(["w1", "w2", *rng.sample(words, 60)])).values
        for _ in range(300)
    ]
    queries = Lists(
        np.concatenate(query_terms), offsets(np.array([*map(len, query_terms)]))
    )
    shard.search_all(queries, batch_hits := [TopKHits(3) for _ in query_terms])
    for terms, hits in zip(query_terms, batch_hits):
        shard.search(terms, single_query_hits := TopKHits(len(texts)))
        assert hits.doc_ids.tolist() == single_query_hits.doc_ids[:3].tolist()

    high_threshold_hits = [TopKHits(3, 1.2 * hits.scores[0]) for hits in batch_hits]
    profile = Profile()
    profile.runcall(shard.search_all, queries, high_threshold_hits)
    assert not any(len(hits.doc_ids) for hits in high_threshold_hits)
    assert Stats(profile).total_calls < 30 * len(query_terms)


def test_job_count_does_not_scale_with_query_blocks_and_driver_collects_nothing(
    spark, monkeypatch
):
    texts, sc = zipf_texts(60), spark.sparkContext
    index = build_index(documents(spark, texts))
    queries_df = table(spark, [*enumerate(texts)], QUERY_SCHEMA)
    job_counts, rankings = [], []
    for block_terms in (10**6, 100):
        with monkeypatch.context() as patch:
            for action in ("collect", "toArrow", "toPandas", "toLocalIterator"):
                patch.setattr(type(queries_df), action, None)
            sc.setLocalProperty(
                "spark.jobGroup.id", job_group := f"search {block_terms}"
            )
            results = search(index, queries_df, block_terms=block_terms)
            sc.setLocalProperty("spark.jobGroup.id", None)
        rankings.append(sorted(results.collect()))
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(job_group)))
    assert rankings[0] == rankings[1] and 0 < job_counts[1] <= job_counts[0] + 1


def test_empty_tables(spark):
    one_query = table(spark, [(1, "word")], QUERY_SCHEMA)
    assert search(build_index(documents(spark, [])), one_query).collect() == []
    assert search(build_index(documents(spark, [None])), one_query).collect() == []
    assert (
        search(build_index(documents(spark, ["word"])), one_query.limit(0)).collect()
        == []
    )


def test_job_on_sample_data(spark, samples):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(samples / "sf0.01", "documents")
    ]
    expected = brute_force.best_matches(
        rows, [row for row in rows if row[0] % 100 == 0], 10
    )
    assert_same_ranking(similar_documents(spark, str(samples / "sf0.01")), expected)
