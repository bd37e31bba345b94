"""Brute-force reference implementations of the exact operators."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import sha256
from itertools import combinations

import numpy as np

from tests.llm.corpora import ascii_lower


def shingles(text: str | None, size: int) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0d]+", ascii_lower(text))
    starts = range(max(len(words) - size + 1, 1)) if words else ()
    return {tuple(words[start : start + size]) for start in starts}


def near_duplicates(
    rows: list[tuple], shingle_size: int, threshold: float
) -> list[tuple]:
    """Return (id, shingle count, near-duplicate count, component id) for each (id, text) row."""
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    min_jaccard = Fraction(str(threshold))
    degrees = Counter()
    components = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= min_jaccard * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees.update((a, b))
            if components[a] is not components[b]:
                components[a] |= components[b]
                for member in components[a]:
                    components[member] = components[a]
    ids = [doc_id for doc_id, _ in rows]
    component_ids = [
        min({ids[n] for n in component} - {None}, default=None)
        for component in components
    ]
    return [
        (ids[n], len(shingle_sets[n]), degrees[n], component_ids[n])
        for n in range(len(rows))
    ]


def contamination(rows: list[tuple], items: list[tuple], window: int) -> list[tuple]:
    """Return (id, word count, matched word positions, matched item ids) for each (id, text) row."""

    def split_words(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, 1)) if words else ():
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (
                doc_id,
                len(words),
                tuple(sorted(matched_positions)),
                tuple(sorted(matched_ids - {None})),
            )
        )
    return results


def best_matches(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    """Return (query id, rank, document id, BM25 score) for the top ``k`` matches per query."""

    def count_terms(text: str | None) -> Counter:
        return Counter(re.findall(r"[^\W_]+", (text or "").lower()))

    docs = [(doc_id, count_terms(text)) for doc_id, text in rows if doc_id is not None]
    doc_freqs = Counter(term for _, terms in docs for term in terms)
    idf = {
        term: math.log1p((len(docs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    mean_length = sum(terms.total() for _, terms in docs) / len(docs)
    length_norms = [
        1.2 * (0.25 + 0.75 * terms.total() / mean_length) for _, terms in docs
    ]
    results = []
    for query_id, text in queries:
        query_terms, scored = count_terms(text), []
        for (doc_id, terms), length_norm in zip(docs, length_norms):
            if shared_terms := query_terms.keys() & terms.keys():
                score = sum(
                    idf[t] * 2.2 * terms[t] / (terms[t] + length_norm)
                    for t in shared_terms
                )
                scored.append((-round(score, 6), doc_id))
        ranked = enumerate(sorted(scored)[:k], start=1)
        results += [
            (query_id, rank, doc_id, -score) for rank, (score, doc_id) in ranked
        ]
    return results


def find_periodic_runs(
    words: list, min_length: int = 24, min_repeats: int = 3
) -> list[tuple]:
    """Return (start, length, smallest period) for each run by trying every period and position."""
    word_ids = {word: index for index, word in enumerate(words)}
    symbols = np.array([word_ids[word] for word in words])
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        is_boundary = np.diff(
            symbols[period:] == symbols[:-period], prepend=False, append=False
        )
        bounds = np.flatnonzero(is_boundary).reshape(-1, 2) + [0, period]
        is_long = bounds[:, 1] - bounds[:, 0] >= max(min_length, min_repeats * period)
        for start, end in bounds[is_long].tolist():
            periods.setdefault((start, end - start), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda r: r[::2]
    )


def summarize_runs(words: list[str]) -> tuple:
    """Return the run count, top run by exponent, its exponent, and run and collapsed-text hashes."""
    runs = find_periodic_runs(words)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    collapsed_text = " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
    run_lines = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        len(runs),
        *top_run_stats,
        *(sha256(text.encode()).hexdigest() for text in (run_lines, collapsed_text)),
    )
