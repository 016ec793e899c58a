"""Compare block-max WAND search with brute-force scoring of every query-document pair."""

import math
import random
import re
from collections import Counter
from threading import Barrier

import numpy as np
import pytest

from martwright.llm import block_max, search
from martwright.llm.arrays import lengths_to_offsets
from martwright.llm.block_max import ShardIndex
from tests.llm.corpora import (
    WORD,
    create_documents_df,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted

QUERIES_SCHEMA = "query_id long, text string"


def count_terms(text) -> Counter:
    return Counter(re.findall(WORD, (text or "").lower()))


def brute_force_search(documents, queries, k) -> list[tuple]:
    term_freqs = [count_terms(text) for _, text in documents]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    lengths = [tf.total() for tf in term_freqs]
    rows = []
    for query_id, text in queries:
        scored_docs, terms = [], count_terms(text)
        for (doc_id, _), tf, length in zip(documents, term_freqs, lengths, strict=True):
            length_norm = 1.2 * (0.25 + 0.75 * length * len(term_freqs) / sum(lengths))
            score = math.fsum(
                math.log((len(term_freqs) + 1) / (doc_freqs[term] + 0.5))
                * 2.2
                / (1 + length_norm / tf[term])
                for term in terms
                if term in tf
            )
            if score:
                scored_docs.append((-score, doc_id is not None, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(scored_docs)[:k], start=1):
            rows.append((query_id, rank, doc_id, pytest.approx(-score, rel=1e-5)))
    return sorted(rows, key=lambda row: (row[0] is not None, *row[:2]))


def run_search(spark, path, documents, queries, k, **options) -> list[tuple]:
    search.write_index(create_documents_df(spark, documents), str(path), **options)
    queries_df = with_conflicting_columns(create_df(spark, QUERIES_SCHEMA, queries))
    return collect_sorted(search.search_index(spark, str(path), queries_df, k))


@pytest.mark.parametrize("shard_bytes", [30_000, search.SHARD_BYTES])
def test_merged_shard_results_match_exact_top_k(
    spark, tmp_path, monkeypatch, shard_bytes
):
    monkeypatch.setattr(search, "QUERY_BLOCK_TERMS", 6000)
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(1, 80), 900) for _ in range(900)] + [
        "w5 w77 tie"
    ] * 60
    documents = [*edge_case_documents(), *enumerate(texts, start=100)]
    queries = [
        *edge_case_documents()[30:],
        (500, "TIE!"),
        (501, "w1"),
        (502, "absent"),
        (500, "tie"),
    ]
    results = run_search(
        spark, tmp_path / "index", documents, queries, 5, shard_bytes=shard_bytes
    )
    assert results == brute_force_search(documents, queries, 5)


def test_pruning_skips_most_documents_without_losing_recall():
    rng, num_docs = np.random.default_rng(1), 4000
    term_probs = 0.9 / np.arange(1, 301) ** 0.8
    impacts = rng.integers(1, 50, (300, num_docs)) * np.ceil(-np.log(term_probs))[
        :, None
    ].astype(int)
    impacts *= rng.random(impacts.shape) < term_probs[:, None]
    terms, doc_indices = np.nonzero(impacts)
    index = ShardIndex(
        num_docs, np.bincount(terms), doc_indices, impacts[terms, doc_indices]
    )
    for length in range(1, 101):
        query = np.unique((300 ** rng.random(length)).astype(int) - 1)
        scores = impacts[query].sum(axis=0)
        hits, hit_scores = index.search(query, 10, 1)
        assert sorted(hits) == list(
            np.flatnonzero(scores >= max(np.sort(scores)[-10], 1))
        )
        assert (hit_scores == scores[hits]).all()
    assert index.evaluated < 0.1 * 100 * num_docs


def generate_skewed_impacts(rng, num_docs: int, vocab_size: int) -> np.ndarray:
    """Generate a term-document matrix of BM25 impacts for texts of a few to thousands of words."""
    term_weights = 1 / np.arange(1, vocab_size + 1)
    lengths = np.sort(rng.lognormal(4.5, 1, num_docs))
    term_freqs = rng.poisson(np.outer(term_weights / term_weights.sum(), lengths))
    idf = np.log((num_docs + 1) / (np.count_nonzero(term_freqs, axis=1) + 0.5))
    saturation = 2.2 * term_freqs / (term_freqs + 0.3 + 0.9 * lengths / lengths.mean())
    return np.ceil(idf[:, None] * saturation * block_max.SCORE_UNITS).astype(np.int64)


def build_shard_index(impacts: np.ndarray) -> ShardIndex:
    terms, doc_indices = np.nonzero(impacts)
    posting_lengths = np.bincount(terms, minlength=len(impacts))
    return ShardIndex(
        impacts.shape[1], posting_lengths, doc_indices, impacts[terms, doc_indices]
    )


def test_full_document_queries_prune_most_candidates():
    impacts = generate_skewed_impacts(np.random.default_rng(2), 2000, 1500)
    index = build_shard_index(impacts)
    queries = impacts.T[::20]
    for query in queries:
        index.search(np.flatnonzero(query), 10, 1)
    assert index.evaluated < 0.1 * len(queries) * 2000


@pytest.mark.parametrize("shape", ["uneven", "all lists full", "no long list"])
def test_batched_queries_return_exact_top_k(monkeypatch, shape):
    for name, value in {
        "_BATCH_CELLS": 8000,
        "_LISTED_PAGES": 60,
        "_FETCHED_PAGES": 7,
    }.items():
        monkeypatch.setattr(block_max, name, value)
    rng = np.random.default_rng(3)
    impacts = {
        "uneven": generate_skewed_impacts(rng, 301, 2500),
        "all lists full": np.iinfo(np.int32).max - rng.integers(0, 2, (2500, 41)),
        "no long list": np.tile(np.eye(50, dtype=np.int64), (50, 1)),
    }[shape]
    queries = [
        rng.permutation(2500)[:length] for length in [0, 1, 2, 9, 80, 700, 2500, 0] * 4
    ]
    scores = [impacts[query].sum(axis=0) for query in queries]
    thresholds = np.array(
        [max(rng.choice([0, row.max(), row.max() + 1]), 1) for row in scores]
    )
    padded_queries = [
        np.append(query, np.full(len(query) % 3, -1)) for query in queries
    ]
    offsets = lengths_to_offsets([len(query) for query in padded_queries])
    results = build_shard_index(impacts).search_each(
        np.concatenate(padded_queries), offsets, 5, thresholds
    )
    for (hits, hit_scores), row, threshold in zip(
        results, scores, thresholds, strict=True
    ):
        assert sorted(hits) == list(
            np.flatnonzero(row >= max(np.sort(row)[-5], threshold))
        )
        assert (hit_scores == row[hits]).all()


def test_two_query_blocks_are_searched_concurrently(spark, tmp_path, monkeypatch):
    barrier = Barrier(2, timeout=120)
    search_block = search._search_block

    def search_after_barrier(*args):
        barrier.wait()
        return search_block(*args)

    monkeypatch.setattr(search, "_search_block", search_after_barrier)
    monkeypatch.setattr(search, "QUERY_BLOCK_TERMS", 200)
    documents = [(doc_id, f"w{doc_id} shared") for doc_id in range(20)]
    results = run_search(spark, tmp_path / "index", documents, documents, 3)
    assert results == brute_force_search(documents, documents, 3)


@pytest.mark.parametrize(
    ("documents", "queries"),
    [([], [(1, "a")]), ([(1, None)], [(1, "a")]), ([(1, "a")], [])],
)
def test_empty_index_or_queries_return_no_results(spark, tmp_path, documents, queries):
    assert run_search(spark, tmp_path / "index", documents, queries, 3) == []
