"""Test sharded BM25 search with WAND pruning against brute-force scoring."""

import math
from collections import Counter

import numpy as np
import pytest

from serieslake.llm.search import build_index
from serieslake.llm.wand import Bm25, ShardSearcher, build_index_arrays
from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_text,
    extract_terms,
    with_edge_case_rows,
)

ROWS = with_edge_case_rows(
    [
        *(generate_text(n, 5 + n % 150, 2000) for n in range(1500)),
        *[generate_text(7, 40)] * 30,
        f"{generate_text(0, 50_000)} Needle",
    ]
)
QUERIES = [
    *((n, generate_text(n, 1 + 7 * n, 2000)) for n in range(20)),
    *(
        (20, generate_text(7, 40)),
        (20, generate_text(7, 40)),
        (21, "needle!"),
        (22, "absent"),
        (23, None),
        (None, "w1"),
    ),
]


def brute_force_top_k(k: int) -> list[tuple]:
    docs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in ROWS
        if doc_id is not None
    ]
    doc_freqs = Counter(term for _, term_freqs in docs for term in term_freqs)
    mean_length = sum(term_freqs.total() for _, term_freqs in docs) / len(docs)

    def bm25(query: Counter, term_freqs: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * term_freqs.total() / mean_length)
        return sum(
            count
            * math.log(
                1 + (len(docs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            * (term_freqs[term] * 2.2 / (term_freqs[term] + length_norm))
            for term, count in query.items()
            if term in term_freqs
        )

    hits = []
    for query_id, text in set(QUERIES) - {(None, "w1")}:
        query = Counter(extract_terms(text))
        ranked = enumerate(
            sorted((-bm25(query, term_freqs), doc_id) for doc_id, term_freqs in docs)[
                :k
            ],
            1,
        )
        hits += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in ranked
            if neg_score
        ]
    return sort_rows(hits)


@pytest.mark.parametrize(
    "k, shard_postings, block_terms", [(10, 10**6, 10**6), (3, 8000, 200)]
)
def test_top_k_matches_brute_force_regardless_of_sharding(
    spark, tmp_path, k, shard_postings, block_terms
):
    index = build_index(documents(spark, ROWS, 2), str(tmp_path), shard_postings)
    queries_df = documents(spark, QUERIES).withColumnRenamed("doc_id", "query_id")
    actual = sort_rows(index.search(queries_df, k, block_terms=block_terms).collect())
    expected = brute_force_top_k(k)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-6
    )


def test_pruning_skips_most_matching_documents():
    rng = np.random.default_rng(0)
    docs = np.repeat(np.arange(5000), 60)
    terms = (3000 ** rng.random(300_000)).astype(np.int64)
    postings, frequencies = np.unique(
        np.stack([docs, terms]), axis=1, return_counts=True
    )
    searcher = ShardSearcher(
        build_index_arrays(np.arange(5000), *postings, frequencies), Bm25(), 60.0
    )
    query = searcher.lists_of(np.array([1, 2, 9, 200, 700])), np.array(
        [0.01, 0.05, 0.6, 3.2, 4.5]
    )

    top_hits, _ = searcher.top_k(*query, k=10)
    assert searcher.n_scored < 500
    all_hits, _ = searcher.top_k(*query, k=5000)
    assert len(all_hits) > 4900 and top_hits.tolist() == all_hits[:10].tolist()


def test_search_handles_empty_tables(spark, tmp_path):
    empty_df = documents(spark, [])
    non_empty_df = documents(spark, [(1, "a"), (2, None)])
    for name, docs_df, queries_df in (
        ("no_docs", empty_df, non_empty_df),
        ("no_queries", non_empty_df, empty_df),
    ):
        index = build_index(docs_df, str(tmp_path / name))
        assert (
            index.search(queries_df.withColumnRenamed("doc_id", "query_id")).collect()
            == []
        )
