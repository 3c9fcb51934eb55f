"""Test DartMinHash against exact similarities, and near-duplicate clusters against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from serieslake.llm import near_dedup
from serieslake.llm.darts import dart_minhash
from serieslake.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from tests.llm.corpora import (
    documents,
    sort_rows,
    lower,
    generate_text,
    with_edge_case_rows,
    split_words,
)


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


CHAIN_WORDS = generate_text(3, 400).split()
ROWS = with_edge_case_rows(
    [
        generate_text(1, 200),
        generate_text(1, 200).upper().replace(" ", "\n"),
        apply_random_edits(generate_text(2, 200), 9, 0),
        *(
            apply_random_edits(generate_text(2, 200), 1 + n % 6, n + 1)
            for n in range(60)
        ),
        *(" ".join(CHAIN_WORDS[i : i + 200]) for i in range(0, 200, 20)),
        *(f"{generate_text(4, 100)} {generate_text(300 + n, 25)}" for n in range(40)),
        *(" ".join(generate_text(5, 104).split()[:n]) for n in (104, 84, 67)),
        *("one two three " * n for n in (100, 90, 30)),
        *(f"{generate_text(6, 20_000)} {generate_text(n, 6000)}" for n in (7, 8)),
        apply_random_edits(
            f"{generate_text(6, 20_000)} {generate_text(8, 6000)}", 50, 0
        ),
    ]
)


def brute_force_classes(rows: list[tuple]) -> list[tuple]:
    def count_shingles(text):
        words = split_words(lower(text))
        return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))

    doc_shingles = [
        (doc_id, count_shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    clusters = {doc_id: doc_id for doc_id, _ in doc_shingles}
    for (left_id, left), (right_id, right) in combinations(doc_shingles, 2):
        intersection = sum(
            min(left[key], right[key]) for key in left.keys() & right.keys()
        )
        if (
            intersection
            and intersection / (left.total() + right.total() - intersection) >= 0.8
        ):
            min_label, max_label = sorted([clusters[left_id], clusters[right_id]])
            clusters = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in clusters.items()
            }
    return sort_rows((doc_id, clusters.get(doc_id)) for doc_id, _ in rows)


@pytest.mark.parametrize(
    "n_elements, scale", [(2, 1.0), (30, 0.001), (300, 1000.0), (20_000, 3.0)]
)
def test_signature_match_rate_approximates_weighted_jaccard(n_elements, scale):
    rng = np.random.default_rng(n_elements)
    elements = rng.integers(0, 2**64, n_elements, np.uint64)
    weights = scale * rng.random((2, n_elements)) * [[1], [1.7]]
    set_ids = np.repeat([0, 2], n_elements)
    signatures = dart_minhash(set_ids, np.tile(elements, 2), weights.ravel(), 3, 2048)
    exact_jaccard = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.mean(signatures[0] == signatures[2]) == pytest.approx(
        exact_jaccard, abs=0.04
    )
    assert signatures[0].all() and not signatures[1].any()


@pytest.mark.parametrize(
    "likeness", [NearDedupConfig(), NearDedupConfig(crowd_pairs=10, block_size=7)]
)
def test_clusters_match_brute_force(spark, likeness):
    clusters = find_near_duplicate_clusters(documents(spark, ROWS), likeness)
    assert sort_rows(clusters.collect()) == brute_force_classes(ROWS)


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    def compare_with_row_limit(tiles, likeness, compare=near_dedup._close_pairs):
        if tiles.num_rows > 1000:
            raise MemoryError(f"{tiles.num_rows} rows in tiles")
        return compare(tiles, likeness)

    # With 200 shared shingles, two pages match if they have at most 50 page-specific words combined.
    suffix_lengths = [59 - n % 40 for n in range(4000)]
    template = " ".join(f"t{i}" for i in range(204))
    rows = [
        (n, template + "".join(f" p{n}x{i}" for i in range(length)))
        for n, length in enumerate(suffix_lengths)
    ]
    monkeypatch.setattr(near_dedup, "_close_pairs", compare_with_row_limit)
    clusters = find_near_duplicate_clusters(documents(spark, rows))
    assert sort_rows(clusters.collect()) == [
        (n, 29 if length <= 30 else n) for n, length in enumerate(suffix_lengths)
    ]


def test_keeps_lowest_id_per_cluster_and_preserves_columns(spark):
    rows = [
        (5, generate_text(1, 200)),
        (3, apply_random_edits(generate_text(1, 200), 1, 0)),
        (4, "x"),
        (None, "x"),
        (9, None),
    ]
    docs = documents(spark, [*rows, rows[0], rows[1]])
    assert sort_rows(drop_near_duplicates(docs).collect()) == sort_rows(
        row for row in set(docs.collect()) if row.doc_id != 5
    )


def test_merges_clusters_that_share_a_doc_id(spark):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    rows = [
        (1, apply_random_edits(text_a, 1, 0)),
        (2, apply_random_edits(text_b, 1, 1)),
        (3, text_a),
        (4, text_b),
        (5, "alone"),
    ]
    rows += [(8, text_b), (9, text_a), (9, text_b)]
    clusters = sort_rows(find_near_duplicate_clusters(documents(spark, rows)).collect())
    assert clusters == [(1, 1), (2, 1), (3, 1), (4, 1), (5, 5), (8, 1), (9, 1), (9, 1)]


def test_empty_table_returns_no_clusters(spark):
    assert find_near_duplicate_clusters(documents(spark, [])).collect() == []
