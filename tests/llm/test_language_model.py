"""Test n-gram scores against a pure-Python implementation of the smoothing formula."""

import math
from collections import Counter

import pytest

from serieslake.llm.language_model import LanguageModel, train_language_model
from serieslake.llm.ngram_trie import Smoothing
from tests.llm.corpora import (
    documents,
    sort_rows,
    lower,
    generate_text,
    with_edge_case_rows,
    split_words,
)

START, END = object(), object()
TRAINING_ROWS = with_edge_case_rows(
    [*(generate_text(n, 5 * n, 300) for n in range(1, 80)), "go on " * 20_000]
)
SCORING_ROWS = [
    *TRAINING_ROWS,
    *((n, generate_text(n, 200, 900)) for n in range(500, 520)),
    (600, "W1 never seen"),
]


def tokenize(text: str | None) -> tuple:
    return START, *split_words(lower(text)), END


def quantize_probability(probability: float) -> float:
    """Round to the nearest 1/16 in log2 space, matching the model's storage precision."""
    return 2 ** (round(16 * math.log2(probability)) / 16) if probability > 0 else 0.0


def expected_scores(order: int, smoothing: Smoothing) -> list[tuple]:
    counts = Counter(
        tokens[i : i + length]
        for tokens in (tokenize(text) for _, text in TRAINING_ROWS)
        for length in range(1, order + 1)
        for i in range(len(tokens) - length + 1)
    )
    successor_counts = Counter(ngram[:-1] for ngram in counts)
    unigram_counts = [
        count
        for ngram, count in counts.items()
        if len(ngram) == 1 and ngram != (START,)
    ]
    total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)

    def compute_probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 0.1) / total
        denominator = counts[ngram[:-1]] + smoothing.prior
        backoff_weight = (
            smoothing.discount * successor_counts[ngram[:-1]] + smoothing.prior
        ) / denominator
        discounted_prob = (counts[ngram] - smoothing.discount) / denominator
        return quantize_probability(discounted_prob) + quantize_probability(
            backoff_weight
        ) * compute_probability(ngram[1:])

    def score_tokens(tokens: tuple) -> tuple:
        ngrams = [tokens[max(i + 1 - order, 0) : i + 1] for i in range(1, len(tokens))]
        return (
            len(ngrams),
            sum(counts[ngram[-1:]] > 0 for ngram in ngrams),
            sum(math.log10(compute_probability(ngram[-1:])) for ngram in ngrams),
            sum(math.log10(min(compute_probability(ngram), 1)) for ngram in ngrams),
        )

    return sort_rows(
        (doc_id, *score_tokens(tokenize(text))) for doc_id, text in SCORING_ROWS
    )


@pytest.mark.parametrize(
    "order, smoothing, layout",
    [
        (3, Smoothing(), {}),
        (3, Smoothing(), {"shard_tokens": 1500, "common_words": 40}),
        (4, Smoothing(0.75, 0.5), {"shard_tokens": 9000, "common_words": 0}),
    ],
)
def test_scores_match_formula_regardless_of_sharding(
    spark, tmp_path, order, smoothing, layout
):
    train_language_model(
        documents(spark, TRAINING_ROWS), str(tmp_path), order, smoothing, **layout
    )
    scored = sort_rows(
        LanguageModel(spark, str(tmp_path))
        .score(documents(spark, SCORING_ROWS))
        .collect()
    )
    for actual, expected in zip(scored, expected_scores(order, smoothing), strict=True):
        assert actual[:3] == expected[:3] and actual[3:] == pytest.approx(
            expected[3:], rel=1e-9
        )


def test_empty_tables(spark, tmp_path):
    model = train_language_model(documents(spark, []), str(tmp_path))
    assert model.score(documents(spark, [])).collect() == []
    assert sort_rows(model.score(documents(spark, [(1, "a b")])).collect()) == [
        (1, 3, 0, 0.0, 0.0)
    ]
