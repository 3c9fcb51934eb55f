"""Test toxicity features against hand-computed values and model accuracy on held-out rows.

All abusive words and sentences are synthetic test data.
"""

import random

import numpy as np
import pyarrow as pa
import pytest

from serieslake.llm.boosting import BoostedTrees, Isotonic, fit_calibrated
from serieslake.llm.texts import Texts
from serieslake.llm.toxicity import fit_toxicity
from serieslake.llm.toxicity_features import Lexicon, dense_features
from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_text,
    with_clashing_columns,
    with_edge_case_rows,
)
from tests.rows import create_df


def sample_text(seed: int) -> str:
    """Generate text; every fifth seed adds two words with a fake toxic stem and random suffixes."""
    rng = random.Random(seed)
    slurs = [f"zorbl{''.join(rng.choices('abcdefgh', k=4))}" for _ in range(2)]
    return " ".join(
        [generate_text(seed, rng.randrange(20, 200)), *slurs * (seed % 5 == 0)]
    )


def create_labels_df(spark, rows):
    return with_clashing_columns(create_df(spark, "doc_id bigint, toxic int", rows))


def test_dense_features_match_hand_computed_values():
    texts = Texts.of(pa.array(["YOU 1d10t!! idiot", "idiot a b c d e you", None]))
    direct_insult, distant_pronoun, empty = dense_features(
        texts, [Lexicon.of(["idiot"])]
    )
    assert direct_insult[:6] * 17 == pytest.approx([3, 2, 2, 1, 2, 1])
    assert direct_insult[6:] == pytest.approx([3, 1 / 3, 1 / 3, 2, 2 / 3, 1, 2, 1])
    assert distant_pronoun[9:] == pytest.approx([1, 1 / 7, 1, 0, 0])
    assert not empty.any()


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)
    trees = BoostedTrees.fit(features[:2000], labels[:2000].astype(int))
    assert np.mean((trees.margins(features[2000:]) > 0) == labels[2000:]) > 0.97


def test_calibration_pools_adjacent_violators_and_recovers_true_probabilities():
    isotonic = Isotonic.fit(np.arange(4.0), np.array([0, 1, 0, 1]))
    assert (list(isotonic.margins), list(isotonic.chances)) == (
        [0, 1.5, 3],
        [0, 0.5, 1],
    )
    assert np.all(np.diff(isotonic(np.linspace(-9, 9))) > 0)
    rng = np.random.default_rng(0)
    features = rng.random((8000, 1))
    labels = (rng.random(8000) < features[:, 0] ** 2).astype(int)
    trees, calibration = fit_calibrated(features, labels, np.arange(8000) % 4)
    assert (
        np.abs(calibration(trees.margins(features)) - features[:, 0] ** 2).mean() < 0.03
    )


def test_learned_stem_detects_unseen_words_even_at_end_of_long_text(spark):
    long_text = f"{generate_text(0, 100_000)} zorblzz zorblyy"
    rows = [
        *with_edge_case_rows([sample_text(n) for n in range(900)]),
        (1000, long_text),
        (1001, long_text[:-16]),
    ]
    labels = [
        *((n, int(n % 5 == 0)) for n in range(600)),
        (5, 0),
        (None, 1),
        (601, None),
        (900, 0),
    ]
    docs_df = documents(spark, rows)
    non_toxic_df = fit_toxicity(
        docs_df, create_labels_df(spark, labels), max_examples=500
    ).drop_toxic(docs_df)
    assert sort_rows(non_toxic_df.collect()) == sort_rows(
        row for row in docs_df.collect() if "zorbl" not in (row.text or "")
    )


def test_model_without_training_examples_flags_nothing(spark):
    model = fit_toxicity(documents(spark, []), create_labels_df(spark, []))
    assert model.drop_toxic(documents(spark, [])).collect() == []
    scores = (
        documents(spark, [(1, "you idiot"), (2, None)]).select(model.score()).collect()
    )
    assert all(0 <= score < 0.05 for (score,) in scores)
