"""Score text toxicity with boosted trees trained on dense features of labelled documents.

Spark draws a bounded sample of the labelled documents, learns which words and stems indicate
toxicity, and extracts features. The trees are fitted and calibrated on that small table, then
serialized to the scoring tasks. Scoring requires no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serieslake.llm.arrays import to_list_array, parent_indices, concat_ranges
from serieslake.llm.boosting import BoostedTrees, Isotonic, fit_calibrated
from serieslake.llm.chunks import (
    Columns,
    apply_chunked_udf,
    select_id_and_text_bytes,
    map_chunks,
    text_bytes,
)
from serieslake.llm.storage import stored
from serieslake.llm.texts import Texts, window_hashes
from serieslake.llm.toxicity_features import (
    INSULTS,
    STEM_BYTES,
    THREATS,
    WHOLE_WORD,
    Lexicon,
    Vocabulary,
    dense_features,
)
from serieslake.operators.frames import repartition_by_keys

_NUM_FOLDS = 4
# Minimum purity per learned lexicon: an entry's toxic rate, scaled from 0 (base rate) to 1.
_LEXICON_PURITIES = (0.5, 0.9)
# Minimum log-likelihood ratio for an entry; about one word in 20,000 reaches it by chance.
_MIN_EVIDENCE = 8.0


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier made up of lexicons, boosted trees and isotonic calibration."""

    lexicons: Sequence[Lexicon]
    trees: BoostedTrees
    calibration: Isotonic

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that each full text is toxic.

        Each text is scored independently, and null is treated as empty.
        """

        def score_chunk(chunk: pa.RecordBatch) -> Columns:
            features = dense_features(Texts.of(chunk["text"]), self.lexicons)
            return {"score": self.calibration(self.trees.margins(features))}

        return apply_chunked_udf(score_chunk, "score double", text=text_bytes(text))[
            "score"
        ]

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Keep rows that score below ``threshold``, preserving all columns."""
        return docs.where(self.score() < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    word_lists: Sequence[Sequence[str]] = (INSULTS, THREATS),
    max_examples: int = 20_000,
    max_entries: int = 50_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` documents with a ``toxic`` label of 0 or 1.

    ``word_lists`` defines fixed lexicons; learned lexicons share at most ``max_entries`` entries.
    Training features use out-of-fold lexicons to avoid target leakage, so they resemble the
    features of unseen texts.

    Rows with a null label or id are dropped, and an id with several labels is toxic if any of them
    is. Exact duplicates and most near-duplicates count once. Null text is treated as empty, and
    other columns are ignored. With no toxic examples, every score is close to 0.
    """
    examples = stored(_sample_training_examples(docs, labels, max_examples, seed))
    fixed_lexicons = [Lexicon.of(words) for words in word_lists]
    *oof_lexicons, final_lexicons = (
        [*fixed_lexicons, *learned]
        for learned in _learn_lexicons(examples, max_entries)
    )

    def extract_features(chunk: pa.RecordBatch) -> Columns:
        chunk = chunk.sort_by("fold")
        fold_features = [
            dense_features(
                Texts.of(chunk["text"].filter(chunk["fold"].to_numpy() == fold)),
                lexicons,
            )
            for fold, lexicons in enumerate(oof_lexicons)
        ]
        matrix = np.vstack(fold_features)
        features = to_list_array(
            matrix.shape[1] * np.arange(len(matrix) + 1), matrix.ravel()
        )
        return {name: chunk[name] for name in ("family", "fold", "toxic")} | {
            "features": features
        }

    schema = "family bigint, fold int, toxic int, features array<double>"
    table = map_chunks(examples, extract_features, schema, chunk_bytes=2**21).toArrow()
    table = table.sort_by([("family", "ascending"), ("toxic", "ascending")])
    # Add an empty text as a non-toxic example so that the training set is never empty.
    empty_row = dense_features(Texts.of(pa.array([""])), final_lexicons)
    matrix = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, empty_row.shape[1])
    )
    toxic, folds = (np.append(table[name].to_numpy(), 0) for name in ("toxic", "fold"))
    return ToxicityModel(
        final_lexicons, *fit_calibrated(np.vstack([matrix, empty_row]), toxic, folds)
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Draw a seeded sample, deduplicate by label and ``family``, and assign each family a ``fold``.

    ``family`` is the MinHash of a text's word trigrams, which near-duplicates usually share.
    Without it, the rare words of one heavily duplicated document would be learned as a lexicon.
    """
    sampled_labels = (
        labels.select(
            "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
        .limit(max_examples)
    )
    sample = select_id_and_text_bytes(docs).join(F.broadcast(sampled_labels), "doc_id")
    sample = sample.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))

    def compute_minhash(chunk: pa.RecordBatch) -> Columns:
        words = Texts.of(chunk["text"]).words()
        hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], 3), 0)
        n_trigrams = np.maximum(words.counts - 2, 1)
        starts = concat_ranges(
            words.bounds[:-1] + 3 * np.arange(chunk.num_rows), n_trigrams
        )
        minhash = np.full(chunk.num_rows, 2**63 - 1)
        np.minimum.at(
            minhash,
            parent_indices(n_trigrams),
            window_hashes(hashes, 3).view(np.int64)[starts],
        )
        return {"family": minhash, "toxic": chunk["toxic"], "text": chunk["text"]}

    hashed = map_chunks(
        sample, compute_minhash, "family bigint, toxic int, text binary"
    )
    deduplicated = hashed.groupBy("family", "toxic").agg(F.max("text").alias("text"))
    fold = F.pmod("family", F.lit(_NUM_FOLDS)).cast("int")
    return repartition_by_keys(deduplicated, "family").withColumn("fold", fold)


def _learn_lexicons(examples: DataFrame, max_entries: int) -> list[list[Lexicon]]:
    """Return the out-of-fold lexicons for each fold, followed by those learned from all folds."""
    n_toxic, n_examples = examples.agg(F.sum("toxic"), F.count("*")).first()
    base_rate = ((n_toxic or 0) + 1) / (n_examples + 2)
    count_cols = [
        f"{label}{fold}" for fold in range(_NUM_FOLDS) for label in ("clean", "toxic")
    ]
    schema = ", ".join(
        ["stem_bytes int", "key bigint", *(f"{name} int" for name in count_cols)]
    )

    def count_terms(chunk: pa.RecordBatch) -> Columns:
        group_ids = 2 * chunk["fold"].to_numpy() + chunk["toxic"].to_numpy()
        stem_bytes, keys, counts = _document_frequencies(
            Vocabulary(Texts.of(chunk["text"])), group_ids
        )
        return {"stem_bytes": stem_bytes, "key": keys} | dict(
            zip(count_cols, counts.T, strict=True)
        )

    clean_count, toxic_count = (
        sum(map(F.col, count_cols[offset::2])) for offset in (0, 1)
    )
    candidates = (
        map_chunks(examples, count_terms, schema, chunk_bytes=2**21)
        .groupBy("stem_bytes", "key")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .where(
            (toxic_count > clean_count)
            & (toxic_count * -np.log(base_rate).item() >= _MIN_EVIDENCE)
        )
        .orderBy(clean_count - toxic_count, "stem_bytes", "key")
        .limit(max_entries)
        .toArrow()
    )
    stem_bytes = candidates["stem_bytes"].to_numpy()
    keys = candidates["key"].to_numpy()
    columns = [candidates[name].to_numpy() for name in count_cols]
    counts = np.reshape(columns, (_NUM_FOLDS, 2, len(keys)))

    def build_lexicons(n_clean: np.ndarray, n_toxic: np.ndarray) -> list[Lexicon]:
        toxic_rate = (n_toxic + 0.01) / (n_clean + n_toxic + 0.02)
        llr = n_toxic * np.log(toxic_rate / base_rate)
        llr += n_clean * np.log((1 - toxic_rate) / (1 - base_rate))
        purity = (toxic_rate - base_rate) / (1 - base_rate)
        masks = (
            (llr >= _MIN_EVIDENCE) & (purity >= threshold)
            for threshold in _LEXICON_PURITIES
        )
        return [Lexicon(stem_bytes[mask], keys[mask]) for mask in masks]

    totals = counts.sum(axis=0)
    return [build_lexicons(*(totals - held_out)) for held_out in (*counts, 0)]


def _document_frequencies(
    vocabulary: Vocabulary, group_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the stem length, key and per-group document frequency of every word and stem."""
    text_idx, word_ids = np.divmod(
        pd.unique(vocabulary.owner << 32 | vocabulary.names), 2**32
    )
    results = []
    for stem_bytes in (WHOLE_WORD, *STEM_BYTES):
        eligible_ids, keys = vocabulary.keys(stem_bytes)
        word_to_stem = np.full(len(vocabulary), -1)
        word_to_stem[eligible_ids], keys = pd.factorize(keys)
        has_stem = word_to_stem[word_ids] >= 0
        stem_text_idx, stem_ids = np.divmod(
            pd.unique(text_idx[has_stem] << 32 | word_to_stem[word_ids[has_stem]]),
            2**32,
        )
        counts = np.bincount(
            2 * _NUM_FOLDS * stem_ids + group_ids[stem_text_idx],
            minlength=2 * _NUM_FOLDS * len(keys),
        )
        results.append(
            (np.full(len(keys), stem_bytes), keys, counts.reshape(-1, 2 * _NUM_FOLDS))
        )
    return tuple(np.concatenate(column) for column in zip(*results))
