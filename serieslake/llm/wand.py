"""Block-max WAND (Broder et al., 2003; Ding and Suel, 2011) on one shard of an inverted index.

Documents are sorted by length and split into blocks, and each posting list stores its maximum
score per block. A document satisfies a query's weak AND if the sum of those maxima over the
query's posting lists reaches the current k-th best score. Only these *pivots* are scored.

Instead of advancing cursors one document at a time, the check is vectorised over all documents.
Pivots are scored in growing batches, highest upper bound first, as the threshold rises. Long
posting lists, which hold nearly all postings, are never scanned: they contribute their block
maxima to the bounds, and their impacts are looked up only for pivots.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from serieslake.llm.arrays import parent_indices, concat_ranges, run_starts

BLOCK_DOCS = 8
# Scores are sums of integer multiples of this unit, so they do not depend on summation order.
SCORE_UNIT = 2.0**-32

# A posting list is long if it contains at least this fraction of the shard's documents.
_LONG_POSTINGS_FRACTION = 1 / 8
# Pivots per requested result in the first batch, and the growth factor for each later batch.
_INITIAL_BATCH_SIZE = 20
_BATCH_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation (``k1``) and length normalisation (``b``)."""

    k1: float = 1.2
    b: float = 0.75

    def impacts(
        self, frequencies: np.ndarray, relative_lengths: np.ndarray
    ) -> np.ndarray:
        """Return each posting's score contribution before term weighting."""
        length_norm = self.k1 * (1 - self.b + self.b * relative_lengths)
        return frequencies * (self.k1 + 1) / (frequencies + length_norm)


def build_index_arrays(
    doc_ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, frequencies: np.ndarray
) -> dict[str, np.ndarray]:
    """Build a shard's inverted index arrays from postings. ``docs`` indexes into ``doc_ids``."""
    lengths = np.bincount(docs, frequencies, len(doc_ids)).astype(np.int64)
    length_order = np.argsort(lengths, kind="stable")
    docs = np.argsort(length_order).astype(np.min_scalar_type(len(doc_ids)))[docs]
    order = np.lexsort((docs, terms))
    starts = run_starts(terms[order])
    return {
        "doc_ids": doc_ids[length_order],
        "lengths": lengths[length_order],
        "terms": terms[order[starts]],
        "list_bounds": np.append(starts, len(order)).astype(np.int32),
        "docs": docs[order],
        "frequencies": frequencies[order].astype(
            np.min_scalar_type(frequencies.max(initial=0))
        ),
    }


class ShardSearcher:
    """Exact top-k search over one shard, using index-wide statistics."""

    def __init__(
        self, arrays: Mapping[str, np.ndarray], bm25: Bm25, mean_length: float
    ):
        self._doc_ids = arrays["doc_ids"]
        self._terms = arrays["terms"]
        self._docs = arrays["docs"].astype(np.intp)
        self._starts = arrays["list_bounds"][:-1]
        self._sizes = np.diff(arrays["list_bounds"])
        relative_lengths = arrays["lengths"] / (mean_length or 1.0)
        self._impacts = bm25.impacts(
            arrays["frequencies"], relative_lengths[self._docs]
        )
        self.n_scored = 0

        list_ids = parent_indices(self._sizes)
        block_ids = self._docs // BLOCK_DOCS
        block_starts = run_starts(list_ids, block_ids)
        maxima = np.maximum.reduceat(self._impacts, block_starts)
        self._block_maxima = np.repeat(
            maxima, np.diff(block_starts, append=len(list_ids))
        )

        n_blocks = -(-len(self._doc_ids) // BLOCK_DOCS)
        is_long = self._sizes >= max(
            _LONG_POSTINGS_FRACTION * len(self._doc_ids), BLOCK_DOCS
        )
        self._long_number = np.where(is_long, np.cumsum(is_long) - 1, -1)
        self._long_impacts = np.zeros((n_blocks * BLOCK_DOCS, is_long.sum()))
        long_idx = np.flatnonzero(is_long[list_ids])
        self._long_impacts[
            self._docs[long_idx], self._long_number[list_ids[long_idx]]
        ] = self._impacts[long_idx]
        by_block = self._long_impacts.reshape(n_blocks, BLOCK_DOCS, is_long.sum())
        self._long_maxima = by_block.max(axis=1).T.copy()

    def lists_of(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's posting list index, or -1 if the term is not in the shard."""
        indices = np.searchsorted(self._terms, terms)
        is_present = indices < len(self._terms)
        is_present[is_present] = self._terms[indices[is_present]] == terms[is_present]
        return np.where(is_present, indices, -1)

    def top_k(
        self, list_ids: np.ndarray, weights: np.ndarray, k: int, min_score: float = 0.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` matching documents, breaking ties by lowest id.

        ``min_score`` is the initial threshold, such as the k-th best score from other shards.
        """
        list_ids, weights = list_ids[list_ids >= 0], weights[list_ids >= 0] / SCORE_UNIT
        is_long = self._long_number[list_ids] >= 0
        long_ids = self._long_number[list_ids[is_long]]
        long_weights = weights[is_long]
        sizes = self._sizes[list_ids[~is_long]]
        postings = concat_ranges(self._starts[list_ids[~is_long]], sizes)
        docs, weights = self._docs.take(postings), np.repeat(weights[~is_long], sizes)

        n_docs = len(self._doc_ids)
        bounds = np.repeat(long_weights @ self._long_maxima[long_ids], BLOCK_DOCS)[
            :n_docs
        ]
        bounds += np.bincount(docs, weights * self._block_maxima.take(postings), n_docs)
        # Rounding may add half a unit per term to a score.
        tolerance = len(list_ids) + 1e-12 * bounds.max(initial=0)

        def score_pivots(pivots: np.ndarray) -> np.ndarray:
            self.n_scored += len(pivots)
            is_pivot = np.zeros(n_docs, bool)
            is_pivot[pivots] = True
            hits = np.flatnonzero(is_pivot.take(docs))
            short_scores = np.rint(weights[hits] * self._impacts[postings[hits]])
            long_scores = (
                self._long_impacts.take(pivots, axis=0).take(long_ids, axis=1)
                * long_weights
            )
            return np.bincount(docs[hits], short_scores, n_docs)[pivots] + np.rint(
                long_scores
            ).sum(axis=1)

        top_docs = np.zeros(0, np.intp)
        scores = np.zeros(0)
        threshold = max(min_score / SCORE_UNIT, 1)
        pending = np.flatnonzero(bounds > max(threshold - tolerance, 0))
        batch_size = _INITIAL_BATCH_SIZE * k
        while len(pending):
            if len(pending) > batch_size:
                pending = pending[np.argpartition(-bounds[pending], batch_size)]
            pivots, pending = pending[:batch_size], pending[batch_size:]
            top_docs = np.append(top_docs, pivots)
            scores = np.append(scores, score_pivots(pivots))
            if len(top_docs) >= k:
                threshold = max(threshold, np.partition(scores, -k)[-k])
            top_docs = top_docs[scores >= threshold]
            scores = scores[scores >= threshold]
            pending = pending[bounds[pending] > threshold - tolerance]
            batch_size = _BATCH_GROWTH_FACTOR * batch_size
        order = np.lexsort((self._doc_ids[top_docs], -scores))[:k]
        return self._doc_ids[top_docs[order]], scores[order] * SCORE_UNIT
