"""One shard of an n-gram model, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

The first level is the shard's sorted vocabulary. Each subsequent level stores the last word of each
n-gram, grouped by context. A word is encoded as its vocabulary index, offset by the last value of
the preceding contexts, so the whole level forms one increasing sequence. The pointers from contexts
to their successors form another. Both are Elias-Fano encoded, and descending one level takes a
single successor search relative to the context's base offset.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

from serieslake.llm.arrays import (
    lengths_to_offsets,
    factorize_pairs,
    representative_indices,
)
from serieslake.llm.bits import EliasFano, BitPackedArray
from serieslake.llm.storage import prefix_array_names, part

# Padding id for n-grams that extend past the end of a document.
NO_WORD_ID = 0

# Probabilities are quantised to 10-bit codes on a log scale, with 16 steps per power of two.
_CODE_BITS = 10
_STEPS_PER_OCTAVE = 16
ZERO_CODE = 2**_CODE_BITS - 1
CODE_VALUES = np.append(2.0 ** (-np.arange(ZERO_CODE) / _STEPS_PER_OCTAVE), 0.0)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Quantise positive probabilities to ``CODE_VALUES`` indices, within 2.2% relative error."""
    neg_log_probs = -np.log2(np.clip(probabilities, CODE_VALUES[-2], 1.0))
    return np.rint(neg_log_probs * _STEPS_PER_OCTAVE).astype(np.uint16)


@dataclass(frozen=True)
class Smoothing:
    """Interpolated absolute discounting, with a prior on the lower-order context.

    ``P(w | h) = (c(h w) - discount + (discount * successors(h) + prior) * P(w | shorter h))
    / (c(h) + prior)``. With a discount of one, a singleton n-gram has zero discounted probability,
    so it counts as a successor but is not stored in the trie.
    """

    discount: float = 1.0
    prior: float = 1.0

    def __post_init__(self):
        if not (0 < self.discount <= 1 and self.prior > 0):
            raise ValueError("the discount must be in (0, 1] and the prior positive")

    def own_share(self, counts: np.ndarray, context_counts: np.ndarray) -> np.ndarray:
        """Return the quantised discounted probability of each n-gram."""
        return quantise((counts - self.discount) / (context_counts + self.prior))

    def backoff(self, n_successors: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the quantised backoff weight of each context."""
        return quantise(
            (self.discount * n_successors + self.prior) / (counts + self.prior)
        )


class NgramLevel(NamedTuple):
    """The distinct n-grams of one order; ``contexts`` holds indices into the previous level."""

    contexts: np.ndarray
    words: np.ndarray
    counts: np.ndarray


def count_levels(ngrams: np.ndarray, counts: np.ndarray) -> list[NgramLevel]:
    """Count all n-gram prefixes. Each column of ``ngrams`` is an n-gram; duplicates are allowed."""
    levels = []
    prefix_ids = np.zeros(len(counts), np.int64)
    for depth in range(len(ngrams)):
        active = np.flatnonzero(ngrams[depth] != NO_WORD_ID)
        ngrams = ngrams[:, active]
        counts = counts[active]
        contexts = prefix_ids[active]
        prefix_ids = factorize_pairs(contexts, pd.factorize(ngrams[depth])[0])
        unique_idx = representative_indices(prefix_ids)
        totals = np.bincount(prefix_ids, counts).astype(np.int64)
        levels.append(
            NgramLevel(contexts[unique_idx], ngrams[depth][unique_idx], totals)
        )
    return levels


def count_successors(level: NgramLevel, next_level: NgramLevel) -> np.ndarray:
    """Count the distinct words that follow each n-gram in a level."""
    return np.bincount(next_level.contexts, minlength=len(level.words))


class NgramTrie:
    """Serves n-gram lookups directly from the arrays in a shard file."""

    def __init__(self, arrays: Mapping[str, np.ndarray]):
        self._arrays = arrays
        self._vocabulary = arrays["vocabulary"]

    @staticmethod
    def encode(levels: list[NgramLevel], smoothing: Smoothing) -> dict[str, np.ndarray]:
        """Encode levels as trie arrays. The first level must hold corpus-wide unigram counts."""
        retained_rows = [
            np.flatnonzero(level.counts > smoothing.discount) for level in levels[1:]
        ]
        successor_words = (
            level.words[rows]
            for level, rows in zip(levels[1:], retained_rows, strict=True)
        )
        vocabulary = np.sort(
            pd.unique(np.concatenate([[NO_WORD_ID], levels[0].words, *successor_words]))
        )
        node_idx, n_nodes = np.searchsorted(vocabulary, levels[0].words), len(
            vocabulary
        )

        def scatter_to_nodes(values: np.ndarray) -> np.ndarray:
            node_values = np.zeros(n_nodes, values.dtype)
            node_values[node_idx[node_idx >= 0]] = values[node_idx >= 0]
            return node_values

        arrays = {
            "vocabulary": vocabulary,
            **prefix_array_names(
                "counts", BitPackedArray.encode(scatter_to_nodes(levels[0].counts))
            ),
        }
        for depth, (level, next_level, rows) in enumerate(
            zip(levels, levels[1:], retained_rows)
        ):
            parents = node_idx[next_level.contexts[rows]]
            words = np.searchsorted(vocabulary, next_level.words[rows])
            order = np.lexsort((words, parents))
            rows, parents, words = rows[order], parents[order], words[order]
            widths = np.zeros(n_nodes, np.int64)
            np.maximum.at(widths, parents, words + 1)
            backoff_codes = scatter_to_nodes(
                smoothing.backoff(count_successors(level, next_level), level.counts)
            )
            prob_codes = smoothing.own_share(
                next_level.counts[rows], level.counts[next_level.contexts[rows]]
            )
            components = {
                "backoffs": BitPackedArray.encode(backoff_codes, _CODE_BITS),
                "pointers": EliasFano.encode(
                    np.searchsorted(parents, np.arange(n_nodes + 1))
                ),
                "words": EliasFano.encode(lengths_to_offsets(widths)[parents] + words),
                "shares": BitPackedArray.encode(prob_codes, _CODE_BITS),
            }
            for name, encoded in components.items():
                arrays |= prefix_array_names(f"{name}{depth}", encoded)
            node_idx, n_nodes = np.full(len(next_level.words), -1), len(rows)
            node_idx[rows] = np.arange(len(rows))
        return arrays

    def look_up(self, ngrams: np.ndarray) -> np.ndarray:
        """Traverse the trie along the longest matching prefix of each column of ``ngrams``.

        The first result row holds the first word's count. Each subsequent word adds two rows: the
        backoff code of its context and the code of its discounted probability in that context.
        """
        results = np.zeros((2 * len(ngrams) - 1, ngrams.shape[1]), np.uint32)
        results[2::2] = ZERO_CODE
        active, nodes = self._places(ngrams[0])
        results[0, active] = BitPackedArray(part("counts", self._arrays))[nodes]
        for depth, next_words in enumerate(ngrams[1:]):
            results[2 * depth + 1, active] = BitPackedArray(
                part(f"backoffs{depth}", self._arrays)
            )[nodes]
            in_vocab, words = self._places(next_words[active])
            matched, nodes = self._descend(depth, nodes[in_vocab], words)
            active = active[in_vocab[matched]]
            results[2 * depth + 2, active] = BitPackedArray(
                part(f"shares{depth}", self._arrays)
            )[nodes]
        return results

    def _places(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input indices and vocabulary indices of the in-vocabulary words."""
        codes, unique_words = pd.factorize(words)
        vocab_idx = np.minimum(
            np.searchsorted(self._vocabulary, unique_words), len(self._vocabulary) - 1
        )
        in_vocab = np.flatnonzero((self._vocabulary[vocab_idx] == unique_words)[codes])
        return in_vocab, vocab_idx[codes[in_vocab]]

    def _descend(
        self, depth: int, nodes: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the (node, word) pairs found in the trie, and their child nodes."""
        pointers = EliasFano(part(f"pointers{depth}", self._arrays))
        values = EliasFano(part(f"words{depth}", self._arrays))
        context_idx, unique_nodes = pd.factorize(nodes)
        start = pointers[unique_nodes]
        stop = pointers[unique_nodes + 1]
        base = np.zeros(len(unique_nodes), np.int64)
        base[start > 0] = values[start[start > 0] - 1] + 1
        candidates = np.flatnonzero((start < stop)[context_idx])
        children, is_equal = values.successor(
            base[context_idx[candidates]] + words[candidates]
        )
        matched = np.flatnonzero(is_equal & (children < stop[context_idx[candidates]]))
        return candidates[matched], children[matched]
