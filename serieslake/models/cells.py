"""Partition vectors into cells with small codebooks, by residual quantisation (Chen et al., 2010).

A cell's centroid is the sum of one codeword from each codebook, and its id encodes the codeword
indices as digits. Centroids are never enumerated, so neither model size nor search cost is
proportional to the number of cells.
"""

import math

import numpy as np

_MAX_CODEBOOK_SIZE = 64
_KMEANS_ITERATIONS = 6
_MIN_BEAM_WIDTH = 16
# Bounds search memory: a wider beam means fewer rows per batch.
_BEAM_ENTRIES = 2**15


def train_codebooks(sample: np.ndarray, n_cells: int) -> np.ndarray:
    """Train codebooks for at least ``n_cells`` cells, by k-means on each level's residuals."""
    n_levels = max(math.ceil(math.log(n_cells, _MAX_CODEBOOK_SIZE)), 1)
    n_codes = math.ceil(n_cells ** (1 / n_levels))
    rng = np.random.default_rng(0)
    residuals = sample
    codebooks = []
    for _ in range(n_levels):
        codebook = residuals[
            rng.choice(len(sample), n_codes, replace=n_codes > len(sample))
        ]
        for _ in range(_KMEANS_ITERATIONS):
            codes = (2 * residuals @ codebook.T - (codebook**2).sum(axis=1)).argmax(
                axis=1
            )
            membership = np.eye(n_codes)[codes].T
            codebook = (
                membership
                @ residuals
                / np.maximum(membership.sum(axis=1, keepdims=True), 1)
            )
        residuals = residuals - codebook[codes]
        codebooks.append(codebook)
    return np.array(codebooks)


def nearest_cells(
    matrix: np.ndarray, codebooks: np.ndarray, n_cells: int
) -> np.ndarray:
    """Return up to ``n_cells`` cell ids per row, nearest first, using beam search."""
    batch_size = max(_BEAM_ENTRIES // n_cells, 1)
    batches = (
        matrix[start : start + batch_size]
        for start in range(0, len(matrix), batch_size)
    )
    return np.vstack([_beam_search(batch, codebooks, n_cells) for batch in batches])


def _beam_search(matrix: np.ndarray, codebooks: np.ndarray, n_cells: int) -> np.ndarray:
    cells = np.zeros((len(matrix), 1), np.int64)
    distances = np.zeros((len(matrix), 1))
    n_codes = codebooks.shape[1]
    for level, codebook in enumerate(codebooks):
        increments = (codebook**2).sum(axis=1) - 2 * matrix @ codebook.T
        candidate_distances = distances[:, :, None] + increments[:, None, :]
        for digit_pos, prev_codebook in enumerate(codebooks[:level][::-1]):
            candidate_distances += (2 * prev_codebook @ codebook.T)[
                cells // n_codes**digit_pos % n_codes
            ]
        candidate_distances = candidate_distances.reshape(len(matrix), -1).round(12)
        beam_width = min(max(n_cells, _MIN_BEAM_WIDTH), candidate_distances.shape[1])
        top_idx = np.argpartition(candidate_distances, beam_width - 1, axis=1)[
            :, :beam_width
        ]
        distances = np.take_along_axis(candidate_distances, top_idx, axis=1)
        cells = (
            np.take_along_axis(cells, top_idx // n_codes, axis=1) * n_codes
            + top_idx % n_codes
        )
    return np.take_along_axis(cells, np.lexsort((cells, distances)), axis=1)[
        :, :n_cells
    ]
