"""DartMinHash (Christiani, 2020) signatures for estimating weighted Jaccard similarity.

Each element's hash seeds a unit-rate Poisson process of points ("darts") on an unbounded
(weight, rank) plane. A dart hits a weighted set if its weight is below that of its element. Each
dart hashes to one signature coordinate, which keeps the hit with the lowest rank. About ``k log k``
hits fill ``k`` coordinates, so ``n`` elements cost ``O(k log k + n)`` rather than ``O(k n)``.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np

from serieslake.llm.arrays import parent_indices, concat_ranges
from serieslake.llm.texts import GOLDEN_RATIO_64, mix64

# Inverse CDF sampling: a cell gets one dart per threshold below its hash, which is Poisson(1).
_POISSON_PMF = [1 / math.e / math.factorial(n_darts) for n_darts in range(15)]
_POISSON_THRESHOLDS = (np.cumsum(_POISSON_PMF) * 2.0**64).astype(np.uint64)


def dart_minhash(
    set_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    n_sets: int,
    n_hashes: int,
) -> np.ndarray:
    """Return one row of 64-bit fingerprints per set, or zeros if its total weight is zero.

    ``elements`` must be 64-bit hashes, unique within each set, with positive ``weights``.
    """
    totals = np.bincount(set_ids, weights, n_sets)
    min_ranks = np.full(n_sets * n_hashes, np.inf)
    signatures = np.zeros(n_sets * n_hashes, np.uint64)
    is_incomplete = totals > 0
    n_hits = n_hashes * (math.log(n_hashes) + 2)
    while is_incomplete.any():
        active = np.flatnonzero(is_incomplete[set_ids])
        sets = set_ids[active]
        for hits, ranks, hashes in _iter_dart_hits(
            elements[active], weights[active], n_hits / totals[sets]
        ):
            slots = sets[hits] * n_hashes + ((hashes >> 32) * n_hashes >> 32).view(
                np.int64
            )
            np.minimum.at(min_ranks, slots, ranks)
            min_idx = np.flatnonzero(ranks == min_ranks[slots])
            signatures[slots[min_idx]] = hashes[min_idx]
        is_incomplete &= np.isinf(min_ranks).reshape(n_sets, n_hashes).any(axis=1)
        n_hits *= 1.5
    return signatures.reshape(n_sets, n_hashes)


def _iter_dart_hits(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the element indices, ranks and fingerprints of darts within the weight and rank limits.

    Both axes are split into regions at 1, 3, 7 and so on, and each region into unit-area cells.
    Only cells that overlap the query rectangle are visited.
    """
    for weight_level in count():
        min_weight = 2**weight_level - 1
        active = np.flatnonzero(weights > min_weight)
        if not len(active):
            return
        for rank_level in count():
            min_rank = 2**rank_level - 1
            active = active[rank_limits[active] > min_rank]
            if not len(active):
                break
            cell_height = 2.0 ** (rank_level - weight_level)
            x_limits = (weights[active] - min_weight) * cell_height
            y_limits = (rank_limits[active] - min_rank) / cell_height
            n_columns = np.minimum(np.ceil(x_limits), 2**rank_level).astype(np.int64)
            n_cells = n_columns * np.minimum(
                np.ceil(y_limits), 2**weight_level
            ).astype(np.int64)
            elem_idx = parent_indices(n_cells)
            row, column = np.divmod(concat_ranges(0, n_cells), n_columns[elem_idx])
            cell_keys = (
                (row << rank_level | column) << 12 | weight_level << 6 | rank_level
            )
            seeds = mix64(
                elements[active][elem_idx] + cell_keys.view(np.uint64) * GOLDEN_RATIO_64
            )

            n_darts = np.searchsorted(_POISSON_THRESHOLDS, seeds)
            cell = parent_indices(n_darts)
            coords = mix64(
                seeds[cell]
                + concat_ranges(1, n_darts).view(np.uint64) * GOLDEN_RATIO_64
            )
            x, y = (coords.view(np.uint32).reshape(-1, 2) / 2**32).T
            x = x + column[cell]
            y = y + row[cell]
            elem_idx = elem_idx[cell]
            hits = np.flatnonzero((x < x_limits[elem_idx]) & (y < y_limits[elem_idx]))
            yield active[elem_idx[hits]], min_rank + y[hits] * cell_height, mix64(
                coords[hits]
            )
