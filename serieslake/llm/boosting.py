"""Gradient-boosted trees with isotonic calibration, for dense features that fit in memory."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64
_L2_REGULARIZATION = 1.0
# Weight of the uncalibrated probability, blended in to preserve ranking beyond the outer knots.
_TIE_BREAK = 0.01


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node ``n`` has children ``2n + 1`` and ``2n + 2``."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        X: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 3,
        learning_rate: float = 0.15,
    ) -> "BoostedTrees":
        """Minimize logistic loss with Newton boosting, splitting at feature quantiles."""
        n_rows, n_features = X.shape
        quantiles = np.arange(1, _NUM_BINS) / _NUM_BINS
        # Take quantiles over distinct values to capture rare signals in a feature's tail.
        edges = np.array(
            [np.quantile(np.union1d(column, [0]), quantiles) for column in X.T]
        )
        edges = np.column_stack([edges, np.full(n_features, np.inf)])
        bins = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(edges, X.T, strict=True)]
        )
        base_margin = float(np.log((labels.sum() + 0.5) / (n_rows - labels.sum() + 1)))
        margins, trees = np.full(n_rows, base_margin), []
        for _ in range(n_trees):
            probs = _sigmoid(margins)
            residuals, hessians = labels - probs, probs * (1 - probs)
            node, features, split_bins = np.zeros(n_rows, np.int64), [], []
            for level in range(depth):
                feature, split_bin = _find_best_splits(
                    bins, node, 2**level, residuals, hessians
                )
                node = 2 * node + (
                    bins[np.arange(n_rows), feature[node]] > split_bin[node]
                )
                features = [*features, *feature]
                split_bins = [*split_bins, *split_bin]
            res_sum, hess_sum = (
                np.bincount(node, stat, 2**depth) for stat in (residuals, hessians)
            )
            leaves = learning_rate * res_sum / (hess_sum + _L2_REGULARIZATION)
            margins += leaves[node]
            trees.append((features, edges[features, split_bins], leaves))
        return cls(base_margin, *map(np.array, zip(*trees)))

    def margins(self, X: np.ndarray) -> np.ndarray:
        """Predict the log-odds of the positive class for each row."""
        trees = np.arange(len(self.leaves))
        node = np.zeros((len(X), len(trees)), np.int64)
        for _ in range(self.features.shape[1].bit_length()):
            values = np.take_along_axis(X, self.features[trees, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[trees, node])
        return self.base + self.leaves[trees, node - self.features.shape[1]].sum(axis=1)


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best feature and highest left-child bin. The last bin means no split."""
    n_features = bins.shape[1]
    hist_idx = (
        (node[:, None] * n_features + np.arange(n_features)) * _NUM_BINS + bins
    ).ravel()
    cum_res, cum_hess = (
        np.bincount(
            hist_idx, np.repeat(stat, n_features), n_nodes * n_features * _NUM_BINS
        )
        .reshape(n_nodes, n_features, _NUM_BINS)
        .cumsum(axis=2)
        for stat in (residuals, hessians)
    )
    left = cum_res**2 / (cum_hess + _L2_REGULARIZATION)
    right = (cum_res[..., -1:] - cum_res) ** 2 / (
        cum_hess[..., -1:] - cum_hess + _L2_REGULARIZATION
    )
    return np.divmod((left + right).reshape(n_nodes, -1).argmax(axis=1), _NUM_BINS)


@dataclass(frozen=True)
class Isotonic:
    """A monotonic calibrator that maps margins to probabilities by linear interpolation."""

    margins: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Isotonic":
        """Fit by pooling adjacent violators (PAVA), with a knot at each pool's mean margin."""
        unique_margins, inverse = np.unique(margins, return_inverse=True)
        counts = np.bincount(inverse)
        positives = np.bincount(inverse, labels)
        pools: list[np.ndarray] = []
        for pool in np.column_stack([counts, positives, counts * unique_margins]):
            while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
                pool = pool + pools.pop()
            pools.append(pool)
        counts, positives, margin_sums = np.array(pools).T
        return cls(margin_sums / counts, positives / counts)

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        calibrated = np.interp(margins, self.margins, self.chances)
        return (1 - _TIE_BREAK) * calibrated + _TIE_BREAK * _sigmoid(margins)


def fit_calibrated(
    X: np.ndarray, labels: np.ndarray, folds: np.ndarray
) -> tuple[BoostedTrees, Isotonic]:
    """Fit boosted trees on all rows and an isotonic calibrator on out-of-fold margins."""
    oof_margins = np.zeros(len(X))
    for fold in np.unique(folds):
        holdout = folds == fold
        oof_margins[holdout] = BoostedTrees.fit(X[~holdout], labels[~holdout]).margins(
            X[holdout]
        )
    return BoostedTrees.fit(X, labels), Isotonic.fit(oof_margins, labels)
