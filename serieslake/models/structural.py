"""The covariance of a basic structural model, in time and memory linear in the series length.

Implemented as a Kalman filter that processes one block of periods per step. The state holds the
level, slope, seasonal pattern and linear seasonal drift. Missing periods are supported.
"""

from typing import NamedTuple

import numpy as np

BLOCK_PERIODS = 48


class _StateSpaceBlock(NamedTuple):
    """Matrices that predict a block's observations from the prior state and update that state."""

    rows: slice
    loadings: np.ndarray
    whitener: np.ndarray
    transition: np.ndarray
    gain: np.ndarray


def reverse_cumsum(values: np.ndarray) -> np.ndarray:
    """Return the sum of each row and all subsequent rows."""
    return np.cumsum(values[::-1], axis=0)[::-1]


class Covariance:
    """Covariance of observations at ascending ``time``, with centred indicator rows ``seasons``.

    ``variances`` holds the level, slope, linear seasonal drift and random seasonal drift
    variances. The level and noise variances sum to one.
    """

    def __init__(self, variances: np.ndarray, time: np.ndarray, seasons: np.ndarray):
        level_var, slope_var, drift_var, seasonal_var = variances
        n_seasons = seasons.shape[1]
        state_cov = np.diag([level_var, 0, *[0] * n_seasons, *[drift_var] * n_seasons])
        self._blocks = []
        self.log_determinant = 0.0
        origin = 0.0
        for start in range(0, len(time), BLOCK_PERIODS):
            rows = slice(start, start + BLOCK_PERIODS)
            elapsed = time[rows] - origin
            dummies = seasons[rows]
            span, origin = elapsed[-1], time[rows][-1]
            t_min = np.minimum.outer(elapsed, elapsed)
            t_max = np.maximum.outer(elapsed, elapsed)
            trend_cov = (
                level_var * t_min + slope_var * t_min**2 * (3 * t_max - t_min) / 6
            )
            loadings = np.column_stack(
                [np.ones(len(dummies)), elapsed, dummies, time[rows, None] * dummies]
            )
            transition = np.eye(len(state_cov))
            transition[0, 1] = span

            # Covariances from shocks within the block: observations, final state and cross term.
            obs_cov = (
                trend_cov
                + seasonal_var * t_min * (dummies @ dummies.T)
                + (1 - level_var) * np.eye(len(dummies))
            )
            process_cov = np.diag(
                [
                    trend_cov[-1, -1],
                    slope_var * span,
                    *[seasonal_var * span] * n_seasons,
                    *[0] * n_seasons,
                ]
            )
            process_cov[0, 1] = process_cov[1, 0] = slope_var * span**2 / 2
            cross_cov = np.vstack(
                [
                    trend_cov[-1],
                    slope_var * elapsed**2 / 2,
                    seasonal_var * elapsed * dummies.T,
                    0 * dummies.T,
                ]
            )

            chol_factor = np.linalg.cholesky(
                loadings @ state_cov @ loadings.T + obs_cov
            )
            whitener = np.linalg.inv(chol_factor)
            gain = (transition @ state_cov @ loadings.T + cross_cov) @ whitener.T
            state_cov = (
                transition @ state_cov @ transition.T + process_cov - gain @ gain.T
            )
            state_cov = (state_cov + state_cov.T) / 2
            self.log_determinant += 2 * np.log(np.diag(chol_factor)).sum()
            self._blocks.append(
                _StateSpaceBlock(rows, loadings, whitener, transition, gain)
            )
        self._n_states = len(state_cov)

    def whiten(self, columns: np.ndarray) -> np.ndarray:
        """Return the standardised prediction errors of each column."""
        errors = np.empty(columns.shape)
        state = np.zeros((self._n_states, *columns.shape[1:]))
        for block in self._blocks:
            errors[block.rows] = block.whitener @ (
                columns[block.rows] - block.loadings @ state
            )
            state = block.transition @ state + block.gain @ errors[block.rows]
        return errors

    def solve(self, columns: np.ndarray) -> np.ndarray:
        """Multiply ``columns`` by the inverse covariance matrix."""
        solution = self.whiten(columns)
        adjoint = np.zeros((self._n_states, *columns.shape[1:]))
        for block in reversed(self._blocks):
            solution[block.rows] = block.whitener.T @ (
                solution[block.rows] + block.gain.T @ adjoint
            )
            adjoint = (
                block.transition.T @ adjoint - block.loadings.T @ solution[block.rows]
            )
        return solution

    def event_precisions(self) -> np.ndarray:
        """Return ``x @ solve(x)`` for an impulse ``x`` at each period, then for a step at each."""
        precisions = []
        future_precision = np.zeros((self._n_states, self._n_states))
        for block in reversed(self._blocks):
            errors = np.stack([block.whitener, reverse_cumsum(block.whitener.T).T])
            states = block.gain @ errors
            # In all later blocks, a step is equivalent to a level one above the state estimate.
            states[1, 0] -= 1
            precisions.append(
                (errors**2).sum(axis=1)
                + (states * (future_precision @ states)).sum(axis=1)
            )
            whitened_loadings = block.whitener @ block.loadings
            error_transition = block.transition - block.gain @ whitened_loadings
            future_precision = (
                whitened_loadings.T @ whitened_loadings
                + error_transition.T @ future_precision @ error_transition
            )
        return np.hstack(precisions[::-1]).ravel()


def estimate_stochastic_components(
    variances: np.ndarray, time: np.ndarray, seasons: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the expected stochastic trend and seasonal components.

    ``weights`` holds the residuals multiplied by the inverse covariance, with 0 where unobserved.
    """
    level_var, slope_var, drift_var, seasonal_var = variances
    dt = np.diff(time, prepend=0)
    tail_sums = reverse_cumsum(weights)
    tail_moments = reverse_cumsum(dt * tail_sums) - dt * tail_sums
    slope_deltas = dt * tail_moments + dt**2 * tail_sums / 2
    level_deltas = (
        dt * (np.cumsum(slope_deltas) - slope_deltas)
        + dt**2 * tail_moments / 2
        + dt**3 * tail_sums / 3
    )
    trend = level_var * (
        np.cumsum(dt * tail_sums) + weights.sum()
    ) + slope_var * np.cumsum(level_deltas)
    patterns = seasonal_var * np.cumsum(
        dt[:, None] * reverse_cumsum(seasons * weights[:, None]), axis=0
    )
    patterns += drift_var * np.outer(time, (time * weights) @ seasons)
    return trend, (patterns * seasons).sum(axis=1)
