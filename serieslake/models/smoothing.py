"""Per-series smoothing with Holt's linear method and the Hodrick-Prescott filter."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from serieslake.functions.dates import month_start
from serieslake.operators.frames import Arrays, apply_per_group

MONTHLY_SMOOTHNESS = 14_400


def holt_smooth(
    observations: DataFrame, alpha: float = 0.3, beta: float = 0.03
) -> DataFrame:
    """Apply Holt's linear exponential smoothing, in error-correction form, to each series.

    Each forecast error updates the level with weight ``alpha`` and the slope with weight ``beta``.
    Observations are treated as equally spaced, regardless of the time between them.
    """

    def smooth_series(obs_date: np.ndarray, value: np.ndarray) -> Arrays:
        level, slope = float(value[0]), 0.0
        forecasts = [None]
        levels = [level]
        slopes = [slope]
        for observed in value[1:].tolist():
            forecast = level + slope
            level = forecast + alpha * (observed - forecast)
            slope += beta * (observed - forecast)
            forecasts.append(forecast)
            levels.append(level)
            slopes.append(slope)
        return dict(
            obs_date=obs_date,
            value=value,
            forecast=forecasts,
            level=levels,
            slope=slopes,
        )

    rows = observations.select("series_id", "obs_date", "value")
    schema = "obs_date date, value double, forecast double, level double, slope double"
    return apply_per_group(rows, ["series_id"], "obs_date", smooth_series, schema)


def hodrick_prescott_filter(
    months: DataFrame, smoothness: float = MONTHLY_SMOOTHNESS
) -> DataFrame:
    """Compute the Hodrick-Prescott trend and cycle of each series with at least three months.

    The trend is also defined over missing months, so the length of each gap is accounted for.
    """

    def extract_cycle(month_no: np.ndarray, value: np.ndarray) -> Arrays:
        return dict(
            month_no=month_no,
            value=value,
            cycle=_compute_hp_cycle(month_no, value, smoothness),
        )

    n_months = F.count("*").over(Window.partitionBy("series_id"))
    rows = (
        months.withColumn("n_months", n_months).filter("n_months >= 3").drop("n_months")
    )
    schema = "month_no int, value double, cycle double"
    return apply_per_group(
        rows, ["series_id"], "month_no", extract_cycle, schema
    ).select(
        "series_id",
        month_start().alias("month_start"),
        "value",
        (F.col("value") - F.col("cycle")).alias("trend"),
        "cycle",
    )


def _compute_hp_cycle(
    months: np.ndarray, values: np.ndarray, smoothness: float
) -> np.ndarray:
    """Compute the cycle from the trend's second differences at observed months (Reinsch 1967).

    Second differences vary linearly across a gap, so missing months drop out of the linear system.
    It stays banded and well conditioned regardless of gap length.
    """
    gaps = np.diff(months).astype(float)
    prev_coef, next_coef = 1 / gaps[:-1], 1 / gaps[1:]
    mid_coef = -(prev_coef + next_coef)
    gram_diag = (2 * gaps**2 + 1) / (6 * gaps)
    gram_offdiag = (gaps**2 - 1) / (6 * gaps)
    second_diffs = _solve_pentadiagonal(
        diagonal=(gram_diag[:-1] + gram_diag[1:]) / smoothness
        + prev_coef**2
        + mid_coef**2
        + next_coef**2,
        first=gram_offdiag[1:-1] / smoothness
        + mid_coef[:-1] * prev_coef[1:]
        + next_coef[:-1] * mid_coef[1:],
        second=next_coef[:-2] * prev_coef[2:],
        right=np.diff(np.diff(values) / gaps),
    )
    return np.diff(
        np.diff(second_diffs, prepend=0, append=0) / gaps, prepend=0, append=0
    )


def _solve_pentadiagonal(diagonal, first, second, right) -> np.ndarray:
    """Solve a symmetric positive definite pentadiagonal system by Gaussian elimination.

    ``first`` and ``second`` are the off-diagonals, and ``right`` is the right-hand side.
    """
    size = len(diagonal)
    diagonal, first, second, right = (
        [*band.tolist(), 0.0, 0.0, 0.0] for band in (diagonal, first, second, right)
    )
    for i in range(size):
        first_factor = first[i] / diagonal[i]
        second_factor = second[i] / diagonal[i]
        diagonal[i + 1] -= first_factor * first[i]
        first[i + 1] -= first_factor * second[i]
        diagonal[i + 2] -= second_factor * second[i]
        right[i + 1] -= first_factor * right[i]
        right[i + 2] -= second_factor * right[i]
    solution = [0.0] * (size + 2)
    for i in reversed(range(size)):
        solved_terms = first[i] * solution[i + 1] + second[i] * solution[i + 2]
        solution[i] = (right[i] - solved_terms) / diagonal[i]
    return np.array(solution[:size])
