"""Model-based seasonal adjustment of monthly and quarterly series.

Each series is fitted with a basic structural model (Harvey 1989): a stochastic level and slope, a
seasonal component that may drift from year to year, and noise. Regressors cover the weekday and
holiday counts of a period, additive outliers and level shifts. Variances are selected by restricted
maximum likelihood (REML) and everything else is estimated by generalised least squares (GLS), so
missing periods need no imputation.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serieslake.functions.dates import (
    is_weekday,
    month_no,
    month_start,
    weekdays_between,
)
from serieslake.functions.values import mapped
from serieslake.models.structural import (
    Covariance,
    reverse_cumsum,
    estimate_stochastic_components,
)
from serieslake.operators.conform import series_window
from serieslake.operators.frames import Arrays, apply_per_group, repartition_by_keys
from serieslake.operators.skew import lookup_join

MONTHS_PER_PERIOD = {"M": 1, "Q": 3}
OUTLIER_T_VALUE = 4.0

# A longer gap starts a new span. Each span is fitted as a whole, regardless of its length.
_MAX_GAP_MONTHS = 60
_MIN_YEARS = 3
# Candidate variances, relative to level plus noise variance. The first values start the search.
_VARIANCE_GRID = {
    "level": (0.5, 0.0, 0.02, 0.15, 0.85, 0.999),
    "slope": (0.0, 1e-3, 3e-2),
    "steady seasonal drift": (0.0, 1e-4, 1e-2),
    "random seasonal drift": (1e-3, 0.0, 1e-2, 5e-2),
}
_MAD_TO_STDDEV = 1.4826
_ROUNDING_TOLERANCE = 1e-7


def seasonally_adjust(
    months: DataFrame, catalog: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Decompose each series as ``value = adjusted + seasonal + calendar``, with trend and outliers.

    Outliers and level shifts remain in ``adjusted`` but do not distort the seasonal component.
    ``model`` is ``multiplicative``, ``additive``, or ``none`` if a span has fewer than three years
    of data for any season, in which case it is passed through unchanged. ``is_erratic`` flags an
    unreliable fit, where outlier detection was stopped at its limit of 25% of the periods.
    """
    schema = (
        "month_no int, value double, trend double, seasonal double, calendar double, "
        "outlier string, model string, is_erratic boolean"
    )
    periods = _with_spans(
        _with_calendar(_get_period_end_values(months, catalog), holidays)
    )
    return apply_per_group(
        periods, ["series_id", "span"], "month_no", _adjust_span, schema
    ).select(
        "series_id",
        month_start().alias("period_start"),
        "value",
        (F.col("value") - F.col("seasonal") - F.col("calendar")).alias("adjusted"),
        "trend",
        "seasonal",
        "calendar",
        "outlier",
        "model",
        "is_erratic",
    )


def _period_start(month: Column) -> Column:
    return (month - month % F.col("length")).alias("month_no")


def _get_period_end_values(months: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the last value of each month or quarter with its first ``month_no`` and ``length``."""
    series = catalog.select(
        "series_id",
        mapped("periodicity", MONTHS_PER_PERIOD).alias("length"),
        F.coalesce(F.col("unit").startswith("pct_"), F.lit(False)).alias("is_rate"),
    ).dropna()
    return (
        repartition_by_keys(months, "series_id")
        .join(series, "series_id")
        .groupBy(*series.columns, _period_start(F.col("month_no")))
        .agg(F.max_by("value", "month_no").alias("value"))
    )


def _with_calendar(periods: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add the number of ``weekdays`` and of weekday ``holidays`` in each period."""
    holiday_counts = (
        holidays.filter(is_weekday("holiday_date"))
        .withColumn("length", F.explode(F.lit(list(MONTHS_PER_PERIOD.values()))))
        .groupBy(_period_start(month_no("holiday_date")), "length")
        .agg(F.count_distinct("holiday_date").alias("holidays"))
    )
    weekdays = weekdays_between(
        month_start(), month_start(F.col("month_no") + F.col("length"))
    )
    with_holidays = lookup_join(periods, holiday_counts, ["month_no", "length"]).fillna(
        0, ["holidays"]
    )
    return with_holidays.withColumn("weekdays", weekdays)


def _with_spans(periods: DataFrame) -> DataFrame:
    period_window = series_window("month_no")
    is_new_span = (
        F.col("month_no") - F.lag("month_no").over(period_window) > _MAX_GAP_MONTHS
    )
    return periods.withColumn("span", is_new_span).withColumn(
        "span", F.count_if("span").over(period_window)
    )


def _adjust_span(month_no, value, length, is_rate, weekdays, holidays) -> Arrays:
    n_seasons = 12 // length[0]
    time = (month_no - month_no[0]) // length[0]
    is_multiplicative = not is_rate[0] and np.mean(value > 0) > 0.95
    is_valid = value > 0 if is_multiplicative else np.ones(len(value), bool)
    result = dict(month_no=month_no, value=value)
    if np.bincount(time[is_valid] % n_seasons, minlength=n_seasons).min() < _MIN_YEARS:
        nulls = [None] * len(value)
        zeros = np.zeros(len(value))
        unadjusted = dict(trend=nulls, seasonal=zeros, calendar=zeros, outlier=nulls)
        return dict(
            **result, **unadjusted, model=["none"] * len(value), is_erratic=zeros > 0
        )

    # Centre the calendar regressors by season: recurring effects belong to the seasonal component.
    season_dummies = np.eye(n_seasons)[time % n_seasons]
    days = np.column_stack([weekdays, holidays]).astype(float)
    days -= season_dummies @ (
        season_dummies.T @ days / season_dummies.sum(axis=0)[:, None]
    )
    days = days[:, np.ptp(days, axis=0) > _ROUNDING_TOLERANCE]

    observed = np.log(value[is_valid]) if is_multiplicative else value
    centre = np.median(observed)
    scale = np.ptp(observed) or 1.0
    scaled = (observed - centre) / scale
    components, outlier, is_erratic = _decompose(
        scaled, is_valid, time.astype(float), season_dummies, days
    )
    trend, seasonal, calendar = scale * components + [[centre], [0], [0]]
    if is_multiplicative:
        deseasonalised = value / np.exp(seasonal)
        trend = np.exp(trend)
        seasonal = value - deseasonalised
        calendar = deseasonalised - deseasonalised / np.exp(calendar)
    fitted = dict(trend=trend, seasonal=seasonal, calendar=calendar, outlier=outlier)
    model = "multiplicative" if is_multiplicative else "additive"
    return dict(
        **result,
        **fitted,
        model=[model] * len(value),
        is_erratic=[is_erratic] * len(value)
    )


def _deviance(
    observed: np.ndarray, design: np.ndarray, covariance: Covariance
) -> float:
    """Return -2 times the restricted log-likelihood, with the overall scale profiled out."""
    whitened = covariance.whiten(np.column_stack([design, observed]))
    log_diagonal = np.log(
        np.abs(np.diag(np.linalg.qr(whitened, mode="r"))).clip(1e-150)
    )
    dof = len(observed) - design.shape[1]
    return covariance.log_determinant + 2 * (
        log_diagonal[:-1].sum() + dof * log_diagonal[-1]
    )


class _GLSRegression:
    """Generalised least squares regression for a fixed design matrix."""

    def __init__(self, design: np.ndarray, covariance: Covariance):
        self._covariance = covariance
        self._weighted = covariance.solve(design)
        self._spread = np.linalg.pinv(
            design.T @ self._weighted, rtol=1e-12, hermitian=True
        )

    def coefficients(self, observed: np.ndarray) -> np.ndarray:
        return self._spread @ (observed @ self._weighted)

    def pulls(self, observed: np.ndarray) -> np.ndarray:
        """Return the residuals premultiplied by the inverse covariance matrix."""
        return self._covariance.solve(observed) - self._weighted @ self.coefficients(
            observed
        )

    def event_precisions(self) -> np.ndarray:
        """Return ``x @ pulls(x)`` for the regressor ``x`` of every candidate event."""
        dot_products = _event_dot_products(self._weighted)
        explained = (dot_products @ self._spread * dot_products).sum(axis=1)
        return self._covariance.event_precisions() - explained


def _event_dot_products(values: np.ndarray) -> np.ndarray:
    """Return dot products with each period's outlier regressor, then each level shift regressor."""
    return np.concatenate([values, reverse_cumsum(values)])


def _build_event_regressors(
    events: list[int], valid_idx: np.ndarray, size: int
) -> np.ndarray:
    """Build one regressor column per event, covering all periods.

    Events are indexed as in ``_event_dot_products``, over the periods in ``valid_idx``.
    """
    is_shift, event_idx = np.divmod(np.array(events, int), len(valid_idx))
    periods_since = np.arange(size)[:, None] - valid_idx[event_idx]
    return np.where(is_shift, periods_since >= 0, periods_since == 0).astype(float)


def _detect_outlier_events(
    observed: np.ndarray, regression: _GLSRegression
) -> tuple[list[int], bool]:
    """Forward-select events by t-value; return them and whether the limit cut the search short."""
    size, selected, directions = len(observed), [], []
    scores = _event_dot_products(regression.pulls(observed))
    precisions = regression.event_precisions()
    while True:
        is_candidate = precisions > 1e-6
        test_stats = np.abs(scores) / np.sqrt(
            np.where(is_candidate, precisions, np.inf)
        )
        best, sigma = int(test_stats.argmax()), _MAD_TO_STDDEV * np.median(
            test_stats[is_candidate]
        )
        is_significant = bool(
            test_stats[best] > OUTLIER_T_VALUE * max(sigma, _ROUNDING_TOLERANCE)
        )
        if not is_significant or len(selected) == size // 4:
            return selected, is_significant
        direction = _event_dot_products(
            regression.pulls(
                _build_event_regressors([best], np.arange(size), size)[:, 0]
            )
        )
        direction -= sum(previous * previous[best] for previous in directions)
        scores -= direction * scores[best] / precisions[best]
        directions.append(direction / np.sqrt(precisions[best]))
        precisions -= directions[-1] ** 2
        selected.append(best)


def _decompose(
    observed: np.ndarray,
    is_valid: np.ndarray,
    time: np.ndarray,
    season_dummies: np.ndarray,
    days: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Estimate trend, seasonal and calendar components and outlier labels for all periods.

    The output includes the periods that ``is_valid`` excludes from the fit.
    """
    size = len(time)
    valid_idx = np.flatnonzero(is_valid)
    centred = season_dummies - 1 / season_dummies.shape[1]
    linear_trend = np.column_stack([np.ones(size), time / time[-1]])
    contrasts = season_dummies[:, 1:] - season_dummies[:, :1]

    def build_covariance(variances: np.ndarray) -> Covariance:
        return Covariance(variances, time[is_valid], centred[is_valid])

    def build_design(*regressors: np.ndarray) -> np.ndarray:
        return np.hstack([linear_trend, contrasts, *regressors])[is_valid]

    # Outlier detection and variance estimation depend on each other, so alternate between them.
    variances = np.array([grid[0] for grid in _VARIANCE_GRID.values()])
    selected, _ = _detect_outlier_events(
        observed, _GLSRegression(build_design(days), build_covariance(variances))
    )
    full_design = build_design(_build_event_regressors(selected, valid_idx, size), days)
    for i, grid in enumerate(_VARIANCE_GRID.values()):
        candidates = np.tile(variances, (len(grid), 1))
        candidates[:, i] = grid
        deviances = [
            _deviance(observed, full_design, build_covariance(candidate))
            for candidate in candidates
        ]
        variances = candidates[np.argmin(deviances)]
    covariance = build_covariance(variances)
    selected, is_erratic = _detect_outlier_events(
        observed, _GLSRegression(build_design(days), covariance)
    )
    events = _build_event_regressors(selected, valid_idx, size)

    def compute_bic(calendar: np.ndarray) -> float:
        rss = observed @ _GLSRegression(
            build_design(events, calendar), covariance
        ).pulls(observed)
        return size * np.log(max(rss, _ROUNDING_TOLERANCE**2)) + calendar.shape[
            1
        ] * np.log(size)

    days = min(days[:, :0], days, key=compute_bic)
    regression = _GLSRegression(build_design(events, days), covariance)
    weighted_residuals = np.zeros(size)
    split_idx = np.cumsum(
        [block.shape[1] for block in (linear_trend, contrasts, events)]
    )
    trend_coef, seasonal_coef, event_coef, calendar_coef = np.split(
        regression.coefficients(observed), split_idx
    )
    weighted_residuals[is_valid] = regression.pulls(observed)
    stochastic_trend, stochastic_seasonal = estimate_stochastic_components(
        variances, time, centred, weighted_residuals
    )

    is_shift, event_idx = np.divmod(np.array(selected, int), len(valid_idx))
    labels = np.where(is_valid, None, "additive")
    labels[valid_idx[event_idx]] = np.where(is_shift, "level_shift", "additive")
    trend = (
        linear_trend @ trend_coef + stochastic_trend + events @ (event_coef * is_shift)
    )
    components = np.array(
        [trend, contrasts @ seasonal_coef + stochastic_seasonal, days @ calendar_coef]
    )
    return components, labels, is_erratic
