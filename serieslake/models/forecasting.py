"""Forecast monthly series with per-series models or a single pooled model."""

import logging
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serieslake.functions.dates import date_to_month_no, month_start
from serieslake.functions.parsing import finite_or_null
from serieslake.functions.values import clamp, varies
from serieslake.operators.conform import series_window, lag_by_periods
from serieslake.operators.frames import create_single_row_df
from serieslake.session import materialize
from serieslake.sources.tables import Table

log = logging.getLogger(__name__)

FEATURES = ("one_back", "two_back", "season", "season_one_back")

_LOOKBACK_MONTHS = 60
_OUTLIER_CLIP_SPREADS = 3
# Clip training values to this many spreads (interquartile ranges) so no series dominates the fit.
_LEVERAGE_CLIP_SPREADS = 5


def forecast_autoregressive(
    monthly_df: DataFrame, horizon: int = 12, min_pairs: int = 24
) -> DataFrame:
    """Fit an AR(1) model per series by least squares and forecast ``horizon`` months ahead."""
    value = F.col("value")
    previous = F.col("previous")
    models = (
        monthly_df.withColumn("previous", lag_by_periods("value", 1))
        .groupBy("series_id")
        .agg(
            F.regr_intercept(value, previous).alias("intercept"),
            F.regr_slope(value, previous).alias("coefficient"),
            F.max("month_no").alias("last_month"),
            F.max_by(value, "month_no").alias("last_value"),
            ((F.count(previous) >= min_pairs) & varies(previous)).alias("fits"),
        )
        .filter("fits")
    )
    forecast_path = [F.col("last_value")]
    for _ in range(horizon):
        forecast_path.append(
            F.col("intercept") + F.col("coefficient") * forecast_path[-1]
        )
    steps_ahead = F.col("position") + 1
    return models.select(
        "*", F.posexplode(F.array(*forecast_path[1:])).alias("position", "forecast")
    ).select(
        "series_id",
        steps_ahead.alias("horizon"),
        month_start(F.col("last_month") + steps_ahead).alias("month_start"),
        "forecast",
        "intercept",
        "coefficient",
    )


def build_pooled_features(monthly_df: DataFrame) -> DataFrame:
    """Add each month's ``naive`` forecast, ``level`` and features, using only earlier months.

    Values are first clipped to a range around their trailing median, because one misplaced decimal
    point would distort years of rolling averages. Features are deviations from the level.
    """
    window = series_window("month_no")
    clipped = F.col("tamed")
    level = F.col("level")
    seasonal_window = Window.partitionBy("series_id", F.col("month_no") % 12).orderBy(
        "month_no"
    )
    prior_years = seasonal_window.rowsBetween(Window.unboundedPreceding, -1)

    def quantile(q: float) -> Column:
        return F.get("recent", F.round(q * (F.size("recent") - 1)).cast("int"))

    recent_values = F.collect_list("value").over(
        window.rangeBetween(1 - _LOOKBACK_MONTHS, 0)
    )
    iqr = quantile(0.75) - quantile(0.25)
    deviation = clipped - level
    seasonal_effect = F.sum(deviation).over(prior_years) / (
        F.count(deviation).over(prior_years) + 1
    )
    return (
        monthly_df.withColumn("recent", F.sort_array(recent_values))
        .select(*monthly_df.columns, quantile(0.5).alias("median"), iqr.alias("spread"))
        .withColumn(
            "tamed",
            _clip_outliers(F.col("value"), F.col("median"), _OUTLIER_CLIP_SPREADS),
        )
        .withColumn(
            "level", F.avg(clipped).over(window.rangeBetween(-_LOOKBACK_MONTHS, -1))
        )
        .withColumn("season", seasonal_effect)
        .withColumns(
            {
                "naive": lag_by_periods("value", 1),
                "one_back": lag_by_periods("tamed", 1) - level,
                "two_back": lag_by_periods("tamed", 2) - level,
                "season_one_back": lag_by_periods("season", 1),
            }
        )
        .filter(F.col("naive").isNotNull())
        .fillna(0.0, list(FEATURES))
    )


def _clip_outliers(
    value: Column, centre: Column | float, iqr_multiplier: float
) -> Column:
    max_deviation = iqr_multiplier * F.col("spread")
    return clamp(value, centre - max_deviation, centre + max_deviation)


def train_pooled(features: DataFrame) -> dict[str, float]:
    """Fit one least-squares model across all series, scaling each by its interquartile range.

    Spark aggregates the normal equations. The coefficients are rounded so that they do not depend
    on floating-point summation order.
    """
    terms = [*map(F.col, FEATURES), F.col("tamed") - F.col("level")]
    scaled_terms = [
        _clip_outliers(term, 0.0, _LEVERAGE_CLIP_SPREADS) / F.col("spread")
        for term in terms
    ]
    valid_df = features.filter(finite_or_null(F.col("spread")) > 0)
    train_df = valid_df.select(*scaled_terms).toDF(*FEATURES, "goal")
    products = [
        F.sum(F.col(left) * F.col(right))
        for left in FEATURES
        for right in train_df.columns
    ]
    sums = np.nan_to_num(np.array(train_df.agg(*products).first(), float)).reshape(
        len(FEATURES), -1
    )
    coefficients = np.linalg.lstsq(sums[:, :-1], sums[:, -1])[0]
    return dict(zip(FEATURES, coefficients.round(6).tolist()))


def forecast_pooled(features: DataFrame, model: Table) -> DataFrame:
    """Return one-month-ahead forecasts using the coefficients saved in ``model``."""
    coefficients = model.read().first().asDict()
    forecast = sum(
        (F.col(name) * weight for name, weight in coefficients.items()), F.col("level")
    )
    return features.select(
        "series_id",
        month_start().alias("month_start"),
        F.col("value").alias("actual"),
        "naive",
        F.coalesce(finite_or_null(forecast), "naive").alias("forecast"),
    )


def backtest_pooled(
    monthly_df: DataFrame, test_start: date, model: Table, report: Table
) -> DataFrame:
    """Train on the months before ``test_start``, save the model, and forecast the remaining months.

    Writes the median absolute errors of the model and the naive last-value baseline to ``report``.
    """
    features = materialize(build_pooled_features(monthly_df))
    is_test = F.col("month_no") >= date_to_month_no(test_start)
    coefficients = train_pooled(features.filter(~is_test))
    model.replace(create_single_row_df(monthly_df.sparkSession, coefficients))

    forecasts = forecast_pooled(features.filter(is_test), model)
    error_metrics = [
        F.percentile_approx(F.abs(F.col(name) - F.col("actual")), 0.5).alias(
            f"{name}_median_error"
        )
        for name in ("forecast", "naive")
    ]
    report.replace(forecasts.agg(*error_metrics))
    log.info("backtest from %s: %s", test_start, report.read().first().asDict())
    return forecasts
