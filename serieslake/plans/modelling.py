"""Smoothing, segmentation, forecasting and other model-based queries."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from serieslake.models import (
    clusters,
    factors,
    forecasting,
    neighbours,
    nowcast,
    risk,
    robust,
    seasonal,
    smoothing,
)
from serieslake.models.profiles import build_profiles
from serieslake.operators.conform import (
    compute_monthly_changes,
    get_monthly_values,
    get_current_observations,
)
from serieslake.plans.common import RUN_DATE, WITH_MONTHS, read_filtered_bronze
from serieslake.sources.inputs import Inputs
from serieslake.sources.lake import Lake

FORECAST_TEST_FROM = date(2022, 1, 1)
RISK_TEST_FROM = datetime(2025, 7, 1)


def _build_profiles(inputs: Inputs) -> DataFrame:
    return build_profiles(compute_monthly_changes(get_monthly_values(inputs.bronze)))


def exponential_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Holt-smoothed level, slope and one-step forecast for each observation."""
    return smoothing.holt_smooth(
        get_current_observations(Inputs(spark, data_dir).bronze)
    )


def trend_and_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each monthly series into trend and cycle with the Hodrick-Prescott filter."""
    monthly_values = get_monthly_values(
        read_filtered_bronze(Inputs(spark, data_dir), periodicity=["M"])
    )
    return smoothing.hodrick_prescott_filter(monthly_values)


def clipped_annual_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual means after iterative sigma clipping at three standard deviations."""
    return robust.compute_clipped_annual_means(
        get_current_observations(Inputs(spark, data_dir).bronze)
    )


def level_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each rate series at level shifts into regimes of at least one year."""
    rates = read_filtered_bronze(Inputs(spark, data_dir), unit=["pct_day", "pct_month"])
    return robust.detect_level_regimes(get_monthly_values(rates))


def autoregressive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each monthly series twelve months ahead with a per-series AR(1) model."""
    monthly_values = get_monthly_values(
        read_filtered_bronze(Inputs(spark, data_dir), periodicity=["M"])
    )
    return forecasting.forecast_autoregressive(monthly_values)


AUTOREGRESSIVE_FORECAST_SQL = f"""{WITH_MONTHS},
fits AS (
    SELECT m.series_id, 0 AS horizon, max(m.month_start) AS month_start,
        arg_max(m.value, m.month_start) AS forecast,
        regr_intercept(m.value, p.value) AS intercept, regr_slope(m.value, p.value) AS coefficient
    FROM months m JOIN series_catalog USING (series_id)
    LEFT JOIN months p
        ON p.series_id = m.series_id AND p.month_start = m.month_start - INTERVAL 1 MONTH
    WHERE periodicity = 'M' GROUP BY m.series_id
    HAVING count(p.value) >= 24 AND min(p.value) < max(p.value)),
steps AS (
    FROM fits UNION ALL
    SELECT series_id, horizon + 1, (month_start + INTERVAL 1 MONTH)::DATE,
        intercept + coefficient * forecast, intercept, coefficient
    FROM steps WHERE horizon < 12)
SELECT * FROM steps WHERE horizon > 0
"""


def pooled_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one pooled model on pre-2022 monthly rates and backtest its month-ahead forecasts."""
    monthly_values = get_monthly_values(
        read_filtered_bronze(Inputs(spark, data_dir), unit=["pct_month"])
    )
    lake = Lake.scratch(spark)
    model_table = lake.table("pooled_forecast_model")
    report_table = lake.table("pooled_forecast_report")
    return forecasting.backtest_pooled(
        monthly_values, FORECAST_TEST_FROM, model_table, report_table
    )


def approx_similar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' five approximate nearest neighbours in the lake by monthly changes."""
    report_table = Lake.scratch(spark).table("similar_series_report")
    return neighbours.find_similar_series(
        _build_profiles(Inputs(spark, data_dir)), report=report_table
    )


def series_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all series into eight clusters by their monthly change profiles."""
    centroids_table = Lake.scratch(spark).table("cluster_centres")
    return clusters.cluster_profiles(
        _build_profiles(Inputs(spark, data_dir)), centroids_table
    )


def common_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the leading common factor from the monthly changes of each theme's series."""
    inputs = Inputs(spark, data_dir)
    return factors.theme_factors(_build_profiles(inputs), inputs.catalog)


def revision_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each observation's revision probability as of ingestion, from mid-2025 onwards."""
    inputs = Inputs(spark, data_dir)
    return risk.backtest(
        Lake.scratch(spark), inputs.bronze, inputs.catalog, RISK_TEST_FROM
    )


def model_seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove time-varying seasonality and calendar effects from monthly and quarterly series."""
    inputs = Inputs(spark, data_dir)
    monthly_values = get_monthly_values(
        read_filtered_bronze(inputs, periodicity=list(seasonal.MONTHS_PER_PERIOD))
    )
    return seasonal.seasonally_adjust(monthly_values, inputs.catalog, inputs.holidays)


def mixed_frequency_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast each quarterly series and attribute updates to loads of higher-frequency series."""
    inputs = Inputs(spark, data_dir)
    end_of_run_date = datetime.combine(RUN_DATE + timedelta(1), time())
    return nowcast.nowcast(inputs.bronze, inputs.catalog, end_of_run_date)
