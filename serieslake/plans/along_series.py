"""Per-series queries for changes, moving windows and gap filling."""

from pyspark.sql import DataFrame, SparkSession

from serieslake.operators import calendars, windows
from serieslake.operators.conform import get_monthly_values, get_current_observations
from serieslake.plans.common import (
    LEVEL_UNITS,
    WITH_MONTHS,
    WITH_OBSERVATIONS,
    read_filtered_bronze,
)
from serieslake.sources.inputs import Inputs

BASE_YEAR = 2020


def observation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each observation's absolute and percent change from the previous one."""
    return windows.compute_changes(
        get_current_observations(Inputs(spark, data_dir).bronze)
    )


OBSERVATION_CHANGES_SQL = f"""{WITH_OBSERVATIONS}
SELECT series_id, obs_date, value, lag(obs_date) OVER w AS previous_date,
    value - lag(value) OVER w AS abs_change,
    100 * abs_change / nullif(lag(value) OVER w, 0) AS pct_change
FROM obs WINDOW w AS (PARTITION BY series_id ORDER BY obs_date)
"""


def moving_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing means over 21 observations and over 30 days."""
    return windows.compute_moving_means(
        get_current_observations(Inputs(spark, data_dir).bronze)
    )


MOVING_MEANS_SQL = f"""{WITH_OBSERVATIONS}
SELECT series_id, obs_date, value, avg(value) OVER last_rows AS mean_21_obs,
    avg(value) OVER last_days AS mean_30_days, count(*) OVER last_days AS n_30_days
FROM obs
WINDOW last_rows AS (PARTITION BY series_id ORDER BY obs_date ROWS 20 PRECEDING),
    last_days AS (PARTITION BY series_id ORDER BY obs_date RANGE INTERVAL 29 DAYS PRECEDING)
"""


def business_day_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill daily and weekly series to every business day."""
    inputs = Inputs(spark, data_dir)
    observations = get_current_observations(
        read_filtered_bronze(inputs, periodicity=["D", "W"])
    )
    return calendars.fill_business_days(observations, inputs.holidays)


BUSINESS_DAY_FILL_SQL = f"""{WITH_OBSERVATIONS},
days AS (
    SELECT series_id, unnest(
        generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS business_day
    FROM obs JOIN series_catalog USING (series_id)
    WHERE periodicity IN ('D', 'W') GROUP BY series_id)
SELECT d.series_id, business_day, value, obs_date AS source_date,
    obs_date < business_day AS is_filled
FROM days d ASOF JOIN obs o ON o.series_id = d.series_id AND business_day >= obs_date
WHERE isodow(business_day) <= 5 AND business_day NOT IN (SELECT holiday_date FROM holidays)
"""


def monthly_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all series to monthly frequency and linearly interpolate the gaps."""
    return calendars.interpolate_months(
        get_monthly_values(Inputs(spark, data_dir).bronze)
    )


MONTHLY_INTERPOLATION_SQL = f"""{WITH_MONTHS},
grid AS (
    SELECT series_id, unnest(
        generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS day
    FROM months GROUP BY series_id)
SELECT g.series_id, day AS month_start,
    a.value + (b.value - a.value) * date_diff('month', a.month_start, day)
        / greatest(date_diff('month', a.month_start, b.month_start), 1) AS value,
    a.month_start < day AS is_interpolated
FROM grid g
ASOF JOIN months a ON a.series_id = g.series_id AND day >= a.month_start
ASOF JOIN months b ON b.series_id = g.series_id AND day <= b.month_start
"""


def rebase_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase index, price, money and count series so that their 2020 mean is 100."""
    levels = get_current_observations(
        read_filtered_bronze(Inputs(spark, data_dir), unit=LEVEL_UNITS)
    )
    return windows.rebase(levels, BASE_YEAR)


REBASE_SERIES_SQL = f"""{WITH_OBSERVATIONS}
SELECT series_id, obs_date, value, CASE WHEN base >= 1e-9 THEN 100 * value / base END AS rebased
FROM obs JOIN series_catalog USING (series_id)
LEFT JOIN (
    SELECT series_id, avg(value) AS base FROM obs WHERE year(obs_date) = {BASE_YEAR} GROUP BY ALL
) USING (series_id)
WHERE unit IN {LEVEL_UNITS}
"""


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log returns, 21-period rolling volatility and drawdown for price series."""
    return windows.compute_price_risk(
        get_current_observations(
            read_filtered_bronze(Inputs(spark, data_dir), unit=["price"])
        )
    )


ROLLING_VOLATILITY_SQL = f"""{WITH_OBSERVATIONS},
moves AS (
    SELECT series_id, obs_date, ln(value / lag(value) OVER w) AS log_return,
        value / max(value) OVER w - 1 AS drawdown
    FROM obs JOIN series_catalog USING (series_id) WHERE unit = 'price' AND value > 0
    WINDOW w AS (PARTITION BY series_id ORDER BY obs_date))
SELECT series_id, obs_date, log_return,
    CASE WHEN count(log_return) OVER w = 21 THEN stddev_samp(log_return) OVER w
    END AS volatility_21, drawdown
FROM moves WINDOW w AS (PARTITION BY series_id ORDER BY obs_date ROWS 20 PRECEDING)
"""


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving-average trend and seasonally adjusted values of monthly series."""
    monthly = get_monthly_values(
        read_filtered_bronze(Inputs(spark, data_dir), periodicity=["M"])
    )
    return windows.classical_decomposition(monthly)


SEASONAL_ADJUSTMENT_SQL = f"""{WITH_MONTHS},
trends AS (
    SELECT series_id, month_start, value, month(month_start) AS month_of_year,
        CASE WHEN count(*) = 13 THEN sum(nearby / if(apart = 6, 24, 12)) END AS trend
    FROM (
        SELECT m.*, n.value AS nearby,
            abs(date_diff('month', m.month_start, n.month_start)) AS apart
        FROM months m JOIN months n USING (series_id) JOIN series_catalog USING (series_id)
        WHERE periodicity = 'M' AND apart <= 6)
    GROUP BY series_id, month_start, value),
effects AS (SELECT series_id, month_of_year, avg(value - trend) AS effect FROM trends GROUP BY ALL),
seasons AS (
    SELECT series_id, month_of_year,
        CASE WHEN count(effect) OVER w = 12 THEN effect - avg(effect) OVER w END AS seasonal
    FROM effects WINDOW w AS (PARTITION BY series_id))
SELECT series_id, month_start, value, trend, seasonal, value - seasonal AS adjusted
FROM trends JOIN seasons USING (series_id, month_of_year)
"""
