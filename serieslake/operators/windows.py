"""Time series metrics computed with window functions partitioned by series.

All functions expect one row per series and date or month, as produced by ``operators.conform``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from serieslake.functions.dates import month_start
from serieslake.operators.conform import series_window
from serieslake.operators.periods import NEAR_ZERO


def compute_changes(
    observations: DataFrame, periods: int = 1, keys: Sequence[str] = ("series_id",)
) -> DataFrame:
    """Compute the absolute and percent change from the observation ``periods`` rows earlier."""
    window = series_window(keys=keys)
    previous_value = F.lag("value", periods).over(window)
    change = F.col("value") - previous_value
    return observations.select(
        *keys,
        "obs_date",
        "value",
        F.lag("obs_date", periods).over(window).alias("previous_date"),
        change.alias("abs_change"),
        F.try_divide(100 * change, previous_value).alias("pct_change"),
    )


def compute_moving_means(
    observations: DataFrame,
    rows: int = 21,
    days: int = 30,
    keys: Sequence[str] = ("series_id",),
) -> DataFrame:
    """Compute trailing means over the last ``rows`` observations and ``days`` calendar days.

    The two differ because series skip weekends and holidays. Partial windows are included.
    """
    window = series_window("day_no", keys)
    row_window = window.rowsBetween(1 - rows, 0)
    day_window = window.rangeBetween(1 - days, 0)
    return observations.withColumn("day_no", F.unix_date("obs_date")).select(
        *keys,
        "obs_date",
        "value",
        F.avg("value").over(row_window).alias(f"mean_{rows}_obs"),
        F.avg("value").over(day_window).alias(f"mean_{days}_days"),
        F.count("*").over(day_window).alias(f"n_{days}_days"),
    )


def rebase(observations: DataFrame, base_year: int) -> DataFrame:
    """Scale each series so that its mean in ``base_year`` is 100, where that mean is positive."""
    base_year_value = F.when(F.year("obs_date") == base_year, F.col("value"))
    base_mean = F.avg(base_year_value).over(Window.partitionBy("series_id"))
    rebased = F.when(base_mean >= NEAR_ZERO, 100 * F.col("value") / base_mean)
    return observations.select(
        "series_id", "obs_date", "value", rebased.alias("rebased")
    )


def compute_price_risk(observations: DataFrame, n_returns: int = 21) -> DataFrame:
    """Compute log returns, rolling volatility and drawdown from positive prices."""
    window, price = series_window(), F.col("value")
    rolling_window = window.rowsBetween(1 - n_returns, 0)
    is_full_window = F.row_number().over(window) > n_returns
    peak = F.max(price).over(window.rowsBetween(Window.unboundedPreceding, 0))
    return (
        observations.filter(price > 0)
        .withColumn("log_return", F.log(price / F.lag(price).over(window)))
        .select(
            "series_id",
            "obs_date",
            "log_return",
            F.when(is_full_window, F.stddev("log_return").over(rolling_window)).alias(
                f"volatility_{n_returns}"
            ),
            (price / peak - 1).alias("drawdown"),
        )
    )


def classical_decomposition(monthly: DataFrame) -> DataFrame:
    """Decompose each series additively into a centred 2x12 moving average and 12 monthly effects.

    A series too short to estimate all 12 effects keeps its trend but is not seasonally adjusted.
    """
    window = series_window("month_no")
    value = F.col("value")
    window_13m = window.rangeBetween(-6, 6)
    window_11m = window.rangeBetween(-5, 5)
    centred_mean = (F.sum(value).over(window_13m) + F.sum(value).over(window_11m)) / 24

    month_of_year_window = Window.partitionBy("series_id", "month_of_year")
    full_series_window = Window.partitionBy("series_id")
    deduplicated_effect = F.when(F.col("is_first_of_its_month"), F.col("effect"))
    seasonal = F.when(
        F.count(deduplicated_effect).over(full_series_window) == 12,
        F.col("effect") - F.avg(deduplicated_effect).over(full_series_window),
    )
    return (
        monthly.withColumn(
            "trend", F.when(F.count("*").over(window_13m) == 13, centred_mean)
        )
        .withColumn("month_of_year", F.col("month_no") % 12)
        .withColumns(
            {
                "effect": F.avg(value - F.col("trend")).over(month_of_year_window),
                "is_first_of_its_month": F.col("month_no")
                == F.min("month_no").over(month_of_year_window),
            }
        )
        .withColumn("seasonal", seasonal)
        .select(
            "series_id",
            month_start().alias("month_start"),
            value,
            "trend",
            "seasonal",
            (value - F.col("seasonal")).alias("adjusted"),
        )
    )
