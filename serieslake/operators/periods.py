"""Aggregations by calendar period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from serieslake.functions.dates import month_no, month_start
from serieslake.operators.conform import series_window, lag_by_periods
from serieslake.operators.frames import repartition_by_keys

GRAINS = ("week", "month", "quarter", "year")
NEAR_ZERO = 1e-9


def compute_annual_mean(
    df: DataFrame,
    keys: Sequence[str] = ("series_id",),
    date_col: str = "data",
    value_col: str = "valor",
    year_name: str = "ano",
    mean_name: str = "media_valor",
    count_name: str | None = None,
) -> DataFrame:
    """Compute the unweighted mean per key and calendar year of a batch or streaming DataFrame.

    Dates are not deduplicated. Null values are skipped, NaN and infinities propagate, and rows
    with a null date are grouped under a null year. ``count_name`` adds a row count.
    """
    count_aggs = [F.count("*").alias(count_name)] if count_name else []
    by_year = df.groupBy(*keys, F.year(date_col).alias(year_name))
    return by_year.agg(*count_aggs, F.avg(value_col).alias(mean_name))


def with_obs_year(df: DataFrame) -> DataFrame:
    """Add the ``obs_year`` column used to group and partition observations."""
    return df.withColumn("obs_year", F.year("obs_date"))


def group_by_series_and_year(observations: DataFrame) -> GroupedData:
    """Group observations by ``series_id`` and ``obs_year``; each group has at most 366 rows."""
    return with_obs_year(observations).groupBy("series_id", "obs_year")


def count_and_mean() -> tuple[Column, Column]:
    """Return the ``n_obs`` and ``mean_value`` aggregate expressions."""
    return F.count("*").alias("n_obs"), F.avg("value").alias("mean_value")


def compute_series_annual_means(observations: DataFrame) -> DataFrame:
    """Compute ``n_obs`` and ``mean_value`` per series and year."""
    return group_by_series_and_year(observations).agg(*count_and_mean())


def period_means(
    observations: DataFrame,
    grains: Sequence[str] = GRAINS,
    keys: Sequence[str] = ("series_id",),
) -> DataFrame:
    """Compute the count and mean per period for all grains in one pass. Weeks start on Monday."""
    if not grains or not set(grains) <= set(GRAINS):
        raise ValueError(f"grains must be among {GRAINS}")
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            F.trunc("obs_date", grain).alias("period_start"),
        )
        for grain in grains
    ]
    # Repartition before exploding so each row is shuffled once rather than once per grain.
    df = repartition_by_keys(observations, *keys) if keys else observations
    df = df.select(*keys, "value", F.inline(F.array(*periods)))
    return df.groupBy(*keys, "grain", "period_start").agg(*count_and_mean())


def annual_changes(observations: DataFrame) -> DataFrame:
    """Compute annual means with their absolute and percent change from the prior calendar year."""
    previous_mean = lag_by_periods("mean_value", 1, "obs_year")
    change = F.col("mean_value") - previous_mean
    return compute_series_annual_means(
        repartition_by_keys(observations, "series_id")
    ).select(
        "series_id",
        "obs_year",
        "mean_value",
        change.alias("abs_change"),
        F.when(F.abs(previous_mean) > NEAR_ZERO, 100 * change / previous_mean).alias(
            "pct_change"
        ),
    )


def build_monthly_dashboard(observations: DataFrame) -> DataFrame:
    """Compute monthly means, their 1- and 12-month changes and a trailing 12-month mean."""
    by_month = observations.groupBy("series_id", month_no("obs_date").alias("month_no"))
    mean = F.col("mean_value")
    return by_month.agg(*count_and_mean()).select(
        "series_id",
        month_start().alias("month_start"),
        "n_obs",
        mean,
        (mean - lag_by_periods("mean_value", 1)).alias("change_1m"),
        (mean - lag_by_periods("mean_value", 12)).alias("change_12m"),
        F.avg(mean)
        .over(series_window("month_no").rangeBetween(-11, 0))
        .alias("mean_12m"),
    )


def quarterly_bars(observations: DataFrame) -> DataFrame:
    """Compute the open, high, low, close and total per series and quarter."""
    quarter = F.trunc("obs_date", "quarter").alias("quarter_start")
    return observations.groupBy("series_id", quarter).agg(
        F.min_by("value", "obs_date").alias("open_value"),
        F.max("value").alias("high_value"),
        F.min("value").alias("low_value"),
        F.max_by("value", "obs_date").alias("close_value"),
        F.max("obs_date").alias("close_date"),
        F.sum("value").alias("total"),
        F.count("*").alias("n_obs"),
    )


def time_weighted_annual_mean(observations: DataFrame) -> DataFrame:
    """Compute annual means, weighting each value by the days until the next observation."""
    day_before_next = F.date_sub(F.lead("obs_date").over(series_window()), 1)
    intervals = observations.withColumn(
        "last_day", F.coalesce(day_before_next, "obs_date")
    )
    years = F.explode(F.sequence(F.year("obs_date"), F.year("last_day")))
    first_in_year = F.greatest("obs_date", F.make_date("obs_year", F.lit(1), F.lit(1)))
    last_in_year = F.least("last_day", F.make_date("obs_year", F.lit(12), F.lit(31)))
    n_days = F.datediff(last_in_year, first_in_year) + 1
    return (
        intervals.withColumn("obs_year", years)
        .groupBy("series_id", "obs_year")
        .agg(
            F.sum(n_days).alias("n_days"),
            (F.sum(n_days * F.col("value")) / F.sum(n_days)).alias("weighted_mean"),
        )
    )


def compute_annual_distribution(observations: DataFrame) -> DataFrame:
    """Compute exact quartiles and the sample standard deviation per series and year."""
    quartiles = F.percentile("value", [0.25, 0.5, 0.75])
    is_constant = (F.count("*") > 1) & (F.min("value") == F.max("value"))
    return group_by_series_and_year(observations).agg(
        F.count("*").alias("n_obs"),
        *(quartiles[i].alias(name) for i, name in enumerate(["p25", "p50", "p75"])),
        F.when(is_constant, 0.0).otherwise(F.stddev_samp("value")).alias("std_value"),
    )


def pivot_year_by_month(observations: DataFrame) -> DataFrame:
    """Pivot monthly means into columns ``m01`` to ``m12``, with one row per series and year."""
    monthly_means = [
        F.avg(F.when(F.month("obs_date") == month, F.col("value"))).alias(
            f"m{month:02d}"
        )
        for month in range(1, 13)
    ]
    return group_by_series_and_year(observations).agg(
        *monthly_means, F.avg("value").alias("year_mean")
    )
