"""Step changes, cycles and compounding for interest and inflation rates.

Rates are compounded as sums of logarithms to preserve precision for rates near zero.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serieslake.functions.dates import month_no, month_start
from serieslake.operators.conform import series_window
from serieslake.operators.frames import repartition_by_keys
from serieslake.operators.skew import lookup_join
from serieslake.session import materialize

BUSINESS_DAYS_PER_YEAR = 252


def with_log_growth(rates: DataFrame) -> DataFrame:
    """Add the ``log_growth`` of each percent rate, dropping losses of 100% or more."""
    rate = F.col("value")
    return rates.filter(rate > -100).withColumn("log_growth", F.log1p(rate / 100))


def _log_growth_to_percent(log_growth: Column) -> Column:
    return 100 * F.expm1(log_growth)


def _with_run_no(df: DataFrame, column: str, order_by: str) -> DataFrame:
    """Number each series' runs of consecutive equal values in ``column`` (gaps and islands)."""
    window = series_window(order_by)
    starts_run = ~F.col(column).eqNullSafe(F.lag(column).over(window))
    run_no = F.count_if("starts_run").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumn("starts_run", starts_run).withColumn("run_no", run_no)


def find_plateaus(observations: DataFrame) -> DataFrame:
    """Find each series' constant-value runs, with the step change from the previous run."""
    step = F.col("value") - F.lag("value").over(series_window("run_no"))
    return (
        _with_run_no(observations, "value", "obs_date")
        .groupBy("series_id", "run_no")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            F.count("*").alias("n_obs"),
            F.max("value").alias("value"),
        )
        .withColumn("step", step)
        .drop("run_no")
    )


def find_cycles(monthly_values: DataFrame) -> DataFrame:
    """Find runs of monthly changes in the same direction; unchanged months do not end a run."""
    changes = (
        monthly_values.withColumn(
            "before", F.lag("value").over(series_window("month_no"))
        )
        .filter("value != before")
        .withColumn(
            "direction",
            F.when(F.col("value") > F.col("before"), "up").otherwise("down"),
        )
    )
    return (
        _with_run_no(changes, "direction", "month_no")
        .groupBy("series_id", "run_no")
        .agg(
            month_start(F.min("month_no")).alias("first_month"),
            month_start(F.max("month_no")).alias("last_month"),
            F.max("direction").alias("direction"),
            F.count("*").alias("n_moves"),
            F.min_by("before", "month_no").alias("from_value"),
            F.max_by("value", "month_no").alias("to_value"),
        )
        .drop("run_no")
    )


def compound_daily(observations: DataFrame) -> DataFrame:
    """Compound daily percent rates into monthly, annualized and year-to-date rates."""
    growth = F.col("log_growth")
    ytd_window = Window.partitionBy("series_id", F.year("month_start")).orderBy(
        "month_start"
    )
    return (
        with_log_growth(observations)
        .groupBy("series_id", F.trunc("obs_date", "month").alias("month_start"))
        .agg(F.count("*").alias("n_obs"), F.sum(growth).alias("log_growth"))
        .select(
            "series_id",
            "month_start",
            "n_obs",
            _log_growth_to_percent(growth).alias("month_pct"),
            _log_growth_to_percent(
                growth * BUSINESS_DAYS_PER_YEAR / F.col("n_obs")
            ).alias("annualized_pct"),
            _log_growth_to_percent(F.sum(growth).over(ytd_window)).alias("ytd_pct"),
        )
    )


def _trailing_twelve_month_sum(growth_col: str) -> Column:
    """Sum the current and previous 11 months, returning null if any month is missing."""
    window = series_window("month_no").rangeBetween(-11, 0)
    return F.when(F.count("*").over(window) == 12, F.sum(growth_col).over(window))


def compute_real_rates(observations: DataFrame, rate_series: DataFrame) -> DataFrame:
    """Compute trailing 12-month nominal and inflation-adjusted returns from daily rates.

    ``rate_series`` maps each rate's ``series_id`` to an optional ``deflator_id``, a monthly percent
    inflation series. Rates compound over all their days; deflators use each month's last value.
    """
    growth = F.col("log_growth")
    trailing_growth = materialize(
        with_log_growth(repartition_by_keys(observations, "series_id"))
        .groupBy("series_id", month_no("obs_date").alias("month_no"))
        .agg(
            F.sum(growth).alias("nominal"),
            F.max_by(growth, "obs_date").alias("inflation"),
        )
        .withColumns(
            {
                name: _trailing_twelve_month_sum(name)
                for name in ("nominal", "inflation")
            }
        )
    )
    inflation = trailing_growth.selectExpr(
        "series_id AS deflator_id", "month_no", "inflation"
    ).join(rate_series.select("deflator_id").distinct(), "deflator_id", "left_semi")
    nominal = trailing_growth.drop("inflation").join(rate_series, "series_id")
    return lookup_join(nominal, inflation, ["deflator_id", "month_no"]).select(
        "series_id",
        month_start().alias("month_start"),
        "deflator_id",
        _log_growth_to_percent(F.col("nominal")).alias("nominal_pct"),
        _log_growth_to_percent(F.col("inflation")).alias("inflation_pct"),
        _log_growth_to_percent(F.col("nominal") - F.col("inflation")).alias("real_pct"),
    )


def compound_monthly(monthly_rates: DataFrame) -> DataFrame:
    """Compound monthly percent rates over full 12-month windows and into a base-100 index."""
    window = series_window("month_no")
    total_growth = F.sum("log_growth")
    accumulated = _log_growth_to_percent(_trailing_twelve_month_sum("log_growth"))
    return with_log_growth(monthly_rates).select(
        "series_id",
        month_start().alias("month_start"),
        "value",
        accumulated.alias("accumulated_12m"),
        (100 * F.exp(total_growth.over(window))).alias("chained_index"),
    )
