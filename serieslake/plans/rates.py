"""Rate changes, cycles and compounding for series quoted in percent."""

from pyspark.sql import DataFrame, SparkSession

from serieslake.operators import rates
from serieslake.operators.conform import get_monthly_values, get_current_observations
from serieslake.operators.skew import lookup_join
from serieslake.plans.common import WITH_MONTHS, WITH_OBSERVATIONS, read_filtered_bronze
from serieslake.sources.inputs import Inputs


def rate_plateaus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each daily rate series into runs of consecutive equal values."""
    return rates.find_plateaus(
        get_current_observations(
            read_filtered_bronze(Inputs(spark, data_dir), unit=["pct_day"])
        )
    )


RATE_PLATEAUS_SQL = f"""{WITH_OBSERVATIONS},
runs AS (
    SELECT obs.*, row_number() OVER (PARTITION BY series_id ORDER BY obs_date)
        - row_number() OVER (PARTITION BY series_id, value ORDER BY obs_date) AS run
    FROM obs JOIN series_catalog USING (series_id) WHERE unit = 'pct_day')
SELECT series_id, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*) AS n_obs, value,
    value - lag(value) OVER (PARTITION BY series_id ORDER BY min(obs_date)) AS step
FROM runs GROUP BY series_id, value, run
"""


def rate_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tightening and easing cycles of each daily rate from its month-end values."""
    return rates.find_cycles(
        get_monthly_values(
            read_filtered_bronze(Inputs(spark, data_dir), unit=["pct_day"])
        )
    )


RATE_CYCLES_SQL = f"""{WITH_MONTHS},
moves AS (
    SELECT months.*, lag(value) OVER (PARTITION BY series_id ORDER BY month_start) AS earlier,
        if(value > earlier, 'up', 'down') AS direction
    FROM months JOIN series_catalog USING (series_id) WHERE unit = 'pct_day'
    QUALIFY value <> earlier),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY month_start)
        - row_number() OVER (PARTITION BY series_id, direction ORDER BY month_start) AS run
    FROM moves)
SELECT series_id, min(month_start) AS first_month, max(month_start) AS last_month, direction,
    count(*) AS n_moves, arg_min(earlier, month_start) AS from_value,
    arg_max(value, month_start) AS to_value
FROM runs GROUP BY series_id, direction, run
"""


def compound_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound daily rates into monthly, year-to-date and annualized (252 business days) rates."""
    return rates.compound_daily(
        get_current_observations(
            read_filtered_bronze(Inputs(spark, data_dir), unit=["pct_day"])
        )
    )


COMPOUND_DAILY_RATES_SQL = f"""{WITH_OBSERVATIONS},
factors AS (
    SELECT series_id, date_trunc('month', obs_date)::DATE AS month_start, count(*) AS n_obs,
        product(1 + value / 100) AS factor
    FROM obs JOIN series_catalog USING (series_id)
    WHERE unit = 'pct_day' AND value > -100 GROUP BY ALL)
SELECT series_id, month_start, n_obs, 100 * (factor - 1) AS month_pct,
    100 * (pow(factor, 252 / n_obs) - 1) AS annualized_pct,
    100 * (product(factor) OVER w - 1) AS ytd_pct
FROM factors WINDOW w AS (PARTITION BY series_id, year(month_start) ORDER BY month_start)
"""


def twelve_month_accumulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound monthly rates, such as inflation, into a trailing 12-month rate and an index."""
    monthly_values = get_monthly_values(
        read_filtered_bronze(Inputs(spark, data_dir), unit=["pct_month"])
    )
    return rates.compound_monthly(monthly_values)


TWELVE_MONTH_ACCUMULATION_SQL = f"""{WITH_MONTHS}
SELECT series_id, month_start, value,
    CASE WHEN count(*) OVER recent = 12 THEN 100 * (product(1 + value / 100) OVER recent - 1)
    END AS accumulated_12m,
    100 * product(1 + value / 100) OVER so_far AS chained_index
FROM months JOIN series_catalog USING (series_id) WHERE unit = 'pct_month' AND value > -100
WINDOW so_far AS (PARTITION BY series_id ORDER BY month_start),
    recent AS (PARTITION BY series_id ORDER BY month_start RANGE INTERVAL 11 MONTHS PRECEDING)
"""


def real_interest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound each daily rate over twelve months and adjust for inflation over the same period."""
    inputs = Inputs(spark, data_dir)
    daily_rate_ids = inputs.catalog.filter("unit = 'pct_day'").select("series_id")
    rate_deflator_pairs = daily_rate_ids.join(inputs.deflators, "series_id", "left")
    required_ids = daily_rate_ids.union(
        rate_deflator_pairs.select("deflator_id")
    ).distinct()
    bronze = lookup_join(inputs.bronze, required_ids, ["series_id"], "left_semi")
    return rates.compute_real_rates(
        get_current_observations(bronze), rate_deflator_pairs
    )


REAL_INTEREST_RATES_SQL = f"""{WITH_OBSERVATIONS},
factors AS (
    SELECT series_id, date_trunc('month', obs_date)::DATE AS month_start,
        product(1 + value / 100) AS of_days, arg_max(1 + value / 100, obs_date) AS closing
    FROM obs WHERE value > -100 GROUP BY ALL),
years AS (
    SELECT series_id, month_start,
        CASE WHEN count(*) OVER w = 12 THEN product(of_days) OVER w END AS earned,
        CASE WHEN count(*) OVER w = 12 THEN product(closing) OVER w END AS inflated
    FROM factors
    WINDOW w AS (PARTITION BY series_id ORDER BY month_start RANGE INTERVAL 11 MONTHS PRECEDING))
SELECT r.series_id, r.month_start, deflator_id, 100 * (r.earned - 1) AS nominal_pct,
    100 * (p.inflated - 1) AS inflation_pct, 100 * (r.earned / p.inflated - 1) AS real_pct
FROM years r JOIN series_catalog USING (series_id) LEFT JOIN series_deflators USING (series_id)
LEFT JOIN years p ON p.series_id = deflator_id AND p.month_start = r.month_start
WHERE unit = 'pct_day'
"""
