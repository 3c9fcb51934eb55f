"""Weekly, monthly, quarterly and annual aggregates for each series."""

from pyspark.sql import DataFrame, SparkSession

from serieslake.jobs.serving import ask
from serieslake.operators import calendars, periods
from serieslake.operators.conform import get_current_observations
from serieslake.operators.frames import repartition_by_keys
from serieslake.plans.common import WITH_OBSERVATIONS, stored
from serieslake.sources.inputs import Inputs


def period_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly, monthly, quarterly and annual means in one table."""
    return periods.period_means(
        get_current_observations(Inputs(spark, data_dir).bronze)
    )


PERIOD_MEANS_SQL = f"""{WITH_OBSERVATIONS}
SELECT series_id, grain, date_trunc(grain, obs_date)::DATE AS period_start,
    count(*) AS n_obs, avg(value) AS mean_value
FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain FROM obs) GROUP BY ALL
"""


def annual_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in each annual mean."""
    return periods.annual_changes(
        get_current_observations(Inputs(spark, data_dir).bronze)
    )


ANNUAL_CHANGES_SQL = f"""{WITH_OBSERVATIONS},
years AS (
    SELECT series_id, year(obs_date)::INT AS obs_year, avg(value) AS mean_value
    FROM obs GROUP BY ALL)
SELECT y.*, y.mean_value - p.mean_value AS abs_change,
    CASE WHEN abs(p.mean_value) > 1e-9 THEN 100 * abs_change / p.mean_value END AS pct_change
FROM years y LEFT JOIN years p ON p.series_id = y.series_id AND p.obs_year = y.obs_year - 1
"""


def annual_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the data coverage of each annual mean so that partial years can be identified."""
    inputs = Inputs(spark, data_dir)
    return calendars.compute_year_coverage(
        get_current_observations(inputs.bronze), inputs.catalog, inputs.holidays
    )


ANNUAL_COVERAGE_SQL = f"""{WITH_OBSERVATIONS},
years AS (
    SELECT series_id, year(obs_date)::INT AS obs_year, count(*) AS n_obs, avg(value) AS mean_value,
        list(obs_date ORDER BY obs_date) AS dates
    FROM obs GROUP BY ALL),
periods AS (
    SELECT DISTINCT series_id, obs_year,
        MAP {{'D': 'day', 'W': 'week', 'M': 'month', 'Q': 'quarter', 'A': 'year'}}[periodicity]
            AS grain,
        date_trunc(grain, day) AS period
    FROM (
        SELECT series_id, obs_year, periodicity, dates[1] AS first_date,
            make_date(obs_year, 1, 1) + unnest(range(366))::INT AS day
        FROM years JOIN series_catalog USING (series_id))
    WHERE year(day) = obs_year AND CASE periodicity
        WHEN 'D' THEN isodow(day) <= 5 AND day NOT IN (SELECT holiday_date FROM holidays)
        WHEN 'W' THEN isodow(day) = isodow(first_date) ELSE periodicity IN ('M', 'Q', 'A') END),
observed AS (
    SELECT DISTINCT series_id, year(obs_date) AS obs_year, grain,
        date_trunc(grain, obs_date) AS period, true AS is_covered
    FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain FROM obs)),
shares AS (
    SELECT series_id, obs_year, count(*) AS n_expected, count(is_covered) / count(*) AS coverage
    FROM periods LEFT JOIN observed USING (series_id, obs_year, grain, period) GROUP BY ALL)
SELECT * EXCLUDE (dates) FROM years LEFT JOIN shares USING (series_id, obs_year)
"""


def gold_monthly_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard table of monthly means, their changes and trailing 12-month averages."""
    dashboard = periods.build_monthly_dashboard(
        get_current_observations(Inputs(spark, data_dir).bronze)
    )
    return stored(dashboard, "monthly_gold")


GOLD_MONTHLY_DASHBOARD_SQL = f"""{WITH_OBSERVATIONS},
means AS (
    SELECT series_id, date_trunc('month', obs_date)::DATE AS month_start,
        count(*) AS n_obs, avg(value) AS mean_value
    FROM obs GROUP BY ALL)
SELECT series_id, month_start, n_obs, mean_value,
    mean_value - max(earlier) FILTER (back = 1) AS change_1m,
    mean_value - max(earlier) FILTER (back = 12) AS change_12m,
    avg(earlier) FILTER (back BETWEEN 0 AND 11) AS mean_12m
FROM (
    SELECT m.*, p.mean_value AS earlier, date_diff('month', p.month_start, m.month_start) AS back
    FROM means m JOIN means p USING (series_id))
GROUP BY series_id, month_start, n_obs, mean_value
"""


def quarterly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the open, high, low, close (OHLC) and total for each series and quarter."""
    return periods.quarterly_bars(
        get_current_observations(Inputs(spark, data_dir).bronze)
    )


QUARTERLY_BARS_SQL = f"""{WITH_OBSERVATIONS}
SELECT series_id, date_trunc('quarter', obs_date)::DATE AS quarter_start,
    arg_min(value, obs_date) AS open_value, max(value) AS high_value, min(value) AS low_value,
    arg_max(value, obs_date) AS close_value, max(obs_date) AS close_date,
    sum(value) AS total, count(*) AS n_obs
FROM obs GROUP BY ALL
"""


def time_weighted_annual_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-weighted annual means, forward-filling values across calendar days."""
    return periods.time_weighted_annual_mean(
        get_current_observations(Inputs(spark, data_dir).bronze)
    )


TIME_WEIGHTED_ANNUAL_MEAN_SQL = f"""{WITH_OBSERVATIONS},
spans AS (
    SELECT *, lead(obs_date) OVER (PARTITION BY series_id ORDER BY obs_date) - obs_date AS span
    FROM obs)
SELECT series_id, year(day)::INT AS obs_year, count(*) AS n_days, avg(value) AS weighted_mean
FROM (SELECT *, obs_date + unnest(range(coalesce(span, 1)))::INT AS day FROM spans) GROUP BY ALL
"""


def annual_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles and standard deviation for each series and year."""
    return periods.compute_annual_distribution(
        get_current_observations(Inputs(spark, data_dir).bronze)
    )


ANNUAL_DISTRIBUTION_SQL = f"""{WITH_OBSERVATIONS}
SELECT series_id, year(obs_date)::INT AS obs_year, count(*) AS n_obs,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75, stddev_samp(value) AS std_value
FROM obs GROUP BY ALL
"""


def year_by_month_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the monthly means as a pivoted CSV report with one row per series and year."""
    report = periods.pivot_year_by_month(
        get_current_observations(Inputs(spark, data_dir).bronze)
    )
    return stored(report, "year_by_month_report", "csv")


_MONTH_COLUMNS = ", ".join(
    f"avg(value) FILTER (month(obs_date) = {month}) AS m{month:02d}"
    for month in range(1, 13)
)

YEAR_BY_MONTH_TABLE_SQL = f"""{WITH_OBSERVATIONS}
SELECT series_id, year(obs_date)::INT AS obs_year, {_MONTH_COLUMNS}, avg(value) AS year_mean
FROM obs GROUP BY ALL
"""

PEAKS_QUESTION = """
WITH peaks AS (
    SELECT series_id, year(obs_date) AS obs_year, max(value) AS peak_value,
        min_by(obs_date, struct(-value, obs_date)) AS peak_date
    FROM silver GROUP BY series_id, year(obs_date))
SELECT series_id, obs_year, title, mean_value, peak_value, peak_date,
    peak_value - mean_value AS peak_excess
FROM gold JOIN peaks USING (series_id, obs_year) LEFT JOIN catalog USING (series_id)
"""


def sql_over_layers(
    spark: SparkSession, data_dir: str, question: str = PEAKS_QUESTION
) -> DataFrame:
    """Run a Spark SQL query on ``silver``, ``gold`` and ``catalog`` (annual peaks by default)."""
    inputs = Inputs(spark, data_dir)
    silver = repartition_by_keys(get_current_observations(inputs.bronze), "series_id")
    layers = {
        "silver": silver,
        "gold": periods.compute_series_annual_means(silver),
        "catalog": inputs.catalog,
    }
    return ask(spark, layers, question)


SQL_OVER_LAYERS_SQL = f"""{WITH_OBSERVATIONS}
SELECT series_id, year(obs_date)::INT AS obs_year, title, avg(value) AS mean_value,
    max(value) AS peak_value, first(obs_date ORDER BY value DESC, obs_date) AS peak_date,
    peak_value - mean_value AS peak_excess
FROM obs LEFT JOIN series_catalog USING (series_id) GROUP BY series_id, obs_year, title
"""
