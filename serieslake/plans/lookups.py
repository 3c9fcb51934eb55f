"""Batch lookup queries for dashboards and reports."""

from pyspark.sql import DataFrame, SparkSession

from serieslake.operators import lookups
from serieslake.operators.conform import get_current_observations, filter_by_catalog
from serieslake.plans.common import WITH_OBSERVATIONS, WITH_VALID, read_filtered_bronze
from serieslake.sources.inputs import Inputs


def lookup_range_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observation count, mean and net change over each lookup's date range."""
    inputs = Inputs(spark, data_dir)
    return lookups.compute_range_means(
        inputs.lookups, get_current_observations(inputs.bronze)
    )


LOOKUP_RANGE_MEANS_SQL = f"""{WITH_OBSERVATIONS}
SELECT lookup_id, count(value) AS n_obs, avg(value) AS mean_value,
    arg_max(value, obs_date) - arg_min(value, obs_date) AS net_change
FROM series_lookups l LEFT JOIN obs o ON o.series_id = l.series_id
    AND obs_date BETWEEN coalesce(start_date, '-infinity') AND coalesce(end_date, 'infinity')
GROUP BY lookup_id
"""


def lookup_accrual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound the amount of each daily-rate lookup from its start date to its end date."""
    inputs = Inputs(spark, data_dir)
    daily_rate_lookups = filter_by_catalog(
        inputs.lookups, inputs.catalog, unit=["pct_day"]
    )
    return lookups.compute_accruals(
        daily_rate_lookups,
        get_current_observations(read_filtered_bronze(inputs, unit=["pct_day"])),
    )


LOOKUP_ACCRUAL_SQL = f"""{WITH_OBSERVATIONS}
SELECT lookup_id, CASE WHEN start_date <= end_date THEN count(value) END AS n_obs,
    CASE WHEN start_date <= end_date THEN coalesce(product(1 + value / 100), 1) END AS factor,
    amount::DOUBLE * factor AS accrued
FROM series_lookups l JOIN series_catalog USING (series_id)
LEFT JOIN obs o ON o.series_id = l.series_id AND value > -100
    AND obs_date >= start_date AND obs_date < end_date
WHERE unit = 'pct_day' AND amount IS NOT NULL GROUP BY lookup_id, start_date, end_date, amount
"""


def lookup_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time value for each lookup, ignoring data ingested after the request."""
    inputs = Inputs(spark, data_dir)
    return lookups.lookup_point_in_time(inputs.lookups, inputs.bronze)


LOOKUP_AS_KNOWN_SQL = f"""{WITH_VALID}
SELECT lookup_id, best.obs_date, best.value, best.ingested_at
FROM (
    SELECT lookup_id, max(struct_pack(obs_date, ingested_at, value)) AS best
    FROM series_lookups l LEFT JOIN valid v ON v.series_id = l.series_id
        AND ingested_at <= asked_at AND obs_date <= coalesce(end_date, 'infinity')
    GROUP BY lookup_id)
"""
