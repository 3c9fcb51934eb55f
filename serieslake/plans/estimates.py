"""Approximate lake-wide queries that trade a small error for a much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from serieslake.operators import sketches
from serieslake.sources.inputs import Inputs


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p01, p50 and p99 of loaded values per unit and year, for setting value bounds."""
    inputs = Inputs(spark, data_dir)
    return sketches.estimate_value_quantiles(inputs.bronze, inputs.catalog)


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct series, observations and cumulative observations per ingestion month."""
    return sketches.estimate_distinct_coverage(Inputs(spark, data_dir).bronze)


def approx_heavy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the series with more than 0.2% of all lookups, so they can be refreshed first."""
    return sketches.find_heavy_hitters(Inputs(spark, data_dir).lookups)


APPROX_HEAVY_SERIES_SQL = """
SELECT series_id, count(*) AS est_lookups FROM series_lookups GROUP BY series_id
HAVING 500 * est_lookups > (SELECT count(*) FROM series_lookups)
"""
