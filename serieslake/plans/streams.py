"""Streaming jobs that run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from serieslake.jobs.incremental import current_observations
from serieslake.plans.common import (
    CALL_RECORDS_CTE,
    WITH_OBSERVATIONS,
    WITH_TYPED,
    WITH_VALID,
)
from serieslake.sources.inputs import Inputs
from serieslake.sources.lake import Lake
from serieslake.streaming import calls, observations
from serieslake.streaming.runner import process_backlog


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream API responses into bronze, writing each record exactly once."""
    lake = Lake.scratch(spark)
    responses = Inputs(spark, data_dir).response_stream
    process_backlog(calls.ingest_responses, lake, responses)
    return calls.streamed_bronze(lake).read().drop("month")


STREAM_BRONZE_INGEST_SQL = f"""
WITH {CALL_RECORDS_CTE}
SELECT response_id, record_no, series_id, data, valor, requested_at FROM call_records
"""


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the bronze stream into silver, keeping the latest value of each observation."""
    lake = Lake.scratch(spark)
    bronze = Inputs(spark, data_dir).bronze_stream
    process_backlog(observations.upsert_observations, lake, bronze)
    return current_observations(lake).read().drop("obs_year")


STREAM_SILVER_UPSERT_SQL = f"{WITH_OBSERVATIONS} SELECT * FROM obs"


def stream_annual_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the bronze stream into running annual means."""
    lake = Lake.scratch(spark)
    bronze = Inputs(spark, data_dir).bronze_stream
    observations.maintain_annual_means(lake, bronze).awaitTermination()
    return observations.running_gold_table(lake).read()


STREAM_ANNUAL_MEAN_SQL = f"""{WITH_TYPED}
SELECT series_id, year(obs_date)::INT AS ano, count(*) AS n_rows, avg(value) AS media_valor
FROM typed GROUP BY ALL
"""


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for observations in the bronze stream whose value has ever been revised."""
    lake = Lake.scratch(spark)
    bronze = Inputs(spark, data_dir).bronze_stream
    process_backlog(observations.monitor_revisions, lake, bronze)
    return observations.revision_alerts_table(lake).read().drop("obs_year")


STREAM_REVISION_ALERTS_SQL = f"""{WITH_VALID}
SELECT series_id, obs_date, count(DISTINCT value) AS n_values, opening AS first_value,
    last(value ORDER BY ingested_at, value) AS latest_value,
    min(ingested_at) FILTER (value <> opening) AS first_changed_at
FROM (
    SELECT *, first(value) OVER (
        PARTITION BY series_id, obs_date ORDER BY ingested_at, value) AS opening
    FROM valid)
GROUP BY series_id, obs_date, opening HAVING n_values > 1
"""


def stream_bound_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for values in the bronze stream that fall outside the catalog bounds."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    observations.monitor_bounds(
        lake, inputs.bronze_stream, inputs.catalog
    ).awaitTermination()
    return observations.bound_alerts(lake).read().drop("obs_year")


STREAM_BOUND_ALERTS_SQL = f"""{WITH_VALID}
SELECT DISTINCT series_id, obs_date, value, if(value < lower_bound, 'low', 'high') AS side,
    if(value < lower_bound, lower_bound, upper_bound) AS bound
FROM valid JOIN series_catalog USING (series_id) WHERE value < lower_bound OR value > upper_bound
"""


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failure counts and latency of streamed API calls over one-hour sliding windows."""
    lake = Lake.scratch(spark)
    responses = Inputs(spark, data_dir).response_stream
    calls.monitor_health(lake, responses).awaitTermination()
    return calls.fetch_health_table(lake).read().drop("month")


STREAM_FETCH_HEALTH_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTES, requested_at) - to_minutes(back) AS window_start,
    count(*) AS n_calls, count(*) FILTER (status IS NULL) AS n_no_answer,
    count(*) FILTER (status >= 400) AS n_http_errors,
    avg(elapsed_ms) AS mean_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM (SELECT DISTINCT * FROM api_responses))
GROUP BY ALL
"""


def stream_failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed API failures into per-series incidents with a 30-minute maximum gap."""
    lake = Lake.scratch(spark)
    responses = Inputs(spark, data_dir).response_stream
    calls.track_episodes(lake, responses).awaitTermination()
    return calls.failure_episodes_table(lake).read().drop("month")


STREAM_FAILURE_EPISODES_SQL = """
WITH failures AS (
    SELECT *, requested_at > INTERVAL 30 MINUTES
        + lag(requested_at) OVER (PARTITION BY series_id ORDER BY requested_at) AS is_new
    FROM (SELECT DISTINCT * FROM api_responses WHERE status IS NULL OR status >= 400))
SELECT series_id, min(requested_at) AS started_at, max(requested_at) AS ended_at,
    count(*) AS n_failures, count(*) FILTER (status IS NULL) AS n_no_answer
FROM (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY series_id ORDER BY requested_at) AS number
    FROM failures)
GROUP BY series_id, number
"""
