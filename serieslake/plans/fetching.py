"""Queries for planning API requests and auditing the responses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from serieslake.jobs import ingest, wide_landing
from serieslake.operators import requests, responses
from serieslake.plans.common import (
    CALL_RECORDS_CTE,
    CALLS_CTE,
    RUN_DATE,
    WITH_OBSERVATIONS,
    WITH_VALID,
    typed_sql,
    valid_sql,
)
from serieslake.sources.inputs import Inputs
from serieslake.sources.lake import Lake

BACKFILL_START = date(2000, 1, 1)

_URL = """'https://series.example/' || series_id || '/dados?formato=json'
    || strftime(start_date, '&dataInicial=%d/%m/%Y') || strftime(end_date, '&dataFinal=%d/%m/%Y')"""

_REFRESHES = f"""{CALL_RECORDS_CTE},
refreshes AS (
    SELECT * FROM calls WHERE good AND json_array_length(doc) > 0 AND end_date - start_date = 3650),
contents AS (
    SELECT response_id, obs_date, max(value) AS value
    FROM ({valid_sql("call_records")}) GROUP BY ALL)"""


def plan_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the requests to backfill every catalog series from 2000, in slices of 3,650 days."""
    return requests.backfill_requests(
        Inputs(spark, data_dir).catalog, BACKFILL_START, RUN_DATE
    )


PLAN_REQUESTS_SQL = f"""
SELECT series_id, (skipped // 3650 + 1)::INT AS slice_no,
    DATE '{BACKFILL_START}' + skipped::INT AS start_date,
    least(start_date + 3649, DATE '{RUN_DATE}') AS end_date, {_URL} AS url
FROM (
    SELECT series_id,
        unnest(generate_series(0, DATE '{RUN_DATE}' - DATE '{BACKFILL_START}', 3650)) AS skipped
    FROM series_catalog)
"""


def plan_incremental_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each series' next request, with a 90-day lookback from its last date for revisions."""
    inputs = Inputs(spark, data_dir)
    return requests.incremental_requests(inputs.catalog, inputs.bronze, RUN_DATE)


PLAN_INCREMENTAL_REQUESTS_SQL = f"""{WITH_VALID}
SELECT series_id, last_date, greatest(last_date - 90, DATE '{RUN_DATE}' - 3650) AS start_date,
    DATE '{RUN_DATE}' AS end_date, {_URL} AS url
FROM series_catalog LEFT JOIN (
    SELECT series_id, max(obs_date) AS last_date FROM valid
    WHERE obs_date <= DATE '{RUN_DATE}' GROUP BY ALL) USING (series_id)
"""


def plan_retry_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the minimal set of retry ranges for failed dates with no later successful call."""
    return requests.retry_ranges(Inputs(spark, data_dir).responses)


PLAN_RETRY_RANGES_SQL = f"""
WITH {CALLS_CTE},
days AS (
    SELECT series_id, good, requested_at,
        start_date + unnest(generate_series(0, end_date - start_date))::INT AS day
    FROM calls),
owed AS (
    SELECT series_id, day,
        day - (row_number() OVER (PARTITION BY series_id ORDER BY day))::INT AS run
    FROM days GROUP BY series_id, day
    HAVING max(requested_at) FILTER (NOT good) = max(requested_at))
SELECT series_id, min(day) AS start_date, max(day) AS end_date, count(*)::INT AS n_days
FROM owed GROUP BY series_id, run
"""


def response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the outcome of every logged call, since errors can also arrive with HTTP 200."""
    return responses.audit_responses(Inputs(spark, data_dir).responses)


RESPONSE_AUDIT_SQL = f"""
WITH {CALL_RECORDS_CTE}
SELECT response_id, series_id,
    CASE WHEN status IS NULL THEN 'no_answer' WHEN status >= 400 THEN 'http_error'
        WHEN doc IS NULL THEN 'not_json' WHEN NOT good THEN 'not_records'
        WHEN json_array_length(doc) = 0 THEN 'empty' ELSE 'ok' END AS outcome,
    CASE WHEN good THEN json_array_length(doc)::BIGINT END AS n_records,
    CASE WHEN good THEN (
        SELECT count(*) FROM ({typed_sql("call_records")}) r
        WHERE r.response_id = c.response_id AND (obs_date < start_date OR obs_date > end_date))
    END AS n_out_of_range
FROM calls c
"""


def response_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field names and JSON types in API records to detect schema drift."""
    return responses.detect_field_drift(Inputs(spark, data_dir).responses)


RESPONSE_FIELD_DRIFT_SQL = f"""
WITH {CALLS_CTE},
members AS (
    SELECT *, unnest(list_distinct(json_keys(record))) AS field_name
    FROM (
        SELECT response_id, series_id, requested_at, unnest(json_extract(doc, '$[*]')) AS record
        FROM calls WHERE good))
SELECT field_name,
    CASE json_type(record, '/' || field_name)
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
    count(*) AS n_records, count(DISTINCT response_id) AS n_responses,
    count(DISTINCT series_id) AS n_series,
    min(requested_at) AS first_seen, max(requested_at) AS last_seen
FROM members GROUP BY ALL
"""


def land_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land valid responses as CSV with one column per field, then unpivot the non-empty cells."""
    lake = Lake.scratch(spark)
    wide_landing.land_all_fields(lake, Inputs(spark, data_dir).responses)
    return wide_landing.read_landing_unpivoted(lake)


def refresh_keep_last_good(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply full refreshes, keeping the last known good data, and return each series' status."""
    lake = Lake.scratch(spark)
    ingest.apply_refreshes(lake, Inputs(spark, data_dir).responses)
    return ingest.landing_status(lake)


REFRESH_KEEP_LAST_GOOD_SQL = f"""
WITH {CALLS_CTE},
turns AS (
    SELECT *, good AND json_array_length(doc) > 0 AS accepted,
        row_number() OVER (PARTITION BY series_id ORDER BY requested_at, response_id) AS turn
    FROM calls WHERE end_date - start_date = 3650)
SELECT series_id, arg_max(response_id, turn) FILTER (accepted) AS response_id,
    arg_max(end_date, turn) FILTER (accepted) AS as_of,
    coalesce(arg_max(json_array_length(doc), turn) FILTER (accepted), 0)::BIGINT AS n_records,
    max(turn) - coalesce(max(turn) FILTER (accepted), 0) AS refused_since
FROM turns GROUP BY series_id
"""


def refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each full refresh of a series against the previous one, by observation date."""
    return responses.diff_full_refreshes(Inputs(spark, data_dir).responses)


REFRESH_DIFF_SQL = f"""
WITH {_REFRESHES},
pairs AS (
    SELECT response_id AS later_id, series_id, start_date,
        lag(response_id) OVER (
            PARTITION BY series_id ORDER BY requested_at, response_id) AS prior_id
    FROM refreshes QUALIFY prior_id IS NOT NULL)
SELECT later_id AS response_id, obs_date, series_id,
    CASE WHEN o.value IS NULL THEN 'added' WHEN n.value IS NOT NULL THEN 'revised'
        WHEN obs_date < start_date THEN 'expired' ELSE 'removed' END AS change_type,
    o.value AS old_value, n.value AS new_value
FROM (FROM pairs JOIN contents ON response_id = prior_id) o
FULL JOIN (FROM pairs JOIN contents ON response_id = later_id) n
    USING (later_id, series_id, start_date, obs_date)
WHERE o.value IS DISTINCT FROM n.value
"""


def reconcile_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching, mismatched, source-only and lake-only dates for each series."""
    inputs = Inputs(spark, data_dir)
    return responses.reconcile(inputs.responses, inputs.bronze)


RECONCILE_WITH_SOURCE_SQL = f"""{WITH_OBSERVATIONS}, {_REFRESHES},
sources AS (
    SELECT series_id, response_id, start_date, end_date FROM refreshes
    QUALIFY row_number() OVER (
        PARTITION BY series_id ORDER BY requested_at DESC, response_id DESC) = 1),
dates AS (
    SELECT series_id, obs_date, s.value AS sent, obs.value AS held
    FROM (FROM sources JOIN contents USING (response_id)) s
    FULL JOIN obs USING (series_id, obs_date))
SELECT s.series_id, response_id,
    count(*) FILTER (sent = held) AS n_equal, count(*) FILTER (sent <> held) AS n_different,
    count(sent) FILTER (held IS NULL) AS n_only_source,
    count(held) FILTER (sent IS NULL) AS n_only_lake
FROM sources s
LEFT JOIN dates d ON d.series_id = s.series_id AND obs_date BETWEEN start_date AND end_date
GROUP BY ALL
"""
