"""Cleaning and profiling of landing files and bronze rows."""

from pyspark.sql import DataFrame, SparkSession

from serieslake.jobs import cleaning
from serieslake.operators import calendars, conform, landing, quality
from serieslake.operators.conform import get_current_observations
from serieslake.plans.common import (
    FILE_LINES_CTE,
    FILE_RECORDS_CTE,
    RUN_DATE,
    WITH_OBSERVATIONS,
    WITH_TYPED,
    WITH_VALID,
    read_filtered_bronze,
    typed_sql,
)
from serieslake.sources.inputs import Inputs
from serieslake.sources.lake import Lake

_WITH_CHECKED = f"""{WITH_TYPED},
checked AS (
    SELECT typed.*,
        CASE WHEN coalesce(data, '') = '' THEN 'missing_date' WHEN obs_date IS NULL THEN 'bad_date'
            WHEN coalesce(valor, '') = '' THEN 'missing_value' WHEN value IS NULL THEN 'bad_value'
            WHEN NOT isfinite(value) THEN 'not_finite'
            WHEN value < lower_bound OR value > upper_bound THEN 'out_of_bounds' END AS fault
    FROM typed LEFT JOIN series_catalog USING (series_id)),
latest AS (
    SELECT *, min(value) OVER delivery = max(value) OVER delivery AS agrees
    FROM checked WHERE fault IS NULL
    WINDOW delivery AS (PARTITION BY series_id, obs_date, ingested_at)
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY series_id, obs_date))"""


def infer_landing_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each landing file's column types. These vary by file, so bronze stores strings."""
    return landing.inferred_types(Inputs(spark, data_dir).landing_files)


INFER_LANDING_TYPES_SQL = rf"""
WITH {FILE_RECORDS_CTE}
SELECT file_id, count(series_id) AS n_records,
    CASE WHEN bool_and(regexp_full_match(data, '\d{{4}}-\d\d-\d\d')
        AND try_cast(data AS DATE) IS NOT NULL) FILTER (data IS NOT NULL)
        THEN 'date' ELSE 'string' END AS data_type,
    CASE WHEN bool_and(regexp_full_match(valor, '[+-]?\d+')) THEN 'integer'
        WHEN bool_and(value IS NOT NULL) FILTER (valor IS NOT NULL) THEN 'double'
        ELSE 'string' END AS valor_type
FROM readable LEFT JOIN ({typed_sql("file_records")}) USING (file_id) GROUP BY file_id
"""


def standardize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized column names of each landing file and flag name collisions."""
    return cleaning.check_headers(
        Lake.scratch(spark), Inputs(spark, data_dir).landing_files
    ).read()


STANDARDIZE_HEADERS_SQL = rf"""
WITH {FILE_LINES_CTE},
named AS (
    SELECT *,
        trim(regexp_replace(lower(regexp_replace(strip_accents(raw_name),
            '([a-z])([A-Z])', '\1_\2', 'g')), '[^a-z0-9]+', '_', 'g'), '_') AS snake,
        CASE WHEN snake = '' THEN 'col_' || field_no WHEN snake = 'valor' THEN 'value'
            WHEN snake IN ('data', 'data_de_referencia') THEN 'obs_date' ELSE snake
        END AS clean_name
    FROM (
        SELECT file_id, generate_subscripts(fields, 1)::INT AS field_no, unnest(fields) AS raw_name
        FROM file_lines WHERE is_header))
SELECT * EXCLUDE (snake), count(*) OVER (PARTITION BY file_id, clean_name) > 1 AS collides
FROM named
"""


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed bronze rows, dropping those with a null date or a null or NaN value."""
    bronze = Inputs(spark, data_dir).bronze.select(
        "series_id", "data", "valor", "load_id"
    )
    return conform.drop_missing(conform.conform(bronze))


DROP_MISSING_SQL = f"""{WITH_TYPED}
SELECT series_id, obs_date AS data, value AS valor, load_id
FROM typed WHERE obs_date IS NOT NULL AND NOT isnan(value)
"""


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze rows that fail validation, with their raw values and rejection reason."""
    inputs = Inputs(spark, data_dir)
    return quality.validate(inputs.bronze, inputs.catalog).rejected


REJECTED_RECORDS_SQL = f"""{_WITH_CHECKED}
SELECT series_id, load_id, data, valor, fault AS reason FROM checked WHERE fault IS NOT NULL
UNION ALL SELECT series_id, load_id, data, valor, 'conflict' FROM latest WHERE NOT agrees
"""


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one valid, non-conflicting value per series and date, accounting for all other rows."""
    inputs = Inputs(spark, data_dir)
    return cleaning.build_clean_silver(
        Lake.scratch(spark), inputs.bronze, inputs.catalog
    ).read()


SILVER_CLEAN_SQL = f"""{_WITH_CHECKED}
SELECT DISTINCT series_id, obs_date, value, ingested_at FROM latest WHERE agrees
"""


def load_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine loads with more than 5% invalid rows and return each load's pass/fail result."""
    return cleaning.gate_loads(
        Lake.scratch(spark), Inputs(spark, data_dir).bronze
    ).read()


LOAD_QUALITY_GATE_SQL = f"""{WITH_TYPED}
SELECT load_id, series_id, count(*) AS n_rows, n_rows - count(obs_date) AS n_bad_dates,
    n_rows - count(*) FILTER (isfinite(value)) AS n_bad_values,
    n_rows - count(obs_date) FILTER (isfinite(value)) AS n_bad,
    count(obs_date) - count(DISTINCT obs_date) AS n_repeats, 20 * n_bad <= n_rows AS passed
FROM typed GROUP BY load_id, series_id
"""


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a data quality profile for each series in bronze."""
    return quality.profile_series(Inputs(spark, data_dir).bronze)


SERIES_PROFILE_SQL = f"""{WITH_TYPED}
SELECT series_id, count(*) AS n_rows, n_rows - count(obs_date) AS n_null_dates,
    n_rows - count(value) AS n_null_values, count(value) - count(finite) AS n_not_finite,
    count(DISTINCT obs_date) AS n_dates, min(obs_date) AS first_date, max(obs_date) AS last_date,
    min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value
FROM (SELECT *, CASE WHEN isfinite(value) THEN value END AS finite FROM typed) GROUP BY series_id
"""


def missing_business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in daily series, excluding weekends and holidays."""
    inputs = Inputs(spark, data_dir)
    daily_observations = get_current_observations(
        read_filtered_bronze(inputs, periodicity=["D"])
    )
    return calendars.find_missing_business_days(daily_observations, inputs.holidays)


MISSING_BUSINESS_DAYS_SQL = f"""{WITH_OBSERVATIONS},
spans AS (
    SELECT series_id, obs_date,
        lead(obs_date) OVER (PARTITION BY series_id ORDER BY obs_date) - obs_date AS n_days
    FROM obs JOIN series_catalog USING (series_id) WHERE periodicity = 'D')
SELECT series_id, min(day) AS gap_start, max(day) AS gap_end, count(*) AS n_missing
FROM (SELECT *, obs_date + unnest(range(1, n_days))::INT AS day FROM spans)
WHERE isodow(day) <= 5 AND day NOT IN (SELECT holiday_date FROM holidays)
GROUP BY series_id, obs_date
"""


def series_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the freshness status of each series in bronze or the catalog as of the run date."""
    inputs = Inputs(spark, data_dir)
    return quality.check_freshness(inputs.bronze, inputs.catalog, RUN_DATE)


SERIES_FRESHNESS_SQL = f"""{WITH_VALID}
SELECT series_id, last_date, (DATE '{RUN_DATE}' - last_date)::INT AS age_days,
    CASE WHEN c.series_id IS NULL THEN 'unlisted' WHEN last_date IS NULL THEN 'no_data'
        WHEN most_days IS NULL THEN 'unknown' WHEN age_days > most_days THEN 'stale' ELSE 'fresh'
    END AS freshness
FROM (SELECT series_id FROM series_catalog UNION SELECT series_id FROM bronze_observations)
LEFT JOIN series_catalog c USING (series_id)
LEFT JOIN (
    SELECT series_id, max(obs_date) AS last_date FROM valid
    WHERE obs_date <= DATE '{RUN_DATE}' GROUP BY ALL) USING (series_id)
LEFT JOIN (VALUES ('D', 14), ('W', 30), ('M', 120), ('Q', 270), ('A', 850))
    limits(periodicity, most_days) USING (periodicity)
"""


def infer_periodicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each series' periodicity from its observation dates and compare it with the catalog."""
    inputs = Inputs(spark, data_dir)
    return quality.detect_periodicity(inputs.bronze, inputs.catalog)


INFER_PERIODICITY_SQL = f"""{WITH_OBSERVATIONS},
gaps AS (
    SELECT series_id,
        obs_date - lag(obs_date) OVER (PARTITION BY series_id ORDER BY obs_date) AS gap
    FROM obs QUALIFY gap IS NOT NULL)
SELECT series_id, median_gap,
    CASE WHEN median_gap <= 4 THEN 'D' WHEN median_gap <= 10 THEN 'W' WHEN median_gap <= 45 THEN 'M'
        WHEN median_gap <= 135 THEN 'Q' ELSE 'A' END AS inferred,
    periodicity AS declared, inferred <> declared AS mismatch
FROM (SELECT series_id, quantile_disc(gap, 0.5)::INT AS median_gap FROM gaps GROUP BY ALL)
LEFT JOIN series_catalog USING (series_id)
"""


def repair_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leniently reparse bronze rows that fail only on their date format or a decimal comma."""
    return quality.repair_rows(Inputs(spark, data_dir).bronze)


REPAIR_FORMATS_SQL = rf"""{WITH_TYPED},
lenient AS (
    SELECT *, regexp_replace(trim(data, ' '), ' \d\d:\d\d$', '') AS bare,
        CASE WHEN regexp_full_match(bare, '\d{{4}}-\d\d-\d\d') THEN try_cast(bare AS DATE)
            WHEN regexp_full_match(bare, '\d\d?/\d\d?/(\d\d)?\d\d')
            THEN try_strptime(regexp_replace(bare, '/(\d\d)$', '/20\1'), '%d/%m/%Y')::DATE
        END AS day,
        coalesce(value, CASE
            WHEN regexp_full_match(valor, ' *[+-]?(\d+|\d{{1,3}}(\.\d{{3}})+),\d+ *')
            THEN try_cast(replace(replace(valor, '.', ''), ',', '.') AS DOUBLE) END) AS number
    FROM typed WHERE obs_date IS NULL OR value IS NULL OR NOT isfinite(value))
SELECT series_id, load_id, data, valor, day AS obs_date, number AS value
FROM lenient WHERE year(day) > 0 AND isfinite(number)
"""


def spike_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outliers more than five scaled MADs from the median of a centred 11-row window."""
    return quality.detect_spikes(
        get_current_observations(Inputs(spark, data_dir).bronze)
    )


SPIKE_FLAGS_SQL = f"""{WITH_OBSERVATIONS},
near AS (
    SELECT *, list_sort(list(value) OVER around) AS sorted, count(*) OVER around AS n FROM obs
    WINDOW around AS (
        PARTITION BY series_id ORDER BY obs_date ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)),
centred AS (SELECT *, (sorted[(n + 1) // 2] + sorted[n // 2 + 1]) / 2 AS local_median FROM near)
SELECT series_id, obs_date, value, local_median,
    (off[(n + 1) // 2] + off[n // 2 + 1]) / 2 AS local_mad
FROM (
    SELECT *, list_sort(list_transform(sorted, lambda x: abs(x - local_median))) AS off
    FROM centred)
WHERE abs(value - local_median) > 7.413 * local_mad
"""
