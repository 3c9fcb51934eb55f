"""Settings, helpers and SQL fragments shared across queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from serieslake.operators.conform import filter_by_catalog
from serieslake.sources.database import Database
from serieslake.sources.inputs import Inputs
from serieslake.sources.lake import Lake

RUN_DATE = date(2026, 5, 25)
# Incremental queries first load the rows ingested before this cutoff, then the remaining rows.
FIRST_LOAD_UNTIL = datetime(2026, 1, 1)
LEVEL_UNITS = ("index", "price", "money", "count")


def read_filtered_bronze(
    inputs: Inputs, **filters: tuple[str, ...] | list[str]
) -> DataFrame:
    """Read the bronze rows of series whose catalog attributes match ``filters``."""
    return filter_by_catalog(inputs.bronze, inputs.catalog, **filters)


def get_serving_database(spark: SparkSession) -> Database:
    """Return the session's configured database, or an embedded one (single process only)."""
    return Database.configured(spark) or Database.embedded(spark)


def stored(df: DataFrame, table_name: str, file_format: str = "parquet") -> DataFrame:
    """Write ``df`` to a plain table directory in a new scratch lake and read it back."""
    table = Lake.scratch(df.sparkSession).plain_table(table_name, file_format)
    table.replace(df)
    return table.read()


def typed_sql(source: str) -> str:
    """Build SQL that parses ``obs_date`` and ``value`` from the string columns of ``source``."""
    return rf"""
    SELECT *,
        CASE WHEN regexp_full_match(data, '\d\d/\d\d/\d{{4}}') AND NOT ends_with(data, '0000')
            THEN try_strptime(data, '%d/%m/%Y')::DATE END AS obs_date,
        CASE WHEN regexp_full_match(valor, '(?i)[\s\v]*([+-]?inf(inity)?|nan)[\s\v]*')
            THEN try_cast(valor AS DOUBLE)
            ELSE try_cast(regexp_extract(valor,
                '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[dDfF]?[\s\v]*$', 1) AS DOUBLE)
        END AS value
    FROM {source}"""


def valid_sql(source: str) -> str:
    """Build SQL that selects the rows of ``source`` with a valid date and a finite value."""
    return f"SELECT * FROM ({typed_sql(source)}) WHERE obs_date IS NOT NULL AND isfinite(value)"


WITH_TYPED = f"WITH typed AS ({typed_sql('bronze_observations')})"

WITH_VALID = f"WITH RECURSIVE valid AS ({valid_sql('bronze_observations')})"

WITH_OBSERVATIONS = f"""{WITH_VALID},
obs AS (
    SELECT series_id, obs_date, value, ingested_at FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY series_id, obs_date ORDER BY ingested_at DESC, value DESC) = 1)"""

WITH_MONTHS = f"""{WITH_OBSERVATIONS},
months AS (
    SELECT series_id, date_trunc('month', obs_date)::DATE AS month_start,
        arg_max(value, obs_date) AS value
    FROM obs GROUP BY ALL)"""

WITH_CHANGES = f"""{WITH_MONTHS},
changes AS (
    SELECT m.series_id, m.month_start, m.value - p.value AS change
    FROM months m JOIN months p
        ON p.series_id = m.series_id AND p.month_start = m.month_start - INTERVAL 1 MONTH)"""

# Deduplicated API calls; ``good`` flags a success status with a JSON array of objects as the body.
CALLS_CTE = """
calls AS (
    SELECT *, coalesce(status < 400 AND json_type(doc) = 'ARRAY'
        AND list_has_all(['OBJECT'], json_type(doc, '$[*]')), false) AS good
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM api_responses))"""

# Records from successful calls, preserving the original text of unquoted JSON numbers.
CALL_RECORDS_CTE = rf"""{CALLS_CTE},
call_records AS (
    SELECT response_id, series_id, requested_at, record_no::INT AS record_no,
        record ->> 'data' AS data, record ->> 'valor' AS valor
    FROM (
        SELECT *, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
        FROM (
            SELECT response_id, series_id, requested_at, json_extract(regexp_replace(
                doc, '("(data|valor)"\s*:\s*)(-?\d[\d.eE+-]*)', '\1"\3"', 'g'), '$[*]') AS records
            FROM calls WHERE good)))"""

# Non-blank lines of the landing files, split into unquoted fields.
FILE_LINES_CTE = r"""
file_lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
        list_transform(
            regexp_extract_all(line || ',', '("([^"]|"")*"|[^,]*),', 1),
            lambda field: CASE WHEN regexp_full_match(field, '"([^"]|"")*"')
                THEN replace(field[2:-2], '""', '"') ELSE field END) AS fields
    FROM (
        SELECT file_id, series_id, landed_at,
            unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (
            SELECT *, regexp_split_to_array(
                regexp_replace(csv_text, '^\x{FEFF}', '') || chr(10), '\r?\n') AS lines
            FROM landing_files))
    WHERE NOT regexp_full_match(line, '[ \t]*'))"""

# Files whose header contains ``data`` and ``valor`` exactly once each, and their records.
FILE_RECORDS_CTE = f"""{FILE_LINES_CTE},
readable AS (
    SELECT file_id, line AS header,
        list_position(names, 'data') AS data_at, list_position(names, 'valor') AS valor_at
    FROM (
        SELECT *, list_transform(fields, lambda name: lower(trim(name, ' '))) AS names
        FROM file_lines WHERE is_header)
    WHERE list_sort(list_filter(names, lambda name: name IN ('data', 'valor')))
        = ['data', 'valor']),
file_records AS (
    SELECT file_id, series_id, landed_at,
        nullif(fields[data_at], '') AS data, nullif(fields[valor_at], '') AS valor
    FROM file_lines JOIN readable USING (file_id) WHERE line <> header)"""
