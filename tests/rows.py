"""Build small input tables from Python rows."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from serieslake.sources.inputs import SCHEMAS

START_TIME = datetime(2025, 1, 1)
RUN_DATE = date(2026, 5, 25)
LOOKBACK_START = date(2016, 5, 27)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def create_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples. ``schema`` is an input table name or DDL string."""
    columns = dict(column.split() for column in SCHEMAS.get(schema, schema).split(", "))
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema({n: _ARROW_TYPES[t] for n, t in columns.items()})
    )


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in ascending order, nulls first."""
    df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def write_tables(data_dir: Path, **tables) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def format_source_date(day: date) -> str:
    return f"{day.day:02d}/{day.month:02d}/{day.year:04d}"


def month(number: int, first_year: int = 2015) -> date:
    """Return the first day of the month ``number`` months after January of ``first_year``."""
    return date(first_year + number // 12, number % 12 + 1, 1)


def make_bronze_row(
    series_id: int, day, value, ingested_at: datetime = START_TIME, load_id: int = 1
) -> tuple:
    """Build a bronze row with dates and numbers in the source format and strings unchanged."""
    date_text = format_source_date(day) if isinstance(day, date) else day
    return (
        series_id,
        date_text,
        None if value is None else str(value),
        load_id,
        ingested_at,
    )


def make_response_body(*records: tuple) -> str:
    return json.dumps([{"data": data, "valor": valor} for data, valor in records])


def make_api_call(
    response_id: int, series_id: int, text, minute: float = 0, **overrides
) -> dict:
    """Build an API call log record, defaulting to a full refresh on the run date with status 200."""
    return {
        "response_id": response_id,
        "series_id": series_id,
        "start_date": LOOKBACK_START,
        "end_date": RUN_DATE,
        "url": "https://series.example/",
        "requested_at": START_TIME + timedelta(minutes=minute),
        "status": 200,
        "elapsed_ms": 100,
        "body": text,
        **overrides,
    }
