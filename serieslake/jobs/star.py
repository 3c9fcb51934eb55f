"""Gold star schema for BI tools: an observations fact table with series and calendar dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serieslake.operators.calendars import build_calendar
from serieslake.operators.conform import get_current_observations
from serieslake.operators.skew import lookup_join
from serieslake.sources.lake import Lake

FACT_TABLE = "fact_observations"
# Maps each dimension table to its join key.
DIMENSION_KEYS = {"dim_series": "series_id", "dim_calendar": "date_key"}


class KeyIntegrityError(RuntimeError):
    """Raised when a dimension key is duplicated, missing or null. No tables are published."""


def _date_key() -> Column:
    obs_date = F.col("obs_date")
    return (
        F.year(obs_date) * 10_000 + F.month(obs_date) * 100 + F.dayofmonth(obs_date)
    ).alias("date_key")


def _build_series_dimension(fact_df: DataFrame, catalog: DataFrame) -> DataFrame:
    listed_df = catalog.select(
        "series_id", "theme", "unit", F.lit(True).alias("is_listed")
    )
    all_series_df = listed_df.join(
        fact_df.select("series_id").distinct(), "series_id", "full"
    )
    return all_series_df.fillna(
        {"theme": "unknown", "unit": "unknown", "is_listed": False}
    )


def _validate_dimension_key(fact_df: DataFrame, dim_df: DataFrame, key: str) -> None:
    keys_df = fact_df.select(key, F.lit(0).alias("n")).union(
        dim_df.select(key, F.lit(1))
    )
    key_counts_df = keys_df.groupBy(key).agg(F.sum("n").alias("n"))
    if violation := key_counts_df.filter((F.col("n") != 1) | F.isnull(key)).first():
        raise KeyIntegrityError(
            f"{key} {violation[key]} is in its dimension {violation.n} times"
        )


def build_star_schema(
    lake: Lake, bronze: DataFrame, catalog: DataFrame, holidays: DataFrame
) -> None:
    """Stage all three tables as plain Parquet directories, validate their keys, then publish them.

    The series dimension includes series with no data and series missing from the catalog. The
    calendar dimension covers every day from the first observation through the last.
    """
    tables = {name: lake.plain_table(name) for name in (*DIMENSION_KEYS, FACT_TABLE)}
    staged = {
        FACT_TABLE: tables[FACT_TABLE].stage(
            get_current_observations(bronze).select("series_id", _date_key(), "value")
        )
    }
    fact_df = tables[FACT_TABLE].read_staged(staged[FACT_TABLE])
    dates_df = fact_df.selectExpr(
        "make_date(date_key div 10000, date_key div 100 % 100, date_key % 100) AS obs_date"
    )
    calendar_df = build_calendar(dates_df, holidays).select(_date_key(), "*")
    dimensions = _build_series_dimension(fact_df, catalog), calendar_df
    for (name, key), dim_df in zip(DIMENSION_KEYS.items(), dimensions, strict=True):
        staged[name] = tables[name].stage(dim_df)
        _validate_dimension_key(fact_df, tables[name].read_staged(staged[name]), key)
    for name, table in tables.items():
        table.publish(staged[name])


def read_star_schema(lake: Lake) -> DataFrame:
    """Read the fact table joined to both dimensions."""
    df = lake.plain_table(FACT_TABLE).read()
    for name, key in DIMENSION_KEYS.items():
        df = lookup_join(df, lake.plain_table(name).read(), [key], "inner")
    return df
