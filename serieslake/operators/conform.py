"""Parse source text into typed rows and deduplicate to one value per series and date.

Raw rows inherit the skew of the loads: one series may hold a third of them.
``get_current_observations`` and ``get_monthly_values`` reduce them with map-side aggregation,
leaving at most one row per series and calendar day. That bound makes per-series windows and arrays
safe downstream.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from serieslake.functions.dates import date_literal, month_no
from serieslake.functions.names import STANDARD_COLUMN_NAMES, standardize_column_names
from serieslake.functions.parsing import is_finite, parse_date, parse_number
from serieslake.operators.frames import with_columns_no_pushdown
from serieslake.operators.skew import lookup_join

LOOKBACK_DAYS = 3650


def conform(
    rows: DataFrame,
    date_col: str = "data",
    value_col: str = "valor",
    pattern: str | None = None,
    on_error: str = "null",
) -> DataFrame:
    """Parse the date and value columns in place, preserving all rows and other columns.

    Dates are ``dd/MM/yyyy`` unless another Spark datetime ``pattern`` is given. Unparseable text
    becomes null, or fails the job if ``on_error`` is ``"fail"``.
    """
    if on_error not in ("null", "fail"):
        raise ValueError('on_error must be "null" or "fail"')

    def parse_column(name: str, parse: Callable[[Column], Column]) -> Column:
        text = F.col(name).cast("string")
        if on_error == "null":
            return parse(text)
        parse_error = F.raise_error(F.concat(F.lit(f"cannot type {name}: "), text))
        return F.when(text.isNotNull(), F.coalesce(parse(text), parse_error))

    to_date = (
        parse_date if pattern is None else lambda text: F.try_to_date(text, pattern)
    )
    return with_columns_no_pushdown(
        rows,
        {
            date_col: parse_column(date_col, to_date),
            value_col: parse_column(value_col, parse_number),
        },
    )


def drop_missing(
    rows: DataFrame, columns: Sequence[str] = ("data", "valor")
) -> DataFrame:
    """Drop the rows that have a null or NaN in any of ``columns``."""
    return rows.dropna(subset=list(columns))


def filter_trailing_window(
    rows: DataFrame, as_of: date, days: int = LOOKBACK_DAYS, date_col: str = "data"
) -> DataFrame:
    """Return rows dated from ``days`` before ``as_of`` through ``as_of``, inclusive."""
    start_date = as_of - timedelta(days)
    return rows.filter(
        F.col(date_col).between(date_literal(start_date), date_literal(as_of))
    )


def standardize_names(
    rows: DataFrame, renames: Mapping[str, str] = STANDARD_COLUMN_NAMES
) -> DataFrame:
    """Standardise column names. Raises ``ValueError`` if the resulting names collide."""
    raw_names = F.array(*map(F.lit, rows.columns))
    names = (
        rows.sparkSession.range(1)
        .select(standardize_column_names(raw_names, renames))
        .first()[0]
    )
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"column names collide once standardised: {duplicates}")
    return rows.toDF(*names)


def with_parsed_columns(records: DataFrame) -> DataFrame:
    """Add ``obs_date`` and ``value``, parsed from the ``data`` and ``valor`` string columns."""
    parsed_columns = {
        "obs_date": parse_date(F.col("data")),
        "value": parse_number(F.col("valor")),
    }
    return with_columns_no_pushdown(records, parsed_columns)


def is_valid() -> Column:
    """Return whether a parsed row has a valid date and a finite value. Never null."""
    return (
        F.col("obs_date").isNotNull()
        & F.col("value").isNotNull()
        & is_finite(F.col("value"))
    )


def filter_valid_rows(records: DataFrame) -> DataFrame:
    """Parse records and keep those with a valid ``obs_date`` and a finite ``value``."""
    return with_parsed_columns(records).filter(is_valid()).drop("data", "valor")


def filter_invalid_rows(records: DataFrame) -> DataFrame:
    """Return the records rejected by ``filter_valid_rows``, unchanged."""
    return with_parsed_columns(records).filter(~is_valid()).select(*records.columns)


def get_latest_per_date(rows: DataFrame, time_col: str = "ingested_at") -> DataFrame:
    """Deduplicate to the latest row per series and date, breaking ties by highest value."""
    return (
        rows.groupBy("series_id", "obs_date")
        .agg(F.max(F.struct(time_col, "value")).alias("latest"))
        .select("series_id", "obs_date", "latest.value", f"latest.{time_col}")
    )


def get_current_observations(bronze: DataFrame) -> DataFrame:
    """Return the current value per series and date: ``series_id, obs_date, value, ingested_at``."""
    return get_latest_per_date(filter_valid_rows(bronze))


def get_monthly_values(bronze: DataFrame) -> DataFrame:
    """Return the last observation per series and month: ``series_id, month_no, value``."""
    last_observation = F.max(F.struct("obs_date", "ingested_at", "value"))
    return (
        filter_valid_rows(bronze)
        .groupBy("series_id", month_no("obs_date").alias("month_no"))
        .agg(last_observation["value"].alias("value"))
    )


def compute_monthly_changes(monthly_values: DataFrame) -> DataFrame:
    """Return ``series_id, month_no, change`` for months whose previous month has a value."""
    change = F.col("value") - lag_by_periods("value", 1)
    changes = monthly_values.select("series_id", "month_no", change.alias("change"))
    return changes.filter(F.col("change").isNotNull())


def series_window(
    order_by: Column | str = "obs_date", keys: Sequence[str] = ("series_id",)
) -> WindowSpec:
    """Return a window partitioned by series and ordered by time."""
    return Window.partitionBy(*keys).orderBy(order_by)


def lag_by_periods(column: str, periods: int, period_col: str = "month_no") -> Column:
    """Return the value exactly ``periods`` calendar periods earlier, or null if there is no row."""
    return F.first(column).over(
        series_window(period_col).rangeBetween(-periods, -periods)
    )


def filter_by_catalog(
    rows: DataFrame, catalog: DataFrame, **filters: Sequence[str]
) -> DataFrame:
    """Keep rows of series whose catalog entries match ``filters``, e.g. ``unit=["price"]``.

    Apply this to raw rows to avoid parsing the excluded series.
    """
    for column, allowed_values in filters.items():
        catalog = catalog.filter(F.col(column).isin(list(allowed_values)))
    return lookup_join(rows, catalog.select("series_id"), ["series_id"], "left_semi")
