"""Retract bad loads from the stored observations and annual means. Bronze is left unchanged."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.functions.dates import is_within, timestamp_ntz_literal
from serieslake.jobs.incremental import (
    YEAR_KEY,
    recompute_annual_means,
    current_observations,
    merge_observations,
    retracted_periods,
    exclude_retracted_loads,
)
from serieslake.operators.conform import get_current_observations
from serieslake.operators.frames import create_single_row_df
from serieslake.operators.revisions import OBSERVATION_KEY
from serieslake.operators.skew import lookup_join
from serieslake.session import materialize
from serieslake.sources.lake import Lake
from serieslake.sources.tables import Table


def retractions(lake: Lake) -> Table:
    """Return the log of observations changed by retractions. ``new_value`` is null for deletes."""
    return lake.table("retractions")


def retract_loads(
    lake: Lake, bronze: DataFrame, since: datetime, until: datetime
) -> None:
    """Roll back the effects of rows ingested in the interval ``[since, until)``.

    Only observations whose current value was ingested in that period are affected. Each reverts to
    its latest remaining value, or is deleted if there is none. Changes are logged first and applied
    from that log, so an interrupted run can be retried. The period is recorded last, after which
    reruns are no-ops and later refreshes skip its rows.
    """
    bounds = {
        "since": timestamp_ntz_literal(since),
        "until": timestamp_ntz_literal(until),
    }
    period_df = create_single_row_df(lake.spark, bounds)
    periods_table = retracted_periods(lake)
    if periods_table.exists() and not periods_table.read(period_df).isEmpty():
        return
    is_retracted = is_within("ingested_at", since, until)
    retracted_df = bronze.filter(is_retracted)
    loads_df = retracted_df.groupBy("load_id", "ingested_at").agg(
        F.count("*").alias("n_rows")
    )
    lake.table("withdrawn_loads").upsert(loads_df, ["load_id", "ingested_at"])

    affected_df = current_observations(lake).read().filter(is_retracted)
    affected_df = materialize(
        affected_df.selectExpr(*OBSERVATION_KEY, "obs_year", "value AS old_value")
    )
    remaining_df = exclude_retracted_loads(lake, bronze.filter(~is_retracted))
    remaining_df = lookup_join(
        remaining_df,
        affected_df.select("series_id").distinct(),
        ["series_id"],
        "left_semi",
    )
    fallback_df = get_current_observations(remaining_df).withColumnRenamed(
        "value", "new_value"
    )
    log_entries_df = affected_df.join(fallback_df, OBSERVATION_KEY, "left").withColumns(
        bounds
    )
    retractions(lake).upsert(log_entries_df, [*bounds, *OBSERVATION_KEY])

    changes_df = retractions(lake).read(period_df)
    restored_df = changes_df.selectExpr(
        *OBSERVATION_KEY, "new_value AS value", "ingested_at", "obs_year"
    )
    merge_observations(
        lake,
        restored_df.dropna(),
        delete=changes_df.select(*OBSERVATION_KEY, "obs_year"),
    )
    recompute_annual_means(lake, changes_df.select(*YEAR_KEY))
    periods_table.append(period_df)
