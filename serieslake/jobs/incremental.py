"""Incrementally update the stored observations and their annual means.

The tables are partitioned by observation year, and a merge writes only the incoming rows.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.functions.dates import is_within
from serieslake.jobs.progress import unread_rows
from serieslake.operators.conform import (
    filter_invalid_rows,
    get_latest_per_date,
    get_current_observations,
    filter_valid_rows,
)
from serieslake.operators.landing import file_records, unreadable_files
from serieslake.operators.periods import with_obs_year, compute_series_annual_means
from serieslake.operators.revisions import OBSERVATION_KEY
from serieslake.session import materialize
from serieslake.sources.lake import Lake
from serieslake.sources.tables import CommitMetadata, Table

YEAR_KEY = ["series_id", "obs_year"]


def current_observations(lake: Lake) -> Table:
    """Return the silver table with one row per series and date, upserted from bronze."""
    return lake.table("observations", partition_by="obs_year")


def annual_means(lake: Lake) -> Table:
    """Return the table with the count and mean of ``current_observations`` per series and year."""
    return lake.table("annual_means", partition_by="obs_year")


def retracted_periods(lake: Lake) -> Table:
    """Return the table of ingestion periods (``since``, ``until``) whose loads were retracted."""
    return lake.table("withdrawn_periods")


def exclude_retracted_loads(lake: Lake, bronze: DataFrame) -> DataFrame:
    """Filter out rows ingested during retracted periods. There is one period per retraction."""
    if retracted_periods(lake).exists():
        for period in retracted_periods(lake).read().collect():
            bronze = bronze.filter(
                ~is_within("ingested_at", period.since, period.until)
            )
    return bronze


def merge_observations(
    lake: Lake,
    changes_df: DataFrame,
    metadata: CommitMetadata | None = None,
    delete: DataFrame | None = None,
) -> None:
    """Upsert observations, keeping the latest per key. Idempotent and order-independent."""
    ordering_cols = ["ingested_at", "value"]
    current_observations(lake).upsert(
        changes_df, OBSERVATION_KEY, metadata, delete, ordering_cols
    )


def recompute_annual_means(lake: Lake, year_keys_df: DataFrame) -> None:
    """Recompute ``annual_means`` for the given series and years, deleting any with no data left."""
    gold = annual_means(lake)
    means_df = compute_series_annual_means(
        current_observations(lake).read(year_keys_df)
    )
    updates_df = materialize(
        means_df.withColumn("refresh_no", F.lit(gold.version().number))
    )
    gold.upsert(
        updates_df,
        YEAR_KEY,
        delete=year_keys_df.distinct().join(updates_df, YEAR_KEY, "left_anti"),
    )


def refresh_annual_means(
    lake: Lake, bronze_path: str, until: datetime | None = None
) -> Table:
    """Merge unprocessed bronze rows into the observations and update ``annual_means``.

    Only the affected series and years are recomputed. Their ``refresh_no`` is 0 after the initial
    build and increases from there. Progress is committed last, so a run that fails between table
    writes can simply be retried.
    """
    with unread_rows(
        lake.table("annual_means_progress"), bronze_path, until
    ) as unprocessed_df:
        if unprocessed_df is not None:
            changes_df = materialize(
                with_obs_year(
                    get_current_observations(
                        exclude_retracted_loads(lake, unprocessed_df)
                    )
                )
            )
            merge_observations(lake, changes_df)
            recompute_annual_means(lake, changes_df.select(*YEAR_KEY))
    return annual_means(lake)


def merged_silver(lake: Lake) -> Table:
    """Return the silver table loaded directly from landing files.

    Audit columns record which merge wrote each row and with what outcome.
    """
    return lake.table("merged_silver", partition_by="obs_year")


def initialize_merged_silver(lake: Lake, bronze: DataFrame) -> None:
    """Overwrite ``merged_silver`` with the current observations from bronze."""
    table = merged_silver(lake)
    current_df = get_current_observations(bronze).withColumnRenamed(
        "ingested_at", "updated_at"
    )
    table.replace(_with_insert_audit_columns(current_df, table))


def merge_files(lake: Lake, files: DataFrame) -> DataFrame:
    """Upsert landing files into ``merged_silver``. Only newer records overwrite existing rows.

    Unreadable files and invalid records are quarantined. Returns the whole table, with this
    merge's ``outcome`` for each row: ``inserted``, ``updated``, ``confirmed`` or ``kept``.
    """
    table = merged_silver(lake)
    records_df = file_records(files)
    lake.set_aside("files", unreadable_files(files))
    lake.quarantine("records").replace(filter_invalid_rows(records_df))

    valid_df = filter_valid_rows(records_df).withColumnRenamed(
        "landed_at", "updated_at"
    )
    changes_df = materialize(
        _with_insert_audit_columns(get_latest_per_date(valid_df, "updated_at"), table)
    )
    if table.exists():
        changes_df = _filter_newer_changes(
            changes_df, table.read(changes_df.select(*OBSERVATION_KEY, "obs_year"))
        )
    table.upsert(changes_df, OBSERVATION_KEY)

    is_from_this_merge = F.col("merge_no") == table.version().number
    outcome = F.when(is_from_this_merge, F.col("outcome")).otherwise("kept")
    return table.read().select(
        *OBSERVATION_KEY, "value", "updated_at", outcome.alias("outcome")
    )


def _with_insert_audit_columns(df: DataFrame, table: Table) -> DataFrame:
    audit_cols = {
        "outcome": F.lit("inserted"),
        "merge_no": F.lit(table.version().number + 1),
    }
    return with_obs_year(df).withColumns(audit_cols)


def _filter_newer_changes(changes_df: DataFrame, target_df: DataFrame) -> DataFrame:
    existing_df = target_df.select(
        *OBSERVATION_KEY, F.struct("value", "updated_at").alias("old")
    )
    outcome = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("value") == F.col("old.value"), "confirmed")
        .otherwise("updated")
    )
    return (
        changes_df.join(existing_df, OBSERVATION_KEY, "left")
        .filter("old IS NULL OR updated_at > old.updated_at")
        .withColumn("outcome", outcome)
        .drop("old")
    )
