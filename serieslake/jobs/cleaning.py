"""Data quality jobs that publish valid rows and quarantine the rest for inspection."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.operators.conform import is_valid, with_parsed_columns
from serieslake.operators.landing import header_names
from serieslake.operators.quality import evaluate_load_quality, validate
from serieslake.operators.skew import fits_broadcast, lookup_join
from serieslake.session import materialize_as_parquet, limit_task_size
from serieslake.sources.lake import Lake
from serieslake.sources.tables import Table

log = logging.getLogger(__name__)


class RowCountError(RuntimeError):
    """Raised when a write loses or duplicates rows. The target table is left unchanged."""


def build_clean_silver(lake: Lake, bronze: DataFrame, catalog: DataFrame) -> Table:
    """Overwrite ``clean_silver`` with one accepted value per series and date.

    Rejected rows are quarantined with their raw text and a reason. The table is published only if
    the accepted, duplicate, superseded and rejected row counts sum to the bronze row count.
    """
    validation = validate(bronze, catalog)
    quarantine = lake.quarantine("rows")
    quarantine.replace(validation.rejected)

    def reconcile_row_counts(accepted_df: DataFrame) -> None:
        dfs_to_count = {
            "accepted": accepted_df,
            "rejected": quarantine.read(),
            "bronze": bronze,
        }
        count_cols = {
            name: df.agg(F.count("*")).scalar() for name, df in dfs_to_count.items()
        }
        outcome_counts = validation.absorbed.withColumns(count_cols).first().asDict()
        n_bronze = outcome_counts.pop("bronze")
        if sum(outcome_counts.values()) != n_bronze:
            raise RowCountError(
                f"{outcome_counts} do not add up to the {n_bronze} rows of bronze"
            )
        log.info(
            "all %d rows of bronze are accounted for: %s", n_bronze, outcome_counts
        )

    table = lake.table("clean_silver")
    table.replace(validation.accepted, check=reconcile_row_counts)
    return table


def gate_loads(lake: Lake, bronze: DataFrame) -> Table:
    """Run quality checks on every load and return the results table.

    Valid rows from passing loads overwrite ``gated_silver``. Failed loads are quarantined in full,
    since even their parseable rows are suspect.
    """
    parsed_df = materialize_as_parquet(with_parsed_columns(bronze))
    results_table = lake.table("load_verdicts")
    with limit_task_size(parsed_df):
        results_table.replace(evaluate_load_quality(parsed_df))

        join_keys = ["load_id", "series_id"]
        failed_loads_df = results_table.read().filter("NOT passed").select(*join_keys)
        can_broadcast = fits_broadcast(failed_loads_df)
        quarantined_df = lookup_join(
            parsed_df, failed_loads_df, join_keys, "semi", can_broadcast
        )
        passed_df = lookup_join(
            parsed_df, failed_loads_df, join_keys, "anti", can_broadcast
        )
        lake.quarantine("loads").replace(quarantined_df.select(*bronze.columns))
        lake.table("gated_silver").replace(
            passed_df.filter(is_valid()).drop("data", "valor")
        )
    return results_table


def check_headers(lake: Lake, files: DataFrame) -> Table:
    """Store each header field's standardized name and reject files with name collisions."""
    table = lake.table("header_names")
    table.replace(header_names(files).hint("rebalance"))
    collisions_df = (
        table.read().filter("collides").select("file_id", "raw_name", "clean_name")
    )
    lake.set_aside("colliding_headers", collisions_df)
    return table
