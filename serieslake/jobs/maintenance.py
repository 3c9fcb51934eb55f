"""Maintenance jobs that rewrite silver in place. On failure, readers see the previous version."""

import math
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.jobs.cleaning import RowCountError
from serieslake.operators.conform import LOOKBACK_DAYS, conform, filter_trailing_window
from serieslake.session import session_settings
from serieslake.sources.lake import Lake
from serieslake.sources.tables import Table

TARGET_FILE_BYTES = 128 * 2**20

# Only a task's last file can be undersized, so size each task to write several files.
_FILES_PER_TASK = 4
# With one open writer per output partition, a task can write its rows without sorting them first.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 64}


def apply_retention(lake: Lake, run_date: date, days: int = LOOKBACK_DAYS) -> None:
    """Keep only silver rows dated within ``days`` before ``run_date``, preserving partitioning.

    If the table is compacted by year, only the first and last year are read and rewritten.
    """
    retention_filter = partial(filter_trailing_window, as_of=run_date, days=days)
    partition_col = lake.silver.layout()
    first_year = (run_date - timedelta(days)).year
    last_year = run_date.year
    if partition_col == "ano" and isinstance(lake.silver, Table):
        lake.silver.trim(
            retention_filter,
            whole=range(first_year + 1, last_year),
            partly=[first_year, last_year],
        )
    else:
        lake.layer("silver", partition_col, rebalance=False).replace(
            retention_filter(lake.silver.read())
        )


def build_silver_by_ingestion_month(lake: Lake, bronze: DataFrame) -> None:
    """Overwrite silver with typed bronze rows, partitioned by ingestion month.

    This avoids a shuffle but produces many small files, each spanning all years.
    """
    load_month = F.trunc(F.to_date("ingested_at"), "month").alias("load_month")
    typed_df = conform(bronze.select("series_id", "data", "valor", load_month))
    with session_settings(lake.spark, _UNSORTED_WRITE_CONF):
        lake.layer("silver", partition_by="load_month", rebalance=False).replace(
            typed_df
        )


def compact_silver(lake: Lake, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact silver into files near the target size, partitioned by year.

    The new files are published only after their row count is verified to match the original.
    """
    silver_df = lake.silver.read().select(
        "series_id", "data", "valor", F.year("data").alias("ano")
    )
    n_before = silver_df.count()
    rows_per_file = math.ceil(target_file_bytes * n_before / max(lake.silver.size(), 1))

    def validate_row_count(compacted_df: DataFrame) -> None:
        if (n_after := compacted_df.count()) != n_before:
            raise RowCountError(f"compaction turned {n_before} rows into {n_after}")

    file_size_conf = {
        "spark.sql.adaptive.enabled": True,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _FILES_PER_TASK
        * target_file_bytes,
        "spark.sql.files.maxRecordsPerFile": rows_per_file,
    }
    with session_settings(lake.spark, file_size_conf | _UNSORTED_WRITE_CONF):
        lake.layer("silver", partition_by="ano").replace(
            silver_df, check=validate_row_count
        )


def silver_inventory(lake: Lake) -> DataFrame:
    """Summarize silver by year: date range and row, non-null value, series and file counts."""
    file_series_stats_df = (
        lake.silver.read()
        .withColumn("file", F.input_file_name())
        .groupBy(F.year("data").alias("ano"), "file", "series_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("valor").alias("n_values"),
            F.min("data").alias("first_date"),
            F.max("data").alias("last_date"),
        )
    )
    return file_series_stats_df.groupBy("ano").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_values").alias("n_values"),
        F.count_distinct("series_id").alias("n_series"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count_distinct("file").alias("n_files"),
    )
