"""Revision tracking: how published values change across loads."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serieslake.functions.dates import date_literal, minute_no, timestamp_ntz_literal
from serieslake.operators.conform import series_window, filter_valid_rows
from serieslake.operators.periods import count_and_mean, with_obs_year
from serieslake.operators.skew import lookup_join
from serieslake.session import materialize

OBSERVATION_KEY = ["series_id", "obs_date"]


def get_publications(bronze: DataFrame) -> DataFrame:
    """Return the maximum valid value per series, date and ingestion timestamp."""
    grouped = filter_valid_rows(bronze).groupBy(*OBSERVATION_KEY, "ingested_at")
    return grouped.agg(F.max("value").alias("value"))


def first_value() -> Column:
    """Return an aggregate for the earliest published value, breaking ties by highest value."""
    return -F.min(F.struct("ingested_at", (-F.col("value")).alias("negated")))[
        "negated"
    ]


def _drop_consecutive_duplicates(rows: DataFrame, *extra_keys: str) -> DataFrame:
    window = Window.partitionBy(*OBSERVATION_KEY, *extra_keys).orderBy("ingested_at")
    is_repeat = F.col("value").eqNullSafe(F.lag("value").over(window))
    return (
        rows.withColumn("is_repeat", is_repeat)
        .filter("NOT is_repeat")
        .drop("is_repeat")
    )


def _deduplicate_within_hour(publications: DataFrame) -> DataFrame:
    """Add an ingestion ``hour`` column and drop consecutive duplicate values within each hour.

    A frequently fetched observation can have any number of publications but spans a bounded
    number of hours, which can be processed in parallel.
    """
    hour = F.floor(minute_no("ingested_at") / 60)
    return _drop_consecutive_duplicates(publications.withColumn("hour", hour), "hour")


def get_last_change_per_hour(publications: DataFrame) -> DataFrame:
    """Return the last change of each hour in which an observation appeared or changed value."""
    non_key_cols = [
        name for name in publications.columns if name not in OBSERVATION_KEY
    ]
    last = F.max_by(F.struct(*non_key_cols), "ingested_at").alias("last")
    hourly = (
        _deduplicate_within_hour(publications)
        .groupBy(*OBSERVATION_KEY, "hour")
        .agg(last)
    )
    return _drop_consecutive_duplicates(hourly.select(*OBSERVATION_KEY, "last.*"))


def history(bronze: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history: every version of each observation with its validity interval.

    To limit skew, only the first row of each hour enters the per-observation window. The hour's
    last version number and that version's end time are computed on this row, then joined back to
    the hour's remaining rows.
    """
    hour_key = [*OBSERVATION_KEY, "hour"]
    hour_window = Window.partitionBy(*hour_key).orderBy("ingested_at")
    full_hour_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    changes = _deduplicate_within_hour(get_publications(bronze)).withColumns(
        {
            "place": F.row_number().over(hour_window),
            "next_at": F.lead("ingested_at").over(hour_window),
            "n_changes": F.count("*").over(full_hour_window),
            "closing": F.last("value").over(full_hour_window),
        }
    )

    obs_window = Window.partitionBy(*OBSERVATION_KEY).orderBy("hour")
    is_new = F.col("is_new")
    first_version_at = F.when(is_new, F.col("ingested_at")).otherwise(F.col("next_at"))
    first_rows = materialize(
        changes.filter("place = 1")
        .withColumn(
            "is_new", ~F.col("value").eqNullSafe(F.lag("closing").over(obs_window))
        )
        .withColumn("n_versions", F.col("n_changes") - (~is_new).cast("int"))
        .filter("n_versions > 0")
        .withColumn("last_no", F.sum("n_versions").over(obs_window))
        .withColumn("last_until", F.lead(first_version_at).over(obs_window))
    )
    multi_row_hours = first_rows.filter("n_changes > 1").select(
        *hour_key, "last_no", "last_until"
    )
    remaining_rows = changes.filter("place > 1").join(multi_row_hours, hour_key)
    versions = first_rows.filter(is_new).unionByName(
        remaining_rows, allowMissingColumns=True
    )
    return versions.select(
        *OBSERVATION_KEY,
        F.expr("int(last_no - n_changes + place)").alias("version_no"),
        "value",
        F.col("ingested_at").alias("valid_from"),
        F.coalesce("next_at", "last_until").alias("valid_to"),
    )


def summarize_revisions(bronze: DataFrame) -> DataFrame:
    """Summarize the count and size of net revisions (final minus first value) per series."""
    final_value = F.max(F.struct("ingested_at", "value"))["value"]
    revision = F.nullif(F.col("revision"), F.lit(0.0))
    return (
        filter_valid_rows(bronze)
        .groupBy(*OBSERVATION_KEY)
        .agg((final_value - first_value()).alias("revision"))
        .groupBy("series_id")
        .agg(
            F.count("*").alias("n_dates"),
            F.count(revision).alias("n_revised"),
            F.avg(revision).alias("mean_revision"),
            F.avg(F.abs(revision)).alias("mean_abs_revision"),
            F.max(F.abs(revision)).alias("max_abs_revision"),
        )
    )


def compute_arrival_lags(bronze: DataFrame) -> DataFrame:
    """Compute per-series statistics of the lag in days from observation date to first ingestion.

    Only arrivals after the initial load that advanced the series' latest date are included.
    This excludes backfills, which do not reflect the source's latency.
    """
    later_dates = series_window(F.desc("obs_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    first_seen = F.col("first_seen")
    lag_days = F.datediff(F.to_date("first_seen"), "obs_date")
    advances_max_date = F.coalesce(
        first_seen < F.min(first_seen).over(later_dates), F.lit(True)
    )
    is_after_initial_load = first_seen > F.min(first_seen).over(
        Window.partitionBy("series_id")
    )
    return (
        filter_valid_rows(bronze)
        .groupBy(*OBSERVATION_KEY)
        .agg(F.min("ingested_at").alias("first_seen"))
        .withColumn("counts", advances_max_date & is_after_initial_load)
        .filter("counts")
        .groupBy("series_id")
        .agg(
            F.count("*").alias("n_arrivals"),
            F.min(lag_days).alias("min_lag_days"),
            F.median(lag_days).alias("median_lag_days"),
            F.percentile(lag_days, 0.9).alias("p90_lag_days"),
        )
    )


def compute_vintage_means(bronze: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Compute point-in-time annual means as of the start of each cutoff date.

    All cutoffs are evaluated in a single aggregation, so bronze is scanned and shuffled only once.
    """

    def build_vintage(cutoff: date) -> Column:
        is_before_cutoff = F.col("ingested_at") < timestamp_ntz_literal(cutoff)
        latest = F.max(F.when(is_before_cutoff, F.struct("ingested_at", "value")))
        return F.struct(
            date_literal(cutoff).alias("cutoff"), latest["value"].alias("value")
        )

    vintages = (
        filter_valid_rows(
            bronze.filter(F.col("ingested_at") < timestamp_ntz_literal(max(cutoffs)))
        )
        .groupBy(*OBSERVATION_KEY)
        .agg(F.array(*map(build_vintage, sorted(set(cutoffs)))).alias("vintages"))
    )
    return (
        with_obs_year(vintages)
        .select("series_id", "obs_year", F.inline("vintages"))
        .filter(F.col("value").isNotNull())
        .groupBy("cutoff", "series_id", "obs_year")
        .agg(*count_and_mean())
    )


def sightings(rows: DataFrame) -> DataFrame:
    """Return the ``first_at`` and ``last_at`` ingestion times per observation and value."""
    ingested_at = F.col("ingested_at")
    return merge_sightings(
        rows.withColumns({"first_at": ingested_at, "last_at": ingested_at})
    )


def merge_sightings(rows: DataFrame) -> DataFrame:
    """Merge ``sightings`` results into one row per observation and value. Idempotent."""
    return rows.groupBy(*OBSERVATION_KEY, "value").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )


def find_revised_observations(sightings_df: DataFrame) -> DataFrame:
    """Return the observations with more than one distinct value in a ``sightings`` result."""
    revised = materialize(
        sightings_df.groupBy(*OBSERVATION_KEY)
        .agg(
            F.count("*").alias("n_values"),
            F.min(F.struct("first_at", "value"))["value"].alias("first_value"),
            F.max(F.struct("last_at", "value"))["value"].alias("latest_value"),
        )
        .filter("n_values > 1")
    )
    return (
        lookup_join(sightings_df, revised, OBSERVATION_KEY, "inner")
        .filter("value != first_value")
        .groupBy(*revised.columns)
        .agg(F.min("first_at").alias("first_changed_at"))
    )
