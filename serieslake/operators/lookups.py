"""Evaluate date-range lookups in bulk.

Lookups avoid a range join against the observations. Running totals are computed per series and
read at both range boundaries, so the cost does not depend on the length of the range. Hot series
are salted and replicated to mitigate skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serieslake.functions.dates import minute_no, end_date_or_max
from serieslake.operators.asof import salted_asof_join, sliced_asof_join
from serieslake.operators.conform import series_window
from serieslake.operators.frames import repartition_by_keys
from serieslake.operators.rates import with_log_growth
from serieslake.operators.revisions import OBSERVATION_KEY, get_publications
from serieslake.operators.skew import ROWS_PER_SPLIT, SALT, lookup_join, salt_hot_keys
from serieslake.session import materialize

_BAND_UNITS = (2.0**62, 2.0**31, 1.0)


def _running_total(total: Column) -> Column:
    return total.over(series_window().rowsBetween(Window.unboundedPreceding, 0))


def _split_by_magnitude(value: Column) -> list[Column]:
    """Split a number into parts of different magnitudes that add up to it exactly.

    Running sums of the whole-unit parts are exact, so one very large value does not cause
    precision loss in later ranges, as it would with a single running sum.
    """
    parts = []
    for unit in _BAND_UNITS:
        parts.append(F.rint(value / unit) * unit)
        value = value - parts[-1]
    return [*parts, value]


def _join_boundary_totals(
    ranges: DataFrame, totals: DataFrame, rows_per_split: int
) -> DataFrame:
    """Join ``totals`` as of the day before each range (``before``) and its end (``through``)."""
    boundaries = F.array(F.date_sub("first_day", 1), F.col("last_day"))
    probes = ranges.select("*", F.posexplode(boundaries).alias("end_no", "day"))
    joined = salted_asof_join(
        probes,
        totals,
        keys=["series_id"],
        on=("day", "obs_date"),
        into="totals",
        spread_by=["lookup_id"],
        rows_per_split=rows_per_split,
    )
    return joined.groupBy(*ranges.columns).agg(
        F.min_by("totals", "end_no").alias("before"),
        F.max_by("totals", "end_no").alias("through"),
    )


def _range_delta(total: str) -> Column:
    """Return the change in a running total between the range boundaries."""
    return F.coalesce(f"through.{total}", F.lit(0)) - F.coalesce(
        f"before.{total}", F.lit(0)
    )


def compute_range_means(
    lookups: DataFrame, observations: DataFrame, rows_per_split: int = ROWS_PER_SPLIT
) -> DataFrame:
    """Compute the count, mean and net change over each lookup's range; null bounds are open."""
    band_sums = {
        f"sum_{i}": F.sum(part)
        for i, part in enumerate(_split_by_magnitude(F.col("value")))
    }
    totals = observations.select(
        "series_id",
        "obs_date",
        "value",
        F.lead("value").over(series_window()).alias("next_value"),
        _running_total(F.first("value")).alias("first_value"),
        _running_total(F.count("*")).alias("n_obs"),
        *(_running_total(total).alias(name) for name, total in band_sums.items()),
    )
    ranges = lookups.select(
        "lookup_id",
        "series_id",
        F.col("start_date").alias("first_day"),
        end_date_or_max("end_date").alias("last_day"),
    )
    n_obs = F.greatest(_range_delta("n_obs"), F.lit(0))
    opening_value = F.coalesce("before.next_value", "through.first_value")
    return _join_boundary_totals(ranges, totals, rows_per_split).select(
        "lookup_id",
        n_obs.alias("n_obs"),
        F.when(n_obs > 0, sum(map(_range_delta, band_sums)) / n_obs).alias(
            "mean_value"
        ),
        F.when(n_obs > 0, F.col("through.value") - opening_value).alias("net_change"),
    )


def compute_accruals(
    lookups: DataFrame, daily_rates: DataFrame, rows_per_split: int = ROWS_PER_SPLIT
) -> DataFrame:
    """Compound each lookup's amount at the daily rates in ``[start_date, end_date)``."""
    totals = with_log_growth(daily_rates).select(
        "series_id",
        "obs_date",
        _running_total(F.count("*")).alias("n_obs"),
        _running_total(F.sum("log_growth")).alias("log_growth"),
    )
    ranges = lookups.filter(F.col("amount").isNotNull()).select(
        "lookup_id",
        "series_id",
        F.col("amount").cast("double").alias("amount"),
        (F.col("start_date") <= F.col("end_date")).alias("is_proper"),
        F.col("start_date").alias("first_day"),
        F.date_sub("end_date", 1).alias("last_day"),
    )
    factor = F.when(F.col("is_proper"), F.exp(_range_delta("log_growth")))
    return _join_boundary_totals(ranges, totals, rows_per_split).select(
        "lookup_id",
        F.when(F.col("is_proper"), _range_delta("n_obs")).alias("n_obs"),
        factor.alias("factor"),
        (F.col("amount") * factor).alias("accrued"),
    )


def _build_arrival_calendars(publications: DataFrame) -> DataFrame:
    """Collect each series' dates and their first ingestion times by month, latest month first."""
    day_entry = F.struct("obs_date", "known_since")
    month_entry = F.struct("month", "known_since", "days")
    arrivals = publications.groupBy(*OBSERVATION_KEY).agg(
        F.min("ingested_at").alias("known_since")
    )
    return (
        repartition_by_keys(arrivals, "series_id")
        .groupBy("series_id", F.trunc("obs_date", "month").alias("month"))
        .agg(
            F.collect_list(day_entry).alias("days"),
            F.min("known_since").alias("known_since"),
        )
        .groupBy("series_id")
        .agg(F.sort_array(F.collect_list(month_entry), asc=False).alias("months"))
    )


def lookup_point_in_time(
    lookups: DataFrame, bronze: DataFrame, rows_per_split: int = ROWS_PER_SPLIT
) -> DataFrame:
    """Return the latest observation and version available as of each lookup's ``asked_at``.

    The date comes from the series' arrival calendar: it is in the latest month with data ingested
    by ``asked_at`` or, if ``end_date`` excludes that data, in the previous such month. The version
    is then resolved with an as-of join on ingestion time.
    """
    publications = materialize(get_publications(bronze))

    def filter_visible(entries: Column, date_field: str) -> Column:
        end = end_date_or_max("end_date")
        asked_at = F.col("asked_at")
        return F.filter(
            entries, lambda x: (x[date_field] <= end) & (x["known_since"] <= asked_at)
        )

    latest_months = F.slice(filter_visible(F.col("months"), "month"), 1, 2)
    obs_date = F.array_max(
        filter_visible(F.flatten(latest_months["days"]), "obs_date")["obs_date"]
    )
    lookups, calendars = salt_hot_keys(
        lookups,
        _build_arrival_calendars(publications),
        ["series_id"],
        ["lookup_id"],
        rows_per_split,
    )
    dated_lookups = materialize(
        repartition_by_keys(lookups, "series_id", SALT)
        .join(calendars.hint("merge"), ["series_id", SALT], "left")
        .select("lookup_id", "series_id", "asked_at", obs_date.alias("obs_date"))
    )
    requested_keys = dated_lookups.select(*OBSERVATION_KEY).distinct()
    versions = materialize(
        lookup_join(publications, requested_keys, OBSERVATION_KEY, "left_semi")
    )
    joined = sliced_asof_join(
        dated_lookups,
        versions,
        keys=OBSERVATION_KEY,
        on=("asked_at", "ingested_at"),
        into="known",
        spread_by=["lookup_id"],
        slice_of=minute_no,
        rows_per_split=rows_per_split,
    )
    return joined.select("lookup_id", "obs_date", "known.value", "known.ingested_at")
