"""Detect, report and repair data quality issues in raw rows."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serieslake.functions.dates import date_literal
from serieslake.functions.parsing import (
    finite_or_null,
    is_finite,
    parse_date_leniently,
    parse_number_leniently,
)
from serieslake.functions.values import mapped
from serieslake.operators.conform import (
    series_window,
    filter_invalid_rows,
    is_valid,
    filter_valid_rows,
    with_parsed_columns,
)
from serieslake.operators.frames import with_columns_no_pushdown
from serieslake.operators.skew import lookup_join
from serieslake.session import materialize_as_parquet

# Per periodicity: the age in days beyond which a series is stale.
STALE_AFTER_DAYS = {"D": 14, "W": 30, "M": 120, "Q": 270, "A": 850}
# Per periodicity: the maximum median gap in days. Anything longer is annual.
MAX_GAP_DAYS = {"D": 4, "W": 10, "M": 45, "Q": 135}
# Five standard deviations of a normal distribution, in median absolute deviations (MADs).
SPIKE_MADS = 7.413


def _with_bounds(records: DataFrame, catalog: DataFrame) -> DataFrame:
    bounds = catalog.select("series_id", "lower_bound", "upper_bound")
    bounds = bounds.filter("lower_bound IS NOT NULL OR upper_bound IS NOT NULL")
    return lookup_join(records, bounds, ["series_id"])


def _is_below_lower_bound() -> Column:
    return F.col("value") < F.col("lower_bound")


def _is_above_upper_bound() -> Column:
    return F.col("value") > F.col("upper_bound")


def filter_within_bounds(bronze: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the valid rows within their series' bounds, ignoring null bounds."""
    valid_rows = filter_valid_rows(_with_bounds(bronze, catalog))
    return valid_rows.filter(
        ~(_is_below_lower_bound() | _is_above_upper_bound()).eqNullSafe(True)
    ).drop("lower_bound", "upper_bound")


def find_bound_violations(bronze: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the distinct valid values outside their series' bounds, with the violated bound."""
    violations = filter_valid_rows(_with_bounds(bronze, catalog)).filter(
        _is_below_lower_bound() | _is_above_upper_bound()
    )
    return violations.select(
        "series_id",
        "obs_date",
        "value",
        F.when(_is_below_lower_bound(), "low").otherwise("high").alias("side"),
        F.when(_is_below_lower_bound(), F.col("lower_bound"))
        .otherwise(F.col("upper_bound"))
        .alias("bound"),
    ).distinct()


@dataclass(frozen=True)
class ValidationResult:
    """The result of validating bronze rows.

    ``accepted`` has one row per series and date, ``rejected`` has every failed row with its reason,
    and ``absorbed`` is a single row counting the rows dropped as ``repeated`` or ``superseded``.
    """

    accepted: DataFrame
    rejected: DataFrame
    absorbed: DataFrame


def validate(bronze: DataFrame, catalog: DataFrame) -> ValidationResult:
    """Reject rows that fail row-level checks, then dates whose latest rows conflict.

    Bronze is parsed once and materialized with rejection reasons. Only valid rows are shuffled.
    """
    rejection_reason = (
        F.when(F.coalesce("data", F.lit("")) == "", "missing_date")
        .when(F.col("obs_date").isNull(), "bad_date")
        .when(F.coalesce("valor", F.lit("")) == "", "missing_value")
        .when(F.col("value").isNull(), "bad_value")
        .when(~is_finite(F.col("value")), "not_finite")
        .when(_is_below_lower_bound() | _is_above_upper_bound(), "out_of_bounds")
    )
    parsed = with_parsed_columns(_with_bounds(bronze, catalog))
    checked = materialize_as_parquet(
        parsed.withColumn("reason", rejection_reason).drop("lower_bound", "upper_bound")
    )
    valid_rows = checked.filter("reason IS NULL")

    version_keys = ["series_id", "obs_date", "ingested_at"]
    latest_versions = materialize_as_parquet(
        valid_rows.groupBy(*version_keys)
        .agg(
            F.max("value").alias("value"),
            (F.min("value") == F.max("value")).alias("agrees"),
            F.count("*").alias("n_latest"),
        )
        .groupBy("series_id", "obs_date")
        .agg(
            F.max(F.struct("ingested_at", "value", "agrees", "n_latest")).alias(
                "latest"
            ),
            F.sum("n_latest").alias("n_rows"),
        )
        .select("series_id", "obs_date", "n_rows", "latest.*")
    )

    conflicts = lookup_join(
        valid_rows,
        latest_versions.filter("NOT agrees").select(*version_keys),
        version_keys,
        "left_semi",
    )
    rejected = checked.filter("reason IS NOT NULL").union(
        conflicts.fillna({"reason": "conflict"})
    )
    return ValidationResult(
        accepted=latest_versions.filter("agrees").select(
            "series_id", "obs_date", "value", "ingested_at"
        ),
        rejected=rejected.select("series_id", "load_id", "data", "valor", "reason"),
        absorbed=latest_versions.selectExpr(
            "coalesce(sum(n_latest - 1) FILTER (WHERE agrees), 0) AS repeated",
            "coalesce(sum(n_rows - n_latest), 0) AS superseded",
        ),
    )


def evaluate_load_quality(parsed: DataFrame, max_invalid_percent: int = 5) -> DataFrame:
    """Count quality issues per load and series, and check against ``max_invalid_percent``.

    Expects the output of ``with_parsed_columns``. Distinct dates are counted with bitmaps, so a
    task keeps one entry per 64 days of a load.
    """
    epoch_day = F.unix_date("obs_date")
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), epoch_day.bitwiseAND(63)
    )
    counts = {
        "n_rows": F.count("*"),
        "n_bad_dates": F.count_if(F.col("obs_date").isNull()),
        "n_bad_values": F.count_if(finite_or_null(F.col("value")).isNull()),
        "n_bad": F.count_if(~is_valid()),
        "n_repeats": F.count("obs_date")
        - F.coalesce(F.bit_count(F.bit_or(day_bit)), F.lit(0)),
    }
    return (
        parsed.groupBy("load_id", "series_id", F.shiftright(epoch_day, 6))
        .agg(*(count.alias(name) for name, count in counts.items()))
        .groupBy("load_id", "series_id")
        .agg(*(F.sum(name).alias(name) for name in counts))
        .withColumn(
            "passed", F.col("n_bad") * 100 <= F.col("n_rows") * max_invalid_percent
        )
    )


def profile_series(bronze: DataFrame) -> DataFrame:
    """Compute raw row and error counts, date range and finite-value statistics per series."""
    finite_value = finite_or_null(F.col("value"))
    return (
        with_parsed_columns(bronze)
        .groupBy("series_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("obs_date").isNull()).alias("n_null_dates"),
            F.count_if(F.col("value").isNull()).alias("n_null_values"),
            F.count_if(~is_finite(F.col("value"))).alias("n_not_finite"),
            F.count_distinct("obs_date").alias("n_dates"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            F.avg(finite_value).alias("mean_value"),
        )
    )


def check_freshness(bronze: DataFrame, catalog: DataFrame, run_date: date) -> DataFrame:
    """Classify freshness as of ``run_date`` from each series' latest valid row and periodicity."""
    as_of_date = date_literal(run_date)
    is_eligible = is_valid() & (F.col("obs_date") <= as_of_date)
    last_dates = (
        with_parsed_columns(bronze)
        .groupBy("series_id")
        .agg(F.max(F.when(is_eligible, F.col("obs_date"))).alias("last_date"))
    )
    thresholds = catalog.select(
        "series_id",
        mapped("periodicity", STALE_AFTER_DAYS).alias("stale_after"),
        F.lit(True).alias("is_listed"),
    )
    age = F.datediff(as_of_date, "last_date")
    freshness = (
        F.when(F.col("is_listed").isNull(), "unlisted")
        .when(age.isNull(), "no_data")
        .when(F.col("stale_after").isNull(), "unknown")
        .when(age > F.col("stale_after"), "stale")
        .otherwise("fresh")
    )
    return last_dates.join(thresholds, "series_id", "full").select(
        "series_id", "last_date", age.alias("age_days"), freshness.alias("freshness")
    )


def detect_periodicity(bronze: DataFrame, catalog: DataFrame) -> DataFrame:
    """Infer each series' periodicity from its median date gap and compare it with the catalog."""
    gap = F.datediff("obs_date", F.lag("obs_date").over(series_window()))
    lower_median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY gap)").cast(
        "int"
    )
    medians = (
        filter_valid_rows(bronze)
        .select("series_id", "obs_date")
        .distinct()
        .withColumn("gap", gap)
        .filter(F.col("gap").isNotNull())
        .groupBy("series_id")
        .agg(lower_median.alias("median_gap"))
    )
    candidates = (
        F.when(F.col("median_gap") <= days, code) for code, days in MAX_GAP_DAYS.items()
    )
    inferred = F.coalesce(*candidates, F.lit("A"))
    return medians.join(catalog, "series_id", "left").select(
        "series_id",
        "median_gap",
        inferred.alias("inferred"),
        F.col("periodicity").alias("declared"),
        (inferred != F.col("periodicity")).alias("mismatch"),
    )


def repair_rows(bronze: DataFrame) -> DataFrame:
    """Recover rows that fail strict parsing by parsing their date and value leniently."""
    lenient_columns = {
        "obs_date": parse_date_leniently(F.col("data")),
        "value": parse_number_leniently(F.col("valor")),
    }
    repaired = with_columns_no_pushdown(
        filter_invalid_rows(bronze), lenient_columns
    ).filter(is_valid())
    return repaired.select("series_id", "load_id", "data", "valor", "obs_date", "value")


def detect_spikes(
    observations: DataFrame, half_window: int = 5, n_mads: float = SPIKE_MADS
) -> DataFrame:
    """Return observations more than ``n_mads`` local MADs from the local median (Hampel filter).

    The window covers the observation and up to ``half_window`` rows on each side.
    """

    def array_median(sorted_col: str) -> Column:
        size = F.size(sorted_col)
        lower = F.shiftright(size - 1, 1)
        upper = F.shiftright(size, 1)
        return (F.get(sorted_col, lower) + F.get(sorted_col, upper)) / 2

    window_values = F.collect_list("value").over(
        series_window().rowsBetween(-half_window, half_window)
    )
    abs_deviations = F.transform(
        "nearby", lambda value: F.abs(value - F.col("local_median"))
    )
    df = observations.withColumn("nearby", F.sort_array(window_values))
    df = with_columns_no_pushdown(df, {"local_median": array_median("nearby")})
    df = with_columns_no_pushdown(df, {"distances": F.sort_array(abs_deviations)})
    return (
        df.withColumn("local_mad", array_median("distances"))
        .filter(
            F.abs(F.col("value") - F.col("local_median")) > n_mads * F.col("local_mad")
        )
        .select("series_id", "obs_date", "value", "local_median", "local_mad")
    )
