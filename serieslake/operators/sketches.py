"""Lake-wide statistics from mergeable sketches, so that only partial aggregates are shuffled."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from serieslake.operators.conform import filter_valid_rows
from serieslake.operators.periods import with_obs_year
from serieslake.operators.skew import lookup_join

QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def estimate_value_quantiles(
    bronze: DataFrame, catalog: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate p01, p50 and p99 of the valid values per unit and year, within ``rank_error``."""
    units = catalog.select("series_id", "unit")
    estimates = F.percentile_approx(
        "value", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        with_obs_year(filter_valid_rows(lookup_join(bronze, units, ["series_id"])))
        .groupBy("unit", "obs_year")
        .agg(
            F.count("*").alias("n_rows"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def estimate_distinct_coverage(
    bronze: DataFrame, precision_bits: int = 15
) -> DataFrame:
    """Estimate distinct series, observations and cumulative observations per ingestion month.

    The HyperLogLog sketches have a standard error of ``1.04 / sqrt(2 ** precision_bits)``. The
    cumulative union runs over one sketch per month.
    """
    monthly_sketches = (
        filter_valid_rows(bronze)
        .groupBy(F.trunc(F.to_date("ingested_at"), "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("series_id", precision_bits).alias("series"),
            F.hll_sketch_agg(F.xxhash64("series_id", "obs_date"), precision_bits).alias(
                "dates"
            ),
        )
    )
    cumulative_window = Window.orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return monthly_sketches.select(
        "month_start",
        "n_rows",
        F.hll_sketch_estimate("series").alias("est_series"),
        F.hll_sketch_estimate("dates").alias("est_observations"),
        F.hll_sketch_estimate(F.hll_union_agg("dates").over(cumulative_window)).alias(
            "est_observations_to_date"
        ),
    )


def find_heavy_hitters(lookups: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the series that account for more than ``min_share`` of all lookups, with counts.

    The counts are exact, since map-side aggregation on one column leaves little to shuffle.
    """
    counts = lookups.groupBy("series_id").agg(F.count("*").alias("est_lookups"))
    return counts.filter(
        F.col("est_lookups") > min_share * lookups.agg(F.count("*")).scalar()
    )
