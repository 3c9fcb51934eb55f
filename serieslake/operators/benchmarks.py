"""Compare series with the benchmarks assigned to them in the catalog.

The join key is skewed: a single benchmark, notably the policy rate, may cover a third of the
catalog. The series that reference it (its followers) are salted into groups, and the benchmark is
replicated to each group.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.functions.dates import month_no, month_start
from serieslake.functions.values import varies
from serieslake.operators.asof import asof_join
from serieslake.operators.skew import SALT, salt_hot_keys, salted_join
from serieslake.session import materialize

FOLLOWERS_PER_SPLIT = 50
MIN_MONTHS = 24


def _filter_followers(catalog: DataFrame) -> DataFrame:
    return catalog.filter(F.col("benchmark_id").isNotNull())


def get_benchmark_pairs(catalog: DataFrame) -> DataFrame:
    """Pair series with catalogued benchmarks: ``series_id, unit, benchmark_id, benchmark_unit``."""
    followers = _filter_followers(catalog).select("series_id", "unit", "benchmark_id")
    benchmarks = catalog.selectExpr(
        "series_id AS benchmark_id", "unit AS benchmark_unit"
    )
    return salted_join(followers, benchmarks, ["benchmark_id"], ["series_id"])


def _select_benchmark_rows(df: DataFrame, followers: DataFrame) -> DataFrame:
    """Return the rows of the benchmarks referenced by ``followers``, keyed by ``benchmark_id``."""
    benchmark_ids = followers.select("benchmark_id").distinct()
    return df.withColumnRenamed("series_id", "benchmark_id").join(
        benchmark_ids, "benchmark_id"
    )


def _with_benchmark_months(
    followers: DataFrame,
    monthly_df: DataFrame,
    value_col: str,
    how: str,
    followers_per_split: int,
) -> DataFrame:
    """Return ``series_id`` and a ``benchmark`` map from ``month_no`` to its ``value_col``."""
    month_map = F.map_from_entries(F.collect_list(F.struct("month_no", value_col)))
    join_keys = ["benchmark_id"]
    benchmark_maps = (
        _select_benchmark_rows(monthly_df, followers)
        .groupBy(*join_keys)
        .agg(month_map.alias("benchmark"))
    )
    joined = salted_join(
        followers, benchmark_maps, join_keys, ["series_id"], how, followers_per_split
    )
    return joined.select("series_id", "benchmark")


def compute_spreads(
    observations: DataFrame,
    catalog: DataFrame,
    followers_per_split: int = FOLLOWERS_PER_SPLIT,
) -> DataFrame:
    """Subtract the benchmark's as-of value from each observation, where the units match."""
    pairs = get_benchmark_pairs(catalog).filter("unit = benchmark_unit")
    followers = materialize(pairs.select("series_id", "benchmark_id"))
    observations = observations.select("series_id", "obs_date", "value")
    salted_followers, salted_benchmarks = salt_hot_keys(
        followers,
        _select_benchmark_rows(observations, followers),
        ["benchmark_id"],
        ["series_id"],
        followers_per_split,
    )
    salted_obs = observations.join(salted_followers, "series_id")
    join_keys = ["benchmark_id", SALT]
    matched = asof_join(
        salted_obs,
        salted_benchmarks,
        join_keys,
        on=("obs_date", "obs_date"),
        into="benchmark",
    )
    return matched.select(
        "series_id",
        "obs_date",
        "value",
        "benchmark_id",
        F.col("benchmark.obs_date").alias("benchmark_date"),
        F.col("benchmark.value").alias("benchmark_value"),
        (F.col("value") - F.col("benchmark.value")).alias("spread"),
    )


def deflate(
    observations: DataFrame,
    monthly_indices: DataFrame,
    catalog: DataFrame,
    followers_per_split: int = FOLLOWERS_PER_SPLIT,
) -> DataFrame:
    """Convert monetary series benchmarked to a price index to real values at its latest prices."""
    pairs = get_benchmark_pairs(catalog).filter(
        "unit = 'money' AND benchmark_unit = 'index'"
    )
    followers = materialize(pairs.select("series_id", "benchmark_id"))
    deflators = _with_benchmark_months(
        followers,
        monthly_indices.filter("value > 0"),
        "value",
        "left",
        followers_per_split,
    ).withColumn("base_no", F.array_max(F.map_keys("benchmark")))
    base_price = F.try_element_at("benchmark", F.col("base_no"))
    obs_price = F.try_element_at("benchmark", month_no("obs_date"))
    return observations.join(
        deflators.withColumn("base_price", base_price), "series_id"
    ).select(
        "series_id",
        "obs_date",
        "value",
        month_start("base_no").alias("base_month"),
        (F.col("value") * F.col("base_price") / obs_price).alias("real_value"),
    )


def compute_lead_lag(
    changes: DataFrame,
    catalog: DataFrame,
    max_lag: int = 6,
    followers_per_split: int = FOLLOWERS_PER_SPLIT,
) -> DataFrame:
    """Compute per-lag correlation and slope of each series' monthly changes on its benchmark's.

    A positive ``lag_months`` means that the benchmark leads the series.
    """
    followers = _filter_followers(catalog).select("series_id", "benchmark_id")
    benchmarks = _with_benchmark_months(
        followers, changes, "change", "inner", followers_per_split
    )
    change, lagged = F.col("change"), F.col("lagged")
    lagged_month = F.col("month_no") - F.col("lag_months")
    correlation = F.try_divide(
        F.covar_pop(change, lagged), F.stddev_pop(change) * F.stddev_pop(lagged)
    )
    return (
        changes.join(benchmarks, "series_id")
        .withColumn(
            "lag_months", F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag)))
        )
        .withColumn("lagged", F.try_element_at("benchmark", lagged_month))
        .filter(lagged.isNotNull())
        .groupBy("series_id", "lag_months")
        .agg(
            F.count("*").alias("n_months"),
            F.when(varies(change) & varies(lagged), correlation).alias("correlation"),
            F.when(varies(lagged), F.regr_slope(change, lagged)).alias("slope"),
        )
        .filter(F.col("n_months") >= MIN_MONTHS)
    )
