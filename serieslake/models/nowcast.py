"""Nowcast the next unpublished quarter of each quarterly series from higher-frequency series.

The quarterly change is modelled as the seasonal median change plus a weighted sum of the monthly
surprises of a few indicators: an unrestricted mixed-data-sampling (U-MIDAS) regression with a
ridge penalty. Months not yet ingested have zero surprise, so the estimate is always defined and
each update is attributable to exactly one load.

Results are point-in-time correct. The model is fitted on data ingested before a fixed cutoff,
nowcast paths start no earlier than that cutoff, and later loads only append rows to them.

Changes are differences of ``asinh(value)``, which approximate growth rates for large values and
plain differences near zero, and are defined for negative values.
"""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serieslake.functions.dates import month_no, month_start, timestamp_ntz_literal
from serieslake.functions.values import clamp, mapped
from serieslake.operators.conform import series_window
from serieslake.operators.frames import Arrays, apply_per_group
from serieslake.operators.quality import filter_within_bounds
from serieslake.operators.revisions import OBSERVATION_KEY, get_last_change_per_hour
from serieslake.operators.skew import lookup_join, salted_join
from serieslake.session import materialize, materialize_as_parquet

# Length of the aggregation period in months, by periodicity.
PERIOD_MONTHS = {"D": 1, "W": 1, "M": 1, "Q": 3}
# Months used as regressors, as offsets from the first month of the target quarter.
MONTH_OFFSETS = (-2, -1, 0, 1, 2)

_MIN_CHANGES = 12
_ONE_SIGMA_QUANTILE = 0.68
_MAX_SURPRISE = 4.0
_GROSS_ERROR_THRESHOLD = 20.0
_RIDGE_PENALTIES = np.geomspace(0.01, 1000, 16)
_TARGETS_PER_SPLIT = 200


def nowcast(
    bronze: DataFrame,
    catalog: DataFrame,
    as_of: datetime,
    fitted_at: datetime | None = None,
    indicators_per_group: int = 3,
) -> DataFrame:
    """Return the nowcast path of each quarterly series, using rows ingested before ``as_of``.

    ``fitted_at`` is the training cutoff and defaults to the start of the calendar quarter of
    ``as_of``. A path starts at that cutoff or when the series' previous quarter is published,
    whichever is later. ``update_no`` 0 is the baseline estimate without indicators. Each later row
    is one load of one indicator, or a revision of the series' own last quarter, with its
    ``impact`` and the resulting ``nowcast``. ``known_at`` is the later of ``loaded_at`` and the
    start of the path. ``is_current`` flags the latest estimate.
    """
    fitted_at = fitted_at or datetime(
        as_of.year, as_of.month - (as_of.month - 1) % 3, 1
    )
    rows = bronze.filter(F.col("ingested_at") < timestamp_ntz_literal(as_of))
    rows = materialize_as_parquet(
        _with_period(filter_within_bounds(rows, catalog), catalog)
    )
    periods = materialize(
        _aggregate_periods(
            rows.filter(F.col("ingested_at") < timestamp_ntz_literal(fitted_at))
        )
    )
    quarters = periods.filter("length = 3")
    months = periods.filter("length = 1")

    target_updates = materialize(_last_quarter_revisions(rows.filter("length = 3")))
    targets = materialize(
        _next_quarters(target_updates.filter("is_first"), quarters, fitted_at)
    )
    indicator_pairs = materialize(
        _select_indicators(months, catalog, indicators_per_group)
    )
    weights = materialize(
        _fit_weights(quarters, months, indicator_pairs)
        .join(targets, "series_id")
        .select(
            "series_id",
            "indicator_id",
            (F.col("quarter") + F.col("offset")).alias("month_no"),
            (F.col("weight") * F.col("scale")).alias("weight"),
        )
    )
    indicator_months = weights.select(
        F.col("indicator_id").alias("series_id"), "month_no"
    ).distinct()
    news = _surprise_updates(rows, months, indicator_months).withColumnRenamed(
        "series_id", "indicator_id"
    )
    indicator_updates = salted_join(
        weights, news, ["indicator_id", "month_no"], ["series_id"]
    )
    revisions = target_updates.filter("NOT is_first").withColumn(
        "indicator_id", F.col("series_id")
    )
    updates = (
        indicator_updates.withColumn("step", F.col("weight") * F.col("news"))
        .unionByName(revisions, allowMissingColumns=True)
        .groupBy(
            "series_id",
            F.col("ingested_at").alias("loaded_at"),
            "indicator_id",
            "load_id",
        )
        .agg(F.sum("step").alias("step"))
    )
    return _build_nowcast_paths(targets, updates)


def _surprise(change: Column) -> Column:
    """Return a change's clipped robust z-score against its seasonal median; 0 for gross errors."""
    z_score = F.try_divide(change - F.col("usual"), F.col("scale"))
    clipped = clamp(z_score, -_MAX_SURPRISE, _MAX_SURPRISE)
    return F.when(F.abs(z_score) > _GROSS_ERROR_THRESHOLD, 0.0).otherwise(clipped)


def _with_period(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the ``length`` and the first ``month_no`` of the month or quarter of each row."""
    length = mapped("periodicity", PERIOD_MONTHS)
    month = month_no("obs_date")
    series = catalog.filter(length.isNotNull()).select(
        "series_id", length.alias("length")
    )
    with_length = lookup_join(rows, series, ["series_id"], "inner")
    return with_length.withColumn("month_no", month - month % F.col("length"))


def _aggregate_periods(rows: DataFrame) -> DataFrame:
    """Compute the closing level, seasonal median change and surprise per series and period."""
    change = F.col("move")
    period_window = series_window("month_no")
    closing_value = F.max(F.struct("obs_date", "ingested_at", "value"))["value"]
    is_consecutive = F.col("month_no") - F.lag("month_no").over(period_window) == F.col(
        "length"
    )
    full_series_window = Window.partitionBy("series_id")
    robust_scale = F.percentile(F.abs(change - F.col("usual")), _ONE_SIGMA_QUANTILE)
    return (
        rows.groupBy("series_id", "length", "month_no")
        .agg(F.asinh(closing_value).alias("level"))
        .withColumn("season", F.col("month_no") % 12)
        .withColumn(
            "move",
            F.when(is_consecutive, F.col("level") - F.lag("level").over(period_window)),
        )
        .withColumn(
            "usual", F.median(change).over(Window.partitionBy("series_id", "season"))
        )
        .withColumn("scale", robust_scale.over(full_series_window))
        .withColumn(
            "surprise",
            F.when(
                F.count(change).over(full_series_window) >= _MIN_CHANGES,
                _surprise(change),
            ),
        )
    )


def _observation_changes(rows: DataFrame, periods: DataFrame) -> DataFrame:
    """Return the loads that changed an observation in the given series and periods.

    Changes within an hour are netted and attributed to the last one. This bounds downstream
    windows to one row per observation and hour, however often a value is re-ingested or changes.
    """
    key = [*OBSERVATION_KEY, "month_no"]
    deduplicated = (
        lookup_join(rows, periods, ["series_id", "month_no"], "left_semi")
        .groupBy(*key, "ingested_at")
        .agg(F.max(F.struct("value", "load_id")).alias("row"))
        .select(*key, "ingested_at", "row.*")
    )
    return get_last_change_per_hour(deduplicated)


def _last_quarter_revisions(rows: DataFrame) -> DataFrame:
    """Return the initial level of each series' latest quarter and each revision as a ``step``."""
    last_quarters = materialize(
        rows.groupBy("series_id").agg(F.max("month_no").alias("month_no"))
    )
    ingestion_window = Window.partitionBy("series_id").orderBy(
        "ingested_at", "load_id", "obs_date"
    )
    level = F.asinh(
        F.max(F.struct("obs_date", "ingested_at", "value")).over(ingestion_window)[
            "value"
        ]
    )
    return (
        _observation_changes(rows, last_quarters)
        .withColumns(
            {"level": level, "is_first": F.row_number().over(ingestion_window) == 1}
        )
        .withColumn(
            "step", F.col("level") - F.lag("level", default=0.0).over(ingestion_window)
        )
        .filter("is_first OR step != 0")
    )


def _next_quarters(
    first_levels: DataFrame, quarters: DataFrame, fitted_at: datetime
) -> DataFrame:
    """Return each series' first unpublished ``quarter``, its ``baseline`` and path start time."""
    seasonal_change = F.max(
        F.when(F.col("season") == F.col("quarter") % 12, F.col("usual"))
    )
    start_time = F.greatest("ingested_at", timestamp_ntz_literal(fitted_at)).alias(
        "starts"
    )
    return (
        first_levels.select(
            "series_id", (F.col("month_no") + 3).alias("quarter"), start_time, "step"
        )
        .join(quarters, "series_id", "left")
        .groupBy("series_id", "quarter", "starts")
        .agg(
            (F.max("step") + F.coalesce(seasonal_change, F.lit(0.0))).alias("baseline"),
            F.max("scale").alias("scale"),
        )
    )


def _select_indicators(
    months: DataFrame, catalog: DataFrame, indicators_per_group: int
) -> DataFrame:
    """Return the ``series_id, indicator_id`` pairs for each quarterly series.

    A series' indicators are its benchmark and the top-ranked members of its peer groups
    (``circle``): its release and its theme. Higher-frequency members are ranked by how closely
    they track the group's mean surprise. Using them as proxies for the group avoids an all-pairs
    join.
    """
    peer_groups = F.array_compact(
        F.array(
            *(
                F.concat(F.lit(f"{col_name}="), F.col(col_name))
                for col_name in ("release_id", "theme")
            )
        )
    )
    members = catalog.select(
        "series_id", "periodicity", F.explode(peer_groups).alias("circle")
    )
    surprise = F.col("surprise")
    surprises = months.filter(surprise.isNotNull()).select(
        "series_id", "month_no", surprise
    )
    surprises = surprises.join(members, "series_id")
    group_means = surprises.groupBy("circle", "month_no").agg(
        F.avg("surprise").alias("average")
    )
    similarity = F.try_divide(
        F.sum(surprise * F.col("average")), F.sqrt(F.sum(surprise * surprise))
    )
    rank_window = Window.partitionBy("circle").orderBy(
        F.desc("closeness"), "indicator_id"
    )
    top_indicators = (
        lookup_join(surprises, materialize(group_means), ["circle", "month_no"])
        .groupBy("circle", F.col("series_id").alias("indicator_id"))
        .agg(F.round(similarity, 9).alias("closeness"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= indicators_per_group)
    )
    is_quarterly = F.col("periodicity") == "Q"
    peer_pairs = salted_join(
        members.filter(is_quarterly), top_indicators, ["circle"], ["series_id"]
    )
    benchmarks = (
        catalog.filter(is_quarterly).select("series_id", "benchmark_id").dropna()
    )
    return peer_pairs.select("series_id", "indicator_id").union(benchmarks).distinct()


def _fit_weights(
    quarters: DataFrame, months: DataFrame, indicator_pairs: DataFrame
) -> DataFrame:
    """Fit a ``weight`` per ``series_id, indicator_id, offset`` on the published quarters."""
    features = months.selectExpr(
        "series_id AS indicator_id", "month_no", "surprise AS signal"
    )
    features = features.filter(F.col("signal").isNotNull())
    labels = quarters.selectExpr(
        "series_id", "month_no AS quarter", "surprise AS goal"
    ).dropna()
    month_in_quarter = F.col("month_no") % 3
    training_data = (
        salted_join(
            indicator_pairs,
            features,
            ["indicator_id"],
            ["series_id"],
            "inner",
            _TARGETS_PER_SPLIT,
        )
        .withColumn(
            "offset", F.explode(F.array(month_in_quarter, month_in_quarter - 3))
        )
        .filter(F.col("offset").isin(*MONTH_OFFSETS))
        .withColumn("quarter", F.col("month_no") - F.col("offset"))
        .join(labels, ["series_id", "quarter"])
        .drop("month_no")
    )
    schema = "indicator_id bigint, offset int, weight double"
    return apply_per_group(
        training_data, ["series_id"], "quarter", _fit_ridge_loocv, schema
    )


def _fit_ridge_loocv(quarter, indicator_id, offset, signal, goal) -> Arrays:
    """Fit a ridge regression, selecting the penalty by leave-one-quarter-out cross-validation."""
    _, first_idx, row_idx = np.unique(quarter, return_index=True, return_inverse=True)
    terms, col_idx = np.unique(
        np.column_stack([indicator_id, offset]), axis=0, return_inverse=True
    )
    design = np.zeros((len(first_idx), len(terms)))
    y = goal[first_idx]
    design[row_idx, col_idx] = signal

    u, singular_values, vt = np.linalg.svd(design, full_matrices=False)
    ridge_factors = singular_values / (
        singular_values**2 + len(terms) * _RIDGE_PENALTIES[:, None]
    )
    shrinkage = ridge_factors * singular_values
    projected_y = u.T @ y
    loo_residuals = (y - (shrinkage * projected_y) @ u.T) / (1 - shrinkage @ (u**2).T)
    weights = (
        ridge_factors[(loo_residuals**2).sum(axis=1).argmin()] * projected_y
    ) @ vt
    return dict(indicator_id=terms[:, 0], offset=terms[:, 1], weight=weights)


def _surprise_updates(
    rows: DataFrame, months: DataFrame, indicator_months: DataFrame
) -> DataFrame:
    """Compute the change in surprise (``news``) from each load for the given indicator months.

    A month's surprise depends on its own closing value and on that of the previous month.
    """
    key = ["series_id", "month_no"]
    month = F.col("month_no")
    required_months = indicator_months.withColumn(
        "month_no", F.explode(F.array(month, month - 1))
    ).distinct()
    ingestion_window = Window.partitionBy(*key).orderBy(
        "ingested_at", "load_id", "obs_date"
    )

    def closing_level(months_back: int) -> Column:
        row = F.when(
            F.col("back") == months_back, F.struct("obs_date", "ingested_at", "value")
        )
        return F.asinh(F.max(row).over(ingestion_window)["value"])

    seasonal_stats = months.select("series_id", "season", "usual", "scale").distinct()
    return (
        _observation_changes(rows, required_months)
        .withColumn("back", F.explode(F.lit([0, 1])))
        .withColumn("month_no", month + F.col("back"))
        .withColumn("season", month % 12)
        .join(seasonal_stats, ["series_id", "season"])
        .withColumn(
            "surprise",
            F.coalesce(_surprise(closing_level(0) - closing_level(1)), F.lit(0.0)),
        )
        .withColumn(
            "news",
            F.col("surprise") - F.lag("surprise", default=0.0).over(ingestion_window),
        )
        .filter("news != 0")
        .select(*key, "ingested_at", "load_id", "news")
    )


def _build_nowcast_paths(targets: DataFrame, updates: DataFrame) -> DataFrame:
    baselines = targets.select(
        "series_id", "quarter", "starts", F.col("baseline").alias("step")
    )
    update_window = Window.partitionBy("series_id").orderBy(
        "loaded_at", "load_id", "indicator_id"
    )
    estimate = F.col("nowcast")
    return (
        baselines.unionByName(updates, allowMissingColumns=True)
        .withColumn("nowcast", F.sinh(F.sum("step").over(update_window)))
        .select(
            "series_id",
            month_start(F.first("quarter").over(update_window)).alias("quarter_start"),
            (F.row_number().over(update_window) - 1).alias("update_no"),
            F.greatest("loaded_at", F.first("starts").over(update_window)).alias(
                "known_at"
            ),
            "loaded_at",
            "indicator_id",
            "load_id",
            (estimate - F.lag(estimate).over(update_window)).alias("impact"),
            estimate,
            F.lead(estimate).over(update_window).isNull().alias("is_current"),
        )
    )
