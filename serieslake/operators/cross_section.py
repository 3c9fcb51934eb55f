"""Cross-sectional metrics over the series in a theme or release."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from serieslake.functions.dates import month_start
from serieslake.operators.benchmarks import MIN_MONTHS
from serieslake.operators.conform import lag_by_periods
from serieslake.operators.frames import Arrays, apply_per_group
from serieslake.operators.skew import salted_join

SERIES_PER_BLOCK = 128


def compute_diffusion_cube(changes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the monthly diffusion index (percentage of rising series) by theme and unit.

    Unchanged series count with half weight. A null theme or unit marks a subtotal.
    """
    count_cols = ["n_series", "n_rising", "n_falling"]
    base_counts = (
        changes.join(catalog, "series_id", "left")
        .fillna("unknown", ["theme", "unit"])
        .groupBy("month_no", "theme", "unit")
        .agg(
            F.count("*").alias("n_series"),
            F.count_if(F.col("change") > 0).alias("n_rising"),
            F.count_if(F.col("change") < 0).alias("n_falling"),
        )
    )
    grouping_sets = [
        ["month_no", *dims] for dims in (["theme", "unit"], ["theme"], ["unit"], [])
    ]
    cube = base_counts.groupingSets(grouping_sets, "month_no", "theme", "unit")
    return (
        cube.agg(*(F.sum(name).alias(name) for name in count_cols))
        .select(month_start().alias("month_start"), "theme", "unit", *count_cols)
        .withColumn(
            "diffusion", F.expr("50 * (n_series + n_rising - n_falling) / n_series")
        )
    )


def top_movers(
    monthly_values: DataFrame, catalog: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` series per theme and month by absolute year-over-year growth.

    Only positive values are considered. Spark also applies the limit on ``place`` before the
    shuffle, so each task emits only its local top rows per theme and month.
    """
    rank_window = Window.partitionBy("theme", "month_no").orderBy(
        F.abs("growth").desc(), "series_id"
    )
    return (
        monthly_values.filter("value > 0")
        .withColumn("growth", F.col("value") / lag_by_periods("value", 12) - 1)
        .filter(F.col("growth").isNotNull())
        .join(catalog.select("series_id", "theme"), "series_id")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "theme", month_start().alias("month_start"), "place", "series_id", "growth"
        )
    )


def release_correlations(
    changes: DataFrame, catalog: DataFrame, series_per_block: int = SERIES_PER_BLOCK
) -> DataFrame:
    """Compute each release's correlation matrix, using the overlapping months of each pair.

    A release is split into blocks of about ``series_per_block`` series, and each matrix tile is
    computed independently. Large releases therefore produce more tasks rather than larger ones,
    but the output still grows quadratically with the number of series.
    """
    members = catalog.select("series_id", "release_id").dropna()
    n_blocks = F.ceil(F.count("*") / series_per_block).alias("n_blocks")
    block_counts = members.groupBy("release_id").agg(n_blocks)
    series_blocks = salted_join(
        members, block_counts, ["release_id"], ["series_id"]
    ).withColumn("block", F.pmod(F.xxhash64("series_id"), F.col("n_blocks")))
    block = F.col("block")
    other_block = F.col("partner")
    tiles = (
        changes.join(series_blocks, "series_id")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .select(
            "release_id",
            F.least(block, other_block).alias("row_block"),
            F.greatest(block, other_block).alias("column_block"),
            "series_id",
            "month_no",
            "change",
            (block <= other_block).alias("is_row"),
            (block >= other_block).alias("is_column"),
        )
    )
    schema = "series_a bigint, series_b bigint, n_months bigint, correlation double"
    tile_key = ["release_id", "row_block", "column_block"]
    return apply_per_group(
        tiles, tile_key, "series_id", _correlate_tile, schema
    ).select(
        "series_a",
        "series_b",
        "release_id",
        "n_months",
        F.nanvl("correlation", F.lit(None)).alias("correlation"),
    )


def _correlate_tile(series_id, month_no, change, is_row, is_column) -> Arrays:
    ids, first_idx, series_idx = np.unique(
        series_id, return_index=True, return_inverse=True
    )
    months, month_idx = np.unique(month_no, return_inverse=True)
    matrix = np.full((len(ids), len(months)), np.nan)
    matrix[series_idx, month_idx] = change
    is_observed = ~np.isnan(matrix)
    is_row = is_row[first_idx]
    is_column = is_column[first_idx]

    result = {"series_a": [], "series_b": [], "n_months": [], "correlation": []}
    for i in np.flatnonzero(is_row):
        overlap = is_observed & is_observed[i]
        n_months = overlap.sum(axis=1)
        # In diagonal tiles every series is both a row and a column; count each pair only once.
        pair_mask = is_column & (~is_row | (ids > ids[i])) & (n_months >= MIN_MONTHS)
        x, y = (
            _normalize_rows(values, overlap[pair_mask])
            for values in (matrix[i], matrix[pair_mask])
        )
        result["series_a"] += np.minimum(ids[i], ids[pair_mask]).tolist()
        result["series_b"] += np.maximum(ids[i], ids[pair_mask]).tolist()
        result["n_months"] += n_months[pair_mask].tolist()
        result["correlation"] += np.clip((x * y).sum(axis=1), -1, 1).tolist()
    return result


def _normalize_rows(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Centre and L2-normalise each row over the entries selected by ``mask``; NaN if constant."""
    values = np.broadcast_to(values, mask.shape)
    reduce_kwargs = {"axis": 1, "where": mask, "keepdims": True}
    varies = values.min(initial=np.inf, **reduce_kwargs) < values.max(
        initial=-np.inf, **reduce_kwargs
    )
    centred = np.where(mask, values - values.mean(**reduce_kwargs), 0.0)
    return centred / np.where(
        varies, np.linalg.norm(centred, axis=1, keepdims=True), np.nan
    )
