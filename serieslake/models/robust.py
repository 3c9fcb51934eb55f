"""Compute series statistics that are robust to outliers and regime shifts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.functions.dates import month_start
from serieslake.operators.frames import Arrays, apply_per_group, repartition_by_keys
from serieslake.operators.periods import group_by_series_and_year

# Relative tolerance within which split gains are tied, to absorb floating-point error.
_TIE_TOLERANCE = 1e-12


def compute_clipped_annual_means(
    observations: DataFrame, n_sigma: float = 3.0
) -> DataFrame:
    """Compute the sigma-clipped mean per series and year.

    Values more than ``n_sigma`` standard deviations from the mean are dropped iteratively until
    none remain. There are many small groups, so clipping is vectorised over each Arrow batch.
    """

    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_obs = batch["values"].value_lengths().to_numpy().astype(np.int64)
            clipped = _clip_groups(batch["values"].flatten().to_numpy(), n_obs, n_sigma)
            keys = {name: batch[name] for name in ("series_id", "obs_year")}
            yield pa.record_batch({**keys, "n_obs": n_obs, **clipped})

    annual_groups = group_by_series_and_year(
        repartition_by_keys(observations, "series_id")
    )
    return annual_groups.agg(
        F.sort_array(F.collect_list("value")).alias("values")
    ).mapInArrow(
        clip_batches,
        "series_id bigint, obs_year int, n_obs bigint, n_kept bigint, n_rounds int, "
        "clipped_mean double",
    )


def _clip_groups(values: np.ndarray, sizes: np.ndarray, n_sigma: float) -> Arrays:
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    n_rounds = np.zeros(len(sizes), np.int32)
    while True:
        n_kept = np.bincount(group_ids, minlength=len(sizes))
        mean = np.bincount(group_ids, values, len(sizes)) / n_kept
        deviation = np.abs(values - mean[group_ids])
        std = np.sqrt(
            np.bincount(group_ids, deviation**2, len(sizes)) / np.maximum(n_kept - 1, 1)
        )
        is_outlier = (deviation > n_sigma * std[group_ids]) & (std[group_ids] > 0)
        if not is_outlier.any():
            return dict(n_kept=n_kept, n_rounds=n_rounds, clipped_mean=mean)
        n_rounds[np.unique(group_ids[is_outlier])] += 1
        values = values[~is_outlier]
        group_ids = group_ids[~is_outlier]


def detect_level_regimes(
    months: DataFrame, min_size: int = 12, min_gain: float = 0.2
) -> DataFrame:
    """Split each series into regimes with different means using binary segmentation.

    A segment is split at the change point that most reduces its squared error while leaving at
    least ``min_size`` months on each side, provided the relative reduction exceeds ``min_gain``.
    """

    def segment_series(month_no: np.ndarray, value: np.ndarray) -> Arrays:
        pending, segments = [(0, len(value))], []
        while pending:
            start, stop = pending.pop()
            if split := _find_best_split(value[start:stop], min_size, min_gain):
                pending += [(start, start + split), (start + split, stop)]
            else:
                segments.append((start, stop))
        starts, stops = np.array(segments).T
        means = [value[start:stop].mean() for start, stop in segments]
        return dict(
            first=month_no[starts],
            last=month_no[stops - 1],
            n=stops - starts,
            mean=means,
        )

    schema = "first int, last int, n bigint, mean double"
    return apply_per_group(
        months, ["series_id"], "month_no", segment_series, schema
    ).select(
        "series_id",
        month_start("first").alias("first_month"),
        month_start("last").alias("last_month"),
        F.col("n").alias("n_months"),
        F.col("mean").alias("mean_value"),
    )


def _find_best_split(values: np.ndarray, min_size: int, min_gain: float) -> int | None:
    size = len(values)
    if size < 2 * min_size or values.min() == values.max():
        return None
    centred = values - values.mean()
    sums = np.cumsum(centred)
    splits = np.arange(min_size, size - min_size + 1)
    gains = (
        (sums[splits - 1] - sums[-1] * splits / size) ** 2
        * size
        / (splits * (size - splits))
    )
    if not gains.max() > min_gain * (centred @ centred) * (1 + _TIE_TOLERANCE):
        return None
    return int(splits[np.argmax(gains >= gains.max() * (1 - _TIE_TOLERANCE))])
