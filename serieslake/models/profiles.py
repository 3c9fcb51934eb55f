"""Build profiles: normalised vectors of monthly changes, invariant to a series' level and scale.

A profile holds the mean-centred changes scaled to unit L2 norm, with 0 for missing months.
The dot product of two profiles is their cosine similarity.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serieslake.functions.parsing import finite_or_null
from serieslake.functions.values import varies
from serieslake.operators.benchmarks import MIN_MONTHS

# Limits the size of the dense matrices that a task holds in memory.
_CHUNK_ROWS = 512


def build_profiles(changes: DataFrame) -> DataFrame:
    """Return ``series_id, months, weights`` for each series with enough changes, not all equal."""
    change = F.col("change")
    centred = change - F.avg(change).over(Window.partitionBy("series_id"))
    return (
        changes.withColumn("centred", centred)
        .groupBy("series_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("month_no", "centred"))).alias(
                "entries"
            ),
            F.sqrt(F.sum(F.col("centred") ** 2)).alias("length"),
            ((F.count("*") >= MIN_MONTHS) & varies(change)).alias("counts"),
        )
        .filter(F.col("counts") & (finite_or_null(F.col("length")) > 0))
        .select(
            "series_id",
            F.col("entries.month_no").alias("months"),
            F.transform("entries.centred", lambda entry: entry / F.col("length")).alias(
                "weights"
            ),
        )
    )


def fingerprint() -> Column:
    """Hash a profile's months and weights, with the weights rounded to nine decimal places."""
    quantised_weights = F.transform(
        "weights", lambda weight: F.rint(weight * 1e9).cast("bigint")
    )
    return F.xxhash64("months", quantised_weights)


def month_axis(profiles: DataFrame) -> np.ndarray:
    """Collect the sorted distinct months of all profiles; the date range bounds the result size."""
    months = profiles.select(F.explode("months").alias("month_no")).distinct()
    return np.sort(months.toArrow()["month_no"].to_numpy())


def to_dense_matrix(
    profiles: pa.Table | pa.RecordBatch, axis: np.ndarray
) -> np.ndarray:
    """Convert profiles to a dense matrix with one column per month of ``axis``."""
    matrix = np.zeros((profiles.num_rows, len(axis)))
    lengths = pc.list_value_length(profiles["months"]).to_numpy()
    months, weights = (
        pc.list_flatten(profiles[name]).to_numpy() for name in ("months", "weights")
    )
    matrix[
        np.repeat(np.arange(profiles.num_rows), lengths), np.searchsorted(axis, months)
    ] = weights
    return matrix


def iter_dense_chunks(
    batches: Iterable[pa.RecordBatch], axis: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield a task's profiles in small chunks, each paired with its dense matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, _CHUNK_ROWS):
            chunk = batch.slice(start, _CHUNK_ROWS)
            yield chunk, to_dense_matrix(chunk, axis)


def limit_duplicate_profiles(profiles: DataFrame, max_copies: int) -> DataFrame:
    """Keep up to ``max_copies`` profiles per fingerprint, ranked by lowest id as ``copy_no``."""
    copy_no = F.row_number().over(
        Window.partitionBy(fingerprint()).orderBy("series_id")
    )
    return profiles.withColumn("copy_no", copy_no).filter(
        F.col("copy_no") <= max_copies
    )


def sample_profiles(profiles: DataFrame, size: int, seed: int = 0) -> pa.Table:
    """Collect a hash-based sample of up to ``size`` profiles, independent of partitioning."""
    return (
        profiles.orderBy(F.xxhash64("series_id", F.lit(seed)), "series_id")
        .limit(size)
        .toArrow()
    )
