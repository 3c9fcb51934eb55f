"""K-means clustering of series profiles.

Unlike MLlib's k-means, this produces the same clusters regardless of input partitioning, and leaves
no cluster empty as long as there are enough distinct profiles.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.functions.dates import month_start
from serieslake.models.profiles import (
    to_dense_matrix,
    iter_dense_chunks,
    sample_profiles,
    limit_duplicate_profiles,
    month_axis,
)
from serieslake.session import materialize
from serieslake.sources.tables import Table

_SAMPLES_PER_CLUSTER = 64
_DISTANCE_TOLERANCE = 1e-12
_MAX_ITERATIONS = 1000


class ClusterStats(NamedTuple):
    """Per-cluster vector sum, size, and number of members reassigned from another cluster."""

    sums: np.ndarray
    sizes: np.ndarray
    n_moved: np.ndarray


def squared_distances(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from each unit-norm profile to each centroid."""
    return 1 - 2 * matrix @ centres.T + np.einsum("ij,ij->i", centres, centres)


def _nearest_centroids(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return squared_distances(matrix, centres).argmin(axis=1)


def _partial_cluster_stats(
    matrices, centres: np.ndarray, previous: np.ndarray | None
) -> ClusterStats:
    stats = ClusterStats(
        np.zeros_like(centres), np.zeros(len(centres)), np.zeros(len(centres))
    )
    for matrix in matrices:
        labels = _nearest_centroids(matrix, centres)
        np.add.at(stats.sums, labels, matrix)
        np.add.at(stats.sizes, labels, 1)
        np.add.at(
            stats.n_moved,
            labels,
            previous is None or labels != _nearest_centroids(matrix, previous),
        )
    return stats


def lloyd_step(
    profiled: DataFrame,
    axis: np.ndarray,
    centres: np.ndarray,
    previous: np.ndarray | None = None,
) -> ClusterStats:
    """Run one Lloyd iteration over all profiles. Each task emits partial aggregates per centroid."""
    centres_bc = profiled.sparkSession.sparkContext.broadcast((centres, previous))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (matrix for _, matrix in iter_dense_chunks(batches, axis))
        totals = np.column_stack(
            _partial_cluster_stats(matrices, *centres_bc.value)
        ).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "total": totals[totals != 0]}
        )

    partial_totals = profiled.mapInArrow(
        aggregate_partition, "cell bigint, total double"
    )
    entries = (
        partial_totals.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    )
    centres_bc.unpersist()
    totals = np.zeros((len(centres), len(axis) + 2))
    totals.flat[entries["cell"].to_numpy()] = entries["total"].to_numpy()
    return ClusterStats(totals[:, :-2], totals[:, -2], totals[:, -1])


def _kmeans_plus_plus_init(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    """Pick ``n_clusters`` seeds with k-means++, or fewer if the sample lacks distinct points."""
    rng, seeds = np.random.default_rng(0), sample[:1]
    while len(seeds) < n_clusters:
        min_sq_distances = squared_distances(sample, seeds).min(axis=1)
        min_sq_distances[min_sq_distances < _DISTANCE_TOLERANCE] = 0
        if not min_sq_distances.any():
            break
        seeds = np.vstack(
            [seeds, rng.choice(sample, p=min_sq_distances / min_sq_distances.sum())]
        )
    return seeds


def _iterate_until_converged(
    step_fn: Callable[..., ClusterStats],
    centres: np.ndarray,
    sample: np.ndarray,
    max_reassigned_fraction: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Iterate to convergence; return the centroids used for assignment and the cluster means."""
    previous = None
    for _ in range(_MAX_ITERATIONS):
        stats = step_fn(centres, previous)
        if (
            previous is not None
            and stats.n_moved.sum() <= max_reassigned_fraction * stats.sizes.sum()
        ):
            return previous, centres
        is_nonempty = stats.sizes > 0
        previous = centres if is_nonempty.all() else None
        centres = stats.sums[is_nonempty] / stats.sizes[is_nonempty, None]
        while len(centres) < len(is_nonempty):
            min_sq_distances = squared_distances(sample, centres).min(axis=1)
            if min_sq_distances.max() < _DISTANCE_TOLERANCE:
                break
            centres = np.vstack([centres, sample[min_sq_distances.argmax()]])
    raise RuntimeError(f"k-means did not settle within {_MAX_ITERATIONS} steps")


def cluster_profiles(
    profiled: DataFrame,
    centres_table: Table,
    n_clusters: int = 8,
    max_reassigned_fraction: float = 0.02,
) -> DataFrame:
    """Return each series' ``cluster_no`` and its ``distance`` from the cluster mean.

    Centroids are initialised by clustering a small sample, then refined over all profiles until at
    most ``max_reassigned_fraction`` would change cluster. The means are saved to ``centres_table``.
    """
    profiled = materialize(profiled)
    axis = month_axis(profiled)
    sample = to_dense_matrix(
        sample_profiles(
            limit_duplicate_profiles(profiled, 1), _SAMPLES_PER_CLUSTER * n_clusters
        ),
        axis,
    )
    assignment_centres = means = sample
    if len(sample):
        seeds = _kmeans_plus_plus_init(sample, n_clusters)
        _, initial_centres = _iterate_until_converged(
            partial(_partial_cluster_stats, [sample]), seeds, sample, 0
        )
        distributed_step = partial(lloyd_step, profiled, axis)
        assignment_centres, means = _iterate_until_converged(
            distributed_step, initial_centres, sample, max_reassigned_fraction
        )
    centres_table.replace(_centroids_to_df(profiled.sparkSession, means, axis))

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, matrix in iter_dense_chunks(batches, axis):
            labels = _nearest_centroids(matrix, assignment_centres).astype(np.int32)
            distance = np.linalg.norm(matrix - means[labels], axis=1)
            yield pa.record_batch(
                {
                    "series_id": chunk["series_id"],
                    "cluster_no": labels,
                    "distance": distance,
                }
            )

    return profiled.mapInArrow(
        assign_clusters, "series_id bigint, cluster_no int, distance double"
    )


def _centroids_to_df(
    spark: SparkSession, centres: np.ndarray, axis: np.ndarray
) -> DataFrame:
    cluster_no, month_idx = np.indices(centres.shape, np.int32).reshape(2, -1)
    columns = {
        "cluster_no": cluster_no,
        "month_no": axis[month_idx],
        "weight": centres.ravel(),
    }
    df = spark.createDataFrame(pa.table(columns))
    return df.select("cluster_no", month_start().alias("month_start"), "weight")
