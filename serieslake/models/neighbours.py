"""Approximate nearest neighbour search over series profiles, using an inverted file (IVF) index.

Cells stay small as the dataset grows, and each series is compared only with the members of its
nearest cells. The number of cells to probe depends on the data, so it is calibrated first by an
exact search on a sample. Cells whose ids differ only in the last digit share a ``district``
partition key, so a query profile is shuffled once per probed district rather than once per cell.

When series form correlated groups, each is compared with a few dozen candidates out of thousands,
or a few hundred out of 100,000. Pure-noise profiles have no close neighbours and cost O(n^1.7).
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serieslake.models.cells import nearest_cells, train_codebooks
from serieslake.models.profiles import (
    to_dense_matrix,
    iter_dense_chunks,
    sample_profiles,
    limit_duplicate_profiles,
    month_axis,
)
from serieslake.operators.frames import create_single_row_df, repartition_by_keys
from serieslake.operators.skew import lookup_join
from serieslake.session import materialize
from serieslake.sources.tables import Table

log = logging.getLogger(__name__)

_PROFILE_COLUMNS = ["series_id", "months", "weights"]
_CELL_ASSIGNMENT_SCHEMA = (
    "series_id bigint, months array<int>, weights array<double>, cells array<bigint>"
)
_MATCHES_SCHEMA = "series_id bigint, neighbor_id bigint, similarity double"
_AUDIT_DEPTH = 12


@dataclass(frozen=True)
class AnnSearchConfig:
    """Accuracy and cost settings for approximate nearest neighbour search.

    An exact search for ``audited_series`` sampled series sets how many cells each query probes:
    enough to bring ``hit_rate`` of their results within ``tolerance`` of the true k-th similarity,
    capped at ``most_probes``. Cells target ``cell_size`` profiles each and are trained on a sample
    of ``training_series``. Each task compares at most ``profiles_per_block`` queries with as many
    cell members.
    """

    tolerance: float = 0.05
    hit_rate: float = 0.93
    audited_series: int = 256
    most_probes: int = 4096
    cell_size: int = 8
    training_series: int = 20_000
    profiles_per_block: int = 8192


def find_similar_series(
    profiles: DataFrame,
    k: int = 5,
    search: AnnSearchConfig | None = None,
    report: Table | None = None,
) -> DataFrame:
    """Return each series' ``k`` approximate nearest neighbours, with their exact similarity.

    If ``report`` is given, one row of metrics is written to it: the cells probed per series, the
    number of candidate pairs, and the hit rate on a second sample not used for calibration.
    """
    search = search or AnnSearchConfig()
    spark = profiles.sparkSession
    profiles = materialize(profiles)
    # Ties are broken by lowest id, so duplicates beyond the first k + 1 can never be neighbours.
    candidates = materialize(limit_duplicate_profiles(profiles, k + 1))
    axis = month_axis(candidates)
    distinct_profiles = candidates.where("copy_no = 1")
    if not len(axis):
        return _keep_top_k(spark.createDataFrame([], _MATCHES_SCHEMA), k)

    sample = to_dense_matrix(
        sample_profiles(distinct_profiles, search.training_series), axis
    )
    codebooks = train_codebooks(
        sample, distinct_profiles.count() // search.cell_size + 1
    )
    members = materialize(_assign_cells(candidates, axis, codebooks, 1))
    n_probes = _estimate_num_probes(profiles, members, axis, codebooks, k, search)
    queries = materialize(_assign_cells(profiles, axis, codebooks, n_probes))
    # Probed cells may be empty, so also match against a small fixed sample to fill all k results.
    fallback_matches = _match_against_sample(
        profiles, sample_profiles(candidates, k + 1), axis, k
    )
    matches = _search_probed_cells(
        queries, members, axis, codebooks.shape[1], k, search
    )
    neighbours = _keep_top_k(
        matches.union(fallback_matches).dropDuplicates(["series_id", "neighbor_id"]), k
    )
    if report:
        neighbours = materialize(neighbours)
        metrics = {
            "n_probes": n_probes,
            "n_pairs": _count_candidate_pairs(queries, members),
            "hit_rate": _measure_hit_rate(
                neighbours, profiles, members, axis, k, search
            ),
        }
        report.replace(create_single_row_df(spark, metrics))
        log.info("searched for similar series: %s", metrics)
    return neighbours


def _assign_cells(
    profiles: DataFrame, axis: np.ndarray, codebooks: np.ndarray, n_cells: int
) -> DataFrame:
    """Add a ``cells`` column with the ids of each profile's nearest cells."""

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, matrix in iter_dense_chunks(batches, axis):
            cells = nearest_cells(matrix, codebooks, n_cells)
            yield chunk.append_column("cells", pa.array(list(cells)))

    return repartition_by_keys(
        profiles.select(*_PROFILE_COLUMNS), "series_id"
    ).mapInArrow(assign_partition, _CELL_ASSIGNMENT_SCHEMA)


def _top_k_matches(
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidate_ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return the ``k`` most similar ``candidates`` for each query, excluding self-matches."""
    # Rounding makes identical profiles tie exactly, regardless of position in the matrix product.
    similarity = (queries @ candidates.T).round(12)
    similarity[query_ids[:, None] == candidate_ids] = -np.inf
    top_idx = np.lexsort(
        (np.broadcast_to(candidate_ids, similarity.shape), -similarity)
    )[:, :k]
    matches = {
        "series_id": np.repeat(query_ids, top_idx.shape[1]),
        "neighbor_id": candidate_ids[top_idx].ravel(),
        "similarity": np.take_along_axis(similarity, top_idx, axis=1).ravel(),
    }
    return pa.record_batch(matches).filter(np.isfinite(matches["similarity"]))


def _keep_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("series_id").orderBy(
        F.desc("similarity"), "neighbor_id"
    )
    rank = F.row_number().over(rank_window).alias("place")
    ranked = matches.select("series_id", rank, "neighbor_id", "similarity")
    return ranked.where(F.col("place") <= k)


def _match_against_sample(
    profiles: DataFrame,
    sample: pa.Table,
    axis: np.ndarray,
    k: int,
    sample_as_queries: bool = False,
) -> DataFrame:
    """Return the top ``k`` matches in ``sample`` for each profile.

    With ``sample_as_queries``, return each sampled series' top ``k`` per chunk of profiles instead.
    """
    sample_arrays = sample["series_id"].to_numpy(), to_dense_matrix(sample, axis)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, matrix in iter_dense_chunks(batches, axis):
            chunk_arrays = chunk["series_id"].to_numpy(), matrix
            yield _top_k_matches(
                *(
                    sample_arrays + chunk_arrays
                    if sample_as_queries
                    else chunk_arrays + sample_arrays
                ),
                k,
            )

    return profiles.mapInArrow(match_partition, _MATCHES_SCHEMA)


def _ground_truth_neighbours(
    sample: pa.Table,
    members: DataFrame,
    axis: np.ndarray,
    k: int,
    search: AnnSearchConfig,
) -> pd.DataFrame:
    """Return a sample's exact neighbours that meet the similarity threshold, with their ``cell``.

    The threshold, ``bar``, is each series' k-th best similarity minus the tolerance.
    """
    ground_truth = _keep_top_k(
        _match_against_sample(members, sample, axis, _AUDIT_DEPTH * k, True),
        _AUDIT_DEPTH * k,
    )
    kth_similarity = F.min(F.when(F.col("place") <= k, F.col("similarity")))
    threshold = kth_similarity.over(Window.partitionBy("series_id")) - search.tolerance
    cells = members.selectExpr("series_id AS neighbor_id", "cells[0] AS cell")
    neighbours = (
        ground_truth.withColumn("bar", threshold)
        .where("similarity >= bar")
        .join(cells, "neighbor_id")
    )
    return neighbours.toArrow().to_pandas()


def _estimate_num_probes(
    profiles: DataFrame,
    members: DataFrame,
    axis: np.ndarray,
    codebooks: np.ndarray,
    k: int,
    search: AnnSearchConfig,
) -> int:
    """Estimate from a sample how many cells to probe to reach the target ``hit_rate``."""
    sample = sample_profiles(profiles, search.audited_series, seed=1)
    probes = nearest_cells(to_dense_matrix(sample, axis), codebooks, search.most_probes)
    probes_by_series = dict(zip(sample["series_id"].to_numpy(), probes, strict=True))
    probe_counts = [1]
    ground_truth = _ground_truth_neighbours(sample, members, axis, k, search)
    for series_id, neighbours in ground_truth.groupby("series_id"):
        probe_ranks = (
            pd.Index(probes_by_series[series_id]).get_indexer(neighbours["cell"]) + 1
        )
        probe_counts += sorted(np.where(probe_ranks, probe_ranks, search.most_probes))[
            :k
        ]
    return int(np.quantile(probe_counts, search.hit_rate, method="higher"))


def _measure_hit_rate(
    neighbours: DataFrame,
    profiles: DataFrame,
    members: DataFrame,
    axis: np.ndarray,
    k: int,
    search: AnnSearchConfig,
) -> float:
    sample = sample_profiles(profiles, search.audited_series, seed=2)
    ground_truth = _ground_truth_neighbours(sample, members, axis, k, search)
    thresholds = ground_truth.groupby("series_id")["bar"].min()
    results = (
        neighbours.where(F.col("series_id").isin(thresholds.index.tolist()))
        .toArrow()
        .to_pandas()
    )
    return float((results["similarity"] >= results["series_id"].map(thresholds)).mean())


def _count_candidate_pairs(queries: DataFrame, members: DataFrame) -> int:
    query_counts, member_counts = (
        df.select(F.explode("cells").alias("cell"))
        .groupBy("cell")
        .agg(F.count("*").alias(name))
        for df, name in ((queries, "n_visitors"), (members, "n_members"))
    )
    return (
        query_counts.join(member_counts, "cell")
        .selectExpr("sum(n_visitors * n_members)")
        .first()[0]
        or 0
    )


def _search_probed_cells(
    queries: DataFrame,
    members: DataFrame,
    axis: np.ndarray,
    cells_per_district: int,
    k: int,
    search: AnnSearchConfig,
) -> DataFrame:
    """Compare each query with the members of its probed cells, in tiles of bounded size."""
    is_query = F.col("is_visitor")
    block_size = search.profiles_per_block
    districts = F.expr(
        f"array_distinct(transform(cells, cell -> cell div {cells_per_district}))"
    )
    combined = (
        queries.withColumn("is_visitor", F.lit(True))
        .unionByName(members.withColumn("is_visitor", F.lit(False)))
        .withColumn("district", F.explode(districts))
    )
    block_counts = materialize(
        combined.groupBy("district")
        .agg(
            F.ceil(F.count_if(is_query) / block_size).alias("visitor_blocks"),
            F.ceil(F.count_if(~is_query) / block_size).alias("member_blocks"),
        )
        .where("visitor_blocks * member_blocks > 0")
    )

    def assign_blocks(is_hashed_side: Column, count_col: str) -> Column:
        hashed_block = F.array(F.pmod(F.xxhash64("series_id"), F.col(count_col)))
        all_blocks = F.sequence(F.lit(0), F.col(count_col) - 1)
        return F.explode(F.when(is_hashed_side, hashed_block).otherwise(all_blocks))

    def index_by_cell(
        table: pa.Table,
    ) -> tuple[np.ndarray, np.ndarray, dict[int, np.ndarray]]:
        cells = table["cells"].combine_chunks()
        row_indices = pd.Index(pc.list_parent_indices(cells).to_numpy())
        rows_by_cell = row_indices.groupby(cells.flatten().to_numpy())
        return table["series_id"].to_numpy(), to_dense_matrix(table, axis), rows_by_cell

    def match_tile(tile: pa.Table) -> pa.Table:
        sides = (
            index_by_cell(tile.filter(pc.field("is_visitor") == side))
            for side in (True, False)
        )
        (query_ids, query_matrix, queries_by_cell), (
            member_ids,
            member_matrix,
            members_by_cell,
        ) = sides
        matches = [
            _top_k_matches(
                query_ids[:0], query_matrix[:0], member_ids, member_matrix, k
            )
        ]
        for cell in queries_by_cell.keys() & members_by_cell.keys():
            query_idx = queries_by_cell[cell]
            member_idx = members_by_cell[cell]
            matches.append(
                _top_k_matches(
                    query_ids[query_idx],
                    query_matrix[query_idx],
                    member_ids[member_idx],
                    member_matrix[member_idx],
                    k,
                )
            )
        return pa.Table.from_batches(matches).combine_chunks()

    tile_keys = ["district", "visitor_block", "member_block"]
    tiled = (
        lookup_join(combined, block_counts, ["district"], "inner")
        .withColumn("visitor_block", assign_blocks(is_query, "visitor_blocks"))
        .withColumn("member_block", assign_blocks(~is_query, "member_blocks"))
    )
    return (
        repartition_by_keys(tiled, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(match_tile, _MATCHES_SCHEMA)
    )
