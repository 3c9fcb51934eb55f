"""Compute the first principal component of each theme's profiles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.functions.dates import month_start
from serieslake.models.profiles import to_dense_matrix
from serieslake.operators.frames import Arrays, apply_per_group
from serieslake.operators.skew import lookup_join

SERIES_PER_BLOCK = 20_000


def theme_factors(
    profiles: DataFrame, catalog: DataFrame, series_per_block: int = SERIES_PER_BLOCK
) -> DataFrame:
    """Return the ``factor`` per theme and month, with its ``explained`` variance ratio.

    Each block of a theme's series produces a months-by-months Gram matrix, and Spark sums them.
    Only the sum, whose size is bounded by the number of months, is decomposed in a single task.
    """
    series_themes = catalog.select("series_id", "theme").dropna()
    block_counts = series_themes.groupBy("theme").agg(
        F.ceil(F.count("*") / series_per_block).alias("n_blocks")
    )
    block = F.pmod(F.xxhash64("series_id"), F.col("n_blocks")).alias("block")
    series_blocks = lookup_join(series_themes, block_counts, ["theme"]).select(
        "series_id", "theme", block
    )
    gram_entries = (
        profiles.join(series_blocks, "series_id")
        .groupBy("theme", "block")
        .applyInArrow(
            _gram_matrix_entries,
            "theme string, month_a int, month_b int, product double",
        )
        .groupBy("theme", "month_a", "month_b")
        .agg(F.sum("product").alias("product"))
    )
    schema = "month_no int, factor double, explained double"
    return apply_per_group(
        gram_entries, ["theme"], "month_a", _leading_component, schema
    ).select("theme", month_start().alias("month_start"), "factor", "explained")


def _gram_matrix_entries(block: pa.Table) -> pa.Table:
    axis = np.unique(pc.list_flatten(block["months"]).to_numpy())
    matrix = to_dense_matrix(block, axis)
    rows, columns = np.tril_indices(len(axis))
    return pa.table(
        {
            "theme": pa.repeat(block["theme"][0], len(rows)),
            "month_a": axis[rows],
            "month_b": axis[columns],
            "product": (matrix.T @ matrix)[rows, columns],
        }
    )


def _leading_component(
    month_a: np.ndarray, month_b: np.ndarray, product: np.ndarray
) -> Arrays:
    axis = np.unique(month_a)
    gram_lower = np.zeros((len(axis), len(axis)))
    gram_lower[np.searchsorted(axis, month_a), np.searchsorted(axis, month_b)] = product
    eigenvalues, eigenvectors = np.linalg.eigh(gram_lower, UPLO="L")
    factor = eigenvectors[:, -1]
    factor *= np.sign(factor[np.abs(factor).argmax()])
    # Profiles have unit norm, so the trace equals the number of profiles.
    explained = np.full(len(axis), eigenvalues[-1] / np.trace(gram_lower))
    return dict(month_no=axis, factor=factor, explained=explained)
