"""General-purpose DataFrame utilities."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from serieslake.session import get_shuffle_partitions

Arrays = Mapping[str, np.ndarray | Sequence]


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but block predicate pushdown through expensive expressions.

    Catalyst pushes a filter below a projection by copying the projected expressions into it,
    which parses the same text several times. It does not push such a filter below a generator.
    """
    computed = F.struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = [name for name in df.columns if name not in columns]
    output_cols = dict.fromkeys([*df.columns, *columns])
    return df.select(*passthrough_cols, F.inline(F.array(computed))).select(
        *output_cols
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` to the full shuffle partition count before compute-heavy work.

    Adaptive query execution coalesces partitions by size alone, which would limit parallelism.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def create_single_row_df(
    spark: SparkSession, values: Mapping[str, object]
) -> DataFrame:
    """Create a single-row DataFrame with the given column values."""
    literals = (F.lit(value).alias(name) for name, value in values.items())
    return spark.range(1, numPartitions=1).select(*literals)


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, or ``n`` arbitrary rows if it is omitted."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    func: Callable[..., Arrays],
    schema: str,
) -> DataFrame:
    """Apply a NumPy function to each group. The caller must ensure that group sizes are bounded.

    ``func`` receives the non-key columns as keyword arguments, sorted by ``order_by``, and returns
    the columns of ``schema``. The key columns are prepended to the result.
    """
    computed_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(computed_schema)
    input_cols = [name for name in df.columns if name not in keys]

    def process_group(group: pa.Table) -> pa.Table:
        sort_idx = np.argsort(group[order_by].to_numpy(), kind="stable")
        result = func(**{name: group[name].to_numpy()[sort_idx] for name in input_cols})
        result_arrays = [
            pa.array(result[field.name], field.type) for field in arrow_schema
        ]
        key_arrays = [pa.repeat(group[key][0], len(result_arrays[0])) for key in keys]
        return pa.table(
            [*key_arrays, *result_arrays], names=[*keys, *arrow_schema.names]
        )

    result_schema = StructType([*df.select(*keys).schema, *computed_schema])
    return (
        repartition_by_keys(df, *keys)
        .groupBy(*keys)
        .applyInArrow(process_group, result_schema)
    )
