"""Distributed prefix sums that avoid shuffling an entire group into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serieslake.llm.storage import stored


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[Column | str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a column with the sum of ``value`` over all preceding rows with the same ``keys``.

    Rows are range-partitioned. Each partition computes a local prefix sum and adds the totals of
    the preceding partitions, so the only window over a whole group has one row per partition.
    """
    partitioned_df = stored(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_key = F.struct(*keys, "_range").alias("_place")
    total = F.col("_total")
    offsets_df = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(F.sum(value).alias("_total"))
        .select(
            partition_key,
            F.sum(total).over(Window.partitionBy(*keys).orderBy("_range")) - total,
        )
        .toDF("_place", "_start")
    )
    running_window = (
        Window.partitionBy("_place")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.select("*", partition_key)
        .join(offsets_df, "_place")
        .select(
            *df.columns,
            (F.col("_start") + F.sum(value).over(running_window) - value).alias(
                output_col
            )
        )
    )
