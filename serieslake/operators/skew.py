"""Salted and broadcast joins for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serieslake.session import get_int_setting, get_shuffle_partitions

SALT = "salt"

ROWS_PER_SPLIT = 10_000
BROADCAST_SETTING = "spark.serieslake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Caps the broadcast list of hot keys. Any key outside the top n has under 1/n of the rows,
# and is still joined, just without being split.
HOT_KEYS_SETTING = "spark.serieslake.hotKeys"
DEFAULT_HOT_KEYS = 10_000
# Maximum number of splits per hot key; defaults to four times the shuffle partition count.
SPLITS_SETTING = "spark.serieslake.splitsPerKey"


def salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    join_keys: Sequence[str],
    hash_cols: Sequence[str],
    rows_per_split: int = ROWS_PER_SPLIT,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` column to both DataFrames so they can be joined on ``join_keys`` and salt.

    Rows of a hot key in ``skewed_df`` are salted by a hash of ``hash_cols``, and that key's rows
    in ``other_df`` are replicated for each salt value. All other keys get salt 0. Detecting the
    hot keys costs one extra scan of ``skewed_df``.
    """
    spark = skewed_df.sparkSession
    max_splits = get_int_setting(
        spark, SPLITS_SETTING, 4 * get_shuffle_partitions(spark)
    )
    required_splits = F.least(
        F.ceil(F.col("count") / rows_per_split), F.lit(max_splits)
    )
    hot_keys = F.broadcast(
        skewed_df.groupBy(*join_keys)
        .count()
        .filter(F.col("count") > rows_per_split)
        .orderBy(F.desc("count"), *join_keys)
        .limit(get_int_setting(spark, HOT_KEYS_SETTING, DEFAULT_HOT_KEYS))
        .select(*join_keys, required_splits.cast("int").alias("n_splits"))
    )
    n_splits = F.coalesce("n_splits", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, list(join_keys), "left").select(
            *df.columns, salt.alias(SALT)
        )

    return (
        add_salt(skewed_df, F.pmod(F.xxhash64(*hash_cols), n_splits).cast("int")),
        add_salt(other_df, F.explode(F.sequence(F.lit(0), n_splits - 1))),
    )


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    join_keys: Sequence[str],
    hash_cols: Sequence[str],
    how: str = "inner",
    rows_per_split: int = ROWS_PER_SPLIT,
) -> DataFrame:
    """Run an inner, left, semi or anti join, spreading hot keys of ``skewed_df`` across tasks."""
    skewed_df, other_df = salt_hot_keys(
        skewed_df, other_df, join_keys, hash_cols, rows_per_split
    )
    return skewed_df.join(other_df, [*join_keys, SALT], how).drop(SALT)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size of ``df`` is within ``spark.serieslake.broadcastBytes``.

    The estimate assumes that all columns have primitive types.
    """
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    fixed_size = F.lit(8 * (len(df.columns) + 1))
    row_size = sum(
        (F.coalesce(F.octet_length(name), F.lit(0)) for name in string_cols), fixed_size
    )
    max_bytes = get_int_setting(
        df.sparkSession, BROADCAST_SETTING, DEFAULT_BROADCAST_BYTES
    )
    return (df.agg(F.sum(row_size)).first()[0] or 0) <= max_bytes


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    use_broadcast: bool | None = None,
) -> DataFrame:
    """Join an arbitrarily skewed ``df`` to a ``lookup`` table that has one row per key.

    A small lookup is broadcast to avoid shuffling ``df``. Otherwise the join is salted by each
    row's content and input partition ID; the latter also spreads exact duplicates. The lookup's
    size is estimated unless the caller passes a ``fits_broadcast`` result as ``use_broadcast``.
    """
    if fits_broadcast(lookup) if use_broadcast is None else use_broadcast:
        joined = df.join(F.broadcast(lookup), list(join_keys), how)
    else:
        tagged = df.withColumn("input_partition", F.spark_partition_id())
        joined = salted_join(tagged, lookup, join_keys, tagged.columns, how).drop(
            "input_partition"
        )
    return joined.select(*dict.fromkeys([*df.columns, *joined.columns]))
