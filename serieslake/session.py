"""Spark session helpers for configuration, shared scratch storage and reliable checkpoints."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
TASK_BYTES_SETTING = "spark.serieslake.taskBytes"
DEFAULT_TASK_BYTES = 8 * 2**20

# Multiples of the task size. Rows take more space in a shuffle than in Parquet.
_TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": 1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
}

# Small row groups keep downstream scan batches small, even when individual values are large.
_SCRATCH_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


def get_int_setting(spark: SparkSession, key: str, default: int) -> int:
    """Return a session setting as an integer, or ``default`` if it is unset."""
    return int(spark.conf.get(key, str(default)))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, running all tasks in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-process session may fall back on a temporary folder of its machine.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="serieslake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/serieslake-{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that adaptive query execution will not coalesce.

    Uses the session setting. If it is unset in local mode, uses the number of cores instead,
    since Spark's default of 200 would be mostly overhead there.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None and is_local_mode(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, which is smaller than a checkpoint and allows column pruning."""
    path = new_scratch_path(rows.sparkSession)
    rows.write.options(**_SCRATCH_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings for actions run inside the block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def limit_task_size(rows: DataFrame) -> Iterator[None]:
    """Limit each task to about ``spark.serieslake.taskBytes`` of ``rows``, measured on disk.

    Spark sizes tasks by compressed bytes, which is too coarse for operations that buffer rows in
    memory. Inside the block, scans use small splits and shuffles have at least as many partitions
    as the scan, so task count rather than task size grows with the input. Session settings that
    already give smaller partitions are preserved.
    """
    spark = rows.sparkSession
    task_bytes = get_int_setting(spark, TASK_BYTES_SETTING, DEFAULT_TASK_BYTES)
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    size_settings = {
        key: min(parse_bytes(spark.conf.get(key)), multiplier * task_bytes)
        for key, multiplier in _TASK_SIZES.items()
    }
    with session_settings(spark, size_settings):
        # A DataFrame keeps the splits from its first physical plan, so select("*") forces a replan.
        n_splits = 0 if rows.isStreaming else rows.select("*").rdd.getNumPartitions()
        needs_more_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS)) < n_splits
        with session_settings(
            spark, {SHUFFLE_PARTITIONS: n_splits} if needs_more_partitions else {}
        ):
            yield
