"""Storage that survives executor loss: intermediate tables and files of named arrays."""

import os
import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from serieslake.session import materialize_as_parquet, session_settings
from serieslake.sources.files import Folder

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage, clean up its shuffle files, and read it back."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_as_parquet(df)


def resolve_output_folder(spark: SparkSession, folder: str, marker: str) -> str:
    """Return the output folder's full URI, or raise ``FileExistsError`` if ``marker`` exists."""
    location = Folder(spark, folder)
    if location.has(marker):
        raise FileExistsError(f"{folder}/{marker} already exists")
    return location.uri


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith(("/", "file:")):
        return fs.LocalFileSystem(), os.path.normpath(uri.removeprefix("file:"))
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def write_arrays(path: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Atomically write named arrays to an uncompressed Arrow IPC file."""
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(a)], a)
            for name, a in arrays.items()
        }
    )
    file_system, target = _resolve_filesystem(path)
    tmp_path = f"{target}.{uuid.uuid4().hex}.draft"
    file_system.create_dir(target.rpartition("/")[0])
    with file_system.open_output_stream(tmp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)
    file_system.move(tmp_path, target)


def read_arrays(path: str) -> dict[str, np.ndarray]:
    """Read named arrays, memory-mapping local or mounted files and fetching remote ones."""
    file_system, source = _resolve_filesystem(path)
    is_local = isinstance(file_system, fs.LocalFileSystem)
    with (
        pa.memory_map(source) if is_local else file_system.open_input_file(source)
    ) as file:
        batch = pa.ipc.open_file(file).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def prefix_array_names(
    prefix: str, arrays: Mapping[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Namespace the arrays under ``prefix``. Use ``part`` to extract them again."""
    return {f"{prefix}.{name}": values for name, values in arrays.items()}


def part(prefix: str, arrays: Mapping[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Select the arrays under ``prefix`` and strip it, reversing ``prefix_array_names``."""
    namespace = f"{prefix}."
    return {
        name.removeprefix(namespace): a
        for name, a in arrays.items()
        if name.startswith(namespace)
    }


def compress_ints(values: np.ndarray) -> bytes:
    """Compress mostly small, non-negative 64-bit integers for a shuffle.

    Small values are split into byte planes and zstd-compressed. Outliers are appended uncompressed.
    """
    values = values.ravel().astype(np.int64, copy=False)
    is_small = values.view(np.uint64) < 2**31
    codes = (values.astype(np.uint32) + 1) * is_small
    planes = np.concatenate(
        [(codes >> shift).astype(np.uint8) for shift in (0, 8, 16, 24)]
    )
    return zstandard.compress(planes.tobytes(), 1) + values[~is_small].tobytes()


def decompress_ints(payload: bytes) -> np.ndarray:
    """Decompress the output of ``compress_ints`` into a flat int64 array."""
    planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(4, -1)
    values = np.column_stack(planes).view("<u4").ravel().astype(np.int64) - 1
    outlier_idx = np.flatnonzero(values < 0)
    values[outlier_idx] = np.frombuffer(
        payload[len(payload) - 8 * len(outlier_idx) :], np.int64
    )
    return values
