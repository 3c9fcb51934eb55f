"""Run vectorized NumPy and Arrow code in Spark tasks, on size-bounded chunks of rows."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from serieslake.llm.arrays import lengths_to_offsets, run_starts
from serieslake.session import get_shuffle_partitions

Columns = Mapping[str, object]

CHUNK_BYTES = 2**19
SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"

# Added to each row's size so that chunks of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 256


class _PickledByValue:
    """A wrapper that unpickles to its value, even on workers that cannot import its class."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a size-bounded object once per worker, to be shared by that worker's tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


def text_bytes(text: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def select_id_and_text_bytes(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and binary ``text`` to avoid column name collisions."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_bytes().alias("text")
    )


def make_batch_builder(schema: StructType | str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that converts named NumPy or Arrow arrays to a batch with ``schema``."""
    fields = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def to_arrow(values: object, data_type: pa.DataType) -> pa.Array:
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        if isinstance(values, pa.Array):
            return values.cast(data_type)
        return pa.array(values, data_type)

    return lambda cols: pa.record_batch(
        [to_arrow(cols[f.name], f.type) for f in fields], fields
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    sized_by: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks exceeding ``chunk_bytes`` by at most one row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[sized_by]).fill_null(0).to_numpy()
            + _ROW_OVERHEAD_BYTES
        )
        chunk_starts = run_starts(lengths_to_offsets(sizes)[:-1] // chunk_bytes)
        for start, stop in pairwise([*chunk_starts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by an integer ``key`` so that no key spans two tables."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1])
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    sized_by: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk to any number of rows of ``schema`` using ``func``, without a shuffle."""
    make_batch = make_batch_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, sized_by, chunk_bytes):
            yield make_batch(func(chunk))

    return df.mapInArrow(process_partition, schema)


def apply_chunked_udf(
    func: Callable[[pa.RecordBatch], Columns], schema: str, **inputs: Column
) -> Column:
    """Apply ``func`` to chunks of ``inputs`` sized by ``text``, returning one struct per row."""
    make_batch = make_batch_builder(schema)
    column_names = list(inputs)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        batch = pa.record_batch(list(arrays), column_names)
        results = [make_batch(func(chunk)) for chunk in iter_chunks([batch])]
        return pa.concat_batches(results).to_struct_array()

    # Mark the UDF non-deterministic so the optimizer does not duplicate it in downstream filters.
    return F.arrow_udf(process_batch, schema).asNondeterministic()(*inputs.values())


def repartition_by_shard(df: DataFrame) -> DataFrame:
    """Repartition by zero-based ``shard`` id. Round-robin balances tasks better than hashing."""
    sharded_df = df.withColumn("shard", F.col("shard").cast("int"))
    return sharded_df.repartitionById(get_shuffle_partitions(df.sparkSession), "shard")


def map_shards(
    df: DataFrame, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Shuffle by ``shard`` and apply ``func`` to each full shard. Callers must limit shard size."""
    make_batch = make_batch_builder(schema)

    def process_shard(shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches([make_batch(func(shard))])

    return repartition_by_shard(df).groupBy("shard").applyInArrow(process_shard, schema)
