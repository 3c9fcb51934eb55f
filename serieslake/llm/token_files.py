"""Store a tokenized corpus in files that support random access to individual tokens.

A folder contains shard files and a Parquet ``manifest`` that defines their order. Each shard stores
token ids as directly addressable codes, along with document ids and offsets. Only shards listed in
the manifest belong to the corpus, so orphan files from failed or retried tasks are harmless.
"""

import logging
import uuid
import zlib
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.llm.arrays import lengths_to_offsets, to_list_array, run_starts
from serieslake.llm.bits import AddressableCodes
from serieslake.llm.chunks import (
    Columns,
    make_batch_builder,
    broadcast,
    iter_chunks,
    map_chunks,
)
from serieslake.llm.memory import release_free_memory
from serieslake.llm.numbering import with_exclusive_prefix_sum
from serieslake.llm.storage import (
    prefix_array_names,
    resolve_output_folder,
    part,
    read_arrays,
    stored,
    write_arrays,
)
from serieslake.llm.tokenizing import Encoder
from serieslake.operators.frames import repartition_by_keys
from serieslake.operators.skew import lookup_join
from serieslake.session import get_shuffle_partitions
from serieslake.sources.files import Folder

log = logging.getLogger(__name__)

_TOKENS_PER_READ = 2**16
_TOKENS_PER_PAGE = 2**20


class TokenShard:
    """A single shard file, readable from a training data loader or a Spark task."""

    def __init__(self, path: str):
        arrays = read_arrays(path)
        self.doc_ids = pa.array(arrays["doc_ids"], mask=arrays["has_id"] == 0)
        self.bounds = arrays["bounds"]
        self.tokens = AddressableCodes(part("tokens", arrays))

    @staticmethod
    def write(
        path: str,
        doc_ids: pa.Array,
        token_ids: pa.ListArray,
        end_id: int,
        widths: Sequence[int] | None,
    ) -> int:
        """Write the documents, each followed by ``end_id``, and return the number of tokens."""
        lengths = token_ids.value_lengths().to_numpy()
        tokens = np.insert(token_ids.flatten().to_numpy(), np.cumsum(lengths), end_id)
        doc_arrays = {
            "doc_ids": doc_ids.fill_null(0).to_numpy(),
            "has_id": doc_ids.is_valid().cast(pa.uint8()).to_numpy(),
            "bounds": lengths_to_offsets(lengths + 1),
        }
        write_arrays(
            path,
            doc_arrays
            | prefix_array_names("tokens", AddressableCodes.encode(tokens, widths)),
        )
        return len(tokens)


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    end_id: int,
    widths: Sequence[int] | None = None,
    shard_bytes: int = 4 * 2**20,
) -> "TokenFiles":
    """Tokenize each text, append ``end_id`` and write the tokens in ascending ``doc_id`` order.

    Each shard covers about ``shard_bytes`` of text and derives its code ``widths`` from its token
    ids unless they are provided. Null or empty text produces only ``end_id``, and long texts are
    never split. Every row is written: duplicate ids are ordered by text hash, and null ids sort
    last. Other columns are ignored. Empty input produces an empty manifest.

    Raises ``FileExistsError`` if the folder already contains a manifest.
    """
    spark = docs.sparkSession
    folder = resolve_output_folder(spark, folder, "manifest")
    # A broadcast value lives as long as its worker, so the word cache is reused across tasks.
    broadcast_encoder = broadcast(spark, encoder)
    schema = "task int, number int, file string, n_docs bigint, n_tokens bigint"
    make_batch = make_batch_builder(schema)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex[:12]
        for shard_idx, chunk in enumerate(
            iter_chunks(batches, chunk_bytes=shard_bytes)
        ):
            file = f"shards/{partition_id:06d}-{shard_idx:05d}-{attempt_id}.tokens"
            token_ids = broadcast_encoder.value.encode(chunk["text"])
            n_tokens = TokenShard.write(
                f"{folder}/{file}", chunk["doc_id"], token_ids, end_id, widths
            )
            entry = {"task": [partition_id], "number": [shard_idx], "file": [file]}
            yield make_batch(
                entry | {"n_docs": [chunk.num_rows], "n_tokens": [n_tokens]}
            )
        release_free_memory()

    shards = stored(_sort_by_doc_id(docs).mapInArrow(write_shards, schema))
    manifest = with_exclusive_prefix_sum(
        shards, "start", F.col("n_tokens"), ["task", "number"]
    )
    manifest.select("file", "start", "n_docs", "n_tokens").write.parquet(
        f"{folder}/manifest"
    )
    log.info("wrote the token files to %s", folder)
    return TokenFiles(spark, folder)


def _sort_by_doc_id(docs: DataFrame) -> DataFrame:
    """Sort by ``doc_id``, breaking ties by text hash and then by input partition. This limits skew
    by letting even identical rows spread across several range partitions."""
    keyed_docs = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.xxhash64("text").alias("content"),
        F.spark_partition_id().alias("origin"),
    )
    sort_keys = F.asc_nulls_last("doc_id"), "content", "origin"
    partitioned = keyed_docs.repartitionByRange(
        get_shuffle_partitions(docs.sparkSession), *sort_keys
    )
    return partitioned.sortWithinPartitions(*sort_keys).select("doc_id", "text")


class TokenFiles:
    """Reader for ``write_token_files`` output. Positions are global token offsets across shards."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = Folder(spark, folder).uri
        self.manifest = spark.read.parquet(f"{folder}/manifest")

    def documents(self, with_ids: bool = True) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids_crc32`` and optionally ``ids`` for each document.

        The CRC-32 checksum is computed over the token ids as 32-bit integers.
        """
        folder = self.folder
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
        schema += ", ids array<bigint>" if with_ids else ""
        make_batch = make_batch_builder(schema)

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                shard = TokenShard(f"{folder}/{entry['file']}")
                batch_starts = run_starts(shard.bounds[:-1] // _TOKENS_PER_READ)
                for start_doc, stop_doc in pairwise(
                    [*batch_starts, len(shard.doc_ids)]
                ):
                    yield make_batch(
                        _decode_documents(shard, start_doc, stop_doc, entry["start"])
                    )

        return repartition_by_keys(
            self.manifest.select("file", "start"), "file"
        ).mapInArrow(read_shards, schema)

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return ``position, doc_id, token_id`` for each ``position`` within the corpus."""
        folder = self.folder
        pages = F.expr(
            f"sequence(start div {_TOKENS_PER_PAGE}, (start + n_tokens - 1) div {_TOKENS_PER_PAGE})"
        )
        requests = positions.selectExpr(
            "bigint(position)", f"position div {_TOKENS_PER_PAGE} AS page"
        )
        matched = lookup_join(
            requests,
            self.manifest.withColumn("page", F.explode(pages)),
            ["page"],
            "inner",
        ).filter("position >= start AND position < start + n_tokens")

        def read_tokens(chunk: pa.RecordBatch) -> Columns:
            files = chunk["file"].dictionary_encode()
            offsets = chunk["position"].to_numpy() - chunk["start"].to_numpy()
            offsets_by_file = np.split(
                offsets, run_starts(files.indices.to_numpy())[1:]
            )
            doc_ids, token_ids = [], []
            for file, file_offsets in zip(
                files.dictionary.to_pylist(), offsets_by_file, strict=True
            ):
                shard = TokenShard(f"{folder}/{file}")
                doc_ids.append(
                    shard.doc_ids.take(
                        np.searchsorted(shard.bounds, file_offsets, "right") - 1
                    )
                )
                token_ids.append(shard.tokens[file_offsets])
            return {
                "position": chunk["position"],
                "doc_id": pa.concat_arrays(doc_ids),
                "token_id": np.concatenate(token_ids),
            }

        by_file = matched.select("file", "start", "position").hint("rebalance", "file")
        schema = "position bigint, doc_id bigint, token_id bigint"
        return map_chunks(
            by_file.sortWithinPartitions("file"), read_tokens, schema, sized_by="file"
        )


def _decode_documents(
    shard: TokenShard, start_doc: int, stop_doc: int, shard_start: int
) -> Columns:
    """Decode the shard's documents in the index range ``[start_doc, stop_doc)``."""
    bounds = shard.bounds[start_doc : stop_doc + 1]
    token_ids = shard.tokens.stretch(bounds[0], bounds[-1]).astype("<u4")
    local_offsets = bounds - bounds[0]
    return {
        "doc_id": shard.doc_ids[start_doc:stop_doc],
        "start": shard_start + bounds[:-1],
        "n_tokens": np.diff(bounds),
        "ids_crc32": [
            zlib.crc32(token_ids[start:stop]) for start, stop in pairwise(local_offsets)
        ],
        "ids": to_list_array(local_offsets, token_ids),
    }
