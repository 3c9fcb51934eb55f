"""Exact top-k BM25 search over a sharded inverted index.

Documents are indexed within their input partitions, without a shuffle. Only document frequencies
are aggregated across shards. Every shard scores with these global statistics, so the global top
``k`` is a subset of the per-shard top ``k`` results. Shards are searched in rounds of increasing
size, each using the k-th best scores from earlier rounds as thresholds, so most shards prune early
and return few hits.

Terms are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
They are stored as 64-bit hashes.
"""

import uuid
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serieslake.llm.arrays import (
    factorize_pairs,
    representative_indices,
    parent_indices,
)
from serieslake.llm.chunks import (
    Columns,
    make_batch_builder,
    iter_chunks,
    select_id_and_text_bytes,
    map_chunks,
    map_shards,
)
from serieslake.llm.numbering import with_exclusive_prefix_sum
from serieslake.llm.storage import (
    resolve_output_folder,
    read_arrays,
    stored,
    write_arrays,
)
from serieslake.llm.texts import ALPHANUMERIC, Texts
from serieslake.llm.wand import Bm25, ShardSearcher, build_index_arrays
from serieslake.operators.frames import repartition_by_keys
from serieslake.session import new_scratch_path, get_shuffle_partitions
from serieslake.sources.files import Folder

_HITS_SCHEMA = "query_id bigint, doc_id bigint, score double"
_ROUND_GROWTH_FACTOR = 6


def _build_postings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, term hash and term frequency of each distinct (text, term) pair."""
    words = Texts.of(texts).lower().words(ALPHANUMERIC)
    text_idx = parent_indices(words.counts)
    terms = words.hashes().view(np.int64)
    pair_ids = factorize_pairs(text_idx, pd.factorize(terms)[0])
    unique_idx = representative_indices(pair_ids)
    return (
        text_idx[unique_idx].astype(np.int32),
        terms[unique_idx],
        np.bincount(pair_ids).astype(np.int32),
    )


def build_index(
    docs_df: DataFrame, folder: str, shard_postings: int = 2_500_000
) -> "SearchIndex":
    """Build a full-text index in a new folder, with about ``shard_postings`` postings per shard.

    Null text is treated as empty: it counts as a document but never matches. Duplicate rows are
    indexed separately, rows with a null id are dropped, and other columns are ignored. Only shards
    listed in the manifest belong to the index, so orphaned files from failed tasks are harmless.
    """
    folder = resolve_output_folder(docs_df.sparkSession, folder, "terms")
    schema = "file string, n_docs bigint, n_words bigint"
    make_batch = make_batch_builder(schema)

    def write_shard(buffer: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        arrays = build_index_arrays(*map(np.concatenate, zip(*buffer)))
        file = f"shards/{uuid.uuid4().hex}"
        write_arrays(f"{folder}/{file}", arrays)
        lengths = arrays["lengths"]
        return make_batch(
            {"file": [file], "n_docs": [len(lengths)], "n_words": [lengths.sum()]}
        )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_docs, n_postings = [], 0, 0
        for chunk in iter_chunks(batches):
            text_idx, terms, frequencies = _build_postings(chunk["text"])
            buffer.append(
                (
                    chunk["doc_id"].to_numpy().copy(),
                    text_idx + n_docs,
                    terms,
                    frequencies,
                )
            )
            n_docs = n_docs + chunk.num_rows
            n_postings = n_postings + len(terms)
            if n_docs + n_postings >= shard_postings:
                yield write_shard(buffer)
                buffer, n_docs, n_postings = [], 0, 0
        if buffer:
            yield write_shard(buffer)

    def read_doc_frequencies(entry: pa.RecordBatch) -> Columns:
        arrays = read_arrays(f"{folder}/{entry['file'][0]}")
        return {"term": arrays["terms"], "n_docs": np.diff(arrays["list_bounds"])}

    shards_df = stored(
        select_id_and_text_bytes(docs_df).dropna().mapInArrow(index_partition, schema)
    )
    terms_df = map_chunks(
        repartition_by_keys(shards_df, "file"),
        read_doc_frequencies,
        "term bigint, n_docs int",
        "file",
        1,
    )
    terms_df.groupBy("term").agg(F.sum("n_docs").alias("n_docs")).write.parquet(
        f"{folder}/terms"
    )
    with_exclusive_prefix_sum(shards_df, "number", F.lit(1), ["file"]).write.parquet(
        f"{folder}/manifest"
    )
    return SearchIndex(docs_df.sparkSession, folder)


class SearchIndex:
    """A sharded inverted index written by ``build_index``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder).uri
        self._shards = spark.read.parquet(f"{folder}/manifest")
        n_docs, n_words = self._shards.agg(F.sum("n_docs"), F.sum("n_words")).first()
        self.n_docs = n_docs or 0
        self.mean_length = (n_words or 0) / (n_docs or 1)

    def search(
        self,
        queries_df: DataFrame,
        k: int = 10,
        bm25: Bm25 | None = None,
        block_terms: int = 500_000,
    ) -> DataFrame:
        """Return the top ``k`` hits per ``query_id, text`` as ``query_id, rank, doc_id, score``.

        Each occurrence of a query term has the IDF weight ``ln(1 + (N - n + 0.5) / (n + 0.5))``.
        Ties are broken by ``doc_id``. Only documents containing a query term are returned, so null
        or empty queries have no hits. Query rows are deduplicated, texts with the same id form one
        query, and rows with a null id are dropped. Queries are processed in blocks of about
        ``block_terms`` terms, so there is no limit on their number.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        terms_df = self._weighted_terms(queries_df)
        n_blocks = terms_df.count() // block_terms + 1
        # Spark applies this window's per-query top-k limit on the map side.
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
        top_k_df = terms_df.selectExpr(
            "query_id", "0 AS rank", "0L AS doc_id", "0D AS score"
        ).limit(0)
        for shards_df in self._waves():
            thresholds_df = top_k_df.where(F.col("rank") == k).select(
                "query_id", "score"
            )
            blocks_dir = self._write_blocks(terms_df, thresholds_df, n_blocks)
            hits_df = self._search_shards(
                shards_df, blocks_dir, n_blocks, k, bm25 or Bm25()
            )
            top_k_df = stored(
                hits_df.union(top_k_df.drop("rank"))
                .select(
                    "query_id",
                    F.row_number().over(rank_window).alias("rank"),
                    "doc_id",
                    "score",
                )
                .where(F.col("rank") <= k)
            )
        return top_k_df

    def _waves(self) -> list[DataFrame]:
        """Split the shards into random groups of geometrically increasing size, one per round."""
        stops = [self._shards.count()]
        while stops[0] > _ROUND_GROWTH_FACTOR:
            stops.insert(0, -(-stops[0] // _ROUND_GROWTH_FACTOR))
        shard_number = F.col("number")
        return [
            self._shards.where(shard_number.between(a, b - 1))
            for a, b in pairwise([0, *stops])
        ]

    def _search_shards(
        self, shards_df: DataFrame, blocks_dir: str, n_blocks: int, k: int, bm25: Bm25
    ) -> DataFrame:
        folder = self.folder
        mean_length = self.mean_length

        def search_shard(task: pa.RecordBatch) -> Columns:
            searcher = ShardSearcher(
                read_arrays(f"{folder}/{task['file'][0]}"), bm25, mean_length
            )
            block = read_arrays(f"{blocks_dir}/{task['block'][0]}")
            posting_lists = searcher.lists_of(block["terms"])[block["term_numbers"]]
            hits = [
                searcher.top_k(
                    posting_lists[start:stop],
                    block["weights"][start:stop],
                    k,
                    threshold,
                )
                for (start, stop), threshold in zip(
                    pairwise(block["bounds"]), block["thresholds"]
                )
            ]
            doc_ids, scores = zip((np.zeros(0, np.int64), np.zeros(0)), *hits)
            return {
                "query_id": np.repeat(
                    block["query_ids"], [len(ids) for ids in doc_ids[1:]] or 0
                ),
                "doc_id": np.concatenate(doc_ids),
                "score": np.concatenate(scores),
            }

        block_id = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block")
        n_partitions = get_shuffle_partitions(self.spark)
        partition_id = (
            (F.col("number") * n_blocks + F.col("block")) % n_partitions
        ).cast("int")
        tasks_df = shards_df.select("number", "file", block_id).repartitionById(
            n_partitions, partition_id
        )
        return map_chunks(
            tasks_df, search_shard, _HITS_SCHEMA, sized_by="file", chunk_bytes=1
        )

    def _weighted_terms(self, queries_df: DataFrame) -> DataFrame:
        def count_terms(chunk: pa.RecordBatch) -> Columns:
            text_idx, terms, frequencies = _build_postings(chunk["text"])
            return {
                "query_id": chunk["doc_id"].take(text_idx),
                "term": terms,
                "n": frequencies,
            }

        texts_df = (
            select_id_and_text_bytes(
                queries_df.selectExpr("query_id AS doc_id", "text")
            )
            .dropna()
            .distinct()
        )
        idf = F.log1p((self.n_docs - F.col("n_docs") + 0.5) / (F.col("n_docs") + 0.5))
        return stored(
            map_chunks(texts_df, count_terms, "query_id bigint, term bigint, n int")
            .join(self.spark.read.parquet(f"{self.folder}/terms"), "term")
            .select("query_id", "term", (F.col("n") * idf).alias("weight"))
        )

    def _write_blocks(
        self, terms_df: DataFrame, thresholds_df: DataFrame, n_blocks: int
    ) -> str:
        """Write query blocks as numbered files in a new scratch folder that every task can read."""
        folder = new_scratch_path(self.spark)

        def write_block(table: pa.Table) -> Columns:
            query_terms = table.drop_columns("score").drop_null().sort_by("query_id")
            thresholds = table.select(["query_id", "score"]).drop_null()
            query_ids, starts = np.unique(
                query_terms["query_id"].to_numpy(), return_index=True
            )
            unique_terms, term_idx = np.unique(
                query_terms["term"].to_numpy(), return_inverse=True
            )
            min_scores = np.zeros(len(query_ids))
            min_scores[
                np.searchsorted(query_ids, thresholds["query_id"].to_numpy())
            ] = thresholds["score"]
            arrays = {
                "query_ids": query_ids,
                "thresholds": min_scores,
                "bounds": np.append(starts, len(query_terms)),
                "terms": unique_terms,
                "term_numbers": term_idx.astype(np.int32),
                "weights": query_terms["weight"].to_numpy(),
            }
            write_arrays(f"{folder}/{table['shard'][0]}", arrays)
            return {"n_queries": [len(query_ids)]}

        sharded_df = (
            terms_df.unionByName(thresholds_df, allowMissingColumns=True)
            .withColumn("shard", F.pmod(F.xxhash64("query_id"), F.lit(n_blocks)))
            .unionByName(
                self.spark.range(n_blocks).toDF("shard"), allowMissingColumns=True
            )
        )
        map_shards(sharded_df, write_block, "n_queries int").write.format("noop").mode(
            "append"
        ).save()
        return folder
