"""Train a smoothed n-gram language model on a full corpus and use it to score texts.

The model is stored as a folder of trie shards and is never collected on one node. Training counts
n-grams per block of documents and partitions them by their first word. Scoring routes n-grams to
the same shards as lookup requests and combines the responses. To limit skew, the n-grams of hot
words are salted across all shards by their second word. Only a bounded vocabulary of the most
common words is broadcast; these are encoded as small ranks, and all others as 64-bit hashes.

Tokenization splits on ASCII whitespace, lowercases A to Z, and appends one end token per text.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    parent_indices,
    concat_ranges,
    run_starts,
    radix_argsort,
)
from serieslake.llm.chunks import (
    Columns,
    make_batch_builder,
    broadcast,
    repartition_by_shard,
    select_id_and_text_bytes,
    map_chunks,
    map_shards,
)
from serieslake.llm.ngram_trie import (
    CODE_VALUES,
    NO_WORD_ID,
    NgramTrie,
    Smoothing,
    count_levels,
    count_successors,
)
from serieslake.llm.storage import (
    resolve_output_folder,
    read_arrays,
    compress_ints,
    stored,
    decompress_ints,
    write_arrays,
)
from serieslake.llm.texts import Texts
from serieslake.operators.frames import repartition_by_keys
from serieslake.sources.files import Folder

_START, _END, _FIRST_RANK = 1, 2, 3
_PSEUDO_COUNT = 0.1
_BLOCK_BYTES = 3 * 2**20
# A word whose n-grams would exceed this fraction of a shard is salted across all shards.
_HOT_WORD_FRACTION = 1 / 16


@dataclass(frozen=True)
class _NgramPartitioner:
    """Encodes texts as token ids and n-grams, and assigns each n-gram to a shard.

    ``counts`` is indexed by the ids of the markers and of the ``common`` words. The id of any other
    word is its hash with the sign bit set.
    """

    order: int
    n_shards: int
    spread_above: int
    common: np.ndarray
    counts: np.ndarray

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self.common)

    def encode(self, texts: pa.Array) -> np.ndarray:
        """Return the concatenated token ids, with each text wrapped in start and end markers."""
        hashes, n_words = _hash_words(texts)
        ranks = self._ranks.get_indexer(hashes)
        offsets = lengths_to_offsets(n_words + 2)
        ids = np.full(offsets[-1], _END)
        ids[offsets[:-1]] = _START
        ids[concat_ranges(offsets[:-1] + 1, n_words)] = np.where(
            ranks >= 0, ranks + _FIRST_RANK, hashes
        )
        return ids

    def common_counts(self, ids: np.ndarray) -> np.ndarray:
        """Return the training corpus count of each common word, and 0 for other words."""
        return self.counts[np.maximum(ids, NO_WORD_ID)]

    def route(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return distinct n-grams as columns, their sorted shards, and each position's n-gram index."""
        codes, unique_ids = pd.factorize(np.append(NO_WORD_ID, ids), sort=True)
        columns, is_end = [codes[1:].astype(np.uint32)], ids == _END
        for _ in range(1, self.order):
            columns.append(
                np.where(is_end, np.uint32(codes[0]), np.roll(columns[-1], -1))
            )
        is_hot = self.common_counts(unique_ids) > self.spread_above
        base_shards, salts = (
            (pd.util.hash_array(key) % self.n_shards).astype(np.uint32)
            for key in (unique_ids, ~unique_ids)
        )
        shards = base_shards[columns[0]] + salts[columns[1]] * is_hot[columns[0]]
        shards %= self.n_shards

        sort_indices = radix_argsort(shards, *columns)
        columns = [column[sort_indices] for column in columns]
        starts = run_starts(*columns)
        ngram_indices = np.empty(len(ids), np.int64)
        ngram_indices[sort_indices] = parent_indices(np.diff(starts, append=len(ids)))
        ngrams = np.stack([unique_ids[column[starts]] for column in columns])
        return ngrams, shards[sort_indices[starts]], ngram_indices


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Texts.of(texts).lower().words()
    return words.hashes().view(np.int64) | -(2**63), words.counts


def _pack_by_shard(matrix: np.ndarray, shards: np.ndarray) -> dict[str, object]:
    """Split the columns of ``matrix`` into one compressed ``packet`` per ``shard``."""
    starts = run_starts(shards)
    return {
        "shard": shards[starts],
        "packet": [compress_ints(part) for part in np.hsplit(matrix, starts[1:])],
    }


def _unpack_packets(packets: pa.Array, n_rows: int) -> list[np.ndarray]:
    return [
        decompress_ints(packet).reshape(n_rows, -1) for packet in packets.to_pylist()
    ]


def _trie_path(folder: str, shard: int) -> str:
    return f"{folder}/tries/{shard:08d}.trie"


def train_language_model(
    docs: DataFrame,
    folder: str,
    order: int = 3,
    smoothing: Smoothing | None = None,
    shard_tokens: int = 750_000,
    common_words: int = 2**20,
) -> "LanguageModel":
    """Train a new model on all n-grams in ``docs`` and write it to ``folder``.

    ``shard_tokens`` and ``common_words`` control how work is distributed and do not affect scores.
    A null text is treated as empty and has only an end token. Every row is counted in full,
    including duplicates; ids and other columns are ignored. A model trained on an empty DataFrame
    scores every text as 0.
    """
    if order < 2:
        raise ValueError("the order must be at least 2")
    spark = docs.sparkSession
    texts = select_id_and_text_bytes(docs)
    smoothing = smoothing or Smoothing()
    folder = resolve_output_folder(spark, folder, "header")
    word_counts = stored(_count_words(texts))
    n_docs, (n_words, n_distinct) = (
        docs.count(),
        word_counts.agg(F.sum("n"), F.count("*")).first(),
    )
    n_tokens = (n_words or 0) + n_docs
    n_types = n_distinct + (n_docs > 0)
    common_vocab = word_counts.where(
        F.col("n") > _count_cutoff(word_counts, common_words)
    ).toArrow()
    common_vocab = common_vocab.sort_by([("n", "descending"), ("word", "ascending")])
    partitioner = _NgramPartitioner(
        order,
        n_tokens // shard_tokens + 1,
        int(shard_tokens * _HOT_WORD_FRACTION),
        common_vocab["word"].to_numpy(),
        np.append([0, n_docs, n_docs], common_vocab["n"].to_numpy()),
    )
    hot_words = stored(_write_tries(texts, folder, partitioner, smoothing)).toArrow()
    successor_counts = np.zeros(len(partitioner.counts), np.int64)
    successor_counts[hot_words["word"].to_numpy()] = hot_words["n"].to_numpy()
    header = {
        "shape": np.array(
            [order, partitioner.n_shards, partitioner.spread_above, n_tokens, n_types]
        ),
        "common": partitioner.common,
        "counts": partitioner.counts,
        "spread_backoffs": smoothing.backoff(successor_counts, partitioner.counts),
    }
    write_arrays(f"{folder}/header", header)
    return LanguageModel(spark, folder)


def _count_words(texts: DataFrame) -> DataFrame:
    def count_block_words(block: pa.RecordBatch) -> Columns:
        codes, words = pd.factorize(_hash_words(block["text"])[0])
        return {"word": words, "n": np.bincount(codes)}

    partial_counts = map_chunks(
        texts, count_block_words, "word bigint, n bigint", chunk_bytes=2 * _BLOCK_BYTES
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def _count_cutoff(word_counts: DataFrame, max_words: int) -> int:
    """Return the lowest count cutoff that at most ``max_words`` words exceed.

    Counts are bucketed by their five leading bits, so fewer than a thousand rows are collected.
    """
    exponent = F.floor(F.log2("n"))
    buckets = word_counts.groupBy(
        exponent, F.floor(F.col("n") / F.pow(2, exponent - 4))
    )
    n_above = 0
    histogram = buckets.agg(F.max("n").alias("top"), F.count("*").alias("n_words"))
    for bucket in sorted(histogram.collect(), key=lambda bucket: -bucket.top):
        n_above += bucket.n_words
        if n_above > max_words:
            return bucket.top
    return 0


def _write_tries(
    texts: DataFrame, folder: str, partitioner: _NgramPartitioner, smoothing: Smoothing
) -> DataFrame:
    """Write every trie shard and return the successor count ``n`` of each hot ``word``.

    A shard's content depends only on the corpus, so task retries are idempotent.
    """
    spark = texts.sparkSession
    partitioner_bc = broadcast(spark, partitioner)

    def count_ngrams(block: pa.RecordBatch) -> Columns:
        ngrams, shards, ngram_indices = partitioner_bc.value.route(
            partitioner_bc.value.encode(block["text"])
        )
        return _pack_by_shard(np.vstack([ngrams, np.bincount(ngram_indices)]), shards)

    def write_shard(shard: pa.Table) -> Columns:
        matrix = np.hstack(
            _unpack_packets(shard["packet"], partitioner_bc.value.order + 1)
        )
        unigrams, *higher_orders = count_levels(matrix[:-1], matrix[-1])
        common_counts = partitioner_bc.value.common_counts(unigrams.words)
        unigrams = unigrams._replace(counts=np.maximum(unigrams.counts, common_counts))
        trie = NgramTrie.encode([unigrams, *higher_orders], smoothing)
        write_arrays(_trie_path(folder, shard["shard"][0].as_py()), trie)
        is_hot = common_counts > partitioner_bc.value.spread_above
        return {
            "word": unigrams.words[is_hot],
            "n": count_successors(unigrams, higher_orders[0])[is_hot],
        }

    packets = map_chunks(
        texts, count_ngrams, "shard bigint, packet binary", chunk_bytes=_BLOCK_BYTES
    )
    empty_packets = spark.range(partitioner.n_shards).withColumn(
        "packet", F.lit(compress_ints(np.zeros(0)))
    )
    hot_words = map_shards(
        packets.union(empty_packets), write_shard, "word bigint, n bigint"
    )
    return hot_words.groupBy("word").agg(F.sum("n").alias("n"))


class LanguageModel:
    """An n-gram model loaded from a folder written by ``train_language_model``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = Folder(spark, folder).uri
        header = read_arrays(f"{self.folder}/header")
        *partitioner_args, self.n_tokens, self.n_types = header["shape"].tolist()
        self._router = broadcast(
            spark,
            _NgramPartitioner(*partitioner_args, header["common"], header["counts"]),
        )
        self._spread_backoffs = broadcast(spark, header["spread_backoffs"])

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 scores for each row.

        ``n_known`` counts the tokens seen in training. ``score`` is the log probability of the full
        text. ``base_score`` uses only the unigram model, which adds 0.1 to the count of every known
        token and of one unknown token. A null text is treated as empty. Null and duplicate ids are
        passed through, other columns are ignored, and empty input returns no rows.
        """
        blocks = stored(
            self._blocks(docs).withColumn("block", F.monotonically_increasing_id())
        )
        responses = stored(
            self._answers(self._questions(blocks.select("block", "ids")))
        )
        schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
        cogrouped = (
            repartition_by_keys(blocks, "block")
            .groupBy("block")
            .cogroup(repartition_by_keys(responses, "block").groupBy("block"))
        )
        return cogrouped.applyInArrow(
            self._block_scorer(make_batch_builder(schema)), schema
        )

    def _blocks(self, docs: DataFrame) -> DataFrame:
        partitioner_bc = self._router

        def encode_block(block: pa.RecordBatch) -> Columns:
            ids = partitioner_bc.value.encode(block["text"])
            return {
                "doc_ids": to_list_array([0, block.num_rows], block["doc_id"]),
                "ids": [compress_ints(ids)],
            }

        schema = "doc_ids array<bigint>, ids binary"
        return map_chunks(
            select_id_and_text_bytes(docs),
            encode_block,
            schema,
            chunk_bytes=_BLOCK_BYTES,
        )

    def _questions(self, blocks: DataFrame) -> DataFrame:
        partitioner_bc = self._router

        def build_requests(block: pa.RecordBatch) -> Columns:
            ngrams, shards, _ = partitioner_bc.value.route(
                decompress_ints(block["ids"][0].as_py())
            )
            packets = _pack_by_shard(ngrams, shards)
            return packets | {
                "block": pa.repeat(block["block"][0], len(packets["shard"]))
            }

        schema = "shard bigint, block bigint, packet binary"
        return map_chunks(blocks, build_requests, schema, sized_by="ids", chunk_bytes=1)

    def _answers(self, requests: DataFrame) -> DataFrame:
        partitioner_bc, folder = self._router, self.folder

        def look_up_ngrams(chunk: pa.RecordBatch) -> Columns:
            shards, responses = chunk["shard"].to_numpy(), []
            for start, stop in pairwise([*run_starts(shards), len(shards)]):
                shard_requests = _unpack_packets(
                    chunk["packet"][start:stop], partitioner_bc.value.order
                )
                ngrams = np.hstack(shard_requests)
                results = NgramTrie(
                    read_arrays(_trie_path(folder, shards[start]))
                ).look_up(ngrams)
                # Omit the counts of common words, which the scorer already has from the broadcast.
                results[0, ngrams[0] >= 0] = 0
                ends = np.cumsum([request.shape[1] for request in shard_requests])
                responses += map(compress_ints, np.hsplit(results, ends[:-1]))
            return {"shard": shards, "block": chunk["block"], "packet": responses}

        by_shard = repartition_by_shard(requests).sortWithinPartitions("shard")
        return map_chunks(
            by_shard,
            look_up_ngrams,
            requests.schema,
            sized_by="packet",
            chunk_bytes=2**21,
        )

    def _block_scorer(
        self, make_batch: Callable
    ) -> Callable[[pa.Table, pa.Table], pa.Table]:
        partitioner_bc = self._router
        hot_backoffs_bc = self._spread_backoffs
        smoothed_total = self.n_tokens + _PSEUDO_COUNT * (self.n_types + 1)

        def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            partitioner = partitioner_bc.value
            ids = decompress_ints(block["ids"][0].as_py())
            packets = _unpack_packets(
                responses.sort_by("shard")["packet"], 2 * partitioner.order - 1
            )
            results = np.hstack(packets, dtype=np.uint32, casting="unsafe")
            rare_counts, *codes = np.take(results, partitioner.route(ids)[2], axis=1)
            common_counts = partitioner.common_counts(ids)
            is_hot = common_counts > partitioner.spread_above
            codes[0][is_hot] = hot_backoffs_bc.value[ids[is_hot]]

            counts = common_counts + rare_counts
            starts = np.flatnonzero(ids == _START)
            lengths = np.diff(starts, append=len(ids))
            positions = concat_ranges(0, lengths)
            unigram_probabilities = probabilities = (
                counts + _PSEUDO_COUNT
            ) / smoothed_total
            for context_len, (backoff_codes, prob_codes) in enumerate(
                zip(codes[::2], codes[1::2]), start=1
            ):
                discounted, backoff = (
                    CODE_VALUES[np.roll(column, context_len)]
                    for column in (prob_codes, backoff_codes)
                )
                probabilities = np.where(
                    positions >= context_len,
                    discounted + backoff * probabilities,
                    probabilities,
                )

            def sum_per_text(values: np.ndarray) -> np.ndarray:
                return np.add.reduceat(np.where(positions > 0, values, 0), starts)

            scores = {
                "doc_id": block["doc_ids"][0].values,
                "n_tokens": lengths - 1,
                "n_known": sum_per_text(counts > 0),
                "base_score": sum_per_text(np.log10(unigram_probabilities)),
                "score": sum_per_text(np.log10(np.minimum(probabilities, 1.0))),
            }
            return pa.Table.from_batches([make_batch(scores)])

        return score_block
