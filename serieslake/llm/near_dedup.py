"""Cluster near-duplicate documents using LSH banding over DartMinHash signatures.

A document is represented as a multiset of lowercased five-word shingles, and documents are compared
by weighted Jaccard similarity. Signatures only generate candidate pairs; every match is verified
against the texts.

1. Documents with identical words are deduplicated, keeping the smallest id.
2. Each member of an LSH bucket is compared only with the bucket's hub, its smallest id. This is
   linear in the bucket size and merges almost all near duplicates.
3. Buckets that still have many cross-cluster pairs, such as pages sharing a template, are pruned
   losslessly: a member is dropped if too few of its shingles occur in other clusters to match even
   the bucket's shortest member. The rest are compared with that shortest member.
4. The remaining cross-cluster pairs in each bucket are compared in tiles of bounded size, using
   signatures and a parity sketch that rejects almost all pairs below the threshold without false
   negatives. No match is therefore lost to a bucket's size or to the choice of its hub.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serieslake.llm.arrays import (
    lengths_to_offsets,
    representative_indices,
    parent_indices,
    concat_ranges,
    run_starts,
)
from serieslake.llm.chunks import (
    Columns,
    make_batch_builder,
    iter_chunks,
    select_id_and_text_bytes,
    map_chunks,
    rebatch_by_key,
)
from serieslake.llm.darts import dart_minhash
from serieslake.llm.storage import stored
from serieslake.llm.texts import GOLDEN_RATIO_64, Texts, window_hashes
from serieslake.operators.frames import repartition_by_keys
from serieslake.operators.graphs import connected_components
from serieslake.operators.skew import lookup_join
from serieslake.session import materialize

# Skip pairs whose signature agreement is this many standard deviations below the threshold.
_DEVIATIONS = 4.5
_SKETCH_BITS = 2048


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold has a 1 in 20,000 chance of sharing no band.
    A bucket is oversized if it may hold more than ``crowd_pairs`` cross-cluster pairs, and
    ``block_size`` is the number of documents on each side of a comparison tile.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_width: int = 5
    crowd_pairs: int = 100_000
    block_size: int = 1024

    @property
    def n_coordinates(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_width

    @property
    def fewest_agreements(self) -> int:
        """The minimum number of matching signature coordinates for two texts to be compared."""
        expected = self.threshold * self.n_coordinates
        return math.floor(
            expected - _DEVIATIONS * math.sqrt(expected * (1 - self.threshold))
        )


def find_near_duplicate_clusters(
    docs: DataFrame, likeness: NearDedupConfig | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its near-duplicate cluster.

    Clusters are the connected components of the near-duplicate pairs. A text shorter than a shingle
    counts as one shingle, and long texts are not truncated. Null and blank texts are duplicates of
    each other. Rows that share an id are in the same cluster. Rows with a null id are not compared
    and get a null ``class_id``. Other columns are ignored. Empty input returns no rows.
    """
    likeness = likeness or NearDedupConfig()
    texts = select_id_and_text_bytes(docs)
    signatures = stored(_compute_signatures(texts, likeness))
    distinct_signatures = stored(
        signatures.dropna()
        .groupBy("digest", "signature")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    members = stored(_assign_lsh_buckets(distinct_signatures, likeness))
    candidate_texts = stored(
        texts.join(members.select("doc_id").distinct(), "doc_id", "semi").distinct()
    )

    def verify_and_merge(clusters: DataFrame, pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs)
        return (
            clusters
            if pairs.isEmpty()
            else _merge_clusters(
                clusters, _verify_candidate_pairs(pairs, candidate_texts, likeness)
            )
        )

    empty_clusters = members.selectExpr("doc_id", "hub AS class_id").limit(0)
    clusters = verify_and_merge(
        empty_clusters, _hub_candidate_pairs(members, empty_clusters)
    )
    members = stored(_filter_multi_cluster_buckets(members, clusters))
    is_oversized = F.expr("n_minor * (n_minor / 2 + n_major)") > likeness.crowd_pairs
    if not members.where(is_oversized).isEmpty():
        pruned_members = stored(
            _prune_bucket_members(
                members.where(is_oversized), candidate_texts, likeness
            )
        )
        clusters = verify_and_merge(
            clusters, _hub_candidate_pairs(pruned_members, clusters)
        )
        small_bucket_members = members.where(~is_oversized).select(
            *pruned_members.columns
        )
        members = stored(
            _filter_multi_cluster_buckets(
                small_bucket_members.union(pruned_members), clusters
            )
        )

    if not members.isEmpty():
        sketches = _compute_sketches(candidate_texts, likeness).join(
            distinct_signatures.drop("digest"), "doc_id"
        )
        clusters = verify_and_merge(
            clusters, _cross_cluster_candidate_pairs(members, sketches, likeness)
        )

    digest_clusters = _with_class_id(distinct_signatures, clusters).select(
        "digest", "class_id"
    )
    # These edges already form star graphs and need no search, unless an id spans several clusters.
    edges = (
        signatures.dropna(subset="doc_id")
        .join(digest_clusters, "digest")
        .select("doc_id", "class_id")
    )
    return _with_class_id(signatures.select("doc_id"), _find_components(edges))


def drop_near_duplicates(
    docs: DataFrame, likeness: NearDedupConfig | None = None
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest id in each cluster and preserving all columns.

    If several rows share that id, the one whose text sorts last is kept. Rows with a null id are
    always kept.
    """
    clusters = (
        find_near_duplicate_clusters(docs, likeness)
        .groupBy("doc_id", "class_id")
        .count()
    )
    duplicates = stored(clusters.dropna().where("doc_id != class_id OR count > 1"))
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    deduplicated = rows.join(duplicates, "doc_id", "left_anti")
    repeated_ids = duplicates.where("doc_id = class_id")
    if not repeated_ids.isEmpty():
        max_text_row = F.max_by("row", F.struct("row.text"))
        deduplicated = deduplicated.union(
            rows.join(repeated_ids, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(max_text_row)
        )
    return deduplicated.select("row.*")


def _with_class_id(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    return rows.join(clusters, "doc_id", "left").withColumn(
        "class_id", F.coalesce("class_id", "doc_id")
    )


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges, *edges.columns).toDF("doc_id", "class_id")


def _merge_clusters(clusters: DataFrame, cluster_edges: DataFrame) -> DataFrame:
    """Merge clusters by finding connected components over cluster ids, then relabeling members."""
    components = _find_components(cluster_edges)
    if clusters.isEmpty():
        return components
    relabeled = lookup_join(
        clusters, components.toDF("class_id", "merged"), ["class_id"]
    )
    relabeled = relabeled.select(
        "doc_id", F.coalesce("merged", "class_id").alias("class_id")
    )
    return materialize(relabeled.union(components))


def _hash_shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in order, and the number of shingles in each text."""
    words = Texts.of(texts).lower().words()
    padding = np.where(words.counts > 0, np.maximum(n_words - words.counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    lengths = words.counts + padding
    n_shingles = np.maximum(lengths - n_words + 1, 0)
    return (
        window_hashes(padded, n_words)[
            concat_ranges(lengths_to_offsets(lengths)[:-1], n_shingles)
        ],
        n_shingles,
    )


def _compute_signatures(texts: DataFrame, likeness: NearDedupConfig) -> DataFrame:
    """Compute a 128-bit ``digest`` of each text's words and a ``signature`` of 16 bits per dart."""

    def hash_chunk(chunk: pa.RecordBatch) -> Columns:
        shingles, n_shingles = _hash_shingles(chunk["text"], likeness.shingle_words)
        doc_indices = parent_indices(n_shingles)
        codes = pd.factorize(shingles + doc_indices.view(np.uint64) * GOLDEN_RATIO_64)[
            0
        ]
        unique_indices = representative_indices(codes)
        darts = dart_minhash(
            doc_indices[unique_indices],
            shingles[unique_indices],
            np.bincount(codes),
            chunk.num_rows,
            likeness.n_coordinates,
        )
        shingles_by_text = np.split(shingles, np.cumsum(n_shingles)[:-1])
        return {
            "doc_id": chunk["doc_id"],
            "digest": [
                xxhash.xxh3_128_digest(text_shingles)
                for text_shingles in shingles_by_text
            ],
            "signature": [row.tobytes() for row in darts.astype("<u2")],
        }

    return map_chunks(
        texts, hash_chunk, "doc_id bigint, digest binary, signature binary"
    )


def _assign_lsh_buckets(signatures: DataFrame, likeness: NearDedupConfig) -> DataFrame:
    """Return ``bucket, doc_id`` for buckets with multiple members, with the smallest id as ``hub``."""
    band_bytes = 2 * likeness.band_width
    band_hashes = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(likeness.bands)
    ]
    members = signatures.select(
        "doc_id", F.explode(F.array(*band_hashes)).alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("hub"), F.count("*").alias("n")
    )
    # Reading both sides from tables lets adaptive query execution split skewed buckets.
    return members.join(stored(buckets.where("n > 1").drop("n")), "bucket")


def _hub_candidate_pairs(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Pair each member with its hub if the two are in different clusters."""
    member_clusters = _with_class_id(
        members.select("doc_id", "hub").distinct(), clusters
    )
    pairs = _with_class_id(
        member_clusters.toDF("one", "doc_id", "one_class"), clusters
    ).where("one_class != class_id")
    return pairs.selectExpr(
        "doc_id AS hub",
        "one",
        "doc_id AS other",
        "one_class",
        "class_id AS other_class",
    )


def _filter_multi_cluster_buckets(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple clusters.

    Adds each bucket's largest cluster ``major``, its member count ``n_major``, and the number of
    other members ``n_minor``.
    """
    members = stored(_with_class_id(members, clusters))
    bucket_stats = (
        members.groupBy("bucket", "class_id")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("n"), F.max(F.struct("count", "class_id")).alias("top")
        )
        .selectExpr(
            "bucket",
            "top.class_id AS major",
            "top.count AS n_major",
            "n - top.count AS n_minor",
        )
    )
    return members.join(stored(bucket_stats.where("n_minor > 0")), "bucket")


def _prune_bucket_members(
    members: DataFrame, texts: DataFrame, likeness: NearDedupConfig
) -> DataFrame:
    """Keep members that could match another cluster, with the shortest as each bucket's ``hub``.

    At threshold ``t``, two documents match only if they share ``t / (1 + t)`` of their combined
    size. A document's overlap with all other clusters therefore bounds the size of its matches.
    """

    def explode_shingles(chunk: pa.RecordBatch) -> Columns:
        multisets = _shingle_multisets(chunk["text"], likeness)
        sizes = np.array([len(multiset) for multiset in multisets])
        ids = {
            name: chunk[name].take(parent_indices(sizes))
            for name in ("doc_id", "class_id")
        }
        return ids | {
            "size": np.repeat(sizes, sizes),
            "shingle": np.concatenate(multisets).view(np.int64),
        }

    member_texts = repartition_by_keys(
        texts.join(members.select("doc_id", "class_id").distinct(), "doc_id"), "doc_id"
    )
    schema = "doc_id bigint, class_id bigint, size int, shingle bigint"
    shingles = stored(map_chunks(member_texts, explode_shingles, schema))
    is_shared = (F.min("class_id") < F.max("class_id")).alias("is_shared")
    shared_shingles = stored(
        shingles.groupBy("shingle").agg(is_shared).where("is_shared")
    )
    shared_occurrences = lookup_join(
        shingles, shared_shingles, ["shingle"], "left_semi"
    )
    max_match_size = F.ceil(F.count("*") * (1 + 1 / likeness.threshold)) - F.min("size")
    size_bounds = shared_occurrences.groupBy("doc_id").agg(
        F.min("size").alias("size"), max_match_size.alias("ceiling")
    )
    eligible = size_bounds.where(
        F.col("ceiling") >= F.floor(likeness.threshold * F.col("size"))
    )
    eligible = stored(members.select("bucket", "doc_id").join(eligible, "doc_id"))
    shortest = eligible.groupBy("bucket").agg(
        F.min(F.struct("size", "doc_id")).alias("shortest")
    )
    candidates = eligible.join(stored(shortest), "bucket").where(
        "ceiling >= shortest.size"
    )
    return candidates.selectExpr("bucket", "doc_id", "shortest.doc_id AS hub")


def _compute_sketches(texts: DataFrame, likeness: NearDedupConfig) -> DataFrame:
    """Compute each text's ``size`` and a parity ``sketch`` in which each shingle flips one bit.

    Shared shingles flip the same bits, so the Hamming distance between two sketches is a lower
    bound on the number of differing shingles (Sandes, Teodoro and Melo, 2020).
    """

    def sketch_chunk(chunk: pa.RecordBatch) -> Columns:
        multisets = _shingle_multisets(chunk["text"], likeness)
        bit_indices = (
            multiset.view(np.int64) & (_SKETCH_BITS - 1) for multiset in multisets
        )
        flip_counts = (
            np.bincount(indices, minlength=_SKETCH_BITS) for indices in bit_indices
        )
        return {
            "doc_id": chunk["doc_id"],
            "size": [len(multiset) for multiset in multisets],
            "sketch": [np.packbits(counts & 1).tobytes() for counts in flip_counts],
        }

    return map_chunks(texts, sketch_chunk, "doc_id bigint, size bigint, sketch binary")


def _slice(doc_id: str, n_slices: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id), n_slices)


def _cross_cluster_candidate_pairs(
    members: DataFrame, sketches: DataFrame, likeness: NearDedupConfig
) -> DataFrame:
    """Return candidate pairs that share a bucket but belong to different clusters.

    A bucket's largest cluster and its other members are split into blocks, and a tile is a pair of
    blocks. No tile lies within the largest cluster, so the tile count is linear in its size.
    """
    n_major_blocks, n_minor_blocks = (
        F.ceil(F.col(count_col) / likeness.block_size)
        for count_col in ("n_major", "n_minor")
    )
    is_major = F.col("class_id") == F.col("major")
    major_block = n_minor_blocks + _slice("doc_id", n_major_blocks)
    minor_block = _slice("doc_id", n_minor_blocks)
    block = F.when(is_major, major_block).otherwise(minor_block)
    partner_blocks = F.sequence(
        F.lit(0), n_minor_blocks + F.when(is_major, 0).otherwise(n_major_blocks) - 1
    )
    tile = F.xxhash64(
        "bucket", F.least("block", "partner"), F.greatest("block", "partner")
    )
    tiled = (
        members.join(sketches, "doc_id")
        .select("*", block.alias("block"), F.explode(partner_blocks).alias("partner"))
        .select(
            tile.alias("tile"), "block", "partner", "hub", "class_id", *sketches.columns
        )
    )
    schema = (
        "hub bigint, one bigint, other bigint, one_class bigint, other_class bigint"
    )
    make_batch = make_batch_builder(schema)

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_key(batches, "tile"):
            yield make_batch(_close_pairs(tiles, likeness))

    by_tile = repartition_by_keys(tiled, "tile").sortWithinPartitions(
        "tile", "class_id"
    )
    pairs = by_tile.mapInArrow(compare_tiles, schema)
    return pairs.groupBy(*pairs.columns[1:]).agg(F.min("hub").alias("hub"))


def _close_pairs(tiles: pa.Table, likeness: NearDedupConfig) -> Columns:
    """Return the pairs that pass the sketch and signature filters.

    Each row is compared with the later clusters in its tile, vectorized across all rows.
    """
    tile, block, partner, hub, class_id, doc_id, size = (
        tiles[name].to_numpy()
        for name in ("tile", "block", "partner", "hub", "class_id", "doc_id", "size")
    )
    sketches = Texts.of(tiles["sketch"]).data.view("<u8").reshape(len(tile), -1)
    signatures = Texts.of(tiles["signature"]).data.view("<u2").reshape(len(tile), -1)

    def find_run_ends(*columns: np.ndarray) -> np.ndarray:
        offsets = np.append(run_starts(*columns), len(tile))
        return np.repeat(offsets[1:], np.diff(offsets))

    left = np.arange(len(tile))
    right = find_run_ends(tile, class_id)
    tile_ends = find_run_ends(tile)
    candidate_pairs = [np.zeros((2, 0), np.int64)]
    while len(in_bounds := np.flatnonzero(right < tile_ends[left])):
        left, right = left[in_bounds], right[in_bounds]
        pairs = np.stack([left, right])[:, partner[left] == block[right]]
        hamming_distance = np.bitwise_count(
            sketches[pairs[0]] ^ sketches[pairs[1]]
        ).sum(axis=1)
        total_size = size[pairs].sum(axis=0)
        max_similarity = (total_size - hamming_distance) / np.maximum(
            total_size + hamming_distance, 1
        )
        pairs = pairs[:, max_similarity >= likeness.threshold]
        agreements = np.count_nonzero(
            signatures[pairs[0]] == signatures[pairs[1]], axis=1
        )
        candidate_pairs.append(pairs[:, agreements >= likeness.fewest_agreements])
        right = right + 1
    left, right = np.hstack(candidate_pairs)
    return {
        "hub": hub[left],
        "one": doc_id[left],
        "other": doc_id[right],
        "one_class": class_id[left],
        "other_class": class_id[right],
    }


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, likeness: NearDedupConfig
) -> DataFrame:
    """Return edges between the clusters of the stored pairs whose texts meet the threshold.

    Pairs with the same hub share most of their documents. They are verified in cells of two
    document blocks, so each text is shuffled once per cell rather than once per pair.
    """
    endpoints = F.explode(F.array("one", "other")).alias("doc_id")
    n_blocks = F.ceil(F.count_distinct("doc_id") / likeness.block_size).alias(
        "n_blocks"
    )
    cell = F.xxhash64(
        "hub", *(_slice(id_col, F.col("n_blocks")) for id_col in ("one", "other"))
    )
    cell_pairs = pairs.join(
        stored(pairs.select("hub", endpoints).groupBy("hub").agg(n_blocks)), "hub"
    )
    cell_pairs = cell_pairs.select(
        cell.alias("cell"), "one", "other", "one_class", "other_class"
    )
    cell_texts = cell_pairs.select("cell", endpoints).distinct().join(texts, "doc_id")
    schema = "one_class bigint, other_class bigint"
    make_batch = make_batch_builder(schema)

    def verify_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in rebatch_by_key(iter_chunks(batches), "cell"):
            edges = np.array(
                list(_iter_verified_links(cells, likeness)), np.int64
            ).reshape(-1, 2)
            yield make_batch({"one_class": edges[:, 0], "other_class": edges[:, 1]})

    pairs_and_texts = cell_pairs.unionByName(cell_texts, allowMissingColumns=True)
    return (
        repartition_by_keys(pairs_and_texts, "cell")
        .sortWithinPartitions("cell")
        .mapInArrow(verify_cells, schema)
    )


def _iter_verified_links(
    cells: pa.Table, likeness: NearDedupConfig
) -> Iterator[tuple[int, int]]:
    """Verify the pairs in ``cells``, skipping those whose clusters are already merged.

    Each cluster is linked directly to its union-find root, the smallest id, to keep paths short.
    """
    multisets: dict[int, list[np.ndarray]] = {}
    for chunk in iter_chunks(cells.select(["doc_id", "text"]).drop_null().to_batches()):
        for doc_id, multiset in zip(
            chunk["doc_id"].to_pylist(), _shingle_multisets(chunk["text"], likeness)
        ):
            multisets.setdefault(doc_id, []).append(multiset)

    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = node = parents.get(parents[node], parents[node])
        return node

    pairs = cells.select(["one", "other", "one_class", "other_class"]).drop_null()
    for left_id, right_id, *cluster_ids in zip(*pairs.to_pydict().values()):
        min_root, max_root = sorted(map(find_root, cluster_ids))
        if min_root != max_root and any(
            _jaccard_similarity(left_shingles, right_shingles) >= likeness.threshold
            for left_shingles in multisets[left_id]
            for right_shingles in multisets[right_id]
        ):
            parents[max_root] = min_root
    return ((node, find_root(node)) for node in parents)


def _shingle_multisets(texts: pa.Array, likeness: NearDedupConfig) -> list[np.ndarray]:
    """Return each text's sorted shingle hashes, offsetting repeats to make them distinct."""
    shingles, n_shingles = _hash_shingles(texts, likeness.shingle_words)
    shingles_by_text = np.split(shingles, np.cumsum(n_shingles)[:-1])
    for text_shingles in shingles_by_text:
        text_shingles.sort()
    run_lengths = np.diff(
        run_starts(parent_indices(n_shingles), shingles), append=len(shingles)
    )
    shingles += concat_ranges(0, run_lengths).view(np.uint64)
    return shingles_by_text


def _jaccard_similarity(one: np.ndarray, other: np.ndarray) -> float:
    merged = np.sort(np.concatenate([one, other]), kind="stable")
    intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
    return intersection_size / max(len(merged) - intersection_size, 1)
