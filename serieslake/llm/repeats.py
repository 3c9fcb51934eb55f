"""Partition the sliding windows of a corpus so that duplicates are co-located in one small shard.

A window's *anchor* is the minimum hash of its short sub-windows, so identical windows have the same
anchor (Schleimer, Wilkerson and Aiken, 2003). Consecutive windows with the same anchor form a
*segment*. Text is shuffled only for segments whose anchor occurs more than once, and only once per
distinct segment. Hot anchors, with too many distinct segments for one shard, are repartitioned
using whole windows as anchors. No duplicate window is lost; the caller's labeling function
determines which windows are equal within each shard.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from serieslake.llm.arrays import parent_indices, concat_ranges, run_starts
from serieslake.llm.chunks import (
    Columns,
    select_id_and_text_bytes,
    map_chunks,
    map_shards,
)
from serieslake.llm.storage import stored
from serieslake.llm.texts import Texts, window_hashes

_MAX_KEY = 2**63 - 1
_WINDOWS_PER_BATCH = 2**15
_SEGMENT_KEY = ["anchor", "digest"]


class LabeledWindows(NamedTuple):
    """A shard's windows, sorted by segment and offset. Equal windows share a label (``name``)."""

    piece: np.ndarray
    offset: np.ndarray
    name: np.ndarray


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Configuration for a repeated-window search.

    ``name_windows(segments, copies, width)`` must label at least the windows that occur more than
    once in a shard, where ``copies`` is the occurrence count of each segment.
    """

    width: int
    in_words: bool
    name_windows: Callable[[Texts, np.ndarray, int], LabeledWindows]
    anchor_width: int
    shard_bytes: int

    def __post_init__(self):
        if not 1 <= self.anchor_width <= self.width:
            raise ValueError("a window must hold at least one byte or word")


def with_repeated_spans(
    docs_df: DataFrame, config: RepeatSearchConfig, keep_first: bool
) -> DataFrame:
    """Return ``doc_id``, ``text`` as bytes, and the unmerged ``spans`` of repeated windows.

    With ``keep_first``, a window is flagged only if it also occurs in a document with a smaller id.
    Null ids sort last. Spans are measured in bytes or words, as configured; no span is null.
    """
    keyed_df = select_id_and_text_bytes(docs_df).select(
        "*",
        F.coalesce("doc_id", F.lit(_MAX_KEY)).alias("key"),
        F.hash("text").alias("variant"),
    )
    runs_df = _find_repeated_runs(
        keyed_df.selectExpr("key", "variant", "1L AS copies", "text"), config
    )
    span = F.struct(
        "start", (F.col("start") + F.col("n_windows") + config.width - 1).alias("stop")
    )
    spans_df = (
        (runs_df.filter("first_key < key") if keep_first else runs_df)
        .groupBy("key", "variant")
        .agg(F.collect_set(span).alias("spans"))
    )
    return keyed_df.join(spans_df, ["key", "variant"], "left").select(
        "doc_id", "text", "spans"
    )


def _find_repeated_runs(texts_df: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Return runs of repeated windows as id columns, ``start``, ``n_windows`` and ``first_key``.

    Both sides of each anchor join are materialised so that adaptive query execution can split
    skewed partitions.
    """
    id_cols = [name for name in texts_df.columns if name not in ("copies", "text")]
    segments_df = stored(_split_into_segments(texts_df, id_cols, config))
    n_occurrences = F.sum(F.col("copies") + F.col("recurs").cast("int")).alias("n")
    repeated_anchors_df = stored(
        segments_df.groupBy("anchor")
        .agg(n_occurrences)
        .filter("n > 1")
        .select("anchor")
    )
    candidates_df = stored(
        segments_df.drop("recurs").join(repeated_anchors_df, "anchor", "left_semi")
    )
    runs_df = stored(
        _search_segments(
            stored(_deduplicate_segments(candidates_df, texts_df, id_cols)), config
        )
    )
    start = (F.col("start") + F.col("offset")).alias("start")
    return candidates_df.join(runs_df, _SEGMENT_KEY).select(
        *id_cols, start, "n_windows", "first_key"
    )


def _deduplicate_segments(
    candidates_df: DataFrame, texts_df: DataFrame, id_cols: list[str]
) -> DataFrame:
    """Return each distinct segment with its minimum ``key``, total ``copies`` and ``text``."""
    slices_df = (
        candidates_df.groupBy(*_SEGMENT_KEY)
        .agg(
            F.sum("copies").alias("n"),
            F.min(F.struct(*id_cols, "first_byte", "n_bytes")).alias("at"),
        )
        .select(*_SEGMENT_KEY, "n", "at.*")
        .groupBy(*id_cols)
        .agg(
            F.collect_list(F.struct(*_SEGMENT_KEY, "n", "first_byte", "n_bytes")).alias(
                "wanted"
            )
        )
    )
    segments = F.transform(
        "wanted",
        lambda segment: F.struct(
            segment.anchor.alias("anchor"),
            segment.digest.alias("digest"),
            segment.n.alias("copies"),
            F.substring("text", segment.first_byte + 1, segment.n_bytes).alias("text"),
        ),
    )
    # Deduplicate because identical rows in ``texts_df`` produce the same segments.
    return (
        texts_df.join(slices_df, id_cols).select("key", F.inline(segments)).distinct()
    )


def _search_segments(segments_df: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Find runs of repeated windows in distinct segments; ``offset`` is relative to the segment."""
    sizes_df = segments_df.groupBy("anchor").agg(
        F.sum(F.length("text")).alias("n_bytes")
    )
    is_hot = (F.col("n_bytes") > config.shard_bytes) & F.lit(
        config.anchor_width < config.width
    )
    n_bytes, has_hot_anchors = sizes_df.agg(F.sum("n_bytes"), F.bool_or(is_hot)).first()
    n_shards = (n_bytes or 0) // config.shard_bytes + 1
    if not has_hot_anchors:
        return _search_shards(segments_df, config, n_shards)

    hot_anchors_df = stored(sizes_df.filter(is_hot).select("anchor"))
    hot_segments_df = segments_df.join(
        hot_anchors_df, "anchor", "left_semi"
    ).selectExpr(
        "key", "anchor AS outer_anchor", "digest AS outer_digest", "copies", "text"
    )
    hot_runs_df = _find_repeated_runs(
        hot_segments_df, replace(config, anchor_width=config.width)
    ).selectExpr(
        "outer_anchor AS anchor",
        "outer_digest AS digest",
        "start AS offset",
        "n_windows",
        "first_key",
    )
    cold_segments_df = segments_df.join(hot_anchors_df, "anchor", "left_anti")
    return _search_shards(cold_segments_df, config, n_shards).unionByName(hot_runs_df)


def _search_shards(
    segments_df: DataFrame, config: RepeatSearchConfig, n_shards: int
) -> DataFrame:
    def find_runs(shard: pa.Table) -> Columns:
        copies = shard["copies"].to_numpy()
        keys = shard["key"].to_numpy()
        segment_idx, offsets, labels = config.name_windows(
            Texts.of(shard["text"]), copies, config.width
        )
        n_copies = np.bincount(labels, copies[segment_idx])
        first_key = np.full(len(n_copies), _MAX_KEY)
        np.minimum.at(first_key, labels, keys[segment_idx])
        repeated = n_copies[labels] > 1
        segment_idx, offsets, first_key = (
            segment_idx[repeated],
            offsets[repeated],
            first_key[labels[repeated]],
        )
        starts = run_starts(segment_idx, offsets - np.arange(len(offsets)), first_key)
        return {
            **{
                column: shard[column].take(segment_idx[starts])
                for column in _SEGMENT_KEY
            },
            "offset": offsets[starts],
            "n_windows": np.diff(starts, append=len(segment_idx)),
            "first_key": first_key[starts],
        }

    sharded_df = segments_df.withColumn(
        "shard", F.pmod(F.xxhash64("anchor"), F.lit(n_shards))
    )
    schema = "anchor bigint, digest bigint, offset int, n_windows int, first_key bigint"
    return map_shards(sharded_df, find_runs, schema)


def _split_into_segments(
    texts_df: DataFrame, id_cols: list[str], config: RepeatSearchConfig
) -> DataFrame:
    """Return one row per segment, without text. ``recurs`` flags an anchor repeated within it."""

    def extract_segments(chunk: pa.RecordBatch) -> Columns:
        texts = Texts.of(chunk["text"])
        words = texts.words() if config.in_words else None
        units, bounds = (
            (words.hashes(), words.bounds) if words else (texts.data, texts.bounds)
        )
        text_idx, start, stop, anchor, recurs = _segment_chunk(units, bounds, config)
        first_byte = words.starts[start] if words else start
        stop_byte = words.stops[stop - 1] if words else stop
        view = memoryview(units)
        digests = [
            xxhash.xxh3_64_intdigest(view[a:b])
            for a, b in zip(start.tolist(), stop.tolist())
        ]
        return {
            **{name: chunk[name].take(text_idx) for name in (*id_cols, "copies")},
            "anchor": anchor.view(np.int64),
            "digest": np.array(digests, np.uint64).view(np.int64),
            "start": start - bounds[text_idx],
            "first_byte": first_byte - texts.bounds[text_idx],
            "n_bytes": stop_byte - first_byte,
            "recurs": recurs,
        }

    segment_ddl = "anchor bigint, digest bigint, start int, first_byte int, n_bytes int, recurs boolean"
    schema = StructType(
        [*texts_df.select(*id_cols, "copies").schema, *StructType.fromDDL(segment_ddl)]
    )
    return map_chunks(texts_df, extract_segments, schema)


def _segment_chunk(
    units: np.ndarray, bounds: np.ndarray, config: RepeatSearchConfig
) -> tuple[np.ndarray, ...]:
    """Return the text index, start, stop, anchor and recurrence flag of each segment in a chunk."""
    width = config.width
    changes, anchors, recurrences = _find_anchor_changes(units, config)
    has_window = np.diff(bounds) >= width
    edges = [changes, bounds[:-1][has_window], bounds[1:][has_window] - width + 1]
    splits = np.unique(np.concatenate(edges))
    text_idx = np.searchsorted(bounds, splits[:-1], "right") - 1
    in_bounds = splits[:-1] + width <= bounds[text_idx + 1]
    # Cap segments at ``width`` windows, since the anchor may never change in periodic text.
    n_segments = -(-np.diff(splits) // width) * in_bounds
    run_idx = parent_indices(n_segments)
    start = splits[run_idx] + width * concat_ranges(0, n_segments)
    window_stop = np.minimum(start + width, splits[run_idx + 1])
    recurs = np.searchsorted(recurrences, window_stop) > np.searchsorted(
        recurrences, start, "right"
    )
    anchor = anchors[np.searchsorted(changes, start, "right") - 1]
    return text_idx[run_idx], start, window_stop + width - 1, anchor, recurs


def _find_anchor_changes(
    units: np.ndarray, config: RepeatSearchConfig
) -> tuple[np.ndarray, ...]:
    """Return anchor change positions, the new anchors, and positions where an anchor recurs."""
    n_subwindows = config.width - config.anchor_width + 1
    results = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for offset in range(0, len(units) - config.width + 1, _WINDOWS_PER_BATCH):
        batch = units[offset : offset + _WINDOWS_PER_BATCH + config.width]
        hashes = window_hashes(batch, config.anchor_width)
        min_hashes, covered = hashes, 1
        while covered < n_subwindows:
            step = min(covered, n_subwindows - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered += step
        changes = np.flatnonzero(
            np.append(offset == 0, min_hashes[1:] != min_hashes[:-1])
        )
        recurrences = np.flatnonzero(hashes[n_subwindows:] == min_hashes[:-1]) + 1
        results.append((offset + changes, min_hashes[changes], offset + recurrences))
    return tuple(np.concatenate(column) for column in zip(*results))
