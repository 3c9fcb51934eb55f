"""Exact substring deduplication using suffix arrays.

Each shard's suffixes are sorted in two stages (Itoh and Tanaka, 1999; Ko and Aluru, 2003). A
repeated substring then appears as a run of adjacent suffixes with long common prefixes.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from serieslake.llm.arrays import (
    lengths_to_offsets,
    flatten_spans,
    merge_spans,
    parent_indices,
    concat_ranges,
    to_span_lists,
)
from serieslake.llm.chunks import SPANS_TYPE, Columns, map_chunks
from serieslake.llm.repeats import (
    LabeledWindows,
    RepeatSearchConfig,
    with_repeated_spans,
)
from serieslake.llm.texts import Texts, sliding_uint64

# This byte never occurs in valid UTF-8, so it terminates long matches at piece boundaries.
_SEPARATOR = 0xFF
_MAX_SORT_KEY_BYTES = 64


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    keep_first: bool = False,
    shard_bytes: int = 2**19,
) -> DataFrame:
    """Remove every byte covered by a repeated substring of at least ``min_bytes`` bytes.

    Matches may overlap or occur within one document, but never cross document boundaries. All are
    found in the original input. ``keep_first`` keeps a substring in the document with the
    smallest id.

    Returns ``doc_id``, ``n_bytes``, the removed byte ``spans``, the ``kept`` bytes, and their
    decoded ``text`` with partial characters dropped. Null text is treated as empty, and long texts
    are searched in full. Each row is a separate document regardless of its id, so duplicate rows
    match each other. Other columns are ignored, and empty input returns no rows.
    """

    def remove_spans(chunk: pa.RecordBatch) -> Columns:
        texts = Texts.of(chunk["text"])
        span_rows, starts, stops = merge_spans(*flatten_spans(chunk["spans"]))
        kept_bytes = [bytearray() for _ in range(chunk.num_rows)]
        doc_offsets = texts.bounds[span_rows]
        gap_rows = np.sort(np.append(span_rows, np.arange(chunk.num_rows)))
        gap_starts = np.sort(np.append(doc_offsets + stops, texts.bounds[:-1]))
        gap_stops = np.sort(np.append(doc_offsets + starts, texts.bounds[1:]))
        for row, start, stop in zip(gap_rows, gap_starts, gap_stops, strict=True):
            kept_bytes[row] += texts.raw[start:stop]
        return {
            "doc_id": chunk["doc_id"],
            "n_bytes": np.diff(texts.bounds),
            "spans": to_span_lists(span_rows, chunk.num_rows, starts, stops),
            "kept": kept_bytes,
            "text": [doc_bytes.decode(errors="ignore") for doc_bytes in kept_bytes],
        }

    config = RepeatSearchConfig(
        min_bytes, False, _label_windows, -(-min_bytes // 5), shard_bytes
    )
    schema = (
        f"doc_id bigint, n_bytes bigint, spans {SPANS_TYPE}, kept binary, text string"
    )
    return map_chunks(
        with_repeated_spans(docs, config, keep_first), remove_spans, schema
    )


def _label_windows(pieces: Texts, _copies: np.ndarray, width: int) -> LabeledWindows:
    """Label windows by grouping adjacent suffixes that share their first ``width`` bytes."""
    data = np.insert(pieces.data, pieces.bounds[1:], _SEPARATOR)
    suffix_array = build_suffix_array(data)
    labels = np.empty(len(data), np.int64)
    labels[suffix_array] = np.cumsum(build_lcp_array(data, suffix_array) < width)
    n_windows = np.diff(pieces.bounds) - width + 1
    piece_idx = parent_indices(n_windows)
    offsets = concat_ranges(0, n_windows)
    return LabeledWindows(
        piece_idx, offsets, labels[pieces.bounds[piece_idx] + piece_idx + offsets]
    )


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. ``data`` must not be empty."""
    run_ends = np.flatnonzero(data[1:] != data[:-1])
    run_is_s_type = np.append(data[run_ends] < data[run_ends + 1], False)
    is_s_type = np.repeat(
        run_is_s_type, np.diff(run_ends, prepend=-1, append=len(data) - 1)
    )
    return _induced_sort(
        data, is_s_type, _sort_suffixes_directly(data, np.flatnonzero(is_s_type))
    )


def _sort_suffixes_directly(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Sort suffixes by their leading bytes, then iteratively break ties on subsequent bytes."""
    padded = np.append(data, np.zeros(_MAX_SORT_KEY_BYTES, np.uint8))
    # Start with the shortest suffix so that stable sorting puts exhausted suffixes first on ties.
    order = positions[::-1].copy()
    tied = np.arange(len(order))
    groups = np.zeros(len(order), ">u4")
    depth, step = 0, 12
    while len(tied):
        suffixes = order[tied]
        next_bytes = sliding_window_view(padded, step)[suffixes + depth]
        key_bytes = np.hstack([groups.view(np.uint8).reshape(-1, 4), next_bytes])
        keys = key_bytes.view(f"S{4 + step}").ravel()
        sort_idx = np.argsort(keys, kind="stable")
        keys = keys[sort_idx]
        suffixes = suffixes[sort_idx]
        order[tied] = suffixes
        depth = depth + step
        step = min(2 * step, _MAX_SORT_KEY_BYTES)
        matches_previous = np.append(
            False, (keys[1:] == keys[:-1]) & (suffixes[:-1] + depth < len(data))
        )
        still_tied = matches_previous | np.roll(matches_previous, -1)
        tied = tied[still_tied]
        groups = np.cumsum(~matches_previous)[still_tied].astype(">u4")
    return order


def _induced_sort(
    data: np.ndarray, is_s_type: np.ndarray, sorted_s_type: np.ndarray
) -> np.ndarray:
    """Induce the order of L-type suffixes from sorted S-type ones in one pass over the buckets.

    An L-type suffix is greater than its successor; an S-type suffix is smaller. L-type suffixes
    come first in their first byte's bucket, ordered by their successors, so scanning a suffix can
    append its L-type predecessor to that predecessor's bucket.
    """
    bucket_sizes = np.bincount(data, minlength=256)
    bucket_offsets = lengths_to_offsets(bucket_sizes)
    suffix_array = np.empty(len(data), np.int64)
    heads = bucket_offsets[:-1].copy()
    n_s_type = np.bincount(data[sorted_s_type], minlength=256)
    suffix_array[concat_ranges(bucket_offsets[1:] - n_s_type, n_s_type)] = sorted_s_type

    def induce_predecessors(suffixes: np.ndarray) -> None:
        prev = suffixes[suffixes > 0] - 1
        prev = prev[~is_s_type[prev]]
        n_added = np.bincount(data[prev], minlength=256)
        suffix_array[concat_ranges(heads, n_added)] = prev[
            np.argsort(data[prev], kind="stable")
        ]
        heads[:] += n_added

    induce_predecessors(np.array([len(data)]))
    for byte in np.flatnonzero(bucket_sizes):
        cursor = bucket_offsets[byte]
        while cursor < heads[byte]:
            start, cursor = cursor, heads[byte]
            induce_predecessors(suffix_array[start:cursor])
        induce_predecessors(suffix_array[cursor : bucket_offsets[byte + 1]])
    return suffix_array


def build_lcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and the previous one.

    The first entry is 0. Only irreducible pairs, whose match cannot be extended to the left, are
    compared. Every other match ends where its left extension does
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(data)
    blocks = sliding_uint64(data.tobytes())
    prev_byte = np.append(-1, data.astype(np.int16))[suffix_array]
    irreducible = np.flatnonzero(prev_byte[1:] != prev_byte[:-1])
    starts = suffix_array[irreducible + 1]
    prev_pos = suffix_array[irreducible]
    match_ends, pos = np.arange(size), starts
    while len(starts):
        diff_bits = blocks[pos] ^ blocks[prev_pos]
        n_equal = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
        n_equal = np.minimum(n_equal, size - np.maximum(pos, prev_pos))
        match_ends[starts] = pos + n_equal
        active = np.flatnonzero(n_equal == 8)
        starts = starts[active]
        pos = pos[active] + 8
        prev_pos = prev_pos[active] + 8
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array
