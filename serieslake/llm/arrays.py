"""Index arithmetic for ragged arrays (lists of lists) stored as flat numpy arrays."""

import numpy as np
import pandas as pd
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in every column."""
    is_start = np.arange(len(columns[0])) == 0
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def radix_argsort(*columns: np.ndarray) -> np.ndarray:
    """Return stable sort indices for integer columns below 2**32, most significant column first.

    Sorting 64-bit words directly is several times faster than argsort, so each pass packs the row
    position and as many columns as fit into one word.
    """
    positions = np.arange(len(columns[0]), dtype=np.uint64)
    order = positions.view(np.int64)
    position_bits = len(positions).bit_length()
    pending = [(column, int(column.max(initial=0)).bit_length()) for column in columns]
    while pending:
        packed = np.zeros(len(order), np.uint64)
        n_bits = position_bits
        while pending and n_bits + pending[-1][1] <= 64:
            column, bit_width = pending.pop()
            packed |= column.astype(np.uint64) << n_bits
            n_bits += bit_width
        order = order[
            np.sort(packed[order] | positions).view(np.int64) & (2**position_bits - 1)
        ]
    return order


def factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode distinct ``(left, right)`` pairs of integers below 2**31 as dense zero-based codes."""
    return pd.factorize(left.astype(np.int64) << 32 | right)[0]


def representative_indices(codes: np.ndarray) -> np.ndarray:
    """Return the index of one occurrence of each dense zero-based code."""
    indices = np.empty(codes.max(initial=-1) + 1, np.int64)
    indices[codes] = np.arange(len(codes))
    return indices


def merge_spans(
    parents: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per parent. The result is sorted by parent and start."""
    order = np.lexsort((starts, parents))
    shift = parents[order].astype(np.int64) << 32
    starts = starts[order] + shift
    max_stops = np.maximum.accumulate(stops[order] + shift)
    is_first = np.ones(len(starts), bool)
    is_first[1:] = starts[1:] > max_stops[:-1]
    is_last = np.roll(is_first, -1)
    return (
        parents[order][is_first],
        (starts - shift)[is_first],
        (max_stops - shift)[is_last],
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array where list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def group_into_lists(
    parents: np.ndarray, n_lists: int, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group values into one Arrow list per parent. The input must be sorted by parent index."""
    return to_list_array(np.searchsorted(parents, np.arange(n_lists + 1)), values)


def to_span_lists(
    parents: np.ndarray, n_lists: int, starts: np.ndarray, stops: np.ndarray
) -> pa.ListArray:
    """Build one Arrow list of ``start, stop`` structs per parent."""
    spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    return group_into_lists(parents, n_lists, spans)


def flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten lists of ``start, stop`` structs into parent index, start and stop arrays."""
    flat = spans.flatten()
    parents = parent_indices(spans.value_lengths().fill_null(0).to_numpy())
    return parents, flat.field("start").to_numpy(), flat.field("stop").to_numpy()
