"""Deduplicate passages across documents using prefix doubling, keeping the earliest document's.

A window can only repeat if both its halves do. Each level therefore labels only the windows whose
halves repeated at the previous level, using their pair of labels (Karp, Miller and Rosenberg, 1972).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from serieslake.llm.arrays import (
    lengths_to_offsets,
    flatten_spans,
    to_list_array,
    merge_spans,
    factorize_pairs,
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
from serieslake.llm.texts import Texts


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, shard_bytes: int = 2**20
) -> DataFrame:
    """Remove every run of ``min_words`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace without normalization. All windows are matched against the
    original input, before any removal.

    Returns one row per input row, with ``doc_id``, ``n_words``, the removed word ``spans``, and the
    remaining words joined by spaces as ``text``. Null texts have no words, and long texts are not
    truncated. Rows with the same id are not deduplicated against each other, and null ids sort
    last. Other columns are ignored, and empty input produces no rows.
    """

    def remove_spans(chunk: pa.RecordBatch) -> Columns:
        words = Texts.of(chunk["text"]).words()
        doc_idx, starts, stops = merge_spans(*flatten_spans(chunk["spans"]))
        keep_mask = np.ones(words.bounds[-1], bool)
        keep_mask[concat_ranges(words.bounds[doc_idx] + starts, stops - starts)] = False
        remaining_words = to_list_array(
            lengths_to_offsets(keep_mask)[words.bounds],
            words.spellings().filter(keep_mask),
        )
        return {
            "doc_id": chunk["doc_id"],
            "n_words": words.counts,
            "spans": to_span_lists(doc_idx, chunk.num_rows, starts, stops),
            "text": pc.binary_join(remaining_words, pa.scalar(b" ", pa.large_binary())),
        }

    config = RepeatSearchConfig(
        min_words, True, find_repeated_windows, -(-min_words // 5), shard_bytes
    )
    schema = f"doc_id bigint, n_words bigint, spans {SPANS_TYPE}, text binary"
    deduped_df = map_chunks(
        with_repeated_spans(docs, config, keep_first=True), remove_spans, schema
    )
    return deduped_df.withColumn("text", deduped_df["text"].cast("string"))


def find_repeated_windows(
    pieces: Texts, copies: np.ndarray, width: int
) -> LabeledWindows:
    """Label the windows of ``width`` words that occur more than once, using prefix doubling.

    The window length doubles from 1; at the last level the halves overlap to give exactly
    ``width``. The search stops early when no candidates remain.
    """
    words = pieces.words()
    piece_idx = parent_indices(words.counts)
    labels = words.names()
    starts, length = np.arange(len(labels)), 1
    while True:
        is_repeated = np.bincount(labels, copies[piece_idx[starts]])[labels] > 1
        starts = starts[is_repeated]
        labels = labels[is_repeated]
        if length == width or not len(starts):
            return LabeledWindows(
                piece_idx[starts], starts - words.bounds[piece_idx[starts]], labels
            )
        step = min(length, width - length)
        length += step
        label_by_start = np.full(len(piece_idx) + step, -1)
        label_by_start[starts] = labels
        right_labels = label_by_start[starts + step]
        can_extend = (right_labels >= 0) & (
            starts + length <= words.bounds[piece_idx[starts] + 1]
        )
        starts = starts[can_extend]
        labels = factorize_pairs(labels[can_extend], right_labels[can_extend])
