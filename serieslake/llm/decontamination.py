"""Detect and remove benchmark contamination in training documents, without shuffling them.

Documents and benchmark items are normalized the same way: ASCII letters are lowercased, and words
are runs of ASCII letters, digits and non-ASCII characters. A *window* is an n-gram of ``width``
words from a benchmark item, or the whole item if it is shorter. The window hashes are broadcast and
probed with each document's n-grams. Hash matches are then verified word by word.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serieslake.llm.arrays import (
    flatten_spans,
    group_into_lists,
    merge_spans,
    factorize_pairs,
    representative_indices,
    concat_ranges,
    to_span_lists,
)
from serieslake.llm.chunks import (
    SPANS_TYPE,
    Columns,
    broadcast,
    apply_chunked_udf,
    text_bytes,
)
from serieslake.llm.numbering import with_exclusive_prefix_sum
from serieslake.llm.storage import stored
from serieslake.llm.texts import ALPHANUMERIC, Texts, Words, window_hashes

_FINDINGS = f"n_words bigint, word_spans {SPANS_TYPE}, spans {SPANS_TYPE}, item_ids array<string>"
_ITEM_BYTES = 16


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = 10, part_bytes: int = 16 * 2**20
) -> DataFrame:
    """Report each document's overlap with the ``item_id, text`` rows of ``benchmark``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by a benchmark window), the byte
    ``spans`` of those words, the distinct matching ``item_ids`` sorted as strings, and the ``text``
    with the spans removed. A benchmark larger than ``part_bytes`` is broadcast one part at a time,
    with one pass over the documents per part.

    Null and empty texts in either input have no words, and long texts are not truncated. Items with
    a null id still match but are not listed. Items are deduplicated; duplicate documents and null
    document ids get no special handling. Other columns are ignored. An empty benchmark matches
    nothing.
    """
    scanned_df = _scan(docs.select("doc_id", "text"), benchmark, width, part_bytes)
    n_hit = F.aggregate(
        "found.word_spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.stop - span.start,
    )
    return scanned_df.select(
        "row.doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        "found.spans",
        F.array_sort(F.array_distinct(F.array_compact("found.item_ids"))).alias(
            "item_ids"
        ),
        _remove_spans().alias("text"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    width: int = 10,
    part_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Remove contaminated ``"documents"`` or ``"spans"`` from ``docs``, preserving all columns.

    See ``find_contamination`` for the matching rules and edge cases.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    scanned_df = _scan(docs, benchmark, width, part_bytes)
    if remove == "documents":
        return scanned_df.where(F.size("found.spans") == 0).select("row.*")
    cleaned_row = F.col("row").withField("text", _remove_spans())
    return scanned_df.withColumn("row", cleaned_row).select("row.*")


def _remove_spans() -> Column:
    text = F.col("row.text")
    spans = F.col("found.spans")
    starts = F.array_prepend(spans["stop"], F.lit(0).cast("bigint"))
    stops = F.array_append(spans["start"], F.octet_length(text).cast("bigint"))

    def slice_text(start: Column, stop: Column) -> Column:
        segment = F.substring(
            text.cast("binary"), start.cast("int") + 1, (stop - start).cast("int")
        )
        return segment.cast("string")

    cleaned_text = F.array_join(F.zip_with(starts, stops, slice_text), "")
    return F.when(F.size(spans) == 0, text).otherwise(cleaned_text)


def _scan(
    docs: DataFrame, benchmark: DataFrame, width: int, part_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct, with all its benchmark matches in ``found``."""
    if width < 1:
        raise ValueError("a window must hold at least one word")
    null_matches = F.lit(None).cast(f"struct<{_FINDINGS}>")
    df = docs.select(F.struct("*").alias("row"), null_matches.alias("found"))
    index = None
    for items_df in _split_benchmark(benchmark, part_bytes):
        if index is not None:
            df = stored(df)
            index.unpersist()
        index = broadcast(docs.sparkSession, BenchmarkIndex(items_df.toArrow(), width))
        df = df.withColumn("found", _accumulate_matches(index))
    return df


def _split_benchmark(benchmark: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Deduplicate items and split them into parts exceeding ``part_bytes`` by at most one item."""
    item_id = F.col("item_id").cast("string")
    items_df = benchmark.select(
        item_id.alias("item_id"), text_bytes().alias("text")
    ).distinct()
    size = (
        F.length("text") + F.coalesce(F.octet_length("item_id"), F.lit(0)) + _ITEM_BYTES
    )
    n_parts = (items_df.agg(F.sum(size)).first()[0] or 0) // part_bytes + 1
    if n_parts == 1:
        return [items_df]
    offsets_df = stored(
        with_exclusive_prefix_sum(
            items_df, "before", size, [F.xxhash64("item_id", "text")]
        )
    )
    return [
        offsets_df.where(F.expr(f"before div {part_bytes}") == n)
        for n in range(n_parts)
    ]


def _accumulate_matches(index: Broadcast) -> Column:
    """Merge the matches from one benchmark part with those already in ``found``."""

    def scan_chunk(chunk: pa.RecordBatch) -> Columns:
        words = Texts.of(chunk["text"]).lower().words(ALPHANUMERIC)
        n_docs = chunk.num_rows
        *spans, item_docs, item_ids = index.value.search(words)
        all_spans = map(np.concatenate, zip(spans, flatten_spans(chunk["word_spans"])))
        doc_idx, starts, stops = merge_spans(*all_spans)
        word_offsets = words.bounds[doc_idx]
        byte_offsets = words.texts.bounds[doc_idx]
        byte_starts = words.starts[word_offsets + starts] - byte_offsets
        byte_stops = words.stops[word_offsets + stops - 1] - byte_offsets

        item_docs = np.append(
            item_docs, pc.list_parent_indices(chunk["item_ids"]).to_numpy()
        )
        item_ids = pa.concat_arrays(
            [item_ids, chunk["item_ids"].flatten().cast(pa.string())]
        )
        order = np.argsort(item_docs)
        return {
            "n_words": words.counts,
            "word_spans": to_span_lists(doc_idx, n_docs, starts, stops),
            "spans": to_span_lists(doc_idx, n_docs, byte_starts, byte_stops),
            "item_ids": group_into_lists(
                item_docs[order], n_docs, item_ids.take(order)
            ),
        }

    previous_matches = {
        name: F.col(f"found.{name}") for name in ("word_spans", "item_ids")
    }
    return apply_chunked_udf(
        scan_chunk, _FINDINGS, text=text_bytes("row.text"), **previous_matches
    )


@dataclass(frozen=True)
class _WindowSet:
    """An array-backed hash table of the distinct benchmark windows of one length.

    The entries of slot ``s`` start at ``slot_bounds[s]``. Each entry stores its hash, its word
    offset in the benchmark, and the items that contain it, starting at ``item_bounds[entry]``.
    """

    length: int
    slot_bounds: np.ndarray
    hashes: np.ndarray
    places: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray

    @classmethod
    def build(cls, words: Words, starts: np.ndarray, length: int) -> "_WindowSet":
        word_ids = words.names()
        window_ids = np.zeros(len(starts), np.int64)
        for offset in range(length):
            window_ids = factorize_pairs(window_ids, word_ids[starts + offset])
        distinct_starts = starts[representative_indices(window_ids)]
        hashes = window_hashes(words.hashes(), length)[distinct_starts]
        n_slots = 2 ** (2 * len(distinct_starts)).bit_length()
        slots = hashes.view(np.int64) & (n_slots - 1)
        order = np.argsort(slots)
        entry_idx, item_idx = np.divmod(
            np.unique(np.argsort(order)[window_ids] << 32 | words.owner_of(starts)),
            2**32,
        )
        return cls(
            length,
            np.searchsorted(slots[order], np.arange(n_slots + 1)).astype(np.int32),
            hashes[order],
            distinct_starts[order].astype(np.int32),
            np.searchsorted(entry_idx, np.arange(len(order) + 1)).astype(np.int32),
            item_idx.astype(np.int32),
        )

    def probe(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window positions and entry indices of all hash matches."""
        hashes = window_hashes(word_hashes, self.length)
        slots = hashes.view(np.int64) & (len(self.slot_bounds) - 2)
        slot_starts = self.slot_bounds[slots]
        slot_sizes = self.slot_bounds[slots + 1] - slot_starts
        occupied = np.flatnonzero(slot_sizes)
        positions = np.repeat(occupied, slot_sizes[occupied])
        entries = concat_ranges(slot_starts[occupied], slot_sizes[occupied])
        is_match = self.hashes[entries] == hashes[positions]
        return positions[is_match], entries[is_match]


class BenchmarkIndex:
    """An n-gram index of benchmark items that keeps their words to verify hash matches."""

    def __init__(self, items: pa.Table, width: int):
        words = Texts.of(items["text"]).lower().words(ALPHANUMERIC)
        self._item_ids = items["item_id"].cast(pa.string()).combine_chunks()
        self._spellings = words.spellings()
        self._window_sets = []
        lengths = np.minimum(words.counts, width)
        for length in np.unique(lengths[lengths > 0]).tolist():
            mask = lengths == length
            starts = concat_ranges(
                words.bounds[:-1][mask], words.counts[mask] - length + 1
            )
            self._window_sets.append(_WindowSet.build(words, starts, length))

    def search(
        self, words: Words
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """Return matching word spans (doc index, start, stop), then (doc index, item id) pairs."""
        word_hashes = words.hashes()
        matches = [(np.zeros(0, np.int64),) * 4]
        for windows in self._window_sets:
            positions, entries = self._verify(
                words, windows, *windows.probe(word_hashes)
            )
            span_docs = words.owner_of(positions)
            starts = positions - words.bounds[span_docs]
            doc_idx, entry_idx = np.divmod(pd.unique(span_docs << 32 | entries), 2**32)
            offsets = windows.item_bounds[entry_idx]
            counts = windows.item_bounds[entry_idx + 1] - offsets
            pairs = (
                np.repeat(doc_idx, counts) << 32
                | windows.items[concat_ranges(offsets, counts)]
            )
            matches.append((span_docs, starts, starts + windows.length, pairs))
        span_docs, starts, stops, pairs = map(np.concatenate, zip(*matches))
        doc_idx, item_idx = np.divmod(pd.unique(pairs), 2**32)
        return span_docs, starts, stops, doc_idx, self._item_ids.take(item_idx)

    def _verify(
        self,
        words: Words,
        windows: _WindowSet,
        positions: np.ndarray,
        entries: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep candidates that lie within one document and match their entry word for word."""
        if not len(positions):
            return positions, entries
        tokens = words.spellings()
        entry_starts = windows.places[entries]
        is_match = (
            positions + windows.length <= words.bounds[words.owner_of(positions) + 1]
        )
        for i in range(windows.length):
            actual = tokens.take(positions + i)
            expected = self._spellings.take(entry_starts + i)
            is_match &= pc.equal(actual, expected).to_numpy(zero_copy_only=False)
        return positions[is_match], entries[is_match]
