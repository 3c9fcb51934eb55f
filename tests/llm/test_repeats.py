"""Test suffix arrays, prefix doubling and substring deduplication against brute force."""

import os
import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from serieslake.llm import repeats
from serieslake.llm.doubling_dedup import (
    remove_repeated_passages,
    find_repeated_windows,
)
from serieslake.llm.suffix_dedup import (
    build_lcp_array,
    remove_repeated_bytes,
    build_suffix_array,
)
from serieslake.llm.texts import Texts
from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_text,
    with_edge_case_rows,
    split_words,
)

PASSAGE = generate_text(1, 80)
ROWS = with_edge_case_rows(
    [
        generate_text(2, 300),
        generate_text(3, 120),
        generate_text(2, 300).replace(" ", "\n ", 150),
        *(
            f"{generate_text(100 + n, n)} {PASSAGE} {generate_text(200 + n, 60 - n)}"
            for n in range(60)
        ),
        *(" ".join(generate_text(4, 60).split()[:n]) for n in (49, 50, 51)),
        *(
            generate_text(5, 99)[:n] + suffix
            for n, suffix in ((199, "!"), (200, "?"), (201, "."))
        ),
        f"{generate_text(6, 70)} and again {generate_text(6, 70)}",
        *("z" * 200, "y" * 201, "é" * 900, "ab " * 700, "ab " * 60),
        f"{generate_text(7, 40_000)} {generate_text(3, 120)}",
    ]
)


def expected_removal_mask(
    rows: list[tuple], width: int, keep_first: bool
) -> list[list[bool]]:
    """Return a mask per ``(doc_id, sequence)`` row marking the items to remove as duplicates."""
    keys = [float("inf") if doc_id is None else doc_id for doc_id, _ in rows]
    keys_by_window = defaultdict(list)
    for key, (_, sequence) in zip(keys, rows):
        for offset in range(len(sequence) - width + 1):
            keys_by_window[sequence[offset : offset + width]].append(key)
    window_stats = {
        window: (len(doc_keys), min(doc_keys))
        for window, doc_keys in keys_by_window.items()
    }
    masks = [[False] * len(sequence) for _, sequence in rows]
    for key, (_, sequence), mask in zip(keys, rows, masks):
        for offset in range(len(sequence) - width + 1):
            count, first_key = window_stats[sequence[offset : offset + width]]
            if first_key < key if keep_first else count > 1:
                mask[offset : offset + width] = [True] * width
    return masks


def mask_to_spans(mask: list[bool]) -> list[tuple[int, int]]:
    runs = [
        list(run)
        for removed, run in groupby(range(len(mask)), mask.__getitem__)
        if removed
    ]
    return [(run[0], run[-1] + 1) for run in runs]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"\0" * 20, b"\0a" * 45]),
        min_size=1,
        max_size=12,
    )
)
def test_suffix_and_lcp_arrays_match_brute_force(chunks):
    text = b"".join(chunks)
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda offset: text[offset:]
    )
    lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert build_lcp_array(data, suffix_array).tolist() == [0, *lcp]


@pytest.mark.parametrize("width", [1, 2, 5, 8, 13, 40])
def test_prefix_doubling_finds_exactly_the_repeated_windows(width):
    chunks = [random.Random(n).choices("ab", k=40) for n in range(30)]
    copy_counts = np.where(np.arange(30) == 7, 2, 1)
    result = find_repeated_windows(
        Texts.of(pa.array(map(" ".join, chunks))), copy_counts, width
    )
    windows = {
        (n, offset): tuple(words[offset : offset + width])
        for n, words in enumerate(chunks)
        for offset in range(41 - width)
    }
    counts = Counter(windows.values())
    assert list(zip(result.piece, result.offset)) == [
        position
        for position, window in windows.items()
        if counts[window] > 1 or position[0] == 7
    ]
    repeated = [windows[position] for position in zip(result.piece, result.offset)]
    assert (
        len(set(zip(repeated, result.name)))
        == len(set(repeated))
        == len(set(result.name))
    )


@pytest.mark.parametrize(
    "width, keep_first, shard_bytes", [(200, False, 6000), (31, True, 2**19)]
)
def test_removes_repeated_bytes(spark, width, keep_first, shard_bytes):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in ROWS]
    expected = [
        (
            doc_id,
            len(raw),
            mask_to_spans(mask),
            bytes(byte for byte, removed in zip(raw, mask) if not removed),
        )
        for (doc_id, raw), mask in zip(
            rows, expected_removal_mask(rows, width, keep_first)
        )
    ]
    result = remove_repeated_bytes(
        documents(spark, ROWS), width, keep_first, shard_bytes
    ).collect()
    assert sort_rows(row[:4] for row in result) == sort_rows(expected)
    assert all(row.text == row.kept.decode(errors="ignore") for row in result)


@pytest.mark.parametrize("width, shard_bytes", [(50, 6000), (4, 2**20)])
def test_removes_passages_seen_in_earlier_documents(spark, width, shard_bytes):
    rows = [(doc_id, tuple(split_words(text))) for doc_id, text in ROWS]
    expected = [
        (
            doc_id,
            len(words),
            mask_to_spans(mask),
            " ".join(w for w, removed in zip(words, mask) if not removed),
        )
        for (doc_id, words), mask in zip(
            rows, expected_removal_mask(rows, width, keep_first=True)
        )
    ]
    result_df = remove_repeated_passages(documents(spark, ROWS), width, shard_bytes)
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_passage_shared_by_all_documents_does_not_skew_shards(spark):
    def find_with_size_limit(chunks, copy_counts, width):
        if len(chunks.raw) > 40_000:
            raise MemoryError(f"a shard of {len(chunks.raw)} bytes")
        return find_repeated_windows(chunks, copy_counts, width)

    rows = [
        (n, f"{generate_text(n + 10, 30)} first{n} {PASSAGE} last{n}")
        for n in range(600)
    ]
    config = repeats.RepeatSearchConfig(
        50, True, find_with_size_limit, anchor_width=10, shard_bytes=10_000
    )
    spans_df = repeats.with_repeated_spans(
        documents(spark, rows), config, keep_first=True
    )
    assert spans_df.filter("spans IS NOT NULL").count() == 599


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_deduplication_handles_empty_table(spark, remove):
    assert remove(documents(spark, [])).collect() == []
