"""Test succinct data structures and word hashes against plain arrays."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from serieslake.llm.arrays import radix_argsort
from serieslake.llm.bits import AddressableCodes, Bitmap, EliasFano, BitPackedArray
from serieslake.llm.chunks import rebatch_by_key
from serieslake.llm.storage import (
    read_arrays,
    compress_ints,
    decompress_ints,
    write_arrays,
)
from serieslake.llm.texts import Texts

integer_lists = st.lists(st.integers(0, 2**40) | st.integers(0, 300), max_size=600)
hypothesis_settings = settings(deadline=None, max_examples=60)


@pytest.mark.parametrize("width", [0, 1, 7, 8, 9, 13, 32, 56])
def test_bit_packed_array_round_trips(width):
    values = np.random.default_rng(width).integers(0, 2**width, 1003)
    assert np.array_equal(
        BitPackedArray(BitPackedArray.encode(values, width))[np.arange(1003)], values
    )


@pytest.mark.parametrize("density", [0.0, 0.01, 0.5, 1.0])
def test_rank_and_select(density):
    bits = np.random.default_rng(0).random(2048) < density
    bitmap = Bitmap(Bitmap.encode(bits))
    assert np.array_equal(bitmap[np.arange(2048)], bits)
    assert np.array_equal(bitmap.rank(np.arange(2049)), np.append(0, np.cumsum(bits)))
    for bit in (0, 1):
        positions = np.flatnonzero(bits == bit)
        assert np.array_equal(bitmap.select(np.arange(len(positions)), bit), positions)


@hypothesis_settings
@given(integer_lists, st.sampled_from([None, [41], [3, 5, 8, 30]]))
def test_addressable_codes_support_random_access_and_range_reads(values, widths):
    values = np.array(values, np.int64)
    codes = AddressableCodes(AddressableCodes.encode(values, widths))
    indices = np.random.default_rng(0).permutation(len(values))
    assert np.array_equal(codes[indices], values[indices])
    assert np.array_equal(
        codes.stretch(len(codes) // 3, len(codes)), values[len(values) // 3 :]
    )


def test_addressable_codes_compress_small_values_and_reject_too_few_levels():
    values = np.random.default_rng(0).zipf(1.6, 100_000) % 50_000
    assert (
        sum(array.nbytes for array in AddressableCodes.encode(values).values()) < 70_000
    )
    with pytest.raises(ValueError, match="does not fit"):
        AddressableCodes.encode(values, [4, 4])


@hypothesis_settings
@given(integer_lists, integer_lists)
def test_elias_fano_access_and_successor(values, extra_targets):
    values = np.sort(np.array(values, np.int64))
    encoded = EliasFano(EliasFano.encode(values))
    targets = np.array([*values, *extra_targets], np.int64)
    assert np.array_equal(encoded[np.arange(len(values))], values)
    positions, is_equal = encoded.successor(targets)
    assert np.array_equal(positions, np.searchsorted(values, targets))
    assert np.array_equal(is_equal, np.isin(targets, values))


def test_arrays_are_memory_mapped_and_round_trip_through_compression(tmp_path):
    arrays = {"some": np.arange(-5, 10**5) ** 3, "none": np.zeros(0, np.uint8)}
    write_arrays(f"file://{tmp_path}/new/arrays", arrays)
    allocated_before = pa.total_allocated_bytes()
    loaded = read_arrays(f"{tmp_path}/new/arrays")
    assert pa.total_allocated_bytes() <= allocated_before + 10_000
    for name, values in arrays.items():
        assert np.array_equal(decompress_ints(compress_ints(loaded[name])), values)


@hypothesis_settings
@given(st.lists(st.none() | st.text("ab \né\x00", max_size=40)))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Texts.of(pa.array(["skipped", *texts])[1:]).words()
    expected = [word for text in texts for word in (text or "").encode().split()]
    assert words.spellings().to_pylist() == expected
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_rebatch_by_key_never_splits_groups():
    batches = [
        pa.record_batch({"k": keys})
        for keys in ([1, 1], [1], [1, 2, 3], [3], [4], [5, 5])
    ]
    tables = [table["k"].to_pylist() for table in rebatch_by_key(batches, "k")]
    assert tables == [[1, 1, 1, 1, 2], [3, 3], [4], [5, 5]]


def test_radix_argsort_matches_lexsort():
    columns = np.random.default_rng(0).integers(0, 4, (5, 3000)) << [
        [30],
        [0],
        [25],
        [30],
        [3],
    ]
    assert np.array_equal(radix_argsort(*columns), np.lexsort(columns[::-1]))
