"""Vectorized word splitting and hashing for a chunk of texts stored in one byte buffer."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from serieslake.llm.arrays import lengths_to_offsets, concat_ranges


def byte_class(members: bytes) -> bytes:
    """Build a translation table that maps the given bytes to 1 and all others to 0."""
    return bytes(value in members for value in range(256))


NON_ASCII = bytes(range(128, 256))
NOT_SPACE = byte_class(bytes(set(range(256)) - set(string.whitespace.encode())))
ALPHANUMERIC = byte_class((string.ascii_letters + string.digits).encode() + NON_ASCII)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def sliding_uint64(raw: bytes) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, including ``len(raw)``."""
    return np.ndarray(len(raw) + 1, "<u8", raw + bytes(8), strides=(1,))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` values by repeated doubling."""
    hashes = values.astype(np.uint64, copy=False)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        left_hashes = hashes[:-step] * _MIX_MULTIPLIER_1
        left_hashes ^= left_hashes >> 29
        hashes = left_hashes + hashes[step:]
        current_width += step
    return mix64(hashes)


@dataclass(frozen=True)
class Texts:
    """Concatenated texts with their offsets: text ``i`` is ``raw[bounds[i]:bounds[i + 1]]``."""

    raw: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            bytes(memoryview(data or b"")[bounds[0] : bounds[-1]]), bounds - bounds[0]
        )

    @property
    def data(self) -> np.ndarray:
        """A uint8 view of the raw bytes."""
        return np.frombuffer(self.raw, np.uint8)

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.raw.lower(), self.bounds)

    def marks(self, char_class: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to the given ``byte_class``."""
        return np.frombuffer(self.raw.translate(char_class), bool)

    def slices(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Extract sorted, non-overlapping byte ranges as an Arrow array."""
        offsets = np.append(np.column_stack([starts, stops]), len(self.raw)).astype(
            np.int64
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.raw)]
        with_gaps = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        return with_gaps.take(np.arange(0, len(with_gaps), 2))

    def words(self, char_class: bytes = NOT_SPACE) -> "Words":
        """Split each text into words, defined as maximal runs of bytes in ``char_class``."""
        in_word = self.marks(char_class)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        stops = np.flatnonzero(in_word > continues_word[1:]) + 1
        return Words(self, starts, stops, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class Words:
    """Word offsets into a ``Texts`` buffer.

    Word ``j`` is ``texts.raw[starts[j]:stops[j]]``; text ``i`` begins at word ``bounds[i]``.
    """

    texts: Texts
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owner_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return self.texts.slices(self.starts, self.stops)

    def names(self) -> np.ndarray:
        """Dictionary-encode the words, so two words share an id only if they are identical."""
        return self.spellings().dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        blocks = sliding_uint64(self.texts.raw)
        lengths = self.stops - self.starts

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            content = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            return mix64(content + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64)

        hashes = hash_blocks(self.starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_tail_blocks)
        offsets = 8 * concat_ranges(1, n_tail_blocks)
        tail_hashes = hash_blocks(
            self.starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        hashes[long_idx] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(n_tail_blocks)[:-1]
        )
        return hashes
