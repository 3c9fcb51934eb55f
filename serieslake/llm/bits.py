"""Succinct data structures: bit-packed arrays, rank/select bitmaps, DACs and Elias-Fano coding.

Each class is a zero-copy view over named arrays, so it can be backed by a memory-mapped file. All
queries are vectorized.
"""

from collections.abc import Mapping, Sequence

import numpy as np

from serieslake.llm.arrays import lengths_to_offsets
from serieslake.llm.storage import prefix_array_names, part

Arrays = Mapping[str, np.ndarray]

_ONE = np.uint64(1)
_WORDS_PER_BLOCK = 4
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK


class BitPackedArray:
    """Fixed-width unsigned integers of up to 56 bits, packed without padding."""

    def __init__(self, arrays: Arrays):
        self.length, self.width = map(int, arrays["shape"])
        self._loads = np.ndarray(
            len(arrays["bytes"]) - 7, "<i8", arrays["bytes"], strides=(1,)
        )

    @staticmethod
    def encode(values: np.ndarray, width: int | None = None) -> Arrays:
        """Pack the low ``width`` bits of each value, defaulting to the maximum bit length."""
        width = int(values.max(initial=0)).bit_length() if width is None else width
        # Eight values take exactly ``width`` bytes, so each lane has a fixed offset in its group.
        groups = np.zeros((-(-len(values) // 8), 8), "<u8")
        for lane in range(8):
            bits = values[lane::8].astype(np.uint64) & np.uint64(2**width - 1)
            word_idx, shift = divmod(lane * width, 64)
            groups[: len(bits), word_idx] |= bits << shift
            if shift + width > 64:
                groups[: len(bits), word_idx + 1] = bits >> (64 - shift)
        packed = np.append(groups.view(np.uint8)[:, :width], np.zeros(8, np.uint8))
        return {"shape": np.array([len(values), width]), "bytes": packed}

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self.width
        return (self._loads[bit_offsets >> 3] >> (bit_offsets & 7)) & (
            2**self.width - 1
        )


class Bitmap:
    """A rank/select bit vector that stores the cumulative popcount before each 256-bit block."""

    def __init__(self, arrays: Arrays):
        self._words = arrays["words"]
        self._ones_before = arrays["ranks"]

    @staticmethod
    def encode(bits: np.ndarray) -> Arrays:
        """Pack fewer than 2**32 booleans, padded with at least one trailing zero."""
        padded = np.append(bits, np.zeros(_BLOCK_BITS - len(bits) % _BLOCK_BITS, bool))
        words = np.packbits(padded, bitorder="little").view("<u8")
        ranks = lengths_to_offsets(np.bitwise_count(words))[:-1:_WORDS_PER_BLOCK]
        return {"words": words, "ranks": ranks.astype(np.uint32)}

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        shifts = positions.astype(np.uint8) & 7
        return ((self._words.view(np.uint8)[positions >> 3] >> shifts) & 1).view(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        low_mask = (_ONE << (positions & 63).astype(np.uint64)) - _ONE
        ranks = self._ones_before[word_idx // _WORDS_PER_BLOCK].astype(np.int64)
        ranks += np.bitwise_count(self._words[word_idx] & low_mask)
        for i in range(1, _WORDS_PER_BLOCK):
            ranks += np.bitwise_count(self._words[word_idx - i]) * (
                word_idx % _WORDS_PER_BLOCK >= i
            )
        return ranks

    def select(self, ranks: np.ndarray, bit: int = 1) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based rank k."""
        block_ranks = self._ones_before.astype(np.int64)
        if not bit:
            block_ranks = _BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        flip_mask = np.uint64(0 if bit else 2**64 - 1)
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        word_idx = block * _WORDS_PER_BLOCK
        remaining = (ranks - block_ranks[block]).astype(np.uint8)
        for _ in range(_WORDS_PER_BLOCK - 1):
            count = np.bitwise_count(self._words[word_idx] ^ flip_mask)
            advance = count <= remaining
            word_idx += advance
            remaining -= count * advance
        bits = self._words[word_idx] ^ flip_mask
        shift = np.zeros(len(word_idx), np.uint8)
        for half_width in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count((bits >> shift) & np.uint64(2**half_width - 1))
            advance = count <= remaining
            shift += np.uint8(half_width) * advance
            remaining -= count * advance
        return 64 * word_idx + shift


def optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Return the per-level bit widths that minimize the size of ``AddressableCodes``."""
    length_counts = np.bincount(np.maximum(np.frexp(values)[1], 1), minlength=2)
    n_longer = len(values) - np.cumsum(length_counts)
    max_bits = len(length_counts) - 1
    flag_bits = 1 + 32 / _BLOCK_BITS
    best = {max_bits: (0.0, [])}
    for lo in reversed(range(max_bits)):
        best[lo] = min(
            (
                n_longer[lo] * (hi - lo + flag_bits * (hi < max_bits)) + cost,
                [hi - lo, *widths],
            )
            for hi, (cost, widths) in best.items()
        )
    return best[0][1]


class AddressableCodes:
    """Directly addressable codes, or DACs (Brisaboa, Ladra and Navarro, 2013).

    The first level stores the low-order chunk of every value. A continuation bitmap flags the
    values with more bits, and the rank of a flag is that value's index in the next level.
    """

    def __init__(self, arrays: Arrays):
        n_levels = len(arrays["widths"])
        self._chunks = [
            BitPackedArray(part(f"chunks{level}", arrays)) for level in range(n_levels)
        ]
        self._goes_on = [
            Bitmap(part(f"more{level}", arrays)) for level in range(n_levels - 1)
        ]

    @staticmethod
    def encode(values: np.ndarray, widths: Sequence[int] | None = None) -> Arrays:
        """Encode unsigned values with the given level widths, defaulting to the optimal ones."""
        widths = list(widths or optimal_chunk_widths(values))
        if int(values.max(initial=0)) >> sum(widths):
            raise ValueError(
                f"{values.max()} does not fit into chunks of {widths} bits"
            )
        arrays = {"widths": np.array(widths)}
        for level, width in enumerate(widths):
            arrays |= prefix_array_names(
                f"chunks{level}", BitPackedArray.encode(values, width)
            )
            if level < len(widths) - 1:
                high_bits = values >> width
                has_more = high_bits > 0
                arrays |= prefix_array_names(f"more{level}", Bitmap.encode(has_more))
                values = high_bits[np.flatnonzero(has_more)]
        return arrays

    def __len__(self) -> int:
        return self._chunks[0].length

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        """Decode arbitrary positions, using one rank query per value per additional level."""
        return self._read(positions, 0, consecutive=False)

    def stretch(self, start: int, stop: int) -> np.ndarray:
        """Decode the range ``[start, stop)``, using a single rank query per additional level."""
        return self._read(np.arange(start, stop), 0, consecutive=True)

    def _read(self, positions: np.ndarray, level: int, consecutive: bool) -> np.ndarray:
        chunks = self._chunks[level]
        values = chunks[positions]
        if level < len(self._goes_on) and len(positions):
            has_more = self._goes_on[level]
            continued = np.flatnonzero(has_more[positions])
            if consecutive:
                next_positions = has_more.rank(positions[:1]) + np.arange(
                    len(continued)
                )
            else:
                next_positions = has_more.rank(positions[continued])
            values[continued] |= (
                self._read(next_positions, level + 1, consecutive) << chunks.width
            )
        return values


class EliasFano:
    """A non-decreasing sequence stored as packed low bits and a bitmap of unary-coded high bits."""

    def __init__(self, arrays: Arrays):
        self._low = BitPackedArray(part("low", arrays))
        self._high = Bitmap(part("high", arrays))
        self._largest = int(arrays["largest"][0])

    @staticmethod
    def encode(values: np.ndarray) -> Arrays:
        """Encode sorted, non-negative values in about ``2 + log2(max_value / count)`` bits each."""
        max_value = int(values.max(initial=-1))
        width = max((max(max_value, 0) // max(len(values), 1)).bit_length() - 1, 0)
        high = np.zeros((max_value >> width) + len(values) + 1, bool)
        high[(values >> width) + np.arange(len(values))] = True
        return {
            "largest": np.array([max_value]),
            **prefix_array_names("low", BitPackedArray.encode(values, width)),
            **prefix_array_names("high", Bitmap.encode(high)),
        }

    def __len__(self) -> int:
        return self._low.length

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._high.select(positions) - positions
        ) << self._low.width | self._low[positions]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first value >= each target, and an exact-match mask."""
        positions = np.full(len(targets), len(self))
        is_equal = np.zeros(len(targets), bool)
        valid = np.flatnonzero(targets <= self._largest)
        high = targets[valid] >> self._low.width
        low = targets[valid] & (2**self._low.width - 1)
        # Values with the same high bits lie between two zeros. Binary search them by low bits.
        left = (self._high.select(np.maximum(high - 1, 0), bit=0) + 1 - high) * (
            high > 0
        )
        stop = self._high.select(high, bit=0) - high
        right = stop.copy()
        active = np.flatnonzero(left < stop)
        while len(active):
            mid = (left[active] + right[active]) >> 1
            is_below = self._low[mid] < low[active]
            left[active] = np.where(is_below, mid + 1, left[active])
            right[active] = np.where(is_below, right[active], mid)
            active = active[left[active] < right[active]]
        positions[valid], is_equal[valid] = left, (left < stop) & (
            self._low[left] == low
        )
        return positions, is_equal
