"""Elias-Fano encoding of sorted integers, with random access via ``select``.

For n values up to u, the lowest log2(u / n) bits of each are stored verbatim. The high bits are
unary-coded: value i sets bit ``i + high part`` of a single bit vector. This takes at most
log2(u / n) + 2 bits per value, plus a quarter of a bit for the sampled ``select`` index.
"""

import struct
from typing import BinaryIO, NamedTuple

import numpy as np

SAMPLE_INTERVAL = 128
_HEADER_FORMAT = "<IIB"


class EliasFano(NamedTuple):
    size: int
    low_width: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence of up to 2^30 unsigned integers."""
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("The numbers must be in ascending order.")
        size = len(values)
        max_value = int(values.max(initial=0))
        low_width = max((max_value // max(size, 1)).bit_length() - 1, 0)
        low_bits = values[:, None] >> np.arange(low_width, dtype=np.uint64) & 1
        set_bit_positions = (values >> low_width).astype(np.int64) + np.arange(size)
        high_bits = np.zeros(((max_value >> low_width) + size + 63) // 64 * 64, bool)
        high_bits[set_bit_positions] = True
        lows = np.packbits(low_bits.astype(bool), bitorder="little")
        highs = np.packbits(high_bits, bitorder="little").view("<u8")
        return cls(
            size,
            low_width,
            lows,
            highs,
            set_bit_positions[::SAMPLE_INTERVAL].astype("<u4"),
        )

    @classmethod
    def read(cls, file: BinaryIO) -> "EliasFano":
        size, n_words, low_width = struct.unpack(
            _HEADER_FORMAT, file.read(struct.calcsize(_HEADER_FORMAT))
        )
        lows = np.frombuffer(file.read((size * low_width + 7) // 8), np.uint8)
        highs = np.frombuffer(file.read(8 * n_words), "<u8")
        samples = np.frombuffer(file.read(4 * -(-size // SAMPLE_INTERVAL)), "<u4")
        return cls(size, low_width, lows, highs, samples)

    def to_bytes(self) -> bytes:
        header = struct.pack(_HEADER_FORMAT, self.size, len(self.highs), self.low_width)
        return (
            header + self.lows.tobytes() + self.highs.tobytes() + self.samples.tobytes()
        )

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices`` without decoding the rest of the sequence."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.size)).any():
            raise IndexError(f"There are {self.size} numbers.")
        values = (self._select(indices) - indices).astype(np.uint64) << self.low_width
        for bit in range(self.low_width):
            bit_offsets = indices * self.low_width + bit
            values |= (self.lows[bit_offsets >> 3] >> (bit_offsets & 7) & 1).astype(
                np.uint64
            ) << bit
        return values

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position in ``highs`` of the set bit with each zero-based rank."""
        sample_positions = self.samples[ranks // SAMPLE_INTERVAL].astype(np.uint64)
        word_indices = (sample_positions >> 6).astype(np.int64)
        bits_before_sample = self.highs[word_indices] & (
            (np.uint64(1) << (sample_positions & 63)) - np.uint64(1)
        )
        ranks = ranks % SAMPLE_INTERVAL + np.bitwise_count(bits_before_sample)
        pending = np.arange(len(ranks))
        while len(pending):
            popcounts = np.bitwise_count(self.highs[word_indices[pending]])
            should_advance = ranks[pending] >= popcounts
            pending = pending[should_advance]
            ranks[pending] -= popcounts[should_advance]
            word_indices[pending] += 1
        bits = self.highs[word_indices]
        positions = word_indices * 64
        for half_width in (32, 16, 8, 4, 2, 1):
            popcounts = np.bitwise_count(bits & ((1 << half_width) - 1))
            should_advance = ranks >= popcounts
            ranks = ranks - popcounts * should_advance
            positions = positions + half_width * should_advance
            bits = np.where(should_advance, bits >> half_width, bits)
        return positions
