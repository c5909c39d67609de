"""Elias-Fano encoding of sorted integers, with random access.

Each of ``n`` values up to ``u`` is split in two. The low ``log2(u / n)`` bits are stored verbatim. The high bits are
stored in unary: value ``i`` sets bit ``high + i`` of a bit vector. This takes about ``2 + log2(u / n)`` bits per value,
which is within one bit of the information-theoretic minimum.
"""

import struct
from dataclasses import dataclass

import numpy as np

WORD_BITS = 64
ALL_ONES = np.uint64(2**WORD_BITS - 1)

# Set-bit positions are sampled at this interval, which costs a quarter of a bit per value.
SAMPLE_INTERVAL = 128

# Header fields: value count, number of words in the bit vector, and number of low bits per value.
HEADER = struct.Struct("<IIB")


@dataclass(frozen=True)
class EliasFano:
    """A compressed, non-decreasing sequence of unsigned 64-bit integers."""

    count: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Compress the sorted ``values``, which may be empty or contain duplicates."""
        values = np.asarray(values, np.uint64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("Elias-Fano coding needs values in ascending order")
        count = len(values)
        low_width = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
        low_bits = (values[:, None] >> np.arange(low_width, dtype=np.uint64)) & 1
        bit_positions = (values >> low_width).astype(np.int64) + np.arange(count)
        high_bits = np.bincount(bit_positions)
        return cls(
            count,
            low_width,
            _pack_words(low_bits),
            _pack_words(high_bits),
            bit_positions[::SAMPLE_INTERVAL].astype("<u4"),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        """Deserialise the output of :meth:`to_bytes` without decoding the values."""
        count, n_high_words, low_width = HEADER.unpack_from(data)
        n_low_words = -(-count * low_width // WORD_BITS)
        words = np.frombuffer(data, "<u8", n_low_words + n_high_words, HEADER.size)
        samples = np.frombuffer(data, "<u4", offset=HEADER.size + words.nbytes)
        return cls(count, low_width, words[:n_low_words], words[n_low_words:], samples)

    def to_bytes(self) -> bytes:
        """Serialise the header, low bits, high bit vector and samples, all little-endian."""
        header = HEADER.pack(self.count, len(self.high), self.low_width)
        return (
            header + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()
        )

    def select(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at ``positions``, reading only a few words for each."""
        positions = np.asarray(positions, np.int64)
        if np.any((positions < 0) | (positions >= self.count)):
            raise IndexError(f"The sequence has {self.count} values")
        high = (self._place_of_set_bit(positions) - positions).astype(np.uint64)
        return (
            high << self.low_width | self._low_part(positions)
            if self.low_width
            else high
        )

    def _place_of_set_bit(self, ranks: np.ndarray) -> np.ndarray:
        word_index, bit_offset = np.divmod(
            self.samples[ranks // SAMPLE_INTERVAL].astype(np.int64), WORD_BITS
        )
        to_skip = ranks % SAMPLE_INTERVAL
        bits = self.high[word_index] & (ALL_ONES << bit_offset.astype(np.uint64))
        pending = np.arange(len(ranks))
        while len(
            pending := pending[np.bitwise_count(bits[pending]) <= to_skip[pending]]
        ):
            to_skip[pending] -= np.bitwise_count(bits[pending])
            word_index[pending] += 1
            bits[pending] = self.high[word_index[pending]]
        bit_positions = word_index * WORD_BITS
        for half_width in (32, 16, 8, 4, 2, 1):
            lower_popcount = np.bitwise_count(bits & np.uint64(2**half_width - 1))
            in_upper_half = lower_popcount <= to_skip
            to_skip -= lower_popcount * in_upper_half
            bit_positions += half_width * in_upper_half
            bits = np.where(in_upper_half, bits >> half_width, bits)
        return bit_positions

    def _low_part(self, positions: np.ndarray) -> np.ndarray:
        word_index, bit_offset = np.divmod(positions * self.low_width, WORD_BITS)
        bit_offset = bit_offset.astype(np.uint64)
        next_word_bits = (
            self.low.take(word_index + 1, mode="clip")
            << 1
            << (WORD_BITS - 1 - bit_offset)
        )
        return (self.low[word_index] >> bit_offset | next_word_bits) & np.uint64(
            2**self.low_width - 1
        )


def _pack_words(bits: np.ndarray) -> np.ndarray:
    packed = np.packbits(bits.astype(bool), bitorder="little")
    return np.pad(packed, (0, -len(packed) % 8)).view("<u8")
