"""NumPy helpers for vectorised processing of text batches."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd base for polynomial hashes modulo 2**64, and the two multipliers of the SplitMix64 finaliser.
HASH_BASE = 0x9E3779B97F4A7C15
MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
MIX_SECOND = np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given lengths, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element and each element that differs from the previous one in any key."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``. Oversized elements get their own."""
    offsets = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to uint64 values, so each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * MIX_FIRST
    values = (values ^ (values >> 27)) * MIX_SECOND
    return values ^ (values >> 31)


def rolling_hashes(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each ``values[start:stop]``, using prefix sums for constant time per range."""
    powers = np.cumprod(np.full(len(values) + 1, HASH_BASE, np.uint64))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(powers[:-1] * values, out=prefix_sums[1:])
    # Normalise every range to the same starting exponent so that its hash is independent of its position.
    inverse_power = np.uint64(pow(HASH_BASE, -len(values), 2**64))
    return mix_hash64(
        (prefix_sums[stops] - prefix_sums[starts])
        * powers[len(values) - starts]
        * inverse_power
    )


@dataclass(frozen=True)
class Ragged:
    """A ragged array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Build rows of bytes from a string or binary array. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_code_points(cls, texts: pa.Array) -> "Ragged":
        """Build rows of Unicode code points from a string array. Nulls become empty rows."""
        joined_text = cls.of_bytes(texts).values.tobytes().decode()
        lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
        return cls(
            np.frombuffer(joined_text.encode("utf-32-le"), "<u4"),
            lengths_to_offsets(lengths),
        )

    @classmethod
    def of_lists(cls, lists: pa.Array, missing: int = 0) -> "Ragged":
        """Build rows from integer lists. Null lists become empty rows and null elements become ``missing``."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(
            lists.flatten().fill_null(missing).to_numpy(), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> "Ragged":
        offsets = self.offsets[rows.start : rows.stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row(self, index: int) -> np.ndarray:
        """Return the values of the row at ``index``."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the rows at ``indices``, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[1:][indices] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean ``mask``, preserving the number of rows."""
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def merge_rows(self, row_boundaries: np.ndarray) -> "Ragged":
        """Merge the rows between each pair of consecutive ``row_boundaries`` into a single row."""
        return Ragged(self.values, self.offsets[row_boundaries])

    def followed_by(self, other: "Ragged") -> "Ragged":
        """Concatenate these rows with the rows of ``other``."""
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.Array:
        """Convert the rows to an Arrow binary array holding each row's raw bytes."""
        values = np.ascontiguousarray(self.values)
        byte_width = values.itemsize * int(np.prod(values.shape[1:]))
        buffers = [
            None,
            pa.py_buffer(self.offsets * byte_width),
            pa.py_buffer(values.reshape(-1)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_strings(self) -> pa.Array:
        """Convert rows of valid UTF-8 bytes to an Arrow string array."""
        return self.to_binary().view(pa.string())

    def to_utf8(self) -> "Ragged":
        """Encode rows of code points as rows of UTF-8 bytes."""
        encoded = self.values.astype("<u4").tobytes().decode("utf-32-le").encode()
        byte_widths = 1 + np.searchsorted([0x80, 0x800, 0x10000], self.values, "right")
        return Ragged(
            np.frombuffer(encoded, np.uint8),
            lengths_to_offsets(byte_widths)[self.offsets],
        )
