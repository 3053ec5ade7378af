"""Many sequences of different lengths in one flat array, the form in which tasks work on a batch of texts."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Ragged:
    """A ragged array in Arrow list layout. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]`` and may be empty."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_bytes(cls, strings: pa.Array, dtype: type = np.uint8) -> "Ragged":
        """Create a zero-copy view of each Arrow string's bytes, interpreted as ``dtype``."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_ranges(cls, starts: np.ndarray, ends: np.ndarray) -> "Ragged":
        """Create one row of consecutive integers for each half-open range ``[start, end)``."""
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        return cls(
            np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1]),
            offsets,
        )

    @classmethod
    def stacked(cls, *arrays: "Ragged") -> "Ragged":
        """Concatenate ragged arrays along the row axis."""
        lengths = np.concatenate([array.lengths for array in arrays])
        return cls.from_lengths(
            np.concatenate([array.values for array in arrays]), lengths
        )

    def to_bytes(self) -> pa.Array:
        """Convert to an Arrow binary array with one value per row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self, values: pa.Array | None = None) -> pa.Array:
        """Convert to an Arrow list array, optionally replacing the flat values with ``values``."""
        return pa.ListArray.from_arrays(
            self.offsets, pa.array(self.values) if values is None else values
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    def per_value(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each entry of ``per_row`` once per value in the corresponding row."""
        return np.repeat(per_row, self.lengths)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return self.per_value(np.arange(len(self)))

    def room(self) -> np.ndarray:
        """Return the number of values remaining in the row at each position, including that position."""
        return self.per_value(self.offsets[1:]) - np.arange(len(self.values))

    def sums(self) -> np.ndarray:
        """Return the sum of each row. Values must be integers or booleans."""
        totals = np.zeros(len(self), np.int64)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=np.int64
        )
        return totals

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def mapped(self, table: np.ndarray) -> "Ragged":
        """Map each value through the lookup ``table``."""
        return self.holding(table.take(self.values))

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        positions = np.flatnonzero(mask)
        return Ragged(self.values[positions], np.searchsorted(positions, self.offsets))

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        return Ragged.of_ranges(
            self.offsets[indices], self.offsets[1:][indices]
        ).mapped(self.values)

    def as_sets(self) -> "Ragged":
        """Sort and deduplicate the values within each row."""
        sorted_rows = self.holding(self.values.copy())
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets] = True
        return sorted_rows.where(is_first[:-1])

    def joined(self, groups: "Ragged") -> "Ragged":
        """Concatenate the rows referenced by each list of indices in ``groups``."""
        selected = self.take(groups.values)
        return Ragged(selected.values, selected.offsets[groups.offsets])

    def distinct(self) -> tuple["Ragged", np.ndarray]:
        """Dictionary-encode the rows, returning the distinct rows and each original row's index into them."""
        encoded = self.to_bytes().dictionary_encode()
        return (
            Ragged.from_bytes(encoded.dictionary, self.values.dtype),
            encoded.indices.to_numpy(),
        )

    def pieces(self, split_mask: np.ndarray) -> tuple["Ragged", "Ragged"]:
        """Split rows into segments wherever ``split_mask`` (one flag per pair of adjacent values) is true.

        Returns the distinct segments and each row's segment indices. Use ``joined`` to reconstruct the rows.
        """
        is_boundary = np.ones(len(self.values) + 1, bool)
        is_boundary[1:-1] = split_mask
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments, indices = Ragged(self.values, boundaries).distinct()
        return segments, Ragged(indices, np.searchsorted(boundaries, self.offsets))


def iter_chunk_ranges(lengths: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Split rows into ``(start, end)`` ranges, each with fewer than ``size`` values excluding its first row."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(lengths, dtype=np.int64) // size, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(lengths)])


def hash_windows(
    values: np.ndarray, offsets: Iterable[int], seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of the values at ``offsets`` from each start index. The high bits are the best mixed."""
    hashes = np.full(len(values), seed, np.uint64) * _HASH_MULTIPLIER
    for offset in offsets:
        hashes[: max(len(values) - offset, 0)] += values[offset:]
        hashes *= _HASH_MULTIPLIER
    return hashes
