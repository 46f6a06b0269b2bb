"""Ragged arrays: many short sequences stored in one flat NumPy array for vectorised processing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Ragged:
        """Split ``values`` into consecutive sequences of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> Ragged:
        """Create a view of an Arrow list array, which must not contain nulls."""
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each sequence in ``values``."""
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The sequence index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> Ragged:
        """Return the sequences at the given indices."""
        starts = self.starts[indices]
        return self.spans(starts, self.offsets[1:][indices] - starts)

    def followed_by(self, other: Ragged) -> Ragged:
        """Concatenate this ragged array with ``other``."""
        offsets = np.concatenate([self.starts, other.offsets + len(self.values)])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    def spans(self, starts: np.ndarray, lengths: np.ndarray) -> Ragged:
        """Gather arbitrary slices of ``values`` into a new ragged array."""
        return Ragged.of_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def sums(self, dtype: type | None = None) -> np.ndarray:
        """Return the sum of each sequence, or zero if it is empty."""
        non_empty = self.lengths > 0
        sums = np.zeros((len(self), *self.values.shape[1:]), dtype or self.values.dtype)
        sums[non_empty] = np.add.reduceat(
            self.values, self.starts[non_empty], dtype=sums.dtype
        )
        return sums

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list array with one list per sequence."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Convert to an Arrow binary array holding the raw bytes of each sequence."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the total row count."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return (bits ^ (bits >> 31)).view(np.int64)
