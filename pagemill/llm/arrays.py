"""NumPy helpers for vectorized text processing inside a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Lists:
    """A ragged array: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.Array | pa.ChunkedArray) -> "Lists":
        """Build from an Arrow list array, which must not contain nulls."""
        sizes = pc.list_value_length(list_array).to_numpy()
        return cls(pc.list_flatten(list_array).to_numpy(), offsets(sizes))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of each value's parent list."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def remaining(self) -> np.ndarray:
        """Return, for each value, the number of values left in its list, including itself."""
        return np.repeat(self.bounds[1:], self.sizes) - np.arange(len(self.values))

    def where(self, mask: np.ndarray) -> "Lists":
        """Filter the values by a boolean mask, preserving the number of lists."""
        return Lists(self.values[mask], offsets(mask)[self.bounds])

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array. Spark has no unsigned types, so uint64 becomes int64."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.bounds, values)


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return prefix sums starting at 0. Sums of uint64 hashes wrap around on overflow."""
    prefix_sums = np.zeros(
        len(sizes) + 1, np.uint64 if sizes.dtype == np.uint64 else np.int64
    )
    np.cumsum(sizes, out=prefix_sums[1:])
    return prefix_sums


def concat_ranges(
    starts: np.ndarray | int, sizes: np.ndarray, step: int = 1
) -> np.ndarray:
    """Concatenate ranges of ``sizes[i]`` values that start at ``starts[i]``, ``step`` apart."""
    bounds = offsets(sizes) * step
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(0, bounds[-1], step)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to uint64 values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def find(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is absent."""
    if not len(sorted_values):
        return np.full(targets.shape, -1)
    indices = np.searchsorted(sorted_values, targets).clip(max=len(sorted_values) - 1)
    return np.where(sorted_values[indices] == targets, indices, -1)
