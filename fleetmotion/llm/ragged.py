"""Ragged arrays: variable-length rows stored as flat NumPy arrays of values and offsets."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any column changes value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.Array | pa.ChunkedArray) -> "Ragged":
        if isinstance(list_array, pa.ChunkedArray):
            list_array = list_array.combine_chunks()
        return cls(
            list_array.flatten().to_numpy(),
            sizes_to_offsets(list_array.value_lengths().to_numpy()),
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def rows(self) -> list[np.ndarray]:
        """Return a view of each row."""
        bounds = self.offsets.tolist()
        return [
            self.values[start:end]
            for start, end in zip(bounds, bounds[1:], strict=False)
        ]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        starts = self.offsets[row_indices]
        sizes = self.offsets[row_indices + 1] - starts
        return Ragged(self.values[ranges(starts, sizes)], sizes_to_offsets(sizes))

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by ``mask``, preserving the number of rows."""
        return Ragged(self.values[mask], sizes_to_offsets(mask)[self.offsets])

    def appended(self, value: int, row_mask: np.ndarray) -> "Ragged":
        """Return a copy with ``value`` appended to each row selected by ``row_mask``."""
        values = np.insert(self.values, self.offsets[1:][row_mask], value)
        return Ragged(values, self.offsets + sizes_to_offsets(row_mask))
