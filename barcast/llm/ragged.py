"""Ragged arrays backed by a flat NumPy array, with vectorised conversion to and from Arrow."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Ragged(NamedTuple):
    """Variable-length sequences, where sequence `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> "Ragged":
        """Create byte sequences from an Arrow string or binary array without nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def of_packed(cls, binaries: pa.Array, dtype: np.dtype | str) -> "Ragged":
        """Decode the output of `to_binary` as sequences of `dtype`."""
        data, bounds = cls.of_bytes(binaries)
        return cls(data.view(dtype), bounds // np.dtype(dtype).itemsize)

    @classmethod
    def of_ranges(
        cls, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> "Ragged":
        """Copy one or more slices of `data` into a ragged array."""
        slices = [
            data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
        ]
        return cls(np.concatenate(slices), lengths_to_bounds(stops - starts))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def part(self, start: int, stop: int) -> "Ragged":
        """Return the sequences from `start` (inclusive) to `stop` (exclusive)."""
        bounds = self.bounds[start : stop + 1]
        return Ragged(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])

    def each_with(self, value: int) -> "Ragged":
        """Return a copy with `value` appended to every sequence."""
        values = np.insert(self.values, self.bounds[1:], value)
        return Ragged(values, self.bounds + np.arange(len(self.bounds)))

    def owners(self) -> np.ndarray:
        """Return the index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def sums(self) -> np.ndarray:
        """Sum each sequence as float64, independently of the values in other sequences."""
        return np.bincount(self.owners(), self.values, len(self.bounds) - 1).astype(
            np.float64
        )

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array holding the raw bytes of each sequence."""
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        buffers = [None, offsets, pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1, buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the total length."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate `np.arange(n)` for each `n` in `lengths`."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)


def find_run_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs of consecutive equal keys."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def split_into_blocks(bounds: np.ndarray, block_size: int) -> np.ndarray:
    """Return the bounds of each sequence's blocks of up to `block_size`, skipping empty sequences."""
    n_blocks = -(-np.diff(bounds) // block_size)
    return np.append(
        np.repeat(bounds[:-1], n_blocks) + concat_ranges(n_blocks) * block_size,
        bounds[-1],
    )


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges that total at most `max_size` or hold one oversized item."""
    bounds, start = lengths_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield start, stop
        start = stop


def order_by_length_desc(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the longest-first sort order and the number of sequences still active at each step."""
    order = np.argsort(-lengths, kind="stable")
    return order, len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
