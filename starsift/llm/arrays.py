"""NumPy and Arrow helpers for vectorized processing inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class RaggedArray(NamedTuple):
    """Variable-length lists stored in a flat array: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    offsets: np.ndarray
    values: np.ndarray

    def rows(self) -> list[np.ndarray]:
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def iter_weighted_slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the first item, is less than `max_weight`."""
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(weights, dtype=np.int64) // max_weight)) + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(weights)])
        if start < end
    )


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = 1 << 18
) -> Iterator[pa.LargeStringArray]:
    """Yield small chunks of texts to limit memory usage. Texts are never split, and nulls become empty strings."""
    for chunk_slice in iter_weighted_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes
    ):
        yield texts[chunk_slice].cast(pa.large_string()).fill_null("")


def to_list_array(rows: list[np.ndarray]) -> pa.ListArray:
    """Convert int64 arrays to an Arrow list array."""
    offsets = lengths_to_offsets([len(row) for row in rows]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, np.int64), *rows])
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Several times faster than `np.unique` on short arrays."""
    values = np.sort(values, axis=None)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
