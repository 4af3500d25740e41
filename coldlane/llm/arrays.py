"""Vectorized helpers for executor-side code.

Variable-length sequences are stored as one flat array plus `offsets`, so that sequence
`i` is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are processed in blocks of about this size to bound per-task memory usage.
BLOCK_BYTES = 1 << 21


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of an Arrow string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array containing the raw bytes of each sequence."""
    buffers = [None, pa.py_buffer((offsets * values.itemsize).astype(np.int32))]
    buffers.append(pa.py_buffer(np.ascontiguousarray(values)))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per sequence."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def python_values(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert the lengths of consecutive sequences to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def count_true(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each sequence."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values, like `np.unique` but faster for integers."""
    values = np.sort(values)
    return values[run_offsets(values)[:-1]]


def row_ids(matrix: np.ndarray) -> np.ndarray:
    """Dictionary-encode the rows of a matrix as zero-based ids, in order of first appearance."""
    rows = to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
    return rows.dictionary_encode().indices.to_numpy()


def block_slices(sizes: np.ndarray, block_size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Split rows into consecutive slices that exceed `block_size` by at most their last row."""
    boundaries = run_offsets(lengths_to_offsets(sizes)[:-1] // block_size)
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts; `ids` index into the distinct `spellings`."""

    ids: np.ndarray
    offsets: np.ndarray
    spellings: pa.Array


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Split texts on ASCII whitespace."""
    in_word = ~is_space(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    words = to_binary_array(
        data[in_word], lengths_to_offsets(stops - starts)
    ).dictionary_encode()
    return Words(
        words.indices.to_numpy(), np.searchsorted(starts, offsets), words.dictionary
    )
