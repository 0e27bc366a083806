"""Helpers for ragged arrays, stored as flat values plus per-row counts, and their conversion to and from Arrow."""

import numpy as np
import pyarrow as pa

from jobweave.operators.kernels import union_components, mixed

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def flatten_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty strings."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, filled.offset * 8
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap `data` as an Arrow binary array split at `offsets`, which are in elements rather than bytes."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def lists_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a hash for each window of `n` consecutive word hashes."""
    hashes = np.zeros(max(len(word_hashes) - n + 1, 0), np.uint64)
    for shift in range(n):
        hashes *= ODD_MULTIPLIER
        hashes += word_hashes[shift : shift + len(hashes)]
    return hashes


def hash_rows(matrix: np.ndarray) -> np.ndarray:
    """Hash each row of a byte matrix."""
    hashes = np.zeros(len(matrix), np.uint64)
    for column in np.pad(matrix, [(0, 0), (0, -matrix.shape[1] % 8)]).view(np.uint64).T:
        hashes = mixed(hashes + column)
    return hashes


def spanning_edges(nodes: np.ndarray, src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Return edges (a, b) from each non-root node to its component's root. `src` and `dst` index into `nodes`."""
    roots = nodes[union_components(np.arange(len(nodes)), src, dst)]
    return pa.table({"a": nodes[roots != nodes], "b": roots[roots != nodes]})
