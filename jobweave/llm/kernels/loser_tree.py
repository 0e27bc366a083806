"""K-way merge of sorted strings using longest common prefix (LCP) aware loser trees (Bingmann et al., 2017).

Splitters partition the runs into key ranges. Each range has its own tree, and all trees advance in lockstep, so
one vectorized operation performs a comparison in every tree.
"""

from itertools import pairwise

import numpy as np

from jobweave.llm.kernels.arrays import counts_to_offsets

ROWS_PER_TREE = 96

_EXHAUSTED = -1
_SAMPLES_PER_TREE = 8
_WORD_BYTES = 8


def merge_runs(
    keys: np.ndarray,
    run_lcps: np.ndarray,
    run_offsets: np.ndarray,
    rows_per_tree: int = ROWS_PER_TREE,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the non-empty sorted runs of rows in the byte matrix `keys`, delimited by `run_offsets`.

    `run_lcps` holds each row's LCP length with the previous row in its run. Returns the row indices in merged
    order and the LCP array for that order.

    Each node stores the loser of its match and its LCP with the winner. When a winner is emitted, the LCPs of its
    successor and of all losers on its path are therefore relative to the same string, so the key with the longer
    LCP is smaller. Bytes are compared only on a tie, starting after the known common prefix.
    """
    byte_keys = _ByteKeys(keys)
    levels = (len(run_offsets) - 2).bit_length()
    range_offsets = _partition_key_ranges(
        keys, run_offsets, max(rows_per_tree, len(run_offsets) // 8)
    )
    starts = range_offsets[:-1]
    ends = range_offsets[1:]
    n_leaves = 1 << levels
    row_to_leaf = np.repeat(
        np.arange(len(run_offsets) - 1) + n_leaves, np.diff(run_offsets)
    )
    successor_lcps = np.append(run_lcps[1:], 0).astype(np.int16)
    successor_lcps[ends[ends > starts] - 1] = _EXHAUSTED

    padding = [(0, 0), (0, n_leaves - starts.shape[1])]
    rows = np.pad(starts, padding)
    lcps = np.pad(
        np.where(ends > starts, 0, _EXHAUSTED).astype(np.int16),
        padding,
        constant_values=_EXHAUSTED,
    )
    losers, loser_lcps = np.zeros_like(rows), np.zeros_like(lcps)
    while n_nodes := rows.shape[1] // 2:
        operands = (
            arr[:, child::2].ravel() for child in (0, 1) for arr in (rows, lcps)
        )
        results = (arr.reshape(-1, n_nodes) for arr in byte_keys.play(*operands))
        (
            rows,
            lcps,
            losers[:, n_nodes : 2 * n_nodes],
            loser_lcps[:, n_nodes : 2 * n_nodes],
        ) = results

    rows, lcps, losers, loser_lcps = (
        arr.ravel() for arr in (rows, lcps, losers, loser_lcps)
    )
    tree_offsets = counts_to_offsets((ends - starts).sum(axis=1))
    roots, positions, limits = (
        np.arange(len(rows)) * n_leaves,
        tree_offsets[:-1],
        tree_offsets[1:],
    )
    order = np.empty(len(keys), np.int64)
    merged_lcps = np.empty(len(keys), np.uint8)
    while (active := positions < limits).any():
        rows, lcps, roots, positions, limits = (
            arr[active] for arr in (rows, lcps, roots, positions, limits)
        )
        order[positions], merged_lcps[positions] = rows, lcps
        leaf, lcps, rows, positions = (
            row_to_leaf[rows],
            successor_lcps[rows],
            rows + 1,
            positions + 1,
        )
        for level in range(1, levels + 1):
            node = roots + (leaf >> level)
            rows, lcps, losers[node], loser_lcps[node] = byte_keys.play(
                rows, lcps, losers[node], loser_lcps[node]
            )

    splits = tree_offsets[(tree_offsets > 0) & (tree_offsets < len(keys))]
    merged_lcps[splits], _ = byte_keys.compare(
        order[splits - 1], order[splits], np.zeros(len(splits), np.int16)
    )
    return order, merged_lcps


class _ByteKeys:
    """Vectorized pairwise comparison of the rows of a byte matrix."""

    def __init__(self, keys: np.ndarray):
        self._width = keys.shape[1]
        self._bytes = np.append(keys, np.zeros(_WORD_BYTES, np.uint8))
        self._words = np.ndarray(keys.size + 1, "<u8", self._bytes, strides=(1,))

    def play(
        self, a: np.ndarray, a_lcps: np.ndarray, b: np.ndarray, b_lcps: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compare pairs of rows, given the LCP of both rows with the same smaller reference string.

        Returns the winners, their LCPs with the reference string, the losers, and their LCPs with the winners.
        """
        b_wins = b_lcps > a_lcps
        lcps = np.minimum(a_lcps, b_lcps)
        tied = np.flatnonzero((a_lcps == b_lcps) & (lcps != _EXHAUSTED))
        lcps[tied], b_wins[tied] = self.compare(a[tied], b[tied], lcps[tied])
        swap_delta = (b - a) * b_wins
        return a + swap_delta, np.maximum(a_lcps, b_lcps), b - swap_delta, lcps

    def compare(
        self, a: np.ndarray, b: np.ndarray, known_lcps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row pair's LCP and whether `b` is smaller. The first `known_lcps` bytes are assumed equal."""
        a = a.astype(np.int64) * self._width
        b = b.astype(np.int64) * self._width
        n_equal = self._equal_bytes(a + known_lcps, b + known_lcps)
        lcps = known_lcps + n_equal
        pending = np.flatnonzero(n_equal == _WORD_BYTES)
        while len(pending := pending[lcps[pending] < self._width]):
            n_equal = self._equal_bytes(
                a[pending] + lcps[pending], b[pending] + lcps[pending]
            )
            lcps[pending] += n_equal
            pending = pending[n_equal == _WORD_BYTES]
        lcps = np.minimum(lcps, self._width)
        return lcps, (self._bytes[b + lcps] < self._bytes[a + lcps]) & (
            lcps < self._width
        )

    def _equal_bytes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Count the equal leading bytes of the 64-bit words at byte offsets `a` and `b`."""
        difference = self._words[a] ^ self._words[b]
        return np.bitwise_count(~difference & (difference - 1)) >> 3


def _partition_key_ranges(
    keys: np.ndarray, offsets: np.ndarray, range_size: int
) -> np.ndarray:
    """Return the start offsets of ranges of about `range_size` keys, one column per run, followed by the run ends."""
    strings = np.ascontiguousarray(keys).view(f"S{keys.shape[1]}").ravel()
    sample = np.random.default_rng(0).choice(
        strings, len(strings) * _SAMPLES_PER_TREE // range_size
    )
    splitters = np.sort(sample)[_SAMPLES_PER_TREE::_SAMPLES_PER_TREE]
    splits = np.column_stack(
        [
            start + strings[start:end].searchsorted(splitters)
            for start, end in pairwise(offsets)
        ]
    )
    return np.vstack([offsets[:-1], splits, offsets[1:]]).astype(np.int32)
