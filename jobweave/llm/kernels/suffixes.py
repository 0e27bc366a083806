"""A sparse suffix array that determines, for every window in the corpus, whether it occurs in an earlier document.

A window's anchor is its minimizer: the substring of `ANCHOR_BYTES` bytes with the smallest hash. Equal windows
therefore have the same anchor offset. Only suffixes that start at anchors are sorted. Each represents the
consecutive windows that share its anchor, and its key contains exactly their bytes, zero-padded:

    | anchor and right context | left context | min anchor offset | max anchor offset |

LCP stands for the length of the longest common prefix of a key and the previous key.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from jobweave.llm.kernels.arrays import (
    ODD_MULTIPLIER,
    counts_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from jobweave.llm.kernels.loser_tree import merge_runs

ANCHOR_BYTES = 16
MAX_WINDOW_BYTES = 128

# A suffix's document key and the start offset of its first window.
POSITION_DTYPE = np.dtype([("ordinal", "<i8"), ("variant", "<i8"), ("start", "<i4")])
# Marks consecutive windows as REPEATED, or as duplicates of those at offset `like` in the same document.
MARK_DTYPE = np.dtype([*POSITION_DTYPE.descr, ("windows", "<i4"), ("like", "<i4")])
REPEATED = -1

_POSITION_BITS = 16
_WINDOWS_PER_BATCH = (1 << _POSITION_BITS) - MAX_WINDOW_BYTES


@dataclass(frozen=True)
class Suffixes:
    keys: np.ndarray
    places: np.ndarray

    def __len__(self) -> int:
        return len(self.keys)

    def take(self, rows: np.ndarray) -> "Suffixes":
        return Suffixes(self.keys.take(rows, axis=0), self.places.take(rows))

    def offsets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum anchor offset across each suffix's windows."""
        return self.keys[:, -2].astype(np.int32), self.keys[:, -1].astype(np.int32)


class SuffixWindows:
    """Samples, encodes and compares suffixes to find duplicate windows of `length` bytes."""

    def __init__(self, length: int):
        if not ANCHOR_BYTES < length <= MAX_WINDOW_BYTES:
            raise ValueError(
                f"windows must have {ANCHOR_BYTES + 1} to {MAX_WINDOW_BYTES} bytes"
            )
        self.length = length
        self._reach = length - ANCHOR_BYTES
        self._width = length + self._reach + 2
        columns = np.arange(self._width)
        offsets = np.arange(self._reach + 1)[:, None]
        self._used_after = columns < length - offsets
        self._used_before = (columns >= length + self._reach - offsets) & (
            columns < length + self._reach
        )
        self._beyond = columns >= np.arange(self._width + 1)[:, None]

    def sample(
        self, data: np.ndarray, bounds: np.ndarray, documents: np.ndarray
    ) -> Iterator[Suffixes]:
        """Yield batches of suffixes covering every window that does not cross a document boundary."""
        context_view = sliding_window_view(
            np.pad(data, (self._reach, self.length)), self._reach + self.length
        )
        for batch_start in range(0, len(data) - self.length + 1, _WINDOWS_PER_BATCH):
            anchors = (
                self._anchors(
                    data[
                        batch_start : batch_start + _WINDOWS_PER_BATCH + self.length - 1
                    ]
                )
                + batch_start
            )
            doc_ends = bounds[
                (bounds > batch_start)
                & (bounds < batch_start + len(anchors) + self.length)
            ]
            crossing_windows = (
                doc_ends[:, None] - batch_start - np.arange(1, self.length)
            ).ravel()
            anchors[
                crossing_windows[
                    (crossing_windows >= 0) & (crossing_windows < len(anchors))
                ]
            ] = -1
            runs = find_run_offsets(anchors)
            valid = np.flatnonzero(anchors[runs[:-1]] >= 0)
            anchors = anchors[runs[valid]]
            starts = runs[valid] + batch_start
            last_starts = runs[valid + 1] - 1 + batch_start
            context = context_view[anchors]
            keys = np.zeros((len(anchors), self._width), np.uint8)
            keys[:, : self.length], keys[:, self.length : -2] = (
                context[:, self._reach :],
                context[:, : self._reach],
            )
            rows = np.searchsorted(bounds, starts, side="right") - 1
            positions = documents.take(rows)
            positions["start"] = starts - bounds[rows]
            yield Suffixes(
                self._narrowed(keys, anchors - last_starts, anchors - starts), positions
            )

    def split(self, suffixes: Suffixes) -> Suffixes:
        """Explode the suffixes into one suffix per window."""
        min_offsets, max_offsets = suffixes.offsets()
        rows = np.repeat(np.arange(len(suffixes)), max_offsets - min_offsets + 1)
        offsets = concat_ranges(min_offsets, max_offsets - min_offsets + 1)
        exploded = suffixes.take(rows)
        exploded.places["start"] += max_offsets[rows] - offsets
        return Suffixes(
            self._narrowed(exploded.keys, offsets, offsets), exploded.places
        )

    def front_coded(self, runs: Suffixes, bounds: np.ndarray) -> list[list[bytes]]:
        """Front-code and compress the sorted runs delimited by `bounds`, omitting padding and common prefixes."""
        lcp = common_prefix_lengths(runs.keys)
        lcp[bounds[:-1]] = 0
        headers = np.column_stack([lcp, runs.keys[:, -2:]])
        positions = runs.places.view(np.uint8).reshape(len(runs), -1)
        tail_mask = self._used(*runs.offsets()) & self._beyond.take(lcp, axis=0)
        compress = zstandard.ZstdCompressor().compress
        return [
            [
                compress(part.tobytes())
                for part in (
                    headers[run].T,
                    positions[run].T,
                    runs.keys[run][tail_mask[run]],
                )
            ]
            for run in (slice(start, end) for start, end in pairwise(bounds.tolist()))
        ]

    def merged(self, runs: Sequence[list[bytes]]) -> tuple[Suffixes, np.ndarray]:
        """Merge front-coded runs into one sorted run and return it with its LCP array."""
        suffixes, lcp, bounds = self._decoded(runs)
        order, lcp = merge_runs(suffixes.keys, lcp, bounds)
        return suffixes.take(order), lcp

    def repeats(self, suffixes: Suffixes, lcp: np.ndarray) -> np.ndarray:
        """Return marks for the windows of a sorted run that also occur in a document with a smaller ordinal.

        Windows with the same anchor offset are equal if enough bytes match on both sides of the anchor. The run's
        LCP array gives the match length to the right, and that of the reversed left contexts gives it to the left.
        """
        max_right_match = _longest_match_lengths(lcp)
        rows = np.flatnonzero(max_right_match >= ANCHOR_BYTES)
        suffixes = suffixes.take(rows)
        right_lcp = lcp[rows]
        max_right_match = max_right_match[rows]
        reversed_contexts = np.ascontiguousarray(
            suffixes.keys[:, -3 : self.length - 1 : -1]
        )
        order = argsort_keys(reversed_contexts)
        rank = np.argsort(order)
        left_lcp = common_prefix_lengths(reversed_contexts[order])
        min_offsets, max_offsets = suffixes.offsets()
        min_match_offsets = np.maximum(min_offsets, self.length - max_right_match)
        max_match_offsets = np.minimum(
            max_offsets, _longest_match_lengths(left_lcp)[rank]
        )
        is_repeated = np.zeros((len(suffixes), self._reach + 1), bool)
        for offset in range(self._reach + 1):
            rows = np.flatnonzero(
                (min_match_offsets <= offset) & (offset <= max_match_offsets)
            )
            right_ids = np.cumsum(right_lcp < self.length - offset)[rows]
            left_ids = np.cumsum(left_lcp < offset)[rank[rows]]
            _, window_ids = np.unique(right_ids << 32 | left_ids, return_inverse=True)
            ordinals = suffixes.places["ordinal"][rows]
            min_ordinals = np.full(len(rows), np.iinfo(np.int64).max)
            np.minimum.at(min_ordinals, window_ids, ordinals)
            is_repeated[rows, max_offsets[rows] - offset] = (
                ordinals > min_ordinals[window_ids]
            )
        rows, edges = np.nonzero(
            np.diff(is_repeated, axis=1, prepend=False, append=False)
        )
        marks = _build_marks(
            suffixes.places[rows[::2]], edges[1::2] - edges[::2], REPEATED
        )
        marks["start"] += edges[::2]
        return marks

    def removed_spans(
        self, size: int, starts: np.ndarray, window_counts: np.ndarray, refs: np.ndarray
    ) -> np.ndarray:
        """Resolve the marks of a `size`-byte text into maximal (start, end) spans covered by repeated windows."""
        is_repeated = np.zeros(size, bool)
        source = np.arange(size, dtype=np.int32)
        is_direct = refs == REPEATED
        is_repeated[concat_ranges(starts[is_direct], window_counts[is_direct])] = True
        duplicate_starts = concat_ranges(starts[~is_direct], window_counts[~is_direct])
        source[duplicate_starts] = concat_ranges(
            refs[~is_direct], window_counts[~is_direct]
        )
        while (
            is_repeated[duplicate_starts] != is_repeated[source[duplicate_starts]]
        ).any():
            is_repeated[duplicate_starts] = is_repeated[source[duplicate_starts]]
        span_starts, span_ends = (
            np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        span_ends = span_ends + self.length - 1
        overlapping = np.flatnonzero(span_starts[1:] <= span_ends[:-1])
        return np.column_stack(
            [np.delete(span_starts, overlapping + 1), np.delete(span_ends, overlapping)]
        )

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return the start position of each window's minimizer, taking the leftmost on ties."""
        words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * ODD_MULTIPLIER
        hashes = (words[:-8] + (words[8:] >> 29)) * ODD_MULTIPLIER
        minimizers = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        covered = 1
        while step := min(covered, self._reach + 1 - covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        return (minimizers & (1 << _POSITION_BITS) - 1).view(np.int64)

    def _used(self, min_offsets: np.ndarray, max_offsets: np.ndarray) -> np.ndarray:
        return self._used_after.take(min_offsets, axis=0) | self._used_before.take(
            max_offsets, axis=0
        )

    def _narrowed(
        self, keys: np.ndarray, min_offsets: np.ndarray, max_offsets: np.ndarray
    ) -> np.ndarray:
        keys = keys * self._used(min_offsets, max_offsets).view(np.uint8)
        keys[:, -2], keys[:, -1] = min_offsets, max_offsets
        return keys

    def _decoded(
        self, runs: Sequence[list[bytes]]
    ) -> tuple[Suffixes, np.ndarray, np.ndarray]:
        """Decode front-coded runs into concatenated suffixes, their LCP array and the run boundaries."""
        decompress = zstandard.ZstdDecompressor().decompress
        headers, positions, tails = (
            [np.frombuffer(decompress(part), np.uint8) for part in parts]
            for parts in zip(*runs)
        )
        bounds = counts_to_offsets(
            [len(part) // POSITION_DTYPE.itemsize for part in positions]
        )
        lcp, min_offsets, max_offsets = np.hstack(
            [part.reshape(3, -1) for part in headers]
        )
        positions = (
            np.hstack([part.reshape(POSITION_DTYPE.itemsize, -1) for part in positions])
            .T.ravel()
            .view(POSITION_DTYPE)
        )
        keys = np.zeros((len(lcp), self._width), np.uint8)
        keys[self._used(min_offsets, max_offsets) & self._beyond.take(lcp, axis=0)] = (
            np.concatenate(tails)
        )
        keys[:, -2], keys[:, -1] = min_offsets, max_offsets
        rows, column = np.flatnonzero(lcp), 0
        while len(rows):
            # Forward-fill prefix columns: each block of consecutive rows copies them from the row before the block.
            end = lcp[rows].min()
            block_bounds = find_run_offsets(rows - np.arange(len(rows)))
            keys[rows, column:end] = keys[
                np.repeat(rows[block_bounds[:-1]] - 1, np.diff(block_bounds)),
                column:end,
            ]
            rows, column = rows[lcp[rows] > end], end
        return Suffixes(keys, positions), lcp, bounds


def concat_suffixes(parts: Sequence[Suffixes]) -> Suffixes:
    return Suffixes(
        np.concatenate([part.keys for part in parts]),
        np.concatenate([part.places for part in parts]),
    )


def argsort_keys(keys: np.ndarray) -> np.ndarray:
    return np.argsort(keys.view(f"S{keys.shape[1]}").ravel())


def common_prefix_lengths(keys: np.ndarray) -> np.ndarray:
    """Return the LCP array: the number of leading bytes each key shares with the previous key, or 0 for the first."""
    differs = np.ones((len(keys), keys.shape[1] + 1), bool)
    np.not_equal(keys[1:], keys[:-1], out=differs[1:, :-1])
    return differs.argmax(axis=1).astype(np.uint8)


def deduplicate_suffixes(
    suffixes: Suffixes, lcp: np.ndarray
) -> tuple[Suffixes, np.ndarray, np.ndarray]:
    """Keep the earliest suffix per key in a sorted run. Return the run, its LCP array and marks for the duplicates."""
    is_first = lcp < suffixes.keys.shape[1]
    key_ids = np.cumsum(is_first) - 1
    positions = suffixes.places.copy()
    tied = np.flatnonzero(~is_first | ~np.roll(is_first, -1))
    positions[tied] = positions[
        tied[
            np.lexsort(
                [
                    *(positions[name][tied] for name in reversed(POSITION_DTYPE.names)),
                    key_ids[tied],
                ]
            )
        ]
    ]
    keep_rows = np.flatnonzero(is_first)
    dup_rows = np.flatnonzero(~is_first)
    deduped = Suffixes(suffixes.keys, positions).take(keep_rows)
    duplicates = Suffixes(suffixes.keys, positions).take(dup_rows)
    originals, (min_offsets, max_offsets) = (
        deduped.places[key_ids[dup_rows]],
        duplicates.offsets(),
    )
    is_later = duplicates.places["ordinal"] > originals["ordinal"]
    marks = _build_marks(
        duplicates.places,
        max_offsets - min_offsets + 1,
        np.where(is_later, REPEATED, originals["start"]),
    )
    # A different text with the same id is neither a later document nor the same one, so its suffix must be kept.
    is_other_variant = ~is_later & (
        duplicates.places["variant"] != originals["variant"]
    )
    if is_other_variant.any():
        keep_rows = np.union1d(keep_rows, dup_rows[is_other_variant])
        deduped = Suffixes(suffixes.keys, positions).take(keep_rows)
    return deduped, lcp[keep_rows], marks[~is_other_variant]


def _longest_match_lengths(lcp: np.ndarray) -> np.ndarray:
    """Return the length of the longest prefix each key in a sorted run shares with any other key."""
    return np.maximum(lcp, np.roll(lcp, -1)).astype(np.int32)


def _build_marks(
    positions: np.ndarray, window_counts: np.ndarray, refs: np.ndarray | int
) -> np.ndarray:
    marks = np.empty(len(positions), MARK_DTYPE)
    marks[list(POSITION_DTYPE.names)], marks["windows"], marks["like"] = (
        positions,
        window_counts,
        refs,
    )
    return marks
