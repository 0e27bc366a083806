"""Word shingling, fast similarity sketches and exact Jaccard comparison."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from jobweave.llm.kernels.arrays import (
    ODD_MULTIPLIER,
    counts_to_offsets,
    hash_ngrams,
    concat_ranges,
    find_run_offsets,
)
from jobweave.llm.kernels.lexicon import make_word_hasher
from jobweave.operators.kernels import mixed

_EMPTY_BIN = np.iinfo(np.uint64).max
_COLUMNS_PER_BATCH = 4_096


@dataclass(frozen=True)
class ShingleSets:
    """The 64-bit hashes of each text's distinct shingles, concatenated and sorted ascending within each text."""

    hashes: np.ndarray
    sizes: np.ndarray

    def digests(self) -> list[bytes]:
        """Return a 16-byte digest per set. Equal sets have equal digests."""
        return [
            xxhash.xxh3_128_digest(self.hashes[start:end])
            for start, end in pairwise(counts_to_offsets(self.sizes))
        ]

    def sketches(self, num_bins: int) -> np.ndarray:
        """Compute the fast similarity sketch (Dahlgaard, Knudsen and Thorup, 2017) of each set, one row per set.

        Each round rehashes every element into a bin, and a bin keeps the minimum value from the earliest round that
        hit it. Round `num_bins + i` assigns every element to bin `i`, so all bins of a non-empty set are filled.
        Two sketches match in a bin with probability equal to their Jaccard similarity, and the number of matching
        bins obeys Chernoff bounds. A full sketch never changes, so rounds run in batches of doubling size.
        """
        sketches = np.full((len(self.sizes), num_bins), _EMPTY_BIN, np.uint64)
        offsets = counts_to_offsets(self.sizes)
        unfilled_rows = np.flatnonzero(self.sizes)
        rounds_done = 0
        while len(unfilled_rows):
            rounds = np.arange(
                rounds_done, min(2 * rounds_done + 1, 2 * num_bins), dtype=np.uint64
            )[:, None]
            sizes = self.sizes[unfilled_rows]
            round_hashes = mixed(
                self.hashes[concat_ranges(offsets[unfilled_rows], sizes)]
                + rounds * ODD_MULTIPLIER
            )
            bins = np.where(
                rounds < num_bins,
                (round_hashes & 0xFFFF) * num_bins >> 16,
                rounds - num_bins,
            ).view(np.int64)
            flat_indices = np.repeat(unfilled_rows * num_bins, sizes) + bins
            np.minimum.at(
                sketches.reshape(-1),
                flat_indices.ravel(),
                (rounds << 48 | round_hashes >> 16).ravel(),
            )
            unfilled_rows = unfilled_rows[
                (sketches[unfilled_rows] == _EMPTY_BIN).any(axis=1)
            ]
            rounds_done += len(rounds)
        return sketches

    def buckets(self, num_bands: int, band_size: int) -> np.ndarray:
        """Return one LSH bucket hash per band of each set's sketch."""
        keys = np.arange(num_bands, dtype=np.uint64)
        for values in np.split(self.sketches(num_bands * band_size), band_size, axis=1):
            keys = mixed(keys * ODD_MULTIPLIER + values)
        return keys.view(np.int64)

    def holders(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build an inverted index: distinct shingles, their document frequencies, and row indices grouped by shingle."""
        order = np.argsort(self.hashes)
        offsets = find_run_offsets(self.hashes[order])
        rows = np.repeat(np.arange(len(self.sizes)), self.sizes)
        return self.hashes[order[offsets[:-1]]], np.diff(offsets), rows[order]

    def similar_pairs(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs with a Jaccard similarity of at least `percent` percent. All sets must be non-empty."""
        _, counts, rows = self.holders()
        rows = rows[np.repeat(counts > 1, counts)]
        counts = counts[counts > 1]
        columns = np.repeat(np.arange(len(counts)), counts)
        intersections = np.zeros((len(self.sizes), len(self.sizes)), np.int64)
        for start, end in pairwise(find_run_offsets(columns // _COLUMNS_PER_BATCH)):
            batch_columns = columns[start:end] - columns[start]
            incidence = np.zeros((len(self.sizes), batch_columns[-1] + 1), np.float32)
            incidence[rows[start:end], batch_columns] = 1
            intersections += (incidence @ incidence.T).astype(np.int64)
        return np.nonzero(
            np.triu(
                intersections * (100 + percent)
                >= (self.sizes[:, None] + self.sizes) * percent,
                1,
            )
        )


class Shingler:
    """Builds sets of `width`-word shingles. Splits on ASCII whitespace and lowercases only A to Z.

    A text with fewer than `width` words yields a single shingle, and a text with no words yields none.
    """

    def __init__(self, width: int):
        self._width = width
        self._words = make_word_hasher(lambda part: part.lower().split())

    def __call__(self, texts: pa.Array) -> ShingleSets:
        word_hashes, word_counts = self._words(texts)
        padded_offsets = counts_to_offsets(np.maximum(word_counts, self._width))
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], word_counts)] = word_hashes
        counts = np.where(word_counts > 0, np.diff(padded_offsets) - self._width + 1, 0)
        hashes = hash_ngrams(padded, self._width)[
            concat_ranges(padded_offsets[:-1], counts)
        ]
        offsets = counts_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_new = np.ones(len(hashes) + 1, bool)
        is_new[1:-1] = hashes[1:] != hashes[:-1]
        is_new[offsets] = True
        distinct_indices = np.flatnonzero(is_new)
        return ShingleSets(
            hashes[distinct_indices[:-1]],
            np.diff(np.searchsorted(distinct_indices, offsets)),
        )
