"""Text encoding with a cache, so each distinct word is encoded only once."""

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from jobweave.llm.kernels.arrays import (
    to_binary_array,
    counts_to_offsets,
    flatten_strings,
)

# The concatenated ids of all texts, and the number of ids per text.
Encoded = tuple[np.ndarray, np.ndarray]

PUNCTUATION = '!"#$%&)*,.:;?'
CACHE_BYTES = 32 << 20


class CachingEncoder:
    """Applies `encode` to texts segment by segment, caching the results up to `CACHE_BYTES`.

    Texts are split where whitespace follows non-whitespace, and where a character in `punctuation` follows a letter.
    `encode` must give the same ids for a text as for its segments in order, as word splitters and byte-level BPE do.
    """

    def __init__(self, encode: Callable[[list[bytes]], Encoded], punctuation: str = ""):
        self._encode = encode
        self._signs = list(punctuation.encode())
        self._parts = self._numbers = pa.array([], pa.large_binary())

    def __call__(self, texts: pa.Array) -> Encoded:
        if self._parts.nbytes + self._numbers.nbytes > CACHE_BYTES:
            # Evict the newer half of the cache, since the earliest segments tend to be the most frequent.
            self._parts, self._numbers = (
                cached[: len(cached) // 2] for cached in (self._parts, self._numbers)
            )
        data, text_offsets = flatten_strings(texts)
        segment_offsets = self._cuts(data, text_offsets)
        segments = to_binary_array(data, segment_offsets).dictionary_encode()
        cache_indices = self._entries(segments.dictionary)
        cache_misses = segments.dictionary.filter(cache_indices < 0)
        new_ids, counts = self._encode(
            cache_misses.to_numpy(zero_copy_only=False).tolist()
        )
        cache_indices[cache_indices < 0] = len(self._parts) + np.arange(
            len(cache_misses)
        )
        self._parts = pa.concat_arrays([self._parts, cache_misses])
        self._numbers = pa.concat_arrays(
            [self._numbers, to_binary_array(new_ids, counts_to_offsets(counts))]
        )
        ids, ends = flatten_strings(
            self._numbers.take(cache_indices).take(segments.indices)
        )
        return (
            ids.view(new_ids.dtype),
            np.diff(ends[np.searchsorted(segment_offsets, text_offsets)])
            // new_ids.itemsize,
        )

    def _entries(self, segments: pa.Array) -> np.ndarray:
        """Return each distinct segment's cache index, or -1. Builds the hash table on `segments`, the smaller side."""
        cache_indices = np.full(len(segments), -1)
        positions = pc.index_in(self._parts, segments)
        cache_indices[positions.drop_null().to_numpy()] = pc.indices_nonzero(
            positions.is_valid()
        ).to_numpy()
        return cache_indices

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        ends_non_space = (data > 0x20) & (data < 0x7F)
        # Two-byte characters from U+00C0 and three-byte characters from U+4000 are never whitespace.
        ends_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
        ends_non_space[2:] |= (data[:-2] >= 0xE4) & (data[:-2] <= 0xEF)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ends_non_space[:-1] & (
            (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
        )
        is_letter = (data >= ord("A")) & (data <= ord("Z")) | (data >= ord("a")) & (
            data <= ord("z")
        )
        for delimiter in self._signs:
            is_boundary[1:-1] |= is_letter[:-1] & (data[1:] == delimiter)
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)


def make_word_hasher(
    tokenize: Callable[[bytes], list[bytes]], punctuation: str = ""
) -> CachingEncoder:
    """Create a caching encoder that returns a 64-bit hash for each word produced by `tokenize`."""

    def hash_words(segments: list[bytes]) -> Encoded:
        counts: list[int] = []

        def split_and_count(segment: bytes) -> list[bytes]:
            counts.append(len(words := tokenize(segment)))
            return words

        hashes = np.fromiter(
            map(
                xxhash.xxh3_64_intdigest,
                chain.from_iterable(map(split_and_count, segments)),
            ),
            np.uint64,
        )
        return hashes, np.array(counts, np.int64)

    return CachingEncoder(hash_words, punctuation)
