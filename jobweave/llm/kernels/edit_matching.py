"""Approximate matching of benchmark items in texts, within a maximum word-level edit distance."""

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

from jobweave.llm.kernels.arrays import counts_to_offsets, hash_ngrams, concat_ranges
from jobweave.llm.kernels.lexicon import PUNCTUATION, make_word_hasher

# In scripts written without spaces, each character is treated as a word.
_UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}"
_WORD = regex.compile(
    rf"[{_UNSPACED_SCRIPTS}]|[[\p{{L}}\p{{M}}\p{{N}}]--[{_UNSPACED_SCRIPTS}]]+",
    regex.VERSION1,
)
_PREFILTER_BITS = 22


class Leak(NamedTuple):
    row: int
    item: int
    item_words: int
    edits: int


def plain_words(text: bytes) -> list[bytes]:
    """Split text into NFKC-normalized, case-folded words, dropping punctuation and whitespace."""
    return [
        word.encode()
        for word in _WORD.findall(
            unicodedata.normalize("NFKC", text.decode()).casefold()
        )
    ]


def substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text` (Myers' bit-parallel algorithm).

    Each column of the distance matrix is stored as two bitmasks marking its positive and negative vertical deltas.
    """
    word_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        word_masks[word] = word_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for word in text:
        match_mask = word_masks.get(word, 0) | vert_neg
        diag_zero = ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & last_bit:
            distance += 1
        elif horiz_neg & last_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance


class ItemIndex:
    """A pigeonhole index of benchmark items. An item allowing k edits has k + 1 segments, so one must match exactly."""

    def __init__(self, items: pa.Array, error_percent: int, min_words: int):
        self._hasher = make_word_hasher(plain_words, PUNCTUATION)
        self._words, self._sizes = self._hasher(items)
        self._starts, self._budgets = (
            counts_to_offsets(self._sizes),
            self._sizes * error_percent // 100,
        )
        widths = np.where(
            self._sizes >= min_words, self._sizes // (self._budgets + 1), 0
        )
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._pieces = {}
        for width in np.unique(widths[widths > 0]).tolist():
            selected = np.flatnonzero(widths == width)
            counts = self._budgets[selected] + 1
            item_ids = np.repeat(selected, counts)
            offsets = concat_ranges(np.zeros_like(counts), counts) * width
            hashes = hash_ngrams(self._words, width)[self._starts[item_ids] + offsets]
            order = np.argsort(hashes)
            self._pieces[width] = hashes[order], item_ids[order], offsets[order]
            self._sieve[hashes >> 64 - _PREFILTER_BITS] = True

    def leaks(self, texts: pa.Array) -> list[Leak]:
        """Return every (text, item) match within the item's edit budget, with its minimum edit distance."""
        words, counts = self._hasher(texts)
        min_edits: dict[tuple[int, int], int] = {}
        for row, item, start, end in self._stretches(words, counts_to_offsets(counts)):
            pattern = self._words[self._starts[item] : self._starts[item + 1]].tolist()
            window = words[start:end].tolist()
            budget = min_edits.get((row, item), self._budgets[item])
            # Each item word missing from the window costs an edit. This lower bound prunes most false positives.
            if (
                len(set(pattern) - set(window)) <= budget
                and (edits := substring_edit_distance(pattern, window)) <= budget
            ):
                min_edits[row, item] = edits
        return [
            Leak(row, item, int(self._sizes[item]), edits)
            for (row, item), edits in min_edits.items()
        ]

    def _stretches(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[list[int]]:
        """Yield candidate windows (row, item, start, end) around exact segment matches, merging overlaps per item."""
        for width, (hashes, item_ids, offsets) in self._pieces.items():
            ngrams = hash_ngrams(words, width)
            hits = np.flatnonzero(self._sieve[ngrams >> 64 - _PREFILTER_BITS])
            low, high = (
                np.searchsorted(hashes, ngrams[hits], side)
                for side in ("left", "right")
            )
            hits, segments = np.repeat(hits, high - low), concat_ranges(low, high - low)
            rows = np.searchsorted(bounds, hits, "right") - 1
            items = item_ids[segments]
            anchor = hits - offsets[segments]
            start = np.maximum(anchor - self._budgets[items], bounds[rows])
            end = np.minimum(
                anchor + self._sizes[items] + self._budgets[items], bounds[rows + 1]
            )
            windows = np.column_stack([rows, items, start, end])[
                np.lexsort([end, start, items])
            ]
            is_group_start = np.ones(len(windows), bool)
            is_group_start[1:] = (windows[1:, :2] != windows[:-1, :2]).any(axis=1) | (
                windows[1:, 2] > windows[:-1, 3]
            )
            yield from np.column_stack(
                [windows[is_group_start, :3], windows[np.roll(is_group_start, -1), 3]]
            ).tolist()
