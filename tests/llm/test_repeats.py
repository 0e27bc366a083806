import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobweave.llm.jobs import repeated_passages
from jobweave.llm.kernels.arrays import counts_to_offsets
from jobweave.llm.kernels.loser_tree import merge_runs
from jobweave.llm.kernels.suffixes import (
    POSITION_DTYPE,
    SuffixWindows,
    common_prefix_lengths,
    concat_suffixes,
    argsort_keys,
)
from jobweave.llm.repeats import SortSizes, remove_repeats
from tests.llm.support import (
    documents,
    replace_random_words,
    make_edge_case_texts,
    generate_text,
    stored,
    collect_tuples,
)


def reference_remove_repeats(texts, length):
    """Remove repeats by brute force, yielding (doc_id, original byte count, removed spans, kept bytes) per row."""
    encoded = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in texts
    ]
    min_rank_by_window = {}
    for rank, data in sorted(encoded):
        for start in range(len(data) - length + 1):
            min_rank_by_window.setdefault(data[start : start + length], rank)
    for (doc_id, _), (rank, data) in zip(texts, encoded):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if min_rank_by_window[data[start : start + length]] < rank:
                removal_mask[start : start + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


@settings(deadline=None)
@pytest.mark.parametrize("stretches", [1, 7, [6, 1, 9, 70]])
@pytest.mark.parametrize("rows_per_tree", [1, 5, 1_000])
@given(
    st.lists(
        st.lists(st.lists(st.integers(0, 3), min_size=4, max_size=4), min_size=1),
        min_size=1,
        max_size=9,
    )
)
def test_loser_tree_merges_runs_and_computes_common_prefix_lengths(
    stretches, rows_per_tree, runs
):
    runs = [
        np.repeat(np.array(sorted(run), np.uint8) * 85, stretches, axis=1)
        for run in runs
    ]
    keys = np.concatenate(runs)
    run_lcps = np.concatenate([common_prefix_lengths(run) for run in runs])
    order, merged_lcps = merge_runs(
        keys, run_lcps, counts_to_offsets([len(run) for run in runs]), rows_per_tree
    )
    assert sorted(order) == list(range(len(keys)))
    assert keys[order].tolist() == sorted(keys.tolist())
    assert merged_lcps.tolist() == common_prefix_lengths(keys[order]).tolist()


def test_front_coding_round_trip_is_lossless():
    windows = SuffixWindows(50)
    data = np.frombuffer(
        (generate_text(300, 1) * 2 + "\0" * 90 + "é" * 70).encode(), np.uint8
    )
    suffixes = concat_suffixes(
        list(
            windows.sample(data, np.array([0, len(data)]), np.zeros(1, POSITION_DTYPE))
        )
    )
    run = suffixes.take(argsort_keys(suffixes.keys))
    decoded, _ = windows.merged(windows.front_coded(run, np.array([0, len(run)])))
    assert np.array_equal(decoded.keys, run.keys) and np.array_equal(
        decoded.places, run.places
    )
    merged_chunks, _ = windows.merged(
        windows.front_coded(run, np.array([0, 1, 8, 40, len(run)]))[::-1]
    )
    assert np.array_equal(merged_chunks.keys, run.keys)
    assert np.array_equal(
        merged_chunks.keys[np.argsort(merged_chunks.places)],
        run.keys[np.argsort(run.places)],
    )


@pytest.mark.parametrize(
    ("gigabytes", "passes", "levels"),
    [(0, 1, 1), (8, 1, 1), (16, 2, 1), (30, 2, 2), (100_000, 3, 3)],
)
def test_sort_layout_bounds_shuffle_size_per_pass(gigabytes, passes, levels):
    sizes = SortSizes()
    layout = sizes.layout(gigabytes << 30)
    assert (layout.passes, layout.levels) == (passes, levels)
    assert layout.fan_out <= sizes.fan_out
    assert layout.passes * layout.parts * sizes.part_bytes >= gigabytes << 30


def test_repeat_removal_matches_reference_on_sample(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in reference_remove_repeats(
            stored(sample_dir, "documents", "doc_id", "text"), 50
        )
    ]
    assert sorted(collect_tuples(repeated_passages(spark, sample_dir))) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("length", "sizes"),
    [
        (50, SortSizes()),
        (
            50,
            SortSizes(
                part_bytes=40_000,
                sorted_suffixes=500,
                crowded_anchor_suffixes=16,
                fan_out=3,
            ),
        ),
        (50, SortSizes(part_bytes=200_000, fan_out=4)),
        (17, SortSizes(part_bytes=200_000)),
    ],
)
def test_repeat_removal_matches_reference_on_edge_cases_and_skewed_data(
    spark, length, sizes
):
    passage = generate_text(80, 1)
    phrase = "a stock phrase that is shorter than one window"
    texts = [
        *(f"<{passage[100 : 100 + size]}>" for size in (50, 49, 50, 51)),
        passage[:30],
        passage[30:60],
        passage[:60],
        passage[:50] + passage[100:150],
        *(replace_random_words(passage, seed % 4, seed) for seed in range(30)),
        *(
            f"{generate_text(6, seed)} {phrase} {generate_text(6, -seed)}"
            for seed in range(300)
        ),
        *("a" * size for size in (80_000, 60, 70_000)),
        *("ab\0" * size for size in (30, 25_000)),
        generate_text(20, 2) * 3,
        "é" * 40 + "è",
        "é" * 40 + "ê",
    ]
    duplicate_id_rows = [(-9, passage[200:]), (-9, passage[190:])]
    texts = [
        *reversed(list(enumerate(texts, -3))),
        *make_edge_case_texts(),
        (500, passage + "!"),
        *duplicate_id_rows,
    ]
    actual = collect_tuples(remove_repeats(documents(spark, texts), length, sizes))
    actual = [
        (*id_and_size, tuple(tuple(span.values()) for span in spans), kept_bytes)
        for *id_and_size, spans, kept_bytes in actual
    ]
    assert Counter(actual) == Counter(reference_remove_repeats(texts, length))


@pytest.mark.parametrize("texts", [[], [(1, None), (2, "short"), (3, "short")]])
def test_texts_shorter_than_window_are_unchanged(spark, texts):
    actual = collect_tuples(remove_repeats(documents(spark, texts)), "doc_id", "kept")
    assert sorted(actual) == [(doc_id, (text or "").encode()) for doc_id, text in texts]
