from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobweave.llm.jobs import near_duplicate_documents
from jobweave.llm.kernels.sketches import Shingler, ShingleSets
from jobweave.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    documents,
    replace_random_words,
    compute_component_ids,
    make_edge_case_texts,
    generate_text,
    stored,
    collect_tuples,
    generate_words,
)


def shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    return {
        b" ".join(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size, 0) + bool(words))
    }


def reference_near_duplicates(texts, shingle_size):
    ids = [doc_id for doc_id, _ in texts]
    shingle_sets = [shingles(text, shingle_size) for _, text in texts]

    def is_near_duplicate(a, b):
        return (
            a
            and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
            and 9 * len(a & b) >= 4 * (len(a) + len(b))
        )

    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if is_near_duplicate(shingle_sets[a], shingle_sets[b])
    ]
    component_ids = compute_component_ids(ids, edges)
    return Counter(
        (doc_id, len(shingle_set), component_id, component_id == doc_id)
        for doc_id, shingle_set, component_id in zip(ids, shingle_sets, component_ids)
    )


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAbÉé \t\n\x0b\xa0\x00日", max_size=30),
        min_size=1,
        max_size=6,
    )
)
def test_shingle_sets_contain_distinct_shingles(texts):
    shingle_sets = Shingler(3)(pa.array(texts, pa.string()))
    assert shingle_sets.sizes.tolist() == [len(shingles(text, 3)) for text in texts]
    assert len(set(shingle_sets.digests())) == len(
        {frozenset(shingles(text, 3)) for text in texts}
    )


@pytest.mark.parametrize("size", [9, 90, 9_000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    hashes = np.random.default_rng(size).integers(
        0, 2**64, (100, size + size // 9), np.uint64
    )
    shingle_sets = ShingleSets(
        np.hstack([hashes[:, :size], hashes[:, -size:]]).ravel(), np.full(200, size)
    )
    sketches = shingle_sets.sketches(192)
    jaccard_estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert sketches.max() < np.iinfo(np.uint64).max
    assert jaccard_estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert jaccard_estimates.std() < 1.2 * (0.8 * 0.2 / 192) ** 0.5


def test_rejects_threshold_too_low_for_lsh_bands():
    assert SimilarityConfig().shared_bands() == 5
    with pytest.raises(ValueError, match="bands"):
        SimilarityConfig(percent=40).shared_bands()


def test_sample_groups_match_brute_force(spark, sample_dir):
    expected = reference_near_duplicates(
        stored(sample_dir, "documents", "doc_id", "text"), 4
    )
    assert (
        Counter(collect_tuples(near_duplicate_documents(spark, sample_dir))) == expected
    )


def test_large_clusters_chains_and_edge_cases_match_brute_force(spark, many_tasks):
    original = generate_text(150, 1)
    boilerplate = generate_text(100, 2)
    chain_words = generate_words(400, 3)
    large_cluster = [
        replace_random_words(original, seed % 5, seed) for seed in range(120)
    ]
    outlier_pairs = [
        replace_random_words(
            replace_random_words(original, 5, seed // 2 + 500), seed % 2, seed
        )
        for seed in range(20)
    ]
    templated = [
        f"{boilerplate} {generate_text(8 + seed % 20, seed + 100)}"
        for seed in range(80)
    ]
    transitive_chain = [
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)
    ]
    threshold_cases = [
        " ".join(generate_words(104, 4)[:count]) for count in (104, 84, 67)
    ]
    short_texts = ["One two", "one\tTWO ", "one two one", "É", "é"]
    texts = [
        *enumerate(
            large_cluster
            + outlier_pairs
            + templated
            + transitive_chain
            + threshold_cases
            + short_texts,
            -5,
        ),
        *make_edge_case_texts(),
    ]
    groups = find_near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(tile_rows=8)
    )
    assert Counter(collect_tuples(groups)) == reference_near_duplicates(texts, 5)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(200, 1)
    texts = [
        (3, text),
        *[(2, replace_random_words(text, 1, 1))] * 1_500,
        (None, text),
        (4, None),
        (5, ""),
        (6, generate_text(50, 2)),
    ]
    df = documents(spark, texts)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert sorted(collect_tuples(deduplicated_df, "doc_id", "row")) == [
        (doc_id, "extra") for doc_id in (2, 4, 5, 6)
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
