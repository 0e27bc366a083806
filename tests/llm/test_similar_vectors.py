from collections import Counter

import numpy as np
import pytest

from jobweave.llm import similar_vectors
from jobweave.llm.kernels.arrays import matrix_to_lists
from jobweave.llm.kernels.vector_graph import NO_NODE, Graph, l2_normalize
from jobweave.llm.similar_vectors import (
    IndexSettings,
    RecallTooLow,
    find_similar_vector_groups,
)
from tests.llm.support import (
    compute_component_ids,
    collect_tuples,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def embeddings(spark, vectors):
    return with_conflicting_columns(
        spark.createDataFrame(list(vectors), "vec_id long, embedding array<float>")
    )


def generate_unit_vectors(count, seed):
    return l2_normalize(np.random.default_rng(seed).standard_normal((count, 32)))


def generate_vectors_at_cosine(vectors, cosine, seed):
    """Return a random vector with exactly the given cosine similarity to each input unit vector."""
    orthogonal = generate_unit_vectors(len(vectors), seed)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + (1 - cosine**2) ** 0.5 * orthogonal


def reference_vector_components(vectors):
    unit_vectors = l2_normalize(vectors.astype(np.float32))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_ids = compute_component_ids(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (row, n_links, component_ids[row], component_ids[row] == row)
        for row, n_links in enumerate(adjacency.sum(axis=1).tolist())
    ]


def test_medoid_search_finds_neighbors_inside_and_outside_dense_cluster():
    cluster = generate_vectors_at_cosine(
        np.repeat(generate_unit_vectors(1, 1), 600, axis=0), 0.995, 2
    )
    background = generate_unit_vectors(900, 3)
    graph = Graph(
        np.random.default_rng(0).permutation(np.vstack([cluster, background])),
        radius=0.1,
        beam=16,
    )
    graph.build()
    queries = np.vstack(
        [
            generate_vectors_at_cosine(cluster[:20], 0.99, 4),
            generate_vectors_at_cosine(background, 0.92, 5),
        ]
    )
    actual = graph.within_radius(queries, np.full((len(queries), 1), NO_NODE))
    expected = queries @ graph.vectors.T >= 0.9
    assert actual[:20][expected[:20]].all()
    assert actual[20:][expected[20:]].mean() >= 0.95


def test_groups_match_reference_for_clusters_duplicates_and_chains(spark, many_tasks):
    background = generate_unit_vectors(900, 1)
    chain = [generate_unit_vectors(1, 2)]
    for seed in range(12):
        chain.append(generate_vectors_at_cosine(chain[-1], 0.97, seed + 100))
    cluster = generate_vectors_at_cosine(
        np.repeat(generate_unit_vectors(1, 3), 500, axis=0), 0.995, 4
    )
    above_threshold = generate_vectors_at_cosine(background[:50], 0.98, 5)
    below_threshold = generate_vectors_at_cosine(background[50:100], 0.899, 6)
    vectors = np.vstack(
        [
            background,
            cluster,
            *chain,
            background[:5],
            background[:2] * 3,
            above_threshold,
            below_threshold,
        ]
    )
    df = embeddings(spark, enumerate(vectors.tolist()))
    actual_df = find_similar_vector_groups(df, settings=IndexSettings(block_rows=384))
    assert sorted(
        collect_tuples(actual_df, *RESULT_COLUMNS)
    ) == reference_vector_components(vectors)


def test_failed_recall_audit_retries_with_wider_index_or_raises(spark, monkeypatch):
    vectors = np.vstack(
        [
            generate_unit_vectors(400, 1),
            generate_vectors_at_cosine(generate_unit_vectors(400, 1), 0.905, 2),
        ]
    )
    df = embeddings(spark, enumerate(vectors.tolist()))
    low_overlap_settings = IndexSettings(overlap=2, block_rows=64)
    actual = collect_tuples(
        find_similar_vector_groups(df, settings=low_overlap_settings),
        "n_links",
        "audited_recall",
    )
    assert (
        0.95
        <= sum(n_links for n_links, _ in actual) / len(vectors)
        == pytest.approx(actual[0][1])
    )
    monkeypatch.setattr(similar_vectors, "MAX_ATTEMPTS", 1)
    with pytest.raises(RecallTooLow):
        find_similar_vector_groups(df, settings=low_overlap_settings)


def test_dense_cluster_does_not_mask_low_recall_on_isolated_pairs(spark):
    background = generate_unit_vectors(400, 1)
    cluster = generate_vectors_at_cosine(
        np.repeat(generate_unit_vectors(1, 3), 500, axis=0), 0.9999, 4
    )
    vectors = np.vstack(
        [generate_vectors_at_cosine(background[:20], 0.905, 2), background, cluster]
    )
    df = embeddings(spark, enumerate(vectors.tolist()))
    low_overlap_settings = IndexSettings(overlap=1, block_rows=128)
    link_counts = dict(
        collect_tuples(
            find_similar_vector_groups(df, settings=low_overlap_settings),
            "vec_id",
            "n_links",
        )
    )
    assert sum(link_counts[vec_id] for vec_id in range(40)) >= 0.95 * 40


def test_recall_audit_expands_sample_in_blocks_when_no_links_are_found(
    spark, monkeypatch
):
    monkeypatch.setattr(similar_vectors, "_AUDITED_AT_ONCE", 200, raising=False)
    vectors = np.vstack(
        [
            generate_unit_vectors(400, 1),
            generate_vectors_at_cosine(generate_unit_vectors(20, 1), 0.905, 2),
        ]
    )
    df = embeddings(
        spark, ((2 * row + 1, vector) for row, vector in enumerate(vectors.tolist()))
    )
    low_overlap_settings = IndexSettings(overlap=1, block_rows=64, audit_rows=2)
    actual = collect_tuples(
        find_similar_vector_groups(df, settings=low_overlap_settings),
        "n_links",
        "audited_recall",
    )
    assert (
        0.95
        <= sum(n_links for n_links, _ in actual) / 40
        == pytest.approx(actual[0][1])
    )


@pytest.mark.parametrize("count", [50_000, 2_000_000])
def test_pairs_at_threshold_are_colocated_regardless_of_shard_count(count):
    train_vectors, tuning_vectors, held_out_vectors = (
        matrix_to_lists(generate_unit_vectors(2_048, seed)) for seed in (1, 2, 3)
    )
    overlap = similar_vectors._estimate_initial_overlap(
        train_vectors, tuning_vectors, count, 0.9, IndexSettings()
    )
    centroids = similar_vectors._fit_shard_centroids(
        train_vectors, count, IndexSettings(overlap=overlap)
    )
    assert (
        similar_vectors._estimate_colocation_rate(
            held_out_vectors, centroids, overlap, 0.9, seed=4
        )
        >= 0.98
    )


def test_invalid_vectors_have_no_links_and_null_or_duplicate_ids_stay_separate(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    invalid_rows = [
        (vec_id, invalid_vectors[vec_id // 2])
        for vec_id in range(2 * len(invalid_vectors))
    ]
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [3e38, 1e37]),
        (21, [1.0, 0.0, 0.0]),
        (None, [0.0, 1e-40]),
    ]
    actual_df = find_similar_vector_groups(embeddings(spark, invalid_rows + valid_rows))
    expected_valid = [
        (20, 2, 20, True),
        (20, 2, 20, True),
        (None, 2, 20, False),
        (21, 0, 21, True),
        (None, 0, None, True),
    ]
    assert Counter(collect_tuples(actual_df, *RESULT_COLUMNS)) == Counter(
        [(vec_id, 0, vec_id, True) for vec_id, _ in invalid_rows] + expected_valid
    )


def test_empty_input_produces_no_groups(spark):
    assert find_similar_vector_groups(embeddings(spark, [])).isEmpty()
