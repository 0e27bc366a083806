from itertools import combinations
from math import hypot
from random import Random

import pytest

from jobweave.plans.learning.emerging_roles import MIN_SIMILARITY, _cluster_titles
from tests.llm.support import compute_component_ids
from tests.support import brute_force
from tests.support.compare import values
from tests.support.usage import measured_usage

pytestmark = pytest.mark.usefixtures("many_tasks")


def generate_profiles(count, num_terms, vocab_size):
    rng = Random(0)
    return [
        {
            f"duty{term}": rng.random()
            for term in rng.sample(range(vocab_size), num_terms)
        }
        for _ in range(count)
    ]


def compute_actual_clusters(spark, profiles):
    titles_df = spark.createDataFrame(
        [(str(key), 1) for key in range(len(profiles))], "owner string, postings long"
    )
    weights = [
        (str(key), *entry)
        for key, profile in enumerate(profiles)
        for entry in profile.items()
    ]
    clusters_df = _cluster_titles(
        titles_df,
        spark.createDataFrame(weights, "owner string, term string, weight double"),
    )
    return brute_force.group_by_label(
        (int(owner), cluster)
        for owner, cluster in values(clusters_df, "owner", "cluster")
    )


def compute_expected_clusters(profiles):
    def cosine_similarity(a, b):
        return (
            sum(weight * b.get(term, 0) for term, weight in a.items())
            / hypot(*a.values())
            / hypot(*b.values())
        )

    keys = range(len(profiles))
    edges = [
        (a, b)
        for a, b in combinations(keys, 2)
        if cosine_similarity(profiles[a], profiles[b]) >= MIN_SIMILARITY
    ]
    return brute_force.group_by_label(enumerate(compute_component_ids(keys, edges)))


def test_profiles_are_not_shuffled_per_candidate_pair(spark):
    profiles = generate_profiles(200, 100, 220)
    with measured_usage(spark) as usage:
        assert compute_actual_clusters(spark, profiles) == compute_expected_clusters(
            profiles
        )
    assert 0 < usage.shuffled < 200 * 100 * 400


def test_cross_block_edges_are_preserved(spark, monkeypatch):
    monkeypatch.setattr("jobweave.operators.cosine_links.BLOCK_VECTORS", 7)
    profiles = generate_profiles(120, 6, 90)
    assert 10 < len(compute_expected_clusters(profiles)) < 110
    assert compute_actual_clusters(spark, profiles) == compute_expected_clusters(
        profiles
    )
