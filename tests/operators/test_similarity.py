import random
from collections import Counter
from fractions import Fraction

import pytest

from jobweave.operators.set_similarity import (
    SetSimilarityJoin,
    get_distinct_sets,
    with_set_id,
)
from jobweave.operators.similarity_groups import with_similarity_groups
from tests.support import brute_force
from tests.support.compare import values

SETS_SCHEMA = "key int, scope long, kind string, tokens array<long>"


def generate_token_sets(seed, count=400):
    """Generate sets that mix a few frequent tokens with rare ones, mostly in one scope. Some are empty or duplicates."""
    rng = random.Random(seed)

    def sample_tokens():
        common_tokens = rng.sample(range(6), rng.randint(0, 5))
        return sorted(common_tokens + rng.sample(range(10, 130), rng.randint(0, 2)))

    return [
        (key, rng.choice([1, 1, 1, 2]), rng.choice([None, *"xxyy"]), sample_tokens())
        for key in range(count)
    ]


@pytest.mark.parametrize("rare_token_sets", [0, 6, 1000])
def test_pairs_groups_and_counts_are_exact_for_any_rare_token_threshold(
    spark, rare_token_sets
):
    sets = generate_token_sets(rare_token_sets)
    sets_df = with_set_id(spark.createDataFrame(sets, SETS_SCHEMA), "key")
    set_id_by_key = dict(values(sets_df, "key", "set_id"))
    expected = brute_force.similar_pairs(sets, 60)
    similarity_join = SetSimilarityJoin(get_distinct_sets(sets_df), 60, rare_token_sets)

    set_pairs = {
        tuple(sorted((set_id_by_key[a], set_id_by_key[b])))
        for a, b in expected
        if set_id_by_key[a] != set_id_by_key[b]
    }
    assert sorted(
        tuple(sorted(pair)) for pair in values(similarity_join.pairs(), "a", "b")
    ) == sorted(set_pairs)

    group_by_set_id = dict(values(similarity_join.groups(), "id", "group"))
    groups = brute_force.group_by_label(
        (key, group_by_set_id.get(set_id, set_id))
        for key, set_id in set_id_by_key.items()
    )
    assert groups == brute_force.group_by_label(
        brute_force.find_similarity_groups(sets, 60).items()
    )

    weights_df = (
        sets_df.groupBy("set_id")
        .count()
        .selectExpr("set_id AS id", "count AS weight", "'all' AS tally")
    )
    counts_by_similarity = Counter()
    for intersection_size, union_size, pair_count in values(
        similarity_join.pair_counts(weights_df), "shared", "either", "pairs"
    ):
        counts_by_similarity[Fraction(intersection_size, union_size)] += pair_count
    assert counts_by_similarity == Counter(
        brute_force.jaccard_similarity(sets[a][3], sets[b][3]) for a, b in expected
    )


@pytest.mark.parametrize("scope_rows", [0, 200, 1000])
def test_task_local_and_join_strategies_produce_same_groups(spark, scope_rows):
    sets = generate_token_sets(7, count=600)
    grouped_df = with_similarity_groups(
        spark.createDataFrame(sets, SETS_SCHEMA), "key", 70, scope_rows
    )
    expected = brute_force.find_similarity_groups(sets, 70)
    group_sizes = Counter(expected.values())
    assert values(grouped_df, "key", "group", "members") == [
        (key, group, group_sizes[group]) for key, group in expected.items()
    ]


def test_groups_large_near_duplicate_cluster_without_materializing_all_pairs(spark):
    boilerplate_expr = "if(id < 50000, array(-1L, -2L, -3L, -4L), array(-1L, -2L))"
    tokens_expr = f"array_append({boilerplate_expr}, id) AS tokens"
    df = spark.range(80_000).selectExpr("id", "0L AS scope", "'x' AS kind", tokens_expr)
    sizes_df = with_similarity_groups(df, "id", 60).groupBy("members").count()
    assert values(sizes_df, "members", "count") == [(1, 30_000), (50_000, 50_000)]


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="between 1 and 100"):
        SetSimilarityJoin(spark.range(0), 0)
