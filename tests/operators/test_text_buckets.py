import random
from itertools import combinations

import pytest

from jobweave.operators import bucket_pairs
from jobweave.operators.near_duplicates import near_duplicates
from tests.operators.test_near_identical_texts import sentences, table, true_pairs
from tests.support.compare import values
from tests.support.usage import measured_usage

pytestmark = pytest.mark.usefixtures("many_tasks")


def test_bands_of_unrelated_texts_are_shuffled_once_and_not_materialized(spark):
    with measured_usage(spark) as usage:
        assert near_duplicates(table(spark, sentences(5_000, 0))).collect() == []
    assert 0 < usage.shuffled + usage.written < 5_000 * 1_800


def test_splitting_skewed_buckets_into_blocks_preserves_pairs(spark, monkeypatch):
    pool, rng = sentences(80, 0), random.Random(1)
    texts = sorted(
        {"".join(pool[:8] + sorted(rng.sample(pool[8:16], 3))) for _ in range(60)}
    )
    texts += ["".join(pool[:8] + pool[start : start + 3]) for start in range(16, 76, 3)]
    unsplit_pairs = values(near_duplicates(table(spark, texts)), "a", "b")
    assert (
        set(unsplit_pairs) <= true_pairs(texts)
        and len(unsplit_pairs) >= 0.95 * len(true_pairs(texts)) > 50
    )
    monkeypatch.setattr(bucket_pairs, "BLOCK_ENTRIES", 4)
    monkeypatch.setattr("jobweave.operators.near_duplicates.HOT_GROUP_ROWS", 3)
    assert values(near_duplicates(table(spark, texts)), "a", "b") == unsplit_pairs


def test_cross_group_entries_are_paired_in_exactly_one_scope(spark, monkeypatch):
    monkeypatch.setattr(bucket_pairs, "BLOCK_ENTRIES", 5)
    group_ids = [0] * 22 + [1, 2, 3] * 6
    rows = [
        (key, group_id, 7, len(group_ids), 0) for key, group_id in enumerate(group_ids)
    ]
    entries = spark.createDataFrame(
        rows, "id long, party int, bucket long, entries long, host int"
    )
    scoped = sorted(
        bucket_pairs.add_cross_group_scopes(entries)
        .selectExpr("id", "party", "inline(scopes)")
        .collect()
    )
    candidate_pairs = [
        (a, b)
        for a, b in combinations(scoped, 2)
        if a.scope == b.scope and a.side != b.side
    ]
    expected = [
        (a, b)
        for a, b in combinations(range(len(group_ids)), 2)
        if group_ids[a] != group_ids[b]
    ]
    assert (
        sorted((a.id, b.id) for a, b in candidate_pairs if a.party != b.party)
        == expected
    )
