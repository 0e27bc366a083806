from random import Random

import pytest

from jobweave.plans.learning import matcher
from tests.support.usage import measured_usage

pytestmark = pytest.mark.usefixtures("many_tasks")


def traits(spark, sentence_hashes):
    """Build postings that have the given sentence hashes and share no other blocking key."""
    postings = spark.createDataFrame(
        list(enumerate(sentence_hashes)), "id long, sentences array<long>"
    )
    attribute_exprs = (
        f"xxhash64(id, '{attribute}') AS {attribute}"
        for attribute in matcher.COMPARED_ATTRIBUTES
    )
    other_exprs = (
        "id AS salary",
        "id * 999 AS first_seen",
        "string(id) AS name",
        "array(id % 2, 5) AS items",
    )
    return postings.selectExpr("*", *attribute_exprs, *other_exprs)


def test_group_features_do_not_depend_on_hot_key_threshold(spark, monkeypatch):
    rng = Random(0)
    sentence_hashes = [rng.sample(range(60), 3) for _ in range(50)]
    groups = [
        [set(doc) for doc in sentence_hashes if blocking_key in doc]
        for blocking_key in range(60)
    ]
    jaccards = [
        min(len(group[0] & doc) / len(group[0] | doc) for doc in group[1:])
        for group in groups
        if group[1:]
    ]
    results = []
    for threshold in (2, 4, 1_000):
        monkeypatch.setattr(matcher, "COMMON_CLUE_POSTINGS", threshold)
        group_features = matcher.CandidateGroups(
            traits(spark, sentence_hashes)
        ).described()
        results.append(sorted(tuple(row.features) for row in group_features.collect()))
    assert results[0] == results[1] == results[2]
    feature_index = list(matcher.GROUP_FEATURES).index("sentences_of_either")
    assert sorted(features[feature_index] for features in results[0]) == sorted(
        jaccards
    )


def test_postings_are_not_shuffled_once_per_boilerplate_sentence(spark):
    rng, shuffle_sizes = Random(1), {}
    for sentence_count in (2, 20):
        postings = traits(
            spark, [rng.sample(range(40), sentence_count) for _ in range(5_000)]
        )
        with measured_usage(spark) as usage:
            assert len(matcher.CandidateGroups(postings).described().collect()) == 40
        shuffle_sizes[sentence_count] = usage.shuffled
    assert 0 < shuffle_sizes[20] < 2 * shuffle_sizes[2]
