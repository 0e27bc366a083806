import random
from itertools import combinations

from jobweave.operators.near_duplicates import (
    MIN_SIMILARITY,
    SHINGLE_LENGTH,
    candidate_pairs,
    near_duplicates,
)
from tests.support.compare import values


def sentences(count, seed):
    """Generate synthetic sentences of random kanji."""
    rng = random.Random(seed)
    return [
        "".join(chr(0x4E00 + rng.randrange(2_000)) for _ in range(30))
        for _ in range(count)
    ]


def table(spark, texts):
    rows = [(row_id, row_id, text) for row_id, text in enumerate(texts)]
    return spark.createDataFrame(rows, "id long, party long, text string")


def true_pairs(texts):
    shingle_sets = [
        {
            text[start : start + SHINGLE_LENGTH]
            for start in range(len(text) - SHINGLE_LENGTH + 1)
        }
        for text in texts
    ]
    return {
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if len(x & y) / len(x | y) >= MIN_SIMILARITY
    }


def test_boilerplate_texts_produce_few_false_positive_candidates(spark):
    sentence_pool = sentences(22, 0)
    rng = random.Random(1)
    texts = sorted(
        {
            "".join(sentence_pool[:8] + sorted(rng.sample(sentence_pool[8:], 4)))
            for _ in range(150)
        }
    )
    expected = true_pairs(texts)
    candidates = values(candidate_pairs(table(spark, texts)), "a", "b")
    assert len(candidates) == len(set(candidates)) <= 1.5 * len(expected)
    assert len(expected & set(candidates)) >= 0.95 * len(expected) > 50


def test_near_duplicates_are_exact_for_texts_exceeding_mask_capacity(spark):
    sentence_pool = sentences(1_400, 2)
    texts = [
        "".join(sentence_pool[start : start + 1_000]) for start in (0, 60, 140, 400)
    ]
    assert (
        set(values(near_duplicates(table(spark, texts)), "a", "b"))
        == true_pairs(texts)
        == {(0, 1), (1, 2)}
    )
