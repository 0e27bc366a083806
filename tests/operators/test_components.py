import random

import pytest

from jobweave.operators.components import ConvergenceError, connected_components
from tests.support import brute_force
from tests.support.compare import values

pytestmark = pytest.mark.usefixtures("many_tasks")


def test_components_match_brute_force(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(500), rng.randrange(500)) for _ in range(300)] + [
        (900, 900)
    ] * 2
    actual_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual_df.count() == len(expected)
    assert brute_force.group_by_label(
        values(actual_df, "node", "component")
    ) == brute_force.group_by_label(expected.items())


def test_long_chain_and_large_star_converge_within_max_passes(spark):
    chain_df = spark.range(20_000).selectExpr("id AS a", "id + 1 AS b")
    star_df = spark.range(30_000, 50_000).selectExpr("id AS a", "-1L AS b")
    sizes_df = (
        connected_components(chain_df.union(star_df), max_passes=20)
        .groupBy("component")
        .count()
    )
    assert values(sizes_df, "count") == [20_001, 20_001]


def test_raises_when_components_do_not_converge(spark):
    with pytest.raises(ConvergenceError):
        connected_components(
            spark.range(1000).selectExpr("id AS a", "id + 1 AS b"), max_passes=1
        )
