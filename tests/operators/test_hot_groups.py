"""Check that skew-handling operators match a standard window or join and distribute hot keys across partitions."""

from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from jobweave.operators.bucket_pairs import generate_cross_group_pairs
from jobweave.operators.ordered import (
    SLICE_COLUMN,
    ROWS_PER_SLICE,
    RunningAggregate,
    split_into_slices,
    numbered,
    with_running_aggregates,
)
from jobweave.operators.skew import (
    salted_join,
    join_pair_endpoints,
    with_group_aggregates,
)
from tests.support.compare import values

pytestmark = pytest.mark.usefixtures("many_tasks")

ROW_COUNT = 24_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half of the rows have key 0 and 10% have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 != 1 THEN id % 999 END AS key"
    return spark.range(ROW_COUNT).selectExpr(
        "id", key_expr, "pmod(hash(id), 100) AS value"
    )


def count_hot_key_tasks(df):
    tasks_df = df.withColumn("task", F.spark_partition_id())
    return len(
        {
            partition_id
            for key, partition_id in values(tasks_df, "key", "task")
            if key == 0
        }
    )


def test_group_aggregates_match_window(skewed):
    actual_df = with_group_aggregates(skewed, ["key"], "id", total=F.sum("value"))
    expected_df = skewed.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key"))
    )
    assert values(actual_df, "id", "total") == values(expected_df, "id", "total")
    assert count_hot_key_tasks(actual_df) == 8


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_standard_join(spark, skewed, how):
    right_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (5, "c"), (None, "d"), (-1, "e")], "key long, name string"
    )
    actual_df = salted_join(skewed, right_df, ["key"], spread_by="id", how=how)
    assert values(actual_df, "id", "name") == values(
        skewed.join(right_df, "key", how), "id", "name"
    )
    assert count_hot_key_tasks(actual_df) >= 4


@pytest.mark.parametrize(("hot", "other"), ["ab", "ba"])
def test_joins_both_pair_endpoints_and_distributes_hot_key(spark, skewed, hot, other):
    pairs_df = skewed.selectExpr(f"key AS {hot}", f"id AS {other}")
    a_df, b_df = (
        spark.range(ROW_COUNT).selectExpr(
            f"id AS {endpoint}", f"hash(id, '{endpoint}') AS of_{endpoint}"
        )
        for endpoint in "ab"
    )
    actual_df = join_pair_endpoints(pairs_df, a_df, b_df)
    expected_df = pairs_df.join(a_df, "a").join(b_df, "b")
    assert values(actual_df, *expected_df.columns) == values(
        expected_df, *expected_df.columns
    )
    assert count_hot_key_tasks(actual_df.withColumnRenamed(hot, "key")) >= 4


def test_running_aggregates_match_ordered_window(skewed):
    df = skewed.fillna(-1)
    aggregates = {
        "before": RunningAggregate("sum", "value"),
        "after": RunningAggregate("max", "value", side="after"),
    }
    actual_df = with_running_aggregates(
        split_into_slices(df, ["key"], ["id"]), ["key"], ["id"], **aggregates
    )
    window_spec = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.withColumns(
        {
            "before": F.coalesce(F.sum("value").over(window_spec), F.lit(0)),
            "after": F.max("value").over(window_spec.orderBy(F.desc("id"))),
        }
    )
    assert values(actual_df, "id", *aggregates) == values(
        expected_df, "id", *aggregates
    )
    assert count_hot_key_tasks(actual_df) >= 3


def test_large_group_is_split_into_bounded_slices_with_correct_running_sum(spark):
    row_count = 20 * ROWS_PER_SLICE
    sliced_df = split_into_slices(
        spark.range(row_count).selectExpr(
            "0 AS key", f"id * 7919 % {row_count} AS place"
        ),
        ["key"],
        ["place"],
    )
    assert (
        max(values(sliced_df.groupBy(SLICE_COLUMN).count(), "count")) == ROWS_PER_SLICE
    )
    actual_df = with_running_aggregates(
        sliced_df, ["key"], ["place"], earlier=RunningAggregate("sum", F.lit(1))
    )
    assert actual_df.filter("earlier = place").count() == row_count


def test_row_numbers_are_contiguous_in_sort_order(skewed):
    actual = values(
        numbered(skewed, ["value", "id"], "number"), "value", "id", "number"
    )
    assert [row_number for *_, row_number in actual] == list(range(ROW_COUNT))


def test_cross_group_pairs_are_generated_once_per_bucket(spark):
    entries = [(entry_id, "large", max(entry_id, 590)) for entry_id in range(600)]
    entries += [
        (1, "one party", 590),
        (2, "one party", 590),
        (598, "small", 598),
        (599, "small", 599),
    ]
    df = spark.createDataFrame(entries, "id int, bucket string, party int")
    pairs_df = generate_cross_group_pairs(df, ["bucket"], "party")
    expected = [
        (a[0], b[0])
        for a, b in combinations(entries, 2)
        if a[1] == b[1] and a[2] != b[2]
    ]
    assert values(
        pairs_df.selectExpr("least(a.id, b.id) AS a", "greatest(a.id, b.id) AS b"),
        "a",
        "b",
    ) == sorted(expected)
