"""Group rows into connected components by token set similarity, for scopes of any size.

Nearly all scopes are small. A single shuffle sends each of them to one task, which computes its groups with NumPy.
A scope with more than `MAX_IN_TASK_SCOPE_ROWS` rows is never sent to a single task: it uses the distributed
`SetSimilarityJoin`, which shuffles every token but produces the same groups.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from jobweave.operators.kernels import similar_within_scopes
from jobweave.operators.set_similarity import (
    SET_COLUMNS,
    SetSimilarityJoin,
    get_distinct_sets,
    with_set_id,
)
from jobweave.operators.skew import salted_join, with_group_aggregates
from jobweave.sources.scratch import materialize

MAX_IN_TASK_SCOPE_ROWS = 10_000


def with_similarity_groups(
    rows: DataFrame, key: str, percent: int, scope_rows: int = MAX_IN_TASK_SCOPE_ROWS
) -> DataFrame:
    """Replace the scope, kind and tokens columns (see `SetSimilarityJoin`) with `group` and `members`.

    `key` is a unique column, `group` is its minimum value in the row's group and `members` is the group size.
    Rows may have identical sets. A row without tokens forms a singleton group.
    """
    materialized = materialize(rows)
    large_scopes = (
        materialized.groupBy("scope")
        .count()
        .filter(F.col("count") > scope_rows)
        .select("scope")
    )
    if large_scopes.isEmpty():
        return _group_within_partitions(materialized, key, percent)
    # Materializing gives Spark the size statistics it needs to decide whether to broadcast these scopes.
    large_scopes = materialize(large_scopes)
    small_scope_groups = _group_within_partitions(
        materialized.join(large_scopes, "scope", "left_anti"), key, percent
    )
    return small_scope_groups.unionByName(
        _group_via_similarity_join(
            materialized.join(large_scopes, "scope", "left_semi"), key, percent
        )
    )


def _group_within_partitions(rows: DataFrame, key: str, percent: int) -> DataFrame:
    passthrough_schema = StructType(
        [field for field in rows.schema if field.name not in SET_COLUMNS]
    )
    output_schema = passthrough_schema.add("group", rows.schema[key].dataType).add(
        "members", LongType()
    )
    by_scope = rows.repartition("scope").sortWithinPartitions("scope", key)
    return by_scope.mapInArrow(
        partial(similar_within_scopes, key, percent), output_schema
    )


def _group_via_similarity_join(rows: DataFrame, key: str, percent: int) -> DataFrame:
    keyed_rows = materialize(with_set_id(rows, key))
    set_groups = (
        SetSimilarityJoin(get_distinct_sets(keyed_rows), percent)
        .groups()
        .toDF("set_id", "link")
    )
    labeled_rows = salted_join(
        keyed_rows.drop(*SET_COLUMNS), set_groups, ["set_id"], spread_by=key, how="left"
    )
    labeled_rows = materialize(
        labeled_rows.withColumn("link", F.coalesce("link", "set_id")).drop("set_id")
    )
    return with_group_aggregates(
        labeled_rows, ["link"], key, group=F.min(key), members=F.count("*")
    ).drop("link")
