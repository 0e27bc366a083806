"""Group aggregates and joins for skewed data, where a single key may account for a large share of all rows.

Adaptive query execution does not split skewed partitions for windows or for joins with a freshly aggregated side.
Both operators therefore detect the largest groups with a pre-aggregated count and salt only those.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A group is salted if it has at least HOT_GROUP_ROWS rows and is among the MAX_HOT_GROUPS largest. The latter
# caps the broadcast size; any group beyond the cap has under 1/4096 of the rows and is processed without salting.
HOT_GROUP_ROWS = 1_000
MAX_HOT_GROUPS = 4_096


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], spread_by: str, **aggregates: Column
) -> DataFrame:
    """Add each group's `aggregates` to its rows, equivalent to a window partitioned by `keys`.

    Hot groups get their aggregates from a broadcast join and are salted by the `spread_by` column, which should
    vary within a group. `rows` is scanned twice.
    """
    hot_groups = _find_hot_groups(
        rows,
        keys,
        [aggregate.alias(f"_total_{name}") for name, aggregate in aggregates.items()],
    )
    is_hot = F.col("_hot_rows").isNotNull()
    group_window = Window.partitionBy(*keys, F.when(is_hot, F.xxhash64(spread_by)))
    return _flag_hot_rows(rows, hot_groups, keys).select(
        *rows.columns,
        *(
            F.when(is_hot, F.col(f"_total_{name}"))
            .otherwise(aggregates[name].over(group_window))
            .alias(name)
            for name in aggregates
        ),
    )


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join where `rows` may be heavily skewed on the join keys.

    Rows with a hot key are salted with a hash of the `spread_by` column, and the matching rows in `other` are
    replicated for every salt value. `rows` is scanned twice.
    """
    return _join_with_salt(
        _find_hot_groups(rows, keys, []), rows, other, keys, spread_by, how
    )


def join_pair_endpoints(
    pairs: DataFrame, lookup_a: DataFrame, lookup_b: DataFrame
) -> DataFrame:
    """Join pairs (a, b) to one table on `a` and another on `b`, where a single endpoint may appear in most pairs.

    Hot keys for both sides are counted on the unjoined `pairs`, which is scanned three times.
    """
    joined = _join_with_salt(
        _find_hot_groups(pairs, ["a"], []), pairs, lookup_a, ["a"], "b", "inner"
    )
    return _join_with_salt(
        _find_hot_groups(pairs, ["b"], []), joined, lookup_b, ["b"], "a", "inner"
    )


def _join_with_salt(
    hot_groups: DataFrame,
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str,
) -> DataFrame:
    num_salts = F.coalesce(
        salt_bucket_count(rows, F.col("_hot_rows"), HOT_GROUP_ROWS), F.lit(1)
    )
    salted = _flag_hot_rows(rows, hot_groups, keys).select(
        *rows.columns, F.pmod(F.xxhash64(spread_by), num_salts).alias("_salt")
    )
    replicated = _flag_hot_rows(other, hot_groups, keys).select(
        *other.columns, explode_salts(num_salts).alias("_salt")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def salt_bucket_count(rows: DataFrame, group_size: Column, bucket_size: int) -> Column:
    """Return how many salt buckets of `bucket_size` rows a group needs, capped at the shuffle partition count."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return F.when(group_size > bucket_size * num_partitions, num_partitions).otherwise(
        F.ceil(group_size / bucket_size)
    )


def explode_salts(num_salts: Column) -> Column:
    """Generate one row per salt value, from 0 to `num_salts` - 1."""
    return F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))


def _find_hot_groups(
    rows: DataFrame, keys: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    key_aliases = [f"_hot_key_{index}" for index in range(len(keys))]
    group_stats = rows.groupBy(
        [F.col(key).alias(name) for key, name in zip(keys, key_aliases)]
    ).agg(F.count("*").alias("_hot_rows"), *aggregates)
    hot_groups = group_stats.filter(f"_hot_rows >= {HOT_GROUP_ROWS}").orderBy(
        F.desc("_hot_rows"), *key_aliases
    )
    return F.broadcast(hot_groups.limit(MAX_HOT_GROUPS))


def _flag_hot_rows(
    rows: DataFrame, hot_groups: DataFrame, keys: Sequence[str]
) -> DataFrame:
    join_condition = reduce(
        and_, (F.expr(f"{key} <=> _hot_key_{index}") for index, key in enumerate(keys))
    )
    return rows.join(hot_groups, join_condition, "left")
