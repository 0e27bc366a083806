"""Candidate pair generation for buckets that may be very large."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobweave.operators.skew import (
    explode_salts,
    salt_bucket_count,
    with_group_aggregates,
)
from jobweave.sources.scratch import materialize

ENTRIES_PER_TILE = 250
BLOCK_ENTRIES = 8_000


def generate_cross_group_pairs(
    entries: DataFrame, bucket_cols: Sequence[str], party: str
) -> DataFrame:
    """Return pairs of entries in the same bucket but different groups, as structs `a` and `b`.

    Entries must have an `id`. The `party` column identifies groups whose entries need not be compared with each other.
    The group of a randomly chosen entry (the bucket's `host`) appears on only one side of the join, so a bucket
    dominated by one group is cheap and a single-group bucket is skipped. Large buckets are salted across tasks.
    """
    bucket_stats_df = with_group_aggregates(
        entries.withColumn("_party", F.xxhash64(party)),
        bucket_cols,
        "id",
        entries=F.count("*"),
        host=F.min_by("_party", F.xxhash64("id")),
        least_party=F.min("_party"),
        greatest_party=F.max("_party"),
    )
    multi_group_df = materialize(
        bucket_stats_df.filter("least_party < greatest_party").drop(
            "least_party", "greatest_party"
        )
    )
    num_salts = salt_bucket_count(entries, F.col("entries"), ENTRIES_PER_TILE)
    entry = F.struct(
        "_party", *(name for name in entries.columns if name not in bucket_cols)
    )
    left_df = multi_group_df.filter("_party != host").select(
        *bucket_cols, explode_salts(num_salts).alias("tile"), entry.alias("a")
    )
    right_df = multi_group_df.select(
        *bucket_cols,
        F.pmod(F.xxhash64("id"), num_salts).alias("tile"),
        entry.alias("b"),
        "host",
    )
    return (
        left_df.join(right_df, [*bucket_cols, "tile"])
        .filter("b._party = host OR a._party < b._party")
        .select("a", "b")
    )


def add_cross_group_scopes(entries: DataFrame) -> DataFrame:
    """Add `scopes`, an array of (scope, side), to materialized entries (id, party, bucket, entries, host).

    The `entries` column is the bucket size and `host` is one of its groups (`party` values). Two entries of a bucket
    from different groups are on different sides of exactly one scope. A small bucket is a single scope. A large one is
    split into blocks of about `BLOCK_ENTRIES`, with one scope per block pair unless both belong to the `host` group.
    """
    is_large = F.col("entries") > BLOCK_ENTRIES
    is_non_host = F.col("party") != F.col("host")
    bucket_scope = F.struct(
        F.xxhash64("bucket").alias("scope"), F.col("party").cast("long").alias("side")
    )
    large_buckets_df = with_group_aggregates(
        entries.filter(is_large), ["bucket"], "id", guests=F.count_if(is_non_host)
    )
    non_host_blocks = F.ceil(F.col("guests") / BLOCK_ENTRIES)
    host_blocks = F.ceil((F.col("entries") - F.col("guests")) / BLOCK_ENTRIES)
    id_hash = F.xxhash64("id")
    block = F.when(is_non_host, F.pmod(id_hash, non_host_blocks)).otherwise(
        non_host_blocks + F.pmod(id_hash, host_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0).cast("long"),
        non_host_blocks + F.when(is_non_host, host_blocks).otherwise(0) - 1,
    )

    def build_pair_scope(other_block: Column) -> Column:
        scope = F.xxhash64(
            "bucket", F.least(block, other_block), F.greatest(block, other_block)
        )
        return F.struct(
            scope.alias("scope"),
            F.when(block == other_block, F.col("party")).otherwise(block).alias("side"),
        )

    split_buckets_df = (
        large_buckets_df.filter("guests > 0")
        .withColumn("scopes", F.transform(paired_blocks, build_pair_scope))
        .drop("guests")
    )
    return (
        entries.filter(~is_large)
        .withColumn("scopes", F.array(bucket_scope))
        .union(split_buckets_df)
    )
