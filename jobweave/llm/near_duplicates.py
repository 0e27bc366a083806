"""Near-duplicate detection using fast similarity sketches, LSH banding and exact Jaccard verification.

1. Sketch every text, and collapse texts with identical shingle sets into one node.
2. Collect nodes that share LSH buckets into candidate groups, without enumerating pairs.
3. Partition each group into tiles of bounded size, replicating its most central node to every tile. Each task
   compares a tile's full shingle sets and returns a spanning forest, so a near-duplicate cluster takes linear work.
4. If a multi-tile group is still disconnected, compare the nodes outside its main component against all its
   tiles, skipping nodes with too many exclusive shingles to reach the threshold.
"""

from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobweave.llm.documents import map_chunks, ordinal, select_texts
from jobweave.llm.kernels.arrays import (
    counts_to_offsets,
    matrix_to_lists,
    spanning_edges,
)
from jobweave.llm.kernels.sketches import Shingler
from jobweave.llm.stages import settle
from jobweave.operators.components import connected_components
from jobweave.operators.skew import explode_salts, salted_join, with_group_aggregates
from jobweave.sources.scratch import materialize

# The probability that LSH banding misses a pair exactly at the threshold; it drops sharply at higher similarity.
MISS_PROBABILITY = 1e-6

# Composite key that identifies a row even with duplicate or null ids. Rows that match on both columns are duplicates.
_ROW_KEY = ["ordinal", "variant"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling, similarity threshold, LSH and tiling settings for near-duplicate detection."""

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    band_size: int = 4
    tile_rows: int = 256
    tile_shingles: int = 250_000

    def shared_bands(self) -> int:
        """Return the minimum number of bands a pair at the threshold shares, with confidence `1 - MISS_PROBABILITY`."""
        match_prob = (self.percent / 100) ** self.band_size
        cumulative_prob = 0.0
        for count in range(self.bands + 1):
            cumulative_prob += (
                comb(self.bands, count)
                * match_prob**count
                * (1 - match_prob) ** (self.bands - count)
            )
            if cumulative_prob > MISS_PROBABILITY:
                break
        if count == 0:
            raise ValueError(
                f"a threshold of {self.percent}% needs more or smaller bands"
            )
        return count


def find_near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one (doc_id, n_shingles, component_id, kept) row per input row.

    `component_id` is the minimum doc_id in the connected component of similar texts, and `kept` is true when it
    equals the row's doc_id. Null texts and texts with no words match nothing. Rows that share a doc_id are each
    matched on their own text. Null doc_ids sort last. Texts are not truncated, and other columns are ignored.
    """
    return _with_group_representative(documents, config).selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "first.doc_id <=> doc_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with the minimum doc_id, per `find_near_duplicate_groups` group, preserving all columns."""
    groups = _with_group_representative(documents, config)
    keys_to_keep = settle(
        groups.filter("ordinal = first.ordinal AND variant = first.variant")
        .select(*_ROW_KEY)
        .distinct()
    )
    return (
        _deduplicate_rows(documents)
        .join(keys_to_keep, _ROW_KEY, "left_semi")
        .select("row.*")
    )


def _with_group_representative(
    documents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each row's keys and shingle count, with the keys of its group's representative row in `first`."""
    texts = select_texts(documents)
    row_keys = F.struct(*_ROW_KEY, "doc_id")
    sketches = materialize(_compute_sketches(texts, config))
    nodes = settle(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(F.min(row_keys).alias("first"), F.any_value("buckets").alias("buckets"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = _build_candidate_groups(nodes, config).join(
        _deduplicate_rows(texts), _ROW_KEY
    )
    components = _find_components(
        settle(members.withColumn("text", F.col("row.text")).drop("row", *_ROW_KEY)),
        config,
    )
    matched_nodes = materialize(
        nodes.join(components, "node").select("digest", "component", "first")
    )
    representatives = with_group_aggregates(
        matched_nodes, ["component"], "digest", of_group=F.min("first")
    ).select("digest", "of_group")
    by_digest = nodes.join(representatives, "digest", "left").select(
        "digest", F.coalesce("of_group", "first").alias("first")
    )
    rows = salted_join(
        sketches.drop("buckets"), by_digest, ["digest"], spread_by="serial", how="left"
    )
    return rows.withColumn("first", F.coalesce("first", row_keys))


def _row_key() -> list[Column]:
    return [ordinal().alias("ordinal"), F.xxhash64("text").alias("variant")]


def _deduplicate_rows(documents: DataFrame) -> DataFrame:
    """Return one full `row` struct per row key. Tasks deduplicate locally before the shuffle."""
    tiebreaker = F.struct("*", F.lit(0)).dropFields("text").cast("string")
    keyed = documents.select(
        *_row_key(), F.struct("*").alias("row"), tiebreaker.alias("others")
    )
    row_number = F.row_number().over(Window.partitionBy(*_ROW_KEY).orderBy("others"))
    return (
        keyed.withColumn("copy", row_number).filter("copy = 1").select(*_ROW_KEY, "row")
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    shingler = Shingler(config.shingle_words)

    def sketch_batch(batch: pa.RecordBatch) -> list:
        shingle_sets = shingler(batch["text"])
        buckets = matrix_to_lists(shingle_sets.buckets(config.bands, config.band_size))
        return [
            batch["doc_id"],
            batch["ordinal"],
            batch["variant"],
            shingle_sets.sizes,
            shingle_sets.digests(),
            buckets,
        ]

    schema = "doc_id long, ordinal long, variant long, n_shingles long, digest binary, buckets array<long>"
    sketches = map_chunks(texts.select("*", *_row_key()), sketch_batch, schema)
    return sketches.withColumn("serial", F.monotonically_increasing_id())


def _build_candidate_groups(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign nodes to candidate groups so that nodes sharing enough buckets also share a group.

    Such a pair's smallest shared bucket sorts before its other shared buckets, so each node can skip its largest
    buckets, which come from boilerplate, without losing a pair. Each bucket is labelled with its minimum node id,
    then with that node's minimum neighbour, so the many buckets of one cluster collapse into a single group.
    """
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    collisions = with_group_aggregates(
        entries, ["bucket"], "node", crowd=F.count("*"), pivot=F.min("node")
    ).filter("crowd > 1")
    pivots_by_bucket_size = F.sort_array(
        F.collect_list(F.struct("crowd", "bucket", "pivot"))
    )["pivot"]
    prefix_length = F.greatest(
        F.count("*") - (config.shared_bands() - 1), F.lit(0)
    ).cast("int")
    neighbours = settle(
        collisions.groupBy("node").agg(
            F.array_distinct(F.slice(pivots_by_bucket_size, 1, prefix_length)).alias(
                "pivots"
            ),
            F.min("pivot").alias("least"),
            F.sum("crowd").alias("centrality"),
        )
    )
    by_pivot = neighbours.select(
        "node", "centrality", F.explode("pivots").alias("pivot")
    )
    grouped = salted_join(
        by_pivot,
        neighbours.selectExpr("node AS pivot", "least AS group"),
        ["pivot"],
        "node",
    )
    node_metadata = nodes.select("node", "n_shingles", "first.ordinal", "first.variant")
    members = materialize(grouped.drop("pivot").distinct().join(node_metadata, "node"))
    with_group_stats = with_group_aggregates(
        members,
        ["group"],
        "node",
        members=F.count("*"),
        load=F.sum(_tile_weight(config)),
        centre=F.max_by("node", F.struct("centrality", "node")),
    )
    return with_group_stats.filter("members > 1").withColumn(
        "tiles", F.ceil(F.col("load") / config.tile_shingles)
    )


def _find_components(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the connected components (node, component) formed by verified matches within candidate groups."""
    hashed_tile = F.array(F.pmod(F.xxhash64("node"), "tiles"))
    tiles = F.when(
        F.expr("node = centre"), F.expr("sequence(0L, tiles - 1)")
    ).otherwise(hashed_tile)
    intra_tile_edges = _verified(members.withColumn("task", F.explode(tiles)), config)
    components = connected_components(intra_tile_edges)
    multi_tile_members = members.filter("tiles > 1")
    if multi_tile_members.isEmpty():
        return components
    components = materialize(components)
    cross_tile_edges = _verified(
        _build_tile_pairs(multi_tile_members, components, config), config
    )
    return connected_components(components.toDF("a", "b").union(cross_tile_edges))


def _build_tile_pairs(
    members: DataFrame, components: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Pair each tile of unmatched members (those outside the central node's component) with every tile in its group."""
    member_stats = materialize(
        members.select("group", "node", "centre", "n_shingles")
        .join(components, "node", "left")
        .join(_count_exclusive_shingles(members, config), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
        .withColumn("shareable", F.expr("n_shingles - coalesce(private, 0)"))
    )
    percent = config.percent
    can_match = F.expr(f"shareable * 100 >= n_shingles * {percent}")
    with_group_stats = with_group_aggregates(
        member_stats,
        ["group"],
        "node",
        main=F.max(F.when(F.expr("node = centre"), F.col("component"))),
        smallest=F.min(F.when(can_match, F.col("n_shingles"))),
    )
    can_match_smallest = F.expr(
        f"shareable * {100 + percent} >= (n_shingles + smallest) * {percent}"
    )
    candidates = materialize(with_group_stats.filter(can_match & can_match_smallest))
    is_unmatched = F.expr("component != main")
    with_loads = with_group_aggregates(
        candidates,
        ["group"],
        "node",
        stray_load=F.sum(F.when(is_unmatched, _tile_weight(config)).otherwise(0)),
        main_load=F.sum(F.when(is_unmatched, 0).otherwise(_tile_weight(config))),
    ).filter("stray_load > 0")
    unmatched_tiles, main_tiles = (
        F.ceil(F.col(load) / config.tile_shingles)
        for load in ("stray_load", "main_load")
    )
    node_hash = F.xxhash64("node")
    tile_assignments = with_loads.select(
        "group",
        "node",
        F.when(is_unmatched, F.pmod(node_hash, unmatched_tiles))
        .otherwise(unmatched_tiles + F.pmod(node_hash, main_tiles))
        .alias("tile"),
        F.when(is_unmatched, unmatched_tiles + main_tiles)
        .otherwise(unmatched_tiles)
        .alias("partners"),
    )
    return (
        tile_assignments.join(
            members.select("group", "node", "text"), ["group", "node"]
        )
        .withColumn("partner", explode_salts(F.col("partners")))
        .withColumn("task", F.sort_array(F.array("tile", "partner")))
    )


def _count_exclusive_shingles(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Count each node's shingles that occur in no other node in `members`."""
    shingler = Shingler(config.shingle_words)

    def compute_node_ranges(batch: pa.RecordBatch) -> list:
        shingles, counts, row_indices = shingler(batch["text"]).holders()
        nodes = batch["node"].to_numpy()[row_indices]
        starts = counts_to_offsets(counts)[:-1]
        return [
            shingles.view(np.int64),
            np.minimum.reduceat(nodes, starts),
            np.maximum.reduceat(nodes, starts),
        ]

    partitioned = (
        members.select("group", "node", "text")
        .repartitionByRange("group", "node")
        .sortWithinPartitions("group")
    )
    partial_ranges = map_chunks(
        partitioned, compute_node_ranges, "shingle long, least long, greatest long"
    )
    node_ranges = partial_ranges.groupBy("shingle").agg(
        F.min("least").alias("node"), F.max("greatest").alias("greatest")
    )
    return (
        node_ranges.filter("node = greatest")
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )


def _tile_weight(config: SimilarityConfig) -> Column:
    """Return a member's share of the `tile_shingles` budget, with a minimum so that rows per tile are bounded too."""
    min_weight = max(config.tile_shingles // config.tile_rows, 1)
    return F.least(
        F.greatest("n_shingles", F.lit(min_weight)), F.lit(config.tile_shingles)
    )


def _verified(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compare each task's members by exact Jaccard similarity and return a spanning forest of the matches as (a, b)."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        # Most tiles have only two or three texts, too few to benefit from a word cache shared across tiles.
        shingle_sets = Shingler(config.shingle_words)(tile["text"].combine_chunks())
        return spanning_edges(
            tile["node"].to_numpy(), *shingle_sets.similar_pairs(config.percent)
        )

    tasks = members.select("group", "task", "node", "text").groupBy("group", "task")
    return tasks.applyInArrow(verify_tile, "a long, b long")
