"""Near-duplicate embedding detection using robust-pruned proximity graphs over overlapping cluster shards.

1. Deduplicate identical vectors into nodes and assign each node to its nearest shards. A shard is a pair of centroids,
   one per half of the vector, so thousands of centroids can define millions of shards. The overlap (shards per node)
   grows with the shard count, so that pairs right at the similarity threshold are still colocated.
2. Build a graph for each block of a shard, then merge each node's adjacency lists across its shards.
3. For each node, search the merged graph in every block of its shards and verify the candidates in double precision.
   Tasks return counts and spanning forests, never pairs. A pair is counted only in the first shard its nodes share.
4. Audit recall by comparing a sample of nodes with all nodes. If it is too low, retry with a larger overlap and beam.
   Pairs, small clusters and large clusters are audited separately, as large ones are easy to find and mask missed pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobweave.llm.kernels.arrays import matrix_to_lists, lists_to_matrix
from jobweave.llm.kernels.vector_graph import (
    NO_NODE,
    Graph,
    build_adjacency_lists,
    fit_centroids,
    l2_normalize,
)
from jobweave.llm.stages import hash_sample, settle, uniform_draw
from jobweave.operators.components import connected_components
from jobweave.operators.kernels import union_components
from jobweave.operators.skew import explode_salts, salted_join, with_group_aggregates
from jobweave.sources.scratch import materialize

MAX_ATTEMPTS = 4
# The overlap grows from MIN_OVERLAP until MIN_COLOCATION_RATE of the trial pairs at the threshold share a shard.
MIN_OVERLAP = 6
MIN_COLOCATION_RATE = 0.99
# Audit every vec_id divisible by AUDIT_STEP, then sample more nodes until MIN_AUDITED_PAIRS have exactly one link.
AUDIT_STEP = 100
MIN_AUDITED_PAIRS = 100

_SHARD_KEY = ["dimensions", "shard"]
_ROWS_PER_BATCH = 1_024
_AUDITED_AT_ONCE = 8_192
_TRIAL_PAIRS = 2_048
# Prevents single-precision rounding from dropping a pair right at the threshold before it is verified.
_ROUNDING_TOLERANCE = 1e-5


class RecallTooLow(RuntimeError):
    """Raised when every attempt fails the recall audit, rather than returning results known to be incomplete."""


@dataclass(frozen=True)
class IndexSettings:
    """Index and recall audit settings. If `overlap` is None, its initial value is estimated from the shard count.

    `sample_rows` caps the number of vectors used to fit the centroids. The audit starts with about `audit_rows`
    sampled nodes in addition to those selected by vec_id.
    """

    overlap: int | None = None
    beam: int = 16
    block_rows: int = 2_048
    sample_rows: int = 16_384
    audit_rows: int = 2_000
    min_recall: float = 0.95
    seed: int = 0


def find_similar_vector_groups(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return one row (vec_id, n_links, component_id, kept, audited_recall) per input row (vec_id, embedding).

    `n_links` counts the other rows found with a cosine similarity of at least `min_cosine`. `component_id` is the
    smallest vec_id in the connected component, and `kept` is true if that is the row's own vec_id. `audited_recall`
    is the lowest mean recall among the audited nodes, bucketed by their true link count.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links. Vectors of different
    lengths are never linked. Duplicate rows link to each other. A null vec_id sorts last. Other columns are
    ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    valid_embedding = F.when(
        is_finite & F.exists(vector, lambda value: value != 0), F.col("embedding")
    )
    cleaned_df = embeddings.select(
        F.col("vec_id").cast("long"), valid_embedding.alias("embedding")
    )
    dedup_key = F.when(
        F.isnotnull("embedding"),
        F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")),
    )
    agg_exprs = map(
        F.expr,
        [
            "any_value(embedding) AS embedding",
            "count(*) AS copies",
            "min(vec_id) AS least_id",
        ],
    )
    nodes = settle(
        cleaned_df.filter("embedding IS NOT NULL")
        .groupBy(dedup_key.alias("key"))
        .agg(
            *agg_exprs,
            F.bool_or(F.col("vec_id") % AUDIT_STEP == 0).alias("is_always_audited"),
        )
        .selectExpr("*", "size(embedding) AS dimensions", "xxhash64(key) AS draw")
        .withColumn("node", F.monotonically_increasing_id())
    )
    results_df, recall = _search_with_recall_audit(nodes, min_cosine, settings)
    components = connected_components(
        results_df.filter("node != root").selectExpr("node AS a", "root AS b")
    )
    link_counts_df = materialize(
        nodes.select("key", "node", "copies", "least_id")
        .join(
            results_df.groupBy("node").agg(F.sum("rows").alias("rows")), "node", "left"
        )
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
        .selectExpr(
            "key", "least_id", "component", "coalesce(rows, 0) + copies - 1 AS n_links"
        )
    )
    groups_df = with_group_aggregates(
        link_counts_df, ["component"], "key", component_id=F.min("least_id")
    )
    keyed_df = materialize(
        cleaned_df.select(
            "vec_id",
            dedup_key.alias("key"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    component_id = F.coalesce("component_id", "vec_id")
    return salted_join(
        keyed_df, groups_df, ["key"], spread_by="serial", how="left"
    ).select(
        "vec_id",
        F.expr("coalesce(n_links, 0) AS n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(recall).alias("audited_recall"),
    )


def _search_with_recall_audit(
    nodes: DataFrame, min_cosine: float, settings: IndexSettings
) -> tuple[DataFrame, float]:
    """Retry the search until it passes the audit, and return the results with their lowest per-bucket recall."""
    count = nodes.count()
    vectors = nodes.select("embedding")
    ground_truth_df = _compute_ground_truth(nodes, count, min_cosine, settings)
    sample = hash_sample(vectors, settings.sample_rows, settings.seed)[
        "embedding"
    ].combine_chunks()
    if settings.overlap is None:
        trials = hash_sample(vectors, _TRIAL_PAIRS, settings.seed + 2)[
            "embedding"
        ].combine_chunks()
        settings = replace(
            settings,
            overlap=_estimate_initial_overlap(
                sample, trials, count, min_cosine, settings
            ),
        )
    for _ in range(MAX_ATTEMPTS):
        sharded_df = _assign_shards(
            nodes, _fit_shard_centroids(sample, count, settings), settings
        )
        results_df = settle(_search_shards(sharded_df, min_cosine, settings.beam))
        recall = _lowest_recall(ground_truth_df, results_df)
        if recall >= settings.min_recall:
            return results_df, recall
        settings = replace(
            settings, overlap=2 * settings.overlap, beam=2 * settings.beam
        )
    raise RecallTooLow(
        f"the index found {recall:.1%} of a class of audited links after {MAX_ATTEMPTS} attempts"
    )


def _lowest_recall(ground_truth_df: DataFrame, results_df: DataFrame) -> float:
    """Bucket nodes by true link count (1, up to 16, up to 256, and so on) and return the lowest mean recall."""
    audited_df = (
        ground_truth_df.join(results_df, "node", "left")
        .groupBy("node", "true_links")
        .agg(F.sum("links").alias("links"))
    )
    degree_buckets = audited_df.groupBy(F.ceil(F.log2("true_links") / 4))
    recalls = degree_buckets.agg(
        F.expr("avg(least(coalesce(links, 0) / true_links, 1)) AS recall")
    ).collect()
    # The ground truth is empty only if all nodes were compared, in which case there are no links to miss.
    return min((row.recall for row in recalls), default=1.0)


def _fit_shard_centroids(
    sample: pa.Array, count: int, settings: IndexSettings
) -> list[np.ndarray]:
    """Fit the centroids that partition `count` nodes into shards, one set per vector half."""
    # Target half a block per shard so that few need a second block. Small inputs use a single shard.
    num_centroids = (
        ceil(sqrt(2 * count * settings.overlap / settings.block_rows))
        if count > settings.block_rows
        else 1
    )
    half_dim = ceil((pc.max(sample.value_lengths()).as_py() or 1) / 2)
    return [
        fit_centroids(l2_normalize(half), num_centroids, refinements=5)
        for half in _split_vectors(sample, half_dim)
    ]


def _estimate_initial_overlap(
    sample: pa.Array,
    trials: pa.Array,
    count: int,
    min_cosine: float,
    settings: IndexSettings,
) -> int:
    """Estimate the overlap needed to colocate nearly all pairs at the threshold when sharding `count` nodes."""
    overlap = MIN_OVERLAP
    while count > settings.block_rows:
        centroids = _fit_shard_centroids(
            sample, count, replace(settings, overlap=overlap)
        )
        if (
            _estimate_colocation_rate(
                trials, centroids, overlap, min_cosine, settings.seed
            )
            >= MIN_COLOCATION_RATE
        ):
            break
        overlap += overlap // 4
    return overlap


def _estimate_colocation_rate(
    trials: pa.Array,
    centroids: list[np.ndarray],
    overlap: int,
    min_cosine: float,
    seed: int,
) -> float:
    """Return the fraction of `trials` sharing a shard with a random vector at `min_cosine`. Near-duplicates count once."""
    vectors = np.hstack(_split_vectors(trials, centroids[0].shape[1]))
    vectors = vectors[~np.triu(vectors @ vectors.T >= min_cosine, 1).any(axis=0)]
    noise = np.random.default_rng(seed % 2**64).standard_normal(vectors.shape)
    noise = l2_normalize(noise - vectors * (noise * vectors).sum(axis=1, keepdims=True))
    perturbed = min_cosine * vectors + sqrt(max(1 - min_cosine**2, 0)) * noise
    shards, perturbed_shards = (
        _nearest_shards(np.hsplit(matrix, 2), centroids, overlap)
        for matrix in (vectors, perturbed)
    )
    return (shards[:, :, None] == perturbed_shards[:, None]).any(axis=(1, 2)).mean()


def _assign_shards(
    nodes: DataFrame, centroids: list[np.ndarray], settings: IndexSettings
) -> DataFrame:
    """Return one row per node and shard, with the node's `shards`, the shard's number of `blocks`, and the `block`."""
    half_dim = centroids[0].shape[1]
    centroids_bc = nodes.sparkSession.sparkContext.broadcast(centroids)

    def add_shard_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _limit_batch_size(batches):
            shards = _nearest_shards(
                _split_vectors(batch["embedding"], half_dim),
                centroids_bc.value,
                settings.overlap,
            )
            yield batch.append_column("shards", matrix_to_lists(shards))

    members = nodes.select("node", "draw", "copies", "dimensions", "embedding")
    assigned_df = members.mapInArrow(
        add_shard_ids, f"{members.schema.toDDL()}, shards array<long>"
    )
    exploded_df = materialize(assigned_df).withColumn("shard", F.explode("shards"))
    counted_df = with_group_aggregates(
        exploded_df, _SHARD_KEY, "node", shard_rows=F.count("*")
    )
    num_blocks = F.ceil(F.col("shard_rows") / settings.block_rows)
    return settle(
        counted_df.withColumns(
            {"blocks": num_blocks, "block": F.pmod("draw", num_blocks)}
        ).drop("shard_rows")
    )


def _search_shards(sharded_df: DataFrame, min_cosine: float, beam: int) -> DataFrame:
    """Return, per task and linked node, its counts of linked nodes (`links`) and `rows`, and its local `root`."""
    radius = 1 - min_cosine + _ROUNDING_TOLERANCE

    def build_graph(block: pa.Table) -> pa.Table:
        block = block.sort_by("draw")
        graph = Graph(l2_normalize(lists_to_matrix(block["embedding"])), radius, beam)
        nodes = block["node"].to_numpy()
        graph.build()
        return pa.table(
            {
                "node": nodes,
                "neighbours": [nodes[row[row != NO_NODE]] for row in graph.neighbours],
            }
        )

    def search_graph(members: pa.Table) -> pa.Table:
        return _search_block_pair(members.sort_by("draw"), min_cosine, radius, beam)

    blocks = sharded_df.select(
        *_SHARD_KEY, "block", "node", "draw", "embedding"
    ).groupBy(*_SHARD_KEY, "block")
    adjacency_df = blocks.applyInArrow(build_graph, "node long, neighbours array<long>")
    merged_neighbours = F.sort_array(
        F.array_distinct(F.flatten(F.collect_list("neighbours")))
    )
    graph_df = adjacency_df.groupBy("node").agg(merged_neighbours.alias("neighbours"))
    replicated_df = sharded_df.join(graph_df, "node").withColumn(
        "partner", explode_salts(F.col("blocks"))
    )
    block_pairs = replicated_df.withColumn(
        "task", F.sort_array(F.array("block", "partner"))
    ).groupBy(*_SHARD_KEY, "task")
    return block_pairs.applyInArrow(
        search_graph, "node long, links long, rows long, root long"
    )


def _search_block_pair(
    members: pa.Table, min_cosine: float, radius: float, beam: int
) -> pa.Table:
    """Query the graph of one block with the nodes of another block, or of the same block."""
    nodes, copies, block, partner = (
        members[name].to_numpy() for name in ("node", "copies", "block", "partner")
    )
    query_idx = np.flatnonzero(block <= partner)
    target_idx = np.flatnonzero(block >= partner)
    a = b = np.zeros(0, np.int64)
    if len(query_idx) and len(target_idx):
        vectors = l2_normalize(lists_to_matrix(members["embedding"]))
        adjacency = members["neighbours"].combine_chunks()
        positions = pc.index_in(adjacency.flatten(), pa.array(nodes[target_idx]))
        sources = (
            pc.list_parent_indices(adjacency).filter(positions.is_valid()).to_numpy()
        )
        neighbours = build_adjacency_lists(
            sources, positions.drop_null().to_numpy(), len(nodes)
        )
        graph = Graph(vectors[target_idx], radius, beam)
        graph.neighbours = neighbours[target_idx]
        is_candidate = graph.within_radius(vectors[query_idx], neighbours[query_idx])
        if block[0] == partner[0]:
            is_candidate = np.triu(is_candidate | is_candidate.T, 1)
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        query_idx = query_idx[rows]
        target_idx = target_idx[columns]
        is_link = is_candidate[np.ix_(rows, columns)] & (
            vectors[query_idx] @ vectors[target_idx].T >= min_cosine
        )
        shards = lists_to_matrix(members["shards"])
        for earlier_shard in np.unique(
            shards[target_idx][shards[target_idx] < members["shard"][0].as_py()]
        ):
            is_link[(shards[query_idx] == earlier_shard).any(axis=1)] &= (
                shards[target_idx] != earlier_shard
            ).all(axis=1)
        rows, columns = np.nonzero(is_link)
        a, b = query_idx[rows], target_idx[columns]
    src = np.concatenate([a, b])
    dst = np.concatenate([b, a])
    link_counts = np.bincount(src, minlength=len(nodes))
    rows = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
    roots = nodes[union_components(np.arange(len(nodes)), a, b)]
    return pa.table(
        {"node": nodes, "links": link_counts, "rows": rows, "root": roots}
    ).filter(link_counts > 0)


def _compute_ground_truth(
    nodes: DataFrame, count: int, min_cosine: float, settings: IndexSettings
) -> DataFrame:
    """Return (node, true_links) for audited nodes with at least one link. If pairs are very rare, audit all nodes."""
    sample_key = F.when(F.col("is_always_audited"), 0.0).otherwise(
        uniform_draw(settings.seed + 1, "draw")
    )
    count_dfs = []
    num_pairs = 0
    prev_fraction = 0.0
    fraction = max(settings.audit_rows, 1) / max(count, 1)
    while num_pairs < MIN_AUDITED_PAIRS and prev_fraction < 1:
        sample_df = nodes.filter(
            (sample_key >= prev_fraction) & (sample_key < fraction)
        )
        num_blocks = sample_df.count() // _AUDITED_AT_ONCE + 1
        for block in range(num_blocks):
            count_dfs.append(
                _count_true_links(
                    sample_df.filter(F.pmod("draw", F.lit(num_blocks)) == block),
                    nodes,
                    min_cosine,
                )
            )
            num_pairs += count_dfs[-1].filter("true_links = 1").count()
        prev_fraction, fraction = fraction, 4 * fraction
    return materialize(reduce(DataFrame.union, count_dfs))


def _count_true_links(
    block: DataFrame, nodes: DataFrame, min_cosine: float
) -> DataFrame:
    """Compare `block` with all nodes by brute force, and return (node, true_links) for its nodes that have links."""
    block_bc = nodes.sparkSession.sparkContext.broadcast(
        block.select("node", "dimensions", "embedding").toArrow()
    )

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dims = block_bc.value["dimensions"].to_numpy()
        matches = np.zeros(len(block_bc.value), np.int64)
        embeddings = block_bc.value["embedding"]
        queries = {
            dim: l2_normalize(lists_to_matrix(embeddings.filter(dims == dim)))
            for dim in set(dims)
        }
        for table in map(pa.table, _limit_batch_size(batches)):
            for dim in queries.keys() & set(table["dimensions"].to_numpy()):
                vectors = l2_normalize(
                    lists_to_matrix(
                        table["embedding"].filter(table["dimensions"].to_numpy() == dim)
                    )
                )
                matches[dims == dim] += np.count_nonzero(
                    queries[dim] @ vectors.T >= min_cosine, axis=1
                )
        yield pa.record_batch(
            {"node": block_bc.value["node"].to_numpy(), "matches": matches}
        ).filter(matches > 0)

    matches = nodes.select("dimensions", "embedding").mapInArrow(
        count_matches, "node long, matches long"
    )
    link_counts_df = matches.groupBy("node").agg(
        (F.sum("matches") - 1).alias("true_links")
    )
    linked_df = materialize(link_counts_df.filter("true_links > 0"))
    block_bc.unpersist()
    return linked_df


def _limit_batch_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[start : start + _ROWS_PER_BATCH]
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
    )


def _split_vectors(embeddings: pa.Array, half_dim: int) -> list[np.ndarray]:
    """Truncate or zero-pad vectors to `2 * half_dim` dimensions, L2-normalize them, and split them into halves."""
    padded = (
        pc.list_slice(embeddings, 0, 2 * half_dim, return_fixed_size_list=True)
        .flatten()
        .fill_null(0)
    )
    return np.hsplit(
        l2_normalize(padded.to_numpy().reshape(len(embeddings), 2 * half_dim)), 2
    )


def _nearest_shards(
    halves: list[np.ndarray], centroids: list[np.ndarray], overlap: int
) -> np.ndarray:
    """Return each vector's top `overlap` shard IDs, ranked by the summed similarity of its halves to the centroids."""
    similarities = [
        half @ half_centroids.T for half, half_centroids in zip(halves, centroids)
    ]
    left, right = (np.argsort(-matrix, axis=1)[:, :overlap] for matrix in similarities)
    scores = (
        np.take_along_axis(similarities[0], left, 1)[:, :, None]
        + np.take_along_axis(similarities[1], right, 1)[:, None]
    )
    shard_ids = (left[:, :, None] * len(centroids[1]) + right[:, None]).reshape(
        len(left), -1
    )
    return np.take_along_axis(
        shard_ids, np.argsort(-scores.reshape(len(left), -1), axis=1)[:, :overlap], 1
    )
