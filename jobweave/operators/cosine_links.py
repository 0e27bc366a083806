"""Cosine similarity links between sparse unit vectors, computed blockwise to avoid shuffling a vector once per pair."""

import sys
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobweave.operators.kernels import union_components

# Upper bounds on the average number of vectors and weights per block. A task holds two blocks at a time.
BLOCK_VECTORS = 500
BLOCK_WEIGHTS = 250_000


class VectorBlocks:
    """Sparse vectors, given as materialized (owner, term, weight) rows, hash-partitioned into blocks by owner."""

    def __init__(self, weights: DataFrame):
        num_vectors, num_weights = weights.agg(
            F.count_distinct("owner"), F.count("*")
        ).first()
        self._weights = weights.select("owner", "term", "weight")
        self._blocks = max(
            ceil(num_vectors / BLOCK_VECTORS), ceil(num_weights / BLOCK_WEIGHTS), 1
        )

    def block_of(self, owner_col: str) -> Column:
        return F.pmod(F.xxhash64(owner_col), F.lit(self._blocks))

    def links(self, probes_df: DataFrame, min_cosine: float) -> DataFrame:
        """Return edges (a, b) spanning the components of the similarity graph, at most one per vector and block pair.

        Two vectors are guaranteed to be compared if `probes_df` (owner, block) maps each to the other's block.
        """
        owner_block = self.block_of("owner")
        assignments_df = probes_df.select(
            "owner",
            F.least(owner_block, "block").alias("low"),
            F.greatest(owner_block, "block").alias("high"),
        )
        block_pairs = self._weights.join(assignments_df.distinct(), "owner").groupBy(
            "low", "high"
        )
        owner_type = self._weights.schema["owner"].dataType.simpleString()
        return block_pairs.applyInArrow(
            lambda table: _spanning_links(table, min_cosine),
            f"a {owner_type}, b {owner_type}",
        )


def _spanning_links(table: pa.Table, min_cosine: float) -> pa.Table:
    """Compute pairwise dot products over shared terms, and link each vector to the root of its component."""
    owners, terms = (
        table[name].combine_chunks().dictionary_encode() for name in ("owner", "term")
    )
    term_order = np.lexsort((owners.indices.to_numpy(), terms.indices.to_numpy()))
    owner, term, weight = (
        values.to_numpy()[term_order]
        for values in (owners.indices, terms.indices, table["weight"])
    )
    remaining_postings = (
        np.searchsorted(term, term, side="right") - np.arange(len(term)) - 1
    )
    roots = np.arange(len(owners.dictionary))
    for vector_idx, postings in enumerate(
        np.split(np.argsort(owner, kind="stable"), np.cumsum(np.bincount(owner))[:-1])
    ):
        counts = remaining_postings[postings]
        other_postings = np.arange(counts.sum()) + np.repeat(
            postings + 1 - (np.cumsum(counts) - counts), counts
        )
        cosines = np.bincount(
            owner[other_postings],
            weight[other_postings] * np.repeat(weight[postings], counts),
        )
        similar_idx = np.flatnonzero(cosines.round(9) >= min_cosine)
        roots = union_components(
            roots, np.full(len(similar_idx), vector_idx), similar_idx
        )
    non_root_idx = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table(
        {
            "a": owners.dictionary.take(non_root_idx),
            "b": owners.dictionary.take(roots[non_root_idx]),
        }
    )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
