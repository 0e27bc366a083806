"""A Vamana-style graph index (Subramanya et al., 2019) over a block of unit vectors, with batched search.

Adjacency lists are stored as matrix rows padded with `NO_NODE`. Distances are cosine distances (1 - cosine).
"""

import numpy as np

from jobweave.llm.kernels.arrays import concat_ranges, find_run_offsets

NO_NODE = -1
DEGREE = 16
# Prune a candidate that is this many times closer to a selected neighbour than to the node, in Euclidean distance.
ALPHA = 1.2
MEDOIDS = 8

_ELEMENTS_PER_BATCH = 1 << 16
_ASSIGNMENT_BATCH_SIZE = 1_024


class Graph:
    """A proximity graph over a block of vectors, with medoids as search entry points. It starts with no edges."""

    def __init__(self, vectors: np.ndarray, radius: float, beam: int):
        self.vectors = vectors.astype(np.float32)
        self.neighbours = np.full((len(vectors), DEGREE), NO_NODE)
        self._radius = radius
        self._beam = beam
        self._medoids = _medoids(self.vectors)
        self._rows_at_once = max(_ELEMENTS_PER_BATCH // vectors.shape[1], 1)

    def build(self) -> None:
        """Insert nodes in batches of doubling size, then reinsert them all to link nodes from the same batch."""
        nodes = np.arange(len(self.vectors))
        batches = np.split(
            nodes, [size for size in 32 << np.arange(24) if size < len(nodes)]
        )
        for batch in [*batches, nodes]:
            for chunk in self._parts(batch):
                self._insert(chunk)

    def within_radius(self, queries: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """Return a mask per query of the nodes found within or just outside the radius. `seeds` are extra entry points.

        Greedy search locates the query's neighbourhood. A breadth-first search with no beam limit then expands
        through all nodes within twice the radius, treating edges as undirected.
        """
        is_edge = np.zeros((len(self.vectors), len(self.vectors) + 1), bool)
        np.put_along_axis(is_edge, self.neighbours, True, axis=1)
        is_edge = is_edge[:, :-1] | is_edge[:, :-1].T
        found = np.zeros((len(queries), len(self.vectors) + 1), bool)
        queries = queries.astype(np.float32)
        for chunk in self._parts(np.arange(len(queries))):
            nearest, distances = self._search(queries[chunk], seeds[chunk])
            found[chunk[:, None], nearest] = distances <= 2 * self._radius
        found = found[:, :-1]
        rows = np.flatnonzero(found.any(axis=1))
        frontier = found[rows]
        while len(rows):
            sources = np.flatnonzero(frontier.any(axis=0))
            is_reached = (
                np.matmul(frontier[:, sources], is_edge[sources], dtype=np.float32) > 0
            ) & ~found[rows]
            reached = np.flatnonzero(is_reached.any(axis=0))
            is_reached[:, reached] &= (
                1 - queries[rows] @ self.vectors[reached].T <= 2 * self._radius
            )
            found[rows] |= is_reached
            rows = rows[is_reached.any(axis=1)]
            frontier = is_reached[is_reached.any(axis=1)]
        return found

    def _parts(self, rows: np.ndarray) -> list[np.ndarray]:
        return [
            rows[start : start + self._rows_at_once]
            for start in range(0, len(rows), self._rows_at_once)
        ]

    def _search(
        self, queries: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a greedy beam search, expanding the nearest unexpanded node in each query's beam until none remain."""
        shape = (len(queries), self._beam)
        nearest = np.full(shape, NO_NODE)
        distances = np.full(shape, np.inf, np.float32)
        is_open = np.zeros(shape, bool)
        is_seen = np.zeros((len(queries), len(self.vectors) + 1), bool)
        is_seen[:, NO_NODE] = True
        rows = np.arange(len(queries))
        candidates = np.hstack([np.tile(self._medoids, (len(queries), 1)), seeds])
        while len(rows):
            is_new = ~is_seen[rows[:, None], candidates]
            is_seen[rows[:, None], candidates] = True
            all_distances = np.hstack(
                [
                    distances[rows],
                    np.where(
                        is_new, self._distances(queries[rows], candidates), np.inf
                    ),
                ]
            )
            best = (
                np.argsort(all_distances, axis=1)[:, : self._beam]
                + np.arange(len(rows))[:, None] * all_distances.shape[1]
            )
            distances[rows] = all_distances.take(best)
            nearest[rows] = np.hstack([nearest[rows], candidates]).take(best)
            is_open[rows] = np.hstack([is_open[rows], is_new]).take(best)
            rows = rows[is_open[rows].any(axis=1)]
            next_slots = is_open[rows].argmax(axis=1)
            is_open[rows, next_slots] = False
            candidates = self.neighbours[nearest[rows, next_slots]]
        return nearest, distances

    def _insert(self, nodes: np.ndarray) -> None:
        nearest, _ = self._search(self.vectors[nodes], self.neighbours[nodes])
        medoids = np.tile(self._medoids, (len(nodes), 1))
        selected = self.neighbours[nodes] = self._pruned(
            nodes, np.hstack([nearest, medoids, self.neighbours[nodes]])
        )
        # Use column-major order so a node with too many incoming edges keeps the sources that ranked it highest.
        columns, rows = np.nonzero(selected.T != NO_NODE)
        incoming = build_adjacency_lists(
            selected[rows, columns], nodes[rows], len(self.vectors)
        )[:, :DEGREE]
        for chunk in self._parts(np.flatnonzero(incoming[:, 0] != NO_NODE)):
            self.neighbours[chunk] = self._pruned(
                chunk, np.hstack([self.neighbours[chunk], incoming[chunk]])
            )

    def _pruned(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Apply robust pruning: select the nearest candidate, drop the candidates it occludes, and repeat.

        At most `DEGREE // 2` neighbours lie within the radius, so a search can always exit a cluster of near duplicates.
        """
        rows = np.arange(len(nodes))
        candidate_vectors = self.vectors[candidates]
        scaled_pair_distances = (
            1 - candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
        ) * ALPHA**2
        distances = self._distances(self.vectors[nodes], candidates)
        distances[(candidates == NO_NODE) | (candidates == nodes[:, None])] = np.inf
        selected = np.empty((len(nodes), DEGREE), np.int64)
        for slot in range(DEGREE):
            if slot == DEGREE // 2:
                distances[distances <= self._radius] = np.inf
            best = distances.argmin(axis=1)
            selected[:, slot] = np.where(
                np.isfinite(distances[rows, best]), candidates[rows, best], NO_NODE
            )
            distances[
                (scaled_pair_distances[rows, best] <= distances)
                | (candidates == selected[:, slot, None])
            ] = np.inf
        return selected

    def _distances(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return 1 - (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]


def build_adjacency_lists(
    sources: np.ndarray, targets: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Convert an edge list to one row of targets per source, preserving input order."""
    order = np.argsort(sources, kind="stable")
    counts = np.diff(find_run_offsets(sources[order]))
    adjacency = np.full((num_nodes, counts.max(initial=1)), NO_NODE)
    adjacency[sources[order], concat_ranges(np.zeros_like(counts), counts)] = targets[
        order
    ]
    return adjacency


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length in double precision, avoiding overflow. Zero rows are unchanged."""
    tiny = np.finfo(np.float64).smallest_subnormal
    scaled = vectors.astype(np.float64) / np.maximum(
        np.abs(vectors).max(axis=1, keepdims=True), tiny
    )
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def fit_centroids(
    vectors: np.ndarray, num_centroids: int, refinements: int
) -> np.ndarray:
    """Run spherical k-means with farthest-first seeding, so a cluster of near duplicates gets only one centroid."""
    seeds = []
    max_similarity = np.full(len(vectors), -np.inf)
    for _ in range(min(num_centroids, len(vectors))):
        seeds.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, vectors @ vectors[seeds[-1]])
        max_similarity[seeds[-1]] = np.inf
    centroids = vectors[seeds]
    for _ in range(refinements):
        sums = centroids.copy()
        for start in range(0, len(vectors), _ASSIGNMENT_BATCH_SIZE):
            batch = vectors[start : start + _ASSIGNMENT_BATCH_SIZE]
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        centroids = l2_normalize(sums).astype(vectors.dtype)
    return centroids


def _medoids(vectors: np.ndarray) -> np.ndarray:
    return np.unique(
        (fit_centroids(vectors, MEDOIDS, refinements=1) @ vectors.T).argmax(axis=1)
    )
