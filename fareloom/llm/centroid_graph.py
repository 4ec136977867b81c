"""Balanced clustering of unit vectors and graph-based approximate nearest centroid search.

All distances are cosine distances (one minus cosine similarity).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Number of nearest-neighbour and random links per centroid. Each centroid also links to the next
# one in the list, forming a ring that keeps every centroid reachable.
_NEAR_LINKS = 20
_FAR_LINKS = 3

# Array elements held in memory per batch when computing distances.
_CELLS_PER_BATCH = 2**22


def fit_balanced_centroids(
    points: np.ndarray, n_clusters: int, seed: int
) -> np.ndarray:
    """Split distinct ``points`` into ``n_clusters`` equal-sized clusters and return centroids."""
    rng = np.random.default_rng(seed)

    def bisect_cluster(members: np.ndarray, n_parts: int) -> Iterator[np.ndarray]:
        if n_parts == 1:
            yield members.mean(axis=0)
            return
        # Balanced 2-means: shift the boundary to size each side in proportion to its cluster count.
        split_index = len(members) * (n_parts // 2) // n_parts
        direction = np.subtract(*rng.choice(members, 2, replace=False))
        for _ in range(8):
            members = members[np.argpartition(members @ direction, split_index)]
            direction = members[split_index:].mean(axis=0) - members[:split_index].mean(
                axis=0
            )
        yield from bisect_cluster(members[:split_index], n_parts // 2)
        yield from bisect_cluster(members[split_index:], n_parts - n_parts // 2)

    centroids = np.array(list(bisect_cluster(points, n_clusters)), np.float32)
    return centroids / np.maximum(
        np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12
    )


class CentroidGraph(NamedTuple):
    """Centroids and their adjacency lists of centroid indices."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray, seed: int) -> "CentroidGraph":
        """Build a neighbour graph over ``centroids``."""
        n_centroids = len(centroids)
        batch_size = max(_CELLS_PER_BATCH // n_centroids, 1)
        nearest_links = [
            np.argsort(-centroids[start : start + batch_size] @ centroids.T)[
                :, 1 : _NEAR_LINKS + 1
            ].copy()
            for start in range(0, n_centroids, batch_size)
        ]
        random_links = np.random.default_rng(seed).integers(
            n_centroids, size=(n_centroids, _FAR_LINKS)
        )
        ring_links = np.roll(np.arange(n_centroids), -1)[:, None]
        return cls(
            centroids, np.hstack([np.vstack(nearest_links), random_links, ring_links])
        )

    def search(self, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and distances of the ``beam`` nearest centroids found for each point.

        Best-first beam search expands the nearest unexpanded centroids until none remain in the
        beam. Results are sorted nearest first. A beam as wide as the graph finds every centroid.
        """
        beam = min(beam, len(self.centroids))
        n_expand = max(beam // 8, 1)
        elements_per_point = max(
            len(self.centroids),
            n_expand * self.links.shape[1] * self.centroids.shape[1],
        )
        n_batches = max(-(-len(points) * elements_per_point // _CELLS_PER_BATCH), 1)
        points = points[:, : self.centroids.shape[1]].astype(np.float32)
        results = [
            self._walk(batch, beam, n_expand)
            for batch in np.array_split(points, n_batches)
        ]
        nodes, distances = zip(*results, strict=True)
        return np.vstack(nodes), np.vstack(distances)

    def _walk(
        self, points: np.ndarray, beam: int, n_expand: int
    ) -> tuple[np.ndarray, np.ndarray]:
        active_2d = np.arange(len(points))[:, None]
        entry_nodes = np.arange(beam) * len(self.centroids) // beam
        nodes = np.tile(entry_nodes, (len(points), 1))
        distances = 1 - np.einsum("pd,cd->pc", points, self.centroids[entry_nodes])
        is_visited, is_expanded = np.zeros((2, len(points), len(self.centroids)), bool)
        is_visited[:, entry_nodes] = True
        while len(
            active_2d := active_2d[
                ~is_expanded[active_2d, nodes[active_2d[:, 0]]].all(axis=1)
            ]
        ):
            active = active_2d[:, 0]
            expansion_order = np.argsort(
                is_expanded[active_2d, nodes[active]], axis=1, kind="stable"
            )
            frontier = nodes[active_2d, expansion_order[:, :n_expand]]
            is_expanded[active_2d, frontier] = True
            candidates = np.sort(self.links[frontier].reshape(len(active), -1), axis=1)
            is_new = ~is_visited[active_2d, candidates] & (
                np.diff(candidates, axis=1, prepend=-1) > 0
            )
            is_visited[active_2d, candidates] = True
            point_indices = active[np.nonzero(is_new)[0]]
            candidate_dists = np.full(candidates.shape, np.inf, np.float32)
            candidate_dists[is_new] = 1 - np.einsum(
                "pd,pd->p", points[point_indices], self.centroids[candidates[is_new]]
            )
            candidate_dists = np.hstack([distances[active], candidate_dists])
            candidates = np.hstack([nodes[active], candidates])
            nearest = np.argsort(candidate_dists, axis=1, kind="stable")[:, :beam]
            nodes[active] = np.take_along_axis(candidates, nearest, axis=1)
            distances[active] = np.take_along_axis(candidate_dists, nearest, axis=1)
        return nodes, distances
