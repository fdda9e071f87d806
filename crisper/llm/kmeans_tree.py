"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LLOYD_STEPS = 12


@dataclass(frozen=True)
class KMeansTree:
    """A tree stored as a centroid and a range of child ids per node. Node 0 is the root."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, sample: np.ndarray, leaf_size: int, branching_factor: int
    ) -> "KMeansTree":
        """Split the sample until each leaf has at most `leaf_size` points or only identical ones."""
        rng = np.random.default_rng(0)
        clusters = [sample]
        centroids = [sample.mean(axis=0)]
        children = []
        for points in clusters:
            n_clusters = min(branching_factor, -(-len(points) // leaf_size))
            subclusters = _fit_kmeans(points, n_clusters, rng) if n_clusters > 1 else []
            subclusters = subclusters if len(subclusters) > 1 else []
            children.append(range(len(clusters), len(clusters) + len(subclusters)))
            clusters.extend(subclusters)
            centroids.extend(subcluster.mean(axis=0) for subcluster in subclusters)
        return cls(np.array(centroids), children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            leaves[indices] = node
            if (children := self.children[node]) and len(indices):
                nearest = squared_distances(
                    vectors[indices], self.centres[children]
                ).argmin(axis=1)
                stack.extend(
                    (child, indices[nearest == i]) for i, child in enumerate(children)
                )
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves best-bin-first, expanding the unvisited node with the nearest centroid."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if children := self.children[node]:
                sq_distances = np.square(
                    self.centres[children.start : children.stop] - query
                ).sum(axis=1)
                for entry in zip(sq_distances.tolist(), children):
                    heapq.heappush(queue, entry)
            else:
                yield node


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between rows with a single matrix product.

    Rounding error scales with the squared norms of the rows.
    """
    return (
        np.square(left).sum(axis=1)[:, None]
        - 2 * left @ right.T
        + np.square(right).sum(axis=1)
    )


def _fit_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return up to `n_clusters` non-empty clusters using Lloyd's algorithm with k-means++ seeding."""
    seeds = [points[rng.integers(len(points))]]
    sq_distances = np.square(points - seeds[0]).sum(axis=1)
    while len(seeds) < n_clusters and 0 < sq_distances.sum() < np.inf:
        seeds.append(
            points[rng.choice(len(points), p=sq_distances / sq_distances.sum())]
        )
        sq_distances = np.minimum(
            sq_distances, np.square(points - seeds[-1]).sum(axis=1)
        )
    centroids = np.array(seeds)
    for _ in range(LLOYD_STEPS):
        labels = squared_distances(points, centroids).argmin(axis=1)
        clusters = [points[labels == label] for label in np.unique(labels)]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters
