"""A hierarchical k-means tree for best-bin-first nearest neighbour search.

Based on Muja and Lowe, "Scalable Nearest Neighbor Algorithms for High Dimensional Data" (2014),
with branches prioritised for maximum inner product search.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

_LLOYD_PASSES = 10
# A branch's priority is the query's inner product with its centre plus this many standard
# deviations of its members, scaled by the query norm.
_OPTIMISM = 3.0


def _nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def _kmeans(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit up to `n_clusters` centres with k-means++ initialisation, dropping empty clusters."""
    seeds, sq_dist = [], np.full(len(vectors), np.inf)
    while len(seeds) < n_clusters and sq_dist.any():
        seeds.append(
            vectors[
                rng.choice(len(vectors), p=sq_dist / sq_dist.sum() if seeds else None)
            ]
        )
        sq_dist = np.minimum(sq_dist, ((vectors - seeds[-1]) ** 2).sum(axis=1))
    centres = np.array(seeds)
    for _ in range(_LLOYD_PASSES):
        labels = _nearest_centres(vectors, centres)
        membership = np.unique(labels)[:, None] == labels
        centres = membership @ vectors / membership.sum(axis=1, keepdims=True)
    return centres[np.unique(_nearest_centres(vectors, centres))]


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree rooted at node 0. Sibling leaves have consecutive `leaf_numbers`."""

    centres: np.ndarray
    deviations: np.ndarray
    children: Sequence[range]
    leaf_numbers: dict[int, int]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_rows: int, seed: int
    ) -> KMeansTree:
        """Split nodes until each has fewer than `2 * leaf_rows` vectors or only identical ones."""
        rng = np.random.default_rng(seed)
        centres = [np.zeros(sample.shape[1])]
        deviations = [0.0]
        child_ranges = {}
        leaf_numbers = {}
        stack = [(0, sample)]
        while stack:
            node, vectors = stack.pop()
            n_clusters = min(branching, len(vectors) // leaf_rows)
            child_centres = _kmeans(vectors, n_clusters, rng) if n_clusters > 1 else ()
            if len(child_centres) < 2:
                leaf_numbers[node] = len(leaf_numbers)
                continue
            child_ranges[node] = range(len(centres), len(centres) + len(child_centres))
            labels = _nearest_centres(vectors, child_centres)
            for branch, centre in enumerate(child_centres):
                members = vectors[labels == branch]
                stack.append((len(centres), members))
                centres.append(centre)
                deviations.append(
                    np.sqrt(((members - centre) ** 2).sum() / max(members.size, 1))
                )
        children = [child_ranges.get(node, range(0)) for node in range(len(centres))]
        return cls(np.array(centres), np.array(deviations), children, leaf_numbers)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centre at every level."""
        leaves = np.empty(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if not (children := self.children[node]):
                leaves[rows] = self.leaf_numbers[node]
                continue
            labels = _nearest_centres(
                vectors[rows], self.centres[children.start : children.stop]
            )
            stack += [
                (children[branch], rows[labels == branch])
                for branch in np.unique(labels)
            ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, using a priority queue of unvisited nodes."""
        margin = _OPTIMISM * np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heappop(queue)
            if not (children := self.children[node]):
                yield self.leaf_numbers[node]
                continue
            child_slice = slice(children.start, children.stop)
            priorities = (
                self.centres[child_slice] @ query
                + margin * self.deviations[child_slice]
            )
            for entry in zip((-priorities).tolist(), children):
                heappush(queue, entry)
