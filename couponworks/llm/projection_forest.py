"""A forest of random-projection trees, stored as arrays so it can be broadcast.

All trees are complete and have the same depth. Node 1 is a tree's root, and node i has children 2i
and 2i + 1. Leaf ids start at 0 and run consecutively across trees.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True, eq=False)
class ProjectionForest:
    """Split hyperplanes (unit normal and offset) per tree and node, and sample counts per leaf."""

    normals: np.ndarray
    offsets: np.ndarray
    n_sampled: np.ndarray

    @classmethod
    def grow(
        cls, sample: np.ndarray, n_trees: int, depth: int, seed: int
    ) -> "ProjectionForest":
        """Build a forest from the sample.

        Each node is split at the median projection onto the line through two of its vectors,
        chosen at random.
        """
        rng = np.random.default_rng(seed)
        leaves_per_tree = 2**depth
        normals = np.zeros((n_trees, leaves_per_tree, sample.shape[1]), np.float32)
        offsets = np.zeros((n_trees, leaves_per_tree))
        for tree in range(n_trees):
            vectors_by_node = {1: sample}
            for node in range(1, leaves_per_tree):
                vectors = vectors_by_node.pop(node)
                normals[tree, node] = _sample_split_direction(vectors, rng)
                projections = vectors @ normals[tree, node]
                offsets[tree, node] = np.median(projections) if len(vectors) else 0.0
                is_above = projections > offsets[tree, node]
                vectors_by_node |= {
                    2 * node: vectors[~is_above],
                    2 * node + 1: vectors[is_above],
                }
        # Rounding decides the side of a vector on a hyperplane, so route the sample like any row.
        leaves = cls(normals, offsets, np.empty(0)).leaves(sample)
        n_sampled = np.bincount(leaves.ravel(), minlength=n_trees * leaves_per_tree)
        return cls(normals, offsets, n_sampled)

    @property
    def leaves_per_tree(self) -> int:
        """The number of leaves in each tree, ``2**depth``."""
        return self.offsets.shape[1]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in each tree."""
        leaf_ids = []
        leaves_per_tree = self.leaves_per_tree
        for tree, (normals, offsets) in enumerate(zip(self.normals, self.offsets)):
            nodes = np.ones(len(vectors), np.int32)
            for _ in range(leaves_per_tree.bit_length() - 1):
                nodes = 2 * nodes + (
                    (vectors * normals[nodes]).sum(axis=1) > offsets[nodes]
                )
            leaf_ids.append(nodes + (tree - 1) * leaves_per_tree)
        return np.column_stack(leaf_ids)

    def nearest_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-first order, using one priority queue shared by all trees.

        A branch's cost is the sum of squared distances to the hyperplanes crossed to reach it.
        """
        leaves_per_tree = self.leaves_per_tree
        queue = [(0.0, tree, 1) for tree in range(len(self.offsets))]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < leaves_per_tree:
                margin = float(
                    query @ self.normals[tree, node] - self.offsets[tree, node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield node + (tree - 1) * leaves_per_tree

    def probe(self, query: np.ndarray, n_leaves: int, min_vectors: int) -> list[int]:
        """Return the top ``n_leaves`` leaves, or more to guarantee ``min_vectors`` vectors."""
        leaves = []
        counts_by_tree = [0] * len(self.offsets)
        for leaf in self.nearest_leaves(query):
            leaves.append(leaf)
            counts_by_tree[leaf // self.leaves_per_tree] += self.n_sampled[leaf]
            if len(leaves) >= n_leaves and max(counts_by_tree) >= min_vectors:
                break
        return leaves


def _sample_split_direction(
    vectors: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    direction = np.zeros(vectors.shape[1])
    if len(vectors) > 1:
        direction = np.subtract(*vectors[rng.choice(len(vectors), 2, replace=False)])
    if not 0 < np.linalg.norm(direction) < np.inf:
        direction = rng.normal(size=len(direction))
    return direction / np.linalg.norm(direction)
