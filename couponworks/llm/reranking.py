"""Exact-distance reranking of the vectors that share a leaf with a query, within a single task.

A matrix product computes all distances for a leaf at once, but is subject to rounding error. It is
only used to prune vectors that can't be in a query's top k even allowing for that error. Distances
for the few remaining candidates are computed directly from the vector differences.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Limits the elements per temporary array and the number of candidates buffered before ranking.
_BLOCK_ELEMENTS = 2**18

_FLOAT64_INFO = np.finfo(np.float64)


class Points(NamedTuple):
    """A batch of ids and float64 vectors, with a mapping from leaf to row indices."""

    ids: np.ndarray
    vectors: np.ndarray
    by_leaf: dict[int, np.ndarray]


def rerank(queries: Points, candidate_batches: Iterable[Points], k: int) -> pa.Table:
    """Return each query's ``k`` nearest neighbours among the vectors in its leaves.

    The columns are ``query_id``, ``vec_id`` and ``score``. Ties are broken by the smaller id, and
    a query's own id is excluded. Memory usage doesn't grow with the number of batches.
    """
    top_k = _TopKAccumulator(queries, k)
    for ids, vectors, by_leaf in candidate_batches:
        for leaf in by_leaf.keys() & queries.by_leaf.keys():
            top_k.meet(
                queries.by_leaf[leaf], ids[by_leaf[leaf]], vectors[by_leaf[leaf]]
            )
    rows, ids, distances = top_k.ranked()
    return pa.table({"query_id": queries.ids[rows], "vec_id": ids, "score": distances})


class _TopKAccumulator:
    def __init__(self, queries: Points, k: int):
        self._queries, self._k = queries, k
        # Upper bound on each query's k-th smallest squared distance.
        self._reach = np.full(len(queries.ids), np.inf)
        self._finds = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self._n_waiting = 0

    def meet(
        self, query_rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        for block in _block_slices(len(query_rows), len(ids)):
            rows, columns = self._shortlist(query_rows[block], ids, vectors)
            for pairs in _block_slices(len(rows), vectors.shape[1]):
                differences = (
                    vectors[columns[pairs]] - self._queries.vectors[rows[pairs]]
                )
                distances = np.sqrt(_squared_norms(differences))
                self._finds.append((rows[pairs], ids[columns[pairs]], distances))
            self._n_waiting += len(rows)
            if self._n_waiting > max(self._k * len(self._reach), _BLOCK_ELEMENTS // 16):
                self.ranked()

    def ranked(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Deduplicate candidates across trees, then keep and return the top ``k`` per query."""
        rows, ids, distances = map(np.concatenate, zip(*self._finds))
        order = np.lexsort((ids, distances, rows))
        is_duplicate = np.logical_and.reduce(
            [
                column[order[1:]] == column[order[:-1]]
                for column in (rows, ids, distances)
            ]
        )
        order = np.delete(order, np.flatnonzero(is_duplicate) + 1)
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        top_k = order[ranks < self._k]
        kth = order[ranks == self._k - 1]
        self._reach[rows[kth]] = distances[kth] ** 2
        self._finds, self._n_waiting = [(rows[top_k], ids[top_k], distances[top_k])], 0
        return self._finds[0]

    def _shortlist(
        self, query_rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        queries = self._queries.vectors[query_rows]
        not_self = self._queries.ids[query_rows, None] != ids
        norm_sums = _squared_norms(queries)[:, None] + _squared_norms(vectors)
        approx_sq_dist = norm_sums - 2 * (queries @ vectors.T)
        error = (
            norm_sums * (4 * (vectors.shape[1] + 4) * _FLOAT64_INFO.eps)
            + _FLOAT64_INFO.tiny
        )
        if len(ids) >= self._k:
            bounds = np.partition(
                np.where(not_self, approx_sq_dist + error, np.inf), self._k - 1
            )
            self._reach[query_rows] = np.fmin(
                self._reach[query_rows], bounds[:, self._k - 1]
            )
        # Overflow produces NaN, which compares false, so those candidates are not pruned.
        is_pruned = approx_sq_dist - error > self._reach[query_rows, None]
        rows, columns = np.nonzero(not_self & ~is_pruned)
        return query_rows[rows], columns


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _block_slices(n_rows: int, width: int) -> Iterable[slice]:
    step = max(_BLOCK_ELEMENTS // width, 1)
    return (slice(start, start + step) for start in range(0, n_rows, step))
