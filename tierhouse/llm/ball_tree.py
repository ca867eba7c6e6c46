"""Exact top-k inner product search using branch and bound on a per-shard ball tree (Ram and Gray, KDD 2012).

For any vector within ``radius`` of ``centre``, the score is at most ``dot(query, centre) + |query| * radius``. Each
query visits the child with the higher upper bound first, and prunes any ball whose bound is below its kth best score.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tierhouse.llm.vector_search import (
    COMPONENTS_PER_TASK,
    SearchSize,
    Vectors,
    search_shards,
    select_valid_vectors,
)

_LEAF_SIZE = 128
_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max
# Relative tolerance added to the bounds, well above any floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-9
# Larger than any single-precision value, even after scaling; its square still fits in a double.
_MAX_COMPONENT = 1e100


@dataclass(frozen=True)
class Ball:
    """A ball tree node whose matrix ``rows`` lie within ``radius`` of ``centre``. Non-leaf nodes have two children."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: tuple[Ball, ...]

    @classmethod
    def around(
        cls, matrix: np.ndarray, rows: np.ndarray, leaf_rows: int = _LEAF_SIZE
    ) -> Ball:
        """Build a tree by median splits along the axis between two distant points. Identical rows are split too."""
        points = matrix[rows]
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        radius = distances.max() + _ROUNDING_TOLERANCE * (
            distances.max() + np.linalg.norm(centre)
        )
        if len(rows) <= leaf_rows:
            return cls(rows, centre, radius, ())
        pivot_a = points[distances.argmax()]
        pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
        halves = np.array_split(
            rows[np.argsort(points @ (pivot_a - pivot_b), kind="stable")], 2
        )
        return cls(
            rows,
            centre,
            radius,
            tuple(cls.around(matrix, half, leaf_rows) for half in halves),
        )


def _exact_inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute exact inner products of integer-valued vectors, using doubles below 2 ** 53 and Python ints otherwise."""
    if np.abs(queries).max() * np.abs(points).max() * points.shape[1] < 2**53:
        return (queries @ points.T).astype(np.int64)
    to_python_int = np.frompyfunc(int, 1, 1)
    return np.clip(
        to_python_int(queries) @ to_python_int(points).T, _LOWEST, _HIGHEST
    ).astype(np.int64)


class BallTreeSearch:
    """Top-``k`` search of one shard for many queries. Queries that reach a node together are processed as a batch."""

    def __init__(self, shard: Vectors, queries: Vectors, floors: np.ndarray, k: int):
        self._shard, self._queries = shard, queries
        self._lengths = np.linalg.norm(queries.matrix, axis=1)
        self._floors = floors.copy()
        # The index one past the shard's last row is the sentinel for an empty result slot.
        self._free = len(shard.ids)
        self._rows = np.full((len(queries.ids), min(k, self._free)), self._free)
        self._scores = np.full(self._rows.shape, _LOWEST)
        self.products = 0

    def _bounds(self, ball: Ball, query_idx: np.ndarray) -> np.ndarray:
        return np.maximum(
            self._queries.matrix[query_idx] @ ball.centre
            + self._lengths[query_idx] * ball.radius,
            _LOWEST,
        )

    def _score(self, rows: np.ndarray, query_idx: np.ndarray) -> None:
        scores = _exact_inner_products(
            self._queries.matrix[query_idx], self._shard.matrix[rows]
        )
        self.products += scores.size
        can_improve = scores.max(axis=1) >= self._floors[query_idx]
        query_idx, scores = query_idx[can_improve], scores[can_improve]
        is_self_match = self._queries.ids[query_idx, None] == self._shard.ids[rows]
        scores = np.hstack(
            [self._scores[query_idx], np.where(is_self_match, _LOWEST, scores)]
        )
        rows = np.hstack(
            [self._rows[query_idx], np.where(is_self_match, self._free, rows)]
        )
        top_k = np.lexsort((rows, ~scores))[:, : self._rows.shape[1]]
        self._scores[query_idx], self._rows[query_idx] = (
            np.take_along_axis(arr, top_k, 1) for arr in (scores, rows)
        )
        self._floors[query_idx] = np.maximum(
            self._floors[query_idx], self._scores[query_idx, -1]
        )

    def visit(self, ball: Ball, query_idx: np.ndarray) -> None:
        """Search a subtree for the queries in ``query_idx``, skipping those whose results it cannot improve or tie."""
        query_idx = query_idx[self._bounds(ball, query_idx) >= self._floors[query_idx]]
        if not len(query_idx):
            return
        if not ball.children:
            self._score(ball.rows, query_idx)
            return
        left, right = ball.children
        left_first = self._bounds(left, query_idx) >= self._bounds(right, query_idx)
        self.visit(left, query_idx[left_first])
        self.visit(right, query_idx)
        self.visit(left, query_idx[~left_first])

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, vector ids and scores of the matches."""
        query_idx, slot = np.nonzero(self._rows != self._free)
        return (
            self._queries.ids[query_idx],
            self._shard.ids[self._rows[query_idx, slot]],
            self._scores[query_idx, slot],
        )


def _search_shard(
    shard: Vectors, queries: Vectors, floors: np.ndarray, k: int, scale: float
) -> tuple:
    def quantize(vectors: Vectors) -> Vectors:
        return Vectors(
            vectors.ids,
            np.floor(scale * vectors.matrix.clip(-_MAX_COMPONENT, _MAX_COMPONENT)),
        )

    shard = quantize(shard)
    search = BallTreeSearch(shard, quantize(queries), floors, k)
    if len(shard.ids) and len(queries.ids):
        search.visit(
            Ball.around(shard.matrix, np.arange(len(shard.ids))),
            np.arange(len(queries.ids)),
        )
    return search.found()


def exact_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    scale: float = 256,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    components_per_task: int = COMPONENTS_PER_TASK,
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product, excluding its own id: query_id, rank, vec_id, score.

    Each component x is quantized to ``floor(scale * x)``, so scores are integers and reproducible across machines.
    Scores that overflow are clamped to the int64 range. Ties go to the smaller id, and all candidates are returned if
    there are fewer than ``k``. Shorter vectors are zero-padded. Rows with a null id or vector, or with a null or
    non-finite component, are dropped, and duplicate ids are resolved by keeping the greatest vector. Other columns are
    ignored, and empty input yields an empty result.
    """
    queries, vectors = (
        select_valid_vectors(df, key, vector) for df in (queries, vectors)
    )
    search = partial(_search_shard, k=k, scale=scale)
    return search_shards(
        queries,
        vectors,
        SearchSize.of(queries, vectors),
        k,
        search,
        "bigint",
        components_per_task,
    )
