"""Approximate nearest neighbor search using multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

A learned rotation (Gong and Lazebnik, CVPR 2011) maps each vector to a 64-bit code. Each shard's codes are split into
m substrings, each indexed in its own hash table. If two codes are within Hamming distance r, then by the pigeonhole
principle some substring t differs in at most (r - t) / m bits, so probing each table to that distance finds every code
within r. Candidates are reranked by exact inner product.

The search radius is chosen per query. Any vector that beats the kth score lies within a known angle of the query, and
each bit differs with probability angle / pi. The radius is this binomial distribution's quantile at the target recall.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.arrays import lengths_to_offsets, concat_ranges
from tierhouse.llm.vector_search import (
    COMPONENTS_PER_TASK,
    SearchSize,
    Vectors,
    search_shards,
    select_valid_vectors,
)

CODE_BITS = 64
# Total vector components in the rotation's training sample, e.g. 16,384 vectors of 64 dimensions.
SAMPLE_COMPONENTS = 1 << 20
_ITQ_ITERATIONS = 30
_RADIUS_STEP = 6
_HAMMING_DISTANCES = np.arange(CODE_BITS + 1)
_BINOMIAL_COEFFICIENTS = np.array(
    [math.comb(CODE_BITS, distance) for distance in range(CODE_BITS + 1)], float
)


def learn_rotation(sample: np.ndarray) -> np.ndarray:
    """Learn a rotation that minimizes the sample's binary quantization error, using iterative quantization (ITQ)."""

    def orthogonalize(matrix: np.ndarray) -> np.ndarray:
        u, _, vt = np.linalg.svd(matrix, full_matrices=False)
        return u @ vt

    # Don't center the sample, so that the codes still reflect angles between the original vectors.
    unit_vectors = sample / np.linalg.norm(sample, axis=1, keepdims=True).clip(
        np.finfo(float).tiny
    )
    rotation = orthogonalize(
        np.random.default_rng(0).standard_normal((sample.shape[1], CODE_BITS))
    )
    for _ in range(_ITQ_ITERATIONS):
        # Adding the current rotation preserves it in directions that the sample doesn't span.
        rotation = orthogonalize(
            unit_vectors.T @ np.sign(unit_vectors @ rotation) + rotation
        )
    return rotation


def binary_codes(matrix: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Rotate each row and pack its signs into a 64-bit code."""
    return np.packbits(matrix @ rotation > 0, axis=1).view(np.uint64).ravel()


class MultiIndex:
    """Hash tables over substrings of n binary codes. Substrings have about log2(n) bits, enough to distinguish them."""

    def __init__(self, codes: np.ndarray):
        n_tables = math.ceil(CODE_BITS / max(4, math.log2(len(codes))))
        widths = [len(part) for part in np.array_split(range(CODE_BITS), n_tables)]
        self._codes = codes
        self._shifts = lengths_to_offsets(widths)[:-1].astype(np.uint64)
        self._masks = np.array([(1 << width) - 1 for width in widths], np.uint64)
        self._table_keys = np.arange(n_tables) << max(widths)

        keys = self._keys(codes[:, None]).ravel()
        self._sizes = np.bincount(keys, minlength=n_tables << max(widths))
        self._starts = lengths_to_offsets(self._sizes)
        self._rows = np.argsort(keys, kind="stable") // n_tables

        # Precompute all probes as (table, bit flip mask), sorted by the smallest radius that requires them.
        table_ids = np.repeat(np.arange(n_tables), [1 << width for width in widths])
        flip_masks = np.concatenate([np.arange(1 << width) for width in widths])
        min_radius = np.bitwise_count(flip_masks).astype(int) * n_tables + table_ids
        order = np.argsort(min_radius, kind="stable")
        self._probed_table = table_ids[order]
        self._flipped = flip_masks[order]
        self._probes_within = np.searchsorted(
            min_radius[order], _HAMMING_DISTANCES, "right"
        )

    def _keys(self, codes: np.ndarray) -> np.ndarray:
        return (codes >> self._shifts & self._masks).astype(np.int64) | self._table_keys

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Return the sorted indices of all codes within Hamming distance ``radius`` of ``code``."""
        n_probes = self._probes_within[radius]
        keys = (
            self._keys(code)[self._probed_table[:n_probes]] ^ self._flipped[:n_probes]
        )
        is_candidate = np.zeros(len(self._codes), bool)
        is_candidate[
            self._rows[concat_ranges(self._starts[keys], self._sizes[keys])]
        ] = True
        candidates = np.flatnonzero(is_candidate)
        return candidates[np.bitwise_count(self._codes[candidates] ^ code) <= radius]


def hamming_radius_for_recall(cosine: float, wanted_recall: float) -> int:
    """Return the Hamming radius that finds a vector at this cosine similarity with probability ``wanted_recall``."""
    p_flip = math.acos(min(1.0, max(-1.0, cosine))) / math.pi
    cdf = np.cumsum(
        _BINOMIAL_COEFFICIENTS
        * p_flip**_HAMMING_DISTANCES
        * (1 - p_flip) ** (CODE_BITS - _HAMMING_DISTANCES)
    )
    return (
        CODE_BITS
        if wanted_recall == 1
        else min(CODE_BITS, int(np.searchsorted(cdf, wanted_recall)))
    )


def _search_shard(
    shard: Vectors,
    queries: Vectors,
    floors: np.ndarray,
    k: int,
    rotation: np.ndarray,
    wanted_recall: float,
) -> tuple:
    results = [(queries.ids[:0], shard.ids[:0], np.empty(0))]
    if not len(shard.ids):
        return results[0]
    index = MultiIndex(binary_codes(shard.matrix, rotation))
    max_norm = np.linalg.norm(shard.matrix, axis=1).max()
    codes = binary_codes(queries.matrix, rotation)
    for query_id, query, code, min_score in zip(
        queries.ids, queries.matrix, codes, floors, strict=True
    ):
        max_score = max(np.linalg.norm(query) * max_norm, np.finfo(float).tiny)
        # With no lower bound on the score, expand the radius incrementally until the candidates provide one.
        radius = -1
        while (
            required_radius := hamming_radius_for_recall(
                min_score / max_score, wanted_recall
            )
        ) > radius:
            radius = (
                required_radius
                if min_score > -math.inf
                else min(required_radius, radius + _RADIUS_STEP)
            )
            rows = index.within(code, radius)
            rows = rows[shard.ids[rows] != query_id]
            approx_scores = shard.matrix[rows] @ query
            if len(rows) >= k:
                min_score = max(min_score, np.partition(approx_scores, -k)[-k])

        # Matrix product rounding varies by row. Sum left to right so that identical vectors get identical scores.
        rows = rows[approx_scores >= min_score - 1e-9 * max_score]
        scores = np.cumsum(shard.matrix[rows] * query, axis=1)[:, -1]
        top_k = np.argsort(-scores, kind="stable")[:k]
        results.append(
            (np.full(len(top_k), query_id), shard.ids[rows[top_k]], scores[top_k])
        )
    return tuple(map(np.concatenate, zip(*results, strict=True)))


def approximate_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    wanted_recall: float = 0.9,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    sample_components: int = SAMPLE_COMPONENTS,
    components_per_task: int = COMPONENTS_PER_TASK,
) -> DataFrame:
    """Return each query's approximate top ``k`` by inner product, excluding its own id: query_id, rank, vec_id, score.

    ``wanted_recall`` is the probability of finding a query's kth neighbor. Closer neighbors have higher recall, and 1
    makes the search exhaustive. The rotation is trained on at most ``sample_components`` values, but every vector is
    indexed. Scores are exact in double precision, and ties go to the smaller id. If there are fewer than ``k``
    candidates, all are returned. Shorter vectors are zero-padded. Rows are dropped if the id is null, or the vector is
    null, zero or has a null or non-finite component. Rows are deduplicated by id, keeping the greatest vector. Other
    columns are ignored, and empty input returns an empty result.
    """
    if not 0 < wanted_recall <= 1:
        raise ValueError("The wanted recall is above 0 and at most 1")
    is_nonzero = F.exists("vector", lambda component: component != 0)
    queries, vectors = (
        select_valid_vectors(df, key, vector).filter(is_nonzero)
        for df in (queries, vectors)
    )
    search_size = SearchSize.of(queries, vectors)
    sample_size = max(1, sample_components // search_size.dimensions)
    downsampled = vectors.filter(
        F.xxhash64("id") % (search_size.vectors // sample_size + 1) == 0
    )
    sample = downsampled.orderBy(F.xxhash64("id")).limit(sample_size)
    rotation = learn_rotation(
        Vectors.of(sample.toArrow(), search_size.dimensions).matrix
    )
    search_fn = partial(
        _search_shard, k=k, rotation=rotation, wanted_recall=wanted_recall
    )
    return search_shards(
        queries, vectors, search_size, k, search_fn, "double", components_per_task
    )
