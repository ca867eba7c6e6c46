"""Connected components, using union-find within partitions and graph contraction between passes."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.arrays import mix64
from tierhouse.llm.tasks import Batches, map_batches
from tierhouse.operators.joins import Dimension, star_join, with_group_aggregates
from tierhouse.runtime.lineage import materialize

EDGES_PER_TASK = 1_000_000


def find_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given undirected edges between ``src`` and ``dst``."""
    parent = np.arange(num_nodes)
    while (needs_union := parent[src] != parent[dst]).any():
        src = parent[src[needs_union]]
        dst = parent[dst[needs_union]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent


def _find_local_leaders(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Map each ``node`` to its ``leader``: the node of lowest random rank connected to it within any one partition."""

    def run_union_find(batches: Batches) -> Batches:
        if edge_batches := list(batches):
            endpoints = np.concatenate(
                [
                    column.to_numpy()
                    for column in pa.Table.from_batches(edge_batches).columns
                ]
            )
            hashes = mix64(endpoints.view(np.uint64), seed).view(np.int64)
            ranks, first, node_indices = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            root = find_roots(len(ranks), *np.split(node_indices, 2))
            yield pa.record_batch(
                {
                    "node": endpoints[first],
                    "leader": endpoints[first][root],
                    "rank": ranks[root],
                }
            )

    candidates = map_batches(
        edges.repartition(num_partitions),
        run_union_find,
        "node bigint, leader bigint, rank bigint",
    )
    return candidates.groupBy("node").agg(F.min_by("leader", "rank").alias("leader"))


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Remap the ids in ``column`` using the (old id, new id) pairs in ``labels``. Unmatched ids are unchanged."""
    old_column, new_column = labels.columns
    joined = star_join(
        df, [Dimension(labels, old_column, column, {"_label": new_column}, "left")]
    )
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")


def find_connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the materialized ``edges`` (a, b) with its component's smallest id, as ``component``.

    Edges are partitioned evenly, so high-degree nodes and giant components cause no skew. Each pass contracts nodes
    into their leaders, which shrinks the graph by a constant factor on average, regardless of its diameter.
    """
    leaders_by_pass = []
    while num_edges := edges.count():
        num_partitions = math.ceil(num_edges / links_per_task)
        leaders_by_pass.append(
            leaders := materialize(
                _find_local_leaders(edges, num_partitions, len(leaders_by_pass))
            )
        )
        if num_partitions == 1:
            break
        relabeled = star_join(
            edges,
            [Dimension(leaders, "node", end, {f"new_{end}": "leader"}) for end in "ab"],
        )
        normalized = relabeled.select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        edges = materialize(normalized.filter(F.col("a") != F.col("b")).distinct())
    if not leaders_by_pass:
        return edges.toDF("node", "component")

    labels = leaders_by_pass.pop()
    while leaders_by_pass:
        labels = materialize(relabel(leaders_by_pass.pop(), "leader", labels))
    return materialize(
        with_group_aggregates(labels, "leader", component=F.min("node")).select(
            "node", "component"
        )
    )
