"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration replaces every node with a connected representative, chosen by hash. The graph shrinks by a
constant factor on average, so the number of iterations is logarithmic in the graph's size regardless of its
diameter, and the total cost is a small multiple of the first iteration's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.joins import Dimension, star_join
from tierhouse.runtime.lineage import intermediate_tables, materialize

_EDGES_PER_BATCH = 1_000_000


def _choose_representatives(
    edges: DataFrame, seed: int, edges_per_batch: int
) -> DataFrame:
    """Map each node to the lowest-hash node reachable through a task's local edges, as (node, leader) rows.

    A task sees its nodes' neighbours (only a subset for high-degree nodes) and follows any paths available
    locally. It processes a bounded number of edges at a time.
    """

    # Both functions are nested so that they are pickled by value and executors don't need this package installed.
    def find_local_components(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        node, neighbour, node_hash, neighbour_hash = (
            c.to_numpy() for c in pa.Table.from_batches(batches).columns
        )
        hashes, first_indices, inverse = np.unique(
            np.r_[node_hash, neighbour_hash], return_index=True, return_inverse=True
        )
        node_ids, (src, dst) = np.r_[node, neighbour][first_indices], np.split(
            inverse, 2
        )
        parent = np.arange(len(hashes))
        while not np.array_equal(parent[src], parent[dst]):
            np.minimum.at(
                parent,
                np.maximum(parent[src], parent[dst]),
                np.minimum(parent[src], parent[dst]),
            )
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
        unique_src = np.unique(src)
        return pa.record_batch(
            [node_ids[unique_src], node_ids[parent[unique_src]]],
            names=["node", "leader"],
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_rows += batch.num_rows
            if buffered_rows >= edges_per_batch:
                yield find_local_components(buffer)
                buffer, buffered_rows = [], 0
        if buffered_rows:
            yield find_local_components(buffer)

    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    directions = [("a", "b"), ("b", "a")]
    symmetric_edges = F.array(
        *[
            F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
            for src, dst in directions
        ]
    )
    return (
        edges.select(F.inline(symmetric_edges))
        .hint("rebalance", "node")
        .select(
            "node",
            "neighbour",
            hash_node("node").alias("node_hash"),
            hash_node("neighbour").alias("neighbour_hash"),
        )
        .mapInArrow(process_partition, "node bigint, leader bigint")
        .groupBy("node")
        .agg(F.min_by("leader", hash_node("leader")).alias("leader"))
    )


def _relabel_nodes(
    df: DataFrame, node_col: str, representatives: DataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` with its representative, leaving unmatched nodes unchanged."""
    joined = star_join(
        df,
        [Dimension(representatives, "node", node_col, {"_leader": "leader"}, "left")],
    )
    return joined.withColumn(node_col, F.coalesce("_leader", node_col)).drop("_leader")


def _resolve_representatives(edges: DataFrame, edges_per_batch: int) -> DataFrame:
    mappings = []
    edges = materialize(edges.toDF("a", "b").filter(F.col("a") != F.col("b")))
    while not edges.isEmpty():
        representatives = materialize(
            _choose_representatives(edges, len(mappings), edges_per_batch)
        )
        mappings.append(representatives)
        contracted_edges = star_join(
            edges,
            [
                Dimension(
                    representatives, "node", endpoint, {f"new_{endpoint}": "leader"}
                )
                for endpoint in "ab"
            ],
        )
        canonical_edges = contracted_edges.select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        edges = materialize(canonical_edges.filter(F.col("a") != F.col("b")).distinct())
    if not mappings:
        return edges.toDF("node", "leader")

    # Compose the mappings from the smallest graph to the largest, so each iteration's nodes are processed only once.
    resolved = mappings.pop()
    while mappings:
        resolved = _relabel_nodes(mappings.pop(), "leader", resolved)
        resolved = materialize(resolved) if mappings else resolved
    return resolved


def with_components(
    df: DataFrame,
    node_col: str,
    edges: DataFrame,
    edges_per_batch: int = _EDGES_PER_BATCH,
) -> DataFrame:
    """Add a ``component`` id that two rows share if and only if a path in ``edges`` connects their ``node_col`` ids.

    ``edges`` is undirected and has two bigint columns. Each component is labelled with the id of one of its nodes.
    """
    with intermediate_tables() as keep:
        representatives = keep(_resolve_representatives(edges, edges_per_batch))
    return _relabel_nodes(
        df.withColumn("component", F.col(node_col)), "component", representatives
    )
