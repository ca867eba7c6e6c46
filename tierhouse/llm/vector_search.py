"""Shared utilities for exact and approximate vector search: sharding, query blocking and top-k threshold pruning.

Vectors are hash-partitioned into shards by id, so duplicate vectors are spread evenly. Each task searches one shard for
one query block, both of bounded size. A query probes the shards in waves of increasing size, starting with one shard.
Its current kth-best score is passed to later waves as ``floor``, so they can prune candidates that score below it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.llm.tables import deduplicate_by_id
from tierhouse.llm.tasks import distribute_library
from tierhouse.runtime.lineage import intermediate_tables, materialize

# Number of vector components per shard and per query block (32 MB each).
COMPONENTS_PER_TASK = 1 << 22
_MIN_ROWS_PER_TASK = 256
_WAVE_GROWTH_FACTOR = 16


@dataclass(frozen=True)
class Vectors:
    """Ids in ascending order and a matrix with one vector row per id."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dimensions: int) -> Vectors:
        """Build from the ``id`` and ``vector`` columns, zero-padding shorter vectors."""
        list_array = table["vector"].combine_chunks()
        matrix = np.zeros((len(list_array), dimensions))
        matrix[
            np.arange(dimensions) < list_array.value_lengths().to_numpy()[:, None]
        ] = list_array.flatten().to_numpy()
        return cls(table["id"].to_numpy(), matrix)


# Maps (shard, queries, score thresholds) to the (query ids, vector ids, scores) of the top-k candidates.
ShardSearch = Callable[
    [Vectors, Vectors, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]


def select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return ``id`` and a double-precision ``vector`` for rows with only finite components, deduplicated by id."""

    def is_finite(component: Column) -> Column:
        return F.coalesce(F.abs(component) < math.inf, F.lit(False))

    vectors = df.select(
        F.col(id_col).alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    return deduplicate_by_id(
        vectors.filter(F.forall("vector", is_finite)),
        id=F.col("id"),
        vector=F.col("vector"),
    )


@dataclass(frozen=True)
class SearchSize:
    """Query count, vector count and maximum vector length of a search."""

    queries: int
    vectors: int
    dimensions: int

    @classmethod
    def of(cls, queries: DataFrame, vectors: DataFrame) -> SearchSize:
        """Compute the search size in a single job."""
        combined = queries.withColumn("asks", F.lit(True)).union(
            vectors.withColumn("asks", F.lit(False))
        )
        max_dimensions = F.greatest(F.max(F.size("vector")), F.lit(1))
        return cls(
            *combined.agg(
                F.count_if("asks"), F.count_if(~F.col("asks")), max_dimensions
            ).first()
        )


def _iter_shard_waves(num_shards: int) -> Iterator[range]:
    yield (wave := range(1))
    while wave.stop < num_shards:
        yield (
            wave := range(wave.stop, min(wave.stop * _WAVE_GROWTH_FACTOR, num_shards))
        )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` candidates per query. Spark applies the limit within each task before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def search_shards(
    queries: DataFrame,
    vectors: DataFrame,
    size: SearchSize,
    k: int,
    search_fn: ShardSearch,
    score_type: str,
    components_per_task: int,
) -> DataFrame:
    """Run ``search_fn`` on every shard and return the top ``k`` per query as (query_id, rank, vec_id, score)."""
    if k < 1:
        raise ValueError("A search is for at least one neighbour")
    distribute_library(vectors.sparkSession)
    rows_per_task = max(1, components_per_task // size.dimensions)
    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        1,
        math.ceil(size.vectors / rows_per_task),
        min(num_cores, size.vectors // _MIN_ROWS_PER_TASK),
    )

    def search_cogroup(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        query_block = query_block.sort_by("id")
        thresholds = query_block["floor"].fill_null(-math.inf).to_numpy()
        results = search_fn(
            Vectors.of(shard, size.dimensions),
            Vectors.of(query_block, size.dimensions),
            thresholds,
        )
        return pa.table(list(results), ["query_id", "vec_id", "score"])

    def search_wave(wave_queries: DataFrame, wave: range) -> DataFrame:
        num_blocks = max(
            1, math.ceil(size.queries * len(wave) / num_shards / rows_per_task)
        )
        base_shard = F.pmod(F.xxhash64("id"), F.lit(num_shards))
        sharded_vectors = vectors.withColumn("shard", base_shard).withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        target_shards = F.transform(
            F.sequence(base_shard + wave[0], base_shard + wave[-1]),
            lambda shard: shard % num_shards,
        )
        sharded_queries = wave_queries.withColumn(
            "shard", F.explode(target_shards)
        ).withColumn("block", F.pmod(F.hash("id"), F.lit(num_blocks)))
        cogrouped = sharded_vectors.groupBy("shard", "block").cogroup(
            sharded_queries.groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(
            search_cogroup, f"query_id bigint, vec_id bigint, score {score_type}"
        )

    first_wave, *later_waves = _iter_shard_waves(num_shards)
    candidates = search_wave(
        queries.withColumn("floor", F.lit(None).cast("double")), first_wave
    )
    with intermediate_tables() as keep:
        for wave in later_waves:
            top_k = materialize(_select_top_k(candidates, k))
            thresholds = top_k.filter(F.col("rank") == k).select(
                "query_id", F.col("score").cast("double")
            )
            candidates = search_wave(
                queries.join(thresholds.toDF("id", "floor"), "id", "left"), wave
            ).union(top_k.drop("rank"))
        return keep(_select_top_k(candidates, k))


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` neighbours present in ``results``, or 1 if ``ground_truth`` is empty."""
    joined = ground_truth.join(
        results.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return joined.agg(
        F.coalesce(F.avg(F.coalesce("hit", F.lit(0))), F.lit(1.0))
    ).first()[0]
