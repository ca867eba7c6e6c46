"""Near-duplicate detection using SuperMinHash signatures, LSH banding, exact Jaccard verification and union-find.

1. Compute all signatures in one pass. Among documents with identical shingle sets, only the smallest id continues.
2. Bucket documents by LSH band. Buckets with the same minimum id form a *candidate group* (the ``circle`` column), so
   each text is shuffled once per group instead of once per band.
3. Split candidate groups into blocks of bounded size. Each task compares the texts in one block exactly and returns a
   spanning forest of the matches instead of every matching pair.
4. In a group with several blocks, the largest connected component is the *core*, which needs no more internal edges.
   The other members are compared with the core and with each other, two blocks per task. No candidate is skipped, and
   the cost of a very large cluster of duplicates is linear in its size.
5. If many blocks lie outside the core, as with pages that share a template, pairing them has quadratic cost. These
   *oversized groups* are rebucketed by rare shingles, which loses no matches, and go through steps 2 to 4 again.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tierhouse.llm.arrays import parent_indices, matrix_to_list_array
from tierhouse.llm.rare_shingles import rare_shingle_buckets
from tierhouse.llm.superminhash import (
    compute_band_keys,
    choose_rows_per_band,
    compute_signatures,
)
from tierhouse.llm.tables import keep_ids, deduplicate_by_id
from tierhouse.llm.tasks import Batches, map_batches, slice_batches
from tierhouse.llm.union_find import (
    EDGES_PER_TASK,
    relabel,
    find_roots,
    find_connected_components,
)
from tierhouse.llm.words import Terms, shingle_sets
from tierhouse.operators.joins import Dimension, star_join, with_group_aggregates
from tierhouse.runtime.lineage import intermediate_tables, materialize

# Added to each document's size in bytes to limit the number of short texts in a block.
_DOCUMENT_OVERHEAD_BYTES = 2048
_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria and per-task size limits for near-duplicate detection.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``threshold``. The LSH false negative rate is below ``miss_rate`` at the threshold, and much lower for more similar
    pairs. Each task compares about two blocks of ``block_bytes``, or runs union-find on ``links_per_task`` edges. A
    candidate group is oversized if it has more than ``paired_blocks`` blocks outside its core.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-5
    block_bytes: int = 1 << 20
    links_per_task: int = EDGES_PER_TASK
    paired_blocks: int = 16

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle has at least one word, and the threshold is above 0 and at most 1"
            )

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as an exact fraction, to avoid floating-point rounding in comparisons."""
        return Fraction(str(self.threshold)).limit_denominator(10**6)


def _compute_lsh_buckets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each document's doc_id, weight, n_shingles, shingle set fingerprint and LSH buckets."""
    rows_per_band = choose_rows_per_band(config.threshold, config.miss_rate)

    def hash_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            sets = shingle_sets(batch["text"], config.shingle_words)
            hashes = sets.hashes[sets.codes]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "weight": pc.add(
                        pc.binary_length(batch["text"]).fill_null(0),
                        _DOCUMENT_OVERHEAD_BYTES,
                    ),
                    "n_shingles": sets.sizes,
                    "fingerprint": [
                        xxh3_128_digest(np.sort(hashes[start:end]))
                        for start, end in pairwise(sets.offsets)
                    ],
                    "buckets": matrix_to_list_array(
                        compute_band_keys(
                            compute_signatures(hashes, sets.offsets), rows_per_band
                        )
                    ),
                }
            )

    schema = "doc_id bigint, weight bigint, n_shingles bigint, fingerprint binary, buckets array<bigint>"
    return map_batches(texts, hash_batches, schema)


def _build_candidate_groups(members: DataFrame, weights: DataFrame) -> DataFrame:
    """Return candidate group members as (circle, doc_id, weight), omitting the document whose id labels the group."""
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("circle"), F.count("*").alias("size")
    )
    shared_buckets = materialize(buckets.filter(F.col("size") > 1).drop("size"))
    joined = star_join(
        members, [Dimension(shared_buckets, "bucket", "bucket", ["circle"])]
    )
    distinct_members = (
        joined.filter(F.col("doc_id") != F.col("circle"))
        .select("circle", "doc_id")
        .distinct()
    )
    return materialize(
        distinct_members.join(weights.select("doc_id", "weight"), "doc_id")
    )


def _compute_intersection_sizes(sets: Terms) -> np.ndarray:
    """Compute intersection sizes between different sets by multiplying their incidence matrix in bounded chunks."""
    n_sets = len(sets.sizes)
    is_shared = np.bincount(sets.codes, minlength=len(sets.hashes)) > 1
    shared_mask = is_shared[sets.codes]
    row = parent_indices(sets.offsets)[shared_mask]
    column = (np.cumsum(is_shared) - 1)[sets.codes[shared_mask]]
    overlaps = np.zeros((n_sets, n_sets))
    n_cols = int(is_shared.sum())
    chunk_width = _MAX_MATRIX_CELLS // n_sets
    for start in range(0, n_cols, chunk_width):
        in_chunk = (column >= start) & (column < start + chunk_width)
        chunk = np.zeros((n_sets, min(chunk_width, n_cols - start)), np.float32)
        chunk[row[in_chunk], column[in_chunk] - start] = 1
        overlaps += chunk @ chunk.T
    return overlaps.astype(np.int64)


def _verify_candidate_pairs(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges (a, b) connecting the ``node`` ids of matching documents within each (circle, row, column) tile."""
    threshold = config.exact_threshold

    def verify_tile(tile: pa.Table) -> pa.Table:
        sets = shingle_sets(tile["text"], config.shingle_words)
        intersection = _compute_intersection_sizes(sets)
        union = np.add.outer(sets.sizes, sets.sizes) - intersection
        a, b = np.nonzero(
            np.triu(
                intersection * threshold.denominator >= union * threshold.numerator, 1
            )
        )
        nodes, node_indices = np.unique(tile["node"].to_numpy(), return_inverse=True)
        roots = nodes[find_roots(len(nodes), node_indices[a], node_indices[b])]
        return pa.table({"a": roots[roots != nodes], "b": nodes[roots != nodes]})

    joined = tiles.join(texts, "doc_id").select(
        "circle", "row", "column", "node", "text"
    )
    return materialize(
        joined.groupBy("circle", "row", "column")
        .applyInArrow(verify_tile, "a bigint, b bigint")
        .distinct()
    )


def _count_blocks(
    weight: Column, n_documents: Column, config: SimilarityConfig
) -> Column:
    return F.least(F.ceil(weight / config.block_bytes), n_documents)


def _assign_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("circle", "doc_id"), F.col(block_count_col))


def _build_single_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block of a candidate group, each including the document whose id labels the group."""
    assignments = members.select(
        "circle", _assign_block("blocks").alias("row"), "doc_id"
    )
    representatives = assignments.select(
        "circle", "row", F.col("circle").alias("doc_id")
    ).distinct()
    return assignments.union(representatives).withColumns(
        {"column": F.col("row"), "node": F.col("doc_id")}
    )


def _plan_block_layouts(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the ``core``, core_blocks and other_blocks of each candidate group with members outside its core."""
    component_sizes = members.groupBy("circle", "node").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("size")
    )
    totals = component_sizes.groupBy("circle").agg(
        F.max(F.struct("weight", "size", "node")).alias("core"),
        F.sum("weight").alias("weight"),
        F.sum("size").alias("size"),
    )
    non_core_totals = [
        F.col(name) - F.col(f"core.{name}") for name in ("weight", "size")
    ]
    return totals.select(
        "circle",
        F.col("core.node").alias("core"),
        _count_blocks(F.col("core.weight"), F.col("core.size"), config).alias(
            "core_blocks"
        ),
        _count_blocks(*non_core_totals, config).alias("other_blocks"),
    ).filter(F.col("other_blocks") > 0)


def _build_block_pair_tiles(members: DataFrame, layouts: DataFrame) -> DataFrame:
    """Build tiles that cover every member pair of each group in ``layouts``, except pairs within the core."""
    # Core blocks are numbered after the non-core blocks.
    in_core = F.col("node") == F.col("core")
    n_other = F.col("other_blocks")
    block = F.when(in_core, n_other + _assign_block("core_blocks")).otherwise(
        _assign_block("other_blocks")
    )
    n_partners = F.when(in_core, n_other).otherwise(n_other + F.col("core_blocks"))
    return (
        star_join(
            members,
            [
                Dimension(
                    layouts, "circle", "circle", ["core", "core_blocks", "other_blocks"]
                )
            ],
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .withColumns(
            {"row": F.least(block, "partner"), "column": F.greatest(block, "partner")}
        )
    )


def _find_candidate_components(
    groups: DataFrame, texts: DataFrame, config: SimilarityConfig, *, of_bands: bool
) -> DataFrame:
    """Return the ``node`` and ``component`` of every document that matches another in one of its candidate groups."""
    n_blocks = _count_blocks(F.sum("weight"), F.count("*"), config)
    members = materialize(with_group_aggregates(groups, "circle", blocks=n_blocks))
    components = find_connected_components(
        _verify_candidate_pairs(_build_single_block_tiles(members), texts, config),
        config.links_per_task,
    )
    multi_block = members.filter(F.col("blocks") > 1).drop("blocks")
    if multi_block.isEmpty():
        return components

    multi_block = materialize(
        relabel(multi_block.withColumn("node", F.col("doc_id")), "node", components)
    )
    # Merge candidate groups whose labels belong to the same connected component.
    multi_block = materialize(relabel(multi_block, "circle", components).distinct())
    layouts = materialize(_plan_block_layouts(multi_block, config))
    is_oversized = F.lit(of_bands) & (F.col("other_blocks") > config.paired_blocks)
    edges = _verify_candidate_pairs(
        _build_block_pair_tiles(multi_block, layouts.filter(~is_oversized)),
        texts,
        config,
    )
    if not layouts.filter(is_oversized).isEmpty():
        oversized = star_join(
            multi_block,
            [Dimension(layouts.filter(is_oversized), "circle", "circle", how="semi")],
        )
        oversized = materialize(oversized.select("doc_id", "weight").distinct())
        group_texts = keep_ids(texts, "doc_id", oversized)
        buckets = rare_shingle_buckets(
            group_texts, config.shingle_words, config.exact_threshold
        )
        edges = edges.union(
            _find_candidate_components(
                _build_candidate_groups(buckets, oversized),
                group_texts,
                config,
                of_bands=False,
            )
        )
    if edges.isEmpty():
        return components
    return find_connected_components(edges.union(components), config.links_per_task)


def _cluster_documents(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    hashed = with_group_aggregates(
        materialize(_compute_lsh_buckets(texts, config)),
        "fingerprint",
        original=F.min("doc_id"),
    )
    hashed = materialize(hashed.drop("fingerprint"))
    unique_docs = hashed.filter(
        (F.col("doc_id") == F.col("original")) & (F.col("n_shingles") > 0)
    )

    groups = _build_candidate_groups(
        unique_docs.select("doc_id", F.explode("buckets").alias("bucket")), unique_docs
    )
    candidates = groups.select(F.explode(F.array("circle", "doc_id")).alias("doc_id"))
    components = _find_candidate_components(
        groups,
        materialize(keep_ids(texts, "doc_id", candidates)),
        config,
        of_bands=True,
    )

    canonical_id = F.when(F.col("n_shingles") > 0, F.col("original")).otherwise(
        F.col("doc_id")
    )
    labeled = hashed.select("doc_id", "n_shingles", canonical_id.alias("component_id"))
    return relabel(labeled, "component_id", components).withColumn(
        "kept", F.col("doc_id") == F.col("component_id")
    )


def find_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's doc_id, n_shingles, component_id (its cluster's smallest id) and kept (true for that id).

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than a shingle yields one shingle.
    Null or blank text has no shingles and never matches. Texts are never truncated. Rows with a null id are dropped,
    and the rest are deduplicated by id, keeping the greatest text. Other columns are ignored, and empty input returns
    an empty result.
    """
    texts = deduplicate_by_id(
        documents, doc_id=F.col(key), text=F.col(text).cast("string")
    )
    with intermediate_tables() as keep:
        return keep(_cluster_documents(texts, config))


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the row with the smallest id in each :func:`find_near_duplicates` cluster, preserving all columns."""
    deduplicated = deduplicate_by_id(
        documents, doc_id=F.col(key), text=F.col(text), whole=F.struct("*")
    )
    canonical_ids = (
        find_near_duplicates(deduplicated, config).filter("kept").select("doc_id")
    )
    return keep_ids(deduplicated, "doc_id", canonical_ids).select("whole.*")
