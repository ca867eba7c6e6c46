"""Lossless bucketing of texts that share a template, using prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008).

Pages with a shared template collide in the same few LSH bands, however much their other content differs. To avoid this
skew, each text's shingles are ranked by ascending document frequency within the input, which puts the template last.
Similar sets overlap so much that their rarest shared shingle must fall in the prefix of both.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.llm.arrays import parent_indices
from tierhouse.llm.tasks import Batches, map_batches, slice_batches
from tierhouse.llm.words import shingle_sets
from tierhouse.operators.joins import Dimension, star_join
from tierhouse.runtime.lineage import intermediate_tables, materialize


def _explode_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per distinct shingle of each text: doc_id, set ``size``, and the shingle hash as ``bucket``."""

    def explode_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            sets = shingle_sets(batch["text"], shingle_words)
            doc_indices = parent_indices(sets.offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "size": sets.sizes[doc_indices],
                    "bucket": sets.hashes[sets.codes].view(np.int64),
                }
            )

    return map_batches(
        texts, explode_batches, "doc_id bigint, size bigint, bucket bigint"
    )


def _is_in_prefix(min_overlap: Fraction) -> Column:
    """Check whether a shingle and the more frequent ones after it make up at least ``min_overlap`` of their set."""
    return (
        F.col("remaining") * min_overlap.denominator
        >= F.col("size") * min_overlap.numerator
    )


def rare_shingle_buckets(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return materialized (doc_id, bucket) rows. Any two texts with Jaccard similarity >= ``threshold`` share a bucket.

    Their intersection covers at least ``threshold`` of the larger set and ``2 * threshold / (1 + threshold)`` of the
    smaller. A shingle is used as a bucket only if it could be the rarest in such an intersection.
    """
    with intermediate_tables() as keep:
        shingles = materialize(_explode_shingles(texts, shingle_words))
        doc_frequencies = materialize(
            shingles.groupBy("bucket").count().filter(F.col("count") > 1)
        )
        shared_shingles = star_join(
            shingles, [Dimension(doc_frequencies, "bucket", "bucket", ["count"])]
        )
        frequency_window = Window.partitionBy("doc_id").orderBy(
            F.desc("count"), "bucket"
        )
        ranked = shared_shingles.withColumn(
            "remaining", F.row_number().over(frequency_window).cast("bigint")
        )
        prefixes = materialize(ranked.filter(_is_in_prefix(threshold)))
        index_buckets = materialize(
            prefixes.filter(_is_in_prefix(2 * threshold / (1 + threshold)))
            .select("bucket")
            .distinct()
        )
        members = prefixes.select("doc_id", "bucket")
        return keep(
            star_join(
                members, [Dimension(index_buckets, "bucket", "bucket", how="semi")]
            )
        )
