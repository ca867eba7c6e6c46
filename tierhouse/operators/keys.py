"""Distributed auto-increment keys: consecutive row numbers without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.evaluation import constant_array
from tierhouse.runtime.lineage import checkpoint_partitions

# Number of low bits in which monotonically_increasing_id stores the row's offset within its partition.
_ROW_OFFSET_BITS = 33
_MAX_BIGINT = 2**63 - 1


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Sort by ``order_by`` and add consecutive row numbers from ``start`` as ``output_col``.

    The ordering should have no ties, or reruns may number rows differently. Rows are range-sorted and checkpointed
    to fix their partitioning; each row's number is derived from its offset plus the sizes of all earlier partitions.
    Only the per-partition row counts are collected to the driver.
    """
    sorted_df = checkpoint_partitions(
        df.orderBy(*order_by).withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_place", _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    if start + sum(partition_sizes.values()) - 1 > _MAX_BIGINT:
        raise OverflowError(
            f"Counted from {start}, {output_col} would outgrow a bigint."
        )
    partition_starts = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=start,
        )
    )
    row_number = F.get(
        constant_array(partition_starts, "bigint"), partition_id
    ) + F.col("_place").bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    return sorted_df.select(row_number.alias(output_col), "*").drop("_place")


def get_next_key(df: DataFrame, key: str, start: int = 1) -> int:
    """Return the next auto-increment key: the maximum plus one, but at least ``start``. Gaps aren't reused."""
    max_key = df.agg(F.max(key)).first()[0]
    return start if max_key is None else max(start, max_key + 1)
