"""Deduplication, upserts and change detection for keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def max_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the ``order_by`` columns of each key's highest-ranked row, plus ``aggregates``. Nulls rank lowest.

    Unlike a window, an aggregation reduces each partition to one row per key before the shuffle.
    """
    max_struct = F.max(F.struct(*order_by)).alias("_winner")
    agg_df = df.groupBy(key).agg(
        max_struct, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return agg_df.select(key, "_winner.*", *aggregates)


def upsert(target_df: DataFrame, changes_df: DataFrame, key: str) -> DataFrame:
    """Update existing keys and insert new ones. ``changes_df`` must have one row per key; its nulls never overwrite."""
    value_cols = [name for name in target_df.columns if name != key]
    source_df = changes_df.select(key, F.struct(*value_cols).alias("_change"))
    merged_cols = [
        F.coalesce(F.col("_change")[name], name).alias(name) for name in value_cols
    ]
    return target_df.join(source_df, key, "full").select(key, *merged_cols)


def with_change_kind(after_df: DataFrame, before_df: DataFrame, key: str) -> DataFrame:
    """Label each row of ``after_df`` as 'inserted', 'updated' or 'unchanged' relative to ``before_df``."""
    values = F.struct(*[name for name in after_df.columns if name != key])
    change_kind = (
        F.when(F.isnull("_before"), "inserted")
        .when(F.col("_before") == values, "unchanged")
        .otherwise("updated")
    )
    joined_df = after_df.join(
        before_df.select(key, values.alias("_before")), key, "left"
    )
    return joined_df.withColumn("change_kind", change_kind).drop("_before")
