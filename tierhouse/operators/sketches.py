"""Approximate statistics from mergeable sketches. All rows are scanned, but only bounded-size sketches are shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.constants import constant_rows

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_MERGE_GROUPS = 256


def _merge_group() -> Column:
    """Bucket partitions for a two-stage merge, so that no single task receives a sketch from every input split."""
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def distinct_sketch(value: Column) -> Column:
    """Aggregate the distinct non-null values into a HyperLogLog sketch; merge sketches with ``hll_union_agg``."""
    # Hash first to support all data types and to count empty strings, which the sketch would otherwise skip.
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), _HLL_BITS)


def approx_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with exact row and null counts and an approximate distinct count."""
    indexed_cols = list(enumerate(df.columns))
    partial_agg_df = (
        df.select("*", _merge_group())
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("rows"),
            *[F.count(name).alias(f"values_{i}") for i, name in indexed_cols],
            *[
                distinct_sketch(F.col(name)).alias(f"sketch_{i}")
                for i, name in indexed_cols
            ],
        )
    )
    row_count = F.coalesce(F.sum("rows"), F.lit(0))
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            row_count.alias("row_count"),
            (row_count - F.coalesce(F.sum(f"values_{i}"), F.lit(0))).alias(
                "null_count"
            ),
            F.hll_sketch_estimate(F.hll_union_agg(f"sketch_{i}", True)).alias(
                "approx_distinct"
            ),
        )
        for i, name in indexed_cols
    ]
    return partial_agg_df.agg(F.array(*profiles).alias("profiles")).select(
        F.inline("profiles")
    )


def frequent_values(df: DataFrame, support: float) -> DataFrame:
    """Find values, including null, with relative frequency at least ``support``: (column_name, value, approx_rows).

    All columns must have the same type. Every such value is returned, none below ``support / 2`` is, and the
    frequency error is at most ``support / 4``. The result therefore has at most ``2 / support`` rows per column.
    """
    max_items_tracked = math.ceil(11 / support)
    k = math.ceil(2 / support)
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {k})"
    )
    return (
        df.unpivot([], df.columns, "column_name", "value")
        .select("*", _merge_group())
        .groupBy("column_name", "merge_group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .groupBy("column_name")
        .agg(F.sum("rows").alias("rows"), F.expr(top_k_expr).alias("top"))
        .select("column_name", "rows", F.inline("top").alias("value", "approx_rows"))
        .filter(F.col("approx_rows") >= F.col("rows") * support * 0.75)
        .drop("rows")
    )


def approx_quantiles(df: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate percentiles of each numeric column, returning (column_name, percent_point, value_count, estimate).

    Each estimate is an actual value from the column, or null if the column has no non-null values.
    """
    column_names_df = constant_rows(
        df.sparkSession, [(name,) for name in df.columns], column_name="string"
    )
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        df.unpivot([], df.columns, "column_name", "value")
        .unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(F.count("value").alias("value_count"), estimates.alias("estimates"))
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("at", "percent_point")
        )
        .select(
            "column_name",
            "percent_point",
            "value_count",
            F.get("estimates", "at").alias("estimate"),
        )
    )
