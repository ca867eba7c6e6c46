"""Sets of integer keys, stored as bitmaps with 64 keys per row.

Auto-increment keys are dense, so a table's bitmap needs only 1/64 as many rows, and most of the aggregation
happens before the shuffle. A job that only checks key membership can then often broadcast the bitmap instead of
shuffling the entire fact table. Results stay exact for sparse or negative keys, which cost at most one row each.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.joins import Dimension, star_join
from tierhouse.runtime.lineage import materialize_unless_small

_BIT_INDEX_BITS = 6
_KEYS_PER_WORD = 1 << _BIT_INDEX_BITS


def _word_index(key: str) -> Column:
    return F.shiftright(key, _BIT_INDEX_BITS)


def _bit_mask(key: str) -> Column:
    bit_index = F.col(key).bitwiseAND(_KEYS_PER_WORD - 1).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)


def _contains(bitmap_col: str, key: str) -> Column:
    return F.col(bitmap_col).bitwiseAND(_bit_mask(key)) != 0


def union_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the first column of each table into (table_name, key_value) rows."""
    key_dfs = [
        df.select(
            F.lit(name).alias("table_name"), F.col(df.columns[0]).alias("key_value")
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, key_dfs)


def _build_bitmaps(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build bitmaps of the tables' first columns, with one row per 64-key ``word`` and one column per table."""
    mask_dfs = [
        df.select(
            _word_index(df.columns[0]).alias("word"),
            _bit_mask(df.columns[0]).alias(name),
        )
        for name, df in tables.items()
    ]
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), mask_dfs
    )
    return (
        union_df.groupBy("word")
        .agg(*[F.bit_or(name).alias(name) for name in tables])
        .fillna(0, list(tables))
    )


@dataclass(frozen=True)
class KeySet:
    """A set of keys, stored as a bitmap with columns ``word`` and ``bits``."""

    words: DataFrame

    @classmethod
    def common_to(cls, *tables: DataFrame) -> KeySet:
        """Return the intersection of the keys in the first column of each table."""
        named_tables = {f"table_{i}": df for i, df in enumerate(tables)}
        intersection = reduce(Column.bitwiseAND, map(F.col, named_tables))
        return cls(
            materialize_unless_small(
                _build_bitmaps(named_tables).select("word", intersection.alias("bits"))
            )
        )


def _join_bitmaps(
    fact_df: DataFrame,
    key_sets: Mapping[str, KeySet],
    how: str,
    history: DataFrame | None,
) -> DataFrame:
    word_cols = {f"_word_{key}": _word_index(key) for key in key_sets}
    dimensions = [
        Dimension(key_set.words, "word", f"_word_{key}", {f"_bits_{key}": "bits"}, how)
        for key, key_set in key_sets.items()
    ]
    return star_join(
        fact_df.withColumns(word_cols),
        dimensions,
        history=None if history is None else history.withColumns(word_cols),
    )


def filter_matched(
    fact_df: DataFrame,
    key_sets: Mapping[str, KeySet],
    *,
    history: DataFrame | None = None,
) -> DataFrame:
    """Filter batch or streaming facts to rows where every column named in ``key_sets`` matches its key set.

    See :func:`~tierhouse.operators.joins.star_join` for ``history``.
    """
    joined_df = _join_bitmaps(fact_df, key_sets, "inner", history)
    for key in key_sets:
        joined_df = joined_df.filter(_contains(f"_bits_{key}", key))
    return joined_df.select(*fact_df.columns)


def flag_matched(
    fact_df: DataFrame,
    key_sets: Mapping[str, KeySet],
    *,
    history: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`filter_matched`, but keep all rows and add non-null ``known_<column>`` flags."""
    flags = [
        _contains(f"_bits_{key}", key).eqNullSafe(True).alias(f"known_{key}")
        for key in key_sets
    ]
    return _join_bitmaps(fact_df, key_sets, "left", history).select(
        *fact_df.columns, *flags
    )


def filter_unmatched(fact_df: DataFrame, key: str, key_set: KeySet) -> DataFrame:
    """Return the rows whose ``key`` is null or not in ``key_set``."""
    return (
        flag_matched(fact_df, {key: key_set})
        .filter(~F.col(f"known_{key}"))
        .drop(f"known_{key}")
    )


def flag_table_membership(
    fact_df: DataFrame, key: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the rows whose ``key`` is in any table's first column, with a membership flag named after each table."""
    bitmap_df = materialize_unless_small(_build_bitmaps(tables))
    joined_df = star_join(
        fact_df.withColumn("_word", _word_index(key)),
        [Dimension(bitmap_df, "word", "_word", list(tables))],
    )
    flagged_df = joined_df.withColumns(
        {name: _contains(name, key) for name in tables}
    ).drop("_word")
    return flagged_df.filter(reduce(Column.__or__, map(F.col, tables)))


def find_partially_matched_keys(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return each ``key`` found in the first column of some but not all tables, with a flag named after each table."""
    bitmap_cols = [F.col(name) for name in tables]
    partial_match_bits = reduce(Column.bitwiseOR, bitmap_cols).bitwiseXOR(
        reduce(Column.bitwiseAND, bitmap_cols)
    )
    first_key = F.shiftleft("word", _BIT_INDEX_BITS)
    return (
        _build_bitmaps(tables)
        .withColumn("_in_some", partial_match_bits)
        .filter(F.col("_in_some") != 0)
        .withColumn(
            key, F.explode(F.sequence(first_key, first_key + (_KEYS_PER_WORD - 1)))
        )
        .filter(_contains("_in_some", key))
        .select(key, *[_contains(name, key).alias(name) for name in tables])
    )


def has_unique_keys(tables: Mapping[str, DataFrame]) -> bool:
    """Check that each table's first column is unique and non-null by comparing row counts with set-bit counts."""
    grouped = union_keys(tables).groupBy("table_name", _word_index("key_value"))
    counts_df = grouped.agg(
        F.count("*").alias("rows"),
        F.bit_count(F.bit_or(_bit_mask("key_value"))).alias("keys"),
    )
    return counts_df.filter(~F.col("rows").eqNullSafe(F.col("keys"))).isEmpty()
