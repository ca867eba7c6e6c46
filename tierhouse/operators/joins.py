"""Skew-aware joins between fact and dimension tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from tierhouse.operators.sketches import frequent_values
from tierhouse.runtime.lineage import materialize_unless_small
from tierhouse.runtime.sizes import fits_broadcast

_HOT_KEY_THRESHOLD = 0.001
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 20


def _get_column_type(df: DataFrame, column: str) -> DataType:
    types = {field.name.lower(): field.dataType for field in df.schema}
    if column.lower() not in types:
        raise ValueError(
            f"There is no key column {column} among {', '.join(df.columns)}"
        )
    return types[column.lower()]


@dataclass(frozen=True)
class Dimension:
    """A dimension in a star join: ``rows`` is joined on ``key`` equal to the fact table's ``fact_key``.

    ``columns`` specifies the columns to add, as a list of names or a mapping from output to source names.
    ``how`` is 'inner', 'left', 'semi' or 'anti'. An inner join drops unmatched facts and fans out on duplicate
    keys. Set ``may_repeat`` when keys are not guaranteed to be unique, such as in data read from files.
    """

    rows: DataFrame
    key: str
    fact_key: str
    columns: Sequence[str] | Mapping[str, str] = ()
    how: str = "inner"
    may_repeat: bool = False

    def __post_init__(self) -> None:
        if self.how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"A dimension can't be joined as {self.how!r}")

    @property
    def sources(self) -> Mapping[str, str]:
        """Mapping from output column names to the dimension's source column names."""
        return (
            self.columns
            if isinstance(self.columns, Mapping)
            else {name: name for name in self.columns}
        )

    def prepared(self, fact_df: DataFrame) -> DataFrame:
        """Select the requested columns and the join key as ``_key``. String keys are cast to the fact key's type."""
        join_key = F.col(self.key)
        if _get_column_type(self.rows, self.key) == StringType():
            join_key = join_key.try_cast(_get_column_type(fact_df, self.fact_key))
        return self.rows.select(
            join_key.alias("_key"),
            *[F.col(source).alias(name) for name, source in self.sources.items()],
        )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[str, list[int]]:
    """Return the hashes of values that account for a large share of rows, at most 2000 per key column.

    Sampling is sufficient because hot keys only affect partitioning, never the join result.
    """
    sample_df = df.sample(_SAMPLE_FRACTION, seed=0).select(
        *[F.xxhash64(key).alias(key) for key in keys]
    )
    hot_hashes = defaultdict(list)
    for row in (
        frequent_values(sample_df, _HOT_KEY_THRESHOLD)
        .filter(F.col("approx_rows") >= _MIN_SAMPLED_ROWS)
        .collect()
    ):
        hot_hashes[row.column_name].append(row.value)
    return dict(hot_hashes)


def _salt(
    key: Column | str,
    hot_hashes: Sequence[int],
    all_keys: Sequence[str],
    num_salts: int,
) -> Column:
    """Return a salt in ``[0, num_salts)`` for rows with a hot key, and 0 for all other rows."""
    # The source partition ID is stable across task retries and distinguishes otherwise identical rows.
    salt = F.pmod(
        F.spark_partition_id().cast("bigint") + F.hash(*all_keys), F.lit(num_salts)
    ).cast("int")
    return F.when(F.xxhash64(key).isin(hot_hashes), salt).otherwise(0)


def _explode_salts(
    key: Column | str, hot_hashes: Sequence[int], num_salts: int
) -> Column:
    """Generate one row for each salt that :func:`_salt` can assign to the key."""
    return F.explode(
        F.sequence(
            F.lit(0),
            F.when(F.xxhash64(key).isin(hot_hashes), num_salts - 1).otherwise(0),
        )
    )


def _join_skewed_dimension(
    fact_df: DataFrame,
    dim_df: DataFrame,
    condition: Column,
    dimension: Dimension,
    num_salts: int,
) -> DataFrame:
    """Join a prepared dimension, salting its hot keys and replicating the matching facts for each salt."""
    if dimension.how in ("semi", "anti"):
        return fact_df.join(
            dim_df.drop(*dimension.sources).distinct(), condition, dimension.how
        )
    key = dimension.fact_key
    dim_key = F.col("_key").try_cast(_get_column_type(fact_df, dimension.fact_key))
    unreplicated_df = (
        dim_df.filter(F.col("_copy") == 0) if "_copy" in dim_df.columns else dim_df
    )
    hot_hashes = find_hot_keys(
        unreplicated_df.filter(dim_key == F.col("_key")).select(dim_key.alias(key)),
        [key],
    ).get(key)
    if not hot_hashes:
        return fact_df.join(dim_df, condition, dimension.how)

    salted_dim_df = dim_df.withColumn(
        "_part", _salt(dim_key, hot_hashes, ["_key"], num_salts)
    )
    replicated_fact_df = fact_df.withColumn(
        "_for_part", _explode_salts(key, hot_hashes, num_salts)
    )
    joined_df = replicated_fact_df.join(
        salted_dim_df, condition & (F.col("_for_part") == F.col("_part")), dimension.how
    )
    # A hot key always matches in some salt bucket, so replicas that hit an empty bucket are not unmatched facts.
    return joined_df.filter(
        F.isnotnull("_part") | ~F.xxhash64(key).isin(hot_hashes)
    ).drop("_part", "_for_part")


def _check_duplicate_columns(
    fact_df: DataFrame, dimensions: Sequence[Dimension]
) -> None:
    added_cols = [name for dimension in dimensions for name in dimension.columns]
    name_counts = Counter(name.lower() for name in [*fact_df.columns, *added_cols])
    if duplicates := sorted(name for name in name_counts if name_counts[name] > 1):
        raise ValueError(
            f"The joined rows would have these columns more than once: {', '.join(duplicates)}"
        )


def _filter_referenced_rows(
    fact_df: DataFrame, key: str, dim_df: DataFrame
) -> DataFrame:
    """Filter a prepared dimension to the rows referenced by the fact table."""
    fact_keys_df = fact_df.select(F.col(key).alias("_wanted")).distinct()
    return dim_df.join(fact_keys_df, F.col("_key") == F.col("_wanted"), "semi")


def star_join(
    fact_df: DataFrame,
    dimensions: Sequence[Dimension],
    *,
    history: DataFrame | None = None,
) -> DataFrame:
    """Join a batch or streaming ``fact_df`` to each of ``dimensions`` in one plan.

    Dimensions within the broadcast threshold are left for Spark to broadcast. If the fact table fits instead,
    larger dimensions are filtered to its keys as they are read. If both are large, the facts are sampled for hot
    keys, which are salted, and the matching dimension rows are replicated for each salt. Dimensions with
    ``may_repeat`` set are sampled and salted in the same way.

    If given, ``history`` is sampled instead of ``fact_df``. Pass earlier rows of a stream, which can't be sampled
    directly, or the materialized input of an expensive plan.
    """
    _check_duplicate_columns(fact_df, dimensions)
    prepared_dims = [
        (dimension, dimension.prepared(fact_df)) for dimension in dimensions
    ]
    large_dim_keys = sorted(
        {
            dimension.fact_key
            for dimension, dim_df in prepared_dims
            if not fits_broadcast(dim_df)
        }
    )
    can_broadcast_facts = (
        bool(large_dim_keys) and not fact_df.isStreaming and fits_broadcast(fact_df)
    )
    sample_source_df = fact_df if history is None else history
    shuffle_keys = (
        [] if can_broadcast_facts or sample_source_df.isStreaming else large_dim_keys
    )
    hot_hashes = find_hot_keys(sample_source_df, shuffle_keys) if shuffle_keys else {}

    num_salts = int(fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_cols = {
        f"_salt_{key}": _salt(key, hashes, large_dim_keys, num_salts)
        for key, hashes in hot_hashes.items()
    }
    joined_df = fact_df.withColumns(salt_cols)
    for dimension, dim_df in prepared_dims:
        key = dimension.fact_key
        condition = F.col(key) == F.col("_key")
        if key in hot_hashes:
            dim_df = dim_df.withColumn(
                "_copy",
                _explode_salts(
                    F.col("_key").try_cast(_get_column_type(fact_df, key)),
                    hot_hashes[key],
                    num_salts,
                ),
            )
            condition &= F.col(f"_salt_{key}") == F.col("_copy")
        elif can_broadcast_facts and key in large_dim_keys:
            dim_df = _filter_referenced_rows(fact_df, key, dim_df)
        if dimension.may_repeat and key in shuffle_keys:
            joined_df = _join_skewed_dimension(
                joined_df, dim_df, condition, dimension, num_salts
            )
        else:
            joined_df = joined_df.join(dim_df, condition, dimension.how)
        joined_df = joined_df.drop("_key", "_copy")
    return joined_df.drop(*salt_cols)


def join_aligned(key: str, first_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Inner-join tables one-to-one on the unique ID in their first columns, renamed to ``key``.

    All joins use the same key, so each table is shuffled at most once, and unique keys can't be skewed.
    """
    joined_df = first_df.withColumnRenamed(first_df.columns[0], key)
    for other_df in other_dfs:
        joined_df = joined_df.join(
            other_df.withColumnRenamed(other_df.columns[0], key), key
        )
    return joined_df


def with_group_aggregates(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add group-level aggregates to each row. Rows with a null ``key`` are dropped.

    Aggregates and joins back, because a window would send an entire group to one task. ``df`` is read more than
    once, so pass a materialized table rather than an expensive plan.
    """
    # Spark can't split skewed partitions of a join that reads directly from an aggregation, so materialize it first.
    agg_df = materialize_unless_small(
        df.groupBy(key).agg(*[expr.alias(name) for name, expr in aggregates.items()])
    )
    return star_join(df, [Dimension(agg_df, key, key, list(aggregates))])
