"""Exact data profiling for tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField

from tierhouse.operators.constants import constant_rows
from tierhouse.operators.keysets import union_keys


def _to_typed_struct(
    field: StructField, value_fields: Mapping[str, DataType]
) -> Column:
    """Wrap a column in a struct with one field per type, so that mixed types can be unpivoted without casting."""
    value_cols = [
        (
            F.col(field.name)
            if field.dataType == data_type
            else F.lit(None).cast(data_type)
        ).alias(name)
        for name, data_type in value_fields.items()
    ]
    return F.struct(*value_cols).alias(field.name)


def exact_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with row, null and distinct counts, min and max as strings, and max string length.

    Values are compared in their original type. The table is scanned once, and value counts are partially
    aggregated before the shuffle.
    """
    types = dict.fromkeys([StringType(), *(field.dataType for field in df.schema)])
    value_fields = {f"value_{i}": data_type for i, data_type in enumerate(types)}
    struct_cols = [_to_typed_struct(field, value_fields) for field in df.schema]
    unpivoted_df = (
        df.select(*struct_cols)
        .unpivot([], df.columns, "column_name", "cell")
        .select("column_name", "cell.*")
    )
    column_names_df = constant_rows(
        df.sparkSession, [(name,) for name in df.columns], column_name="string"
    )
    string_value = F.coalesce(*[F.col(name).cast("string") for name in value_fields])
    return (
        unpivoted_df.groupBy("column_name", *value_fields)
        .count()
        .unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"),
            F.coalesce(
                F.sum(F.when(string_value.isNull(), F.col("count"))), F.lit(0)
            ).alias("null_count"),
            F.count(string_value).alias("distinct_count"),
            F.coalesce(*[F.min(name).cast("string") for name in value_fields]).alias(
                "min_value"
            ),
            F.coalesce(*[F.max(name).cast("string") for name in value_fields]).alias(
                "max_value"
            ),
            F.max(F.length(string_value)).alias("max_length"),
        )
    )


def preview(tables: Mapping[str, DataFrame], num_rows: int = 5) -> DataFrame:
    """Return each table's first ``num_rows`` rows by key (its first column), unpivoted to a common schema.

    Only the key column is scanned in full. Filtering on the largest selected key then skips most of the other data.
    """
    key_dfs = {name: df.select(df.columns[0]).dropna() for name, df in tables.items()}
    smallest_keys_df = union_keys(
        {
            name: key_df.orderBy(key_df[0]).limit(num_rows)
            for name, key_df in key_dfs.items()
        }
    )
    upper_bounds = dict(sorted(smallest_keys_df.collect()))
    preview_dfs = []
    for name, df in tables.items():
        key, *value_cols = df.columns
        head_df = (
            df.filter(F.col(key) <= upper_bounds.get(name)).orderBy(key).limit(num_rows)
        )
        string_df = head_df.withColumns(
            {column: F.col(column).cast("string") for column in value_cols}
        )
        id_cols = [F.lit(name).alias("table_name"), F.col(key).alias("row_id")]
        preview_dfs.append(
            string_df.unpivot(id_cols, value_cols, "column_name", "cell_value")
        )
    return reduce(DataFrame.union, preview_dfs)


def flag_median_rows(
    histogram_df: DataFrame, group_col: str, value_col: str, count_col: str
) -> DataFrame:
    """Flag the one or two middle values of each group as ``is_median``; their mean is the exact median.

    ``histogram_df`` has one row per group and value, so the window spans distinct values rather than raw rows.
    """
    weight = F.when(F.col(value_col).isNotNull(), F.col(count_col))
    group_window = Window.partitionBy(group_col)
    total = F.sum(weight).over(group_window)
    running_total = F.sum(weight).over(group_window.orderBy(value_col))
    return histogram_df.withColumn(
        "is_median",
        (2 * (running_total - weight) <= total) & (2 * running_total >= total),
    )
