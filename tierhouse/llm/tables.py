"""Helpers for reading corpus tables and for deduplicating and filtering their rows by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.operators.keysets import (
    KeySet,
    has_unique_keys,
    filter_matched,
    filter_unmatched,
)
from tierhouse.runtime import folders
from tierhouse.runtime.lineage import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether ``<table>.parquet`` exists in the corpus directory."""
    return folders.exists(spark, f"{data_dir}/{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from the corpus directory, inferring the schema from its files."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def deduplicate_by_id(df: DataFrame, **columns: Column) -> DataFrame:
    """Select ``columns`` and deduplicate on the first, an integer id, for operators that join rows by id.

    Rows with a null id are dropped. For duplicate ids, one row with the greatest value in the second column is kept.
    """
    key, *value_columns = columns
    projected = df.select(*[column.alias(name) for name, column in columns.items()])
    projected = projected.withColumn(key, F.col(key).cast("bigint")).filter(
        F.col(key).isNotNull()
    )
    if has_unique_keys({key: projected}):
        return projected
    max_row = F.max_by(F.struct(*value_columns), F.struct(value_columns[0]))
    return materialize(
        projected.groupBy(key).agg(max_row.alias("row")).select(key, "row.*")
    )


def keep_ids(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is in the first column of ``ids``. As a bitmap, the ids can often be broadcast."""
    return filter_matched(df, {key: KeySet.common_to(ids)})


def drop_ids(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Return the rows that :func:`keep_ids` filters out."""
    return filter_unmatched(df, key, KeySet.common_to(ids))
