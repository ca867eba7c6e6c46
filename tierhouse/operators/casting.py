"""Cast string columns to numeric types and report the values that fail to cast."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.numbers import (
    DECIMAL,
    INTEGER,
    matches,
    real_number,
    whole_number,
)
from tierhouse.functions.text import MISSING_TOKENS, is_missing
from tierhouse.operators.constants import constant_rows

_PARSERS = {"bigint": whole_number, "double": real_number}
_PATTERNS = {"bigint": INTEGER, "double": DECIMAL}
_OUTCOMES = ("null", "token", "valid", "rejected")


def nullify_missing_tokens(
    df: DataFrame, columns: Sequence[str], tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Replace missing-value tokens, including padded ones, with null. Other values are unchanged."""
    return df.withColumns(
        {name: F.when(~is_missing(name, tokens), F.col(name)) for name in columns}
    )


def cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to 'bigint' or 'double'. Values that fail to parse become null.

    ``missing_cells`` counts each row's nulls and missing-value tokens; ``rejected_cells`` counts its other failures.
    """
    missing_count = reduce(
        operator.add, [is_missing(name).cast("int") for name in column_types]
    )
    null_count = reduce(
        operator.add, [F.isnull(name).cast("int") for name in column_types]
    )
    cast_exprs = {
        name: _PARSERS[data_type](name) for name, data_type in column_types.items()
    }
    return df.withColumns({"missing_cells": missing_count, **cast_exprs}).withColumn(
        "rejected_cells", null_count - F.col("missing_cells")
    )


def cast_outcomes(
    tables: Mapping[str, DataFrame], types_by_table: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Summarize how :func:`cast_columns` would handle each column in ``types_by_table``.

    Returns counts of nulls, missing-value tokens, valid and rejected values, plus the most frequent rejected value.
    """
    outcome_dfs = []
    for table, column_types in types_by_table.items():
        is_valid = F.coalesce(
            *[
                F.when(F.col("column_name") == name, matches("text", _PATTERNS[t]))
                for name, t in column_types.items()
            ]
        )
        outcome = (
            F.when(F.isnull("text"), "null")
            .when(is_valid, "valid")
            .when(is_missing("text"), "token")
        )
        outcome_dfs.append(
            tables[table]
            .unpivot(
                F.lit(table).alias("table_name"),
                list(column_types),
                "column_name",
                "text",
            )
            .withColumn("outcome", outcome.otherwise("rejected"))
        )
    rejected_value = F.when(F.col("outcome") == "rejected", F.trim("text")).alias(
        "rejected"
    )
    outcome_counts = (
        reduce(DataFrame.union, outcome_dfs)
        .groupBy("table_name", "column_name", "outcome", rejected_value)
        .count()
    )
    column_keys = [
        (table, column)
        for table, column_types in types_by_table.items()
        for column in column_types
    ]
    all_columns_df = constant_rows(
        outcome_counts.sparkSession,
        column_keys,
        table_name="string",
        column_name="string",
    )
    frequency_sort_key = F.when(
        F.col("rejected").isNotNull(), F.struct(-F.col("count"), "rejected")
    )
    return (
        outcome_counts.unionByName(all_columns_df, allowMissingColumns=True)
        .groupBy("table_name", "column_name")
        .agg(
            *[
                F.sum(F.when(F.col("outcome") == o, F.col("count")).otherwise(0)).alias(
                    f"{o}_count"
                )
                for o in _OUTCOMES
            ],
            F.min(frequency_sort_key)["rejected"].alias("top_rejected"),
        )
    )
