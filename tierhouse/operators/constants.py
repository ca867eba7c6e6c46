"""Build small DataFrames from literal values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.evaluation import constant_array


def constant_rows(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: str
) -> DataFrame:
    """Build a DataFrame from literals in the query plan. Unlike ``createDataFrame``, this needs no Python worker.

    Reports union these rows with their input before the final aggregation, so that empty groups still appear.
    """
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in column_types.items()
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(constant_array(records, f"struct<{fields}>"))
    )
