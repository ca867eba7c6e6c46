"""Compaction of the small files that micro-batches write to a bronze table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse.functions.dates import year_month
from tierhouse.operators.quality import ConstraintError
from tierhouse.sinks.database import Database
from tierhouse.sources.snapshots import Snapshot

MONTH = "landing_month"


def compact(
    bronze: DataFrame,
    timestamp_col: str,
    database: Database,
    table: str = "bronze_compacted",
) -> DataFrame:
    """Write a compacted copy of ``bronze``, partitioned by the month of ``timestamp_col``.

    The source is not modified, since a stream may still be writing to it. The rebalance hint coalesces a small
    partition into one file and splits a large one across tasks. Raises ``ConstraintError`` if the row counts differ.
    """
    rebalanced = bronze.withColumn(MONTH, year_month(timestamp_col)).hint(
        "rebalance", MONTH
    )
    stored = database.overwrite(
        table, rebalanced, comment="Bronze rows by landing month", partition_by=[MONTH]
    )
    if (target_count := stored.count()) != (source_count := bronze.count()):
        raise ConstraintError(
            f"{table} has {target_count} rows, but its source has {source_count}"
        )
    return stored


def bronze_compaction(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Compact the reports by landing month and return the new table."""
    return compact(
        Snapshot(spark, data_dir).reports(),
        "landed_at",
        database or Database.scratch(spark),
    )
