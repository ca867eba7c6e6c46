"""Streaming deduplication over the full history, with no watermark.

``dropDuplicates`` without a watermark would keep a second copy of the whole table as state, and send all duplicates of
a row to one task. Instead, the target table serves as the state: each row is stored with a fingerprint, and a
micro-batch reads only that column, pruned to the period partitions it has rows for. Duplicates within a micro-batch
are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierhouse.operators.joins import Dimension, star_join
from tierhouse.sinks.database import Database
from tierhouse.streaming.sinks import start_batch_append

PERIOD, FINGERPRINT = "period", "fingerprint"
_MAX_PERIODS = 4096


def fingerprint(*columns: str) -> Column:
    """Return a SHA-256 hash of scalar columns that is position-sensitive and distinguishes nulls from empty strings."""
    string_cols = [F.col(name).cast("string") for name in columns]
    return F.unhex(
        F.sha2(
            F.concat_ws(
                ",",
                *[F.concat_ws(":", F.octet_length(col), col) for col in string_cols],
            ),
            256,
        )
    )


def filter_new_rows(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` whose fingerprint is not in the matching periods of ``existing_df``."""
    periods = [row[PERIOD] for row in df.select(PERIOD).distinct().collect()]
    pruned_df = existing_df.filter(F.col(PERIOD).isin(periods))
    return star_join(
        df, [Dimension(pruned_df, FINGERPRINT, FINGERPRINT, how="anti")]
    ).distinct()


def start_distinct_append(
    stream_df: DataFrame,
    database: Database,
    table: str,
    period: Column,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Start appending rows to ``table``, deduplicating across the current run and all previous runs.

    ``period`` is an integer partition expression that depends only on the row, such as the week it was created.
    """

    def deduplicate_batch(batch_df: DataFrame) -> DataFrame:
        keyed_df = batch_df.withColumns(dedup_cols)
        return (
            keyed_df
            if batch_df.isStreaming
            else filter_new_rows(keyed_df, database.read(table))
        )

    dedup_cols = {
        FINGERPRINT: fingerprint(*stream_df.columns),
        PERIOD: F.coalesce(F.pmod(period, _MAX_PERIODS), F.lit(0)),
    }
    return start_batch_append(
        stream_df,
        database,
        table,
        deduplicate_batch,
        partition_by=PERIOD,
        interval=interval,
    )


def read_distinct(database: Database, table: str) -> DataFrame:
    """Read a table written by :func:`start_distinct_append`, without the fingerprint and period columns."""
    return database.read(table).drop(FINGERPRINT, PERIOD)
