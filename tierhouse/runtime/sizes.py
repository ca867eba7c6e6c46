"""Size estimates based on optimizer statistics. None of them triggers a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame

_MIN_TASK_BYTES = 2 << 20
_MAX_TASK_BYTES = 256 << 20
_FEWEST_BUCKETS, _MOST_BUCKETS = 4, 100_000


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which tends to be too high for derived DataFrames."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def bucket_count(*tables: DataFrame) -> int:
    """Return a bucket count for the stored tables' combined size, aiming to use every core and keep tasks small."""
    total_bytes = sum(estimated_bytes(table) for table in tables)
    cores = tables[0].sparkSession.sparkContext.defaultParallelism
    num_buckets = max(
        min(cores, total_bytes // _MIN_TASK_BYTES), total_bytes // _MAX_TASK_BYTES
    )
    return min(max(num_buckets, _FEWEST_BUCKETS), _MOST_BUCKETS)
