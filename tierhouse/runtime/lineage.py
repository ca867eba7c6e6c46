"""Lineage truncation that tolerates executor loss by writing to the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame

from tierhouse.runtime.folders import (
    FolderAllocator,
    create_scratch_folder,
    get_shared_folder,
)
from tierhouse.runtime.session import session_settings
from tierhouse.runtime.sizes import fits_broadcast

# Shuffle files are not needed once the result is written. By default Spark keeps them until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Cleanup callbacks for the active intermediate_tables() block, or None outside of one.
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, giving later steps column pruning and accurate size statistics.

    The files are kept until the enclosing :func:`intermediate_tables` block exits, or else until the application ends.
    """
    spark = df.sparkSession
    allocator = FolderAllocator(df.sparkSession)
    if removals := _cleanup_stack.get():
        path = allocator.new(get_shared_folder(spark), prefix="tierhouse-")
        removals.callback(allocator.discard, path)
    else:
        path = f"{create_scratch_folder(spark)}/rows"
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _removed_by(removals: ExitStack | None) -> Iterator[None]:
    token = _cleanup_stack.set(removals)
    try:
        yield
    finally:
        _cleanup_stack.reset(token)


@contextmanager
def intermediate_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete everything materialized in the block on exit. Yields a ``materialize`` for results that outlive it."""
    outer_stack = _cleanup_stack.get()

    def materialize_result(df: DataFrame) -> DataFrame:
        with _removed_by(outer_stack):
            return materialize(df)

    with ExitStack() as removals, _removed_by(removals):
        yield materialize_result


def materialize_unless_small(df: DataFrame) -> DataFrame:
    """Materialize a join input unless its estimated size is already within the broadcast threshold.

    The optimizer estimates an aggregate to be as large as its input. With the actual size, it can plan a broadcast
    join up front if the data fits the threshold, avoiding an unnecessary shuffle of the other side.
    """
    return df if fits_broadcast(df) else materialize(df)


def checkpoint_partitions(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint, preserving its partitioning and ordering."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
