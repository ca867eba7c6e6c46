"""Helpers for running this package's Python code on executors in batches of bounded size."""

from __future__ import annotations

import hashlib
import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tierhouse.llm.arrays import run_start_mask, run_bounds
from tierhouse.runtime.folders import create_scratch_folder, write_bytes

Batches = Iterator[pa.RecordBatch]

# Bounds task memory: each byte of text in a slice takes eight bytes in each of several arrays.
SLICE_SIZE = 1 << 20
# Transferring a batch to Python holds several copies of it in memory. Spark's default limit is 64 MB.
BATCH_BYTES = 8 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_distributed_files: set[tuple[str, str]] = set()
_distribution_lock = threading.Lock()


def _distribute_once(
    spark: SparkSession, add_file: Callable[[str], None], suffix: str, content: bytes
) -> str:
    name = f"tierhouse-{hashlib.sha256(content).hexdigest()[:32]}{suffix}"
    with _distribution_lock:
        if (key := (spark.sparkContext.applicationId, name)) not in _distributed_files:
            add_file(
                write_bytes(spark, f"{create_scratch_folder(spark)}/{name}", content)
            )
            _distributed_files.add(key)
    return name


def distribute_file(spark: SparkSession, suffix: str, content: bytes) -> str:
    """Distribute a file to all current and future executors, and return its name for ``SparkFiles.get``."""
    return _distribute_once(spark, spark.sparkContext.addFile, suffix, content)


@cache
def _zip_library(folder: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in sorted(folder.rglob("*.py")):
            archive.write(module, module.relative_to(folder.parent))
    return buffer.getvalue()


def distribute_library(spark: SparkSession) -> None:
    """Make the library importable on executors. If imported from a zip, it was already shipped by ``--py-files``."""
    if (package_dir := Path(__file__).parents[1]).is_dir():
        _distribute_once(
            spark, spark.sparkContext.addPyFile, ".zip", _zip_library(package_dir)
        )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping the library to executors and limiting off-heap memory use."""

    def apply_and_release(batches: Batches) -> Batches:
        yield from func(batches)
        # Python workers are reused across tasks, and their memory pools would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    spark = df.sparkSession
    distribute_library(spark)
    # The result is evaluated lazily, so the setting cannot be restored on return.
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return df.mapInArrow(apply_and_release, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str | int, size: int = SLICE_SIZE
) -> Batches:
    """Slice batches to about ``size`` bytes or list items of ``column`` each, never splitting a value."""
    for batch in batches:
        values = batch.column(column)
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        cumulative_sizes = np.cumsum(
            length_func(values).fill_null(0).to_numpy(), dtype=np.int64
        )
        for first, last in zip(
            *run_bounds(run_start_mask(cumulative_sizes // size)), strict=True
        ):
            yield batch.slice(first, last - first + 1)


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence],
    added_ddl: str,
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Add or replace the columns declared in ``added_ddl`` by applying ``compute`` to slices of ``source``."""
    added_schema = StructType.fromDDL(added_ddl)
    # Use positional column names so that duplicate names and special characters pass through Arrow.
    input_df = df.select(source.alias("_computed_from"), "*").drop(*added_schema.names)
    names = [*input_df.columns[1:], *added_schema.names]
    types = [field.dataType for field in [*input_df.schema.fields[1:], *added_schema]]
    schema = StructType(
        [StructField(f"_{i}", data_type) for i, data_type in enumerate(types)]
    )

    def append_columns(batches: Batches) -> Batches:
        for batch in slice_batches(batches, 0, size):
            yield pa.record_batch(
                [*batch.columns[1:], *compute(batch.column(0))], names=schema.names
            )

    positional_df = input_df.toDF(*[f"_{i}" for i in range(len(input_df.columns))])
    return map_batches(positional_df, append_columns, schema).toDF(*names)


def preaggregate_counts(
    partial_counts: Iterable[pa.Table], max_rows: int = 1 << 19
) -> Batches:
    """Sum column ``n`` grouped by all other columns, flushing the partial sums as they approach ``max_rows``."""

    def sum_counts(tables: list[pa.Table]) -> pa.Table:
        keys = [name for name in tables[0].column_names if name != "n"]
        sums = (
            pa.concat_tables(tables)
            .group_by(keys, use_threads=False)
            .aggregate([("n", "sum")])
        )
        return sums.rename_columns({"n_sum": "n"}).select(tables[0].column_names)

    buffer: list[pa.Table] = []
    for counts in partial_counts:
        buffer.append(counts)
        if sum(map(len, buffer)) > max_rows:
            buffer = [sum_counts(buffer)]
            if len(buffer[0]) > max_rows // 2:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from sum_counts(buffer).to_batches()
