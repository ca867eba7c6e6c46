"""Read raw files from a flat folder, with one row per file or per line. Parsing is a separate step."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierhouse.runtime import folders
from tierhouse.runtime.lineage import materialize, materialize_unless_small
from tierhouse.runtime.session import session_settings

_BINARY_FILE_OPTIONS = {
    "format": "binaryFile",
    "schema": "path string, modificationTime timestamp, length bigint, content binary",
}
BATCH_BYTES = 256 << 30
_FILE_OPEN_COST_BYTES = 128 << 10
# By default a file stream ignores files over a week older than the newest one, which could skip late-arriving files.
_MAX_FILE_AGE = "36500d"


def stream_options(
    max_files: int | None = None, max_bytes: int = BATCH_BYTES
) -> dict[str, str]:
    """Return options to stream files of any age, limiting micro-batches to ``max_files`` if set, else ``max_bytes``.

    A failure reprocesses at most one micro-batch, regardless of the backlog size.
    """
    rate_limit = (
        {"maxFilesPerTrigger": str(max_files)}
        if max_files
        else {"maxBytesPerTrigger": str(max_bytes)}
    )
    return {"maxFileAge": _MAX_FILE_AGE, **rate_limit}


def small_file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that tunes the session for reading many small files. Results are unaffected.

    By default, Spark launches a listing task per new file and packs at most 32 files into a read task, so the
    output table is nearly as fragmented as the input folder.
    """
    settings = {
        "spark.sql.files.openCostInBytes": str(_FILE_OPEN_COST_BYTES),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }
    return session_settings(spark, settings)


def _file_name(uri_col: str = "_metadata.file_path") -> Column:
    # '+' is literal in a URI, so escape it to stop url_decode from turning it into a space.
    return F.url_decode(
        F.replace(F.substring_index(uri_col, "/", -1), F.lit("+"), F.lit("%2B"))
    ).alias("file_name")


def _decode_text_files(files_df: DataFrame) -> DataFrame:
    landed_at = F.col("modificationTime").cast("timestamp_ntz").alias("landed_at")
    return files_df.select(
        _file_name(), landed_at, F.col("content").cast("string").alias("file_text")
    )


def _find_empty_files(files_df: DataFrame) -> DataFrame:
    listing_df = folders.list_input_files(files_df).select(_file_name("uri"))
    return listing_df.join(files_df.select(_file_name()), "file_name", "anti")


def read_text_files(
    spark: SparkSession, path: str, with_empty: bool = True
) -> DataFrame:
    """Read one row per file: file_name, landed_at, file_text. Empty files, if included, have a null landed_at."""
    files_df = spark.read.load(path, **_BINARY_FILE_OPTIONS)
    if not with_empty:
        return _decode_text_files(files_df)
    empty_files_df = _find_empty_files(files_df).withColumn("file_text", F.lit(""))
    return _decode_text_files(files_df).unionByName(
        empty_files_df, allowMissingColumns=True
    )


def stream_text_files(
    spark: SparkSession,
    folder: str,
    max_files: int | None = None,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream one row per incoming file: file_name, landed_at, file_text. Empty files are skipped."""
    return _decode_text_files(
        spark.readStream.options(**stream_options(max_files, max_bytes)).load(
            folder, **_BINARY_FILE_OPTIONS
        )
    )


def find_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files that Spark's readers silently skip: file_name and ``problem`` ('empty' or 'hidden_name').

    Dotfiles that don't end in .json are treated as in-progress uploads and are not reported.
    """
    empty_files_df = _find_empty_files(
        spark.read.load(folder, **_BINARY_FILE_OPTIONS)
    ).withColumn("problem", F.lit("empty"))
    hidden_files_df = folders.glob_paths(spark, f"{folder}/{{_*,.*.json}}")
    return empty_files_df.union(
        hidden_files_df.select(F.substring_index("path", "/", -1), F.lit("hidden_name"))
    )


def read_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read one row per line: file_name, line_no (1-based), line_text. By default CR, LF and CRLF all end a line.

    Large files are read in parallel splits. A line's number is its position within its split plus the line count
    of the file's preceding splits, so no file has to go through a single task.
    """
    lines_df = materialize(
        spark.read.text(path, lineSep=line_sep).select(
            F.col("_metadata.file_path").alias("uri"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line_text"),
        )
    )
    lines_before = F.sum("size").over(
        Window.partitionBy("uri").orderBy("split")
    ) - F.col("size")
    offsets_df = (
        lines_df.groupBy("uri", "split")
        .agg(F.count("*").alias("size"), F.min("place").alias("first_place"))
        .select(
            "uri",
            "split",
            _file_name("uri"),
            (lines_before - F.col("first_place") + 1).alias("shift"),
        )
    )
    line_no = (F.col("place") + F.col("shift")).alias("line_no")
    return lines_df.join(materialize_unless_small(offsets_df), ["uri", "split"]).select(
        "file_name", line_no, "line_text"
    )
