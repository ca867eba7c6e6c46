"""Folder utilities built on the Hadoop FileSystem API, which supports any storage that Spark can read."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextlib import closing
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

# Writer options that force the _SUCCESS marker used by :func:`list_complete_subfolders`, regardless of cluster defaults.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_HIDDEN_PREFIXES = ("_", ".")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that the catalog and writers resolve it to the same location."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def parent(path: str) -> str:
    """Return the parent folder of a path."""
    return path.rpartition("/")[0]


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if the folder doesn't exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_complete_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subfolders that have a ``_SUCCESS`` marker."""
    return [
        name
        for name in children(spark, folder)
        if is_complete(spark, f"{folder}/{name}")
    ]


def list_partitions(spark: SparkSession, folder: str) -> dict[int, str]:
    """Map each partition value to its path, for output partitioned by an integer column."""
    return {
        int(name.partition("=")[2]): f"{folder}/{name}"
        for name in children(spark, folder)
    }


def _java_array_to_df(spark: SparkSession, java_array, column: str) -> DataFrame:
    """Convert a JVM array to a DataFrame with one string column, without transferring the elements to Python."""
    jvm = spark._jvm
    to_string = getattr(jvm, "com.google.common.base.Functions").toStringFunction()
    items = getattr(jvm, "scala.collection.JavaConverters").seqAsJavaList(
        jvm.scala.Predef.genericWrapArray(java_array)
    )
    strings = getattr(jvm, "com.google.common.collect.Lists").transform(
        items, to_string
    )
    dataset = spark._jsparkSession.createDataset(
        strings, getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    return DataFrame(dataset.toDF(), spark).toDF(column)


def list_input_files(source: DataFrame) -> DataFrame:
    """Return the ``uri`` of every file that Spark has listed for a file source, including files with no rows."""
    return _java_array_to_df(source.sparkSession, source._jdf.inputFiles(), "uri")


def glob_paths(spark: SparkSession, pattern: str) -> DataFrame:
    """Return each ``path`` that matches a glob pattern, including hidden files that Spark's readers skip."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.globStatus(hadoop_path)
    )
    return _java_array_to_df(spark, paths, "path")


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def create_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder and any missing parents, and return its path."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    return folder


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small new file, and return its fully qualified path."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)
    return qualify_path(spark, path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file within the same file system."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.rename(hadoop_path, _get_fs_and_path(spark, new_path)[1]):
        raise OSError(f"Can't rename {path} to {new_path}")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, which the cluster names in ``spark.checkpoint.dir``."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can read and write."
            )
        folder = tempfile.mkdtemp(prefix="tierhouse-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty temporary folder under the shared folder. It is deleted when the application exits."""
    folder = create_folder(
        spark, f"{get_shared_folder(spark)}/tierhouse-{uuid.uuid4().hex}"
    )
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.deleteOnExit(hadoop_path)
    return folder


class FolderAllocator:
    """Allocates unique folder paths that sort chronologically, and only deletes folders that it allocated."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._handed_out: set[str] = set()

    def new(self, parent_folder: str, prefix: str = "") -> str:
        """Allocate a unique path under ``parent_folder``, without creating the folder."""
        folder = f"{parent_folder}/{prefix}{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        self._handed_out.add(folder)
        return folder

    def discard(self, folder: str) -> None:
        """Delete a folder if it or its parent was allocated by :meth:`new`; otherwise do nothing."""
        if folder in self._handed_out or parent(folder) in self._handed_out:
            file_system, hadoop_path = _get_fs_and_path(self._spark, folder)
            file_system.delete(hadoop_path, True)
            self._handed_out.discard(folder)


def find_completed_write(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the completed :func:`write_once` output in ``folder``, if any."""
    return next(
        (f"{folder}/{name}" for name in list_complete_subfolders(spark, folder)), None
    )


def write_once(
    spark: SparkSession, folder: str, write_fn: Callable[[str], None]
) -> str:
    """Write idempotently: call ``write_fn`` on a new subfolder unless a prior attempt completed. Return the output path."""
    if completed_path := find_completed_write(spark, folder):
        return completed_path
    attempt_path = FolderAllocator(spark).new(folder)
    write_fn(attempt_path)
    return attempt_path
