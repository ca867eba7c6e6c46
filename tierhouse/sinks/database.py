"""A catalog database that overwrites tables without exposing partial writes.

New data is written to a new folder, ``<location>/<table>/<version>``, and the catalog is pointed at it once
the write succeeds. A failed write leaves the previous version readable, a table can be rebuilt from
itself, and a stream reading the previous version doesn't lose its files. All tables are external,
so dropping one deletes no data; versions from earlier runs are left to the storage retention policy.
"""

from __future__ import annotations

import logging
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierhouse.functions.quoting import quote_name, quote_sql_string
from tierhouse.runtime import folders
from tierhouse.runtime.session import session_settings

log = logging.getLogger(__name__)

ACCEPTED_FOLDER = "accepted=true"
REJECTED_FOLDER = "accepted=false"
_RETAINED_VERSIONS = 2
# Tasks that write to fewer partitions than this skip the pre-write sort.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}

# Maps integer partition values to partition locations.
PartitionFolders = Mapping[tuple[int, ...], str]


def _partition_clause(columns: Sequence[str], values: Sequence[int]) -> str:
    partition_spec = ", ".join(
        f"{quote_name(column)} = {value:d}"
        for column, value in zip(columns, values, strict=True)
    )
    return f"PARTITION ({partition_spec})"


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing on a key. Tables with the same bucket count can be joined on that key without a shuffle."""

    key: str
    count: int


@dataclass(frozen=True)
class SplitTarget:
    """One of the two target tables of a split write, and the columns it exposes."""

    table: str
    columns: Sequence[str]
    comment: str = ""


@dataclass(frozen=True)
class SplitResult:
    """The output of a split write: the accepted and rejected tables, plus all rows with the full schema."""

    accepted: DataFrame
    rejected: DataFrame
    everything: DataFrame


class Database:
    """A database in the session catalog, created with the given comment and properties if it doesn't exist."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        *,
        comment: str = "",
        properties: Mapping[str, str] | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.name = name
        self.location = folders.qualify_path(spark, location)
        self.file_format = file_format
        self._own = folders.FolderAllocator(spark)
        self._versions: dict[tuple[str, ...], list[str]] = defaultdict(list)
        properties_sql = ", ".join(
            f"{quote_sql_string(key)} = {quote_sql_string(value)}"
            for key, value in (properties or {}).items()
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_name(name)} COMMENT {quote_sql_string(comment)} "
            f"LOCATION {quote_sql_string(self.location)}"
            + (f" WITH DBPROPERTIES ({properties_sql})" if properties_sql else "")
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Database:
        """Create a temporary database in the shared folder. Its files are kept until the application ends."""
        return cls(
            spark, f"scratch_{uuid.uuid4().hex}", folders.create_scratch_folder(spark)
        )

    @classmethod
    def recreate(
        cls, spark: SparkSession, name: str, location: str, *, comment: str = ""
    ) -> Database:
        """Return an empty database, dropping any existing tables. Unlike ``DROP DATABASE``, this deletes no files."""
        database = cls(spark, name, location, comment=comment)
        tables = spark.sql(f"SHOW TABLES IN {quote_name(name)}").collect()
        database.clear(*[table.tableName for table in tables if not table.isTemporary])
        return database

    def qualified(self, table: str) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return f"{quote_name(self.name)}.{quote_name(table)}"

    def exists(self, table: str) -> bool:
        """Return whether a table or view with this name exists in the catalog."""
        return self.spark.catalog.tableExists(self.qualified(table))

    def refresh(self, table: str) -> None:
        """Invalidate the session's cached file listing for a table."""
        self.spark.catalog.refreshTable(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        """Refresh and read a table, picking up new data written by streams and other sessions."""
        self.refresh(table)
        return self.spark.table(self.qualified(table))

    def create(
        self,
        table: str,
        df: DataFrame,
        *,
        comment: str = "",
        location: str | None = None,
        buckets: BucketSpec | None = None,
        if_not_exists: bool = False,
    ) -> DataFrame:
        """Create a table from ``df`` and return its contents.

        An existing table is never modified: the call fails, or is a no-op with ``if_not_exists``.
        """
        folder = (
            folders.qualify_path(self.spark, location)
            if location
            else self._new_version(table)
        )
        clauses = [
            "CREATE TABLE IF NOT EXISTS" if if_not_exists else "CREATE TABLE",
            f"{self.qualified(table)} USING {self.file_format}",
            (
                f"CLUSTERED BY ({quote_name(buckets.key)}) INTO {buckets.count} BUCKETS"
                if buckets
                else ""
            ),
            f"COMMENT {quote_sql_string(comment)} LOCATION {quote_sql_string(folder)}",
        ]
        ddl = " ".join(clauses).replace("{", "{{").replace("}", "}}")
        self.spark.sql(ddl + " AS SELECT * FROM {rows}", rows=df)
        return self.read(table)

    def overwrite(
        self,
        table: str,
        df: DataFrame,
        *,
        comment: str = "",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Create or replace a table and return its contents."""
        folder = self._new_version(table)
        self.write_folder(df, folder, *partition_by)
        self.attach(
            table, df.schema, folder, comment=comment, partition_by=partition_by
        )
        if partition_by:
            self.spark.catalog.recoverPartitions(self.qualified(table))
        self._retire_versions((table,), folder)
        return self.read(table)

    def overwrite_split(
        self,
        df: DataFrame,
        is_accepted: Column,
        accepted: SplitTarget,
        rejected: SplitTarget,
    ) -> SplitResult:
        """Split ``df`` into accepted and rejected tables in a single pass, and log a warning if any rows are rejected.

        Both outputs are written with all columns, so null out wide columns in rows whose target doesn't need them.
        """
        folder = self._new_version(accepted.table)
        self.write_split_folder(df, folder, is_accepted)
        paths = [
            folders.create_folder(self.spark, f"{folder}/{subfolder}")
            for subfolder in (REJECTED_FOLDER, ACCEPTED_FOLDER)
        ]
        for target, path in zip((rejected, accepted), paths, strict=True):
            self.attach(
                target.table,
                df.select(*target.columns).schema,
                path,
                comment=target.comment,
            )
        self._retire_versions((accepted.table, rejected.table), folder)
        if folders.children(self.spark, paths[0]):
            log.warning(
                "Some input for %s was set aside in %s.%s",
                accepted.table,
                self.name,
                rejected.table,
            )
        combined_df = self.spark.read.load(paths, self.file_format, df.schema)
        return SplitResult(
            self.read(accepted.table), self.read(rejected.table), combined_df
        )

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table as new files, matching columns by name, and return the full table."""
        df.select(*self.read(table).columns).write.insertInto(self.qualified(table))
        return self.read(table)

    def clear(self, *tables: str) -> None:
        """Drop tables and reset the checkpoints of streams that write to them, so the next run starts from scratch."""
        for table in tables:
            self._drop(table)
            if folders.exists(self.spark, f"{self.location}/{table}"):
                folders.create_folder(self.spark, self._new_version(table))

    def current_folder(self, table: str) -> str:
        """Get or create the latest version folder of a table that is appended to in place, such as a streaming sink."""
        versions = folders.children(self.spark, f"{self.location}/{table}")
        if versions:
            return f"{self.location}/{table}/{versions[-1]}"
        return folders.create_folder(self.spark, self._new_version(table))

    def write_folder(self, df: DataFrame, folder: str, *partition_by: str) -> None:
        """Write ``df`` and a success marker to a new folder that is not yet registered in the catalog."""
        with session_settings(
            df.sparkSession, _CONCURRENT_WRITER_SETTINGS if partition_by else {}
        ):
            df.write.save(
                folder,
                self.file_format,
                partitionBy=list(partition_by) or None,
                **folders.SUCCESS_MARKER_OPTIONS,
            )

    def write_split_folder(
        self, df: DataFrame, folder: str, is_accepted: Column
    ) -> None:
        """Write ``df`` to a new folder in one commit, partitioned into ``ACCEPTED_FOLDER`` and ``REJECTED_FOLDER``."""
        self.write_folder(
            df.withColumn("accepted", F.coalesce(is_accepted, F.lit(False))),
            folder,
            "accepted",
        )

    def attach(
        self,
        table: str,
        schema: StructType,
        folder: str,
        *,
        comment: str = "",
        partition_by: Sequence[str] = (),
    ) -> None:
        """Register ``folder`` as the location of ``table``, in one catalog update if the schema is unchanged."""
        name = self.qualified(table)
        if not partition_by and self._can_move(table, schema):
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION {quote_sql_string(folder)}"
            )
            return
        self._drop(table)
        partitioning = (
            f"PARTITIONED BY ({', '.join(map(quote_name, partition_by))})"
            if partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING {self.file_format} {partitioning} "
            f"COMMENT {quote_sql_string(comment)} LOCATION {quote_sql_string(folder)}"
        )

    def add_partitions(
        self, table: str, columns: Sequence[str], partitions: PartitionFolders
    ) -> None:
        """Register folders as table partitions in one catalog update. Existing partitions are left unchanged."""
        if partitions:
            partitions_sql = " ".join(
                f"{_partition_clause(columns, key)} LOCATION {quote_sql_string(path)}"
                for key, path in partitions.items()
            )
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table)} ADD IF NOT EXISTS {partitions_sql}"
            )

    def move_partitions(
        self, table: str, columns: Sequence[str], partitions: PartitionFolders
    ) -> None:
        """Update partition locations in the catalog without moving any files."""
        alter_sql = f"ALTER TABLE {self.qualified(table)}"
        for key, path in partitions.items():
            self.spark.sql(
                f"{alter_sql} {_partition_clause(columns, key)} SET LOCATION {quote_sql_string(path)}"
            )

    def drop_partitions(
        self, table: str, columns: Sequence[str], keys: Sequence[tuple[int, ...]]
    ) -> None:
        """Drop partitions from a table in one catalog update, without deleting any files."""
        if keys:
            partitions_sql = ", ".join(_partition_clause(columns, key) for key in keys)
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table)} DROP IF EXISTS {partitions_sql}"
            )

    def create_view(self, view: str, query: str) -> None:
        """Create or update a view from a SQL query."""
        if self.exists(view):
            self.spark.sql(f"ALTER VIEW {self.qualified(view)} AS {query}")
        else:
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(view)} AS {query}")

    def _new_version(self, table: str) -> str:
        return self._own.new(f"{self.location}/{table}")

    def _retire_versions(self, tables: tuple[str, ...], latest_version: str) -> None:
        versions = self._versions[tables]
        versions.append(latest_version)
        if len(versions) > _RETAINED_VERSIONS:
            self._own.discard(versions.pop(0))

    def _kind(self, table: str) -> str | None:
        return (
            self.spark.catalog.getTable(self.qualified(table)).tableType
            if self.exists(table)
            else None
        )

    def _can_move(self, table: str, schema: StructType) -> bool:
        if self._kind(table) != "EXTERNAL":
            return False
        existing = self.spark.catalog.listColumns(self.qualified(table))
        expected = [
            (field.name, field.dataType.simpleString(), False) for field in schema
        ]
        return [
            (column.name, column.dataType, column.isPartition or column.isBucket)
            for column in existing
        ] == expected

    def _drop(self, table: str) -> None:
        table_type = self._kind(table)
        if table_type == "MANAGED":
            raise ValueError(
                f"{self.name}.{table} is a managed table; replacing it would delete its files."
            )
        if table_type:
            self.spark.sql(
                f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {self.qualified(table)}"
            )
