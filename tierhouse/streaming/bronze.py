"""Ingest JSON array files from a landing folder into a bronze table, processing each file exactly once."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tierhouse.runtime.session import session_settings
from tierhouse.sinks.database import Database, SplitTarget
from tierhouse.sources import files
from tierhouse.sources.json import explode_fields, typed_fields
from tierhouse.sources.json_schema import (
    hinted_fields,
    infer_fields,
    stored_fields,
    to_schema,
)
from tierhouse.streaming.progress import BatchLog
from tierhouse.streaming.sinks import GrowingTable, WrittenBatch, start_split_append

OtherFields = Literal["drop", "typed", "text"]

_AUDIT_COLUMNS = ("receipt_time", "source_file")
# Reserved columns added to every micro-batch. The last one routes each row to one of the two tables.
_OWN_COLUMNS = (*_AUDIT_COLUMNS, "file_problem", "_landed_at", "accepted")
# The JVM won't JIT-compile methods over 8000 bytes, and by default Spark generates one method to convert all fields.
_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def _measure(batch: WrittenBatch) -> tuple[DataFrame, DataFrame]:
    valid_df = batch.written.filter(F.isnull("file_problem")).select("_landed_at")
    return valid_df, valid_df


@dataclass(frozen=True)
class Bronze:
    """The bronze table ``name``, with one row per ingested object plus its ``receipt_time`` and ``source_file``.

    Columns come from ``hints`` and are matched case-sensitively. With ``other_fields`` set to 'typed' or 'text', all
    other fields found in the folder on the first run are added, and matching is case-insensitive; a field name that
    collides with an audit column gets an underscore. Either way, the schema is persisted for later runs.

    The table ``<name>_unreadable`` lists files that yielded no objects, with the reason: 'damaged', 'empty' or
    'hidden_name'. Both are regular tables that can be read with SQL or ``readStream.table``.
    """

    database: Database
    landing_folder: str
    hints: StructType
    name: str = "bronze"
    other_fields: OtherFields = "drop"
    batch_bytes: int = files.BATCH_BYTES

    @property
    def unreadable(self) -> str:
        """The name of the table of unreadable files."""
        return f"{self.name}_unreadable"

    def schema(self) -> StructType:
        """Return the schema used to read each object."""
        spark = self.database.spark

        def resolve_fields() -> DataFrame:
            if self.other_fields == "drop":
                return hinted_fields(spark, self.hints)
            return infer_fields(
                files.read_text_files(spark, self.landing_folder, with_empty=False),
                self.hints,
            )

        schema_location = f"{self.database.current_folder(self.name)}/_schema"
        return to_schema(
            stored_fields(spark, schema_location, resolve_fields),
            typed=self.other_fields != "text",
        )

    def start(
        self,
        interval: str | None = None,
        max_files: int | None = None,
        log: BatchLog | None = None,
    ) -> StreamingQuery:
        """Start ingesting files that no previous run has processed. Each file is parsed once for both tables."""
        schema = self.schema()
        files_df = files.stream_text_files(
            self.database.spark, self.landing_folder, max_files, self.batch_bytes
        )
        items_df = explode_fields(
            files_df, schema, any_case=self.other_fields != "drop"
        )
        output_df = items_df.filter(F.isnotnull("item_no") | ~F.col("readable")).select(
            *typed_fields(schema, taken=_OWN_COLUMNS),
            F.current_timestamp().alias("receipt_time"),
            F.col("file_name").alias("source_file"),
            F.when(~F.col("readable"), "damaged").alias("file_problem"),
            F.col("landed_at").alias("_landed_at"),
        )
        # A streaming query captures the session settings at start, so they still apply after this block exits.
        with session_settings(self.database.spark, _CODEGEN_SETTINGS):
            return start_split_append(
                output_df,
                self.database,
                F.isnull("file_problem"),
                SplitTarget(
                    self.name,
                    [*output_df.columns[: len(schema)], *_AUDIT_COLUMNS],
                    "Landed objects",
                ),
                SplitTarget(
                    self.unreadable,
                    ["source_file", "file_problem", "receipt_time"],
                    "Files that can't be read",
                ),
                interval=interval,
                note=log and log.note(self.name, _measure),
            )

    def report_passed_over(self) -> None:
        """Record files skipped by Spark's file listing in the unreadable table, as they never reach a micro-batch."""
        skipped_df = files.find_skipped_files(
            self.database.spark, self.landing_folder
        ).toDF("source_file", "file_problem")
        unreported_df = skipped_df.join(self.unreadable_files(), "source_file", "anti")
        GrowingTable(self.database, self.unreadable).append(
            unreported_df.withColumn("receipt_time", F.current_timestamp())
        )

    def catch_up(self, max_files: int | None = None) -> None:
        """Ingest all pending files, then stop."""
        with files.small_file_settings(self.database.spark):
            query = self.start(max_files=max_files)
            try:
                self.report_passed_over()
            finally:
                query.awaitTermination()

    def read(self) -> DataFrame:
        """Return the objects ingested so far."""
        return self.database.read(self.name)

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Read the bronze table as a stream for the next tier."""
        reader = self.database.spark.readStream.options(
            **files.stream_options(max_files, self.batch_bytes)
        )
        return reader.table(self.database.qualified(self.name))

    def unreadable_files(self) -> DataFrame:
        """Return the unreadable files, each with its reason and detection time."""
        return self.database.read(self.unreadable)

    def clear(self) -> None:
        """Drop both tables and reset the persisted schema and the stream's checkpoint."""
        self.database.clear(self.name, self.unreadable)
