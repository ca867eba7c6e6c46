"""Read snapshots: folders that contain the data of every source system as ``<table>.parquet``.

Besides the five database tables and the parsed reports, a snapshot stores raw files and documents as rows,
using the schemas that :mod:`tierhouse.sources.files` and :mod:`tierhouse.sources.documents` produce.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tierhouse.model import (
    DELIVERY_FIELDS,
    REPORT_FIELDS,
    REPORT_KEYS,
    STAR_TABLES,
    TableSpec,
    StarSchema,
)
from tierhouse.runtime.session import run_concurrently
from tierhouse.sources.files import BATCH_BYTES, stream_options


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_TEXT = StringType()
REPORT_SCHEMA = _build_schema(
    **{
        field.name.lower(): field.dataType
        for field in [*REPORT_FIELDS, *DELIVERY_FIELDS]
    }
)
SCHEMAS = {
    **{table.name: table.schema for table in STAR_TABLES},
    "incident_reports": REPORT_SCHEMA,
    "stream_files": _build_schema(
        file_name=_TEXT, landed_at=TimestampNTZType(), file_text=_TEXT
    ),
    "batch_files": _build_schema(
        file_name=_TEXT, collection_name=_TEXT, file_text=_TEXT
    ),
    "extract_lines": _build_schema(
        file_name=_TEXT, line_no=LongType(), dataset=_TEXT, line_text=_TEXT
    ),
    "population_documents": _build_schema(doc_id=_TEXT, doc_text=_TEXT),
}


@dataclass(frozen=True)
class Snapshot:
    """Reader for the tables in ``folder``, each a Parquet file or folder. ``batch_bytes`` limits micro-batch size."""

    spark: SparkSession
    folder: str
    batch_bytes: int = BATCH_BYTES

    def path(self, table: str) -> str:
        """Return the path to a table's Parquet data."""
        return f"{self.folder}/{table}.parquet"

    def table(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def star(self, tables: Iterable[TableSpec] = STAR_TABLES) -> StarSchema:
        """Read star schema tables with their declared schemas; all five by default."""
        return {table: self.table(table.name) for table in tables}

    def dimensions(self, without: TableSpec | None = None) -> StarSchema:
        """Read the four dimension tables that reports reference, optionally excluding one."""
        return self.star(table for table in REPORT_KEYS.values() if table != without)

    def star_as_written(self, tables: Iterable[TableSpec] = STAR_TABLES) -> StarSchema:
        """Read star schema tables with schemas inferred from their files, for jobs that validate those schemas."""
        readers = {
            table: partial(self.spark.read.parquet, self.path(table.name))
            for table in tables
        }
        return dict(
            zip(readers, run_concurrently(self.spark, *readers.values()), strict=True)
        )

    def reports(self) -> DataFrame:
        """Read the parsed reports, which stand in for a bronze table."""
        return self.table("incident_reports")

    def stream(self, table: str, max_files: int | None = None) -> DataFrame:
        """Read a table as a file stream."""
        # The file stream source rejects a path to a single file, but accepts a glob pattern that matches one.
        pattern = f"{self.folder}/{{{table}.parquet}}"
        options = stream_options(max_files, self.batch_bytes)
        return (
            self.spark.readStream.schema(SCHEMAS[table])
            .options(**options)
            .parquet(pattern)
        )

    def report_stream(self, max_files: int | None = None) -> DataFrame:
        """Read the parsed reports as a stream."""
        return self.stream("incident_reports", max_files)

    def csv_lines(self, dataset: str) -> DataFrame:
        """Return the lines of a dataset's CSV files: file_name, line_no, line_text."""
        return (
            self.table("extract_lines")
            .filter(F.col("dataset") == dataset)
            .drop("dataset")
        )

    def json_files(self, collection: str) -> DataFrame:
        """Return the JSON files for a collection: file_name, file_text."""
        return (
            self.table("batch_files")
            .filter(F.col("collection_name") == collection)
            .drop("collection_name")
        )
