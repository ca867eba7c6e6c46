"""Infer schemas from raw files and conform their records to declared table schemas."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tierhouse.functions.json import STRING_MAP_TYPE, restore_numbers
from tierhouse.model import LOCATIONS, REPORT_FIELDS, TableSpec
from tierhouse.operators.conform import conform_fields, with_verdict
from tierhouse.plans.extracts import CSV_COLUMNS
from tierhouse.sinks.database import Database, SplitTarget
from tierhouse.sources import csv, json
from tierhouse.sources.json_schema import infer_fields, inferred_objects, stored_fields
from tierhouse.sources.snapshots import Snapshot

# Types agreed with upstream producers: two 32-bit ids and all string fields. The area id's type is inferred.
SCHEMA_HINTS = StructType(
    [
        StructField("Incident_ID", IntegerType()),
        StructField("location_ID", IntegerType()),
        *(field for field in REPORT_FIELDS if field.dataType == StringType()),
    ]
)


def json_manifest(files: DataFrame) -> DataFrame:
    """Return each JSON file's size and object count. The count is null if the file can't be parsed."""
    return files.select(
        "file_name",
        F.octet_length("file_text").cast("bigint").alias("size_bytes"),
        json.object_count(F.col("file_text")).cast("bigint").alias("record_count"),
    )


def csv_manifest(lines: DataFrame, line_end: str = "\r\n") -> DataFrame:
    """Return each CSV file's size and data line count, including malformed lines."""
    return lines.groupBy("file_name").agg(
        F.sum(F.octet_length("line_text") + len(line_end)).alias("size_bytes"),
        F.count_if(csv.is_data_line()).alias("record_count"),
    )


def conform_objects(
    files: DataFrame, table_spec: TableSpec, database: Database
) -> DataFrame:
    """Conform JSON objects to a table schema, and return each object's source position, conformed columns and verdict.

    Valid rows overwrite ``conformed_<table>``, and invalid rows overwrite ``conformed_<table>_rejected``.
    """
    items = json.explode_files(
        files.select("file_name", "file_text"), STRING_MAP_TYPE
    ).filter(F.isnotnull("item"))
    items = items.withColumn(
        "item", F.transform_values("item", lambda _, value: restore_numbers(value))
    )
    validated = with_verdict(
        conform_fields(items, "item", table_spec), table_spec
    ).drop("readable")
    table = f"conformed_{table_spec.name}"
    return database.overwrite_split(
        validated,
        F.col("verdict") == "ok",
        SplitTarget(table, table_spec.columns, "Records that fit the declared columns"),
        SplitTarget(
            f"{table}_rejected",
            validated.columns,
            "Records without a key or with overlong text",
        ),
    ).everything


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of the CSV extracts, with and without treating '-' and 'NA' as null."""
    column_counts = {dataset: len(columns) for dataset, columns in CSV_COLUMNS.items()}
    return csv.infer_columns(
        Snapshot(spark, data_dir).table("extract_lines"), column_counts
    )


def population_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the population CSV files, taking column names from the header and inferring types from the values."""
    return csv.inferred_records(Snapshot(spark, data_dir).csv_lines("population"))


def date_json_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the JSON date files with an inferred schema: one column per field, typed to fit all its values."""
    return inferred_objects(Snapshot(spark, data_dir).json_files("dates"))


def stream_schema_with_hints(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Return the fields of the landed reports with schema hints applied. The schema is inferred once and persisted."""
    location = (database or Database.scratch(spark)).current_folder("report_schema")
    files = Snapshot(spark, data_dir).table("stream_files")
    fields = stored_fields(spark, location, lambda: infer_fields(files, SCHEMA_HINTS))
    return fields.drop("spelling", "hint_no", "shapes")


def landing_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every source file with its size and record count, to help identify empty and unparseable files."""
    snapshot = Snapshot(spark, data_dir)

    def build_folder_manifest(
        folder: str, manifest_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return manifest_fn(snapshot.table(folder)).select(
            F.lit(folder).alias("folder"), "*"
        )

    json_files = build_folder_manifest("stream_files", json_manifest).union(
        build_folder_manifest("batch_files", json_manifest)
    )
    return json_files.union(build_folder_manifest("extract_lines", csv_manifest))


def conform_to_declared_schema(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Conform the landed reports to the declared schema of the location table."""
    files = Snapshot(spark, data_dir).table("stream_files")
    return conform_objects(files, LOCATIONS, database or Database.scratch(spark))
