"""Builders for small test inputs: DataFrames, snapshots, landing files and a JDBC database."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tierhouse.sources.snapshots import SCHEMAS

Rows = Sequence[Mapping | Sequence]


def _to_arrow_table(schema: StructType, rows: Rows) -> pa.Table:
    """Build an Arrow table from named or positional rows, filling missing fields with null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=False))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))


def table(
    spark: SparkSession, columns: str | StructType, *rows: Mapping | Sequence
) -> DataFrame:
    """Create a DataFrame from a schema (DDL string or ``StructType``) and rows."""
    schema = (
        StructType.fromDDL(columns)
        if isinstance(columns, str)
        else columns.toNullable()
    )
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def add_rows(snapshot: str | Path, table_name: str, rows: Rows) -> None:
    """Append a Parquet file to a snapshot table atomically, so a running stream never reads a partial file."""
    table_dir = Path(snapshot, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(SCHEMAS[table_name], rows), table_dir / ".unfinished"
    )
    (table_dir / ".unfinished").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_snapshot(snapshot_dir: str | Path, files: int = 1, **tables: Rows) -> str:
    """Write a snapshot, distributing each table's rows round-robin across files. Omitted tables are empty."""
    for table_name in SCHEMAS:
        for file_index in range(files):
            add_rows(
                snapshot_dir, table_name, tables.get(table_name, [])[file_index::files]
            )
    return str(snapshot_dir)


def report(key: int, **changes) -> dict:
    """Build an incident report row with all four IDs set to ``key`` and ``changes`` applied as overrides."""
    ids = {
        "incident_id": key,
        "location_id": key,
        "victim_id": str(key),
        "population_facts_id": key,
    }
    return {
        **ids,
        "file_name": "delivery.json",
        "landed_at": datetime(2024, 1, 2),
        **changes,
    }


def make_landing_record(key: int, **changes) -> dict:
    """Build a landing file record with all four IDs set to ``key`` and ``changes`` applied as overrides."""
    return {
        "Incident_ID": key,
        "location_ID": key,
        "victim_ID": str(key),
        "population_facts_ID": key,
        **changes,
    }


def write_landing_files(landing_dir: Path, files: Mapping[str, str | list]) -> str:
    """Write each file atomically, keeping strings as is and serializing lists as multi-line JSON."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        text = content if isinstance(content, str) else json.dumps(content, indent=2)
        (landing_dir / ".unfinished").write_bytes(text.encode())
        (landing_dir / ".unfinished").rename(landing_dir / name)
    return str(landing_dir)
