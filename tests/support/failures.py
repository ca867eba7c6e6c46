"""Fault injection helpers that simulate production failures."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.sinks.database import Database


def local_path(uri: str) -> Path:
    """Convert a test database's ``file:`` URI to a local path."""
    return Path(uri.removeprefix("file:"))


def delete_last_commit(database: Database, table_name: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = (
        local_path(database.current_folder(table_name)) / "_checkpoint" / "commits"
    )
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def simulate_catalog_loss(database: Database) -> Database:
    """Return a new database at the same location to simulate an application restart without a metastore."""
    return Database(database.spark, f"{database.name}_again", database.location)


def with_task_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame whose Spark tasks fail when it is evaluated."""
    return df.filter(F.when(F.rand() >= 0, F.raise_error("made-up failure")).isNull())
