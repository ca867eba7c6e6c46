"""Cold path: load dimension tables from a relational database, a document collection and CSV files."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tierhouse.functions.numbers import natural_number
from tierhouse.model import (
    INCIDENTS,
    LOCATIONS,
    MEASURES,
    POPULATION,
    VICTIMS,
    TableSpec,
    StarSchema,
)
from tierhouse.operators.conform import conform
from tierhouse.operators.quality import ConstraintError
from tierhouse.runtime.session import run_concurrently
from tierhouse.sinks.database import Database, SplitTarget
from tierhouse.sources import csv, jdbc
from tierhouse.sources.documents import DocumentStore, read_fields
from tierhouse.sources.files import small_file_settings, read_lines
from tierhouse.sources.snapshots import Snapshot

log = logging.getLogger(__name__)

# Lakehouse table name for each dimension.
DIMENSION_TABLES = {
    VICTIMS: "victim",
    LOCATIONS: "location",
    POPULATION: "population_facts",
    INCIDENTS: "incident_facts",
}
MALFORMED_CAUSES = "incident_facts_malformed"
POPULATION_COLLECTION = "population_facts"

# Population document schema. Field names match the source's spelling and case.
POPULATION_FIELDS = StructType(
    [
        StructField("population_ID", LongType()),
        *(StructField(name, DoubleType()) for name in MEASURES),
    ]
)

# Standard SQL, pushed down to the source database.
VICTIM_LOCATIONS_QUERY = """
    SELECT victim_id, name, age, race, city, state
    FROM victims JOIN locations ON victim_id = location_id
    WHERE age IS NOT NULL AND state IS NOT NULL
"""


@dataclass(frozen=True)
class ColdPathSources:
    """Source configuration for the four dimensions. Each path is a file or a directory."""

    connection: jdbc.Connection
    population_json: str
    cause_csv: str
    victim_table: str = VICTIMS.name
    location_table: str = LOCATIONS.name
    csv_line_end: str | None = None


def copy_dimension(
    connection: jdbc.Connection,
    source_table: str,
    spec: TableSpec,
    database: Database,
    location: str | None = None,
) -> DataFrame:
    """Create a dimension table from a JDBC table if it doesn't already exist, and return the stored rows.

    The live source remains queryable as the temporary view ``source_<dimension table>``.
    """
    table = DIMENSION_TABLES[spec]
    source = jdbc.create_view(
        database.spark, connection, source_table, f"source_{table}", split_by=spec.key
    )
    comment = f"The {table} dimension, copied from {source_table}"
    return database.create(
        table,
        conform(source, spec),
        comment=comment,
        location=location,
        if_not_exists=True,
    )


def fetch_victim_locations(
    spark: SparkSession, connection: jdbc.Connection
) -> DataFrame:
    """Join victims to their locations in the source database, excluding rows with a null age or state."""
    boundaries = jdbc.split_points(spark, connection, VICTIMS.name, VICTIMS.key)
    df = jdbc.read_query(
        spark,
        connection,
        VICTIM_LOCATIONS_QUERY,
        split_by=VICTIMS.key,
        split_at=boundaries,
    )
    return df.toDF(*[name.lower() for name in df.columns])


def publish_population(store: DocumentStore, database: Database) -> DataFrame:
    """Overwrite the population dimension from its collection. Only JSON numbers are accepted as measure values."""
    if unreadable_count := store.unreadable_files(POPULATION_COLLECTION).count():
        log.warning(
            "%d population files were unreadable; %s lists them",
            unreadable_count,
            store.unreadable_view,
        )
    areas = read_fields(store.read(POPULATION_COLLECTION), POPULATION_FIELDS)
    return database.overwrite(
        DIMENSION_TABLES[POPULATION], areas, comment="Census figures per area"
    )


def parse_causes(lines: DataFrame) -> DataFrame:
    """Parse cause CSV data lines into the incident columns and a ``well_formed`` flag."""
    parsed = csv.parse_lines(csv.data_lines(lines), INCIDENTS.columns)
    return parsed.withColumn(INCIDENTS.key, natural_number(INCIDENTS.key))


def load_causes(lines: DataFrame, database: Database) -> DataFrame:
    """Overwrite the incident dimension from cause files, quarantining malformed lines in a separate table."""
    return database.overwrite_split(
        parse_causes(lines),
        F.col("well_formed"),
        SplitTarget(
            DIMENSION_TABLES[INCIDENTS],
            INCIDENTS.columns,
            "Agency, cause of death and weapon per incident",
        ),
        SplitTarget(
            MALFORMED_CAUSES,
            csv.LINE_COLUMNS,
            "Cause lines that are no four-field record",
        ),
    ).accepted


def find_missing_dimensions(database: Database) -> list[str]:
    """Return the names of the dimension tables that haven't been loaded."""
    return [table for table in DIMENSION_TABLES.values() if not database.exists(table)]


def read_dimensions(database: Database) -> StarSchema:
    """Read the four dimension tables. Raises ``ConstraintError`` if any is missing."""
    if missing_tables := find_missing_dimensions(database):
        raise ConstraintError(
            f"{database.name} lacks these dimension tables: {', '.join(missing_tables)}"
        )
    return {spec: database.read(table) for spec, table in DIMENSION_TABLES.items()}


def _count_load_results(
    spec: TableSpec, stored: DataFrame, rejected: DataFrame | None
) -> DataFrame:
    inputs = stored.select(F.lit(True).alias("stored"))
    if rejected is not None:
        inputs = inputs.union(rejected.select(F.lit(False)))
    return inputs.agg(
        F.lit(DIMENSION_TABLES[spec]).alias("table_name"),
        F.count_if("stored").alias("row_count"),
        F.count_if(~F.col("stored")).alias("rejected_inputs"),
    )


def load_dimensions(sources: ColdPathSources, database: Database) -> DataFrame:
    """Load the four dimensions concurrently. Returns per-table counts of stored rows and rejected files or lines."""
    spark = database.spark
    store = DocumentStore(database)

    def load_population() -> DataFrame:
        store.replace_from_paths({POPULATION_COLLECTION: sources.population_json})
        return publish_population(store, database)

    with small_file_settings(spark):
        run_concurrently(
            spark,
            lambda: copy_dimension(
                sources.connection, sources.victim_table, VICTIMS, database
            ),
            lambda: copy_dimension(
                sources.connection, sources.location_table, LOCATIONS, database
            ),
            load_population,
            lambda: load_causes(
                read_lines(spark, sources.cause_csv, sources.csv_line_end), database
            ),
        )
    rejected = {
        POPULATION: store.unreadable_files(POPULATION_COLLECTION),
        INCIDENTS: database.read(MALFORMED_CAUSES),
    }
    stored = read_dimensions(database)
    return reduce(
        DataFrame.union,
        [
            _count_load_results(spec, stored[spec], rejected.get(spec))
            for spec in stored
        ],
    )


def population_collection_load(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Reload the population collection from its JSON files, then overwrite the dimension table from it."""
    database = database or Database.scratch(spark)
    store = DocumentStore(database)
    store.replace_each(
        {
            POPULATION_COLLECTION: Snapshot(spark, data_dir).json_files(
                POPULATION_COLLECTION
            )
        }
    )
    return publish_population(store, database)


def cause_csv_load(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Overwrite the incident dimension with the records from the cause CSV files."""
    return load_causes(
        Snapshot(spark, data_dir).csv_lines("cause"),
        database or Database.scratch(spark),
    )


def collections_replace(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Replace every collection named in the batch files and return a load summary for each."""
    return DocumentStore(database or Database.scratch(spark)).replace(
        Snapshot(spark, data_dir).table("batch_files")
    )
