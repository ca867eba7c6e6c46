"""Build typed tables with surrogate keys from raw extracts.

Date and population files have no id column, so keys are positional: ordered by file name and line number, the
first data line maps to incident 30, the next to 31, and so on. A malformed line must still consume a key, or all
later rows would join to the wrong incident.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.dates import date_from_parts
from tierhouse.functions.numbers import natural_number, real_number
from tierhouse.model import (
    DATES,
    FIRST_KEY,
    INCIDENTS,
    LOCATIONS,
    POPULATION,
    RATES,
    SHARES,
    VICTIMS,
    TableSpec,
    StarSchema,
)
from tierhouse.operators.joins import Dimension, star_join
from tierhouse.operators.keys import get_next_key, add_row_numbers
from tierhouse.operators.quality import require_primary_keys
from tierhouse.plans.cold_path import load_causes
from tierhouse.runtime.session import run_concurrently
from tierhouse.sinks.database import Database, SplitTarget
from tierhouse.sources import csv, json
from tierhouse.sources.snapshots import Snapshot

LOAD_ORDER = ("file_name", "line_no")
CSV_COLUMNS = {
    "cause": INCIDENTS.columns,
    "dates": DATES.attributes,
    "population": POPULATION.attributes,
}
DATE_FIELDS = DATES.schema[1:]


def assign_line_keys(lines: DataFrame, key_col: str) -> DataFrame:
    """Return a dataset's data lines with a surrogate key in ``key_col``, assigned in load order."""
    return add_row_numbers(csv.data_lines(lines), LOAD_ORDER, key_col, FIRST_KEY)


def load_with_surrogate_keys(
    lines: DataFrame, spec: TableSpec, database: Database
) -> DataFrame:
    """Overwrite ``keyed_<table>`` from CSV files without ids, quarantining bad lines in ``keyed_<table>_malformed``."""
    table = f"keyed_{spec.name}"
    return database.overwrite_split(
        csv.parse_lines(assign_line_keys(lines, spec.key), spec.attributes),
        F.col("well_formed"),
        SplitTarget(table, spec.columns, "CSV records with load-order keys"),
        SplitTarget(
            f"{table}_malformed",
            (spec.key, *csv.LINE_COLUMNS),
            "Lines that took a key but are no record",
        ),
    ).accepted


def append_with_surrogate_keys(
    lines: DataFrame, spec: TableSpec, database: Database
) -> DataFrame:
    """Append CSV records to a table, continuing its key sequence. Returns all rows with an ``is_new`` flag."""
    start_key = get_next_key(database.read(spec.name), spec.key, FIRST_KEY)
    new_records = add_row_numbers(
        csv.records(lines, spec.attributes), LOAD_ORDER, spec.key, start_key
    )
    stored = database.append(spec.name, new_records)
    require_primary_keys({spec.name: stored.select(spec.key)})
    return stored.withColumn("is_new", F.col(spec.key) >= start_key)


def typed_fact(star: StarSchema) -> DataFrame:
    """Build the wide fact with numeric and date types, one row per incident record. Incident ids may repeat."""
    measures = (*SHARES, *RATES)
    victims = star[VICTIMS].withColumn("age", natural_number("age"))
    areas = star[POPULATION].withColumns({name: real_number(name) for name in measures})
    dates = star[DATES].withColumn(
        "incident_date", date_from_parts("month", "day", "year")
    )
    joined = star_join(
        star[INCIDENTS].select(*INCIDENTS.columns),
        [
            Dimension(dates, DATES.key, INCIDENTS.key, ["incident_date"]),
            Dimension(areas, POPULATION.key, INCIDENTS.key, measures),
            Dimension(victims, VICTIMS.key, INCIDENTS.key, ["name", "age", "race"]),
            Dimension(star[LOCATIONS], LOCATIONS.key, INCIDENTS.key, ["city", "state"]),
        ],
    )
    return joined.select(
        INCIDENTS.key,
        "name",
        "age",
        "race",
        "city",
        "state",
        *INCIDENTS.attributes,
        *measures,
        "incident_date",
    )


def build_typed_fact(
    causes: DataFrame,
    dates: DataFrame,
    population: DataFrame,
    dimensions: StarSchema,
    database: Database,
) -> DataFrame:
    """Load the three CSV extracts, join the victim and location ``dimensions``, and overwrite the typed fact table."""
    loaded = run_concurrently(
        database.spark,
        lambda: load_causes(causes, database),
        lambda: load_with_surrogate_keys(dates, DATES, database),
        lambda: load_with_surrogate_keys(population, POPULATION, database),
    )
    star = {
        **dimensions,
        **dict(zip((INCIDENTS, DATES, POPULATION), loaded, strict=True)),
    }
    return database.overwrite(
        "typed_incident_fact", typed_fact(star), comment="Incidents with typed values"
    )


def build_date_dimension(files: DataFrame, database: Database) -> DataFrame:
    """Overwrite the date dimension from JSON array files. Unreadable files are quarantined and consume no keys."""
    items = json.explode_fields(files, DATE_FIELDS)
    records = items.filter(F.col("item").isNotNull() | ~F.col("readable"))
    records = records.select(
        "readable", "file_name", "item_no", *json.typed_fields(DATE_FIELDS)
    )
    keyed = add_row_numbers(
        records, [F.desc("readable"), "file_name", "item_no"], DATES.key, FIRST_KEY
    )
    return database.overwrite_split(
        keyed.withColumn("calendar_date", date_from_parts("month", "day", "year")),
        F.col("readable"),
        SplitTarget(
            "date_dimension",
            (*DATES.columns, "calendar_date"),
            "The day of each incident",
        ),
        SplitTarget(
            "date_dimension_unreadable",
            ["file_name"],
            "Date files that are no JSON array of objects",
        ),
    ).accepted


def typed_fact_from_extracts(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Build the typed fact table from the raw CSV extracts."""
    snapshot = Snapshot(spark, data_dir)
    lines = [
        snapshot.csv_lines(dataset) for dataset in ("cause", "dates", "population")
    ]
    return build_typed_fact(
        *lines, snapshot.star([VICTIMS, LOCATIONS]), database or Database.scratch(spark)
    )


def surrogate_keys_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a load-order surrogate key to each data line of the date and population files."""

    def assign_keys(dataset: str) -> DataFrame:
        lines = Snapshot(spark, data_dir).csv_lines(dataset)
        return assign_line_keys(lines, "surrogate_id").select(
            F.lit(dataset).alias("dataset"), "*"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, partial(assign_keys, "dates"), partial(assign_keys, "population")
        ),
    )


def surrogate_keys_append(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Append the date files to the stored date table, seeding it from the source table on the first run."""
    snapshot = Snapshot(spark, data_dir)
    database = database or Database.scratch(spark)
    database.create(DATES.name, snapshot.table(DATES.name), if_not_exists=True)
    return append_with_surrogate_keys(snapshot.csv_lines("dates"), DATES, database)


def date_dimension_from_json(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Build the date dimension from the JSON date extracts."""
    return build_date_dimension(
        Snapshot(spark, data_dir).json_files("dates"),
        database or Database.scratch(spark),
    )
