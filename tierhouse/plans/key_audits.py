"""Audit primary keys and referential integrity. Inner joins hide violations of both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.model import INCIDENTS, REPORT_KEYS, StarSchema
from tierhouse.operators.joins import Dimension
from tierhouse.operators.quality import (
    find_key_violations,
    key_coverage,
    require_columns,
    unmatched_keys,
)
from tierhouse.plans.cold_path import (
    POPULATION_COLLECTION,
    POPULATION_FIELDS,
    parse_causes,
)
from tierhouse.plans.silver import build_dimension_lookups, select_report_ids
from tierhouse.sources import json
from tierhouse.sources.snapshots import Snapshot


def _dimensions_by_table_name(star: StarSchema) -> dict[str, Dimension]:
    return {
        REPORT_KEYS[key].name: dimension
        for key, dimension in build_dimension_lookups(star).items()
    }


def verify_dimensions(reports: DataFrame, star: StarSchema) -> DataFrame:
    """Return the row count, key range, key violations and report coverage of each dimension.

    Raises if a table is missing one of its declared columns.
    """
    for table, df in star.items():
        require_columns(table.name, df, table.columns)
    coverage = key_coverage(select_report_ids(reports), _dimensions_by_table_name(star))
    return coverage.withColumnRenamed("unmatched_facts", "unmatched_reports")


def find_unmatched_ids(reports: DataFrame, star: StarSchema) -> DataFrame:
    """Return report foreign keys with no dimension row, including nulls, and their first and last landing times."""
    unmatched = unmatched_keys(
        select_report_ids(reports, "landed_at"),
        _dimensions_by_table_name(star),
        first_landed_at=F.min("landed_at"),
        last_landed_at=F.max("landed_at"),
    )
    return unmatched.withColumnsRenamed(
        {"table_name": "dimension_name", "fact_rows": "report_rows"}
    )


def dimension_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the four dimensions that the report stream is joined to."""
    snapshot = Snapshot(spark, data_dir)
    return verify_dimensions(
        snapshot.reports(), snapshot.star_as_written(REPORT_KEYS.values())
    )


def unmatched_report_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmatched foreign keys that cause reports to be dropped from silver."""
    snapshot = Snapshot(spark, data_dir)
    return find_unmatched_ids(snapshot.reports(), snapshot.dimensions())


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing and duplicate keys in the two file-based dimensions, which have no database constraints."""
    snapshot = Snapshot(spark, data_dir)
    keys_by_source = {
        "cause_csv": parse_causes(snapshot.csv_lines("cause"))
        .filter("well_formed")
        .select(INCIDENTS.key),
        "population_json": json.parse_objects(
            snapshot.json_files(POPULATION_COLLECTION), POPULATION_FIELDS[:1]
        ),
    }
    return find_key_violations(keys_by_source).withColumnRenamed(
        "table_name", "source_name"
    )
