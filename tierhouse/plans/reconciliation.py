"""Reconcile pairs of sources that should contain the same data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.numbers import natural_number
from tierhouse.functions.text import folded
from tierhouse.model import (
    DATES,
    INCIDENTS,
    LOCATIONS,
    REPORT_COLUMNS,
    REPORT_KEYS,
    VICTIMS,
    TableSpec,
    StarSchema,
)
from tierhouse.operators.joins import Dimension, star_join
from tierhouse.operators.quality import count_sides
from tierhouse.plans.extracts import DATE_FIELDS, LOAD_ORDER
from tierhouse.plans.silver import silver_ids, cast_victim_id
from tierhouse.plans.warehouse import narrow_fact
from tierhouse.sources import csv, json
from tierhouse.sources.snapshots import Snapshot

_COMPARISON_COUNTS = ("equal_rows", "one_null_rows", "cosmetic_rows", "conflict_rows")


def compare_date_deliveries(csv_lines: DataFrame, json_files: DataFrame) -> DataFrame:
    """Compare CSV and JSON record counts per raw date. Strings must match exactly; empty ones are treated as null."""
    csv_dates = csv.records(csv_lines, DATES.attributes).select(*DATES.attributes)
    json_dates = json.parse_objects(json_files, DATE_FIELDS).replace("", None)
    counts = count_sides(csv_rows=csv_dates, json_rows=json_dates)
    return counts.withColumn("agrees", F.col("csv_rows") == F.col("json_rows"))


def compare_cause_extract(incidents: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Return one row per attribute that differs between a cause file record and its incident in the database.

    The files' string ids are cast to the database's key type; non-numeric ids never match.
    """
    stored_columns = {f"stored_{name}": name for name in INCIDENTS.attributes}
    records = csv.records(csv_lines, INCIDENTS.columns).withColumn(
        INCIDENTS.key, natural_number(INCIDENTS.key)
    )
    # An id may repeat any number of times in the files, so they are the skewed side, whose hot keys are split.
    joined = star_join(
        records, [Dimension(incidents, INCIDENTS.key, INCIDENTS.key, stored_columns)]
    )
    value_pairs = [
        F.struct(
            F.lit(name).alias("attribute_name"),
            F.col(stored).alias("stored"),
            F.col(name).alias("delivered"),
        )
        for stored, name in stored_columns.items()
    ]
    unpivoted = joined.select(
        INCIDENTS.key, *LOAD_ORDER, F.inline(F.array(*value_pairs))
    )
    return unpivoted.filter(~F.col("stored").eqNullSafe(F.col("delivered")))


def compare_fact_to_silver(fact: DataFrame, silver: DataFrame) -> DataFrame:
    """Report each incident's presence in the fact table and silver, and count its silver rows with misaligned ids."""
    count_exprs = {
        "silver_rows": F.count("*"),
        "silver_victims": F.count_distinct("victim_id"),
        "misaligned_rows": F.count_if(
            F.least(*REPORT_KEYS) != F.greatest(*REPORT_KEYS)
        ),
    }
    silver_counts = silver.groupBy("incident_id").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    presence = (
        F.when(F.isnull("in_fact"), "silver_only")
        .when(F.isnull("silver_rows"), "fact_only")
        .otherwise("both")
    )
    return (
        fact.select("incident_id", F.lit(True).alias("in_fact"))
        .join(silver_counts, "incident_id", "full")
        .select("incident_id", presence.alias("presence"), *count_exprs)
        .fillna(0, list(count_exprs))
    )


def _count_conflicts(
    reports: DataFrame, table: TableSpec, dimension_df: DataFrame
) -> DataFrame:
    shared_columns = [name for name in table.attributes if name in REPORT_COLUMNS]
    lookup = Dimension(
        dimension_df,
        table.key,
        table.key,
        {f"stored_{name}": name for name in shared_columns},
    )
    match_levels = {
        name: F.when(F.col(name).eqNullSafe(F.col(stored)), 0)
        .when(F.isnull(name) | F.isnull(stored), 1)
        .when(folded(name) == folded(stored), 2)
        .otherwise(3)
        for stored, name in lookup.sources.items()
    }
    count_structs = [
        F.struct(
            F.lit(name).alias("attribute_name"),
            F.count("*").alias("compared_rows"),
            *[
                F.count_if(F.col(name) == level).alias(column)
                for level, column in enumerate(_COMPARISON_COUNTS)
            ],
        )
        for name in shared_columns
    ]
    typed_reports = cast_victim_id(reports) if table == VICTIMS else reports
    joined = star_join(typed_reports.select(table.key, *shared_columns), [lookup])
    return (
        joined.withColumns(match_levels)
        .agg(F.array(*count_structs).alias("tallies"))
        .select(F.inline("tallies"))
    )


def count_attribute_conflicts(reports: DataFrame, star: StarSchema) -> DataFrame:
    """Count matches and mismatches between each denormalized report attribute and its value in the dimension."""
    return reduce(
        DataFrame.union,
        [_count_conflicts(reports, table, df) for table, df in star.items()],
    )


def dates_csv_json_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the CSV and JSON date extracts contain the same rows."""
    snapshot = Snapshot(spark, data_dir)
    return compare_date_deliveries(
        snapshot.csv_lines("dates"), snapshot.json_files("dates")
    )


def cause_extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how loading the cause files would change existing incidents in the database."""
    snapshot = Snapshot(spark, data_dir)
    return compare_cause_extract(
        snapshot.table(INCIDENTS.name), snapshot.csv_lines("cause")
    )


def hot_cold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the batch fact table, which assumes aligned ids, with the reports in silver."""
    snapshot = Snapshot(spark, data_dir)
    return compare_fact_to_silver(narrow_fact(snapshot.star()), silver_ids(snapshot))


def report_dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the reports' denormalized victim, location and incident attributes against the database."""
    snapshot = Snapshot(spark, data_dir)
    return count_attribute_conflicts(
        snapshot.reports(), snapshot.star([VICTIMS, LOCATIONS, INCIDENTS])
    )
