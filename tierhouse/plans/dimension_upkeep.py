"""Dimension table maintenance: type casting, derived dimensions and upserts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.dates import date_from_parts
from tierhouse.functions.evaluation import with_pushdown_barrier
from tierhouse.functions.text import (
    MISSING_TOKEN_VARIANTS,
    folded,
    is_missing,
    composite_key,
    label,
)
from tierhouse.model import (
    DATES,
    FIRST_KEY,
    INCIDENTS,
    MEASURES,
    POPULATION,
    VICTIMS,
    INTEGER_MEASURES,
)
from tierhouse.operators.casting import cast_columns
from tierhouse.operators.joins import Dimension, star_join
from tierhouse.operators.keys import add_row_numbers
from tierhouse.operators.keysets import KeySet, filter_unmatched
from tierhouse.operators.quality import count_sides
from tierhouse.operators.upsert import max_per_key, upsert, with_change_kind
from tierhouse.plans.cold_path import DIMENSION_TABLES
from tierhouse.plans.silver import cast_victim_id
from tierhouse.runtime.lineage import materialize
from tierhouse.sinks.database import Database
from tierhouse.sources.snapshots import Snapshot

MEASURE_TYPES = {
    name: "bigint" if name in INTEGER_MEASURES else "double" for name in MEASURES
}
IDENTITY_COLUMNS = ("name", "age", "gender")


def parse_dates(dates: DataFrame) -> DataFrame:
    """Parse date parts into ``calendar_date``. ``date_status`` is 'ok', 'missing' (any part missing) or 'invalid'."""
    has_missing_part = F.greatest(*[is_missing(part) for part in DATES.attributes])
    status = (
        F.when(F.isnotnull("calendar_date"), "ok")
        .when(has_missing_part, "missing")
        .otherwise("invalid")
    )
    parsed = dates.withColumn("calendar_date", date_from_parts("month", "day", "year"))
    return parsed.select(DATES.key, "calendar_date", status.alias("date_status"))


def derive_agencies(incidents: DataFrame, reports: DataFrame) -> DataFrame:
    """Return one row per normalized agency name, with per-source row counts and sequential keys in name order."""
    agency_col = "law_enforcement_agency"
    raw_counts = count_sides(
        fact_rows=incidents.select(agency_col), report_rows=reports.select(agency_col)
    )
    agencies = raw_counts.groupBy(label(agency_col).alias("agency_name")).agg(
        F.sum("fact_rows").alias("fact_rows"), F.sum("report_rows").alias("report_rows")
    )
    return add_row_numbers(agencies, ["agency_name"], "agency_id", FIRST_KEY)


def _person_match_key() -> Column:
    """Build a composite join key from normalized name, age and gender; null if any of them is missing."""
    is_incomplete = F.greatest(
        *[is_missing(name, MISSING_TOKEN_VARIANTS) for name in IDENTITY_COLUMNS]
    )
    return with_pushdown_barrier(
        F.when(~is_incomplete, composite_key(*map(folded, IDENTITY_COLUMNS)))
    ).alias("person")


def recover_victim_keys(reports: DataFrame, victims: DataFrame) -> DataFrame:
    """For each report without a valid victim id, return the candidate count, and the id if the match is unique.

    Victims are aggregated by match key before the join, so common names can't cause join fan-out.
    """
    identities = reports.select(
        "incident_id",
        F.col("victim_id").alias("reported_victim_id"),
        *IDENTITY_COLUMNS,
        "victim_id",
    )
    unresolved = filter_unmatched(
        cast_victim_id(identities),
        "victim_id",
        KeySet.common_to(victims.select(VICTIMS.key)),
    )
    unresolved = materialize(
        unresolved.drop("victim_id").select("*", _person_match_key())
    )
    victim_keys = victims.select(VICTIMS.key, _person_match_key())
    candidates = victim_keys.groupBy("person").agg(
        F.count("*").alias("candidate_count"),
        F.when(F.count("*") == 1, F.min(VICTIMS.key)).alias("found_victim_id"),
    )
    joined = star_join(
        unresolved,
        [Dimension(candidates, "person", "person", candidates.columns[1:], "left")],
    )
    return joined.drop("person").fillna(0, ["candidate_count"])


def merge_victims(reports: DataFrame, database: Database) -> DataFrame:
    """Upsert each victim's latest report into the stored dimension. Returns all rows with their ``change_kind``."""
    table = DIMENSION_TABLES[VICTIMS]
    keyed = cast_victim_id(reports).filter(F.isnotnull(VICTIMS.key))
    latest_reports = max_per_key(
        keyed, VICTIMS.key, ["reported_at", "landed_at", *VICTIMS.attributes]
    )
    existing = database.read(table)
    merged = database.overwrite(table, upsert(existing, latest_reports, VICTIMS.key))
    return with_change_kind(merged, existing, VICTIMS.key)


def population_typed(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Overwrite the typed population table, including per-row counts of missing values and failed casts."""
    typed = cast_columns(
        Snapshot(spark, data_dir).table(POPULATION.name), MEASURE_TYPES
    )
    return (database or Database.scratch(spark)).overwrite(
        "population_typed", typed, comment="Census figures, typed"
    )


def calendar_dates_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date table into calendar dates, with a parse status for each row."""
    return parse_dates(Snapshot(spark, data_dir).table(DATES.name))


def agency_dimension_build(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Overwrite the agency dimension from the agency names in the incident table and the reports."""
    snapshot = Snapshot(spark, data_dir)
    agencies = derive_agencies(snapshot.table(INCIDENTS.name), snapshot.reports())
    return (database or Database.scratch(spark)).overwrite(
        "agency", agencies, comment="Law enforcement agencies"
    )


def victim_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up victims by name, age and gender for reports with a missing, malformed or unknown victim id."""
    snapshot = Snapshot(spark, data_dir)
    return recover_victim_keys(snapshot.reports(), snapshot.table(VICTIMS.name))


def victim_dimension_upsert(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Upsert the reports into the victim dimension, seeding it from the source table on the first run."""
    snapshot = Snapshot(spark, data_dir)
    database = database or Database.scratch(spark)
    database.create(
        DIMENSION_TABLES[VICTIMS], snapshot.table(VICTIMS.name), if_not_exists=True
    )
    return merge_victims(snapshot.reports(), database)
