"""Handle dimensions that change after report ingestion starts: late-arriving incidents and new census releases."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tierhouse.functions.numbers import real_number
from tierhouse.model import INCIDENTS, POPULATION, REPORT_KEYS, StarSchema
from tierhouse.operators.joins import Dimension, star_join
from tierhouse.plans.cold_path import DIMENSION_TABLES, POPULATION_FIELDS, parse_causes
from tierhouse.plans.extracts import LOAD_ORDER
from tierhouse.plans.silver import (
    ATTRIBUTES,
    SILVER_COLUMNS,
    build_dimension_lookups,
    select_report_ids,
)
from tierhouse.sinks.database import Database, SplitTarget
from tierhouse.sources import json
from tierhouse.sources.snapshots import Snapshot
from tierhouse.streaming.sinks import start_batch_append

BACKFILLED_SILVER = "silver_backfilled"
HELD = "held_reports"
BACKFILL_COLUMNS = (*REPORT_KEYS, "cause", "armed", "pass_no")
CURRENT_RELEASE = "population_release"
WITH_POVERTY = "reports_with_poverty"


def enrich_or_defer(reports: DataFrame, star: StarSchema, database: Database) -> None:
    """Pass 1: write enriched reports to silver and defer those that match every dimension except incidents.

    Deferred reports keep the attributes already joined, so backfilling them takes only one more lookup.
    """
    lookups = build_dimension_lookups(star)
    incident_columns = {"found_incident": INCIDENTS.key, **ATTRIBUTES[INCIDENTS]}
    lookups["incident_id"] = replace(
        lookups["incident_id"], columns=incident_columns, how="left"
    )
    database.overwrite_split(
        star_join(select_report_ids(reports), list(lookups.values())).withColumn(
            "pass_no", F.lit(1)
        ),
        F.isnotnull("found_incident"),
        SplitTarget(
            BACKFILLED_SILVER,
            (*SILVER_COLUMNS, "pass_no"),
            "Enriched reports, with the pass that added them",
        ),
        SplitTarget(
            HELD,
            [name for name in SILVER_COLUMNS if name not in ATTRIBUTES[INCIDENTS]],
            "Awaiting their incident",
        ),
    )


def deduplicate_incidents(lines: DataFrame) -> DataFrame:
    """Parse incidents from the cause files, keeping the first record per id in load order."""
    return (
        parse_causes(lines)
        .filter(F.isnotnull(INCIDENTS.key))
        .groupBy(INCIDENTS.key)
        .agg(F.min(F.struct(*LOAD_ORDER, *INCIDENTS.attributes)).alias("first"))
        .select(INCIDENTS.key, "first.*")
    )


def add_late_incidents(lines: DataFrame, database: Database) -> None:
    """Append incidents from the cause files that are not yet in the dimension table."""
    table = DIMENSION_TABLES[INCIDENTS]
    database.append(
        table,
        deduplicate_incidents(lines).join(database.read(table), INCIDENTS.key, "anti"),
    )


def backfill_deferred_reports(database: Database) -> DataFrame:
    """Pass 2: move deferred reports whose incident has arrived to silver, and return the silver table.

    All reports for an incident are backfilled together, which makes retries idempotent. If an earlier attempt
    failed between the two table updates, the incidents it already wrote to silver are skipped.
    """
    deferred = database.read(HELD)
    incidents = build_dimension_lookups(
        {INCIDENTS: database.read(DIMENSION_TABLES[INCIDENTS])}
    )["incident_id"]
    backfilled_ids = (
        database.read(BACKFILLED_SILVER)
        .filter(F.col("pass_no") == 2)
        .select("incident_id")
        .distinct()
    )
    to_backfill = star_join(
        deferred,
        [
            incidents,
            Dimension(backfilled_ids, "incident_id", "incident_id", how="anti"),
        ],
    )
    silver = database.append(
        BACKFILLED_SILVER, to_backfill.withColumn("pass_no", F.lit(2))
    )
    database.overwrite(
        HELD,
        star_join(
            deferred,
            [Dimension(incidents.rows, INCIDENTS.key, "incident_id", how="anti")],
        ),
    )
    return silver


def publish_table_release(
    population: DataFrame, release_no: int, database: Database
) -> None:
    """Publish the string-typed population table as the current release for report lookups."""
    _publish_release(
        population.withColumn("poverty_rate", real_number("poverty_rate")),
        release_no,
        database,
    )


def publish_json_release(files: DataFrame, release_no: int, database: Database) -> None:
    """Publish the areas in JSON array files as the current release for report lookups."""
    fields = [POPULATION_FIELDS["population_ID"], POPULATION_FIELDS["poverty_rate"]]
    _publish_release(
        json.parse_objects(files, StructType(fields)), release_no, database
    )


def _publish_release(areas: DataFrame, release_no: int, database: Database) -> None:
    release = areas.select(
        POPULATION.key, F.lit(release_no).alias("release_no"), "poverty_rate"
    )
    database.overwrite(CURRENT_RELEASE, release, comment="The census release in force")


def start_poverty_lookup(
    reports: DataFrame, database: Database, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that appends each report with its area's poverty rate from the current release.

    The release is reloaded for every micro-batch, so it can be replaced while the stream runs.
    """

    def add_poverty_rate(batch_df: DataFrame) -> DataFrame:
        release = database.read(CURRENT_RELEASE)
        areas = Dimension(
            release,
            POPULATION.key,
            "population_facts_id",
            release.columns[1:],
            may_repeat=True,
        )
        return star_join(batch_df, [areas])

    projected = reports.select("incident_id", "population_facts_id", "landed_at")
    return start_batch_append(
        projected, database, WITH_POVERTY, add_poverty_rate, interval=trigger_interval
    )


def read_reports_with_poverty(database: Database) -> DataFrame:
    """Read the reports that :func:`start_poverty_lookup` has written so far."""
    return database.read(WITH_POVERTY)


def silver_late_dimension_backfill(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Build silver, load late-arriving incidents from the cause files, and backfill their deferred reports."""
    snapshot = Snapshot(spark, data_dir)
    database = database or Database.scratch(spark)
    database.create(
        DIMENSION_TABLES[INCIDENTS], snapshot.table(INCIDENTS.name), if_not_exists=True
    )
    # Pass 1 uses the source database's incidents, as the stored dimension may contain late ones from an earlier run.
    enrich_or_defer(snapshot.reports(), snapshot.dimensions(), database)
    add_late_incidents(snapshot.csv_lines("cause"), database)
    return backfill_deferred_reports(database).select(*BACKFILL_COLUMNS)
