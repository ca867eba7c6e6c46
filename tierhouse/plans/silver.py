"""Bronze to silver: enrich reports with dimension attributes, ignoring the denormalized copies sent by producers.

Streams are joined per micro-batch, so each batch handles its own skewed keys, and a small batch filters the dimensions
to its join keys instead of shuffling them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierhouse.functions.evaluation import with_pushdown_barrier
from tierhouse.functions.numbers import natural_number
from tierhouse.model import (
    INCIDENTS,
    LOCATIONS,
    POPULATION,
    RATES,
    REPORT_KEYS,
    SHARES,
    VICTIMS,
    TableSpec,
    StarSchema,
)
from tierhouse.operators.joins import Dimension, star_join
from tierhouse.operators.keysets import KeySet, filter_matched, flag_matched
from tierhouse.runtime.session import run_concurrently
from tierhouse.runtime.sizes import fits_broadcast
from tierhouse.sinks.database import Database, SplitTarget
from tierhouse.sources.snapshots import Snapshot
from tierhouse.streaming.sinks import BatchNote, start_batch_append, start_split_append

SILVER, QUARANTINE = "silver", "quarantine"
SCREENED_SILVER = "silver_screened"
POSITIONAL_SILVER = "silver_positional"

VICTIM_COLUMNS = {"victim_name": "name", "victim_age": "age", "victim_race": "race"}
LOCATION_COLUMNS = {name: name for name in ("street_address", "city", "state")}
# Attributes selected from each dimension, as {silver column: dimension column}.
ATTRIBUTES = {
    VICTIMS: VICTIM_COLUMNS,
    POPULATION: {
        name: name
        for name in ("population_size", *SHARES, *RATES, "median_personal_income")
    },
    INCIDENTS: {name: name for name in ("law_enforcement_agency", "armed", "cause")},
    LOCATIONS: LOCATION_COLUMNS,
}
SILVER_COLUMNS = (
    *REPORT_KEYS,
    *(name for columns in ATTRIBUTES.values() for name in columns),
)
_FILE_SOURCED_TABLES = (POPULATION, INCIDENTS)
STATUS_COLUMNS = {
    "incident_id": "incident_status",
    "location_id": "location_status",
    "victim_id": "victim_status",
    "population_facts_id": "population_status",
}


def cast_victim_id(reports: DataFrame) -> DataFrame:
    """Cast ``victim_id``, which producers send as a string, to a number. Malformed values become null."""
    return reports.withColumn(
        "victim_id", with_pushdown_barrier(natural_number("victim_id"))
    )


def select_report_ids(reports: DataFrame, *carry: str) -> DataFrame:
    """Select each report's four ids as numbers, plus the ``carry`` passthrough columns."""
    return cast_victim_id(reports).select(*REPORT_KEYS, *carry)


def _ids_for_sampling(reports: DataFrame) -> DataFrame:
    # Unlike ``select_report_ids``, omit the pushdown barrier so that the victim id is parsed only for sampled rows.
    return reports.select(*REPORT_KEYS).withColumn(
        "victim_id", natural_number("victim_id")
    )


def build_dimension_lookups(star: StarSchema) -> dict[str, Dimension]:
    """Map each report join key to its dimension lookup, for the dimensions present in ``star``."""
    return {
        key: Dimension(
            star[table],
            table.key,
            key,
            ATTRIBUTES[table],
            may_repeat=table in _FILE_SOURCED_TABLES,
        )
        for key, table in REPORT_KEYS.items()
        if table in star
    }


def build_key_sets(spark: SparkSession, star: StarSchema) -> dict[str, KeySet]:
    """Map each report join key to its dimension's key set, for the dimensions present in ``star``."""
    dimensions = build_dimension_lookups(star)
    builders = [
        partial(KeySet.common_to, dimension.rows.select(dimension.key))
        for dimension in dimensions.values()
    ]
    return dict(zip(dimensions, run_concurrently(spark, *builders), strict=True))


def enrich(
    reports: DataFrame, star: StarSchema, *, carry: Sequence[str] = ()
) -> DataFrame:
    """Build silver rows by inner-joining reports to all four dimensions, passing through the ``carry`` columns."""
    joined = star_join(
        select_report_ids(reports, *carry),
        list(build_dimension_lookups(star).values()),
        history=_ids_for_sampling(reports),
    )
    return joined.select(*SILVER_COLUMNS, *carry)


def start_enrichment_stream(
    reports: DataFrame,
    star: StarSchema,
    database: Database,
    *,
    carry: Sequence[str] = (),
    interval: str | None = None,
    note: BatchNote | None = None,
) -> StreamingQuery:
    """Start a stream that applies :func:`enrich` to each micro-batch and appends the result to silver."""
    projected = reports.select(*REPORT_KEYS, *carry)
    enrich_batch = partial(enrich, star=star, carry=carry)
    return start_batch_append(
        projected,
        database,
        SILVER,
        enrich_batch,
        comment="Enriched reports",
        interval=interval,
        note=note,
    )


def select_matched_ids(
    reports: DataFrame, star: StarSchema, *, history: DataFrame | None = None
) -> DataFrame:
    """Select the four ids of the reports that match every table in ``star``.

    Only key existence is checked, which is far cheaper than a join. The rows match those of :func:`enrich` as long as
    the dimension keys are unique. For a stream, ``history`` is sampled to detect skewed keys.
    """
    sampling_ids = _ids_for_sampling(reports if history is None else history)
    return filter_matched(
        select_report_ids(reports),
        build_key_sets(reports.sparkSession, star),
        history=sampling_ids,
    )


def count_matched_ids(reports: DataFrame, star: StarSchema) -> DataFrame:
    """Like :func:`select_matched_ids`, but with a ``reports`` count on each row, for jobs that only need counts."""
    key_sets = build_key_sets(reports.sparkSession, star)
    ids = select_report_ids(reports)
    if all(fits_broadcast(key_set.words) for key_set in key_sets.values()):
        return filter_matched(ids.withColumn("reports", F.lit(1)), key_sets)
    # Without a broadcast, each key lookup needs a shuffle, so pre-aggregate reports with identical ids.
    counts = ids.groupBy(*REPORT_KEYS).agg(F.count("*").alias("reports"))
    return filter_matched(counts, key_sets, history=_ids_for_sampling(reports))


def enrich_by_position(reports: DataFrame, star: StarSchema) -> DataFrame:
    """Enrich reports from sources with aligned ids, joining victims on the incident id and locations on the area id."""
    victim_columns = {"dim_victim_id": VICTIMS.key, **VICTIM_COLUMNS}
    location_columns = {"dim_location_id": LOCATIONS.key, **LOCATION_COLUMNS}
    dimensions = [
        Dimension(star[VICTIMS], VICTIMS.key, "incident_id", victim_columns),
        Dimension(
            star[LOCATIONS], LOCATIONS.key, "population_facts_id", location_columns
        ),
    ]
    return star_join(reports.select(*REPORT_KEYS), dimensions)


def find_rejected_reports(
    reports: DataFrame, key_sets: Mapping[str, KeySet]
) -> DataFrame:
    """Return the reports that :func:`enrich` drops, with the full record in a ``report`` struct and a status per id.

    The status is 'missing' for a null id, 'malformed' for a non-numeric victim id, 'unknown' for an id that is
    not in its dimension, and 'ok' otherwise.
    """
    statuses = [
        F.when(F.col(f"known_{key}"), "ok")
        .when(F.col("report")[key].isNull(), "missing")
        .when(F.isnull(key), "malformed")
        .otherwise("unknown")
        .alias(status_column)
        for key, status_column in STATUS_COLUMNS.items()
    ]
    ids_with_report = select_report_ids(
        reports.withColumn("report", F.struct(*reports.columns)), "report"
    )
    flagged = flag_matched(
        ids_with_report, key_sets, history=_ids_for_sampling(reports)
    )
    return flagged.filter(~F.least(*[f"known_{key}" for key in REPORT_KEYS])).select(
        "report", *statuses
    )


def start_validation_stream(
    reports: DataFrame,
    star: StarSchema,
    database: Database,
    interval: str | None = None,
) -> StreamingQuery:
    """Route each streamed report to exactly one table: silver (enriched) or quarantine (full original record).

    The two outputs are computed separately to keep the wide source string columns out of the dimension joins.
    """
    key_sets = build_key_sets(reports.sparkSession, star)

    def validate_batch(batch: DataFrame) -> DataFrame:
        return enrich(batch, star).unionByName(
            find_rejected_reports(batch, key_sets), allowMissingColumns=True
        )

    return start_split_append(
        reports,
        database,
        F.isnull("report"),
        SplitTarget(SCREENED_SILVER, SILVER_COLUMNS, "Enriched reports"),
        SplitTarget(
            QUARANTINE,
            ["report", *STATUS_COLUMNS.values()],
            "Reports that found no dimension row, and why",
        ),
        transform=validate_batch,
        interval=interval,
    )


def silver_ids(
    snapshot: Snapshot, excluded_dimension: TableSpec | None = None
) -> DataFrame:
    """Return the ids of a snapshot's silver rows. Use ``excluded_dimension`` to skip a dimension that is joined later."""
    return select_matched_ids(
        snapshot.reports(), snapshot.dimensions(without=excluded_dimension)
    )


def silver_enrich(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Stream the pending reports into the silver table, and return that table."""
    snapshot = Snapshot(spark, data_dir)
    database = database or Database.scratch(spark)
    start_enrichment_stream(
        snapshot.report_stream(), snapshot.dimensions(), database
    ).awaitTermination()
    return database.read(SILVER)


def silver_enrich_positional(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Stream the pending reports into a silver table that assumes aligned ids, and return that table."""
    snapshot = Snapshot(spark, data_dir)
    database = database or Database.scratch(spark)
    ids = snapshot.report_stream().select(*REPORT_KEYS)
    enrich_batch = partial(enrich_by_position, star=snapshot.star([VICTIMS, LOCATIONS]))
    start_batch_append(
        ids,
        database,
        POSITIONAL_SILVER,
        enrich_batch,
        comment="Enriched by aligned ids",
    ).awaitTermination()
    return database.read(POSITIONAL_SILVER)


def stream_silver_quarantine(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Validate the pending reports, and return the quarantined ones with their rejection reasons."""
    snapshot = Snapshot(spark, data_dir)
    database = database or Database.scratch(spark)
    start_validation_stream(
        snapshot.report_stream(), snapshot.dimensions(), database
    ).awaitTermination()
    report_columns = [
        f"report.{name}" for name in (*REPORT_KEYS, "file_name", "landed_at")
    ]
    return database.read(QUARANTINE).select(*report_columns, *STATUS_COLUMNS.values())
