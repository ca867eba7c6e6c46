"""Slowly changing dimensions: in-place corrections (SCD Type 1) and versioned history (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tierhouse.model import INCIDENTS, REPORT_KEYS, VICTIMS
from tierhouse.operators.joins import Dimension, star_join
from tierhouse.plans.cold_path import DIMENSION_TABLES
from tierhouse.plans.late_dimensions import deduplicate_incidents
from tierhouse.plans.silver import enrich, cast_victim_id
from tierhouse.runtime.lineage import materialize
from tierhouse.sinks.database import Database
from tierhouse.sources.snapshots import Snapshot

RESTATED_SILVER = "silver_restated"
VICTIM_HISTORY = "victim_history"
_VICTIM_DAY_KEYS = [VICTIMS.key, "day"]


def _apply_corrections(
    df: DataFrame, corrections: DataFrame, **extra_columns: Column
) -> DataFrame:
    """Overwrite incident attributes where a ``correction`` exists. ``extra_columns`` are computed from the old values."""
    joined = star_join(
        df,
        [Dimension(corrections, INCIDENTS.key, INCIDENTS.key, ["correction"], "left")],
    )
    values = F.coalesce("correction", F.struct(*INCIDENTS.attributes))
    return joined.withColumns(
        {name: values[name] for name in INCIDENTS.attributes} | extra_columns
    ).drop("correction")


def restate(lines: DataFrame, database: Database) -> DataFrame:
    """Apply a corrected cause extract to the incident dimension and the silver table, and return the silver table.

    A silver row is flagged ``restated`` while it differs from its original values. Each table is overwritten atomically
    and corrections are idempotent, so an interrupted run is safe to retry.
    """
    values = F.struct(*INCIDENTS.attributes)
    corrections = materialize(
        deduplicate_incidents(lines).select(INCIDENTS.key, values.alias("correction"))
    )
    dimension = DIMENSION_TABLES[INCIDENTS]
    database.overwrite(
        dimension, _apply_corrections(database.read(dimension), corrections)
    )

    original = F.coalesce("restated_from", values)
    restated_from = F.when(F.coalesce("correction", values) != original, original)
    silver = _apply_corrections(
        database.read(RESTATED_SILVER), corrections, restated_from=restated_from
    )
    return database.overwrite(RESTATED_SILVER, silver).withColumn(
        "restated", F.isnotnull("restated_from")
    )


def _victim_observations(victims: DataFrame, reports: DataFrame) -> DataFrame:
    """Return one observation per victim and ``valid_from`` timestamp, which is null for the source dimension row."""
    latest_report = F.max(F.struct("landed_at", *VICTIMS.attributes)).alias("said")
    valid_reports = cast_victim_id(reports).dropna(subset=[VICTIMS.key, "reported_at"])
    deduplicated = valid_reports.groupBy(
        VICTIMS.key, F.col("reported_at").alias("valid_from")
    ).agg(latest_report)
    observations = deduplicated.select(
        VICTIMS.key, "valid_from", *[f"said.{name}" for name in VICTIMS.attributes]
    )
    day = F.coalesce(F.unix_date(F.to_date("valid_from")), F.lit(-(2**31)))
    return observations.unionByName(victims, allowMissingColumns=True).withColumn(
        "day", day
    )


def _cross_day_window() -> WindowSpec:
    return Window.partitionBy(VICTIMS.key).orderBy("day")


def _intraday_window() -> WindowSpec:
    return Window.partitionBy(*_VICTIM_DAY_KEYS).orderBy("valid_from")


def _last_non_null(name: str, window: WindowSpec, frame_end: int) -> Column:
    return F.last(name, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _detect_changes(observations: DataFrame) -> DataFrame:
    """Return the observations that start a new version, with their forward-filled attributes in ``values``."""

    def end_of_day_value(name: str) -> Column:
        return F.max(F.when(F.isnotnull(name), F.struct("valid_from", name)))[
            name
        ].alias(name)

    def forward_fill(frame_end: int) -> Column:
        filled = {
            name: F.coalesce(
                _last_non_null(name, _intraday_window(), frame_end), f"at_dawn.{name}"
            )
            for name in VICTIMS.attributes
        }
        return F.struct(*[value.alias(name) for name, value in filled.items()])

    daily = observations.groupBy(*_VICTIM_DAY_KEYS).agg(
        *map(end_of_day_value, VICTIMS.attributes)
    )
    start_of_day_values = F.struct(
        *[
            _last_non_null(name, _cross_day_window(), -1).alias(name)
            for name in VICTIMS.attributes
        ]
    )
    daily = daily.select(
        *_VICTIM_DAY_KEYS,
        start_of_day_values.alias("at_dawn"),
        (F.row_number().over(_cross_day_window()) == 1).alias("first_day"),
    )
    is_new = (forward_fill(0) != forward_fill(-1)) | (
        F.col("first_day") & (F.row_number().over(_intraday_window()) == 1)
    )
    flagged = observations.join(daily, _VICTIM_DAY_KEYS).select(
        *_VICTIM_DAY_KEYS,
        "valid_from",
        forward_fill(0).alias("values"),
        is_new.alias("is_new"),
    )
    return flagged.filter("is_new")


def build_victim_history(victims: DataFrame, reports: DataFrame) -> DataFrame:
    """Build the SCD Type 2 victim history, with one row per period of unchanged name, age, gender and race.

    The source dimension row is the first version, and each report applies its non-null values. A catch-all victim id
    could skew a task, so windows cover a single day's rows or one summary row per day, never all of a victim's rows.
    """
    versions = materialize(
        _detect_changes(materialize(_victim_observations(victims, reports)))
    )
    daily = versions.groupBy(*_VICTIM_DAY_KEYS).agg(
        F.count("*").alias("versions"), F.min("valid_from").alias("first")
    )
    prior_version_count = F.sum("versions").over(_cross_day_window()) - F.col(
        "versions"
    )
    daily = daily.select(
        *_VICTIM_DAY_KEYS,
        prior_version_count.alias("earlier"),
        F.lead("first").over(_cross_day_window()).alias("next"),
    )
    return versions.join(daily, _VICTIM_DAY_KEYS).select(
        VICTIMS.key,
        (F.col("earlier") + F.row_number().over(_intraday_window())).alias(
            "version_no"
        ),
        "values.*",
        "valid_from",
        F.coalesce(F.lead("valid_from").over(_intraday_window()), "next").alias(
            "valid_to"
        ),
    )


def silver_restatement(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Correct the stored incidents and silver rows from the cause files, without reprocessing the reports."""
    snapshot = Snapshot(spark, data_dir)
    database = database or Database.scratch(spark)
    database.create(
        DIMENSION_TABLES[INCIDENTS], snapshot.table(INCIDENTS.name), if_not_exists=True
    )
    if not database.exists(RESTATED_SILVER):
        null_struct = F.when(F.lit(False), F.struct(*INCIDENTS.attributes))
        silver = enrich(snapshot.reports(), snapshot.dimensions()).withColumn(
            "restated_from", null_struct
        )
        database.overwrite(
            RESTATED_SILVER,
            silver,
            comment="Enriched reports, with the values that were corrected",
        )
    return restate(snapshot.csv_lines("cause"), database).select(
        *REPORT_KEYS, *INCIDENTS.attributes, "restated"
    )


def victim_dimension_history(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Overwrite the SCD Type 2 victim dimension, which records each version's attributes and validity period."""
    snapshot = Snapshot(spark, data_dir)
    versions = build_victim_history(snapshot.table(VICTIMS.name), snapshot.reports())
    return (database or Database.scratch(spark)).overwrite(
        VICTIM_HISTORY, versions, comment="Versions of the victims"
    )
