"""Tables maintained incrementally by streams. Results match a full recomputation, regardless of batch boundaries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tierhouse.functions.json import as_integer
from tierhouse.functions.text import ascii_lower, label
from tierhouse.model import (
    INCIDENTS,
    LOCATIONS,
    POPULATION,
    REPORT_COLUMNS,
    REPORT_FIELDS,
    VICTIMS,
)
from tierhouse.operators.joins import Dimension
from tierhouse.plans.gold import AREA
from tierhouse.plans.silver import (
    VICTIM_COLUMNS,
    build_dimension_lookups,
    select_matched_ids,
)
from tierhouse.sinks.database import Database
from tierhouse.sources.json import explode_field_values
from tierhouse.sources.snapshots import Snapshot
from tierhouse.streaming.dedup import read_distinct, start_distinct_append
from tierhouse.streaming.merge import BATCH_ID, RunningAggregate

VICTIM_COUNTS = "gold_victim_counts"
AREA_COUNTS = "gold_area_cause_counts"
DAILY_COUNTS = "daily_report_counts"
LATEST_REPORTS = "latest_reports"
DISTINCT_REPORTS = "distinct_reports"
SCHEMA_DRIFT = "schema_drift"

LATE_AFTER_HOURS = 72
# The latest report is the greatest by these columns. The text attributes are only deterministic tie-breakers.
_RECENCY_ORDER = ("reported_at", "landed_at", *INCIDENTS.attributes)


def _sum_exprs(*columns: str) -> dict[str, str]:
    return {name: f"sum({name})" for name in columns}


def _latest_value_exprs(*columns: str) -> dict[str, str]:
    """Build expressions that take each dimension attribute from the latest batch that looked it up."""
    return {name: f"max_by({name}, {BATCH_ID})" for name in columns}


def _unit_count(name: str) -> Column:
    return F.lit(1).alias(name)


def _count_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    return lambda reports: reports.groupBy(*keys).agg(
        F.count("*").alias("victim_count")
    )


def running_victim_counts(victims: DataFrame) -> RunningAggregate:
    """Count silver rows per victim from a stream of ``victim_id``. Victim attributes are joined after aggregation."""
    agg_exprs = _latest_value_exprs(*VICTIM_COLUMNS) | _sum_exprs("victim_count")
    lookups = list(build_dimension_lookups({VICTIMS: victims}).values())
    return RunningAggregate(
        VICTIM_COUNTS, _count_by("victim_id"), ["victim_id"], agg_exprs, lookups
    )


def running_area_counts(
    incidents: DataFrame, population: DataFrame
) -> RunningAggregate:
    """Count silver rows per area and cause, with each area's total, from a stream of area and incident ids."""
    keys = [AREA, "cause_of_death"]
    agg_exprs = _latest_value_exprs("poverty_rate") | _sum_exprs("victim_count")
    lookups = [
        Dimension(incidents, INCIDENTS.key, "incident_id", {"cause_of_death": "cause"}),
        Dimension(population, POPULATION.key, AREA, ["poverty_rate"]),
    ]
    # The window is safe from skew: after aggregation, even a catch-all area has only one row per cause.
    area_total = f"sum(victim_count) OVER (PARTITION BY {AREA}) AS area_victim_count"
    return RunningAggregate(
        AREA_COUNTS,
        _count_by("incident_id", AREA),
        keys,
        agg_exprs,
        lookups,
        ["*", area_total],
    )


def running_daily_counts() -> RunningAggregate:
    """Count total and late-arriving reports per report date and state."""

    def prepare_batch(reports: DataFrame) -> DataFrame:
        is_late = F.col("landed_at") > F.col("reported_at") + F.make_dt_interval(
            hours=F.lit(LATE_AFTER_HOURS)
        )
        return reports.select(
            F.to_date("reported_at").alias("report_date"),
            label("state").alias("state"),
            _unit_count("report_count"),
            F.when(is_late, 1).otherwise(0).alias("late_count"),
            F.col("landed_at").alias("last_landed_at"),
        )

    agg_exprs = _sum_exprs("report_count", "late_count") | {
        "last_landed_at": "max(last_landed_at)"
    }
    return RunningAggregate(
        DAILY_COUNTS, prepare_batch, ["report_date", "state"], agg_exprs
    )


def running_latest_reports() -> RunningAggregate:
    """Track the latest report and the report count for each incident."""

    def prepare_batch(reports: DataFrame) -> DataFrame:
        valid_df = reports.filter(F.isnotnull("incident_id"))
        return valid_df.select(
            "incident_id",
            F.struct(*_RECENCY_ORDER).alias("newest"),
            _unit_count("report_count"),
        )

    agg_exprs = {"newest": "max(newest)"} | _sum_exprs("report_count")
    latest_fields = [
        f"newest.{name} AS {name}"
        for name in (*INCIDENTS.attributes, "reported_at", "landed_at")
    ]
    output_exprs = ["incident_id", *latest_fields, "report_count"]
    return RunningAggregate(
        LATEST_REPORTS, prepare_batch, ["incident_id"], agg_exprs, shown=output_exprs
    )


def _classify_drift(field_name: Column, value: Column) -> Column:
    integer_fields = [
        field.name for field in REPORT_FIELDS if field.dataType == LongType()
    ]
    name_mismatch = F.when(
        ascii_lower(field_name).isin(*REPORT_COLUMNS), "wrong_case"
    ).otherwise("unknown_field")
    return (
        F.when(F.is_variant_null(value), None)
        .when(~field_name.isin(REPORT_FIELDS.names), name_mismatch)
        .when(
            field_name.isin(integer_fields) & as_integer(value).isNull(), "wrong_type"
        )
    )


def running_schema_drift() -> RunningAggregate:
    """Count the objects and landed files with values that bronze would drop, per field name and drift type."""
    first_landed_at = F.min("first_landed_at").alias("first_landed_at")

    def prepare_batch(files: DataFrame) -> DataFrame:
        fields = explode_field_values(files).withColumnsRenamed(
            {"key": "field_name", "landed_at": "first_landed_at"}
        )
        return (
            fields.withColumn(
                "problem", _classify_drift(F.col("field_name"), F.col("value"))
            )
            .filter(F.isnotnull("problem"))
            .groupBy("field_name", "problem", "file_name")
            .agg(
                F.count("*").alias("object_count"),
                _unit_count("file_count"),
                first_landed_at,
            )
            .drop("file_name")
        )

    # Each file belongs to exactly one batch, so file counts can be summed across batches.
    agg_exprs = _sum_exprs("object_count", "file_count") | {
        "first_landed_at": "min(first_landed_at)"
    }
    return RunningAggregate(
        SCHEMA_DRIFT, prepare_batch, ["field_name", "problem"], agg_exprs
    )


def stream_gold_victim_counts(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Incrementally update the stored count of silver rows per victim."""
    snapshot = Snapshot(spark, data_dir)
    database = database or Database.scratch(spark)
    matched = select_matched_ids(
        snapshot.report_stream(),
        snapshot.dimensions(without=VICTIMS),
        history=snapshot.reports(),
    )
    return running_victim_counts(snapshot.table(VICTIMS.name)).catch_up(
        matched.select("victim_id"), database
    )


def stream_gold_area_counts(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Incrementally update the stored counts per area and cause of death, and each area's total."""
    snapshot = Snapshot(spark, data_dir)
    database = database or Database.scratch(spark)
    matched = select_matched_ids(
        snapshot.report_stream(),
        snapshot.star([VICTIMS, LOCATIONS]),
        history=snapshot.reports(),
    )
    counts = running_area_counts(
        snapshot.table(INCIDENTS.name), snapshot.table(POPULATION.name)
    )
    return counts.catch_up(matched.select("incident_id", AREA), database)


def stream_daily_report_counts(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Incrementally update the counts per report date and state. Late-arriving reports update past dates."""
    reports = (
        Snapshot(spark, data_dir)
        .report_stream()
        .select("state", "reported_at", "landed_at")
    )
    return running_daily_counts().catch_up(reports, database or Database.scratch(spark))


def stream_latest_report_upsert(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Upsert the latest report for each incident. An older report that arrives late never overwrites a newer one."""
    reports = (
        Snapshot(spark, data_dir).report_stream().select("incident_id", *_RECENCY_ORDER)
    )
    return running_latest_reports().catch_up(
        reports, database or Database.scratch(spark)
    )


def stream_schema_drift(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Incrementally update the counts of values bronze would drop: unknown fields, case mismatches and wrong types."""
    files = Snapshot(spark, data_dir).stream("stream_files")
    return running_schema_drift().catch_up(files, database or Database.scratch(spark))


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Deduplicate and store reports, regardless of their source file or how late a duplicate arrives."""
    database = database or Database.scratch(spark)
    reports = Snapshot(spark, data_dir).report_stream().drop("file_name", "landed_at")
    week_no = F.floor(F.unix_date(F.to_date("reported_at")) / 7)
    start_distinct_append(
        reports, database, DISTINCT_REPORTS, week_no
    ).awaitTermination()
    return read_distinct(database, DISTINCT_REPORTS)
