"""Batch path: join five id-aligned database tables into one wide incident fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.model import (
    DATES,
    INCIDENTS,
    LOCATIONS,
    POPULATION,
    RATES,
    SHARES,
    VICTIMS,
    TableSpec,
    StarSchema,
)
from tierhouse.operators.joins import join_aligned
from tierhouse.operators.keysets import (
    KeySet,
    filter_matched,
    find_partially_matched_keys,
)
from tierhouse.operators.quality import require_primary_keys, require_schema
from tierhouse.runtime.session import run_concurrently
from tierhouse.runtime.sizes import bucket_count
from tierhouse.sinks.database import BucketSpec, Database
from tierhouse.sources.snapshots import Snapshot

SUMMARY_ONE = "summary_one"
SUMMARY_TWO = "summary_two"
COMBINED = "summaries_combined"
FACT = "incident_fact"

# Columns that each source table contributes to the fact table.
FACT_COLUMNS = {
    VICTIMS: ("name", "age", "race"),
    LOCATIONS: ("city", "state"),
    INCIDENTS: INCIDENTS.attributes,
    POPULATION: (*SHARES, *RATES),
    DATES: ("month", "year", "day"),
}


def _select_fact_columns(star: StarSchema, table: TableSpec) -> DataFrame:
    return star[table].select(table.key, *FACT_COLUMNS[table])


def build_victim_location_summary(star: StarSchema) -> DataFrame:
    """Build ``summary_one`` by joining each victim to the city and state of the incident."""
    return join_aligned(
        VICTIMS.key,
        _select_fact_columns(star, VICTIMS),
        _select_fact_columns(star, LOCATIONS),
    )


def build_incident_area_summary(star: StarSchema) -> DataFrame:
    """Build ``summary_two`` by joining each incident's attributes to the demographic shares and rates of its area."""
    return join_aligned(
        INCIDENTS.key,
        _select_fact_columns(star, INCIDENTS),
        _select_fact_columns(star, POPULATION),
    )


def join_summaries(victim_summary: DataFrame, incident_summary: DataFrame) -> DataFrame:
    """Join the two summaries on their aligned ids."""
    return join_aligned(INCIDENTS.key, victim_summary, incident_summary)


def add_dates(combined: DataFrame, star: StarSchema) -> DataFrame:
    """Join each incident's date columns to the combined summaries."""
    return join_aligned(INCIDENTS.key, combined, _select_fact_columns(star, DATES))


def wide_fact(star: StarSchema) -> DataFrame:
    """Build the fact table in a single query plan, with one row per id present in all five tables."""
    return add_dates(
        join_summaries(
            build_victim_location_summary(star), build_incident_area_summary(star)
        ),
        star,
    )


def narrow_fact(star: StarSchema, *columns: str) -> DataFrame:
    """Build the fact table with only its id and ``columns``. Tables that supply none are only checked for key existence."""
    projections = [
        _select_fact_columns(star, table).drop(*set(table_columns).difference(columns))
        for table, table_columns in FACT_COLUMNS.items()
    ]
    base_df, *other_dfs = sorted(projections, key=lambda df: len(df.columns) == 1)
    if key_only_dfs := [df for df in other_dfs if len(df.columns) == 1]:
        base_df = filter_matched(
            base_df, {base_df.columns[0]: KeySet.common_to(*key_only_dfs)}
        )
    joined = join_aligned(
        INCIDENTS.key, base_df, *[df for df in other_dfs if len(df.columns) > 1]
    )
    return joined.select(INCIDENTS.key, *columns)


def build_warehouse(
    spark: SparkSession, name: str, location: str, star: StarSchema
) -> DataFrame:
    """Validate the five source tables, recreate the warehouse database, and return the fact table.

    The fact table and its three intermediate tables are identically bucketed by id, so each input is shuffled once and
    the wider intermediate rows are never shuffled. If validation fails, the existing tables are left unchanged.
    """
    for table, df in star.items():
        require_schema(table.name, df, table.schema)
    require_primary_keys(
        {table.name: df.select(table.key) for table, df in star.items()}
    )
    database = Database.recreate(
        spark,
        name,
        location,
        comment="Incident warehouse: the wide fact and its stages",
    )

    num_buckets = bucket_count(*star.values())
    star = {
        table: df.repartition(num_buckets, table.key).hint("merge")
        for table, df in star.items()
    }

    def write_bucketed(table: str, df: DataFrame, comment: str) -> DataFrame:
        return database.create(
            table, df, comment=comment, buckets=BucketSpec(df.columns[0], num_buckets)
        )

    victim_summary, incident_summary = run_concurrently(
        spark,
        lambda: write_bucketed(
            SUMMARY_ONE,
            build_victim_location_summary(star),
            "Victims with their locations",
        ),
        lambda: write_bucketed(
            SUMMARY_TWO, build_incident_area_summary(star), "Incidents with their areas"
        ),
    )
    combined = write_bucketed(
        COMBINED,
        join_summaries(victim_summary.hint("merge"), incident_summary),
        "Victims, locations, incidents and areas",
    )
    return write_bucketed(FACT, add_dates(combined, star), "One wide row per incident")


def find_dropped_ids(star: StarSchema) -> DataFrame:
    """Return source ids missing from the fact table, with per-table presence flags and the first stage that drops them."""
    presence = find_partially_matched_keys(
        {f"in_{table.name}": star[table].select(table.key) for table in star},
        INCIDENTS.key,
    )
    present_in = {table: F.col(f"in_{table.name}") for table in star}
    drop_stage = (
        F.when(~(present_in[VICTIMS] & present_in[LOCATIONS]), SUMMARY_ONE)
        .when(~(present_in[INCIDENTS] & present_in[POPULATION]), SUMMARY_TWO)
        .otherwise("date")
    )
    return presence.withColumn("lost_at", drop_stage)


def warehouse_fact_build(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Write the fact table and its three intermediate tables to a dedicated database, ``<database>_warehouse``."""
    star = Snapshot(spark, data_dir).star_as_written()
    database = database or Database.scratch(spark)
    return build_warehouse(
        spark, f"{database.name}_warehouse", f"{database.location}/warehouse", star
    )


def victim_location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return victim and location attributes for every id present in both tables."""
    return build_victim_location_summary(
        Snapshot(spark, data_dir).star([VICTIMS, LOCATIONS])
    )


def incident_area_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incident attributes and area demographics for every id in both the incident and population tables."""
    return build_incident_area_summary(
        Snapshot(spark, data_dir).star([INCIDENTS, POPULATION])
    )


def combined_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the two summaries. Unlike the fact table, the result keeps incidents that have no date row."""
    star = Snapshot(spark, data_dir).dimensions()
    return join_summaries(
        build_victim_location_summary(star), build_incident_area_summary(star)
    )


def incident_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide fact table directly from the five source tables, without persisting anything."""
    return wide_fact(Snapshot(spark, data_dir).star())


def fact_join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incidents silently dropped by the fact table's inner joins."""
    return find_dropped_ids(Snapshot(spark, data_dir).star())
