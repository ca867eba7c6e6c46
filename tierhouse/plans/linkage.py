"""Cluster incidents by shared victims and locations by proximity, using connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.numbers import exact_number
from tierhouse.model import INCIDENTS, LOCATIONS, VICTIMS, StarSchema
from tierhouse.operators.components import with_components
from tierhouse.operators.joins import with_group_aggregates
from tierhouse.plans.silver import select_matched_ids
from tierhouse.runtime.lineage import materialize
from tierhouse.sources.snapshots import Snapshot

CELLS_PER_DEGREE = 50
MIN_LOCATIONS_PER_CELL = 3
# Adjacency is symmetric, so only four of a cell's eight neighbours need to be checked.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def link_cases(reports: DataFrame, star: StarSchema) -> DataFrame:
    """Assign each reported incident to a case: a connected component of incidents linked by shared, known victims.

    Each of a victim's incidents is linked only to the one with the smallest id, avoiding a quadratic number of edges.
    """
    matched = select_matched_ids(
        reports, {table: star[table] for table in (INCIDENTS, VICTIMS)}
    )
    links = materialize(matched.select("incident_id", "victim_id").distinct())
    edges = materialize(
        with_group_aggregates(
            links, "victim_id", first_incident=F.min("incident_id")
        ).drop("victim_id")
    )
    # Count victims only at their first incident, so that each is counted once per case.
    incidents = edges.groupBy("incident_id").agg(
        F.count_if(F.col("incident_id") == F.col("first_incident")).alias("victims")
    )
    return with_group_aggregates(
        materialize(with_components(incidents, "incident_id", edges)),
        "component",
        case_id=F.min("incident_id"),
        case_incidents=F.count("*"),
        case_victims=F.sum("victims"),
    ).drop("component", "victims")


def find_dense_cells(locations: DataFrame) -> DataFrame:
    """Return grid cells with enough valid locations, and the smallest id in each. (0, 0) is treated as unknown."""

    def to_cell_index(degrees: Column) -> Column:
        return F.floor(degrees.try_cast("decimal(21,18)") * CELLS_PER_DEGREE).cast(
            "int"
        )

    latitude = F.col("latitude")
    longitude = F.col("longitude")
    is_valid = (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )
    return (
        locations.withColumns(
            {name: exact_number(name) for name in ("latitude", "longitude")}
        )
        .withColumn("valid_id", F.when(is_valid, F.col(LOCATIONS.key)))
        .groupBy(
            to_cell_index(latitude).alias("cell_row"),
            to_cell_index(longitude).alias("cell_col"),
        )
        .agg(
            F.count("valid_id").alias("cell_locations"),
            F.min("valid_id").alias("first_location"),
        )
        .filter(F.col("cell_locations") >= MIN_LOCATIONS_PER_CELL)
    )


def find_hotspots(locations: DataFrame) -> DataFrame:
    """Assign each dense cell to a hotspot: a connected component of dense cells that share a side or a corner."""
    cells = materialize(find_dense_cells(locations))
    neighbour_coords = [
        F.struct(
            (F.col("cell_row") + row_offset).alias("cell_row"),
            (F.col("cell_col") + col_offset).alias("cell_col"),
        )
        for row_offset, col_offset in _NEIGHBOUR_OFFSETS
    ]
    edges = (
        cells.select(
            F.col("first_location").alias("neighbour"),
            F.inline(F.array(*neighbour_coords)),
        )
        .join(cells, ["cell_row", "cell_col"])
        .select("first_location", "neighbour")
    )
    return with_group_aggregates(
        materialize(with_components(cells, "first_location", edges)),
        "component",
        hotspot_id=F.min("first_location"),
        hotspot_locations=F.sum("cell_locations"),
    ).drop("component", "first_location")


def linked_incident_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group incidents into cases so that duplicate registrations can be investigated."""
    snapshot = Snapshot(spark, data_dir)
    return link_cases(snapshot.reports(), snapshot.star([INCIDENTS, VICTIMS]))


def location_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous regions with a high density of incidents."""
    return find_hotspots(Snapshot(spark, data_dir).table(LOCATIONS.name))
