"""Table definitions for the incident star schema, and the schema of the reports that reference those tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The source database's first auto-increment key, and the declared length of its text columns.
FIRST_KEY = 30
MAX_TEXT_LENGTH = 50


@dataclass(frozen=True)
class TableSpec:
    """A table definition with a non-nullable integer key followed by nullable string attributes."""

    name: str
    key: str
    attributes: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, *self.attributes)

    @property
    def schema(self) -> StructType:
        attribute_fields = [StructField(name, StringType()) for name in self.attributes]
        return StructType(
            [StructField(self.key, LongType(), nullable=False), *attribute_fields]
        )


# Maps some or all of the table specs to their DataFrames.
StarSchema = Mapping[TableSpec, DataFrame]

# Census measures for an area, in the column order of the source table and its CSV extracts.
MEASURES = (
    "population_size",
    "share_white",
    "share_black",
    "share_hispanic",
    "median_personal_income",
    "median_household_income",
    "poverty_rate",
    "unemployment_rate",
    "college_degree_rate",
)
SHARES = ("share_white", "share_black", "share_hispanic")
RATES = ("poverty_rate", "unemployment_rate", "college_degree_rate")
INCOMES = ("median_personal_income", "median_household_income")
INTEGER_MEASURES = ("population_size", *INCOMES)

# Proportions are stored as either percentages (0-100) or fractions (0-1).
PERCENT_MEASURES = (*SHARES, "poverty_rate")
FRACTION_MEASURES = ("unemployment_rate", "college_degree_rate")
MEASURE_SCALES = dict.fromkeys(PERCENT_MEASURES, 100) | dict.fromkeys(
    FRACTION_MEASURES, 1
)

# Source database tables, with columns in source order.
VICTIMS = TableSpec("victims", "victim_id", ("name", "age", "gender", "race"))
LOCATIONS = TableSpec(
    "locations",
    "location_id",
    ("street_address", "city", "state", "latitude", "longitude"),
)
INCIDENTS = TableSpec(
    "incident_facts", "incident_id", ("law_enforcement_agency", "cause", "armed")
)
POPULATION = TableSpec("population_facts", "population_id", MEASURES)
DATES = TableSpec("incident_dates", "date_id", ("month", "day", "year"))

# Rows with the same key across these five tables describe the same incident.
STAR_TABLES = (VICTIMS, LOCATIONS, INCIDENTS, POPULATION, DATES)

# Maps each foreign key column of a report to the dimension it references.
REPORT_KEYS = {
    "incident_id": INCIDENTS,
    "location_id": LOCATIONS,
    "victim_id": VICTIMS,
    "population_facts_id": POPULATION,
}

# Report schema. Field names match the spelling and casing in the senders' JSON files.
REPORT_FIELDS = StructType(
    [
        StructField("Incident_ID", LongType()),
        StructField("law_enforcement_agency", StringType()),
        StructField("cause", StringType()),
        StructField("armed", StringType()),
        StructField("location_ID", LongType()),
        StructField("street_address", StringType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("victim_ID", StringType()),
        StructField("name", StringType()),
        StructField("age", StringType()),
        StructField("gender", StringType()),
        StructField("race", StringType()),
        StructField("population_facts_ID", LongType()),
    ]
)
REPORT_COLUMNS = tuple(name.lower() for name in REPORT_FIELDS.names)

# Delivery metadata: when the sender wrote the report, its source file, and when that file landed.
DELIVERY_FIELDS = StructType(
    [
        StructField("reported_at", TimestampNTZType()),
        StructField("file_name", StringType()),
        StructField("landed_at", TimestampNTZType()),
    ]
)
