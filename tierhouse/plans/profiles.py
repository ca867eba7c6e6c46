"""Exact data profiles and quality checks for the source tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.numbers import exact_number
from tierhouse.functions.text import composite_key
from tierhouse.model import (
    DATES,
    FRACTION_MEASURES,
    INCOMES,
    LOCATIONS,
    MEASURES,
    PERCENT_MEASURES,
    POPULATION,
    REPORT_COLUMNS,
    SHARES,
    VICTIMS,
)
from tierhouse.operators.casting import cast_outcomes
from tierhouse.operators.joins import Dimension, star_join
from tierhouse.operators.profile import exact_profile, preview
from tierhouse.plans.dimension_upkeep import MEASURE_TYPES
from tierhouse.sources.snapshots import Snapshot

# Numeric columns that the source database stores as text.
NUMERIC_COLUMNS = {
    VICTIMS.name: {"age": "bigint"},
    LOCATIONS.name: {"latitude": "double", "longitude": "double"},
    POPULATION.name: MEASURE_TYPES,
    DATES.name: {"day": "bigint", "year": "bigint"},
}


def find_duplicate_areas(population: DataFrame) -> DataFrame:
    """Return areas that are duplicates on all nine measures, with each group's smallest id and size."""
    areas = population.select(POPULATION.key, composite_key(*MEASURES).alias("figures"))
    groups = areas.groupBy("figures").agg(
        F.min(POPULATION.key).alias("first_id"), F.count("*").alias("copy_count")
    )
    duplicates = Dimension(
        groups.filter(F.col("copy_count") > 1),
        "figures",
        "figures",
        ["first_id", "copy_count"],
    )
    return star_join(areas, [duplicates]).drop("figures")


def find_area_rule_violations(population: DataFrame) -> DataFrame:
    """Return one row per area and violated rule. Non-numeric values are not violations, and sums are exact."""

    def is_out_of_range(columns: tuple[str, ...], max_value: int) -> Column:
        return (F.least(*columns) < 0) | (F.greatest(*columns) > max_value)

    rules = {
        "no_population": F.col("population_size") <= 0,
        "percent_range": is_out_of_range(PERCENT_MEASURES, 100),
        "fraction_range": is_out_of_range(FRACTION_MEASURES, 1),
        "negative_income": F.least(*INCOMES) < 0,
        "shares_over_100": F.expr(" + ".join(SHARES)) > 100,
    }
    violations = F.array(
        *[F.when(is_violated, name) for name, is_violated in rules.items()]
    )
    return (
        population.withColumns({name: exact_number(name) for name in MEASURES})
        .select(POPULATION.key, F.explode(violations).alias("rule_name"))
        .filter(F.isnotnull("rule_name"))
    )


def dimension_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of each database table: the five rows with the smallest ids."""
    return preview(
        {table.name: df for table, df in Snapshot(spark, data_dir).star().items()}
    )


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, distinct count, min, max and maximum length of every report field."""
    return exact_profile(Snapshot(spark, data_dir).reports().select(*REPORT_COLUMNS))


def cast_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cast outcomes for each numeric text column and report its most frequent rejected value."""
    snapshot = Snapshot(spark, data_dir)
    return cast_outcomes(
        {table: snapshot.table(table) for table in NUMERIC_COLUMNS}, NUMERIC_COLUMNS
    )


def repeated_population_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find population rows that duplicate another row's measures under a different id."""
    return find_duplicate_areas(Snapshot(spark, data_dir).table(POPULATION.name))


def population_range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find areas with no population, out-of-range rates, negative incomes or shares that sum to over 100."""
    return find_area_rule_violations(Snapshot(spark, data_dir).table(POPULATION.name))
