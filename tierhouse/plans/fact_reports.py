"""Aggregate reports on the wide incident fact table.

String grouping keys are normalized, so differences in case, whitespace and missing-value tokens don't split groups.
Window functions always run on pre-aggregated counts, such as per state and month or per race and weapon.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierhouse.functions.dates import date_from_parts
from tierhouse.functions.numbers import number_between
from tierhouse.functions.text import UNKNOWN, label
from tierhouse.model import MEASURE_SCALES
from tierhouse.operators.constants import constant_rows
from tierhouse.operators.profile import flag_median_rows
from tierhouse.plans.warehouse import narrow_fact
from tierhouse.sources.snapshots import Snapshot

MAX_AGE = 120


def _known_agency() -> Column:
    return F.nullif(label("law_enforcement_agency"), F.lit(UNKNOWN))


def monthly_counts(fact: DataFrame) -> DataFrame:
    """Count incidents per state and month, with the month-over-month change. Undated incidents get a null month."""
    month_start = F.trunc(date_from_parts("month", "day", "year"), "month")
    counts = fact.groupBy(
        label("state").alias("state"), month_start.alias("month_start")
    ).agg(F.count("*").alias("incident_count"))
    state_window = Window.partitionBy("state").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(state_window) == F.add_months(
        "month_start", -1
    )
    previous_count = F.when(
        is_consecutive, F.lag("incident_count").over(state_window)
    ).otherwise(0)
    change = F.when(
        F.col("month_start").isNotNull(), F.col("incident_count") - previous_count
    )
    return counts.withColumn("change_from_previous", change)


def weapons_by_race(fact: DataFrame) -> DataFrame:
    """Count incidents per victim race and weapon, with each weapon's share of the race's total."""
    counts = fact.groupBy(
        label("race").alias("race"), label("armed").alias("armed")
    ).agg(F.count("*").alias("incident_count"))
    race_total = F.sum("incident_count").over(Window.partitionBy("race"))
    return counts.withColumn("share_within_race", F.col("incident_count") / race_total)


def causes_by_poverty(fact: DataFrame) -> DataFrame:
    """Count total and unarmed-victim incidents per cause and ten-point poverty band; a rate of 100 falls in band 90."""
    whole_percent = F.floor(
        number_between("poverty_rate", 0, 100, "decimal(21,18)")
    ).cast("int")
    band = F.when(F.col("percent") == 100, 90).otherwise(
        F.col("percent") - F.col("percent") % 10
    )
    return (
        fact.withColumn("percent", whole_percent)
        .groupBy(band.alias("poverty_band"), label("cause").alias("cause"))
        .agg(
            F.count("*").alias("incident_count"),
            F.count_if(label("armed") == "unarmed").alias("unarmed_count"),
        )
    )


def top_agencies(fact: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top agencies per state by incident count, breaking ties by name.

    Unknown agencies count only toward the state total.
    """
    counts = fact.groupBy(
        label("state").alias("state"), _known_agency().alias("agency_name")
    ).agg(F.count("*").alias("incident_count"))
    # Rank unknown agencies last instead of filtering them first, so both branches reuse one evaluation of the fact.
    rank_window = Window.partitionBy("state").orderBy(
        F.isnull("agency_name"), F.desc("incident_count"), "agency_name"
    )
    ranked = counts.withColumn("agency_rank", F.row_number().over(rank_window)).filter(
        F.col("agency_rank") <= top_n
    )
    totals = counts.groupBy("state").agg(
        F.sum("incident_count").alias("state_incidents")
    )
    return (
        ranked.filter(F.col("agency_name").isNotNull())
        .join(totals, "state")
        .select(
            "state", "agency_rank", "agency_name", "incident_count", "state_incidents"
        )
    )


def conditions_by_race(fact: DataFrame) -> DataFrame:
    """Compute mean area shares and rates and the exact median age per victim race, ignoring out-of-range values."""
    measures = {
        name: number_between(name, 0, scale) for name, scale in MEASURE_SCALES.items()
    }
    by_age = (
        fact.withColumns(measures)
        .groupBy(
            label("race").alias("race"), number_between("age", 0, MAX_AGE).alias("age")
        )
        .agg(
            F.count("*").alias("incidents"),
            *[F.sum(name).alias(f"sum_{name}") for name in measures],
            *[F.count(name).alias(f"count_{name}") for name in measures],
        )
    )
    return (
        flag_median_rows(by_age, "race", "age", "incidents")
        .groupBy("race")
        .agg(
            F.sum("incidents").alias("incident_count"),
            *[
                F.try_divide(F.sum(f"sum_{name}"), F.sum(f"count_{name}")).alias(
                    f"mean_{name}"
                )
                for name in measures
            ],
            F.avg(F.when(F.col("is_median"), F.col("age"))).alias("median_age"),
        )
    )


def location_rollup(fact: DataFrame) -> DataFrame:
    """Count incidents and distinct known agencies per city, per state and overall. ``grain`` is the rollup level."""
    counts = fact.groupBy(
        label("state").alias("state"),
        label("city").alias("city"),
        _known_agency().alias("agency"),
    ).count()
    counts_by_grain = counts.withColumn(
        "grain", F.explode(F.lit(["city", "state", "all"]))
    ).withColumns(
        {
            "state": F.when(F.col("grain") != "all", F.col("state")),
            "city": F.when(F.col("grain") == "city", F.col("city")),
        }
    )
    default_total = constant_rows(
        fact.sparkSession, [("all", 0)], grain="string", count="bigint"
    )
    return (
        counts_by_grain.unionByName(default_total, allowMissingColumns=True)
        .groupBy("grain", "state", "city")
        .agg(
            F.sum("count").alias("incident_count"),
            F.count_distinct("agency").alias("agency_count"),
        )
    )


def _load_fact(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return narrow_fact(Snapshot(spark, data_dir).star(), *columns)


def monthly_incidents_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly incident counts and the month-over-month change for each state."""
    return monthly_counts(_load_fact(spark, data_dir, "state", "month", "day", "year"))


def incidents_by_race_and_armed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incident counts by victim race and weapon."""
    return weapons_by_race(_load_fact(spark, data_dir, "race", "armed"))


def cause_by_poverty_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incident counts by cause of death and area poverty band."""
    return causes_by_poverty(
        _load_fact(spark, data_dir, "cause", "armed", "poverty_rate")
    )


def top_agencies_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five agencies with the most incidents in each state."""
    return top_agencies(_load_fact(spark, data_dir, "state", "law_enforcement_agency"))


def area_conditions_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean area demographics and median victim age by race."""
    return conditions_by_race(
        _load_fact(spark, data_dir, "race", "age", *MEASURE_SCALES)
    )


def state_city_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incident and agency counts at the city, state and grand total levels."""
    return location_rollup(
        _load_fact(spark, data_dir, "state", "city", "law_enforcement_agency")
    )
