"""Approximate aggregations for large tables where exact distinct counts and percentiles are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.dates import year_month
from tierhouse.functions.numbers import real_number
from tierhouse.functions.text import label
from tierhouse.model import MEASURES, POPULATION, REPORT_COLUMNS
from tierhouse.operators.sketches import (
    approx_profile,
    approx_quantiles,
    distinct_sketch,
    frequent_values,
)
from tierhouse.plans.silver import select_report_ids, cast_victim_id
from tierhouse.sources.snapshots import Snapshot

PERCENTILES = (10, 25, 50, 75, 90)
HOT_KEY_THRESHOLD = 0.001


def victims_by_state_month(reports: DataFrame) -> DataFrame:
    """Count reports and approximate distinct victims per state and landing month, with state totals as month 'all'.

    The totals merge the monthly HLL sketches, so the reports are scanned once and no victim is double-counted.
    """
    monthly = (
        cast_victim_id(reports)
        .filter(F.isnotnull("victim_id"))
        .groupBy(
            label("state").alias("state"),
            F.trunc(F.to_date("landed_at"), "month").alias("month"),
        )
        .agg(
            F.count("*").alias("reports"),
            distinct_sketch(F.col("victim_id")).alias("victims"),
        )
    )
    return (
        monthly.withColumn(
            "landing_month", F.explode(F.array(year_month("month"), F.lit("all")))
        )
        .groupBy("state", "landing_month")
        .agg(
            F.sum("reports").alias("report_count"),
            F.hll_sketch_estimate(F.hll_union_agg("victims")).alias("approx_victims"),
        )
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact null counts and approximate distinct counts for every report column."""
    return approx_profile(Snapshot(spark, data_dir).reports().select(*REPORT_COLUMNS))


def approx_victims_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct victims reported per state, by month and overall."""
    return victims_by_state_month(Snapshot(spark, data_dir).reports())


def approx_area_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate percentiles for each population measure."""
    population = Snapshot(spark, data_dir).table(POPULATION.name)
    measures = population.select(*[real_number(name).alias(name) for name in MEASURES])
    return approx_quantiles(measures, PERCENTILES).withColumnRenamed(
        "column_name", "measure_name"
    )


def approx_hot_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot join keys that appear in at least 0.1% of reports, such as catch-all ids that skew the gold counts."""
    hot_keys = frequent_values(
        select_report_ids(Snapshot(spark, data_dir).reports()), HOT_KEY_THRESHOLD
    )
    return hot_keys.filter(F.isnotnull("value")).withColumnRenamed("value", "key_value")
