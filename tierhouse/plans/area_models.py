"""Model-derived attributes of the population dimension: segments, imputed incomes and expected incident counts."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
    LinearRegression,
    LinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.numbers import number_between, real_number
from tierhouse.model import MEASURE_SCALES, POPULATION, RATES
from tierhouse.operators.clustering import assign_segments
from tierhouse.runtime.lineage import materialize
from tierhouse.sources.snapshots import Snapshot

log = logging.getLogger(__name__)

SEGMENTS = 6
CATCH_ALL_PERCENT = 5


def _valid_rate_columns() -> list[Column]:
    return [number_between(name, 0, MEASURE_SCALES[name]).alias(name) for name in RATES]


def _with_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array(*features)))


def _linear_predictor(
    model: LinearRegressionModel | GeneralizedLinearRegressionModel,
    features: Sequence[str],
) -> Column:
    """Return a fitted model's linear predictor as a column expression, which is null if any feature is null."""
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients, strict=True)
    )
    return sum(terms, F.lit(model.intercept))


def segment_areas(population: DataFrame, num_segments: int = SEGMENTS) -> DataFrame:
    """Cluster areas on their three shares and three rates, scaled to [0, 1]. Only complete rows are ``usable``."""
    features = [
        (number_between(name, 0, scale) / scale).alias(name)
        for name, scale in MEASURE_SCALES.items()
    ]
    points = materialize(population.select(POPULATION.key, *features))
    segmented = assign_segments(
        points, POPULATION.key, list(MEASURE_SCALES), num_segments
    )
    return segmented.select(
        POPULATION.key, F.isnotnull("segment").alias("usable"), "segment", "distance"
    )


def impute_household_income(population: DataFrame) -> DataFrame:
    """Impute missing household incomes with a least-squares regression on personal income and the three rates.

    ``value_origin`` is 'reported', 'estimated', or 'missing' if the value can't be imputed.
    """
    features = ["personal_income", *RATES]
    personal_income = real_number("median_personal_income")
    areas = materialize(
        population.select(
            POPULATION.key,
            real_number("median_household_income").alias("reported"),
            F.when(personal_income >= 0, personal_income).alias("personal_income"),
            *_valid_rate_columns(),
        )
    )
    training_data = areas.dropna()
    if training_data.isEmpty():
        log.warning(
            "No area has all the figures to learn household incomes from, so every estimate is 0."
        )
        estimate = F.when(F.least(*map(F.isnotnull, features)), 0.0)
    else:
        model = LinearRegression(labelCol="reported", solver="normal").fit(
            _with_features(training_data, features)
        )
        estimate = _linear_predictor(model, features)
    origin = (
        F.when(F.isnotnull("reported"), "reported")
        .when(estimate.isNotNull(), "estimated")
        .otherwise("missing")
    )
    return areas.select(
        POPULATION.key,
        F.coalesce("reported", estimate).alias("household_income"),
        origin.alias("value_origin"),
    )


def expected_incidents(
    population: DataFrame, reports: DataFrame, most_iterations: int = 100
) -> DataFrame:
    """Return the observed and expected number of distinct incidents for each populated area.

    Expected counts come from a Poisson regression of incidents per resident on the three rates. Areas that senders
    use as a catch-all would dominate the fit, so they are scored but excluded from training. Logs a warning if the
    fit doesn't converge within ``most_iterations``, e.g. when the rates perfectly separate the zero-incident areas.
    """
    report_stats = reports.groupBy(
        F.col("population_facts_id").alias(POPULATION.key)
    ).agg(
        (F.count("*") * 100 > reports.count() * CATCH_ALL_PERCENT).alias("catch_all"),
        F.count_distinct("incident_id").alias("observed_incidents"),
    )
    areas = materialize(
        population.select(
            POPULATION.key,
            F.log(real_number("population_size")).alias("log_size"),
            *_valid_rate_columns(),
        )
        .join(report_stats, POPULATION.key, "left")
        .fillna({"catch_all": False, "observed_incidents": 0})
    ).dropna()
    training_data = areas.filter(~F.col("catch_all"))
    expected = F.lit(0.0)
    if not training_data.filter(F.col("observed_incidents") > 0).isEmpty():
        poisson = GeneralizedLinearRegression(
            family="poisson",
            labelCol="observed_incidents",
            offsetCol="log_size",
            tol=1e-7,
            maxIter=most_iterations,
        )
        model = poisson.fit(_with_features(training_data, RATES))
        if model.summary.numIterations >= most_iterations:
            log.warning(
                "The incident rate fit didn't converge in %d iterations; don't rely on it.",
                most_iterations,
            )
        expected = F.exp(_linear_predictor(model, RATES) + F.col("log_size"))
    return areas.select(
        POPULATION.key,
        "catch_all",
        "observed_incidents",
        expected.alias("expected_incidents"),
    )


def area_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster areas into six segments and return each area's distance from its centroid."""
    return segment_areas(Snapshot(spark, data_dir).table(POPULATION.name))


def household_income_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing household incomes in the population table."""
    return impute_household_income(Snapshot(spark, data_dir).table(POPULATION.name))


def area_incident_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected incident counts per area to identify outliers."""
    snapshot = Snapshot(spark, data_dir)
    return expected_incidents(snapshot.table(POPULATION.name), snapshot.reports())
