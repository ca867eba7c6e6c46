"""Test that model outputs match NumPy on all rows and that jobs tolerate degenerate training data."""

import numpy as np
import pytest

from tests.support.comparison import query_duckdb, collect_rows
from tests.support.inputs import report, table
from tierhouse.model import MEASURE_SCALES, MEASURES, POPULATION, RATES
from tierhouse.operators.clustering import ConvergenceError, assign_segments
from tierhouse.plans import area_models
from tierhouse.plans.fragments_sql import parse_in_range, parse_number
from tierhouse.sources.snapshots import REPORT_SCHEMA, Snapshot

PLAUSIBLE_RATES = [parse_in_range(name, MEASURE_SCALES[name]) for name in RATES]


def fetch_area_features(snapshot, *expressions):
    """Return a float matrix with one row per area, ordered by ID, with nulls as NaN."""
    rows = query_duckdb(
        f"SELECT {', '.join(expressions)} FROM population_facts p ORDER BY population_id",
        snapshot,
    )
    return np.array(rows, dtype=float).reshape(-1, len(expressions))


def column(rows, name):
    return np.array([row[name] for row in sorted(rows)], dtype=float)


def reference_kmeans_cost(points, seed):
    """Return the within-cluster sum of squares after running Lloyd's algorithm from six random points."""
    centroids = np.random.default_rng(seed).permutation(np.unique(points, axis=0))[:6]
    for _ in range(40):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        labels = squared_distances.argmin(axis=1)
        centroids = np.array(
            [points[labels == segment].mean(axis=0) for segment in np.unique(labels)]
        )
    return squared_distances.min(axis=1).sum() + 1e-9


def test_segments_have_low_kmeans_cost_and_correct_centroid_distances(
    spark, any_snapshot
):
    points = fetch_area_features(
        any_snapshot,
        *[
            f"{parse_in_range(name, scale)} / {scale}"
            for name, scale in MEASURE_SCALES.items()
        ],
    )
    actual = area_models.area_segments(spark, any_snapshot).collect()
    has_features = ~np.isnan(points).any(axis=1)
    assert np.array_equal(column(actual, "usable"), has_features)
    assert np.array_equal(np.isnan(column(actual, "distance")), ~has_features)
    if has_features.any():
        points, segments = points[has_features], column(actual, "segment")[
            has_features
        ].astype(int)
        assert set(segments) == set(range(min(6, len(np.unique(points, axis=0)))))
        centroids = np.array(
            [
                points[segments == segment].mean(axis=0)
                for segment in np.unique(segments)
            ]
        )
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        assert np.allclose(
            column(actual, "distance")[has_features],
            distances[np.arange(len(points)), segments],
        )
        assert np.array_equal(distances.argmin(axis=1), segments)
        assert (distances.min(axis=1) ** 2).sum() <= 1.25 * min(
            reference_kmeans_cost(points, seed) for seed in range(20)
        )


def test_segments_do_not_depend_on_partitioning(spark, medium_snapshot):
    areas_df = Snapshot(spark, medium_snapshot).table(POPULATION.name)
    assert collect_rows(area_models.segment_areas(areas_df)) == collect_rows(
        area_models.segment_areas(areas_df.repartition(7))
    )


@pytest.mark.parametrize(
    "sizes", [[500] * 6, [40_000, 20_000, 10_000, 3, 2, 1]], ids=["even", "lopsided"]
)
def test_recovers_synthetic_clusters(spark, sizes):
    true_labels = np.repeat(np.arange(6), sizes)
    points = np.eye(6)[true_labels] + np.random.default_rng(0).normal(
        0, 0.001, (len(true_labels), 6)
    )
    feature_cols = list("abcdef")
    schema = "id bigint, " + ", ".join(f"{name} double" for name in feature_cols)
    df = table(
        spark, schema, *[(key, *point) for key, point in enumerate(points.tolist())]
    ).checkpoint()
    segments = column(assign_segments(df, "id", feature_cols, 6).collect(), "segment")
    assert len(set(segments)) == len(set(zip(true_labels, segments, strict=True))) == 6


def test_convergence_failures_are_reported(spark, small_snapshot, caplog):
    unclustered_df = (
        spark.range(2000)
        .selectExpr("id", "sin(id) AS x", "sin(id * id) AS y")
        .coalesce(1)
    )
    with pytest.raises(ConvergenceError):
        assign_segments(unclustered_df, "id", ["x", "y"], 6, most_iterations=1)
    snapshot = Snapshot(spark, small_snapshot)
    area_models.expected_incidents(
        snapshot.table(POPULATION.name), snapshot.reports(), most_iterations=1
    )
    assert "didn't converge" in caplog.text


def test_imputed_incomes_match_least_squares_fit(spark, any_snapshot):
    personal_income_sql = parse_number("median_personal_income")
    features = fetch_area_features(
        any_snapshot,
        "1",
        f"CASE WHEN {personal_income_sql} >= 0 THEN {personal_income_sql} END",
        *PLAUSIBLE_RATES,
    )
    reported = fetch_area_features(
        any_snapshot, parse_number("median_household_income")
    )[:, 0]
    has_features = ~np.isnan(features).any(axis=1)
    has_income = ~np.isnan(reported)
    actual = sorted(
        area_models.household_income_imputation(spark, any_snapshot).collect()
    )
    incomes = column(actual, "household_income")

    assert [row.value_origin for row in actual] == list(
        np.select([has_income, has_features], ["reported", "estimated"], "missing")
    )
    assert np.array_equal(incomes[has_income], reported[has_income]) and np.array_equal(
        np.isnan(incomes), ~has_income & ~has_features
    )
    coefficients, _, rank, _ = np.linalg.lstsq(
        features[has_features & has_income], reported[has_features & has_income]
    )
    if rank == features.shape[1]:
        assert np.allclose(
            incomes[has_features & ~has_income],
            features[has_features & ~has_income] @ coefficients,
            rtol=1e-9,
        )


def test_expected_incidents_match_poisson_maximum_likelihood_fit(
    spark, medium_snapshot
):
    area_reports_sql = (
        "FROM incident_reports WHERE population_facts_id = p.population_id"
    )
    areas = fetch_area_features(
        medium_snapshot,
        f"(SELECT count(DISTINCT incident_id) {area_reports_sql})",
        f"(SELECT count(*) {area_reports_sql}) * 20 > (SELECT count(*) FROM incident_reports)",
        parse_number("population_size"),
        "1",
        *PLAUSIBLE_RATES,
    )
    areas = areas[~np.isnan(areas).any(axis=1) & (areas[:, 2] > 0)]
    observed = areas[:, 0]
    catch_all = areas[:, 1]
    population = areas[:, 2]
    features = areas[:, 3:]
    train_features = features * (1 - catch_all)[:, None]
    coefficients = np.array([np.log(observed.sum() / population.sum()), 0, 0, 0])
    for _ in range(30):
        expected = population * np.exp(features @ coefficients)
        coefficients += np.linalg.solve(
            train_features.T * expected @ train_features,
            train_features.T @ (observed - expected),
        )

    actual = area_models.area_incident_rate_model(spark, medium_snapshot).collect()
    assert catch_all.any() and np.array_equal(column(actual, "catch_all"), catch_all)
    assert np.array_equal(column(actual, "observed_incidents"), observed)
    assert np.allclose(column(actual, "expected_incidents"), expected, rtol=1e-8)


@pytest.mark.parametrize(
    "values",
    [
        [],
        ["1"],
        ["1", "1", "1"],
        ["0", "0"],
        ["0.1", "0.2", "0.3", "0.4", "0.5", "0.6"],
    ],
    ids=["none", "one", "copies", "zeros", "collinear"],
)
def test_rank_deficient_fits_still_predict_every_row(spark, values):
    areas = [(key, *[value] * len(MEASURES)) for key, value in enumerate(values, 30)]
    missing_income_row = dict.fromkeys(MEASURES, "1") | {
        "population_id": 1,
        "median_household_income": "NA",
    }
    population_df = table(spark, POPULATION.schema, missing_income_row, *areas)
    _, income, origin = collect_rows(
        area_models.impute_household_income(population_df)
    )[0]
    assert origin == "estimated" and np.isfinite(income)

    reports_df = table(spark, REPORT_SCHEMA, report(30), *[report(999)] * 30)
    actual = area_models.expected_incidents(population_df, reports_df).collect()
    assert column(actual, "expected_incidents").sum() == pytest.approx(
        column(actual, "observed_incidents").sum()
    )


def test_expected_incidents_sum_to_observed_total_on_edge_case_data(
    spark, odd_snapshot
):
    actual = (
        area_models.area_incident_rate_model(spark, odd_snapshot)
        .filter("NOT catch_all")
        .collect()
    )
    assert column(actual, "expected_incidents").sum() == pytest.approx(
        column(actual, "observed_incidents").sum()
    )
