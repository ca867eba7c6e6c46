"""Test that approximate aggregates match exact results within their documented error bounds."""

from collections import Counter

import pytest

from tests.support.comparison import query_duckdb
from tierhouse.model import MEASURES, REPORT_KEYS
from tierhouse.plans import estimates, profiles_sql
from tierhouse.plans.fragments_sql import (
    NUMBERED_REPORTS,
    normalize_label,
    parse_number,
)


@pytest.fixture(params=["large", "odd", "empty"])
def snapshot(request):
    return request.getfixturevalue(f"{request.param}_snapshot")


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def test_distinct_counts(spark, snapshot):
    exact = sorted(query_duckdb(profiles_sql.REPORT_PROFILE, snapshot))
    actual = sorted(estimates.approx_distinct_profile(spark, snapshot).collect())
    assert actual == [
        (name, row_count, null_count, approx_count(distinct_count))
        for name, row_count, null_count, distinct_count, *_ in exact
    ]


def test_victims_by_state_and_month(spark, snapshot):
    exact = query_duckdb(
        f"""SELECT {normalize_label("state")}, month, count(*), count(DISTINCT victim_id)
            FROM {NUMBERED_REPORTS}, unnest([strftime(landed_at, '%Y-%m'), 'all']) months(month)
            WHERE victim_id IS NOT NULL GROUP BY 1, 2""",
        snapshot,
    )
    actual = sorted(estimates.approx_victims_by_state_month(spark, snapshot).collect())
    assert actual == [
        (state, month, report_count, approx_count(victim_count))
        for state, month, report_count, victim_count in sorted(exact)
    ]


def test_quantiles(spark, snapshot):
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_area_quantiles(spark, snapshot).collect()
    }
    assert len(actual) == len(MEASURES) * len(estimates.PERCENTILES)
    for measure in MEASURES:
        rows = query_duckdb(
            f"SELECT {parse_number(measure)} AS n FROM population_facts WHERE n IS NOT NULL",
            snapshot,
        )
        values = [value for (value,) in rows]
        for percentile in estimates.PERCENTILES:
            count, estimate = actual[measure, percentile]
            assert count == len(values) and estimate in (values or [None])
            assert (
                sum(value < estimate for value in values) * 100
                <= (percentile + 1) * count
            )
            assert (
                sum(value <= estimate for value in values) * 100
                >= (percentile - 1) * count
            )


def test_hot_keys(spark, snapshot):
    reports = query_duckdb(
        f"SELECT {', '.join(REPORT_KEYS)} FROM {NUMBERED_REPORTS}", snapshot
    )
    exact = Counter(
        key
        for ids in reports
        for key in zip(REPORT_KEYS, ids, strict=True)
        if key[1] is not None
    )
    actual = {
        row[:2]: row.approx_rows
        for row in estimates.approx_hot_join_keys(spark, snapshot).collect()
    }
    assert {key for key, count in exact.items() if count * 1000 >= len(reports)} <= set(
        actual
    )
    for key, count in actual.items():
        assert exact[key] * 2000 >= len(reports) >= abs(count - exact[key]) * 2000
