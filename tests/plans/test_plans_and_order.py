"""Test output ordering and physical plans, which result comparisons don't cover."""

import re

import pytest

from tests.support.comparison import get_physical_plan
from tierhouse.plans import fact_reports, profiles, reconciliation


def scanned_columns(df):
    scans = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return {name for scan in scans for name in re.findall(r"(\w+):", scan)}


def test_file_filters_are_pushed_down_and_json_is_parsed_once(spark, small_snapshot):
    plan = get_physical_plan(
        reconciliation.dates_csv_json_reconciliation(spark, small_snapshot)
    )
    assert "EqualTo(dataset,dates)" in plan and "EqualTo(collection_name,dates)" in plan
    assert plan.count("from_json") == 1


def test_top_n_limits_are_applied_before_shuffle(spark, small_snapshot):
    assert "Exchange" not in get_physical_plan(
        profiles.dimension_preview(spark, small_snapshot)
    )
    assert re.search(
        r"row_number\(\), 5, Partial",
        get_physical_plan(fact_reports.top_agencies_per_state(spark, small_snapshot)),
    )


def shuffle_keys(df):
    return re.findall(
        r"Arguments: (?:hash|range)partitioning\((\w+)", get_physical_plan(df)
    )
