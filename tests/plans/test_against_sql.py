"""Test that each job returns the same rows and types as an independent DuckDB reference query."""

import pytest

from tests.support.comparison import assert_matches_sql
from tierhouse.jobs import JOBS
from tierhouse.plans import (
    cold_path_sql,
)


def test_population_dimension_matches_sql_and_has_unique_document_ids(
    spark, any_snapshot
):
    areas_df = JOBS["population_collection_load"](spark, any_snapshot)
    assert_matches_sql(
        areas_df.drop("doc_id"), cold_path_sql.POPULATION_FIGURES, any_snapshot
    )
    assert areas_df.select("doc_id").dropna().distinct().count() == areas_df.count()
