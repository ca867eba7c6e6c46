"""Test that every job uses the last value when a JSON object has duplicate keys."""

import re

import pytest

from tests.support.comparison import collect_rows
from tests.support.inputs import write_snapshot
from tests.support.odd_rows import make_edge_case_tables
from tierhouse.jobs import JOBS

# Synthetic duplicates inserted before each field's real value, one for each JSON type a job might wrongly prefer.
DUPLICATE_FIELD_VALUES = ["31", '"NA"', '{"x": 1, "x": [2]}']


@pytest.fixture(scope="module")
def with_decoys(tmp_path_factory):
    def prepend_duplicate_keys(match):
        return (
            "".join(f"{match[0]}{value}, " for value in DUPLICATE_FIELD_VALUES)
            + match[0]
        )

    tables = make_edge_case_tables()
    for table_name in ("stream_files", "batch_files", "population_documents"):
        tables[table_name] = [
            (*row[:-1], re.sub(r'"\w+": ', prepend_duplicate_keys, row[-1]))
            for row in tables[table_name]
        ]
    return write_snapshot(tmp_path_factory.mktemp("decoys"), **tables)


@pytest.mark.parametrize(
    "job",
    [
        *(name for name in JOBS if name.startswith("find_")),
        "collection_schema_inference",
        "population_collection_load",
        "key_violations",
        "stream_schema_with_hints",
        "stream_schema_drift",
    ],
)
def test_earlier_duplicate_keys_do_not_affect_results(
    spark, odd_snapshot, with_decoys, job
):
    # Drop doc_text because it holds the raw JSON, including the injected duplicate keys.
    expected_df, result_df = (
        JOBS[job](spark, snapshot).drop("doc_text")
        for snapshot in (odd_snapshot, with_decoys)
    )
    assert collect_rows(result_df) == collect_rows(expected_df)


def test_uses_last_value_for_keys_differing_only_by_case(spark, tmp_path):
    json_text = '[{"city": "a", "CITY": "b", "city": "c", "state": "x", "State": null, "location_id": 1, "Location_ID": 2}]'
    snapshot = write_snapshot(tmp_path, stream_files=[("a", None, json_text)])
    (row,) = JOBS["conform_to_declared_schema"](spark, snapshot).collect()
    assert (row.location_id, row.city, row.state) == (2, "c", None)
