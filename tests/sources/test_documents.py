import json

import pytest
from tests.support.inputs import table
from tierhouse.plans.area_documents import collection_as_table
from tierhouse.sources.snapshots import Snapshot


def make_collection_df(spark, *texts):
    return table(
        spark,
        "doc_id string, doc_text string",
        *[(str(i), text) for i, text in enumerate(texts)]
    )


def read_sorted_documents(store, collection_name):
    return sorted(
        (json.loads(row.doc_text) for row in store.read(collection_name).collect()),
        key=repr,
    )


def test_collection_as_table_preserves_population_values(spark, small_snapshot):
    rows_by_id = {
        row.doc_id: row.asDict()
        for row in collection_as_table(spark, small_snapshot).collect()
    }
    for doc_id, text in (
        Snapshot(spark, small_snapshot).table("population_documents").collect()
    ):
        for field_name, expected in json.loads(text).items():
            actual = rows_by_id[doc_id][field_name]
            assert actual == expected or json.loads(actual) == expected
