import json

import pytest

from tests.support.comparison import collect_rows, collect_values
from tests.support.inputs import table, write_snapshot
from tierhouse.operators.find import find, find_each
from tierhouse.plans.area_documents import find_arrays_and_subdocuments

# Documents keyed by ID, listed in ascending sort order of field v.
DOCUMENTS = {
    "absent": '{"V": 1}',
    "null": '{"v": null}',
    "zero": '{"v": 0.0}',
    "five": '{"v": "first", "v": 5}',
    "large": f'{{"v": {2**53}}}',
    "beyond": f'{{"v": {2**53 + 1}}}',
    "quoted": '{"v": "5"}',
    "token": '{"v": "NA"}',
    "wave": '{"v": "～"}',
    "emoji": '{"v": "😀"}',
    "array": '{"v": [5]}',
    "object": '{"v": {"w": 1, "x": 2}, "y": 3}',
    "true": '{"v": true}',
}
ALL_DOC_IDS = set(DOCUMENTS)


@pytest.fixture(scope="module")
def documents(spark):
    return table(
        spark,
        "doc_id string, doc_text string",
        *DOCUMENTS.items(),
        ("no object", '[{"v": 5}]'),
    )


@pytest.mark.parametrize(
    ("conditions", "expected"),
    [
        (None, ALL_DOC_IDS),
        ({"v": 5}, {"five", "array"}),
        ({"v": "5"}, {"quoted"}),
        ({"v": 0}, {"zero"}),
        ({"v": True}, {"true"}),
        ({"v": None}, {"absent", "null"}),
        ({"v": 2**53 + 1}, {"beyond"}),
        ({"v": {"$ne": 5}}, ALL_DOC_IDS - {"five", "array"}),
        ({"v": {"$gt": 0, "$lte": 5}}, {"five", "array"}),
        ({"v": {"$gte": "NA", "$lt": "😀"}}, {"token", "wave"}),
        (
            {"v": {"$not": {"$gte": 5}}},
            ALL_DOC_IDS - {"five", "large", "beyond", "array"},
        ),
        (
            {"v": {"$in": [0, 5.0, "NA", None]}},
            {"zero", "five", "token", "absent", "null", "array"},
        ),
        ({"v": {"$nin": ["NA", 5]}}, ALL_DOC_IDS - {"token", "five", "array"}),
        ({"v": {"$in": []}}, set()),
        ({"v": {"$exists": False}}, {"absent"}),
        ({"v": {"$exists": True, "$eq": None}}, {"null"}),
        ({"v": {"$regex": "^[5N]"}}, {"quoted", "token"}),
        ({"v": {"$regex": "^na$", "$options": "i"}}, {"token"}),
        ({"v.w": {"$exists": True}}, {"object"}),
        ({"_id": {"$in": ["zero", "no object"]}}, {"zero"}),
        ({"$or": [{"v": 0}, {"$and": [{"v.w": 1}, {"y": 3}]}]}, {"zero", "object"}),
        (
            {"$nor": [{"v": {"$gte": 0}}, {"v": {"$gte": ""}}], "v": {"$ne": None}},
            {"object", "true"},
        ),
    ],
    ids=str,
)
def test_filters(documents, conditions, expected):
    assert set(collect_values(find(documents, conditions).select("doc_id"))) == expected


@pytest.mark.parametrize(
    ("projection", "expected"),
    [
        ({"y": 1, "missing": 1}, {"y": 3}),
        ({"v.w": 1, "y.deeper": 1}, {"v": {"w": 1}}),
        ({"v": 0}, {"y": 3}),
        ({"v.w": 0, "y.deeper": 0}, {"v": {"x": 2}, "y": 3}),
        ({"_id": 1}, {}),
    ],
    ids=str,
)
def test_projections(documents, projection, expected):
    (row,) = (
        find(documents, {"y": 3}, projection)
        .selectExpr("doc_id", "to_json(doc)")
        .collect()
    )
    assert (row[0], json.loads(row[1])) == ("object", expected)


def test_arrays_match_as_whole_values_when_array_search_is_disabled(documents):
    result_df = find_each(
        documents, {"item": {"v": 5}, "whole": {"v": [5]}}, search_arrays=False
    )
    assert collect_rows(result_df) == [("item", "five"), ("whole", "array")]


def test_paths_traverse_arrays_and_nested_equality_is_order_sensitive(spark):
    json_docs = {
        "a": '{"v": [{"w": [1, 2]}, {"w": {"x": 1, "y": {}}}]}',
        "b": '{"v": {"w": {"y": {}, "x": 1}}}',
    }
    filters = {
        "item": {"v.w": 2},
        "place": {"v.0.w": [1, 2.0]},
        "x first": {"v.w": {"x": 1, "y": {}}},
        "y first": {"v": {"w": {"y": {}, "x": 1}}},
        "nothing": {
            "$or": [
                {"v.w": None},
                {"v.w": [2, 1]},
                {"v.w": {"x": 1}},
                {"v": []},
                {"v": {}},
            ]
        },
    }
    result_df = find_each(
        table(spark, "doc_id string, doc_text string", *json_docs.items()), filters
    )
    assert collect_rows(result_df) == [
        ("item", "a"),
        ("place", "a"),
        ("x first", "a"),
        ("y first", "b"),
    ]


def test_filters_landed_reports_by_tags_and_review(spark, tmp_path):
    json_text = """[
        {"tags": ["night", "call-out"], "review": {"round": 1, "stage": "open"}},
        {"tags": "night", "review": {"stage": "x", "round": 1.0, "stage": "open"}},
        {"tags": [["traffic stop"], ["night"]], "review": [1, {"stage": "closed"}]},
        {"tags": null, "review": {"stage": "closed", "round": null}},
        {"Tags": "night", "review": "{\\"stage\\": \\"closed\\"}"}
    ]"""
    files = [
        {"file_name": "a", "file_text": json_text},
        {"file_name": "cut off", "file_text": json_text[:-1]},
    ]
    assert collect_rows(
        find_arrays_and_subdocuments(
            spark, write_snapshot(tmp_path, stream_files=files)
        )
    ) == [
        ("has_item", "a", 1),
        ("has_item", "a", 2),
        ("lacks_item", "a", 3),
        ("lacks_item", "a", 4),
        ("subdocument", "a", 2),
        ("subdocument", "a", 3),
        ("whole_array", "a", 1),
        ("whole_array", "a", 3),
    ]


def test_projection_can_exclude_id(documents):
    assert find(documents, projection={"_id": 0, "v": 1}).columns == ["doc"]


def test_sort_orders_mixed_types_without_filter_or_projection(documents):
    actual = (
        find(documents, sort=[("v", 1)])
        .select("sort_position", "doc_id", "doc_text")
        .collect()
    )
    assert actual == [
        (position, *document) for position, document in enumerate(DOCUMENTS.items(), 1)
    ]


def test_sort_can_use_fields_excluded_by_projection(documents):
    actual = (
        find(documents, {"v": {"$gte": 0}}, {"y": 1}, [("v", -1)])
        .select("doc_id")
        .collect()
    )
    assert [row.doc_id for row in actual] == [
        "array",
        "beyond",
        "large",
        "five",
        "zero",
    ]


def test_multiple_filters_run_in_one_pass(documents):
    result_df = find_each(
        documents, {"number": {"v": 0}, "either": {"v": {"$in": [0, "5"]}}}
    )
    assert collect_rows(result_df) == [
        ("either", "quoted"),
        ("either", "zero"),
        ("number", "zero"),
    ]


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ({"conditions": {"v": {"$near": 1}}}, r"\$near"),
        ({"conditions": {"$where": "1"}}, r"\$where"),
        ({"conditions": {"$or": [{"v": {"$not": {"$size": 1}}}]}}, r"\$size"),
        ({"conditions": {"v": {"$in": "NA"}}}, "need a list"),
        ({"conditions": {"v": {"$not": 5}}}, r"\$not"),
        ({"projection": {"v": 1, "y": 0}}, "both include and exclude"),
        ({"sort": [("v", 0)]}, "1 or -1"),
    ],
)
def test_invalid_query_raises_descriptive_error(documents, arguments, message):
    with pytest.raises(ValueError, match=message):
        find(documents, **arguments)
