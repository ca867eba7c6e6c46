import pytest

from tests.support.comparison import collect_rows
from tests.support.inputs import table
from tierhouse.operators.casting import nullify_missing_tokens, cast_columns
from tierhouse.operators.upsert import upsert, with_change_kind


def test_missing_tokens_become_null_and_invalid_values_are_rejected(spark):
    df = table(
        spark,
        "a string, b string, c string",
        (" NA ", "1.5", " 1.5"),
        ("n/a", None, "-"),
    )
    assert collect_rows(nullify_missing_tokens(df, df.columns)) == [
        (None, "1.5", " 1.5"),
        ("n/a", None, None),
    ]
    typed_df = cast_columns(df, {"a": "bigint", "b": "bigint", "c": "double"})
    assert collect_rows(typed_df) == [(None, None, None, 2, 1), (None, None, 1.5, 1, 1)]


def test_upsert_preserves_target_values_when_updates_are_null(spark):
    schema = "id bigint, name string, age string"
    target_df = table(spark, schema, (1, "a", "1"), (2, "b", None), (3, None, None))
    merged_df = upsert(
        target_df,
        table(spark, schema, (1, "", None), (2, "b", None), (4, None, None)),
        "id",
    )
    assert collect_rows(with_change_kind(merged_df, target_df, "id")) == [
        (1, "", "1", "updated"),
        (2, "b", None, "unchanged"),
        (3, None, None, "unchanged"),
        (4, None, None, "inserted"),
    ]
