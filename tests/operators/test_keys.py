from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support.comparison import (
    sort_rows,
    get_physical_plan,
    collect_rows,
    collect_values,
)
from tests.support.inputs import table
from tierhouse.operators.keys import get_next_key, add_row_numbers
from tierhouse.operators.keysets import (
    KeySet,
    has_unique_keys,
    filter_matched,
    filter_unmatched,
    flag_table_membership,
    find_partially_matched_keys,
)
from tierhouse.runtime.session import session_settings

EDGE_CASE_KEYS = [
    -(2**63),
    -(2**63) + 1,
    *range(-130, 130),
    2**31,
    2**32,
    2**63 - 2,
    2**63 - 1,
]


def make_keys_df(spark, keys):
    return table(spark, "key bigint", *[(key,) for key in keys])


@pytest.mark.parametrize("partitions", [1, 3, 17])
@pytest.mark.parametrize("size", [0, 5, 3000])
def test_row_numbers_are_consecutive_and_ordered_for_any_partitioning(
    spark, partitions, size
):
    values = Random(size).sample(range(10**6), size)
    settings = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        numbered_df = add_row_numbers(
            make_keys_df(spark, values).repartition(partitions),
            [F.desc("key")],
            "id",
            start=30,
        )
    assert numbered_df.collect() == list(enumerate(sorted(values, reverse=True), 30))
    assert numbered_df.dtypes[0] == ("id", "bigint")


def test_add_row_numbers_raises_on_overflow(spark):
    assert collect_rows(
        add_row_numbers(make_keys_df(spark, [1]), ["key"], "id", start=2**63 - 1)
    ) == [(2**63 - 1, 1)]
    with pytest.raises(OverflowError):
        add_row_numbers(make_keys_df(spark, [1, 2]), ["key"], "id", start=2**63 - 1)


@pytest.mark.parametrize(
    ("keys", "expected"), [([], 30), ([-4, 3], 30), ([30, 90], 91)]
)
def test_next_key_is_max_plus_one_and_at_least_start(spark, keys, expected):
    assert get_next_key(make_keys_df(spark, keys), "key", start=30) == expected


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_key_sets_match_python_sets(spark, threshold):
    left_keys, right_keys = (
        Random(seed).choices(EDGE_CASE_KEYS, k=400) for seed in (1, 2)
    )
    fact_keys = [None, *EDGE_CASE_KEYS, *left_keys]
    common_keys = set(left_keys) & set(right_keys)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        key_set = KeySet.common_to(
            make_keys_df(spark, [None, *left_keys]),
            make_keys_df(spark, [None, *right_keys]),
        )
        matched_rows = collect_rows(
            filter_matched(make_keys_df(spark, fact_keys), {"key": key_set})
        )
        unmatched_rows = collect_rows(
            filter_unmatched(make_keys_df(spark, fact_keys), "key", key_set)
        )
    assert matched_rows == sort_rows([key] for key in fact_keys if key in common_keys)
    assert unmatched_rows == sort_rows(
        [key] for key in fact_keys if key not in common_keys
    )


def test_dense_key_set_is_broadcast_when_source_table_exceeds_threshold(spark):
    fact_df = spark.range(4_000_000).select((F.col("id") * 2).alias("key"))
    matched_df = filter_matched(
        fact_df, {"key": KeySet.common_to(spark.range(3_000_000))}
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        matched_df
    ) and "hashpartitioning" not in get_physical_plan(matched_df)
    assert matched_df.count() == 1_500_000


def test_partially_matched_keys_match_python_sets(spark):
    keys_by_table = {
        "a": set(EDGE_CASE_KEYS[::2]),
        "b": set(EDGE_CASE_KEYS[1:]),
        "c": set(EDGE_CASE_KEYS[:-1:3]),
    }
    result_df = find_partially_matched_keys(
        {name: make_keys_df(spark, keys) for name, keys in keys_by_table.items()}, "id"
    )
    expected_keys = set.union(*keys_by_table.values()) - set.intersection(
        *keys_by_table.values()
    )
    assert collect_rows(result_df) == [
        (key, *(key in keys for keys in keys_by_table.values()))
        for key in sorted(expected_keys)
    ]
    assert collect_values(
        find_partially_matched_keys(
            {"a": make_keys_df(spark, [5]), "b": make_keys_df(spark, [])}, "id"
        )
    ) == [5]


@pytest.mark.parametrize(
    ("extra", "expected"),
    [([], True), ([None], False), ([63], False), ([2**63 - 1], False)],
)
def test_uniqueness_is_checked_per_table(spark, extra, expected):
    tables = {
        "sound": make_keys_df(spark, EDGE_CASE_KEYS),
        "checked": make_keys_df(spark, EDGE_CASE_KEYS + extra),
    }
    assert has_unique_keys(tables) is expected


def test_flags_which_tables_contain_each_fact_key(spark):
    tables = {"odd": spark.range(-3, 4, 2), "large": spark.range(2, 200)}
    flagged_df = flag_table_membership(spark.range(-2, 4), "id", tables)
    assert sorted(flagged_df.collect()) == [
        (-1, True, False),
        (1, True, False),
        (2, False, True),
        (3, True, True),
    ]
