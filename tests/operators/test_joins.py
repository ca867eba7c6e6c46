import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support.comparison import get_physical_plan, collect_rows, collect_values
from tests.support.inputs import table
from tierhouse.operators.joins import (
    Dimension,
    find_hot_keys,
    join_aligned,
    star_join,
    with_group_aggregates,
)
from tierhouse.runtime.session import session_settings

NUM_ROWS = 90_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows are duplicates with key 7, and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(NUM_ROWS, numPartitions=24).select(key.alias("key"))


def count_row_occurrences(df):
    return collect_rows(df.groupBy(*df.columns).count())


def test_inner_join_drops_unmatched_and_null_keys_and_fans_out_duplicates(spark):
    fact_df = table(spark, "key bigint", (1,), (1,), (2,), (3,), (None,))
    dim_df = table(
        spark,
        "id bigint, name string",
        (1, "one"),
        (2, "two"),
        (2, "again"),
        (None, "nobody"),
    )
    joined_df = star_join(fact_df, [Dimension(dim_df, "ID", "Key", {"label": "NAME"})])
    assert collect_rows(joined_df) == [(1, "one"), (1, "one"), (2, "again"), (2, "two")]


def test_string_join_key_is_cast_and_invalid_values_do_not_match(spark):
    dim_df = table(
        spark, "id string, name string", ("031", "padded"), ("pending", "junk")
    )
    joined_df = star_join(
        table(spark, "key bigint", (31,)), [Dimension(dim_df, "id", "key", ["name"])]
    )
    assert collect_rows(joined_df) == [(31, "padded")]


def test_invalid_join_arguments_fail_fast(spark):
    df = table(spark, "key bigint, name string")
    with pytest.raises(ValueError, match="more than once: name"):
        star_join(df, [Dimension(df, "key", "key", {"NAME": "name"})])
    with pytest.raises(ValueError, match="no key column id"):
        star_join(df, [Dimension(df, "id", "key")])
    with pytest.raises(ValueError, match="'full'"):
        Dimension(df, "key", "key", how="full")


def test_find_hot_keys_returns_only_skewed_keys(spark, skewed):
    expected = collect_values(
        table(spark, "key bigint", (7,), (None,)).select(F.xxhash64("key"))
    )
    assert sorted(find_hot_keys(skewed, ["key"])["key"]) == expected


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    dim_df = table(
        spark,
        "id int, name string",
        (7, "hot"),
        (7, "twice"),
        (4, "cold"),
        (None, "nobody"),
    )
    columns = ["name"] if how in ("inner", "left") else []
    salted_df = star_join(skewed, [Dimension(dim_df, "id", "key", columns, how)])
    assert "_salt_key" in get_physical_plan(salted_df)
    assert count_row_occurrences(salted_df) == count_row_occurrences(
        skewed.join(dim_df, F.col("key") == F.col("id"), how).drop("id")
    )


@pytest.mark.usefixtures("no_broadcast")
def test_hot_key_is_split_across_partitions(spark, skewed):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "24",
    }
    with session_settings(spark, settings):
        joined_df = star_join(
            skewed,
            [Dimension(spark.range(NUM_ROWS), "id", "key", {"found": "id"}, "left")],
        )
        partition_sizes = collect_values(
            joined_df.groupBy(F.spark_partition_id()).count().select("count")
        )
    assert sum(partition_sizes) == NUM_ROWS and max(partition_sizes) < NUM_ROWS / 5


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", [(4, 1), (7, 2 * 30_001)]),
        ("left", [(None, 1), (4, 1), (5, 1), (7, 2 * 30_001)]),
        ("semi", [(4, 1), (7, 2)]),
        ("anti", [(None, 1), (5, 1)]),
    ],
)
def test_salting_hot_dimension_key_preserves_results(spark, skewed, how, expected):
    fact_df = table(spark, "id int", (7,), (7,), (4,), (5,), (None,))
    # Use fewer partitions than salt values so that some of the hot key's salt buckets are empty.
    skewed_dim = Dimension(skewed.coalesce(3), "key", "id", how=how, may_repeat=True)
    assert count_row_occurrences(star_join(fact_df, [skewed_dim])) == expected


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("facts_with_the_key", [1, 3000])
def test_hot_dimension_key_is_split_across_partitions(spark, facts_with_the_key):
    def make_hot_key_df(count):
        return spark.range(count + 1, numPartitions=8).select(
            F.when(F.col("id") > 0, 7).alias("key")
        )

    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = star_join(
            make_hot_key_df(facts_with_the_key),
            [Dimension(make_hot_key_df(4000), "key", "key", may_repeat=True)],
        )
        partition_sizes = collect_values(
            joined_df.groupBy(F.spark_partition_id()).count().select("count")
        )
    assert (
        sum(partition_sizes) == facts_with_the_key * 4000
        and max(partition_sizes) <= sum(partition_sizes) / 2
    )


@pytest.mark.usefixtures("no_broadcast")
def test_task_retry_does_not_lose_or_duplicate_rows(spark, skewed):
    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 5
        ):
            raise OSError("made-up failure")

    result_df = with_group_aggregates(
        skewed.mapInArrow(fail_first_attempt, skewed.schema), "key", size=F.count("*")
    )
    assert count_row_occurrences(result_df.filter("key IN (4, 7)")) == [
        (4, 1, 1),
        (7, NUM_ROWS // 3 + 1, NUM_ROWS // 3 + 1),
    ]


def test_small_dimensions_are_broadcast_without_salting(spark, skewed):
    plan = get_physical_plan(
        star_join(skewed, [Dimension(spark.range(10), "id", "key")])
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_large_dimension_is_prefiltered_when_fact_table_is_small(spark, how):
    fact_df = table(spark, "key bigint", (5,), (5,), (-1,), (None,))
    dim_df = spark.range(3_000_000)
    joined_df = star_join(fact_df, [Dimension(dim_df, "id", "key", how=how)])
    assert "_wanted" in get_physical_plan(joined_df)
    assert collect_rows(joined_df) == collect_rows(
        fact_df.join(dim_df, F.col("key") == F.col("id"), how).drop("id")
    )


@pytest.mark.usefixtures("no_broadcast")
def test_join_aligned_shuffles_each_table_once(spark):
    tables = [
        spark.range(i, 10).select(
            F.col("id").alias(f"id_{i}"), F.lit(i).alias(f"at_{i}")
        )
        for i in range(4)
    ]
    joined_df = join_aligned("id", *tables)
    assert get_physical_plan(joined_df).count("hashpartitioning") == len(tables)
    assert collect_rows(joined_df) == [(key, 0, 1, 2, 3) for key in range(3, 10)]
