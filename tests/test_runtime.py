import pytest
from tierhouse.runtime import folders
from tierhouse.runtime.lineage import intermediate_tables, materialize
from tierhouse.runtime.session import run_concurrently, session_settings
from tierhouse.runtime.sizes import bucket_count, fits_broadcast

CONFIG_KEY = "spark.sql.files.openCostInBytes"


def test_overlapping_session_settings_restore_original_config(spark):
    first = session_settings(spark, {CONFIG_KEY: "1"})
    second = session_settings(spark, {CONFIG_KEY: "2"})
    first.__enter__()
    second.__enter__()
    first.__exit__(None, None, None)
    assert spark.conf.get(CONFIG_KEY) == "2"
    second.__exit__(None, None, None)
    assert spark.conf.get(CONFIG_KEY, None) is None


def test_nested_session_settings_restore_outer_value_on_error(spark):
    with session_settings(spark, {CONFIG_KEY: "1"}):
        with pytest.raises(KeyError), session_settings(spark, {CONFIG_KEY: "2"}):
            raise KeyError
        assert spark.conf.get(CONFIG_KEY) == "1"


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_broadcast_and_bucket_count_depend_on_data_size(spark):
    small_df = spark.range(10)
    large_df = spark.range(10**12)
    assert fits_broadcast(small_df) and not fits_broadcast(large_df)
    assert 1 < bucket_count(small_df) < 10 < 10_000 < bucket_count(large_df)


def test_intermediate_tables_are_deleted_and_results_retained(spark):
    def input_files_exist(df):
        return all(folders.exists(spark, path) for path in df.inputFiles())

    with intermediate_tables() as retain_outer:
        with intermediate_tables() as retain_inner:
            intermediate_df = materialize(spark.range(3))
            inner_result_df = retain_inner(intermediate_df)
        assert input_files_exist(inner_result_df) and not input_files_exist(
            intermediate_df
        )
        result_df = retain_outer(inner_result_df)
    assert result_df.count() == 3 and not input_files_exist(inner_result_df)
