import os
from dataclasses import replace
from datetime import datetime

from pyspark.sql.types import LongType, StructType

from tests.support.comparison import collect_rows, collect_values
from tests.support.failures import simulate_catalog_loss, delete_last_commit
from tests.support.inputs import write_landing_files
from tierhouse.streaming.bronze import Bronze

SCHEMA_HINTS = StructType().add("Key", LongType())


def read_bronze_rows(bronze):
    return collect_rows(bronze.read().select("key", "source_file"))


def test_records_have_audit_columns_and_unreadable_files_are_reported_once(
    spark, database, tmp_path
):
    # The truncated file is synthetic test data.
    files = {
        "a +%.json": [{"Key": 1}, {"Key": 1}, {"key": 2}],
        "none.json": [],
        "cut.json": '[{"Key": 3},',
        "0": "",
    }
    files |= {"_a.json": [{"Key": 4}], ".b.json": [], ".upload": "["}
    bronze = Bronze(
        database, write_landing_files(tmp_path / "landing", files), SCHEMA_HINTS
    )
    start_time = datetime.now()
    for _ in range(2):
        bronze.catch_up()
        bronze_df = spark.sql(f"SELECT key, source_file FROM {database.name}.bronze")
        assert collect_rows(bronze_df) == [
            (None, "a +%.json"),
            (1, "a +%.json"),
            (1, "a +%.json"),
        ]
        assert collect_rows(
            spark.sql(
                f"SELECT source_file, file_problem FROM {database.name}.bronze_unreadable"
            )
        ) == [
            (".b.json", "hidden_name"),
            ("0", "empty"),
            ("_a.json", "hidden_name"),
            ("cut.json", "damaged"),
        ]
    assert all(
        start_time <= timestamp <= datetime.now()
        for timestamp in collect_values(bronze.read().select("receipt_time"))
    )


def test_inferred_fields_are_case_insensitive_and_renamed_on_audit_column_collision(
    database, tmp_path
):
    text = """[{"KEY": 1, "City": "a", "source_file": "theirs", "review": {"round": 1}},
               {"key": 2, "city": 1.50, "Review": {"round": 0.5, "by": ["x"]}}]"""
    bronze = Bronze(
        database,
        write_landing_files(tmp_path / "landing", {"ours": text}),
        SCHEMA_HINTS,
        other_fields="typed",
    )
    bronze.catch_up()
    bronze_df = bronze.read().drop("receipt_time")
    assert bronze_df.columns == ["key", "city", "review", "source_file_", "source_file"]
    assert collect_rows(bronze_df) == [
        (1, "a", (None, 1.0), "theirs", "ours"),
        (2, "1.50", (["x"], 0.5), None, "ours"),
    ]


def test_files_are_ingested_exactly_once_across_batches_replays_and_restarts(
    database, tmp_path
):
    landing_dir = tmp_path / "landing"
    bronze = Bronze(
        database,
        write_landing_files(landing_dir, {"1": [{"Key": 1}], "2": [{"Key": 2}]}),
        SCHEMA_HINTS,
    )
    bronze.catch_up(max_files=1)
    initial_rows = collect_rows(bronze.read())
    delete_last_commit(database, bronze.name)
    bronze.catch_up()
    assert collect_rows(bronze.read()) == initial_rows

    write_landing_files(landing_dir, {"3": [{"Key": 3}]})
    os.utime(landing_dir / "3", (10**9, 10**9))
    bronze = replace(bronze, database=simulate_catalog_loss(database))
    bronze.catch_up()
    assert read_bronze_rows(bronze) == [(1, "1"), (2, "2"), (3, "3")]


def test_restart_after_lost_commit_also_ingests_new_files(database, tmp_path):
    bronze = Bronze(
        database,
        write_landing_files(tmp_path / "landing", {"1": [{"Key": 1}]}),
        SCHEMA_HINTS,
    )
    bronze.catch_up()
    delete_last_commit(database, bronze.name)
    write_landing_files(tmp_path / "landing", {"2": [{"Key": 2}]})
    bronze.catch_up()
    assert read_bronze_rows(bronze) == [(1, "1"), (2, "2")]


def test_inferred_schema_persists_until_table_is_cleared(database, tmp_path):
    landing_dir = tmp_path / "landing"
    bronze = Bronze(
        database,
        write_landing_files(landing_dir, {"1": [{"Key": 1, "size": 0.5}]}),
        SCHEMA_HINTS,
        other_fields="typed",
    )
    bronze.catch_up()
    write_landing_files(
        landing_dir, {"2": [{"Key": 2, "size": "large", "tags": ["a"]}]}
    )
    bronze.catch_up()
    assert collect_rows(bronze.read().drop("receipt_time", "source_file")) == [
        (1, 0.5),
        (2, None),
    ]

    bronze.clear()
    bronze.catch_up()
    assert collect_rows(bronze.read().drop("receipt_time", "source_file")) == [
        (1, "0.5", None),
        (2, "large", ["a"]),
    ]


def test_empty_directory_yields_empty_table(database, tmp_path):
    bronze = Bronze(
        database,
        write_landing_files(tmp_path / "landing", {}),
        SCHEMA_HINTS,
        other_fields="text",
    )
    bronze.catch_up()
    assert read_bronze_rows(bronze) == collect_rows(bronze.unreadable_files()) == []
