"""Tests for the tables that jobs persist and their behavior on reruns."""

import json

import pytest
from pyspark.sql import functions as F

from tests.support.comparison import assert_matches_sql, collect_rows, collect_values
from tests.support.failures import with_task_failure
from tests.support.inputs import add_rows, report, table, write_snapshot
from tierhouse.model import POPULATION
from tierhouse.plans import (
    compaction,
    dimension_upkeep,
    extracts,
    late_dimensions,
    late_dimensions_sql,
    revisions,
    schemas,
    warehouse,
    warehouse_sql,
)
from tierhouse.sources.snapshots import SCHEMAS, Snapshot


def make_csv_rows(dataset, *lines):
    return [
        (f"{dataset}.csv", line_no, dataset, line)
        for line_no, line in enumerate(["header", *lines], 1)
    ]


def test_warehouse_rebuild_persists_every_stage(
    spark, database, small_snapshot, odd_snapshot
):
    warehouse_db = f"{database.name}_warehouse"
    database.create("unrelated", spark.range(1))
    warehouse.warehouse_fact_build(spark, small_snapshot, database)
    spark.sql(f"CREATE VIEW {warehouse_db}.stray AS SELECT 1 AS one")
    warehouse.warehouse_fact_build(spark, odd_snapshot, database)
    stages = {
        warehouse.SUMMARY_ONE: warehouse_sql.VICTIM_LOCATION_SUMMARY,
        warehouse.SUMMARY_TWO: warehouse_sql.INCIDENT_AREA_SUMMARY,
        warehouse.COMBINED: warehouse_sql.COMBINED_SUMMARIES,
        warehouse.FACT: warehouse_sql.INCIDENT_FACT,
    }
    for name, sql in stages.items():
        assert_matches_sql(spark.table(f"{warehouse_db}.{name}"), sql, odd_snapshot)
    assert not spark.catalog.tableExists(f"{warehouse_db}.stray") and database.exists(
        "unrelated"
    )


def test_malformed_line_consumes_surrogate_key_and_is_quarantined(
    spark, database, tmp_path
):
    # The malformed lines are synthetic test data.
    lines = [
        *make_csv_rows("dates", '"May,1', "", "May,2,2024"),
        *make_csv_rows("population", ",1,,,,,,,", ",2,,,,,,,", "1,2"),
        *make_csv_rows("cause", "30,,,", "31,,,", "32"),
    ]
    snapshot = write_snapshot(
        tmp_path, extract_lines=lines, victims=[(30,), (31,)], locations=[(30,), (31,)]
    )
    (fact,) = extracts.typed_fact_from_extracts(spark, snapshot, database).collect()
    assert (fact.incident_id, fact.share_white, fact.incident_date.day) == (31, 2.0, 2)
    assert collect_rows(database.read("keyed_incident_dates")) == [
        (31, "May", "2", "2024")
    ]
    assert collect_rows(database.read("keyed_incident_dates_malformed")) == [
        (30, "dates.csv", 2, '"May,1')
    ]
    assert collect_rows(database.read("keyed_population_facts_malformed")) == [
        (32, "population.csv", 4, "1,2")
    ]
    assert collect_rows(database.read("incident_facts_malformed")) == [
        ("cause.csv", 4, "32")
    ]


def test_append_continues_key_sequence_without_rewriting_files(
    spark, database, tmp_path
):
    snapshot = write_snapshot(
        tmp_path,
        incident_dates=[(30,), (40,)],
        extract_lines=make_csv_rows("dates", "May,1,2024"),
    )
    initial_files = set(
        extracts.surrogate_keys_append(spark, snapshot, database).inputFiles()
    )
    appended_df = extracts.surrogate_keys_append(spark, snapshot, database)
    assert collect_rows(appended_df.select("date_id", "is_new")) == [
        (30, False),
        (40, False),
        (41, False),
        (42, True),
    ]
    assert initial_files < set(appended_df.inputFiles())


def test_unreadable_date_files_are_recorded_without_consuming_keys(
    spark, database, tmp_path
):
    snapshot = write_snapshot(
        tmp_path, batch_files=[("a", "dates", "[{}"), ("b", "dates", "[{}]")]
    )
    assert collect_values(
        extracts.date_dimension_from_json(spark, snapshot, database)
    ) == [30]
    assert collect_rows(database.read("date_dimension_unreadable")) == [("a",)]


def test_conformed_and_rejected_records_are_stored_separately(
    spark, database, odd_snapshot
):
    validated_df = schemas.conform_to_declared_schema(spark, odd_snapshot, database)
    conformed_df = validated_df.filter("verdict = 'ok'").drop(
        "file_name", "item_no", "verdict"
    )
    assert collect_rows(database.read("conformed_locations")) == collect_rows(
        conformed_df
    )
    assert collect_rows(database.read("conformed_locations_rejected")) == collect_rows(
        validated_df.filter("verdict <> 'ok'")
    )


def test_compaction_writes_one_file_per_small_month_partition(
    spark, database, odd_snapshot
):
    compacted_df = compaction.bronze_compaction(spark, odd_snapshot, database)
    files = collect_values(compacted_df.select(F.input_file_name()).distinct())
    assert [path.split("/")[-2] for path in files] == [
        "landing_month=2023-12",
        "landing_month=2024-01",
    ]


def test_upsert_is_idempotent_and_preserves_table_on_failure(
    spark, database, odd_snapshot
):
    merged_rows = collect_rows(
        dimension_upkeep.victim_dimension_upsert(spark, odd_snapshot, database).drop(
            "change_kind"
        )
    )
    rerun_df = dimension_upkeep.victim_dimension_upsert(spark, odd_snapshot, database)
    assert collect_rows(rerun_df) == [(*row, "unchanged") for row in merged_rows]
    with pytest.raises(Exception, match="made-up failure"):
        dimension_upkeep.merge_victims(
            with_task_failure(Snapshot(spark, odd_snapshot).reports()), database
        )
    assert collect_rows(database.read("victim")) == merged_rows


def test_deferred_reports_are_backfilled_exactly_once_after_failure(
    spark, database, tmp_path, monkeypatch
):
    dimensions = dict.fromkeys(
        ["victims", "locations", "population_facts", "incident_facts"], [(30,)]
    )
    reports = [
        report(30, incident_id=incident_id) for incident_id in (30, 31, 31, 32, None)
    ] + [report(31)]
    lines = make_csv_rows("cause", "31,,first,", "31,,second,", "30,,ignored,")
    snapshot = write_snapshot(
        tmp_path, incident_reports=reports, extract_lines=lines, **dimensions
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(database, "overwrite", lambda *_: 1 / 0)
        late_dimensions.silver_late_dimension_backfill(spark, snapshot, database)

    for _ in range(2):
        silver_df = late_dimensions.backfill_deferred_reports(database).select(
            *late_dimensions.BACKFILL_COLUMNS
        )
        assert_matches_sql(silver_df, late_dimensions_sql.BACKFILLED_SILVER, snapshot)
        assert collect_rows(silver_df.select("cause", "pass_no")) == [
            (None, 1),
            ("first", 2),
            ("first", 2),
        ]
        assert collect_values(database.read(late_dimensions.HELD)) == [None, 32]


def test_backfill_rerun_assigns_same_pass_numbers(spark, database, medium_snapshot):
    initial_rows = collect_rows(
        late_dimensions.silver_late_dimension_backfill(spark, medium_snapshot, database)
    )
    rerun_rows = collect_rows(
        late_dimensions.silver_late_dimension_backfill(spark, medium_snapshot, database)
    )
    assert initial_rows == rerun_rows and {row[-1] for row in initial_rows} == {1, 2}


def test_silver_restatement_is_idempotent_and_reversible(spark, database, tmp_path):
    dimensions = dict.fromkeys(
        ["victims", "locations", "population_facts", "incident_facts"],
        [(30, "old"), (31, "old")],
    )
    lines = make_csv_rows(
        "cause", '30,"",new,', "30,later,,", "31,old,,", "99,unknown,,"
    )
    snapshot = write_snapshot(
        tmp_path,
        incident_reports=[report(30), report(31)],
        extract_lines=lines,
        **dimensions,
    )
    for _ in range(2):
        silver_df = revisions.silver_restatement(spark, snapshot, database)
        assert [row[4:] for row in collect_rows(silver_df)] == [
            (None, "new", None, True),
            ("old", None, None, False),
        ]
        assert collect_rows(database.read("incident_facts")) == [
            (30, None, "new", None),
            (31, "old", None, None),
        ]
    reversal_df = table(
        spark, SCHEMAS["extract_lines"], *make_csv_rows("cause", "30,old,,")
    )
    assert (
        collect_rows(
            revisions.restate(reversal_df, database).select("victim_name", "restated")
        )
        == [("old", False)] * 2
    )


def test_oversized_number_is_rejected_without_truncation(spark, tmp_path):
    text = '[{"location_ID": 30, "latitude": 1.%s}]' % ("3" * 60)
    snapshot = write_snapshot(tmp_path, stream_files=[("a", None, text)])
    (row,) = schemas.conform_to_declared_schema(spark, snapshot).collect()
    assert (len(row.latitude), row.verdict) == (62, "too_long")


def test_running_stream_picks_up_new_lookup_release(spark, database, tmp_path):
    snapshot = Snapshot(
        spark, write_snapshot(tmp_path, incident_reports=[report(30), report(31)])
    )
    first_release_df = table(
        spark, POPULATION.schema, {"population_id": 30, "poverty_rate": " 1.5"}
    )
    areas = [
        {"population_ID": 31, "poverty_rate": 2},
        {"population_ID": 31, "poverty_rate": "3"},
    ]

    late_dimensions.publish_table_release(first_release_df, 1, database)
    query = late_dimensions.start_poverty_lookup(
        snapshot.report_stream(), database, "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        late_dimensions.publish_json_release(
            table(spark, "file_text string", (json.dumps(areas),)), 2, database
        )
        add_rows(snapshot.folder, "incident_reports", [report(30), report(31)])
        query.processAllAvailable()
    finally:
        query.stop()
    enriched_df = late_dimensions.read_reports_with_poverty(database).select(
        "incident_id", "release_no", "poverty_rate"
    )
    assert collect_rows(enriched_df) == [(30, 1, 1.5), (31, 2, None), (31, 2, 2.0)]
