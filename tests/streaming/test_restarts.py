"""Tests that streaming output matches a single batch query regardless of micro-batch boundaries and restarts."""

import re

import pytest

from tests.support.comparison import assert_matches_sql, get_physical_plan, collect_rows
from tests.support.failures import simulate_catalog_loss, delete_last_commit
from tests.support.inputs import add_rows, report, table, write_snapshot
from tests.support.odd_rows import make_edge_case_tables
from tierhouse.model import VICTIMS
from tierhouse.plans import gold_sql, live_tables, live_tables_sql, silver, silver_sql
from tierhouse.sources.snapshots import Snapshot
from tierhouse.streaming.dedup import FINGERPRINT, PERIOD, fingerprint, filter_new_rows

# Maps each job to the table that holds its checkpoint and the SQL for its expected result.
STREAMS = {
    silver.silver_enrich: (silver.SILVER, silver_sql.ENRICHED_REPORTS),
    silver.silver_enrich_positional: (
        silver.POSITIONAL_SILVER,
        silver_sql.POSITIONALLY_ENRICHED_REPORTS,
    ),
    silver.stream_silver_quarantine: (
        silver.SCREENED_SILVER,
        silver_sql.QUARANTINED_REPORTS,
    ),
    live_tables.stream_gold_victim_counts: (
        live_tables.VICTIM_COUNTS,
        gold_sql.VICTIM_COUNTS,
    ),
    live_tables.stream_gold_area_counts: (
        live_tables.AREA_COUNTS,
        live_tables_sql.AREA_CAUSE_COUNTS,
    ),
    live_tables.stream_daily_report_counts: (
        live_tables.DAILY_COUNTS,
        live_tables_sql.DAILY_REPORT_COUNTS,
    ),
    live_tables.stream_latest_report_upsert: (
        live_tables.LATEST_REPORTS,
        live_tables_sql.LATEST_REPORTS,
    ),
    live_tables.stream_schema_drift: (
        live_tables.SCHEMA_DRIFT,
        live_tables_sql.SCHEMA_DRIFT,
    ),
    live_tables.stream_drop_redeliveries: (
        live_tables.DISTINCT_REPORTS,
        live_tables_sql.DISTINCT_REPORTS,
    ),
}


@pytest.mark.parametrize("job", STREAMS)
def test_results_are_consistent_across_batches_replays_and_restarts(
    spark, database, tmp_path, job
):
    checkpoint_table, sql = STREAMS[job]
    tables = make_edge_case_tables(seed=1)
    stream_inputs = {
        name: tables.pop(name) for name in ("incident_reports", "stream_files")
    }
    snapshot = write_snapshot(tmp_path / "snapshot", **tables)

    def append_batch(batch_index):
        for name, rows in stream_inputs.items():
            add_rows(snapshot, name, rows[batch_index::3])

    for batch_index in (0, 1):
        append_batch(batch_index)
        job(spark, snapshot, database)
    delete_last_commit(database, checkpoint_table)
    assert_matches_sql(job(spark, snapshot, database), sql, snapshot)

    append_batch(2)
    database = simulate_catalog_loss(database)
    job(spark, snapshot, database)
    assert_matches_sql(job(spark, snapshot, database), sql, snapshot)


def test_quarantine_job_stores_silver_and_complete_rejected_reports(
    spark, database, odd_snapshot
):
    silver.stream_silver_quarantine(spark, odd_snapshot, database)
    accepted_df = database.read(silver.SCREENED_SILVER)
    rejected_df = database.read(silver.QUARANTINE).select("report.*")
    assert_matches_sql(accepted_df, silver_sql.ENRICHED_REPORTS, odd_snapshot)
    assert (
        Snapshot(spark, odd_snapshot).reports().exceptAll(rejected_df).count()
        == accepted_df.count()
    )


def test_report_stays_quarantined_when_dimension_row_arrives_before_replay(
    spark, database, tmp_path
):
    dimensions = dict.fromkeys(
        ["locations", "incident_facts", "population_facts"], [(30,)]
    )
    snapshot = write_snapshot(
        tmp_path / "snapshot", incident_reports=[report(30)], **dimensions
    )
    assert silver.stream_silver_quarantine(spark, snapshot, database).count() == 1
    delete_last_commit(database, silver.SCREENED_SILVER)
    add_rows(snapshot, "victims", [(30,)])
    assert silver.stream_silver_quarantine(spark, snapshot, database).count() == 1
    assert database.read(silver.SCREENED_SILVER).count() == 0


def test_victim_renamed_between_runs_is_not_duplicated(spark, database, tmp_path):
    snapshot = Snapshot(spark, write_snapshot(tmp_path / "snapshot"))
    for name in ("Made Up", "Made-Up"):
        add_rows(snapshot.folder, "incident_reports", [report(30)])
        counts = live_tables.running_victim_counts(
            table(spark, VICTIMS.schema, (30, name))
        )
        counts.catch_up(silver.select_report_ids(snapshot.report_stream()), database)
    assert collect_rows(counts.read(database)) == [(30, "Made-Up", None, None, 2)]


@pytest.mark.parametrize(
    "job",
    [
        live_tables.stream_gold_victim_counts,
        live_tables.stream_gold_area_counts,
        live_tables.stream_latest_report_upsert,
    ],
)
def test_incremental_batch_writes_only_updated_keys(spark, database, tmp_path, job):
    (name, sql), keys = STREAMS[job], range(0, 10**9, 10**6)
    dimensions = dict.fromkeys(
        ["victims", "locations", "incident_facts", "population_facts"], list(zip(keys))
    )
    snapshot = write_snapshot(
        tmp_path / "snapshot", incident_reports=list(map(report, keys)), **dimensions
    )
    job(spark, snapshot, database)
    initial_files = set(database.read(f"{name}_parts").inputFiles())
    add_rows(snapshot, "incident_reports", list(map(report, keys[::100])))
    job(spark, snapshot, database)
    assert (
        spark.read.parquet(
            *set(database.read(f"{name}_parts").inputFiles()) - initial_files
        ).count()
        == 10
    )
    assert_matches_sql(
        spark.sql(f"SELECT * FROM {database.name}.{name}"), sql, snapshot
    )


def test_parts_are_compacted_when_increments_outgrow_base(spark, database, tmp_path):
    snapshot = write_snapshot(
        tmp_path / "snapshot", files=8, incident_reports=[report(30)] * 8
    )
    latest_reports = live_tables.running_latest_reports()
    assert (
        latest_reports.catch_up(
            Snapshot(spark, snapshot).report_stream(max_files=1), database
        )
        .first()
        .report_count
        == 8
    )
    assert collect_rows(
        database.read(latest_reports.parts).select("batch_id", "report_count")
    ) == [(6, 7), (7, 1)]


def test_fingerprint_distinguishes_nulls_empty_strings_and_delimiters(spark):
    values = [None, "", ",", "0:", "x", "1:x", "x,"]
    df = table(spark, "a string, b string", *[(a, b) for a in values for b in values])
    assert df.select(fingerprint("a", "b")).distinct().count() == len(values) ** 2


def test_deduplication_reads_only_fingerprints_of_existing_rows(
    spark, database, odd_snapshot
):
    live_tables.stream_drop_redeliveries(spark, odd_snapshot, database)
    existing_df = database.read(live_tables.DISTINCT_REPORTS)
    new_rows_df = filter_new_rows(
        table(spark, existing_df.schema, existing_df.first().asDict()), existing_df
    )
    assert set(
        re.findall("ReadSchema: struct<(.*)>", get_physical_plan(new_rows_df))
    ) == {f"{FINGERPRINT}:binary"}
    assert (
        re.search(f"PartitionFilters: .*{PERIOD}", get_physical_plan(new_rows_df))
        and new_rows_df.isEmpty()
    )
