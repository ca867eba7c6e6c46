"""Registry of snapshot jobs, grouped by topic. Each job takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tierhouse.plans import (
    area_documents,
    area_models,
    cold_path,
    compaction,
    dimension_upkeep,
    estimates,
    extracts,
    fact_reports,
    gold,
    key_audits,
    late_dimensions,
    linkage,
    live_tables,
    profiles,
    reconciliation,
    revisions,
    schemas,
    silver,
    warehouse,
)

Job = Callable[..., DataFrame]

JOBS_BY_TOPIC: dict[str, tuple[Job, ...]] = {
    "Schemas of raw files": (
        schemas.landing_file_manifest,
        schemas.csv_schema_inference,
        schemas.population_csv_inferred,
        schemas.date_json_inferred,
        schemas.stream_schema_with_hints,
        schemas.conform_to_declared_schema,
    ),
    "Loading dimensions": (
        cold_path.cause_csv_load,
        cold_path.collections_replace,
        cold_path.population_collection_load,
        extracts.date_dimension_from_json,
        extracts.surrogate_keys_load_order,
        extracts.surrogate_keys_append,
    ),
    "Keeping dimensions": (
        dimension_upkeep.population_typed,
        dimension_upkeep.calendar_dates_typed,
        dimension_upkeep.agency_dimension_build,
        dimension_upkeep.victim_key_lookup,
        dimension_upkeep.victim_dimension_upsert,
        revisions.victim_dimension_history,
    ),
    "Document queries": (
        area_documents.collection_schema_inference,
        area_documents.collection_as_table,
        area_documents.find_filter_project_sort,
        area_documents.find_conditions_only,
        area_documents.find_exclusion_projection,
        area_documents.find_nested_pattern,
        area_documents.find_missing_or_null,
        area_documents.find_sort_only,
        area_documents.find_arrays_and_subdocuments,
    ),
    "The wide fact": (
        warehouse.warehouse_fact_build,
        warehouse.victim_location_summary,
        warehouse.incident_area_summary,
        warehouse.combined_summaries,
        warehouse.incident_fact,
        warehouse.fact_join_losses,
        extracts.typed_fact_from_extracts,
    ),
    "Reports on the fact": (
        fact_reports.monthly_incidents_by_state,
        fact_reports.incidents_by_race_and_armed,
        fact_reports.cause_by_poverty_band,
        fact_reports.top_agencies_per_state,
        fact_reports.area_conditions_by_race,
        fact_reports.state_city_totals,
    ),
    "Bronze and silver": (
        compaction.bronze_compaction,
        silver.silver_enrich,
        silver.silver_enrich_positional,
        silver.stream_silver_quarantine,
        late_dimensions.silver_late_dimension_backfill,
        revisions.silver_restatement,
    ),
    "Gold reports": (
        gold.gold_victim_counts,
        gold.gold_area_counts,
        gold.gold_incident_detail,
        gold.reported_victim_variants,
        gold.area_victim_rates,
    ),
    "Tables that streams keep current": (
        live_tables.stream_gold_victim_counts,
        live_tables.stream_gold_area_counts,
        live_tables.stream_daily_report_counts,
        live_tables.stream_latest_report_upsert,
        live_tables.stream_schema_drift,
        live_tables.stream_drop_redeliveries,
    ),
    "Data quality": (
        key_audits.dimension_verification,
        key_audits.unmatched_report_keys,
        key_audits.key_violations,
        reconciliation.dates_csv_json_reconciliation,
        reconciliation.cause_extract_reconciliation,
        reconciliation.hot_cold_reconciliation,
        reconciliation.report_dimension_conflicts,
        profiles.dimension_preview,
        profiles.source_profile,
        profiles.cast_reject_counts,
        profiles.repeated_population_rows,
        profiles.population_range_checks,
    ),
    "Estimates": (
        estimates.approx_distinct_profile,
        estimates.approx_victims_by_state_month,
        estimates.approx_area_quantiles,
        estimates.approx_hot_join_keys,
    ),
    "Linkage and models": (
        linkage.linked_incident_cases,
        linkage.location_hotspots,
        area_models.area_segments,
        area_models.household_income_imputation,
        area_models.area_incident_rate_model,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs
}
