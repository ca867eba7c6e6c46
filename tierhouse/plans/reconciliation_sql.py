"""DuckDB SQL equivalents of the queries in :mod:`tierhouse.plans.reconciliation`."""

from tierhouse.plans.fragments_sql import (
    CAUSES,
    FACT,
    NUMBERED_REPORTS,
    SILVER,
    csv_records,
    normalize_text,
    json_objects,
    json_text,
)

DATE_DELIVERY_COUNTS = f"""
    SELECT "month", "day", "year", count(*) FILTER (is_csv) AS csv_rows, count(*) FILTER (NOT is_csv) AS json_rows,
           csv_rows = json_rows AS agrees
    FROM (
        SELECT "month", "day", "year", true AS is_csv FROM {csv_records("dates", ["month", "day", "year"])}
        UNION ALL
        SELECT nullif({json_text("month")}, ''), nullif({json_text("day")}, ''), nullif({json_text("year")}, ''), false
        FROM {json_objects("batch_files", "dates")}
    ) GROUP BY 1, 2, 3
"""

CAUSE_DIFFERENCES = " UNION ALL ".join(f"""
    SELECT incident_id, file_name, line_no, '{name}' AS attribute_name, i.{name} AS stored, c.{name} AS delivered
    FROM incident_facts i JOIN {CAUSES} c USING (incident_id) WHERE i.{name} IS DISTINCT FROM c.{name}
    """ for name in ("law_enforcement_agency", "cause", "armed"))

FACT_SILVER_COMPARISON = f"""
    SELECT incident_id,
           CASE WHEN count(f.incident_id) = 0 THEN 'silver_only' WHEN count(s.incident_id) = 0 THEN 'fact_only'
                ELSE 'both' END AS presence,
           count(s.incident_id) AS silver_rows, count(DISTINCT victim_id) AS silver_victims,
           count(*) FILTER (victim_id <> s.incident_id OR location_id <> s.incident_id
                            OR population_facts_id <> s.incident_id) AS misaligned_rows
    FROM {FACT} f FULL JOIN {SILVER} s USING (incident_id) GROUP BY 1
"""

_DENORMALIZED_COLUMNS = {
    ("victims", "victim_id"): ("name", "age", "gender", "race"),
    ("locations", "location_id"): ("street_address", "city", "state"),
    ("incident_facts", "incident_id"): ("law_enforcement_agency", "cause", "armed"),
}

ATTRIBUTE_CONFLICTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS attribute_name, count(*) AS compared_rows,
           count(*) FILTER (r.{name} IS NOT DISTINCT FROM t.{name}) AS equal_rows,
           count(*) FILTER ((r.{name} IS NULL) <> (t.{name} IS NULL)) AS one_null_rows,
           count(*) FILTER (r.{name} <> t.{name} AND {normalize_text(f"r.{name}")} = {normalize_text(f"t.{name}")}) AS cosmetic_rows,
           count(*) FILTER ({normalize_text(f"r.{name}")} <> {normalize_text(f"t.{name}")}) AS conflict_rows
    FROM {NUMBERED_REPORTS} r JOIN {table} t USING ({key})
    """ for (table, key), names in _DENORMALIZED_COLUMNS.items() for name in names)
