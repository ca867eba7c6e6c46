"""DuckDB SQL batch queries that reproduce the final tables of :mod:`tierhouse.plans.live_tables`."""

from tierhouse.plans.fragments_sql import SILVER, json_objects, normalize_label, lower

AREA_CAUSE_COUNTS = f"""
    SELECT population_facts_id, cause AS cause_of_death, poverty_rate, count(*) AS victim_count,
           sum(count(*)) OVER (PARTITION BY population_facts_id)::BIGINT AS area_victim_count
    FROM {SILVER} GROUP BY 1, 2, 3
"""

DAILY_REPORT_COUNTS = f"""
    SELECT reported_at::DATE AS report_date, {normalize_label("state")} AS state, count(*) AS report_count,
           count(*) FILTER (landed_at > reported_at + INTERVAL 72 HOURS) AS late_count,
           max(landed_at) AS last_landed_at
    FROM incident_reports GROUP BY 1, 2
"""

LATEST_REPORTS = """
    SELECT incident_id, law_enforcement_agency, cause, armed, reported_at, landed_at,
           count(*) OVER (PARTITION BY incident_id) AS report_count
    FROM incident_reports WHERE incident_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY incident_id
        ORDER BY reported_at DESC NULLS LAST, landed_at DESC, law_enforcement_agency DESC NULLS LAST,
                 cause DESC NULLS LAST, armed DESC NULLS LAST)
"""

DISTINCT_REPORTS = (
    "SELECT DISTINCT * EXCLUDE (file_name, landed_at) FROM incident_reports"
)

SCHEMA_DRIFT = f"""
    WITH known AS (
        SELECT unnest(['Incident_ID', 'location_ID', 'population_facts_ID']) AS spelling, true AS is_integer
        UNION ALL
        SELECT unnest(['victim_ID', 'law_enforcement_agency', 'cause', 'armed', 'street_address', 'city', 'state',
                       'name', 'age', 'gender', 'race']), false
    ), cells AS (
        SELECT file_name, landed_at, e.key AS field_name,
               e.type IN ('BIGINT', 'UBIGINT') AND TRY_CAST(e.value::VARCHAR AS BIGINT) IS NOT NULL AS holds_integer
        FROM {json_objects("stream_files")} o, json_each(o.item) e WHERE e.type <> 'NULL'
    )
    SELECT field_name,
           CASE WHEN spelling IS NULL THEN 'unknown_field' WHEN spelling <> field_name THEN 'wrong_case'
                WHEN is_integer AND NOT holds_integer THEN 'wrong_type' END AS problem,
           count(*) AS object_count, count(DISTINCT file_name) AS file_count, min(landed_at) AS first_landed_at
    FROM cells LEFT JOIN known ON {lower("spelling")} = {lower("field_name")}
    GROUP BY 1, 2 HAVING problem IS NOT NULL
"""
