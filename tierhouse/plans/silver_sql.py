"""DuckDB SQL equivalents of the queries in :mod:`tierhouse.plans.silver`."""

from tierhouse.plans.fragments_sql import SILVER, parse_digits

ENRICHED_REPORTS = f"SELECT * FROM {SILVER}"

POSITIONALLY_ENRICHED_REPORTS = """
    SELECT r.incident_id, r.location_id, r.victim_id, r.population_facts_id,
           v.victim_id AS dim_victim_id, v.name AS victim_name, v.age AS victim_age, v.race AS victim_race,
           l.location_id AS dim_location_id, l.street_address, l.city, l.state
    FROM incident_reports r
    JOIN victims v ON v.victim_id = r.incident_id
    JOIN locations l ON l.location_id = r.population_facts_id
"""


def _status(raw_id: str, parsed_id: str, dimension_keys: str) -> str:
    return f"""CASE WHEN {raw_id} IS NULL THEN 'missing' WHEN {parsed_id} IS NULL THEN 'malformed'
                    WHEN {parsed_id} IN (SELECT {dimension_keys}) THEN 'ok' ELSE 'unknown' END"""


QUARANTINED_REPORTS = f"""
    SELECT * FROM (
        SELECT incident_id, location_id, victim_id, population_facts_id, file_name, landed_at,
               {_status("incident_id", "incident_id", "incident_id FROM incident_facts")} AS incident_status,
               {_status("location_id", "location_id", "location_id FROM locations")} AS location_status,
               {_status("victim_id", parse_digits("victim_id"), "victim_id FROM victims")} AS victim_status,
               {_status("population_facts_id", "population_facts_id", "population_id FROM population_facts")}
                   AS population_status
        FROM incident_reports
    ) WHERE [incident_status, location_status, victim_status, population_status] <> ['ok', 'ok', 'ok', 'ok']
"""
