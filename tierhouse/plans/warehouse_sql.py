"""DuckDB SQL equivalents of the queries in :mod:`tierhouse.plans.warehouse`."""

from tierhouse.plans.fragments_sql import FACT

INCIDENT_FACT = f"SELECT * FROM {FACT}"

VICTIM_LOCATION_SUMMARY = """
    SELECT victim_id, name, age, race, city, state FROM victims JOIN locations ON victim_id = location_id
"""

INCIDENT_AREA_SUMMARY = """
    SELECT incident_id, law_enforcement_agency, cause, armed, share_white, share_black, share_hispanic,
           poverty_rate, unemployment_rate, college_degree_rate
    FROM incident_facts JOIN population_facts ON incident_id = population_id
"""

COMBINED_SUMMARIES = f"""
    SELECT two.incident_id, one.* EXCLUDE (victim_id), two.* EXCLUDE (incident_id)
    FROM ({VICTIM_LOCATION_SUMMARY}) one JOIN ({INCIDENT_AREA_SUMMARY}) two ON victim_id = incident_id
"""

FACT_JOIN_LOSSES = """
    WITH ids AS (
        SELECT victim_id AS id FROM victims UNION SELECT location_id FROM locations
        UNION SELECT incident_id FROM incident_facts UNION SELECT population_id FROM population_facts
        UNION SELECT date_id FROM incident_dates
    ), presence AS (
        SELECT id AS incident_id,
               id IN (SELECT victim_id FROM victims) AS in_victims,
               id IN (SELECT location_id FROM locations) AS in_locations,
               id IN (SELECT incident_id FROM incident_facts) AS in_incident_facts,
               id IN (SELECT population_id FROM population_facts) AS in_population_facts,
               id IN (SELECT date_id FROM incident_dates) AS in_incident_dates
        FROM ids
    )
    SELECT *, CASE WHEN NOT (in_victims AND in_locations) THEN 'summary_one'
                   WHEN NOT (in_incident_facts AND in_population_facts) THEN 'summary_two'
                   ELSE 'date' END AS lost_at
    FROM presence
    WHERE NOT (in_victims AND in_locations AND in_incident_facts AND in_population_facts AND in_incident_dates)
"""
