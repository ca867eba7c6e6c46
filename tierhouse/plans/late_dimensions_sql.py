"""DuckDB SQL equivalents of the queries in :mod:`tierhouse.plans.late_dimensions`."""

from tierhouse.plans.fragments_sql import CAUSES, NUMBERED_REPORTS

BACKFILLED_SILVER = f"""
    WITH incidents AS (
        SELECT incident_id, cause, armed, 1 AS pass_no FROM incident_facts
        UNION ALL
        SELECT incident_id, cause, armed, 2 FROM {CAUSES}
        WHERE incident_id NOT IN (SELECT incident_id FROM incident_facts)
        QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY file_name, line_no) = 1
    )
    SELECT incident_id, location_id, victim_id, population_facts_id, i.cause, i.armed, pass_no
    FROM {NUMBERED_REPORTS} JOIN incidents i USING (incident_id)
    WHERE victim_id IN (SELECT victim_id FROM victims)
      AND location_id IN (SELECT location_id FROM locations)
      AND population_facts_id IN (SELECT population_id FROM population_facts)
"""
