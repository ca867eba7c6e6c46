"""DuckDB SQL equivalents of the queries in :mod:`tierhouse.plans.revisions`."""

from tierhouse.model import INCIDENTS, VICTIMS
from tierhouse.plans.fragments_sql import CAUSES, NUMBERED_REPORTS, SILVER

_FINAL = {
    name: f"CASE WHEN c.incident_id IS NULL THEN s.{name} ELSE c.{name} END"
    for name in INCIDENTS.attributes
}

RESTATED_SILVER = f"""
    WITH corrections AS (
        FROM {CAUSES} QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY file_name, line_no) = 1
    )
    SELECT s.incident_id, location_id, victim_id, population_facts_id,
           {", ".join(f"{value} AS {name}" for name, value in _FINAL.items())},
           {" OR ".join(f"{value} IS DISTINCT FROM s.{name}" for name, value in _FINAL.items())} AS restated
    FROM {SILVER} s LEFT JOIN corrections c ON c.incident_id = s.incident_id
"""

VICTIM_VERSIONS = f"""
    WITH said AS (
        SELECT victim_id, NULL::TIMESTAMP AS valid_from, name, age, gender, race FROM victims
        UNION ALL
        SELECT victim_id, reported_at, name, age, gender, race FROM {NUMBERED_REPORTS}
        WHERE victim_id IS NOT NULL AND reported_at IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY victim_id, reported_at
            ORDER BY landed_at DESC, {", ".join(f"{name} DESC NULLS LAST" for name in VICTIMS.attributes)})
    ), states AS (
        SELECT victim_id, valid_from,
               {", ".join(f"last_value({name} IGNORE NULLS) OVER own AS {name}" for name in VICTIMS.attributes)}
        FROM said WINDOW own AS (PARTITION BY victim_id ORDER BY valid_from NULLS FIRST)
    ), versions AS (
        FROM states WINDOW own AS (PARTITION BY victim_id ORDER BY valid_from NULLS FIRST)
        QUALIFY [name, age, gender, race] IS DISTINCT FROM lag([name, age, gender, race]) OVER own
    )
    SELECT victim_id, row_number() OVER own AS version_no, name, age, gender, race,
           valid_from, lead(valid_from) OVER own AS valid_to
    FROM versions WINDOW own AS (PARTITION BY victim_id ORDER BY valid_from NULLS FIRST)
"""
