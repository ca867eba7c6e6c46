"""DuckDB SQL equivalents of the plans in :mod:`tierhouse.plans.dimension_upkeep`."""

from tierhouse.model import MEASURES, INTEGER_MEASURES
from tierhouse.plans.fragments_sql import (
    CALENDAR_DATE,
    NUMBERED_REPORTS,
    INTEGER_PATTERN,
    parse_digits,
    normalize_label,
    is_missing,
    parse_number,
)

_TYPED = {
    name: (
        parse_number(name, "BIGINT", INTEGER_PATTERN)
        if name in INTEGER_MEASURES
        else parse_number(name)
    )
    for name in MEASURES
}

TYPED_POPULATION = f"""
    SELECT population_id, {", ".join(f"{cast_expr} AS {name}" for name, cast_expr in _TYPED.items())},
           {" + ".join(f"{is_missing(name)}::INT" for name in MEASURES)} AS missing_cells,
           {" + ".join(f"({cast_expr} IS NULL AND NOT {is_missing(name)})::INT" for name, cast_expr in _TYPED.items())}
               AS rejected_cells
    FROM population_facts
"""

CALENDAR_DATES = f"""
    SELECT date_id, {CALENDAR_DATE} AS calendar_date,
           CASE WHEN calendar_date IS NOT NULL THEN 'ok'
                WHEN {is_missing('"month"')} OR {is_missing('"day"')} OR {is_missing('"year"')} THEN 'missing'
                ELSE 'invalid' END AS date_status
    FROM incident_dates
"""

AGENCY_DIMENSION = f"""
    SELECT 29 + row_number() OVER (ORDER BY agency_name) AS agency_id, agency_name,
           count(*) FILTER (is_fact) AS fact_rows, count(*) FILTER (NOT is_fact) AS report_rows
    FROM (
        SELECT {normalize_label("law_enforcement_agency")} AS agency_name, true AS is_fact FROM incident_facts
        UNION ALL SELECT {normalize_label("law_enforcement_agency")}, false FROM incident_reports
    ) GROUP BY agency_name
"""

_PERSON_JOIN_CONDITION = " AND ".join(
    f"{normalize_label(f'v.{name}', 'NULL')} = {normalize_label(f'r.{name}', 'NULL')}"
    for name in ("name", "age", "gender")
)

RECOVERED_VICTIM_KEYS = f"""
    SELECT incident_id, victim_id AS reported_victim_id, name, age, gender,
           (SELECT count(*) FROM victims v WHERE {_PERSON_JOIN_CONDITION}) AS candidate_count,
           (SELECT CASE WHEN count(*) = 1 THEN min(v.victim_id) END FROM victims v WHERE {_PERSON_JOIN_CONDITION})
               AS found_victim_id
    FROM incident_reports r
    WHERE NOT EXISTS (SELECT 1 FROM victims v WHERE v.victim_id = {parse_digits("r.victim_id")})
"""

MERGED_VICTIMS = f"""
    WITH newest AS (
        SELECT * FROM {NUMBERED_REPORTS} WHERE victim_id IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY victim_id
            ORDER BY reported_at DESC NULLS LAST, landed_at DESC, name DESC NULLS LAST, age DESC NULLS LAST,
                     gender DESC NULLS LAST, race DESC NULLS LAST)
    )
    SELECT victim_id, coalesce(n.name, v.name) AS name, coalesce(n.age, v.age) AS age,
           coalesce(n.gender, v.gender) AS gender, coalesce(n.race, v.race) AS race,
           CASE WHEN v.victim_id IS NULL THEN 'inserted'
                WHEN coalesce(n.name, v.name) IS DISTINCT FROM v.name OR coalesce(n.age, v.age) IS DISTINCT FROM v.age
                  OR coalesce(n.gender, v.gender) IS DISTINCT FROM v.gender
                  OR coalesce(n.race, v.race) IS DISTINCT FROM v.race THEN 'updated'
                ELSE 'unchanged' END AS change_kind
    FROM victims v FULL JOIN newest n USING (victim_id)
"""
