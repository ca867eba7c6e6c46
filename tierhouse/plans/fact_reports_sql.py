"""DuckDB SQL equivalents of the plans in :mod:`tierhouse.plans.fact_reports`."""

from tierhouse.plans.fragments_sql import (
    CALENDAR_DATE,
    FACT,
    parse_in_range,
    normalize_label,
    parse_number,
)

MONTHLY_INCIDENTS_BY_STATE = f"""
    WITH counts AS (
        SELECT {normalize_label("state")} AS state, date_trunc('month', {CALENDAR_DATE})::DATE AS month_start,
               count(*) AS incident_count
        FROM {FACT} GROUP BY 1, 2
    )
    SELECT c.*, CASE WHEN c.month_start IS NOT NULL THEN c.incident_count - coalesce(p.incident_count, 0) END
                AS change_from_previous
    FROM counts c LEFT JOIN counts p ON p.state = c.state AND p.month_start + INTERVAL 1 MONTH = c.month_start
"""

INCIDENTS_BY_RACE_AND_ARMED = f"""
    WITH labelled AS (SELECT {normalize_label("race")} AS race, {normalize_label("armed")} AS armed FROM {FACT})
    SELECT race, armed, count(*) AS incident_count,
           count(*) / (SELECT count(*) FROM labelled o WHERE o.race = l.race) AS share_within_race
    FROM labelled l GROUP BY race, armed
"""

CAUSE_BY_POVERTY_BAND = f"""
    SELECT CASE WHEN rate BETWEEN 0 AND 100 THEN least(floor(rate)::INT // 10 * 10, 90) END AS poverty_band,
           {normalize_label("cause")} AS cause, count(*) AS incident_count,
           count(*) FILTER ({normalize_label("armed")} = 'unarmed') AS unarmed_count
    FROM (SELECT *, {parse_number("poverty_rate", "DECIMAL(38,18)")} AS rate FROM {FACT}) GROUP BY 1, 2
"""

TOP_AGENCIES_PER_STATE = f"""
    WITH labelled AS (
        SELECT {normalize_label("state")} AS state, {normalize_label("law_enforcement_agency")} AS agency_name FROM {FACT}
    )
    SELECT state, row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, agency_name)::INT AS agency_rank,
           agency_name, count(*) AS incident_count,
           (SELECT count(*) FROM labelled o WHERE o.state = l.state) AS state_incidents
    FROM labelled l WHERE agency_name <> 'unknown' GROUP BY state, agency_name QUALIFY agency_rank <= 5
"""

AREA_CONDITIONS_BY_RACE = f"""
    SELECT {normalize_label("race")} AS race, count(*) AS incident_count,
           avg({parse_in_range("share_white", 100)}) AS mean_share_white,
           avg({parse_in_range("share_black", 100)}) AS mean_share_black,
           avg({parse_in_range("share_hispanic", 100)}) AS mean_share_hispanic,
           avg({parse_in_range("poverty_rate", 100)}) AS mean_poverty_rate,
           avg({parse_in_range("unemployment_rate", 1)}) AS mean_unemployment_rate,
           avg({parse_in_range("college_degree_rate", 1)}) AS mean_college_degree_rate,
           median({parse_in_range("age", 120)}) AS median_age
    FROM {FACT} GROUP BY 1
"""

STATE_CITY_TOTALS = f"""
    SELECT ['city', 'state', NULL, 'all'][grouping(state, city) + 1] AS grain, state, city,
           count(*) AS incident_count, count(DISTINCT nullif(agency, 'unknown')) AS agency_count
    FROM (
        SELECT {normalize_label("state")} AS state, {normalize_label("city")} AS city, {normalize_label("law_enforcement_agency")} AS agency
        FROM {FACT}
    ) GROUP BY ROLLUP (state, city)
"""
